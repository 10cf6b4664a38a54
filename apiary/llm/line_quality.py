"""Quality rules: boilerplate lines that a host repeats, and documents left with little else.

Lines are normalised (lower case, single spaces) and hashed.  For each host, the different
texts that hold a line are counted; copies of a text, which share all their lines, count
once.  A line is boilerplate when more than ``MAX_SHARE`` of the host's texts, and at least
``MIN_DOCS``, hold it.
Boilerplate lines are removed, and a document that keeps less than ``MIN_LEFT`` of its
words is rejected as depleted.  Documents that fail the basic rules (fewer than
``MIN_WORDS`` words, or over ``MAX_REPEATED`` percent in repeated five-word windows) are
rejected as well.

The share bounds the boilerplate lines of a host: at most the mean number of lines of its
documents divided by ``MAX_SHARE``.  So each document meets them as one array by host.  Texts
are shuffled only where the arrays of all hosts are too large to broadcast.

Defined results: a NULL text has no words and fails; a NULL host is a host like any other;
repeated rows are separate documents; extra columns are kept; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.llm.text import SPACES, WORD, words
from apiary.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED = 20
MAX_SHARE = 0.01
MIN_DOCS = 10
MIN_LEFT = 0.2
WINDOW = 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACES, " "))))


def _lines(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.rlike(x, F.lit(WORD)))


def _measured(rows: DataFrame) -> DataFrame:
    """Add counts of words, symbols, repeated lines and repeated windows of ``text``."""
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("lines", _lines(F.col("text")))
    symbols = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", ""))
    rows = rows.select(
        "row", "text", "common", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.size("hashes") - WINDOW
    window = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    rows = rows.withColumn("windows", window).drop("hashes")
    # Most texts repeat no window, so only the others are sorted to find which ones.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    rows = rows.withColumn("placed", placed).drop("windows")
    near = lambda x, i: (x["hash"] == F.get("placed", i - 1)["hash"]) | (x["hash"] == F.get("placed", i + 1)["hash"])
    starts = F.sort_array(F.transform(F.filter("placed", lambda x, i: F.coalesce(near(x, i), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n")),
        lambda a, x: F.struct(x.alias("at"), (a["n"] + F.least(F.lit(WINDOW), x - a["at"])).alias("n")), lambda a: a["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def boilerplate(rows: DataFrame, max_share: float = MAX_SHARE, min_docs: int = MIN_DOCS) -> DataFrame:
    """The boilerplate lines of each host: (host, common), given rows of (host, text)."""
    hashes = F.sort_array(F.array_distinct(F.transform(_lines(F.col("text")), _line_hash)))
    held = stored(rows.select("host", hashes.alias("hashes")).dropDuplicates(), "line-hashes")
    sizes = held.groupBy(F.col("host").alias("sized_host")).agg(F.count("*").alias("texts"))
    often = held.select("host", F.explode("hashes").alias("line")).groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") >= min_docs)
    often = often.join(sizes, F.col("host").eqNullSafe(F.col("sized_host"))).where(F.col("holders") > max_share * F.col("texts"))
    return often.groupBy("host").agg(F.collect_list("line").alias("common"))


def judged_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge documents (text and a host column).

    Returns each row as ``row``, with its measures, ``base_failed``, ``text_left`` (the text
    without boilerplate lines), ``words_left`` and ``kept``.
    """
    common = stored(boilerplate(docs.select(F.col(host).alias("host"), "text")), "boilerplate").withColumnRenamed("host", "common_host")
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), "text")
    rows = _measured(rows.join(common, F.col("host").eqNullSafe(F.col("common_host")), "left"))
    common_lines = F.filter("lines", lambda x: F.coalesce(F.array_contains("common", _line_hash(x)), F.lit(False)))
    rows = rows.withColumn("common_lines", F.when(F.size("common") > 0, common_lines).otherwise(F.array().cast("array<string>")))
    gone = F.aggregate("common_lines", F.lit(0), lambda n, x: n + F.regexp_count(x, F.lit(WORD)))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common_lines", x)), "\n")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = rows.withColumn("words_left", F.col("n_words") - gone).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("words_left") >= MIN_LEFT * F.col("n_words"))
    return rows.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "words_left",
        F.when(F.size("common_lines") > 0, left).otherwise(F.col("text")).alias("text_left"), kept.alias("kept"))


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that are kept, without their boilerplate lines, in the columns of ``docs``."""
    new = {"text": F.col("text_left"), "n_chars": F.length("text_left").cast("long")}
    row = F.struct(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
    # Not a filter: Spark would move it down and so evaluate all measures again in it.
    return judged_documents(docs, host).select(F.inline(F.when(F.col("kept"), F.array(row))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    rows = judged_documents(read_table(spark, tables_dir, "documents"))
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")
