"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, again and again up to a limit of
repeats.  A queued document finishes at the virtual time ``(words of its source up to its
end) / (target of its source)``.  Documents enter the mix by finish time until the budget
is spent, so all sources reach their targets together.

Since a source's documents leave its queue in order, the mix is described by the last
document taken from each source.  That small table is all it takes to select documents
again from the texts, without joining them to a list of ids.

Defined results: a NULL text has no words; a source without words has target 0 and
nothing is taken from it; a NULL source is a source like any other; repeated rows are
separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.llm.text import word_count
from apiary.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
SEED = 20240401


def _draw(doc_id: Column, text: Column) -> Column:
    """The shuffled place of a document in its source: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id, text), 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each ``source``, given rows of (source, size).

    Sources in code-point order, NULL last, take the weights in turn.  A target ends at
    ``max_repeats`` times the source's size; what is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    # Sources fill up in the order of most / weight.  With those before a source full,
    # the rest share what is left; the first source that this doesn't fill sets the level.
    sources = sources.withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", (share * F.sum("source_size").over(everything) - before) / rest)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _queue(sizes: DataFrame, targets: DataFrame, buckets: int, max_repeats: int) -> DataFrame:
    """Every document once for each repeat, with its virtual finish time.

    The running word count of a source is summed in two steps, over buckets of the
    shuffled order and inside each bucket, so that no task holds a whole source.
    """
    bucket = F.floor(F.col("draw") / F.lit(2.0**63) * buckets)
    rows = sizes.withColumn("bucket", bucket).withColumn("known", F.col("source").isNotNull()).fillna({"source": ""})
    by = ["known", "source"]
    sums = rows.groupBy(*by, "bucket").agg(F.sum("size").alias("bucket_size"))
    upto = F.sum("bucket_size").over(Window.partitionBy(*by).orderBy("bucket"))
    sums = sums.select(*by, "bucket", (upto - F.col("bucket_size")).alias("bucket_start"))
    targets = targets.withColumn("known", F.col("source").isNotNull()).fillna({"source": ""}).where("target > 0")
    inside = F.sum("size").over(Window.partitionBy(*by, "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.join(sums.join(targets, by), [*by, "bucket"]).withColumn("end", F.col("bucket_start") + inside)
    rows = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    finish = (F.col("turn") * F.col("source_size") + F.col("end")) / F.col("target")
    return rows.select(
        F.when(F.col("known"), F.col("source")).alias("source"), "size",
        F.struct(finish.alias("finish"), "turn", "draw", "doc_id").alias("place"),
    )


def fair_mix(
    docs: DataFrame,
    *,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``share`` times the words of ``docs`` (doc_id, text, source).

    Returns the sized documents (doc_id, source, size, draw) and one row per source:
    source, source_size, target, and ``last`` (turn, draw, doc_id), the last document taken.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(F.col("doc_id"), F.col("text")).alias("draw")),
        "mix-sizes",
    )
    buckets = max(1, isqrt(sizes.count()))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    queue = stored(_queue(sizes, targets, buckets, max_repeats), "mix-queue")

    # Sort by finish time and cut at the budget: first find the slice of time in which
    # the budget ends, then sort that slice alone.
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    time = F.least(F.floor(F.col("place.finish") * buckets), F.lit(4 * buckets))
    slices = queue.groupBy(time.alias("time")).agg(F.sum("size").alias("size"))
    spent = slices.withColumn("spent", F.sum("size").over(Window.orderBy("time")))
    over = spent.where(F.col("spent") > budget).orderBy("time").first()
    taken = queue
    if over is not None:
        room = budget - (over["spent"] - over["size"])
        within = queue.where(time == over["time"]).withColumn("spent", F.sum("size").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
        fits = within.where(F.col("spent") <= room).select("source", "size", "place")
        taken = queue.where(time < over["time"]).unionByName(fits)
    last = taken.groupBy("source").agg(F.max(F.struct("place.turn", "place.draw", "place.doc_id")).alias("last"))
    cuts = targets.join(last.withColumnRenamed("source", "taken_source"), F.col("source").eqNullSafe(F.col("taken_source")), "left")
    return sizes, stored(cuts.drop("taken_source"), "mix-cuts")


def _repeats(draw: Column, doc_id: Column) -> Column:
    """How often the mix takes a document, given the last one taken from its source."""
    again = F.struct(draw.alias("draw"), doc_id.alias("doc_id")) <= F.struct("last.draw", "last.doc_id")
    return F.coalesce(F.col("last.turn") + again.cast("int"), F.lit(0))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed texts: rows of ``docs`` as often as taken, in the order of the mix.

    Keeps the columns of ``docs``.  The order follows each document's expected finish
    time, read off its shuffled place, since exact times would need a join by id.
    """
    _, cuts = fair_mix(docs, **settings)
    cuts = cuts.select(*[F.col(c).alias(f"_mix_{c}") for c in cuts.columns])
    draw = _draw(F.col("doc_id"), F.col("text"))
    rows = docs.withColumn("_mix_draw", draw).join(cuts, F.col("source").eqNullSafe(F.col("_mix_source")))
    again = F.struct(F.col("_mix_draw").alias("draw"), F.col("doc_id").alias("doc_id")) <= F.struct("_mix_last.draw", "_mix_last.doc_id")
    repeats = F.col("_mix_last.turn") + again.cast("int")
    rows = rows.where(repeats > 0).withColumn("_mix_turn", F.explode(F.sequence(F.lit(0), repeats - 1)))
    finish = (F.col("_mix_turn") + F.col("_mix_draw") / F.lit(2.0**63)) * F.col("_mix_source_size") / F.col("_mix_target")
    rows = rows.withColumn("_mix_finish", finish).repartitionByRange("_mix_finish").sortWithinPartitions("_mix_finish")
    return rows.select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    sizes, cuts = fair_mix(read_table(spark, tables_dir, "documents"))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    rows = sizes.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    taken = F.col("size") * _repeats(F.col("draw"), F.col("doc_id"))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
