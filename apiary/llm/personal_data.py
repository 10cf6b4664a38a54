"""Find personal data by fixed forms, and by the contexts in which it stands.

Emails, IP addresses, card and phone numbers with a strict form are found directly.  They
seed a bootstrapped search: the two words before each one form a pattern, and the same
patterns also stand before loosely written identifiers, such as ``ann (at) mail.org`` or a
number without its prefix.  Patterns and the values that follow them form a graph.  Scores
run over it in rounds: a pattern is as good, for a kind, as the mean of its values; a
loose value is as likely of that kind as its patterns make it.  Loose values after a
pattern with at least ``MIN_VALUES`` values and a score of ``MIN_SCORE`` are found too.  A loose
value only takes a kind that fits its form: an address is never a number, and the number of
digits tells which of card and phone numbers it can be.

A pattern consists of the last two words before a value, as far as they lie within
``CONTEXT`` characters, so that text without spaces has no patterns of its own length.

Defined results: a NULL text counts as empty; repeated rows are judged each; positions are
code points, ends exclusive; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
MIN_VALUES = 3
MIN_SCORE = 0.8
ROUNDS = 3
CONTEXT = 60

# Possessive forms and looking back keep the search linear in very long runs of one kind.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE_EMAIL = re.compile(r"(?<!\S)[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}(?:(?:\.| ?\(dot\) ?)[\w-]{1,64})*", re.ASCII)
_LOOSE_NUMBER = re.compile(r"(?<![\w.+-])[0-9(](?:[\x20().-]{0,2}[0-9]){6,18}(?![\w-])", re.ASCII)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything in strict form, in this order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _loose_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kinds, end) of loose forms beside the strict ones; ``kinds`` has a bit for each that fits."""
    starts, ends = [], []
    for start, _, end in strict:  # joined where they overlap
        if ends and start < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    forms = [_LOOSE_EMAIL] * ("@" in text or "at)" in text or "at]" in text) + [_LOOSE_NUMBER]
    for form in forms:
        for m in form.finditer(text):
            k = bisect_right(ends, m.start())
            if k == len(ends) or starts[k] >= m.end():
                yield m.start(), 1 << EMAIL if form is _LOOSE_EMAIL else _number_kinds(m[0]), m.end()


def _number_kinds(value: str) -> int:
    digits = len(_DIGIT.findall(value))
    return (digits >= 12) << CARD | (digits <= 15) << PHONE


def _pattern(text: str, start: int) -> str:
    return " ".join(text[max(0, start - CONTEXT) : start].lower().split()[-2:])


_SPAN = "struct<start:int,kind:int,end:int>"
_FOUND = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SEEN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("fits", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, seen = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            strict = strict_spans(text)
            loose = [(a, None, fits, b) for a, fits, b in _loose_spans(text, strict)] if strict or _DIGIT.search(text) or "@" in text or "at" in text else []
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in strict])
            both = [(a, k, 1 << k, b) for a, k, b in strict] + loose
            seen.append([{"start": a, "kind": k, "fits": fits, "end": b, "pattern": _pattern(text, a), "value": text[a:b]} for a, k, fits, b in both])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_FOUND)), pa.array(seen, pa.list_(_SEEN))], ["doc_id", "strict", "seen"])


def _fits(kind: str) -> Column:
    return F.expr(f"getbit(fits, {kind}) = 1")


def score_patterns(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score (pattern, kind) over rows of (pattern, value, kind, fits), where loose values have no kind."""
    edges = stored(seen.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind"), F.bit_or("fits").alias("fits")), "pii-edges")
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("likely")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n_values"))
    values, scores = seeds, None
    for _ in range(rounds):
        scores = edges.select("pattern", "value").join(values, "value").groupBy("pattern", "kind").agg(F.sum("likely").alias("sum"))
        scores = stored(scores.join(sizes, "pattern").select("pattern", "kind", "n_values", (F.col("sum") / F.col("n_values")).alias("score")), "pii-scores")
        unsure = edges.where("kind is null").select("pattern", "value", "fits").join(scores.where(F.col("n_values") >= MIN_VALUES), "pattern").where(_fits("kind"))
        likely = 1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        values = seeds.unionByName(unsure.groupBy("value", "kind").agg(likely.alias("likely")))
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, ``strict`` and ``spans``.

    Both are arrays of (start, kind, end) in order, with kinds numbered as in ``KINDS``;
    ``spans`` also holds what the learnt patterns found.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {kind}, strict array<{_SPAN}>, seen array<struct<start:int,kind:int,fits:int,end:int,pattern:string,value:string>>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "pii-scan")
    seen = rows.select("row", F.inline("seen"))
    good = score_patterns(seen).where((F.col("n_values") >= MIN_VALUES) & (F.col("score") >= MIN_SCORE))
    known = good.groupBy("pattern").agg(F.sort_array(F.collect_list(F.struct("score", (-F.col("kind")).alias("order"), "kind")), asc=False).alias("known"))
    loose = seen.where("kind is null").drop("kind").join(known, "pattern").withColumn("kind", F.expr("get(filter(known, k -> getbit(fits, k.kind) = 1), 0).kind"))
    more = loose.where("kind is not null").groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    spans = F.sort_array(F.concat("strict", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    return rows.join(more, "row", "left").select("doc_id", "strict", spans.alias("spans"))


def _written(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strict forms and all found spans of every document."""
    rows = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [_count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_written("strict"), 256).alias("base_sha256"), _written("spans").alias("spans"))
