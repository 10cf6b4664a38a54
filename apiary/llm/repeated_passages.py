"""Remove passages of ``LENGTH`` bytes that occur elsewhere in the corpus.

Texts are parsed into phrases without looking at their surroundings: a rolling hash of
eight bytes names, for every start of a ``LENGTH``-byte string, a trigger inside the
string, and neighbouring starts with one trigger form a phrase.  Equal strings have the
same trigger at the same place, so they can only start in phrases whose triggers are
followed by the same ``CORE`` bytes.

This reduces the order of all suffixes to two small tables.  The dictionary holds each
different phrase with the text up to the end of its last string; a phrase that occurs
twice repeats as a whole.  The parse tells which phrases share a core but differ around it.
Only their suffixes are sorted, by their first ``LENGTH`` bytes, and neighbours compared: all
that the full corpus order is needed for.  Highly repetitive text costs little more than one
copy.

A core that stands in more than ``GROUP`` phrases, like a notice on very many pages, is too much
for one task.  Its phrases are cut into bands of starts at like distances from the trigger.
The strings of a band have a longer core in common, by which bands are told apart; where all
bands with one core are equal, they repeat as a whole, and only the rest is compared string
by string, through 64-bit hashes.

Defined results: a NULL text is empty; matches never cross documents; texts shorter than
``LENGTH`` stay as they are; of repeated rows all bytes go, like those of any copies; cuts
may fall inside a character; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

LENGTH = 400
REACH = 200  # the trigger lies less than this behind a start
CORE = LENGTH - REACH
PART = 1 << 20  # starts that are parsed at once
#: Groups of phrases with one core are compared in one task up to this size.
GROUP = 1000
BAND = 16
BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, and a random value for each byte."""
    size = 2 * PART + LENGTH + 1
    powers = [np.full(size, b % 2**64, np.uint64) for b in (BASE, pow(BASE, -1, 2**64))]
    for p in powers:
        p[0] = 1
    return np.cumprod(powers[0]), np.cumprod(powers[1]), np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)


def _triggers(data: np.ndarray) -> np.ndarray:
    """For each start, the place of the smallest hash among the next ``REACH`` places."""
    size = len(data) + REACH + -(len(data) + REACH) % REACH
    padded = np.concatenate([data, np.zeros(size + 8 - len(data), np.uint8)]).tobytes()
    grams = np.empty(size, np.uint64)
    for k in range(8):
        grams[k::8] = np.frombuffer(padded, "<u8", len(grams[k::8]), k)
    grams *= np.uint64(BASE)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(BASE)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(size, dtype=np.uint64)
    blocks = ranked.reshape(-1, REACH)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(after[: len(data)], before[REACH - 1 : REACH - 1 + len(data)])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def parse_phrases(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Phrases of some texts: number of the text, first start, number of starts, way to the trigger, core and phrase hash."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    powers, inverse, values = _powers()
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data] * powers[: len(data)])])
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(np.arange(len(data)) + LENGTH <= ends[text])
    trigger = _triggers(data)[starts]
    new = np.concatenate([[True], (np.diff(trigger) != 0) | (np.diff(starts) != 1)])[: len(starts)]
    first, last = starts[new], starts[np.concatenate([new[1:], [True]])[: len(starts)]]
    trigger = trigger[new]
    core = (sums[trigger + CORE] - sums[trigger]) * inverse[trigger]
    phrase = (sums[last + LENGTH] - sums[first]) * inverse[first] + (trigger - first).astype(np.uint64) * np.uint64(BASE)
    return text[first], first - (ends - lengths)[text[first]], last - first + 1, trigger - first, core.view(np.int64), phrase.view(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parsed(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        number, start, count, lead, core, phrase = parse_phrases([p[2] for p in parts])
        doc, offset = (np.array([p[k] for p in parts], np.int64)[number] for k in (0, 1))
        columns = [core, phrase, doc, start + offset, count.astype(np.int32), lead.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "phrase", "doc", "start", "starts", "lead"])

    parts, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer()
            for at in range(0, len(text) - LENGTH + 1, PART):
                part = text[at : at + PART + LENGTH - 1].to_pybytes()
                if parts and size + len(part) > PART:
                    yield parsed(parts)
                    parts, size = [], 0
                parts.append((doc, at, part))
                size += len(part)
    if parts:
        yield parsed(parts)


def _repeats_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts that repeat among the phrases of each group: equal neighbours in the order of all suffixes."""
    for batch in batches:
        docs, starts = [], []
        for group in batch.column(0):
            group = group.as_py()
            places = [(p["doc"], p["start"] + i) for p in group for i in range(p["starts"])]
            suffixes = [p["bytes"][i : i + LENGTH] for p in group for i in range(p["starts"])]
            order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
            equal = [suffixes[a] == suffixes[b] for a, b in zip(order, order[1:])]
            for k, before, after in zip(order, [False, *equal], [*equal, False]):
                if before or after:
                    docs.append(places[k][0])
                    starts.append(places[k][1])
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64())], ["doc", "start"])


def _repeats_in_bands(phrases: DataFrame) -> DataFrame:
    """(doc, start, starts) that repeat among phrases (core, doc, start, starts, lead, bytes) of large groups."""
    near, far = F.greatest(F.col("lead") - F.col("starts") + 1, F.lit(0)), F.col("lead")
    bands = phrases.withColumn("band", F.explode(F.sequence(F.floor(near / BAND).cast("int"), F.floor(far / BAND).cast("int"))))
    bands = bands.withColumn("first", F.greatest(F.col("lead") - (F.col("band") + 1) * BAND + 1, F.lit(0)))
    bands = bands.withColumn("count", F.least(F.col("lead") - F.col("band") * BAND, F.col("starts") - 1) - F.col("first") + 1)
    bands = bands.select(
        "core", "band", F.expr(f"xxhash64(substring(bytes, lead - band * {BAND} + 1, {LENGTH + 1 - BAND}))").alias("common"),
        F.expr(f"xxhash64(lead - first, count, substring(bytes, first + 1, count + {LENGTH - 1}))").alias("whole"),
        "doc", (F.col("start") + F.col("first")).alias("start"), F.col("count").alias("starts"),
        F.expr(f"transform(sequence(first, first + count - 1), i -> xxhash64(substring(bytes, i + 1, {LENGTH})))").alias("strings"))
    key = ["core", "band", "common"]
    shared = bands.groupBy(*key).agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    bands = bands.join(shared, key)
    equal = bands.where("low = high").select("doc", "start", "starts")
    strings = bands.where("low <> high").select("core", "doc", "start", F.posexplode("strings").alias("i", "string"))
    often = strings.groupBy("core", "string").agg(F.count("*").alias("copies")).where("copies > 1")
    return equal.union(strings.join(often, ["core", "string"], "left_semi").select("doc", F.col("start") + F.col("i"), F.lit(1)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove what the repeated starts of each text cover."""
    for batch in batches:
        spans, kept = [], []
        for text, repeats in zip(batch.column(1), batch.column(2).to_pylist()):
            text, runs, rest, at = text.as_buffer().to_pybytes(), [], [], 0
            for start, count in sorted((r["start"], r["starts"]) for r in repeats or ()):
                end = start + count - 1 + LENGTH
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            for run in runs:
                rest.append(text[at : run["start"]])
                at = run["end"]
            spans.append(runs)
            kept.append(b"".join([*rest, text[at:]]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_buffer()) for t in batch.column(1)], pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_bytes, spans and kept.

    ``spans`` are the removed runs of bytes (start, end), ``kept`` the remaining bytes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    phrases = texts.select("doc", "text").mapInArrow(_phrases, "core long, phrase long, doc long, start long, starts int, lead int")

    # The dictionary of phrases, and the cores that stand in several of them.
    place = F.struct("doc", "start", "starts", "lead")
    dictionary = phrases.groupBy("core", "phrase").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    dictionary = stored(dictionary, "passage-phrases")
    cores = dictionary.groupBy("core").agg(F.count("*").alias("phrases")).where("phrases > 1")
    unsure = stored(dictionary.join(cores, "core").select("core", "phrases", "place.*"), "passage-unsure")
    whole = phrases.join(dictionary.where("copies > 1").select("core", "phrase"), ["core", "phrase"], "left_semi").select("doc", "start", "starts")

    # Compare the strings of phrases that share a core.
    asked = unsure.groupBy("doc").agg(F.collect_list(F.struct("core", "phrases", "start", "starts", "lead")).alias("asked"))
    read = texts.join(asked, "doc").select("doc", "text", F.explode("asked").alias("p")).select(
        "doc", "p.*", F.expr(f"substring(text, cast(p.start + 1 as int), p.starts + {LENGTH - 1})").alias("bytes"))
    some = read.where(F.col("phrases") <= GROUP).groupBy("core").agg(F.collect_list(F.struct("doc", "start", "starts", "bytes")).alias("group"))
    some = some.select("group").mapInArrow(_repeats_within, "doc long, start long")
    single = some.select("doc", "start", F.lit(1).alias("starts"))

    repeats = whole.union(single).union(_repeats_in_bands(read.where(F.col("phrases") > GROUP)))
    repeats = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "starts")).alias("repeats"))
    found = texts.join(repeats, "doc", "left").select("doc_id", "text", "repeats")
    return found.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    rows = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
