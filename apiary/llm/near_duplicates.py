"""Classes of near-duplicate texts by Order MinHash and banded alignment.

A text is its sequence of five-word windows, each labelled with its occurrence number, so
that all windows of a text differ.  For each of ``SKETCHES`` random orders, the ``MINIMA``
smallest windows, put back into text order, are hashed to one sketch.  Texts agree in a
sketch the more often the closer they are by edits; one equal sketch makes them candidates.

Candidates are verified by aligning their windows: since windows are distinct, the best
alignment is a longest increasing subsequence.  Windows whose positions differ by more than
any alignment of similar texts allows lie outside the band and are skipped.  Texts are near
duplicates when the aligned windows are ``SIMILAR`` or more of all windows of both.

Groups of candidates are never paired up in full.  Texts with equal words are one node from
the start.  First, every text of a group meets its hub, the text that agrees with most
others anywhere.  In groups that still hold several classes, every text then meets up to
``HUBS`` central texts in each of at most ``DRAWS`` rounds.  This joins most of each class.

Texts of groups that are mixed even then are searched for all links that are left.  Each
text lists its windows from rare to common.  Two similar texts share so many windows that
the first one they share stands early in both lists, so only texts that meet in such a
window are compared.  This loses no pair, and windows of a common template, which stand
late, bring few texts together.  A window also carries the ``EARLIER`` ones before it in its
text's list.  Texts that have one of these in common have met there already, and so don't
meet again.

Defined results: texts with equal words are near duplicates, those without words too; a
text of fewer than five words has one window; a NULL text is empty; a class is named by its
smallest id (NULL last); repeated rows are in one class; an empty table gives no rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.components import connected_components
from apiary.llm.storage import stored
from apiary.llm.text import words
from apiary.sources.tables import read_table

WINDOW = 5
SIMILAR = 0.8
SKETCHES = 12
MINIMA = 3
HUBS = 8
DRAWS = 1
SLOTS = 1 << 20  # counters for the frequency of windows
EARLIER = 2  # windows that a window of the full search carries from before it
CHUNK = 200_000  # words handled at once
NONE = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def labelled_windows(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows with their occurrence numbers, and the windows of each text.

    ``values`` holds the words of all texts one after another, as hashes.
    """
    padded = np.maximum(lengths, WINDOW)
    shift = np.repeat(np.cumsum(padded - lengths) - (padded - lengths), lengths)
    row = np.zeros(padded.sum() + WINDOW, np.uint64)
    row[np.arange(len(values)) + shift] = values.astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(padded.sum(), np.uint64)
    for k in range(WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + row[k : k + len(hashes)]
    counts = padded - WINDOW + 1
    text = np.repeat(np.arange(len(lengths)), counts)
    hashes = _mix(hashes[np.arange(len(text)) + text * (WINDOW - 1)])
    own = _mix(hashes + text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = np.concatenate([[False], own[order[1:]] == own[order[:-1]]])
    if again.any():
        place = np.arange(len(order))
        number = place - np.maximum.accumulate(np.where(again, 0, place))
        # First occurrences keep their hash, so that it never depends on the other windows.
        repeated = order[number > 0]
        hashes[repeated] = _mix(hashes[repeated] + number[number > 0].astype(np.uint64))
    return hashes, counts


def order_sketches(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sketches of each text, one row per text."""
    windows, counts = labelled_windows(values, lengths)
    text, starts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
    out = np.zeros((len(counts), SKETCHES), np.uint64)
    for j in range(SKETCHES):
        ranks = _mix(windows ^ np.uint64((j + 1) * 0xA0761D6478BD642F % 2**64))
        places = np.full((len(counts), MINIMA), len(windows))
        for m in range(MINIMA):
            least = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero((ranks == least[text]) & (ranks != NONE))
            places[text[at], m] = at
            ranks[at] = NONE
        places.sort(axis=1)
        chosen = np.append(windows, np.uint64(0))[places]
        for m in range(MINIMA):
            out[:, j] = _mix(out[:, j] * np.uint64(0x9E3779B97F4A7C15) + chosen[:, m])
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, similar: float = SIMILAR) -> float:
    """Aligned windows as a share of all windows of two texts; 0 if surely below ``similar``."""
    windows, (na, nb) = labelled_windows(np.concatenate([a, b]), np.array([len(a), len(b)]))
    _, at_a, at_b = np.intersect1d(windows[:na], windows[na:], assume_unique=True, return_indices=True)
    needed = similar / (1 + similar) * (na + nb) - 1e-6
    band = (at_b - at_a <= nb - needed) & (at_a - at_b <= na - needed)
    follow = at_b[band][np.argsort(at_a[band])]
    if len(follow) < needed:
        return 0.0
    aligned = len(follow)
    if (np.diff(follow) < 0).any():
        ends: list[int] = []
        for x in follow.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        aligned = len(ends)
    return aligned / (na + nb - aligned)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their word hashes (last column), a limited number of words at a time."""
    column = batch.column(batch.num_columns - 1)
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK, "right")) - 1)
        yield batch.slice(start, end - start), values[offsets[start] : offsets[end]].view(np.uint32), np.diff(offsets[start : end + 1])
        start = end


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, values, lengths in _chunks(batch):
            found = order_sketches(values, lengths)
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, SKETCHES, dtype=np.int32), pa.array(found.view(np.int64).ravel()))
            counts = pa.array(np.maximum(lengths - WINDOW + 1, 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), counts, lists], ["doc_id", "key", "windows", "sketches"])


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words as 16-bit hashes: five of them still tell windows apart, in half the space."""
    for batch in batches:
        for rows, values, lengths in _chunks(batch):
            cuts = np.concatenate([[0], np.cumsum(lengths) * 2]).astype(np.int32)
            data = pa.py_buffer(values.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cuts), data])], ["key", "words"])


def _verify(similar: float):
    # In shorter texts, one other window is too many; and equal texts have one key, so are no pair.
    least = WINDOW - 1 + math.ceil(1 / (1 - similar) - 1e-6) if similar < 1 else math.inf

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ([np.frombuffer(t.as_buffer(), "<u2") for t in pair] for pair in zip(batch.column(2), batch.column(3)))
            shares = [aligned_share(a, b, similar) if max(len(a), len(b)) >= least else 0.0 for a, b in texts]
            links = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"])
            yield links.filter(pa.array([s >= similar for s in shares], pa.bool_()))

    return verify


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many windows fall into each slot."""
    counts = np.zeros(SLOTS, np.int32)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(counts, _slots(_windows(text)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])


def _windows(text: pa.BinaryScalar) -> np.ndarray:
    values = np.frombuffer(text.as_buffer(), "<u2")
    return labelled_windows(values, np.array([len(values)]))[0]


def _slots(windows: np.ndarray) -> np.ndarray:
    return (windows % np.uint64(SLOTS)).astype(np.int64)


def early_windows(windows: np.ndarray, counts: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """The windows that may be the first a text shares with a similar one, rare ones first.

    With each comes the most windows that such a similar text can have: it shares none of
    the windows before, so a longer one would have too few in common.
    """
    ordered = windows[np.lexsort((windows, counts[_slots(windows)]))]
    left = len(windows) - np.arange(len(windows))
    reach = np.floor((left + 1e-5) * (1 + similar) / similar - len(windows)).astype(np.int64)
    early = reach >= len(windows) * similar - 1e-5
    return ordered[early], reach[early]


def _early(counts: np.ndarray, similar: float):
    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, component, text in zip(*batch.columns):
                windows = _windows(text)
                found, reach = early_windows(windows, counts, similar)
                same = [pa.repeat(x, len(found)) for x in (key, component, pa.scalar(len(windows), pa.int32()))]
                place = np.arange(len(found))
                ends = np.concatenate([[0], np.cumsum(np.minimum(place, EARLIER))]).astype(np.int32)
                earlier = np.repeat(place - np.minimum(place, EARLIER) - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
                before = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[earlier].view(np.int64)))
                columns = [pa.array(found.view(np.int64)), *same, pa.array(reach.astype(np.int32)), before]
                yield pa.RecordBatch.from_arrays(columns, ["window", "key", "component", "windows", "reach", "before"])

    return early


def _keyed(docs: DataFrame, *more: str) -> DataFrame:
    """Documents with their words, and a key that equal word sequences share."""
    rows = docs.select("doc_id", *more, words(F.col("text")).alias("words"))
    return rows.withColumn("key", F.unhex(F.md5(F.concat_ws(" ", "words"))))


def _hashes(column: str, seed: int = 0) -> Column:
    """Words as numbers, which differ independently for each seed."""
    return F.transform(column, lambda w: F.hash(F.lit(seed), w))


def _mixed(groups: DataFrame) -> DataFrame:
    """The groups that hold several components."""
    mixed = groups.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return groups.join(mixed.select("bucket"), "bucket")


def _pairs(groups: DataFrame, hubs: int, turn: int, similar: float) -> DataFrame:
    """Pairs (a, b) of texts in different classes, one of them a hub of their group.

    Each of ``a`` and ``b`` holds the text's key and component.

    ``groups`` has rows of (bucket, key, windows, score, component).
    """
    groups = _mixed(groups)
    slot = F.pmod(F.xxhash64(F.lit(turn), "key"), F.lit(hubs))
    best = groups.groupBy("bucket", slot.alias("slot")).agg(F.max(F.struct("score", "key", "component", "windows")).alias("hub"))
    shorter, longer = F.least("windows", "hub.windows"), F.greatest("windows", "hub.windows")
    pairs = groups.join(best, "bucket").where((F.col("component") != F.col("hub.component")) & (shorter >= longer * similar))
    text, hub = F.struct("key", "component"), F.struct("hub.key", "hub.component")
    return pairs.select(F.least(text, hub).alias("a"), F.greatest(text, hub).alias("b")).distinct()


def _remaining_pairs(groups: DataFrame, bodies: DataFrame, similar: float) -> DataFrame:
    """All pairs (a, b), as in ``_pairs``, that can be similar among the texts of mixed groups."""
    texts = stored(_mixed(groups).select("key", "component").distinct().join(bodies, "key"), "near-mixed")
    slots = texts.select("words").mapInArrow(_count_windows, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    kind = "window long, key binary, component binary, windows int, reach int, before array<long>"
    early = stored(texts.select("key", "component", "words").mapInArrow(_early(counts, similar), kind), "near-early")
    # The shorter text of a pair can reach one of its own length.
    short, long = early.where("reach >= windows").alias("short"), early.alias("long")
    fits = F.expr("short.component <> long.component and short.windows <= long.windows and long.windows <= short.reach and short.windows <= long.reach")
    text, other = F.struct("short.key", "short.component"), F.struct("long.key", "long.component")
    first = ~F.arrays_overlap("short.before", "long.before")
    pairs = short.join(long, (F.col("short.window") == F.col("long.window")) & fits & first)
    return pairs.select(F.least(text, other).alias("a"), F.greatest(text, other).alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document (doc_id, text): doc_id, key, class_id, class_size and kept.

    ``key`` identifies the document's word sequence.  ``kept`` marks the document that
    gives its class the name.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketched = _keyed(docs).select("doc_id", "key", _hashes("words")).mapInArrow(_sketch, f"doc_id {kind}, key binary, windows int, sketches array<long>")
    sketched = stored(sketched, "near-sketches")
    name = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key")
    texts = sketched.groupBy("key").agg(F.min(name).alias("name"), F.count("*").alias("copies"), F.first("windows").alias("windows"), F.first("sketches").alias("sketches"))
    texts = stored(texts, "near-texts")

    groups = texts.select("key", "windows", F.posexplode("sketches").alias("band", "sketch")).select(F.xxhash64("band", "sketch").alias("bucket"), "key", "windows")
    sizes = groups.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    groups = stored(groups.join(sizes, "bucket"), "near-groups")
    scores = stored(groups.groupBy("key").agg(F.sum("size").alias("score")), "near-scores")

    # Fetch each text once that is in any group.
    wanted = texts.join(scores, "key").select(F.col("key").alias("wanted"), F.col("name.doc_id").alias("wanted_id"))
    same = (F.col("key") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    # Ids first: only the texts found by them are split into words again.
    rows = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    bodies = _keyed(rows, "text").drop("words").join(wanted, same, "left_semi")
    bodies = bodies.select("key", words(F.col("text")).alias("words")).select("key", _hashes("words", 1))
    bodies = stored(bodies.mapInArrow(_shorten, "key binary, words binary").dropDuplicates(["key"]), "near-bodies")

    tried, turn = None, 0
    components = scores.select("key", F.col("key").alias("component"))
    while turn <= DRAWS + 1:
        members = groups.join(scores.join(components, "key"), "key")
        pairs = _pairs(members, HUBS if turn else 1, turn, similar) if turn <= DRAWS else _remaining_pairs(members, bodies, similar)
        pairs = pairs.selectExpr("a.key a", "b.key b", "a.component a_class", "b.component b_class")
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "near-pairs")
        both = pairs.join(bodies.toDF("a", "a_words"), "a").join(bodies.toDF("b", "b_words"), "b").select("a_class", "b_class", "a_words", "b_words")
        new = stored(both.mapInArrow(_verify(similar), "a binary, b binary"), "near-links")
        tried = pairs if tried is None else tried.union(pairs)
        linked = new.limit(1).count() > 0
        if linked:
            # Links now join whole components, so each round works on a smaller graph.
            merged = connected_components(new).toDF("component", "merged")
            components = components.join(merged, "component", "left").select("key", F.coalesce("merged", "component").alias("component"))
            components = stored(components, "near-components")
        # Without new links, further hubs are not worth a round: go on to the full search.
        turn = turn + 1 if linked or not turn else max(turn, DRAWS) + 1

    classes = texts.join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = classes.groupBy("component").agg(F.min("name").alias("class"), F.sum("copies").alias("class_size"))
    classes = classes.select("key", "component").join(named, "component").drop("component")
    kept = F.col("doc_id").eqNullSafe(F.col("class.doc_id")) & (F.col("key") == F.col("class.key"))
    return sketched.join(classes, "key").select("doc_id", "key", F.col("class.doc_id").alias("class_id"), "class_size", kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with their columns."""
    row = F.concat_ws(":", F.hex("key"), F.col("doc_id").cast("string")).alias("_key")
    kept = near_duplicate_classes(docs, similar).where("kept").select(row)
    own = F.concat_ws(":", F.upper(F.md5(F.concat_ws(" ", words(F.col("text"))))), F.col("doc_id").cast("string"))
    rows = docs.select(own.alias("_key"), F.struct("*").alias("row"))
    # Repeated rows have the same key; the join has already sorted them together.
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document, named by its smallest id."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size", "kept")
