"""Periodic runs of words: stretches that repeat a pattern of words over and over.

A run is a stretch of at least ``MIN_LENGTH`` words, and at least twice its smallest period,
in which words one period apart are equal and which no neighbouring word extends.

Method: seed and extend along diagonals, where a diagonal is a lag between two places of
one document.  A run of period q and length n agrees with itself over n - q words at lag q,
which is at least max(MIN_LENGTH - q, q).  So an index of short word sequences (k-grams),
taken at every few words, meets every such overlap.  The longer the lag, the longer the
k-gram and the distance between seeds, so that even a text of one single word gives a number
of seeds in proportion to its length, times the logarithm.  At every lag, a table of how far
earlier seeds have reached suppresses seeds of a stretch that is known already; the others
are extended to both sides.  Of all lags that give the same stretch, the smallest is its
period.

Extension compares k-grams of 1, 2, 4, ... words by their rank, which is exact.  Documents
without two equal k-grams of the smallest overlap have no run and are passed on at once.
Documents are independent, so nothing is shuffled.

Defined results: a NULL or empty text has no words, no runs and an empty collapsed text;
repeated rows give a row each; extra columns are ignored; an empty table gives no rows.  One
document must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_LENGTH = 12
WORDS_AT_ONCE = 1 << 19
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def smallest_overlap(first: int, last: int, min_length: int) -> int:
    """The fewest words over which a run agrees with itself at a lag from ``first`` to ``last``."""
    return max(first, min_length - last, (min_length + 1) // 2)


def rank_grams(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the sequences of 1, 2, 4, ... words at every place, while some sequence repeats.

    Equal sequences have equal ranks; ``words`` must be ranks from 0 themselves.
    """
    ranks, size = [words.astype(np.int64)], 1
    while len(words) > 2 * size:
        last = ranks[-1]
        found, rank = np.unique(last[:-size] * (last.max() + 1) + last[size:], return_inverse=True)
        if len(found) == len(rank):
            break
        ranks.append(rank)
        size *= 2
    return ranks


def _agreement(ranks: list[np.ndarray], at: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``at`` and ``other`` on, to the right (1) or the left (-1)."""
    length = np.zeros(len(at), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank, size = ranks[level], 1 << level
        a, b = (at + length, other + length) if step > 0 else (at - length - size, other - length - size)
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(rank))
        equal = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
        length += equal * size
    return length


def _seeds(rank: np.ndarray, first: int, last: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at every ``distance`` words, with the lags in a range at which their k-gram stands again."""
    size = len(rank) + 1
    at = np.arange(0, len(rank), distance)
    at = at[np.bincount(rank)[rank[at]] > 1]
    places = np.sort(rank * size + np.arange(len(rank)))
    low = np.searchsorted(places, rank[at] * size + np.minimum(at + first, len(rank)))
    high = np.searchsorted(places, rank[at] * size + np.minimum(at + last, len(rank)), "right")
    count = np.maximum(high - low, 0)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(at, count)
    return at, places[np.repeat(low, count) + number] % size - at


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, ordered by start and period.

    ``words`` are numbers from 0.  Several documents may stand in a row if they have no
    number in common; ``longest`` is then the length of the longest.
    """
    ranks, found = rank_grams(words), []
    first = 1
    while first <= longest // 2:
        last = 2 * first - 1
        overlap = smallest_overlap(first, last, min_length)
        level = max(2 * overlap // 3, 1).bit_length() - 1
        if level >= len(ranks):
            break
        at, lag = _seeds(ranks[level], first, last, overlap - (1 << level) + 1)
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        right = _agreement(ranks, at, at + lag, 1)
        # The table of each lag's furthest covered place, as a running maximum.
        own = lag * (len(words) + 1)
        covered = np.maximum.accumulate(np.concatenate([[0], own + at + right]))[:-1]
        new = own + at >= covered
        at, lag, right = at[new], lag[new], right[new]
        start = at - _agreement(ranks, at, at + lag, -1)
        found.append((start, at + right + lag - start, lag))
        first = last + 1
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, lag = (np.concatenate(x) for x in zip(*found))
    long = length >= np.maximum(min_length, 2 * lag)
    start, length, lag = start[long], length[long], lag[long]
    order = np.lexsort((lag, length, start))
    start, length, lag = start[order], length[order], lag[order]
    smallest = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(length) != 0)])[: len(start)]
    start, length, lag = start[smallest], length[smallest], lag[smallest]
    order = np.lexsort((lag, start))
    return start[order], length[order], lag[order]


def _may_repeat(words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether each document has two k-grams of ``size`` words with equal hashes."""
    if len(words) < size:
        return np.zeros(len(ends), bool)
    multipliers = np.random.default_rng(1).integers(1, 2**63, size, np.uint64) | np.uint64(1)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    hashes = sum(mixed[k : len(words) - size + 1 + k] * multipliers[k] for k in range(size))
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(ends), bool)
    found[np.searchsorted(ends, order[same], "right")] = True
    return found


def runs_of_texts(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> list[tuple[list[dict], list[bytes]]]:
    """For each text, given as words: its runs and the words that are left without repetitions."""
    numbers, total = [], 0
    for words in texts:
        seen: dict = {}
        numbers.append(np.array([seen.setdefault(w, len(seen)) for w in words], np.int64) + total)
        total += len(seen)
    ends = np.cumsum([len(t) for t in texts])
    result: list[tuple[list[dict], list[bytes]]] = [([], words) for words in texts]
    some = np.flatnonzero(_may_repeat(np.concatenate(numbers), ends, smallest_overlap(1, min_length, min_length)))
    if len(some) == 0:
        return result
    joined = np.unique(np.concatenate([numbers[k] for k in some]), return_inverse=True)[1]
    lengths = np.array([len(texts[k]) for k in some])
    ends = np.cumsum(lengths)
    start, length, period = find_runs(joined, int(lengths.max()), min_length)
    change = np.bincount(start + period, minlength=len(joined) + 1) - np.bincount(start + length, minlength=len(joined) + 1)
    left = np.cumsum(change)[:-1] == 0
    bounds = np.searchsorted(start, np.concatenate([[0], ends]))
    for k, end, low, high in zip(some, ends, bounds, bounds[1:]):
        if low < high:
            begin = end - len(texts[k])
            runs = [{"start": s - begin, "length": n, "period": p} for s, n, p in zip(start[low:high].tolist(), length[low:high].tolist(), period[low:high].tolist())]
            result[k] = runs, [texts[k][i] for i in np.flatnonzero(left[begin:end])]
    return result


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document (doc_id, text): doc_id, runs and collapsed.

    ``runs`` holds the start, length and period of each run, in words from 0, ordered by
    start and period.  ``collapsed`` is the text with only the first period of each run, its
    words joined by single spaces.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list, texts: list) -> pa.RecordBatch:
            found = runs_of_texts(texts, min_length)
            columns = [pa.array(ids, kind), pa.array([f[0] for f in found], pa.list_(RUN)), pa.array([b" ".join(f[1]) for f in found], pa.binary()).cast(pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

        ids, texts, size = [], [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield result(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield result(ids, texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
