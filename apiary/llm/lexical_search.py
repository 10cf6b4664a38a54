"""Ranked search: for every item of a query set, the documents that match its terms best.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
lower-cased.  A document's score adds, for each different term of the item, the term's
weight (its rarity among documents) times its saturated frequency in the document, which is
damped for long documents.  All but the logarithm is whole-number arithmetic.

The documents are read once, and of each only the counts of terms that items ask for are
kept.  From these, every task builds an inverted index of its share of documents (a shard),
in lists of compressed blocks, and answers all items by Block-Max MaxScore: lists whose
highest scores together cannot reach the k-th best document so far need no search of their
own.  A document found in the other lists is looked up in them only while the highest score
of the block that it would be in can still lift it, and only such blocks are decompressed.
The best documents of all shards are merged; a shard gives at most k for an item.

Items are taken in blocks of at most ``MAX_TERMS`` terms, so what tasks receive has a bound.

Defined results: a NULL text has no terms, and an item or document without terms matches
nothing; repeated documents are ranked each, and so are repeated items; ids that are NULL
come last among equal scores; extra columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

BEST = 50
MAX_TERMS = 1_000_000
POSTINGS_AT_ONCE = 1 << 23  # a shard's size, about
BLOCK = 64
WINDOW = 1 << 12  # documents that are scored at once
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(FOLD).split()


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's terms, and how often it holds those with a number."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = known.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_buffer().to_pybytes()) if text.is_valid else []
                term, count = np.unique(np.fromiter(map(look_up, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                sizes.append(len(words))
                found.append(term[term >= 0])
                counts.append(count[term >= 0].astype(np.int32))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(counts, kind)], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def _holders(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each numbered term."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size, np.int64)
        for batch in batches:
            holders += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holders[some])], ["term", "docs"])

    holders = np.zeros(size, np.int64)
    for term, docs in counted.select("terms").mapInArrow(added, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        holders[term] = docs
    return holders


class PostingList:
    """The documents that hold a term, in blocks: gaps between documents, and counts, in few bytes.

    Only a block's first document and its highest saturated frequency can be read directly.
    """

    def __init__(self, docs: np.ndarray, counts: np.ndarray, damping: np.ndarray):
        fill = -len(docs) % BLOCK
        docs = np.concatenate([docs, np.repeat(docs[-1:], fill)])
        counts = np.concatenate([counts, np.zeros(fill, counts.dtype)])
        gaps = np.diff(docs, prepend=docs[:1]).reshape(-1, BLOCK)
        gaps[:, 0] = 0
        self.first = docs[::BLOCK].copy()
        self.gaps = gaps.astype(np.min_scalar_type(gaps.max()))
        self.counts = counts.reshape(-1, BLOCK).astype(np.min_scalar_type(counts.max()))
        self.highest = saturated(counts, damping[docs]).reshape(-1, BLOCK).max(1)

    def read(self, blocks: np.ndarray | slice, damping: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and saturated frequencies of some blocks; those added to fill a block have none."""
        docs = (self.first[blocks][:, None] + np.cumsum(self.gaps[blocks], 1, np.int64)).ravel()
        return docs, saturated(self.counts[blocks].ravel().astype(np.int64), damping[docs])


def saturated(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 20 * damping)


def search(lists: list[tuple[int, PostingList]], damping: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents, and their scores, for the weighted lists of an item's terms.

    Of equal scores the smaller document counts more.
    """
    lists = sorted(lists, key=lambda x: x[0] * int(x[1].highest.max()))
    bounds = np.cumsum([0] + [w * int(p.highest.max()) for w, p in lists])
    docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low in range(0, len(damping), WINDOW):
        high = min(low + WINDOW, len(damping))
        spare = int(np.searchsorted(bounds, least, "right")) - 1  # lists that together can't reach the least score
        sums = np.zeros(high - low, np.int64)
        for weight, postings in lists[spare:]:
            blocks = slice(max(int(np.searchsorted(postings.first, low, "right")) - 1, 0), int(np.searchsorted(postings.first, high)))
            if blocks.start < blocks.stop:
                found, value = postings.read(blocks, damping)
                inside = (found >= low) & (found < high) & (value > 0)
                sums[found[inside] - low] += weight * value[inside]
        near = np.flatnonzero(sums)
        sums, near = sums[near], near + low
        for k in range(spare - 1, -1, -1):
            weight, postings = lists[k]
            block = np.searchsorted(postings.first, near, "right") - 1
            reach = np.where(block >= 0, weight * postings.highest[block], 0)
            able = sums + reach + bounds[k] > least
            near, sums, block = near[able], sums[able], block[able]
            if len(near) == 0:
                break
            found, value = postings.read(np.unique(block[block >= 0]), damping)
            found, value = found[value > 0], value[value > 0]
            if len(found):
                place = np.minimum(np.searchsorted(found, near), len(found) - 1)
                sums = sums + np.where(found[place] == near, weight * value[place], 0)
        docs, scores = np.concatenate([docs, near[sums > least]]), np.concatenate([scores, sums[sums > least]])
        if len(docs) > best:
            top = np.lexsort((docs, -scores))[:best]
            docs, scores = docs[top], scores[top]
        if len(docs) == best:
            least = int(scores.min())
    return docs, scores


def _searched(counted: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every shard for each numbered item."""
    known = counted.sparkSession.sparkContext.broadcast((items, weights))

    def answers(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending")]))
        sizes, found, counts = (table.column(c).combine_chunks() for c in ("n", "terms", "counts"))
        damping = 50 + 50 * sizes.to_numpy() * n_docs // n_terms
        number, term, count = pc.list_parent_indices(found).to_numpy(), found.flatten().to_numpy(), counts.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        number, term, count = number[order].astype(np.int64), term[order], count[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        index = {int(term[a]): PostingList(number[a:b], count[a:b], damping) for a, b in zip(starts, [*starts[1:], len(term)])}
        asked, weights = known.value
        results = [(item, *search([(int(weights[t]), index[t]) for t in wanted if t in index and weights[t] > 0], damping, best)) for item, wanted in asked]
        docs = np.concatenate([docs for _, docs, _ in results])
        item = np.repeat([item for item, _, _ in results], [len(docs) for _, docs, _ in results])
        ids = table.column("doc_id").combine_chunks().take(pa.array(docs))
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), ids, pa.array(np.concatenate([s for _, _, s in results]))], ["item", "doc_id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            if batch.num_rows:
                shard.append(batch)
                size += len(batch.column(2).flatten()) + batch.num_rows
            if size >= POSTINGS_AT_ONCE:
                yield answers(shard)
                shard, size = [], 0
        if shard:
            yield answers(shard)

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(searched, f"item long, doc_id {kind}, score long")


def ranked_documents(items: DataFrame, docs: DataFrame, best: int = BEST, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``best`` documents (doc_id, text) with a score above 0 for every item (item_id, text).

    Returns item_id, rank from 1, doc_id and score; of equal scores the smaller id comes first.
    """
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "search-items")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).collect()[0][0] // 2
    blocks = size // max_terms + 1
    found = [_answer_block(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), docs, best) for b in range(blocks)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _answer_block(items: DataFrame, docs: DataFrame, best: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    asked = []
    for item, text in items.select("item", "text").collect():
        asked.append((item, [numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(text))]))
    counted = stored(_counted(docs, numbers), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).collect()[0]
    holders = _holders(counted, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    return _searched(counted.where(F.size("terms") > 0), asked, weights, n_docs, max(n_terms, 1), best)


def item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
