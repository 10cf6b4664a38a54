"""Groups of equal texts, found through counting quotient filters.

Texts are equal when they agree after removing all white space.  Each partition puts the
64-bit fingerprints of its texts into counting quotient filters: the high bits (quotient)
name a slot, and the low bits (remainder) are kept in the slot's run, sorted, each with its
count.  Filters of all partitions are merged in order of slot and remainder, without loss.
Fingerprints counted once belong to unique texts; texts of the others are grouped by all
their bytes.

A filter covers one range of fingerprints.  There are as many ranges as it takes for a merged
filter to hold about ``FILTER_SIZE`` fingerprints.

Defined results: a NULL text counts as empty, and empty texts are equal; of equal texts the
one with the most characters stays, then the smallest id (NULL last); of repeated rows one
stays; extra columns are ignored or kept as they are; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.llm.text import SPACES
from apiary.sources.tables import read_table

FILTER_SIZE = 1 << 22
NAMES = ["part", "slots", "used", "ends", "remainders", "counts"]


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


@dataclass
class QuotientFilter:
    """Different numbers below ``2 ** bits``, each with a count.

    A number's quotient, its first ``slots`` bits, is not stored.  ``used`` has a bit for every
    quotient that occurs, and ``ends`` one for every remainder that is the last of its run.
    """

    bits: int
    slots: int
    used: np.ndarray
    ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, numbers: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """From numbers in any order; counts of equal ones add up.  There is about a slot for each."""
        order = np.argsort(numbers, kind="stable")
        numbers, counts = numbers[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])[: len(numbers)])
        numbers, counts = numbers[first], np.add.reduceat(counts, first) if len(first) else counts
        slots = min(len(numbers).bit_length(), bits - 1)
        low = np.uint64(bits - slots)
        quotients = (numbers >> low).astype(np.int64)
        used = np.zeros(1 << slots, bool)
        used[quotients] = True
        ends = np.concatenate([quotients[1:] != quotients[:-1], [True]])[: len(numbers)]
        return cls(bits, slots, np.packbits(used), np.packbits(ends), numbers & ((np.uint64(1) << low) - np.uint64(1)), counts)

    def numbers(self) -> np.ndarray:
        """All numbers in order: the n-th run belongs to the n-th used slot."""
        ends = np.unpackbits(self.ends, count=len(self.remainders)).astype(np.int64)
        quotients = np.flatnonzero(np.unpackbits(self.used))[np.cumsum(ends) - ends]
        return (quotients.astype(np.uint64) << np.uint64(self.bits - self.slots)) | self.remainders

    @staticmethod
    def merge(filters: list[QuotientFilter]) -> QuotientFilter:
        """The sorted numbers of all filters, merged, with their counts added."""
        numbers, counts = (np.concatenate(x) for x in ([f.numbers() for f in filters], [f.counts for f in filters]))
        return QuotientFilter.build(numbers, counts, filters[0].bits)


def repeated_fingerprints(prints: DataFrame, filter_size: int = FILTER_SIZE) -> DataFrame:
    """The values of ``print`` (long) that occur more than once."""
    parts = (prints.count() // filter_size).bit_length()
    bits = 64 - parts

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate([np.empty(0, np.uint64), *(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches)])
        found.sort()
        part = (found >> np.uint64(bits - 1) >> np.uint64(1)).astype(np.int64)
        for k in np.unique(part):
            low, high = np.searchsorted(part, [k, k + 1])
            numbers = found[low:high] & np.uint64((1 << bits) - 1)
            f = QuotientFilter.build(numbers, np.ones(len(numbers), np.int64), bits)
            columns = [pa.array([int(k)]), pa.array([f.slots]), *(pa.array([x.tobytes()], pa.binary()) for x in (f.used, f.ends, f.remainders, f.counts))]
            yield pa.RecordBatch.from_arrays(columns, NAMES)

    def merged(table: pa.Table) -> pa.Table:
        kinds = (np.uint8, np.uint8, np.uint64, np.int64)
        filters = [QuotientFilter(bits, row["slots"], *(np.frombuffer(row[c], kind) for c, kind in zip(NAMES[2:], kinds))) for row in table.to_pylist()]
        whole = QuotientFilter.merge(filters)
        high = np.uint64(table.column("part")[0].as_py()) << np.uint64(bits - 1) << np.uint64(1)
        return pa.table({"print": (whole.numbers()[whole.counts > 1] | high).view(np.int64)})

    filters = prints.select("print").mapInArrow(filled, "part long, slots long, used binary, ends binary, remainders binary, counts binary")
    return filters.groupBy("part").applyInArrow(merged, "print long")


def equal_texts(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, chars, text_sha256, keep_id, group_size, kept."""
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), _bare(F.col("text")).alias("bare"))
    rows = rows.withColumns({"print": F.xxhash64("bare"), "digest": F.unhex(F.sha2("bare", 256)), "row": F.monotonically_increasing_id()})
    rows = stored(rows, "equal-texts")

    # Texts whose fingerprint occurs again are compared whole.
    first = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    again = rows.join(stored(repeated_fingerprints(rows), "equal-prints"), "print", "left_semi")
    groups = again.groupBy("digest", "bare").agg(F.min(first).alias("best"), F.count("*").alias("size")).where("size > 1")
    found = rows.drop("bare", "print").join(groups.drop("bare"), "digest", "left")
    alone = F.col("best").isNull()
    return found.select(
        "doc_id", "chars", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"), (alone | (F.col("row") == F.col("best.row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def _row_key(digest: Column, chars: Column) -> Column:
    return F.concat_ws(":", digest, chars.cast("string"), F.col("doc_id").cast("string"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with their columns."""
    kept = equal_texts(docs).where("kept").select(_row_key(F.col("text_sha256"), F.col("chars")).alias("_key"))
    own = _row_key(F.sha2(_bare(F.col("text")), 256), F.length(F.coalesce("text", F.lit(""))))
    rows = docs.select(own.alias("_key"), F.struct("*").alias("row"))
    # Repeated rows have the same key; the join has already sorted them together.
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    rows = equal_texts(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
