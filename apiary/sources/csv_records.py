"""Records of CSV files on storage whose quoted cells may contain line breaks.

Spark reads a large file in splits, by lines, and a split may begin inside a quoted cell.
Whether it does follows from the number of quotes before it.  So a first pass measures every
split: its quotes, and the records that begin in it if it starts outside or inside a cell.
Running totals over the splits, which the Spark driver makes (one row for about 128 MB),
then tell each split its state and the number of its first record.  A second pass joins the
lines of each record; only records that cross a border between splits or batches are put
together by a shuffle.

A record that covers more than ``MAX_RECORD`` bytes of whole splits comes from a stray quote.
Only its beginning is kept, which is malformed and so ends in the quarantine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.operators.stats import lookup_join
from apiary.session import materialize
from apiary.sources import csv_lines as csv

MAX_RECORD = 1 << 28


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    columns = [F.col(f"_metadata.{c}") for c in ("file_path", "file_name", "file_block_start", "file_block_length")]
    return spark.read.text(paths, lineSep="\n").select(*columns, "value")


def _segments(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The lines of each split in a batch, with the parity of quotes before each line and whether it is blank."""
    path, start = batch.column(0), batch.column(2).to_numpy()
    new = np.flatnonzero((start[1:] != start[:-1]) | pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False)) + 1
    for low, high in zip([0, *new], [*new, len(start)]):
        part = batch.slice(low, high - low)
        lines = part.column(4)
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy())
        blank = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        yield part, np.concatenate([[0], quotes]) % 2, blank


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: parity of its quotes, records that begin in it in both states, and the file's header."""
    found: dict = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        for part, parity, blank in _segments(batch):
            key = tuple(part.column(k)[0].as_py() for k in range(4))
            s = found.setdefault(key, {"parity": 0, "outside": 0, "inside": 0, "header": None, "open": key[2] == 0})
            outside = (parity[:-1] ^ s["parity"]) == 0
            if s["open"]:
                at = 0 if s["header"] is not None else next(iter(np.flatnonzero(~blank)), len(blank))
                ends = np.flatnonzero((parity[at + 1 :] ^ s["parity"]) == 0)
                end = at + ends[0] + 1 if len(ends) else len(blank)
                text = part.column(4)[at:end].to_pylist()
                if text:
                    s["header"] = "\n".join([*([] if s["header"] is None else [s["header"]]), *text])
                s["open"] = not (text and len(ends))
            s["outside"] += int(np.count_nonzero(outside & ~blank))
            s["inside"] += int(np.count_nonzero(~outside & ~blank))
            s["parity"] ^= int(parity[-1])
    rows = [{**dict(zip(("file_path", "file_name", "start", "size"), key)), **s} for key, s in found.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in ("file_path", "file_name")] + [(c, pa.int64()) for c in ("start", "size", "parity", "outside", "inside")] + [("header", pa.string()), ("open", pa.bool_())]))


MEASURED = "file_path string, file_name string, start long, size long, parity long, outside long, inside long, header string, open boolean"


def _states(splits: list) -> tuple[dict, set]:
    """(inside, next record) at the start of each split, and the records that are too long to keep."""
    states, long, path = {}, set(), None
    for s in sorted(splits, key=lambda s: (s.file_path, s.start)):
        if s.file_path != path:
            path, inside, number, covered = s.file_path, 0, 0, 0
        states[path, s.start] = inside, number
        begun = s.inside if inside else s.outside
        covered = covered + s.size if inside and not begun else 0
        if covered > MAX_RECORD:
            long.add((path, number - 1))
        number += begun
        inside ^= s.parity
    return states, long


def _joined(states: dict, long: set):
    """The second pass: records, or pieces of records that cross a border."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict = {}
        for order, batch in enumerate(batches):
            if batch.num_rows == 0:
                continue
            for part, parity, blank in _segments(batch):
                path, start = part.column(0)[0].as_py(), part.column(2)[0].as_py()
                if (path, start) not in states:
                    raise RuntimeError(f"{path} was divided anew while it was read")
                inside, number = at.get((path, start), states[path, start])
                parity = parity ^ inside
                begins = (parity[:-1] == 0) & ~blank
                at[path, start] = int(parity[-1]), number + int(np.count_nonzero(begins))
                used = (parity[:-1] == 1) | begins
                record = (number - 1 + np.cumsum(begins))[used]
                if len(record) == 0:
                    continue
                first = np.flatnonzero(np.diff(record, prepend=record[0] - 1))
                lines = part.column(4).filter(pa.array(used))
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*first, len(record)], pa.int32()), lines), "\n")
                whole = np.ones(len(first), bool)
                whole[0] &= parity[0] == 0
                whole[-1] &= parity[-1] == 0
                record, keep = record[first], np.ones(len(first), bool)
                for k in {0, len(first) - 1}:
                    if (path, int(record[k])) in long:
                        whole[k], keep[k] = True, k > 0 or parity[0] == 0
                columns = [pa.repeat(path, len(first)), pa.repeat(part.column(1)[0], len(first)), pa.array(record), pa.repeat(start, len(first)), pa.repeat(order, len(first)), pa.array(whole), texts]
                yield pa.RecordBatch.from_arrays(columns, ["file_path", "file_name", "line_no", "start", "piece", "whole", "text"]).filter(pa.array(keep))

    return joined


def read_csv_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of the CSV files at ``paths``, with their file's header, ready for ``split_cells``.

    ``line_no`` numbers a file's records, the header being 0; blank lines between records
    are none.
    """
    measured = materialize(_lines(spark, paths).mapInArrow(_measured, MEASURED))
    states, long = _states(measured.drop("header", "file_name").collect())
    pieces = _lines(spark, paths).mapInArrow(_joined(states, long), "file_path string, file_name string, line_no long, start long, piece long, whole boolean, text string")
    key = ["file_path", "file_name", "line_no"]
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("start", "piece", "text"))), lambda p: p["text"])
    crossing = pieces.where("not whole").groupBy(*key).agg(F.array_join(ordered, "\n").alias("text"))
    records = pieces.where("whole").select(*key, "text").union(crossing).withColumn("text", csv.strip_cr(F.col("text")))
    headers = measured.where("start = 0 and header is not null")
    if headers.where("open").isEmpty():
        headers = headers.select("file_path", csv.strip_cr(F.col("header")).alias("header"))
    else:
        headers = records.where("line_no = 0").select("file_path", F.col("text").alias("header"))
    headers = headers.withColumn("header_cells", csv.unquote(csv.raw_cells(F.col("header"))))
    return lookup_join(records.where("line_no > 0"), headers, "file_path").withColumn("line", F.col("text")).drop("file_path")
