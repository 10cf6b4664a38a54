"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Documents and the virtual nodes of every shard lie on a ring.  A document belongs to the
next virtual node clockwise; if that shard is full, it goes on to the next one that has
room.  The bound is the exact share of each shard, so row counts differ by one at most,
while most documents stay where they were when a shard is added.

The ring has a fixed number of cells, and all that the Spark driver sees is one row count
per cell.  Documents are then numbered within their cell, never within a whole shard.

Defined results: a NULL text counts as empty; documents with equal or NULL ids are placed
by their text as well; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

CELLS = 1 << 14
VIRTUAL_NODES = 128
SHARDS = 8


def _ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order."""
    return sorted((zlib.crc32(f"shard {s} node {v}".encode()) % CELLS, s) for s in range(shards) for v in range(VIRTUAL_NODES))


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of all cells: (cell, first, last, shard, slot of the first).

    ``first`` and ``last`` number the rows within the cell, both included.
    """
    total, ring = sum(counts.values()), _ring(shards)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, placed, node = [0] * shards, [], 0
    for cell in sorted(counts):
        while node < len(ring) and ring[node][0] < cell:
            node += 1
        at, first = node, 0
        while first < counts[cell]:
            shard = ring[at % len(ring)][1]
            take = min(counts[cell] - first, room[shard] - used[shard])
            if take:
                placed.append((cell, first, first + take - 1, shard, used[shard]))
                used[shard] += take
                first += take
            at += 1
    return placed


def bounded_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document (doc_id, text): doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus one.  ``slot`` numbers the rows of a shard
    from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64("doc_id", text)
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place"))
    rows = stored(rows.withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int")), "shard-rows")
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # CELLS rows at most
    kind = "array<struct<cell:int,first:bigint,last:bigint,shard:int,start:bigint>>"
    names = ("cell", "first", "last", "shard", "start")
    placed = json.dumps([dict(zip(names, p)) for p in fill_shards(counts, shards)])
    placed = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(placed), kind)))
    number = F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32")) - 1
    rows = rows.withColumn("number", number).join(F.broadcast(placed), "cell")
    rows = rows.where(F.col("number").between(F.col("first"), F.col("last")))
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with row counts one apart at most."""
    rows = bounded_shards(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
