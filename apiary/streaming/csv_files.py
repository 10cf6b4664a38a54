"""Ingest raw CSV files as they arrive, each exactly once, resuming after a stop.

The stream's rows are CSV lines (file_name, line_no, line).  A file's lines may arrive in
any order and over several micro-batches: headers are kept in a table beside the output,
and lines whose header has not arrived wait in another until it does.

Exactly-once without deleting anything: each micro-batch writes its tables into a fresh
attempt folder, then appends ``(batch_id, attempt)`` to a commit table.  A replayed batch
that already committed is skipped; an attempt that died before committing is never read.
:func:`read_committed` returns only rows of committed attempts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apiary.streaming.triggers import with_trigger

from apiary.sources import csv_lines as csv
from apiary.sources.fs import exists


_LINES = "file_name string, line_no bigint, line string"
_TAGS = "batch_id bigint, attempt string"


def _commits(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/commits"
    return spark.read.schema(_TAGS).parquet(path) if exists(spark, path) else spark.createDataFrame([], _TAGS)


def _kept_lines(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Committed rows of 'headers' or 'waiting', with their batch."""
    path = f"{out_dir}/{table}"
    if not exists(spark, path):
        return spark.createDataFrame([], f"{_LINES}, {_TAGS}")
    rows = spark.read.schema(f"{_LINES}, {_TAGS}").parquet(path)
    return rows.join(_commits(spark, out_dir), ["batch_id", "attempt"], "left_semi").select(rows.columns)


def write_batch(out_dir: str):
    """A ``foreachBatch`` function writing one parsed micro-batch under ``out_dir``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _commits(spark, out_dir).where(F.col("batch_id") == batch_id).count():
            return
        batch = batch.select("file_name", F.col("line_no").cast("bigint"), "line")
        earlier = _kept_lines(spark, out_dir, "headers").select(batch.columns)
        waiting = _kept_lines(spark, out_dir, "waiting").where(F.col("batch_id") == batch_id - 1).select(batch.columns)
        headers = batch.where("line_no = 1")
        known = headers.union(earlier).select("file_name").distinct()
        lines = batch.union(waiting)
        ready = lines.join(known, "file_name", "left_semi").union(earlier.join(lines, "file_name", "left_semi"))
        tag = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(uuid.uuid4().hex)}
        parsed = csv.parse_lines(ready).persist()
        try:
            accepted, rejected = csv.split_parsed(parsed)
            waiting = lines.join(known, "file_name", "left_anti")
            for table, rows in {"readings": accepted, "quarantine": rejected, "headers": headers, "waiting": waiting}.items():
                rows.withColumns(tag).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{out_dir}/{table}")
        finally:
            parsed.unpersist()
        spark.range(1).select(*[c.alias(name) for name, c in tag.items()]).coalesce(1).write.mode("append").parquet(f"{out_dir}/commits")

    return run


def start_csv_stream(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start ingesting a stream of CSV lines into ``out_dir`` (readings and quarantine)."""
    writer = lines.writeStream.foreachBatch(write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = with_trigger(writer, available_now, processing_time)
    return writer.start()


def read_committed(spark: SparkSession, out_dir: str, table: str = "readings") -> DataFrame:
    """Rows of ``table`` ('readings' or 'quarantine') from committed attempts only.

    The quarantine also shows the lines that still wait for their file's header.
    """
    commits = _commits(spark, out_dir)
    rows = spark.read.parquet(f"{out_dir}/{table}").join(commits, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
    if table != "quarantine":
        return rows
    last = commits.agg(F.max("batch_id")).first()[0]
    waiting = _kept_lines(spark, out_dir, "waiting").where(F.col("batch_id") == last)
    return rows.unionByName(csv.split_parsed(csv.parse_lines(waiting))[1])
