"""Validate scoring requests as they arrive, routing accepted and rejected rows apart.

Parsing is stateless per row, so the stream feeds Spark's file sink directly; the sink
commits each micro-batch atomically through its metadata log, which gives exactly-once
output across restarts.  Output is partitioned by ``accepted``, so accepted and rejected
rows land in separate folders of the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apiary.streaming.triggers import with_trigger

from apiary.config import RECORD_FIELDS
from apiary.sources.records import parse_records

OUTPUT_COLUMNS = ("request_id", "received_at", "accepted", "error", *RECORD_FIELDS)


def start_record_stream(
    requests: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start validating a stream of (request_id, received_at, body) rows into ``out_dir``."""
    parsed = parse_records(requests, keep=("request_id", "received_at"))
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("accepted")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = with_trigger(writer, available_now, processing_time)
    return writer.start(out_dir)


def read_records(spark: SparkSession, out_dir: str, accepted: bool | None = None) -> DataFrame:
    """The committed output (optionally only accepted or rejected rows), in contract column order."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(out_dir).withColumn("accepted", F.col("accepted").cast("boolean"))
    if accepted is not None:
        df = df.where(F.col("accepted") == F.lit(accepted))
    return df.select(*OUTPUT_COLUMNS)
