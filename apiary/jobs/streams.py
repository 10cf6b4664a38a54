"""Streaming jobs run to completion over the tables as they stand (``availableNow``).

Each job streams a table's Parquet files through its sink and returns the committed
output read back as a table.  Progress and output live in a fresh folder under
``spark.checkpoint.dir``; run the same functions from ``apiary.streaming`` with a fixed
folder to resume a stopped stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apiary.jobs.ingest import CSV_INGEST_SQL
from apiary.jobs.model import _model_for_readings
from apiary.session import new_run_dir
from apiary.sources.tables import read_table_stream
from apiary.streaming.csv_files import read_committed, start_csv_stream
from apiary.streaming.records import read_records, start_record_stream
from apiary.streaming.scoring import read_scored, start_score_stream


# The stream's final output is the batch ingestion of the whole table.
CSV_STREAM_INGEST_SQL = CSV_INGEST_SQL


def csv_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from CSV lines streamed as their table's files arrive, exactly once."""
    run = new_run_dir(spark, "csv-stream")
    lines = read_table_stream(spark, tables_dir, "reading_lines")
    start_csv_stream(lines, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_committed(spark, f"{run}/out", "readings")


def record_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests validated as a stream into accepted and rejected sinks."""
    run = new_run_dir(spark, "record-stream")
    requests = read_table_stream(spark, tables_dir, "score_requests")
    start_record_stream(requests, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_records(spark, f"{run}/out")


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests scored as a stream with the newest model, exactly once."""
    root, version = _model_for_readings(spark, tables_dir)
    run = new_run_dir(spark, "score-stream")
    requests = read_table_stream(spark, tables_dir, "score_requests")
    _, queries = start_score_stream(spark, requests, root, f"{run}/out", f"{run}/checkpoint", version=version)
    for q in queries:
        q.awaitTermination()
    return read_scored(spark, f"{run}/out")
