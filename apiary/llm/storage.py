"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apiary.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once, write it under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files: a lost executor costs no recomputation, row values
    cannot change between two uses, and Spark knows the true size, so that it broadcasts
    a small table and never a large one.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
