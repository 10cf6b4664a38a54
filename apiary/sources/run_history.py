"""The run history: one appended row per training or evaluation run.

Stored as an append-only Parquet table, so concurrent writers never rewrite each
other's rows and readers see whole runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.operators.evaluation import matrix_metrics

HISTORY_SCHEMA = (
    "run_timestamp string, run_kind string, config_path string, model_path string, "
    "preprocessor_state_path string, features_used array<string>, "
    "hyperparameters struct<n_estimators:bigint, max_depth:bigint, min_samples_split:bigint, "
    "min_samples_leaf:bigint, random_state:bigint>, "
    "metrics struct<train_accuracy:double, val_accuracy:double, train_f1_macro:double, val_f1_macro:double, "
    "test_accuracy:double, test_f1_macro:double>, "
    "classes array<string>, confusion array<bigint>, importances array<double>"
)


def append_run(spark: SparkSession, history_path: str, run: dict) -> None:
    """Append one run (a dict with the history columns; missing ones are NULL)."""
    df = spark.createDataFrame([run], HISTORY_SCHEMA)
    df.write.mode("append").parquet(history_path)


def latest_successful_train(history: DataFrame) -> DataFrame:
    """Every row of the newest train run with a model (run timestamps sort as text)."""
    ok = history.where((F.col("run_kind") == "train") & F.col("model_path").isNotNull())
    newest = ok.agg(F.max("run_timestamp").alias("run_timestamp"))
    return ok.join(newest, on="run_timestamp", how="left_semi").select(
        "run_timestamp",
        "model_path",
        "preprocessor_state_path",
        "features_used",
        F.col("metrics.val_accuracy").alias("val_accuracy"),
        F.col("metrics.val_f1_macro").alias("val_f1_macro"),
    )


def metrics_check(history: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Recompute accuracy and macro F1 from stored confusion counts and compare."""
    rows = history.where(F.col("confusion").isNotNull() & F.col("metrics").isNotNull())
    k = F.size("classes")
    acc, f1 = matrix_metrics(F.col("confusion"), k)
    is_train = F.col("run_kind") == "train"
    stored_acc = F.when(is_train, F.col("metrics.val_accuracy")).otherwise(F.col("metrics.test_accuracy"))
    stored_f1 = F.when(is_train, F.col("metrics.val_f1_macro")).otherwise(F.col("metrics.test_f1_macro"))
    out = rows.select(
        "run_timestamp",
        "run_kind",
        acc.alias("accuracy"),
        f1.alias("f1_macro"),
        stored_acc.alias("stored_accuracy"),
        stored_f1.alias("stored_f1_macro"),
    )
    agree = (F.abs(F.col("accuracy") - F.col("stored_accuracy")) <= tolerance) & (
        F.abs(F.col("f1_macro") - F.col("stored_f1_macro")) <= tolerance
    )
    return out.withColumn("consistent", F.coalesce(agree, F.lit(False)))
