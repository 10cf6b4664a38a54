"""Evaluate a saved model on many delivered CSV files at once, each as a batch of its own.

All files are parsed, transformed and predicted in one plan.  What depends on a batch, the
means for gaps that the training readings did not have, is computed per file and joined
back.  Files without a label column, or without any usable record, get a row without metrics.

Under ``<output>/<stamp>`` lie the typed readings and the quarantine, gaps and range
violations by file and column, and metrics and confusion counts by file, with the model's
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import TrainSettings, settings_from_config
from apiary.functions.columns import outside
from apiary.operators import evaluation as ev
from apiary.operators.quality import MissingColumnsError
from apiary.plans.evaluate import load_version
from apiary.session import spread
from apiary.sources import csv_lines as csv
from apiary.sources import model_store as store

ACTUAL = "__actual"


def check_headers(headers: DataFrame, required: list[str]) -> None:
    """Raise :class:`MissingColumnsError` if any file lacks a required column, naming some of them."""
    absent = F.array_except(F.array(*[F.lit(c) for c in required]).cast("array<string>"), F.coalesce("header_cells", F.array().cast("array<string>")))
    bad = headers.select("file_name", absent.alias("absent")).where(F.size("absent") > 0).orderBy("file_name").limit(5).collect()
    if bad:
        raise MissingColumnsError("missing required columns: " + "; ".join(f"{r.file_name}: {', '.join(r.absent)}" for r in bad))


def quality_report(readings: DataFrame, settings: TrainSettings) -> DataFrame:
    """(file_name, column_name, nulls, violations) for every file and column with either."""
    rules = {c: (lo, hi) for c, lo, hi in settings.range_rules}
    columns = [c for c in readings.columns if c not in ("file_name", "line_no")]
    violations = lambda c: F.count_if(outside(F.col(c), *rules[c])) if c in rules else F.lit(0).cast("long")
    nulls = lambda c: F.count_if(F.col(c).isNull()) if settings.report_nulls else F.lit(0).cast("long")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), nulls(c).alias("nulls"), violations(c).alias("violations")) for c in columns])
    return readings.groupBy("file_name").agg(cells.alias("cells")).select("file_name", F.inline("cells")).where("nulls > 0 or violations > 0")


def evaluate_files(spark: SparkSession, files: DataFrame, root: str, version: str | None = None, settings: TrainSettings | None = None, output: str | None = None) -> DataFrame:
    """One row per file (file_name, content).

    Returns file_name, labelled, records_accepted, records_evaluated, test_accuracy and
    test_f1_macro.  ``output`` defaults to the model version's folder.
    """
    s = settings or TrainSettings()
    label = s.features.label
    version, state, model, _ = load_version(spark, root, version)
    out = f"{(output or store.version_dir(root, version) + '/file-evaluations').rstrip('/')}/{store.new_version()}"
    headers = csv.file_headers(files)
    if s.required_columns:
        check_headers(headers, [c for c in s.required_columns if c != label])
    readings = spark.read.parquet(csv.write_parsed(csv.parse_files(spread(files)), out)[0])
    if s.report_nulls or s.range_rules:
        quality_report(readings, s).write.parquet(f"{out}/quality")

    rows = readings.withColumn(ACTUAL, F.col(label)).drop(label)
    predicted = model.predict(state.transform(rows, keep=("file_name", ACTUAL), batch="file_name"))
    counts = predicted.groupBy("file_name", F.col(ACTUAL).alias("actual"), "predicted").agg(F.count("*").alias("n"))
    counts.write.parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    known = F.array(*[F.lit(c) for c in model.classes])
    counts.where(F.array_contains(known, F.col("actual"))).withColumn("model_version", F.lit(version)).write.parquet(f"{out}/confusion")

    accepted = counts.groupBy("file_name").agg(F.sum("n").alias("accepted"))
    found = headers.join(accepted, "file_name", "left").join(ev.metrics_by(counts.where("actual is not null"), "file_name"), "file_name", "left")
    result = found.select(
        "file_name", F.coalesce(F.array_contains("header_cells", label), F.lit(False)).alias("labelled"),
        F.coalesce("accepted", F.lit(0)).alias("records_accepted"), F.coalesce("rows", F.lit(0)).alias("records_evaluated"),
        F.col("accuracy").alias("test_accuracy"), F.col("f1_macro").alias("test_f1_macro"))
    result.withColumn("model_version", F.lit(version)).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").drop("model_version")


def evaluate_files_from_config(spark: SparkSession, config: dict, files: DataFrame, root: str, version: str | None = None) -> DataFrame:
    """:func:`evaluate_files` with the rules, label column and ``evaluation.metrics_path`` of a configuration."""
    output = (config.get("evaluation") or {}).get("metrics_path")
    return evaluate_files(spark, files, root, version, settings_from_config(config), output)
