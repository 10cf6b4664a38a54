"""Splits, class distributions, samples and label metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import LABEL, ROW_ID, TEMPERATURE_SENSOR
from apiary.jobs.features import FEATURES_FIT_TRANSFORM_SQL, FIXED_BAND_FEATURES_SQL, fit_readings
from apiary.plans.fixed_band import fixed_band_features
from apiary.operators import evaluation as ev
from apiary.operators.split import assign_split, sample_rows
from apiary.sources.run_history import latest_successful_train, metrics_check
from apiary.session import new_run_dir
from apiary.sources.tables import read_table

# Largest-remainder quotas in exact integer arithmetic (validation total = ceil(n / 5)).
STRATIFIED_SPLIT_SQL = f"""WITH t AS ({FEATURES_FIT_TRANSFORM_SQL}),
c AS (SELECT size AS label, count(*) AS rows FROM t GROUP BY size),
tot AS (SELECT sum(rows) AS n, CAST(ceil(sum(rows) * 0.2::DECIMAL(18,4)) AS BIGINT) AS v FROM c),
q AS (SELECT c.label, c.rows, (tot.v * c.rows) // tot.n AS base, (tot.v * c.rows) % tot.n AS rem,
             tot.v - sum((tot.v * c.rows) // tot.n) OVER () AS extra,
             row_number() OVER (ORDER BY (tot.v * c.rows) % tot.n DESC, c.label) AS pos
      FROM c CROSS JOIN tot)
SELECT label, rows, base + CASE WHEN pos <= extra THEN 1 ELSE 0 END AS validation_rows,
       rows - base - CASE WHEN pos <= extra THEN 1 ELSE 0 END AS train_rows
FROM q"""


def training_split(spark: SparkSession, tables_dir: str, seed: int = 42, test_size: float = 0.2):
    """Row id, label and side of every row of the fitted training table, and the split sizes."""
    _, table = fit_readings(spark, tables_dir)
    split, sizes = assign_split(table, ROW_ID, LABEL, test_size=test_size, seed=seed, stratify=True)
    return kept_assignment(split.select(ROW_ID, LABEL, "split")), sizes


def kept_assignment(split: DataFrame) -> DataFrame:
    """Write the side of every row for later training, and read it back."""
    spark = split.sparkSession
    path = new_run_dir(spark, "split-assignment")
    split.write.parquet(path)
    return spark.read.schema(split.schema).parquet(path)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label and how many go to validation and train (seed 42, 20%)."""
    split, _ = training_split(spark, tables_dir)
    return split.groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    )


CLASS_DISTRIBUTION_SQL = f"""WITH s AS ({STRATIFIED_SPLIT_SQL}),
l AS (SELECT 'all' AS split, label, rows FROM s
      UNION ALL SELECT 'train', label, train_rows FROM s WHERE train_rows > 0
      UNION ALL SELECT 'validation', label, validation_rows FROM s WHERE validation_rows > 0)
SELECT split, label, rows, rows / sum(rows) OVER (PARTITION BY split) AS share FROM l"""


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per label for the whole training table and each split side."""
    split, _ = training_split(spark, tables_dir)
    sides = split.select(F.col("split"), F.col(LABEL).alias("label")).unionByName(
        split.select(F.lit("all").alias("split"), F.col(LABEL).alias("label"))
    )
    counts = sides.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql.window import Window

    # The window runs over the small per-(split, label) count table only.
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def sample_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five eval_readings rows drawn without replacement with seed 42."""
    df = read_table(spark, tables_dir, "eval_readings")
    return sample_rows(df, 5, 42, ROW_ID).select(ROW_ID, LABEL)


# ----------------------------------------------------------------------------- metrics
_RULE_ROWS = """p AS (
  SELECT size AS actual,
         CASE WHEN isnan(temperature_sensor) OR temperature_sensor IS NULL THEN 'L'
              WHEN temperature_sensor < 28 THEN 'S' WHEN temperature_sensor < 33 THEN 'M' ELSE 'L' END AS predicted
  FROM eval_readings WHERE size IS NOT NULL)"""

ACCURACY_SQL = f"""WITH {_RULE_ROWS}
SELECT count(*) AS rows, count(*) FILTER (WHERE actual = predicted) AS correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE actual = predicted)) / count(*) END AS accuracy
FROM p"""

F1_MACRO_SQL = f"""WITH {_RULE_ROWS},
labels AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p),
per AS (
  SELECT l.label,
         (SELECT count(*) FROM p WHERE actual = l.label AND predicted = l.label) AS tp,
         (SELECT count(*) FROM p WHERE actual = l.label) AS sup,
         (SELECT count(*) FROM p WHERE predicted = l.label) AS pred
  FROM labels l)
SELECT count(*) AS labels, avg(CASE WHEN sup + pred = 0 THEN 0 ELSE 2.0 * tp / (sup + pred) END) AS f1_macro FROM per"""

CONFUSION_MATRIX_SQL = f"""WITH {_RULE_ROWS},
classes AS (SELECT DISTINCT size AS label FROM readings WHERE size IS NOT NULL)
SELECT a.label AS actual, b.label AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = a.label AND p.predicted = b.label) AS n
FROM classes a CROSS JOIN classes b"""


def _rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "eval_readings").select(
        F.col(LABEL), ev.rule_prediction(F.col(TEMPERATURE_SENSOR)).alias("predicted")
    )
    return ev.confusion_counts(df, LABEL, "predicted")


def accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the fixed temperature rule on labelled eval_readings rows."""
    return ev.accuracy(_rule_counts(spark, tables_dir))


def f1_macro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro F1 of the fixed temperature rule over every label seen in actual or predicted."""
    return ev.f1_macro(_rule_counts(spark, tables_dir))


def trained_classes(readings: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct non-null labels of the training readings, as column ``label``."""
    return readings.where(F.col(label).isNotNull()).select(F.col(label).alias("label")).distinct()


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense counts of the fixed temperature rule over the trained classes."""
    classes = sorted(r["label"] for r in trained_classes(read_table(spark, tables_dir, "readings")).collect())
    return ev.confusion_matrix(_rule_counts(spark, tables_dir), classes)


# --------------------------------------------------------------------------- run history
RUN_HISTORY_LATEST_SQL = """WITH ok AS (SELECT * FROM training_runs WHERE run_kind = 'train' AND model_path IS NOT NULL)
SELECT run_timestamp, model_path, preprocessor_state_path, features_used,
       metrics.val_accuracy AS val_accuracy, metrics.val_f1_macro AS val_f1_macro
FROM ok WHERE run_timestamp = (SELECT max(run_timestamp) FROM ok)"""


def run_history_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest successful training run(s) in the run history."""
    return latest_successful_train(read_table(spark, tables_dir, "training_runs"))


def run_metrics_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged run's accuracy and macro F1 recomputed from its confusion counts."""
    return metrics_check(read_table(spark, tables_dir, "training_runs"))


RANDOM_SPLIT_SQL = f"""WITH t AS ({FIXED_BAND_FEATURES_SQL}),
c AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.2::DECIMAL(18,4)) AS BIGINT) AS v FROM t)
SELECT 'train' AS split, n - v AS rows FROM c
UNION ALL SELECT 'validation', v FROM c"""


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per side of the unstratified seed-42 split of the older recipe's table."""
    table = fixed_band_features(read_table(spark, tables_dir, "readings"))
    split, _ = assign_split(table, ROW_ID, None, test_size=0.2, seed=42, stratify=False)
    return kept_assignment(split.select(ROW_ID, "split")).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


# Accuracy and macro F1 recomputed from each stored row-major confusion array.
RUN_METRICS_CHECK_SQL = """WITH r AS (
  SELECT run_timestamp, run_kind, confusion, len(classes) AS k,
         CASE WHEN run_kind = 'train' THEN metrics.val_accuracy ELSE metrics.test_accuracy END AS stored_accuracy,
         CASE WHEN run_kind = 'train' THEN metrics.val_f1_macro ELSE metrics.test_f1_macro END AS stored_f1_macro
  FROM training_runs WHERE confusion IS NOT NULL AND metrics IS NOT NULL),
s AS (
  SELECT *,
         [confusion[i * k + i + 1] FOR i IN range(k)] AS diag,
         [list_sum(confusion[i * k + 1:(i + 1) * k]) FOR i IN range(k)] AS row_sum,
         [list_sum([confusion[r2 * k + j + 1] FOR r2 IN range(k)]) FOR j IN range(k)] AS col_sum
  FROM r),
m AS (
  SELECT *,
         list_sum(diag) / list_sum(confusion) AS accuracy,
         list_avg([2.0 * diag[i + 1] / (row_sum[i + 1] + col_sum[i + 1]) FOR i IN range(k)
                   IF row_sum[i + 1] + col_sum[i + 1] > 0]) AS f1_macro
  FROM s)
SELECT run_timestamp, run_kind, accuracy, f1_macro, stored_accuracy, stored_f1_macro,
       coalesce(abs(accuracy - stored_accuracy) <= 1e-9 AND abs(f1_macro - stored_f1_macro) <= 1e-9, false) AS consistent
FROM m"""
