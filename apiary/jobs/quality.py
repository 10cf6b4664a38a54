"""Validation reports, fingerprints, label audits and row filters over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import KEY, LABEL, RANGE_RULES, READING_COLUMNS, REQUIRED_COLUMNS, ROW_ID
from apiary.functions.columns import nan_to_null
from apiary.operators import quality as q
from apiary.session import new_run_dir
from apiary.sources.tables import read_table

REQUIRED_COLUMNS_SQL = """WITH rules(position, column_name) AS (VALUES
  (1, 'sensor_id'), (2, 'timestamp'), (3, 'temperature_sensor'), (4, 'temperature_gateway'), (5, 'size')),
cols AS (
  SELECT 'readings' AS table_name, column_name FROM (DESCRIBE readings)
  UNION ALL SELECT 'eval_readings', column_name FROM (DESCRIBE eval_readings))
SELECT t.table_name, CAST(r.position AS INTEGER) AS position, r.column_name,
       EXISTS (SELECT 1 FROM cols c WHERE c.table_name = t.table_name AND c.column_name = r.column_name) AS present
FROM (VALUES ('readings'), ('eval_readings')) t(table_name) CROSS JOIN rules r"""


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether readings and eval_readings have each required column, in rule order.

    The report is written first; then an absent column stops the run.
    """
    tables = {n: read_table(spark, tables_dir, n) for n in ("readings", "eval_readings")}
    report = q.required_columns_report(spark, tables, REQUIRED_COLUMNS)
    report.coalesce(1).write.parquet(new_run_dir(spark, "required-columns"))
    for table in tables.values():
        q.check_required_columns(table, REQUIRED_COLUMNS)
    return report


def _nulls_sql() -> str:
    parts = []
    for c in ("row_id",) + READING_COLUMNS:
        if c in ("temperature_sensor", "temperature_gateway", "ihs_to_gw_transmission_strength"):
            cond = f"{c} IS NULL OR isnan({c})"
        else:
            cond = f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS nulls FROM readings")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE nulls > 0"


NULL_PROFILE_SQL = _nulls_sql()


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per readings column, keeping columns with at least one null."""
    return q.null_profile(read_table(spark, tables_dir, "readings"))


RANGE_CHECK_SQL = """SELECT column_name, min_value, max_value, violations FROM (
  SELECT 1 AS o, 'temperature_sensor' AS column_name, 0.0::DOUBLE AS min_value, 60.0::DOUBLE AS max_value,
         count(*) FILTER (WHERE NOT isnan(temperature_sensor) AND (temperature_sensor < 0 OR temperature_sensor > 60))
         AS violations FROM readings
  UNION ALL
  SELECT 2, 'temperature_gateway', 0.0, 60.0,
         count(*) FILTER (WHERE NOT isnan(temperature_gateway) AND (temperature_gateway < 0 OR temperature_gateway > 60))
  FROM readings
  UNION ALL
  SELECT 3, 'ihs_to_gw_transmission_strength', -150.0, 50.0,
         count(*) FILTER (WHERE NOT isnan(ihs_to_gw_transmission_strength)
                         AND (ihs_to_gw_transmission_strength < -150 OR ihs_to_gw_transmission_strength > 50))
  FROM readings)"""


def range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings outside each measure's plausible range (limits pass, NULL and NaN pass)."""
    return q.range_report(read_table(spark, tables_dir, "readings"), RANGE_RULES)


RANGE_VIOLATION_EXAMPLES_SQL = """WITH cells AS (
  SELECT 'temperature_sensor' AS column_name, row_id, temperature_sensor AS value FROM readings
  WHERE temperature_sensor < 0 OR temperature_sensor > 60
  UNION ALL
  SELECT 'temperature_gateway', row_id, temperature_gateway FROM readings
  WHERE temperature_gateway < 0 OR temperature_gateway > 60
  UNION ALL
  SELECT 'ihs_to_gw_transmission_strength', row_id, ihs_to_gw_transmission_strength FROM readings
  WHERE ihs_to_gw_transmission_strength < -150 OR ihs_to_gw_transmission_strength > 50)
SELECT column_name, CAST(rank AS INTEGER) AS rank, row_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_id, value) AS rank FROM cells
  WHERE NOT isnan(value))
WHERE rank <= 3"""


def range_violation_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three out-of-range values of each measure by row id."""
    return q.range_violation_examples(read_table(spark, tables_dir, "readings"), RANGE_RULES, ROW_ID)


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-independent SHA-256 content digest of readings, with its row count."""
    return q.fingerprint(read_table(spark, tables_dir, "readings"))


EVAL_LABEL_AUDIT_SQL = """SELECT e.size AS label, count(*) AS rows,
       coalesce(bool_or(e.size IN (SELECT DISTINCT size FROM readings WHERE size IS NOT NULL)), false) AS known
FROM eval_readings e GROUP BY e.size"""


def eval_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per evaluation label value and whether the trained classes contain it exactly."""
    trained = (
        read_table(spark, tables_dir, "readings")
        .where(F.col(LABEL).isNotNull())
        .select(F.col(LABEL).alias("label"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    counts = read_table(spark, tables_dir, "eval_readings").groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.join(trained, on="label", how="left").select(
        "label", "rows", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


DROP_UNLABELLED_SQL = "SELECT row_id, size FROM readings WHERE size IS NOT NULL"


def drop_unlabelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with a label; raises ``ValueError`` when none remains."""
    kept = df.where(F.col(label).isNotNull())
    if kept.isEmpty():
        raise ValueError("no labelled rows remain")
    return kept


def drop_unlabelled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled readings (row id and label); fails when no labelled row remains."""
    return drop_unlabelled(read_table(spark, tables_dir, "readings")).select(ROW_ID, LABEL)


DROP_INCOMPLETE_SQL = """SELECT row_id, sensor_id FROM readings
WHERE row_id IS NOT NULL AND sensor_id IS NOT NULL AND timestamp IS NOT NULL
  AND temperature_sensor IS NOT NULL AND NOT isnan(temperature_sensor)
  AND firmware_version_sensor IS NOT NULL AND gateway_id IS NOT NULL AND timestamp_gateway IS NOT NULL
  AND ihs_to_gw_transmission_strength IS NOT NULL AND NOT isnan(ihs_to_gw_transmission_strength)
  AND firmware_version_gateway IS NOT NULL
  AND temperature_gateway IS NOT NULL AND NOT isnan(temperature_gateway)
  AND experiment_point_id IS NOT NULL AND size IS NOT NULL"""


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column; empty strings are values."""
    return nan_to_null(df).na.drop(how="any")


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete readings (row id and sensor)."""
    return drop_incomplete(read_table(spark, tables_dir, "readings")).select(ROW_ID, KEY)
