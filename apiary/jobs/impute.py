"""Gap-filling jobs: mean, median, mode, stored-value apply and sketch-based median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import MEASURES, ROW_ID
from apiary.functions.columns import missing, nan_to_null
from apiary.operators.impute import apply_fill_values, approx_medians, fit_fill_values
from apiary.session import new_run_dir
from apiary.sources.tables import read_table

TEXT_COLUMNS = (
    "firmware_version_sensor",
    "gateway_id",
    "firmware_version_gateway",
    "experiment_point_id",
    "timestamp_gateway",
)
APPLY_TEXT_COLUMNS = ("firmware_version_sensor", "gateway_id")

_CLEAN = """r AS (
  SELECT *,
         CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS ts,
         CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS tg,
         CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END AS sg
  FROM readings)"""

IMPUTE_MEAN_SQL = f"""WITH {_CLEAN}
SELECT row_id, coalesce(ts, (SELECT avg(ts) FROM r)) AS temperature_sensor,
       coalesce(tg, (SELECT avg(tg) FROM r)) AS temperature_gateway,
       coalesce(sg, (SELECT avg(sg) FROM r)) AS ihs_to_gw_transmission_strength
FROM r"""

IMPUTE_MEDIAN_SQL = f"""WITH {_CLEAN}
SELECT row_id, coalesce(ts, (SELECT quantile_cont(ts, 0.5) FROM r)) AS temperature_sensor,
       coalesce(tg, (SELECT quantile_cont(tg, 0.5) FROM r)) AS temperature_gateway,
       coalesce(sg, (SELECT quantile_cont(sg, 0.5) FROM r)) AS ihs_to_gw_transmission_strength
FROM r"""


def _mode_sql(col: str, table: str) -> str:
    return (
        f"coalesce({col}, coalesce((SELECT v FROM (SELECT {col} AS v, count(*) AS n FROM {table} "
        f"WHERE {col} IS NOT NULL GROUP BY {col}) ORDER BY n DESC, v ASC LIMIT 1), 'Unknown')) AS {col}"
    )


IMPUTE_MODE_SQL = "SELECT row_id,\n  " + ",\n  ".join(_mode_sql(c, "readings") for c in TEXT_COLUMNS) + "\nFROM readings"

IMPUTE_APPLY_SQL = """WITH
r AS (SELECT CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS ts,
             CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS tg,
             CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END AS sg,
             firmware_version_sensor, gateway_id FROM readings),
e AS (SELECT row_id, firmware_version_sensor, gateway_id,
             CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS ts,
             CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS tg,
             CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END AS sg
      FROM eval_readings),
fit AS (
  SELECT CASE WHEN count(*) FILTER (WHERE ts IS NULL) > 0 THEN avg(ts) END AS ts,
         count(*) FILTER (WHERE ts IS NULL) > 0 AS has_ts,
         CASE WHEN count(*) FILTER (WHERE tg IS NULL) > 0 THEN avg(tg) END AS tg,
         count(*) FILTER (WHERE tg IS NULL) > 0 AS has_tg,
         CASE WHEN count(*) FILTER (WHERE sg IS NULL) > 0 THEN avg(sg) END AS sg,
         count(*) FILTER (WHERE sg IS NULL) > 0 AS has_sg,
         count(*) FILTER (WHERE firmware_version_sensor IS NULL) > 0 AS has_fw,
         count(*) FILTER (WHERE gateway_id IS NULL) > 0 AS has_gw
  FROM r),
modes AS (
  SELECT coalesce((SELECT v FROM (SELECT firmware_version_sensor AS v, count(*) AS n FROM r WHERE v IS NOT NULL GROUP BY v)
                   ORDER BY n DESC, v LIMIT 1), 'Unknown') AS fw_fit,
         coalesce((SELECT v FROM (SELECT gateway_id AS v, count(*) AS n FROM r WHERE v IS NOT NULL GROUP BY v)
                   ORDER BY n DESC, v LIMIT 1), 'Unknown') AS gw_fit,
         coalesce((SELECT v FROM (SELECT firmware_version_sensor AS v, count(*) AS n FROM e WHERE v IS NOT NULL GROUP BY v)
                   ORDER BY n DESC, v LIMIT 1), 'Unknown') AS fw_batch,
         coalesce((SELECT v FROM (SELECT gateway_id AS v, count(*) AS n FROM e WHERE v IS NOT NULL GROUP BY v)
                   ORDER BY n DESC, v LIMIT 1), 'Unknown') AS gw_batch),
bm AS (SELECT avg(ts) AS ts, avg(tg) AS tg, avg(sg) AS sg FROM e)
SELECT e.row_id,
       coalesce(e.ts, CASE WHEN fit.has_ts THEN fit.ts ELSE bm.ts END) AS temperature_sensor,
       coalesce(e.tg, CASE WHEN fit.has_tg THEN fit.tg ELSE bm.tg END) AS temperature_gateway,
       coalesce(e.sg, CASE WHEN fit.has_sg THEN fit.sg ELSE bm.sg END) AS ihs_to_gw_transmission_strength,
       coalesce(e.firmware_version_sensor, CASE WHEN fit.has_fw THEN modes.fw_fit ELSE modes.fw_batch END)
         AS firmware_version_sensor,
       coalesce(e.gateway_id, CASE WHEN fit.has_gw THEN modes.gw_fit ELSE modes.gw_batch END) AS gateway_id
FROM e CROSS JOIN fit CROSS JOIN modes CROSS JOIN bm"""


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings' three measures with gaps filled by the column mean."""
    df = nan_to_null(read_table(spark, tables_dir, "readings"))
    fill = fit_fill_values(df, numeric=list(MEASURES), strategy="mean")
    fill.save(spark, new_run_dir(spark, "fill-values"))
    return apply_fill_values(df, fill, numeric=list(MEASURES), fallback="row").select(ROW_ID, *MEASURES)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings' three measures with gaps filled by the exact interpolated median."""
    df = nan_to_null(read_table(spark, tables_dir, "readings"))
    fill = fit_fill_values(df, numeric=list(MEASURES), strategy="median")
    fill.save(spark, new_run_dir(spark, "fill-values"))
    return apply_fill_values(df, fill, numeric=list(MEASURES), fallback="row").select(ROW_ID, *MEASURES)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five text columns with gaps filled by the most frequent value (ties: smallest)."""
    df = read_table(spark, tables_dir, "readings")
    fill = fit_fill_values(df, text=list(TEXT_COLUMNS))
    fill.save(spark, new_run_dir(spark, "fill-values"))
    return apply_fill_values(df, fill, text=list(TEXT_COLUMNS), fallback="row").select(ROW_ID, *TEXT_COLUMNS)


def impute_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eval_readings filled with values stored from readings, else the batch's mean or mode."""
    fit_df = nan_to_null(read_table(spark, tables_dir, "readings"))
    fill = fit_fill_values(fit_df, numeric=list(MEASURES), text=list(APPLY_TEXT_COLUMNS), strategy="mean")
    ev = read_table(spark, tables_dir, "eval_readings")
    out = apply_fill_values(ev, fill, numeric=list(MEASURES), text=list(APPLY_TEXT_COLUMNS), fallback="batch")
    return out.select(ROW_ID, *MEASURES, *APPLY_TEXT_COLUMNS)


def approx_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median fill values of the three measures and how many gaps each fills."""
    df = read_table(spark, tables_dir, "readings")
    medians = approx_medians(df, list(MEASURES), relative_error=1e-4)
    gaps = df.agg(*[F.count_if(missing(F.col(c), True)).alias(c) for c in MEASURES]).collect()[0]
    rows = [(c, medians[c], int(gaps[c])) for c in MEASURES]
    return spark.createDataFrame(rows, "column_name string, fill_value double, rows_filled bigint")
