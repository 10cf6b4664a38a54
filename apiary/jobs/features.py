"""Statistics, joins, derived features, trimming and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import (
    BASE_TEMPERATURES,
    FEATURE_CANDIDATES,
    FeatureSettings,
    HIGH_SIGNAL_THRESHOLD,
    KEY,
    LABEL,
    MEASURES,
    ROW_ID,
    SIGNAL,
    TEMPERATURE_GATEWAY,
    TEMPERATURE_SENSOR,
)
from apiary.functions.columns import flag_above, nan_to_null
from apiary.operators.features import add_ranges, clip_columns, select_features
from apiary.operators.impute import apply_fill_values, fit_fill_values
from apiary.operators.quantiles import approx_quantiles, exact_quantiles
from apiary.operators.stats import lookup_join, sensor_statistics
from apiary.plans.features import FeatureBuilder, FittedFeatures, STAT_ROWS, save_trims
from apiary.plans.fixed_band import band_filter, fixed_band_features, fixed_band_joined
from apiary.session import materialize, new_run_dir
from apiary.sources.tables import read_table

# Shared SQL fragments: readings with NaN read as NULL, the column means, filled values
# and per-sensor statistics.  They are spliced into the SQL statements below.
_READINGS_CLEAN = """
r AS (
  SELECT row_id, sensor_id, size,
         CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS temperature_sensor,
         CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS temperature_gateway,
         CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END
           AS ihs_to_gw_transmission_strength
  FROM readings),
m AS (
  SELECT avg(temperature_sensor) AS mts, avg(temperature_gateway) AS mtg,
         avg(ihs_to_gw_transmission_strength) AS msg
  FROM r),
f AS (
  SELECT r.row_id, r.sensor_id, r.size,
         coalesce(r.temperature_sensor, m.mts) AS temperature_sensor,
         coalesce(r.temperature_gateway, m.mtg) AS temperature_gateway,
         coalesce(r.ihs_to_gw_transmission_strength, m.msg) AS ihs_to_gw_transmission_strength
  FROM r CROSS JOIN m),
s AS (
  SELECT sensor_id, count(*) AS rows,
         avg(temperature_sensor) AS temperature_sensor_mean,
         stddev_samp(temperature_sensor) AS temperature_sensor_std,
         min(temperature_sensor) AS temperature_sensor_min,
         max(temperature_sensor) AS temperature_sensor_max,
         avg(temperature_gateway) AS temperature_gateway_mean,
         stddev_samp(temperature_gateway) AS temperature_gateway_std,
         min(temperature_gateway) AS temperature_gateway_min,
         max(temperature_gateway) AS temperature_gateway_max,
         avg(ihs_to_gw_transmission_strength) AS ihs_to_gw_transmission_strength_mean_by_sensor,
         stddev_samp(ihs_to_gw_transmission_strength) AS ihs_to_gw_transmission_strength_std_by_sensor
  FROM f WHERE sensor_id IS NOT NULL GROUP BY sensor_id)"""


def _filled_readings(spark: SparkSession, tables_dir: str, measures=MEASURES, table: str = "readings") -> DataFrame:
    df = nan_to_null(read_table(spark, tables_dir, table))
    fill = fit_fill_values(df, numeric=list(measures))
    return apply_fill_values(df, fill, numeric=list(measures), fallback="row")


def _readings_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = _filled_readings(spark, tables_dir)
    return sensor_statistics(filled, KEY, BASE_TEMPERATURES, SIGNAL)


# --------------------------------------------------------------------------- statistics
SENSOR_STATS_SQL = f"""WITH {_READINGS_CLEAN}
SELECT sensor_id, rows, temperature_sensor_mean, temperature_sensor_std, temperature_sensor_min,
       temperature_sensor_max, temperature_gateway_mean, temperature_gateway_std,
       temperature_gateway_min, temperature_gateway_max
FROM s"""


def sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor row count and mean, sample std, min and max of both filled temperatures."""
    stats = _readings_statistics(spark, tables_dir)
    cols = [f"{t}_{x}" for t in BASE_TEMPERATURES for x in ("mean", "std", "min", "max")]
    return stats.select(KEY, "rows", *cols)


SIGNAL_STATS_SQL = f"""WITH {_READINGS_CLEAN}
SELECT sensor_id, ihs_to_gw_transmission_strength_mean_by_sensor,
       ihs_to_gw_transmission_strength_std_by_sensor
FROM s"""


def signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor mean and sample std of the filled transmission strength."""
    stats = _readings_statistics(spark, tables_dir)
    return stats.select(KEY, f"{SIGNAL}_mean_by_sensor", f"{SIGNAL}_std_by_sensor")


RANGE_FEATURE_SQL = f"""WITH {_READINGS_CLEAN}
SELECT sensor_id,
       temperature_sensor_max - temperature_sensor_min AS temperature_sensor_range,
       temperature_gateway_max - temperature_gateway_min AS temperature_gateway_range
FROM s"""


def range_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor temperature range (max minus min) of both temperatures."""
    stats = add_ranges(_readings_statistics(spark, tables_dir), BASE_TEMPERATURES)
    return stats.select(KEY, *[f"{t}_range" for t in BASE_TEMPERATURES])


STATS_LOOKUP_JOIN_SQL = f"""WITH {_READINGS_CLEAN}
SELECT e.row_id, e.sensor_id,
       s.temperature_sensor_mean, s.temperature_sensor_std, s.temperature_sensor_min, s.temperature_sensor_max,
       s.temperature_gateway_mean, s.temperature_gateway_std, s.temperature_gateway_min, s.temperature_gateway_max,
       s.ihs_to_gw_transmission_strength_mean_by_sensor, s.ihs_to_gw_transmission_strength_std_by_sensor
FROM eval_readings e LEFT JOIN s ON e.sensor_id = s.sensor_id"""


def stats_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach statistics fitted on readings to every row of eval_readings by sensor."""
    stats = materialize(_readings_statistics(spark, tables_dir))
    table = stats.withColumnRenamed("rows", STAT_ROWS)
    ev = read_table(spark, tables_dir, "eval_readings").select(ROW_ID, KEY)
    cols = [f"{t}_{x}" for t in BASE_TEMPERATURES for x in ("mean", "std", "min", "max")]
    cols += [f"{SIGNAL}_mean_by_sensor", f"{SIGNAL}_std_by_sensor"]
    return lookup_join(ev, table, KEY, "left").select(ROW_ID, KEY, *cols)


_FIXED_BAND_BASE = """
r AS (
  SELECT *,
         CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS ts,
         CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS tg,
         CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END AS sg
  FROM readings),
m AS (SELECT avg(ts) AS mts, avg(tg) AS mtg FROM r),
f AS (SELECT r.*, coalesce(ts, mts) AS fts, coalesce(tg, mtg) AS ftg FROM r CROSS JOIN m),
s AS (
  SELECT sensor_id,
         avg(fts) AS temperature_sensor_mean, stddev_samp(fts) AS temperature_sensor_std,
         min(fts) AS temperature_sensor_min, max(fts) AS temperature_sensor_max,
         avg(ftg) AS temperature_gateway_mean, stddev_samp(ftg) AS temperature_gateway_std,
         min(ftg) AS temperature_gateway_min, max(ftg) AS temperature_gateway_max,
         avg(sg) AS ihs_to_gw_transmission_strength_mean, stddev_samp(sg) AS ihs_to_gw_transmission_strength_std
  FROM f WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
j AS (SELECT f.*, s.* EXCLUDE (sensor_id) FROM f JOIN s ON f.sensor_id = s.sensor_id)"""

STATS_INNER_JOIN_SQL = f"""WITH {_FIXED_BAND_BASE}
SELECT row_id, sensor_id, temperature_sensor_mean, temperature_sensor_std, temperature_gateway_mean,
       temperature_gateway_std, ihs_to_gw_transmission_strength_mean, ihs_to_gw_transmission_strength_std
FROM j"""


def stats_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its own table's per-sensor statistics; rows without a sensor dropped."""
    j = fixed_band_joined(read_table(spark, tables_dir, "readings"))
    return j.select(
        ROW_ID,
        KEY,
        "temperature_sensor_mean",
        "temperature_sensor_std",
        "temperature_gateway_mean",
        "temperature_gateway_std",
        f"{SIGNAL}_mean",
        f"{SIGNAL}_std",
    )


BAND_FILTER_SQL = f"""WITH {_FIXED_BAND_BASE}
SELECT row_id, temperature_sensor_mean FROM j
WHERE temperature_sensor_mean > 10 AND temperature_sensor_mean < 50"""


def band_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose sensor mean temperature lies strictly between 10 and 50 degrees."""
    j = fixed_band_joined(read_table(spark, tables_dir, "readings"))
    return band_filter(j).select(ROW_ID, "temperature_sensor_mean")


# --------------------------------------------------------------------------- row features
THRESHOLD_FLAG_SQL = """SELECT row_id,
  CASE WHEN ihs_to_gw_transmission_strength > 10 AND NOT isnan(ihs_to_gw_transmission_strength)
       THEN 1 ELSE 0 END AS high_signal
FROM readings"""


def threshold_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for readings whose transmission strength is strictly above 10, else 0."""
    df = nan_to_null(read_table(spark, tables_dir, "readings").select(ROW_ID, SIGNAL))
    return df.select(ROW_ID, flag_above(F.col(SIGNAL), HIGH_SIGNAL_THRESHOLD).alias("high_signal"))


ABS_DEVIATION_SQL = f"""WITH {_READINGS_CLEAN}
SELECT f.row_id, abs(f.ihs_to_gw_transmission_strength - s.ihs_to_gw_transmission_strength_mean_by_sensor) AS deviation
FROM f LEFT JOIN s ON f.sensor_id = s.sensor_id"""


def abs_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute distance of each reading's filled signal from its sensor's mean signal."""
    builder = FeatureBuilder()
    _, _, joined = builder.engineer_fit(read_table(spark, tables_dir, "readings"))
    return joined.select(ROW_ID, F.col(f"{SIGNAL}_deviation_from_sensor_mean").alias("deviation"))


# --------------------------------------------------------------------------- quantiles
QUANTILE_BOUNDS_SQL = f"""WITH {_READINGS_CLEAN}
SELECT 'temperature_sensor_mean' AS column_name,
       quantile_cont(s.temperature_sensor_mean, 0.01) AS lower,
       quantile_cont(s.temperature_sensor_mean, 0.99) AS upper,
       count(s.temperature_sensor_mean) AS n
FROM f JOIN s ON f.sensor_id = s.sensor_id"""


def quantile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.01 and 0.99 quantiles of the per-row sensor mean temperature."""
    stats = materialize(_readings_statistics(spark, tables_dir))
    (lo, hi), n = exact_quantiles(stats, "temperature_sensor_mean", [0.01, 0.99], weight="rows")
    return spark.createDataFrame(
        [("temperature_sensor_mean", lo, hi, n)], "column_name string, lower double, upper double, n bigint"
    )


def approx_quantile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0.01 and 0.99 quantiles of the per-row sensor mean from a sketch (rank error <= 1e-4 n)."""
    builder = FeatureBuilder()
    _, _, joined = builder.engineer_fit(read_table(spark, tables_dir, "readings"))
    (lo, hi), n = approx_quantiles(joined, "temperature_sensor_mean", [0.01, 0.99], relative_error=1e-4)
    return spark.createDataFrame(
        [("temperature_sensor_mean", lo, hi, n)], "column_name string, lower double, upper double, n bigint"
    )


QUANTILE_TRIM_SQL = f"""WITH {_READINGS_CLEAN},
j AS (SELECT f.row_id, s.temperature_sensor_mean, s.temperature_gateway_mean FROM f LEFT JOIN s ON f.sensor_id = s.sensor_id),
b1 AS (SELECT quantile_cont(temperature_sensor_mean, 0.01) AS lo, quantile_cont(temperature_sensor_mean, 0.99) AS hi FROM j),
k1 AS (SELECT j.* FROM j CROSS JOIN b1 WHERE temperature_sensor_mean BETWEEN lo AND hi),
b2 AS (SELECT quantile_cont(temperature_gateway_mean, 0.01) AS lo, quantile_cont(temperature_gateway_mean, 0.99) AS hi FROM k1)
SELECT k1.row_id, k1.temperature_sensor_mean, k1.temperature_gateway_mean
FROM k1 CROSS JOIN b2 WHERE temperature_gateway_mean BETWEEN lo AND hi"""


def quantile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by two trim rules (sensor then gateway mean temperature, 1%-99%), in order."""
    settings = FeatureSettings(
        trim_rules=(("temperature_sensor_mean", 0.01, 0.99), ("temperature_gateway_mean", 0.01, 0.99))
    )
    builder = FeatureBuilder(settings)
    fill, stats, joined = builder.engineer_fit(read_table(spark, tables_dir, "readings"))
    kept, trims = builder.trim(joined, stats, fill.rows)
    save_trims(spark, trims, new_run_dir(spark, "trim-records"))
    return kept.select(ROW_ID, "temperature_sensor_mean", "temperature_gateway_mean")


CLIP_TO_BOUNDS_SQL = f"""WITH {_READINGS_CLEAN},
b AS (SELECT quantile_cont(s.temperature_sensor_mean, 0.01) AS lo, quantile_cont(s.temperature_sensor_mean, 0.99) AS hi
      FROM f JOIN s ON f.sensor_id = s.sensor_id)
SELECT e.row_id, s.temperature_sensor_mean,
       CASE WHEN s.temperature_sensor_mean IS NULL THEN NULL
            ELSE least(greatest(s.temperature_sensor_mean, b.lo), b.hi) END AS clipped
FROM eval_readings e LEFT JOIN s ON e.sensor_id = s.sensor_id CROSS JOIN b"""


def clip_to_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eval rows' sensor mean temperature before and after clamping to the fitted bounds."""
    stats = materialize(_readings_statistics(spark, tables_dir))
    (lo, hi), _ = exact_quantiles(stats, "temperature_sensor_mean", [0.01, 0.99], weight="rows")
    table = stats.select(KEY, "temperature_sensor_mean", F.col("rows").alias(STAT_ROWS))
    ev = read_table(spark, tables_dir, "eval_readings").select(ROW_ID, KEY)
    j = lookup_join(ev, table, KEY, "left")
    j = j.withColumn("clipped", F.col("temperature_sensor_mean"))
    return clip_columns(j, {"clipped": (lo, hi)}).select(ROW_ID, "temperature_sensor_mean", "clipped")


# --------------------------------------------------------------------------- feature tables
_FEATURES_KEPT = f"""{_READINGS_CLEAN},
j AS (
  SELECT f.row_id, f.size, s.*,
         s.temperature_sensor_max - s.temperature_sensor_min AS temperature_sensor_range,
         s.temperature_gateway_max - s.temperature_gateway_min AS temperature_gateway_range,
         CASE WHEN f.ihs_to_gw_transmission_strength > 10 THEN 1 ELSE 0 END AS ihs_to_gw_transmission_strength_high_signal,
         abs(f.ihs_to_gw_transmission_strength - s.ihs_to_gw_transmission_strength_mean_by_sensor)
           AS ihs_to_gw_transmission_strength_deviation_from_sensor_mean
  FROM f LEFT JOIN s ON f.sensor_id = s.sensor_id),
b AS (SELECT quantile_cont(temperature_sensor_mean, 0.01) AS lo, quantile_cont(temperature_sensor_mean, 0.99) AS hi FROM j),
k AS (SELECT j.* FROM j CROSS JOIN b WHERE temperature_sensor_mean BETWEEN lo AND hi)"""

# Every feature takes its mean over kept rows, then 0; a no-op for features without gaps.
FEATURES_FIT_TRANSFORM_SQL = f"""WITH {_FEATURES_KEPT},
km AS (SELECT avg(temperature_sensor_std) AS a1, avg(temperature_gateway_std) AS a2,
              avg(ihs_to_gw_transmission_strength_std_by_sensor) AS a3 FROM k)
SELECT k.row_id,
       coalesce(temperature_sensor_mean, 0) AS temperature_sensor_mean,
       coalesce(temperature_sensor_std, a1, 0) AS temperature_sensor_std,
       coalesce(temperature_sensor_min, 0) AS temperature_sensor_min,
       coalesce(temperature_sensor_max, 0) AS temperature_sensor_max,
       coalesce(temperature_sensor_range, 0) AS temperature_sensor_range,
       coalesce(temperature_gateway_mean, 0) AS temperature_gateway_mean,
       coalesce(temperature_gateway_std, a2, 0) AS temperature_gateway_std,
       coalesce(temperature_gateway_min, 0) AS temperature_gateway_min,
       coalesce(temperature_gateway_max, 0) AS temperature_gateway_max,
       coalesce(temperature_gateway_range, 0) AS temperature_gateway_range,
       CAST(ihs_to_gw_transmission_strength_high_signal AS INTEGER) AS ihs_to_gw_transmission_strength_high_signal,
       coalesce(ihs_to_gw_transmission_strength_mean_by_sensor, 0) AS ihs_to_gw_transmission_strength_mean_by_sensor,
       coalesce(ihs_to_gw_transmission_strength_std_by_sensor, a3, 0) AS ihs_to_gw_transmission_strength_std_by_sensor,
       coalesce(ihs_to_gw_transmission_strength_deviation_from_sensor_mean, 0)
         AS ihs_to_gw_transmission_strength_deviation_from_sensor_mean,
       size
FROM k CROSS JOIN km
WHERE size IS NOT NULL"""

IMPUTE_ZERO_SQL = f"""WITH {_FEATURES_KEPT}
SELECT row_id,
       coalesce(temperature_sensor_mean, 0) AS temperature_sensor_mean,
       coalesce(temperature_sensor_std, 0) AS temperature_sensor_std,
       coalesce(temperature_sensor_min, 0) AS temperature_sensor_min,
       coalesce(temperature_sensor_max, 0) AS temperature_sensor_max,
       coalesce(temperature_sensor_range, 0) AS temperature_sensor_range,
       coalesce(temperature_gateway_mean, 0) AS temperature_gateway_mean,
       coalesce(temperature_gateway_std, 0) AS temperature_gateway_std,
       coalesce(temperature_gateway_min, 0) AS temperature_gateway_min,
       coalesce(temperature_gateway_max, 0) AS temperature_gateway_max,
       coalesce(temperature_gateway_range, 0) AS temperature_gateway_range,
       CAST(ihs_to_gw_transmission_strength_high_signal AS INTEGER) AS ihs_to_gw_transmission_strength_high_signal,
       coalesce(ihs_to_gw_transmission_strength_mean_by_sensor, 0) AS ihs_to_gw_transmission_strength_mean_by_sensor,
       coalesce(ihs_to_gw_transmission_strength_std_by_sensor, 0) AS ihs_to_gw_transmission_strength_std_by_sensor,
       coalesce(ihs_to_gw_transmission_strength_deviation_from_sensor_mean, 0)
         AS ihs_to_gw_transmission_strength_deviation_from_sensor_mean
FROM k"""


def fit_readings(spark: SparkSession, tables_dir: str, settings: FeatureSettings | None = None):
    """Fit the feature state on ``readings``: returns (state, training table)."""
    return FeatureBuilder(settings).fit(read_table(spark, tables_dir, "readings"))


def features_fit_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled fourteen-feature training table learned from readings; keeps the fitted state."""
    state, table = fit_readings(spark, tables_dir)
    state.save(new_run_dir(spark, "feature-state"))
    return table


def impute_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed feature rows (labelled or not) with every remaining gap set to 0."""
    from apiary.operators.impute import fill_zero
    from apiary.plans.features import pre_fill_table

    table = pre_fill_table(FeatureBuilder(), read_table(spark, tables_dir, "readings"))
    return fill_zero(table, [c for c in table.columns if c != ROW_ID])


SELECT_FEATURES_SQL = """SELECT * FROM (VALUES
  (1, 'temperature_sensor_mean'), (2, 'temperature_sensor_std'), (3, 'temperature_sensor_min'),
  (4, 'temperature_sensor_max'), (5, 'temperature_sensor_range'), (6, 'temperature_gateway_mean'),
  (7, 'temperature_gateway_std'), (8, 'temperature_gateway_min'), (9, 'temperature_gateway_max'),
  (10, 'temperature_gateway_range'), (11, 'ihs_to_gw_transmission_strength_high_signal'),
  (12, 'ihs_to_gw_transmission_strength_mean_by_sensor'), (13, 'ihs_to_gw_transmission_strength_std_by_sensor'),
  (14, 'ihs_to_gw_transmission_strength_deviation_from_sensor_mean')) AS t(position, feature)"""


def select_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature columns found in the engineered readings, in fixed order."""
    df = read_table(spark, tables_dir, "readings")
    if LABEL not in df.columns:
        raise ValueError(f"label column {LABEL!r} is absent")
    # Names follow from the columns and types alone, so a table without rows gives them.
    _, _, joined = FeatureBuilder().engineer_fit(spark.createDataFrame([], df.schema))
    feats = select_features(joined, FEATURE_CANDIDATES)
    return spark.createDataFrame(list(enumerate(feats, start=1)), "position int, feature string")


def _transform_eval(spark: SparkSession, tables_dir: str, fallback: str) -> DataFrame:
    state, _ = fit_readings(spark, tables_dir)
    return state.transform(read_table(spark, tables_dir, "eval_readings"), fallback=fallback)


def features_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eval_readings through the state fitted on readings (batch-mean fallback)."""
    return _transform_eval(spark, tables_dir, "batch")


def features_transform_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """eval_readings through the fitted state, each row independent of its batch."""
    return _transform_eval(spark, tables_dir, "row")


def align_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch lacking the signal column, aligned to the fitted feature order."""
    from apiary.operators.features import align_features

    state, _ = fit_readings(spark, tables_dir)
    ev = read_table(spark, tables_dir, "eval_readings").drop(SIGNAL)
    engineered = clip_columns(state.engineer(ev, fallback="batch"), state.bounds)
    return align_features(engineered, state.features, state.feature_types, keep=[ROW_ID])


def fitted_state_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on readings, save, reload in a new session and apply to eval_readings."""
    state, _ = fit_readings(spark, tables_dir)
    path = new_run_dir(spark, "feature-state")
    state.save(path)
    other = spark.newSession()
    reloaded = FittedFeatures.load(other, path)
    return reloaded.transform(read_table(other, tables_dir, "eval_readings"), fallback="batch")


SENSOR_TEMPERATURE_PROFILE_SQL = """WITH
r AS (SELECT row_id, sensor_id, size,
             CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS ts FROM readings),
f AS (SELECT r.row_id, r.sensor_id, r.size, coalesce(r.ts, m.mts) AS ts
      FROM r CROSS JOIN (SELECT avg(ts) AS mts FROM r) m),
s AS (SELECT sensor_id, avg(ts) AS temperature_sensor_mean, stddev_samp(ts) AS temperature_sensor_std,
             min(ts) AS temperature_sensor_min, max(ts) AS temperature_sensor_max
      FROM f WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
j AS (SELECT f.row_id, f.sensor_id, f.size, s.temperature_sensor_mean, s.temperature_sensor_std,
             s.temperature_sensor_min, s.temperature_sensor_max,
             s.temperature_sensor_max - s.temperature_sensor_min AS temperature_sensor_range
      FROM f LEFT JOIN s ON f.sensor_id = s.sensor_id),
b AS (SELECT quantile_cont(temperature_sensor_mean, 0.01) AS lo, quantile_cont(temperature_sensor_mean, 0.99) AS hi FROM j)
SELECT row_id, sensor_id, temperature_sensor_mean, temperature_sensor_std, temperature_sensor_min,
       temperature_sensor_max, temperature_sensor_range
FROM j CROSS JOIN b
WHERE temperature_sensor_mean BETWEEN lo AND hi AND size IS NOT NULL"""


def sensor_temperature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings with their sensor's temperature mean, spread and range.

    Gaps in the sensor temperature take the column mean, sensors outside the 1%-99%
    band of mean temperature (over rows) are removed, and unlabelled rows dropped.
    """
    return sensor_temperature_profile_of(read_table(spark, tables_dir, "readings"))


def sensor_temperature_profile_of(readings: DataFrame) -> DataFrame:
    settings = FeatureSettings(base_temperatures=(TEMPERATURE_SENSOR,), signal="__no_signal__")
    builder = FeatureBuilder(settings)
    df = readings.select(ROW_ID, KEY, TEMPERATURE_SENSOR, LABEL)
    _, stats, joined = builder.engineer_fit(df)
    kept, _ = builder.trim(joined, stats)
    cols = [f"{TEMPERATURE_SENSOR}_{x}" for x in ("mean", "std", "min", "max", "range")]
    return kept.where(F.col(LABEL).isNotNull()).select(ROW_ID, KEY, *cols)


FIXED_BAND_FEATURES_SQL = f"""WITH {_FIXED_BAND_BASE},
d AS (
  SELECT row_id, timestamp, firmware_version_sensor, gateway_id, timestamp_gateway, firmware_version_gateway,
         experiment_point_id, fts, ftg, sg, temperature_sensor_min, temperature_sensor_max,
         temperature_gateway_min, temperature_gateway_max,
         temperature_sensor_mean, temperature_gateway_mean, temperature_sensor_std, temperature_gateway_std,
         temperature_sensor_max - temperature_sensor_min AS sensor_temp_range,
         temperature_gateway_max - temperature_gateway_min AS gateway_temp_range,
         ihs_to_gw_transmission_strength_mean, ihs_to_gw_transmission_strength_std,
         CASE WHEN sg > 10 THEN 1 ELSE 0 END AS high_transmission,
         abs(sg - ihs_to_gw_transmission_strength_mean) AS transmission_deviation, size
  FROM j WHERE temperature_sensor_mean > 10 AND temperature_sensor_mean < 50)
SELECT row_id, temperature_sensor_mean, temperature_gateway_mean, temperature_sensor_std, temperature_gateway_std,
       sensor_temp_range, gateway_temp_range, ihs_to_gw_transmission_strength_mean, ihs_to_gw_transmission_strength_std,
       CAST(high_transmission AS INTEGER) AS high_transmission, transmission_deviation, size
FROM d
WHERE COLUMNS(*) IS NOT NULL"""


def fixed_band_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older recipe's ten-feature table over complete in-band readings."""
    return fixed_band_features(read_table(spark, tables_dir, "readings"))


def _apply_sql(fallback: str, align_only: bool = False) -> str:
    """SQL for applying state fitted on readings to eval_readings.

    ``fallback`` is ``batch`` (gaps without a stored value take the batch mean) or
    ``row`` (they stay NULL, then 0).  ``align_only`` stops after the clip, with the
    signal column absent from the batch, and puts the features in fitted order.
    """
    feats = list(FEATURE_CANDIDATES)
    batch = fallback == "batch"
    measures = (("ts", "temperature_sensor"), ("tg", "temperature_gateway"), ("sg", "ihs_to_gw_transmission_strength"))
    raw_fill = []
    for short, col in measures:
        if align_only and col == SIGNAL:
            continue
        other = f" ELSE em.{short}" if batch else ""
        raw_fill.append(f"coalesce(e.{col}, CASE WHEN rg.g_{short} THEN m.m{short}{other} END) AS {col}")
    signal_part = (
        "NULL::INTEGER AS ihs_to_gw_transmission_strength_high_signal,\n"
        "         NULL::DOUBLE AS ihs_to_gw_transmission_strength_mean_by_sensor,\n"
        "         NULL::DOUBLE AS ihs_to_gw_transmission_strength_std_by_sensor,\n"
        "         NULL::DOUBLE AS ihs_to_gw_transmission_strength_deviation_from_sensor_mean"
        if align_only
        else "CAST(CASE WHEN ef.ihs_to_gw_transmission_strength > 10 THEN 1 ELSE 0 END AS INTEGER)"
        " AS ihs_to_gw_transmission_strength_high_signal,\n"
        "         s.ihs_to_gw_transmission_strength_mean_by_sensor, s.ihs_to_gw_transmission_strength_std_by_sensor,\n"
        "         abs(ef.ihs_to_gw_transmission_strength - s.ihs_to_gw_transmission_strength_mean_by_sensor)"
        " AS ihs_to_gw_transmission_strength_deviation_from_sensor_mean"
    )
    head = f"""WITH {_FEATURES_KEPT},
rg AS (SELECT count(*) FILTER (WHERE temperature_sensor IS NULL) > 0 AS g_ts,
              count(*) FILTER (WHERE temperature_gateway IS NULL) > 0 AS g_tg,
              count(*) FILTER (WHERE ihs_to_gw_transmission_strength IS NULL) > 0 AS g_sg FROM r),
e AS (
  SELECT row_id, sensor_id, size,
         CASE WHEN isnan(temperature_sensor) THEN NULL ELSE temperature_sensor END AS temperature_sensor,
         CASE WHEN isnan(temperature_gateway) THEN NULL ELSE temperature_gateway END AS temperature_gateway,
         CASE WHEN isnan(ihs_to_gw_transmission_strength) THEN NULL ELSE ihs_to_gw_transmission_strength END
           AS ihs_to_gw_transmission_strength
  FROM eval_readings),
em AS (SELECT avg(temperature_sensor) AS ts, avg(temperature_gateway) AS tg, avg(ihs_to_gw_transmission_strength) AS sg FROM e),
ef AS (
  SELECT e.row_id, e.sensor_id, e.size,
         {(',' + chr(10) + '         ').join(raw_fill)}
  FROM e CROSS JOIN rg CROSS JOIN m CROSS JOIN em),
ec AS (
  SELECT ef.row_id, ef.size,
         CASE WHEN s.temperature_sensor_mean IS NULL THEN NULL
              ELSE least(greatest(s.temperature_sensor_mean, b.lo), b.hi) END AS temperature_sensor_mean,
         s.temperature_sensor_std, s.temperature_sensor_min, s.temperature_sensor_max,
         s.temperature_sensor_max - s.temperature_sensor_min AS temperature_sensor_range,
         s.temperature_gateway_mean, s.temperature_gateway_std, s.temperature_gateway_min, s.temperature_gateway_max,
         s.temperature_gateway_max - s.temperature_gateway_min AS temperature_gateway_range,
         {signal_part}
  FROM ef LEFT JOIN s ON ef.sensor_id = s.sensor_id CROSS JOIN b)"""
    if align_only:
        return head + "\nSELECT row_id, " + ", ".join(feats) + " FROM ec"
    kept_stats = ",\n       ".join(
        f"count(*) FILTER (WHERE {f} IS NULL) > 0 AS g{i}, avg({f}) AS a{i}" for i, f in enumerate(feats)
    )
    batch_means = ",\n       ".join(f"avg({f}) AS b{i}" for i, f in enumerate(feats))
    outs = []
    for i, f in enumerate(feats):
        other = f" ELSE eb.b{i}" if batch else ""
        cast = "INTEGER" if f.endswith("_high_signal") else "DOUBLE"
        outs.append(f"CAST(coalesce(ec.{f}, CASE WHEN kg.g{i} THEN kg.a{i}{other} END, 0) AS {cast}) AS {f}")
    return (
        head
        + f""",
kg AS (SELECT {kept_stats} FROM k),
eb AS (SELECT {batch_means} FROM ec)
SELECT ec.row_id,
       {(',' + chr(10) + '       ').join(outs)},
       ec.size
FROM ec CROSS JOIN kg CROSS JOIN eb"""
    )


FEATURES_TRANSFORM_SQL = _apply_sql("batch")
FEATURES_TRANSFORM_ROW_SQL = _apply_sql("row")
FITTED_STATE_ROUNDTRIP_SQL = FEATURES_TRANSFORM_SQL
ALIGN_FEATURES_SQL = _apply_sql("batch", align_only=True)
