"""Each job with a SQL statement of its result gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from apiary.jobs import features as feat
from apiary.jobs import impute as imp
from apiary.jobs import ingest as ing
from apiary.jobs import streams as stm
from apiary.jobs import quality as qual
from apiary.jobs import splits as spl

CASES = {
    "sensor_stats": (feat.sensor_stats, feat.SENSOR_STATS_SQL),
    "signal_stats": (feat.signal_stats, feat.SIGNAL_STATS_SQL),
    "range_feature": (feat.range_feature, feat.RANGE_FEATURE_SQL),
    "stats_lookup_join": (feat.stats_lookup_join, feat.STATS_LOOKUP_JOIN_SQL),
    "stats_inner_join": (feat.stats_inner_join, feat.STATS_INNER_JOIN_SQL),
    "band_filter": (feat.band_filter_job, feat.BAND_FILTER_SQL),
    "threshold_flag": (feat.threshold_flag, feat.THRESHOLD_FLAG_SQL),
    "abs_deviation": (feat.abs_deviation, feat.ABS_DEVIATION_SQL),
    "quantile_bounds": (feat.quantile_bounds, feat.QUANTILE_BOUNDS_SQL),
    "quantile_trim": (feat.quantile_trim, feat.QUANTILE_TRIM_SQL),
    "clip_to_bounds": (feat.clip_to_bounds, feat.CLIP_TO_BOUNDS_SQL),
    "features_fit_transform": (feat.features_fit_transform, feat.FEATURES_FIT_TRANSFORM_SQL),
    "impute_zero": (feat.impute_zero, feat.IMPUTE_ZERO_SQL),
    "select_features": (feat.select_features_job, feat.SELECT_FEATURES_SQL),
    "sensor_temperature_profile": (feat.sensor_temperature_profile, feat.SENSOR_TEMPERATURE_PROFILE_SQL),
    "fixed_band_features": (feat.fixed_band_features_job, feat.FIXED_BAND_FEATURES_SQL),
    "impute_mean": (imp.impute_mean, imp.IMPUTE_MEAN_SQL),
    "impute_median": (imp.impute_median, imp.IMPUTE_MEDIAN_SQL),
    "impute_mode": (imp.impute_mode, imp.IMPUTE_MODE_SQL),
    "impute_apply": (imp.impute_apply, imp.IMPUTE_APPLY_SQL),
    "required_columns": (qual.required_columns, qual.REQUIRED_COLUMNS_SQL),
    "null_profile": (qual.null_profile, qual.NULL_PROFILE_SQL),
    "range_check": (qual.range_check, qual.RANGE_CHECK_SQL),
    "range_violation_examples": (qual.range_violation_examples, qual.RANGE_VIOLATION_EXAMPLES_SQL),
    "eval_label_audit": (qual.eval_label_audit, qual.EVAL_LABEL_AUDIT_SQL),
    "drop_unlabelled": (qual.drop_unlabelled_job, qual.DROP_UNLABELLED_SQL),
    "drop_incomplete": (qual.drop_incomplete_job, qual.DROP_INCOMPLETE_SQL),
    "stratified_split": (spl.stratified_split, spl.STRATIFIED_SPLIT_SQL),
    "class_distribution": (spl.class_distribution, spl.CLASS_DISTRIBUTION_SQL),
    "random_split": (spl.random_split, spl.RANDOM_SPLIT_SQL),
    "accuracy": (spl.accuracy_job, spl.ACCURACY_SQL),
    "f1_macro": (spl.f1_macro_job, spl.F1_MACRO_SQL),
    "confusion_matrix": (spl.confusion_matrix_job, spl.CONFUSION_MATRIX_SQL),
    "run_history_latest": (spl.run_history_latest, spl.RUN_HISTORY_LATEST_SQL),
    "run_metrics_check": (spl.run_metrics_check, spl.RUN_METRICS_CHECK_SQL),
    "csv_ingest": (ing.csv_ingest, ing.CSV_INGEST_SQL),
    "quality_by_file": (ing.quality_by_file, ing.QUALITY_BY_FILE_SQL),
    "csv_scan_fallback": (ing.csv_scan_fallback, ing.CSV_SCAN_FALLBACK_SQL),
    "csv_stream_ingest": (stm.csv_stream_ingest, stm.CSV_STREAM_INGEST_SQL),
    "csv_schema_infer": (ing.csv_schema_infer, ing.CSV_SCHEMA_INFER_SQL),
    "features_transform": (feat.features_transform, feat.FEATURES_TRANSFORM_SQL),
    "features_transform_row": (feat.features_transform_row, feat.FEATURES_TRANSFORM_ROW_SQL),
    "fitted_state_roundtrip": (feat.fitted_state_roundtrip, feat.FITTED_STATE_ROUNDTRIP_SQL),
    "align_features": (feat.align_features_job, feat.ALIGN_FEATURES_SQL),
}

TABLES = ("readings", "eval_readings", "reading_lines", "score_requests", "training_runs")


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: str(list(v)) if v is not None and not isinstance(v, (str, bytes)) and hasattr(v, "__len__") else v
            )
        elif df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
    return df.sort_values(list(df.columns), kind="mergesort", na_position="first").reset_index(drop=True)


def _missing(v) -> bool:
    return v is None or (not isinstance(v, (list, tuple, str)) and bool(pd.isna(v)))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    a, b = _normal(got), _normal(want)
    assert len(a) == len(b)
    for c in a.columns:
        for x, y in zip(a[c], b[c]):
            if _missing(x) or _missing(y):
                assert _missing(x) == _missing(y), (c, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= 1e-6 * (1 + abs(float(y))), (c, x, y)
            else:
                assert x == y, (c, x, y)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    got = job(spark, tables).toPandas()
    want = _duck(tables).execute(sql).df()
    assert_same_rows(got, want)


def _rank_error(con, sql_values: str, value: float, p: float):
    # Both engines compute the per-sensor means, which may differ in the last bits, so
    # values within 1e-9 (relative) of the probe count as equal to it.
    eps = 1e-9 * (1 + abs(value))
    n, below, at_most = con.execute(
        f"SELECT count(*), count(*) FILTER (WHERE v < {value - eps!r}), count(*) FILTER (WHERE v <= {value + eps!r}) "
        f"FROM ({sql_values})"
    ).fetchall()[0]
    target = p * (n - 1)
    # Any position the value occupies counts: [below, at_most - 1].
    return 0.0 if below <= target <= at_most - 1 else min(abs(below - target), abs(at_most - 1 - target)), n


def test_sketch_quantiles_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = _duck(tables)
    row = feat.approx_quantile_bounds(spark, tables).collect()[0]
    per_row = f"WITH {feat._READINGS_CLEAN} SELECT s.temperature_sensor_mean AS v FROM f JOIN s ON f.sensor_id = s.sensor_id"
    for value, p in ((row["lower"], 0.01), (row["upper"], 0.99)):
        err, n = _rank_error(con, per_row, value, p)
        assert n == row["n"] and err <= 0.001 * n
    fills = {r["column_name"]: r for r in imp.approx_median_fill(spark, tables).collect()}
    for c, r in fills.items():
        vals = f"SELECT {c} AS v FROM readings WHERE {c} IS NOT NULL AND NOT isnan({c})"
        err, n = _rank_error(con, vals, r["fill_value"], 0.5)
        assert err <= 0.001 * n
        gaps = con.execute(f"SELECT count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) FROM readings").fetchall()[0][0]
        assert r["rows_filled"] == gaps


def test_sample_rows_ignore_partitioning(spark, data_root):
    from apiary.operators.split import sample_rows

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "eval_readings.parquet"))
    a = sorted(r["row_id"] for r in sample_rows(df, 5, 42, "row_id").collect())
    b = sorted(r["row_id"] for r in sample_rows(df.repartition(9), 5, 42, "row_id").collect())
    c = sorted(r["row_id"] for r in sample_rows(df, 5, 7, "row_id").collect())
    assert a == b and len(a) == 5 and a != c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_ingest_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = ing.record_ingest(spark, tables).toPandas()
    want = _duck(tables).execute(ing.RECORD_INGEST_SQL).df()
    assert got["error"].isna().tolist() == got["accepted"].tolist()
    assert (got.loc[~got["accepted"], "error"].str.len() > 0).all()
    got["received_at"] = pd.to_datetime(got["received_at"])
    want["received_at"] = pd.to_datetime(want["received_at"])
    cols = [c for c in got.columns if c != "error"]
    assert_same_rows(got[cols].astype({"received_at": str}), want[cols].astype({"received_at": str}))
