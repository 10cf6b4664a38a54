"""Hand-computed cases for the operators, on small tables the tests build."""

import math

import pytest
from pyspark.sql import functions as F

from apiary.config import FeatureSettings, RANGE_RULES
from apiary.operators import evaluation as ev
from apiary.operators import quality as q
from apiary.operators.impute import apply_fill_values, fit_fill_values
from apiary.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_by_column
from apiary.operators.split import SplitError, assign_split, quotas, validation_total
from apiary.plans.features import FeatureBuilder, FittedFeatures
from apiary.sources.records import parse_records

# Readings invented for these tests: a warm, a cool and a mild hive, with one gap per measure.
HIVE_COLUMNS = "row_id bigint, sensor_id bigint, temperature_sensor double, temperature_gateway double, ihs_to_gw_transmission_strength double, size string"
HIVE_ROWS = [
    (101, 41, 31.5, 12.0, -60.0, "L"),
    (102, 41, None, 14.5, -64.0, "L"),
    (103, 41, 30.0, 13.0, None, "M"),
    (104, 57, 18.0, 9.5, 11.0, "S"),
    (105, 57, 19.5, None, 14.0, "S"),
    (106, 57, 18.0, 8.0, 8.0, "S"),
    (107, 63, 24.0, 11.0, -71.0, "M"),
    (108, 63, 27.0, 16.0, -76.0, "M"),
]


def hives(spark, nan=False):
    rows = HIVE_ROWS
    if nan:
        rows = [tuple(float("nan") if v is None else v for v in r) for r in rows]
    return spark.createDataFrame(rows, HIVE_COLUMNS)


def approx(a, b, tol=1e-6):
    return a is not None and b is not None and abs(a - b) <= tol


def test_mean_fill_values(spark):
    fill = fit_fill_values(hives(spark), numeric=["temperature_sensor", "temperature_gateway", "ihs_to_gw_transmission_strength"])
    assert approx(fill.values["temperature_sensor"], 24.0)
    assert approx(fill.values["temperature_gateway"], 12.0)
    assert approx(fill.values["ihs_to_gw_transmission_strength"], -34.0)


def test_median_fill_values_and_integer_median(spark):
    fill = fit_fill_values(hives(spark), numeric=["temperature_sensor", "temperature_gateway", "ihs_to_gw_transmission_strength"], strategy="median")
    assert fill.values == {"temperature_sensor": 24.0, "temperature_gateway": 12.0, "ihs_to_gw_transmission_strength": -60.0}
    ints = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    f2 = fit_fill_values(ints, numeric=["x"], strategy="median")
    out = apply_fill_values(ints, f2, numeric=["x"], fallback="row").collect()
    assert f2.values["x"] == 2.5 and out[4]["x"] == 2.5


def test_fill_stored_only_for_columns_with_gaps(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    fill = fit_fill_values(df, numeric=["a", "b"])
    assert "a" not in fill.values and fill.values["b"] == 3.0


def test_mode_ties_to_smallest_and_unknown(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("c", None), (None, None)], "t string, u string")
    fill = fit_fill_values(df, text=["t", "u"])
    assert fill.values == {"t": "a", "u": "Unknown"}


def test_nan_reads_as_null(spark):
    a = FeatureBuilder().fit(hives(spark))[1].orderBy("row_id").collect()
    b = FeatureBuilder().fit(hives(spark, nan=True))[1].orderBy("row_id").collect()
    for x, y in zip(a, b):
        for k in x.asDict():
            vx, vy = x[k], y[k]
            assert vx == vy or (isinstance(vx, float) and approx(vx, vy)), k


def test_features_of_three_hives(spark):
    state, table = FeatureBuilder().fit(hives(spark))
    rows = {r["row_id"]: r for r in table.collect()}
    assert sorted(rows) == list(range(101, 109))
    assert approx(state.trims[0].lower, 18.5) and approx(state.trims[0].upper, 28.5)
    warm, cool, faint = rows[101], rows[105], rows[106]
    # The gap of the warm hive is filled with the mean of all readings, 24.
    assert approx(warm["temperature_sensor_mean"], 28.5) and approx(warm["temperature_sensor_range"], 7.5)
    assert approx(warm["temperature_sensor_std"], math.sqrt(15.75))
    assert approx(warm["temperature_gateway_mean"], 39.5 / 3) and approx(cool["temperature_gateway_mean"], 29.5 / 3)
    assert approx(warm["ihs_to_gw_transmission_strength_mean_by_sensor"], -158 / 3)
    assert approx(cool["temperature_sensor_std"], math.sqrt(0.75))
    assert approx(cool["ihs_to_gw_transmission_strength_mean_by_sensor"], 11.0)
    assert approx(cool["ihs_to_gw_transmission_strength_deviation_from_sensor_mean"], 3.0)
    assert cool["ihs_to_gw_transmission_strength_high_signal"] == 1 and faint["ihs_to_gw_transmission_strength_high_signal"] == 0
    assert state.features[0] == "temperature_sensor_mean" and len(state.features) == 14


def test_apply_unseen_sensor_batch_and_row_fallback(spark):
    state, _ = FeatureBuilder().fit(hives(spark))
    batch = spark.createDataFrame(
        [(201, 41, 29.0, 12.5, -61.0, "L"), (202, 57, 18.5, 9.0, 12.0, "S"), (203, 7007, 26.0, 13.0, -50.0, "M")], HIVE_COLUMNS
    )
    by_batch = {r["row_id"]: r for r in state.transform(batch, fallback="batch").collect()}
    by_row = {r["row_id"]: r for r in state.transform(batch, fallback="row").collect()}
    assert approx(by_batch[203]["temperature_sensor_mean"], 23.5)
    assert by_row[203]["temperature_sensor_mean"] == 0.0
    assert approx(by_row[201]["temperature_sensor_mean"], 28.5)


def test_one_row_sensor_and_null_key(spark):
    df = spark.createDataFrame([(1, 1, 23.5, 14.0, -55.0, "S"), (2, None, 21.0, 12.0, -57.0, "S"), (3, 2, 33.0, 15.5, -80.0, "M"), (4, 2, 34.0, 16.0, -82.0, "M")], HIVE_COLUMNS)
    builder = FeatureBuilder()
    _, stats, joined = builder.engineer_fit(df)
    s = {r["sensor_id"]: r for r in stats.collect()}
    assert set(s) == {1, 2} and s[1]["temperature_sensor_std"] is None
    null_key = [r for r in joined.collect() if r["row_id"] == 2][0]
    assert null_key["temperature_sensor_mean"] is None


def test_flag_threshold(spark):
    from apiary.functions.columns import flag_above

    df = spark.createDataFrame([(10.0,), (10.5,), (None,), (float("nan"),)], "x double")
    from apiary.functions.columns import nan_to_null

    got = [r[0] for r in nan_to_null(df).select(flag_above(F.col("x"), 10.0)).collect()]
    assert got == [0, 1, 0, 0]


def test_quantiles_interpolate_and_trim_in_order(spark):
    df = spark.createDataFrame([(float(x),) for x in list(range(1, 10)) + [100]], "x double")
    (lo, hi), n = exact_quantiles(df, "x", [0.1, 0.9])
    assert n == 10 and approx(lo, 1.9) and approx(hi, 18.1)
    xy = spark.createDataFrame([(i, float(i), float(i)) for i in range(1, 11)], "row_id bigint, x double, y double")
    builder = FeatureBuilder(FeatureSettings(trim_rules=(("x", 0.1, 0.9), ("y", 0.1, 0.9))))
    kept, trims = builder.trim(xy, None)
    assert sorted(r["row_id"] for r in kept.collect()) == [3, 4, 5, 6, 7, 8]
    assert approx(trims[1].lower, 2.7) and approx(trims[1].upper, 8.3)


def test_exact_quantile_search_narrows_in_buckets(spark):
    # More rows than the collect limit force the search in brackets.
    df = spark.range(0, 5001).select((F.col("id") * 7 % 5001).cast("double").alias("v"), F.lit(1).cast("long").alias("w"))
    got, n = exact_quantiles(df, "v", [0.0, 0.0098, 0.5, 1.0], weight="w", collect_limit=100, buckets=16)
    assert n == 5001 and got == [0.0, pytest.approx(49.0), 2500.0, 5000.0]
    (q1,), n = approx_quantiles(df, "v", [0.5], relative_error=1e-3)
    assert n == 5001 and abs(q1 - 2500) <= 5 + 1


def test_exact_quantiles_of_several_columns_match_sorting(spark):
    import numpy as np

    # Made-up columns: one value fills most of the first, the second has infinities and
    # both zeros, the third is empty.
    rng = np.random.default_rng(3)
    a = np.where(rng.random(3000) < 0.7, 5.0, rng.normal(5, 1, 3000))
    b = rng.choice([-np.inf, -1.5, -0.0, 0.0, 2.0, 3e300, np.inf], 3000)
    weights = rng.integers(0, 4, 3000)
    rows = [(float(x), float(y), None, int(w)) for x, y, w in zip(a, b, weights)]
    df = spark.createDataFrame(rows, "a double, b double, c double, w long").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.77, 0.99]
    got = exact_quantiles_by_column(df, ["a", "b", "c"], probs, weight="w", collect_limit=20, buckets=8)
    for (found, n), values in zip(got, (a, b)):
        ordered = np.sort(np.repeat(values, weights))
        assert n == len(ordered)
        for p, x in zip(probs, found):
            k = int(p * (n - 1))
            low, high = ordered[k], ordered[min(k + 1, n - 1)]
            assert x == (low if low == high else pytest.approx(low + (high - low) * (p * (n - 1) - k)))
    assert got[2] == ([None] * 5, 0)


def test_clip_keeps_nulls(spark):
    from apiary.functions.columns import clip

    df = spark.createDataFrame([(0.0,), (3.0,), (9.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip(F.col("x"), 1, 5)).collect()] == [1.0, 3.0, 5.0, None]


def test_largest_remainder_quotas():
    assert validation_total(101, 0.2) == 21
    assert validation_total(15, 0.2) == 3
    assert quotas({"a": 50, "b": 30, "c": 21}, 0.2) == {"a": 11, "b": 6, "c": 4}


def test_split_exact_disjoint_and_partition_independent(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(1, 502)] + [(7, "a")]  # one repeated row id
    df = spark.createDataFrame(rows, "row_id bigint, label string")
    s1, sizes = assign_split(df, "row_id", "label", 0.2, 42)
    s2, _ = assign_split(df.repartition(7), "row_id", "label", 0.2, 42)
    c1 = sorted((r["row_id"], r["split"]) for r in s1.collect())
    c2 = sorted((r["row_id"], r["split"]) for r in s2.collect())
    assert c1 == c2 and len(c1) == 502
    v = [x for x in c1 if x[1] == "validation"]
    assert len(v) == validation_total(502, 0.2) == sum(sizes["validation"].values())
    with pytest.raises(SplitError):
        assign_split(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "row_id bigint, label string"), "row_id", "label")


def test_metrics_from_counts(spark):
    counts = spark.createDataFrame([("a", "a", 3), ("b", "a", 1)], "actual string, predicted string, n bigint")
    assert ev.accuracy(counts).collect()[0]["accuracy"] == 0.75
    assert approx(ev.f1_macro(counts).collect()[0]["f1_macro"], 3 / 7)


def test_published_matrix_metrics(spark):
    df = spark.createDataFrame([(["L", "M", "S"], [3600, 43, 5, 267, 1996, 27, 14, 77, 853])], "classes array<string>, confusion array<bigint>")
    acc, f1 = ev.matrix_metrics(F.col("confusion"), F.size("classes"))
    r = df.select(acc.alias("a"), f1.alias("f")).collect()[0]
    assert abs(r["a"] - 0.9370822435338564) < 1e-12 and abs(r["f"] - 0.9316965521462216) < 1e-12


def test_range_report_and_examples(spark):
    rows = [(11, -9.5), (12, 20.0), (13, 45.0), (14, 61.0), (15, float("nan")), (16, None), (17, -5.0)]
    df = spark.createDataFrame(rows, "row_id bigint, temperature_gateway double")
    rules = [("temperature_gateway", -5.0, 45.0), ("absent", 0.0, 1.0)]
    rep = q.range_report(df, rules).collect()
    assert [(r["column_name"], r["violations"]) for r in rep] == [("temperature_gateway", 2)]
    ex = q.range_violation_examples(df, rules, "row_id").orderBy("rank").collect()
    assert [(r["row_id"], r["value"]) for r in ex] == [(11, -9.5), (14, 61.0)]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, "", 1.0)], "a bigint, b string, c double")
    got = {r["column_name"]: r["nulls"] for r in q.null_profile(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 1}


def test_fingerprint_laws(spark):
    base = spark.createDataFrame([(1, "a", 1.0), (2, None, float("nan")), (3, "c", None)], "k bigint, s string, d double")
    fp = lambda d: q.fingerprint(d).collect()[0]
    f0 = fp(base)
    assert len(f0["fingerprint"]) == 64 and f0["rows"] == 3
    assert fp(base.repartition(3).orderBy(F.desc("k")))["fingerprint"] == f0["fingerprint"]
    changed = spark.createDataFrame([(1, "a", 1.0), (2, None, float("nan")), (3, "c", 0.0)], "k bigint, s string, d double")
    assert fp(changed)["fingerprint"] != f0["fingerprint"]
    assert fp(base.unionByName(base.where("k = 1")))["fingerprint"] != f0["fingerprint"]
    assert fp(base.where("k < 3"))["fingerprint"] != f0["fingerprint"]
    assert fp(base.withColumnRenamed("s", "t"))["fingerprint"] != f0["fingerprint"]
    nan_vs_null = spark.createDataFrame([(2, None, None)], "k bigint, s string, d double")
    assert fp(nan_vs_null)["fingerprint"] != fp(base.where("k = 2"))["fingerprint"]


def test_records_accept_and_reject(spark):
    # Request bodies below are made up for the test.
    bodies = [
        '{"timestamp": "2024-09-01T00:00:00Z"}',
        '{"sensor_id": "abc", "timestamp": "t"}',
        '{"sensor_id": "7", "timestamp": "t", "temperature_sensor": "27.5", "extra": 1}',
        '{"sensor_id": 8.0, "timestamp": "t", "temperature_sensor": "warm"}',
        '{"sensor_id": 9, "timestamp": "t", "gateway_id": 5}',
        '{"sensor_id": 9, "timestamp": "t"',
        '[1, 2]',
        '{"sensor_id": 10, "timestamp": "t", "temperature_gateway": null, "gateway_id": " gw "}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    got = {r["request_id"]: r for r in parse_records(df, keep=("request_id",)).collect()}
    assert [got[i]["accepted"] for i in range(8)] == [False, False, True, False, False, False, False, True]
    assert got[2]["sensor_id"] == 7 and got[2]["temperature_sensor"] == 27.5
    assert got[7]["gateway_id"] == " gw " and got[7]["temperature_gateway"] is None
    assert all(got[i]["error"] for i in (0, 1, 3, 4, 5, 6)) and got[1]["sensor_id"] is None


def test_record_ids_and_repeated_fields(spark):
    # Made-up request bodies.
    ids = {"1e7": 10**7, "1.2E8": 12 * 10**7, "1.5e0": None, '"7\\n"': None, '"-7"': -7, "9007199254740993": 9007199254740993, "1e30": None}
    bodies = [f'{{"sensor_id": {i}, "timestamp": "t", "note": 1, "note": 2}}' for i in ids]
    rows = parse_records(spark.createDataFrame([(b,) for b in bodies], "body string"), keep=("body",)).collect()
    assert {r["body"]: r["sensor_id"] for r in rows} == dict(zip(bodies, ids.values()))
    assert [r["accepted"] for r in rows] == [i is not None for i in ids.values()]


def test_state_round_trip(spark, scratch):
    state, _ = FeatureBuilder().fit(hives(spark))
    path = f"{scratch}/state"
    state.save(path)
    other = spark.newSession()
    loaded = FittedFeatures.load(other, path)
    batch = spark.createDataFrame([(10, 1, 21.0, 20.0, 6.0, "S"), (12, 99, None, 25.0, 9.0, "L")], HIVE_COLUMNS)
    a = sorted(state.transform(batch).collect())
    b = sorted(loaded.transform(other.createDataFrame(batch.collect(), HIVE_COLUMNS)).collect())
    assert a == b
    with pytest.raises(FileNotFoundError):
        FittedFeatures.load(spark, f"{scratch}/absent")


def test_required_columns_error(spark):
    df = spark.createDataFrame([(1,)], "sensor_id bigint")
    with pytest.raises(q.MissingColumnsError):
        q.check_required_columns(df, ("sensor_id", "timestamp", "size"))


def test_settings_from_config():
    from apiary.config import settings_from_config

    cfg = {
        "data": {"target_column": "size", "validation": {"required_columns": ["sensor_id", "size"], "sensor_ranges": {"temperature_sensor": [0, 60]}}},
        "preprocessing": {"fillna_strategy": "median", "outlier_quantiles": {"temperature_sensor_mean": [0.05, 0.95]}},
        "model": {"hyperparameters": {"n_estimators": 5, "max_depth": None, "random_state": 7, "n_jobs": -1}},
        "training": {"test_size": 0.3, "stratify_by_target": False},
    }
    s = settings_from_config(cfg)
    assert s.features.fill_strategy == "median" and s.features.trim_rules == (("temperature_sensor_mean", 0.05, 0.95),)
    assert s.forest.n_estimators == 5 and s.forest.max_depth is None and s.seed == 7
    assert s.required_columns == ("sensor_id", "size") and s.range_rules == (("temperature_sensor", 0.0, 60.0),)
    assert s.test_size == 0.3 and not s.stratify
    with pytest.raises(ValueError):
        settings_from_config({"model": {"hyperparameters": {"bogus": 1}}})


def test_lookup_join_paths_agree(spark):
    from apiary.operators.stats import lookup_join

    # Made-up keys: key 1 is heavy, some rows have no key.
    facts = spark.createDataFrame([(i, 1 if i % 3 else (None if i % 2 else i % 50)) for i in range(600)], "row_id bigint, k bigint")
    table = spark.createDataFrame([(k, float(k) * 2, 400 if k == 1 else 5) for k in range(0, 50)], "k bigint, v double, rows bigint")
    want = sorted(lookup_join(facts, table, "k", "left").select("row_id", "k", "v").collect())
    for how in ("left", "inner"):
        got = lookup_join(facts, table, "k", how, broadcast_bytes=0)
        expect = want if how == "left" else [r for r in want if r["k"] is not None]
        assert sorted(got.select("row_id", "k", "v").collect()) == expect


def test_large_lookup_join_reads_the_rows_once_and_spreads_heavy_keys(spark, scratch):
    from apiary.operators.stats import hot_keys, lookup_join

    # Made-up keys: a third of the rows has key 7, a third has none.
    k = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 900)
    spark.range(9000).select("id", k.alias("k")).write.parquet(f"{scratch}/facts")
    facts = spark.read.parquet(f"{scratch}/facts")
    assert 7 in hot_keys(facts, "k") and len(hot_keys(facts, "k")) <= 500
    table = spark.range(900).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = lookup_join(facts, table, "k", "left", broadcast_bytes=0)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("Join") == 1
    assert joined.count() == 9000 and joined.where("v <=> k * 2").count() == 9000


def test_feature_fill_from_statistics_equals_row_pass(spark, data_root):
    import os

    from apiary.plans.features import feature_fill_by_sensor
    from apiary.operators.features import feature_candidates, select_features

    readings = spark.read.parquet(os.path.join(data_root, "sf0.001", "readings.parquet"))
    builder = FeatureBuilder()
    raw_fill, stats, joined = builder.engineer_fit(readings)
    kept, _, kept_stats = builder.trim_with_stats(joined, stats, raw_fill.rows)
    features = select_features(kept, feature_candidates(builder.settings.base_temperatures, builder.settings.signal))
    by_sensor = feature_fill_by_sensor(kept_stats, features, builder.settings.signal, raw_fill)
    by_rows = fit_fill_values(kept, numeric=features)
    assert by_sensor.gaps == by_rows.gaps
    assert set(by_sensor.values) == set(by_rows.values)
    for f, v in by_rows.values.items():
        assert approx(by_sensor.values[f], v, 1e-9)
