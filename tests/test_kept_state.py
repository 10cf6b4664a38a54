"""What jobs keep for later runs, read back and checked; drift, daily accuracy and sensor scores."""

import os

import pytest
from pyspark.sql import functions as F

from apiary.config import ForestSettings, TrainSettings, settings_from_config
from apiary.jobs import features, impute, quality, splits
from apiary.operators import split as split_operator
from apiary.operators.model import class_weights, fit_forest, forest_params
from apiary.operators.quality import MissingColumnsError
from apiary.operators.split import assign_split
from apiary.plans.drift import feature_drift
from apiary.plans.evaluate import accuracy_by_day, evaluate, evaluate_from_config
from apiary.plans.features import FittedFeatures
from apiary.plans.score import strength_by_sensor
from apiary.plans.train import train
from apiary.session import checkpoint_root

# Readings invented for these tests.
COLUMNS = ("row_id bigint, sensor_id bigint, timestamp string, temperature_sensor double, temperature_gateway double, "
           "ihs_to_gw_transmission_strength double, firmware_version_sensor string, size string")
ROWS = [(i, i % 5, f"2021-04-0{1 + i % 3}T08:00:00Z", None if i == 7 else 14.0 + 3 * (i % 5) + i / 50, 9.0 + i % 4, -50.0 - i % 6, "a", "SML"[i % 3])
        for i in range(60)]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture
def tables(readings, scratch):
    for name in ("readings", "eval_readings"):
        readings.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _newest(spark, purpose):
    folder = f"{checkpoint_root(spark)}/apiary/{purpose}"
    return max((os.path.join(folder, f) for f in os.listdir(folder)), key=os.path.getmtime)


def test_fill_values_are_kept(spark, tables):
    impute.impute_mean(spark, tables)
    kept = spark.read.parquet(_newest(spark, "fill-values")).collect()
    known = [r[3] for r in ROWS if r[3] is not None]
    assert [(r.column_name, r.gaps) for r in kept] == [("temperature_sensor", 1)]
    assert kept[0].fill_number == pytest.approx(sum(known) / len(known))


def test_trims_and_state_are_kept(spark, tables):
    rows = features.quantile_trim(spark, tables).count()
    trims = spark.read.parquet(_newest(spark, "trim-records")).orderBy("position").collect()
    assert [t.column_name for t in trims] == ["temperature_sensor_mean", "temperature_gateway_mean"]
    assert len(ROWS) - sum(t.removed for t in trims) == rows
    table = features.features_fit_transform(spark, tables)
    state = FittedFeatures.load(spark, _newest(spark, "feature-state"))
    assert table.columns == ["row_id", *state.features, "size"] and state.stats.count() == 5


def test_split_assignment_is_kept(spark, tables):
    report = splits.stratified_split(spark, tables).collect()
    kept = spark.read.parquet(_newest(spark, "split-assignment"))
    assert kept.where("split = 'validation'").count() == sum(r.validation_rows for r in report)
    assert kept.select("row_id").distinct().count() == sum(r.rows for r in report)


def test_absent_column_stops_the_run(spark, readings, scratch):
    readings.write.parquet(f"{scratch}/readings.parquet")
    readings.drop("size").write.parquet(f"{scratch}/eval_readings.parquet")
    with pytest.raises(MissingColumnsError, match="size"):
        quality.required_columns(spark, scratch)
    assert spark.read.parquet(_newest(spark, "required-columns")).where("not present").count() == 1


def test_large_boundary_buckets_are_divided(spark, monkeypatch):
    rows = spark.range(3000).select(F.col("id").alias("row_id"), F.when(F.col("id") < 2900, "x").otherwise("y").alias("label"))
    plain = {r.row_id: r.split for r in assign_split(rows, "row_id", "label")[0].collect()}
    monkeypatch.setattr(split_operator, "RANKED_ROWS", 0)
    assert {r.row_id: r.split for r in assign_split(rows, "row_id", "label")[0].collect()} == plain
    assert sum(s == "validation" for s in plain.values()) == 600


def test_forest_parameters(spark):
    given = {"class_weight": "balanced", "criterion": "entropy", "bootstrap": False, "max_samples": 0.5}
    settings = settings_from_config({"model": {"hyperparameters": given}}).forest
    params = forest_params(settings, 4)
    assert (params["impurity"], params["bootstrap"], params["subsamplingRate"]) == ("entropy", False, 0.5)
    assert class_weights({"a": 30, "b": 10}, "balanced") == {"a": pytest.approx(2 / 3), "b": 2.0}
    # One value for both labels: only weights can make the rarer one win.
    rows = spark.createDataFrame([(1.0, "a")] * 30 + [(1.0, "b")] * 10, "v double, label string")
    heavy = fit_forest(rows, ["v"], "label", ForestSettings(n_estimators=3, class_weight={"b": 10.0}))
    assert heavy.predict(rows).select("predicted").distinct().collect()[0][0] == "b"


def test_drift_of_a_table_from_itself_and_from_a_warmer_one(spark, readings):
    for r in feature_drift(readings, readings).collect():
        assert r.unseen_sensor_share == 0
        assert r.mean_shift is None and r.training_std == 0 or (r.mean_shift, r.spread_ratio) == (pytest.approx(0), pytest.approx(1))
    warmer = readings.withColumn("temperature_sensor", F.col("temperature_sensor") + 5).withColumn("sensor_id", F.col("sensor_id") + 1)
    drift = {r.feature: r for r in feature_drift(readings, warmer).collect()}
    mean = drift["temperature_sensor_mean"]
    assert len(drift) == 14 and mean.batch_mean - mean.training_mean == pytest.approx(5) and mean.unseen_sensor_share == pytest.approx(0.2)


def test_accuracy_by_day_and_configured_evaluation(spark, readings, scratch):
    settings = TrainSettings(forest=ForestSettings(n_estimators=3, max_depth=3))
    result = train(spark, readings, scratch, settings)
    days = accuracy_by_day(spark, readings, scratch, result.version).collect()
    total = evaluate(spark, readings, scratch, result.version).collect()[0]
    assert sum(d.rows for d in days) == total.rows_evaluated == 60
    assert sum(d.rows * d.test_accuracy for d in days) / 60 == pytest.approx(total.test_accuracy)
    assert all(d.degraded == (d.test_accuracy < d.validation_accuracy - 0.05) for d in days)

    config = {"data": {"validation": {"required_columns": ["sensor_id", "temperature_sensor"]}}}
    for name, cells in (("labelled", slice(1, 8)), ("unlabelled", slice(1, 7))):
        names = [c.split()[0] for c in COLUMNS.split(", ")][cells]
        lines = [",".join(names)] + [",".join("" if v is None else str(v) for v in r[cells]) for r in ROWS]
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        row = evaluate_from_config(spark, config, f"{scratch}/{name}.csv", scratch, result.version).collect()[0]
        assert row.rows_evaluated + row.rows_null_label == 60


def test_redelivered_requests_count_once(spark):
    rows = [("r1", 1, 7, "S", 0.2), ("r1", 2, 7, "L", 0.6), ("r1", 2, 7, "L", 0.6), ("r2", 1, 7, "S", 0.4), ("r3", 1, None, "S", 0.0)]
    scored = spark.createDataFrame(rows, "request_id string, received_at int, sensor_id bigint, predicted_strength string, p double")
    scored = scored.withColumns({"prediction_probabilities": F.create_map(F.lit("L"), F.col("p"), F.lit("S"), 1 - F.col("p")), "model_version": F.lit("v")})
    found = {r.sensor_id: r for r in strength_by_sensor(scored, ["L", "S"]).collect()}
    assert (found[7].requests, found[7].majority_strength) == (2, "L") and found[None].requests == 1
    assert found[7].mean_probabilities == {"L": pytest.approx(0.5), "S": pytest.approx(0.5)}
