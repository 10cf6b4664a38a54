"""Parameter search on unseen sensors, and evaluation of delivered files."""

import pytest
from pyspark.sql import functions as F

from apiary.config import ForestSettings, TrainSettings
from apiary.operators import evaluation as ev
from apiary.operators.quality import MissingColumnsError
from apiary.plans import tune as tuning
from apiary.plans.evaluate import evaluate
from apiary.plans.evaluate_files import evaluate_files, evaluate_files_from_config
from apiary.plans.train import train
from apiary.sources.csv_lines import parse_files
from apiary.sources.fs import list_names

SMALL = TrainSettings(forest=ForestSettings(n_estimators=4, max_depth=4))


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_folds_keep_sensors_together(spark):
    # Sensor 0 has a third of the rows; some rows have none.
    rows = [(0 if i % 3 == 0 else None if i % 50 == 1 else i % 40,) for i in range(3000)]
    df = spark.createDataFrame(rows, "sensor_id long")
    folds = lambda d: {(r.sensor_id, r.fold) for r in d.withColumn("fold", tuning.group_folds(d, "sensor_id")).distinct().collect()}
    found = folds(df)
    assert len(found) == len({s for s, _ in found}) == 41 and {f for _, f in found} == {0, 1, 2}
    assert folds(df.repartition(7)) == found
    assert {f for _, f in folds(df.where("sensor_id < 3"))} == {0, 1, 2}
    with pytest.raises(ValueError):
        tuning.group_folds(df.where("sensor_id < 2"), "sensor_id")


def test_search_keeps_the_best_for_later_runs(spark, tables, scratch):
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    with pytest.raises(FileNotFoundError):
        tuning.tuned_forest(spark, scratch)
    candidates = [ForestSettings(n_estimators=3, max_depth=d, class_weight=w) for d in (1, 6) for w in ("none", "balanced")]
    rows = tuning.tune(spark, readings, scratch, SMALL, candidates).collect()
    assert [(r.max_depth, r.class_weight) for r in rows] == [(1, "none"), (1, "balanced"), (6, "none"), (6, "balanced")]
    assert len({r.rows for r in rows}) == 1 and all(0 <= r.accuracy <= 1 for r in rows)
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].f1_macro == max(r.f1_macro for r in rows)
    kept = tuning.tuned_forest(spark, scratch)
    assert (kept.max_depth, kept.class_weight, kept.n_estimators) == (best[0].max_depth, best[0].class_weight, 3)
    assert train(spark, readings, scratch, TrainSettings(forest=kept)).model.forest.getNumTrees == 3


def test_metrics_by_group_equal_separate_metrics(spark):
    counts = spark.createDataFrame([("a", "S", "S", 3), ("a", "S", "L", 1), ("a", "XL", "L", 2), ("b", "M", "S", 5), ("c", "L", "L", 1)], "file string, actual string, predicted string, n long")
    found = {r.file: r[1:] for r in ev.metrics_by(counts, "file").collect()}
    for name in "abc":
        own = counts.where(F.col("file") == name)
        total = ev.accuracy(own).first()
        assert found[name] == (total.rows, pytest.approx(total.accuracy), pytest.approx(ev.f1_macro(own).first().f1_macro))


def test_each_file_is_a_batch_of_its_own(spark, tables, scratch):
    version = train(spark, spark.read.parquet(f"{tables}/readings.parquet"), scratch, SMALL).version
    header = "sensor_id,timestamp,temperature_sensor,temperature_gateway"
    made_up = [(97, "bad.csv", f"{header},size\nx,,1,1,S\n"), (98, "empty.csv", f"\r\n{header}\r\n"), (99, "unlabelled.csv", f"{header}\n1,t,20,10\n")]
    files = spark.read.parquet(f"{tables}/batch_files.parquet")
    files = files.union(spark.createDataFrame(made_up, files.schema))
    rows = {r.file_name: r for r in evaluate_files(spark, files, scratch, version, SMALL).collect()}
    assert len(rows) == files.count()
    assert tuple(rows["bad.csv"])[1:] == (True, 0, 0, None, None)
    assert tuple(rows["empty.csv"])[1:] == (False, 0, 0, None, None)
    assert tuple(rows["unlabelled.csv"])[1:] == (False, 1, 0, None, None)
    parsed = parse_files(files).where("accepted").drop("accepted", "reason", "line", "line_no")
    for name in sorted(n for n, r in rows.items() if r.labelled and r.records_accepted)[:2]:
        alone = evaluate(spark, parsed.where(F.col("file_name") == name).drop("file_name"), scratch, version, SMALL).first()
        assert rows[name][3:] == (alone.rows_evaluated, pytest.approx(alone.test_accuracy), pytest.approx(alone.test_f1_macro))

    lacking = spark.createDataFrame([(1, "f.csv", "sensor_id,size\n1,S\n")], files.schema)
    with pytest.raises(MissingColumnsError, match="f.csv: timestamp"):
        evaluate_files(spark, lacking, scratch, version, SMALL)
    config = {"evaluation": {"metrics_path": f"{scratch}/metrics"}}
    assert evaluate_files_from_config(spark, config, lacking, scratch, version).first().records_evaluated == 1
    kept = list_names(spark, f"{scratch}/metrics/{list_names(spark, f'{scratch}/metrics')[0]}")
    assert "confusion" in kept and "metrics" in kept and "quality" not in kept
    with pytest.raises(FileNotFoundError):
        evaluate_files(spark, files, f"{scratch}/nothing")
