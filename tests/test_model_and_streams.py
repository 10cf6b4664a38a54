"""Forest invariants, the training run, and stream restarts without loss or repeats."""

import os

import pytest
from pyspark.sql import functions as F

from apiary.config import ForestSettings, TrainSettings
from apiary.operators.model import ForestModel, NotFittedError
from apiary.plans.evaluate import evaluate, load_version
from apiary.plans.score import Scorer, split_requests
from apiary.plans.train import train
from apiary.sources import csv_lines as csv
from apiary.sources.records import parse_records
from apiary.streaming.csv_files import read_committed, start_csv_stream
from apiary.streaming.records import read_records, start_record_stream
from apiary.streaming.scoring import read_scored, start_score_stream

SMALL = TrainSettings(forest=ForestSettings(n_estimators=5, max_depth=4, random_state=42))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def trained(spark, tables):
    import tempfile

    root = tempfile.mkdtemp(prefix="apiary-registry-")
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    return root, train(spark, readings, root, SMALL)


def test_training_run_and_registry(spark, trained):
    root, result = trained
    m = {(r["split"], r["metric"]): r for r in result.metrics.collect()}
    for key, r in m.items():
        assert 0.0 <= r["value"] <= 1.0
    assert m[("train", "accuracy")]["rows"] + m[("validation", "accuracy")]["rows"] > 0
    assert result.model.classes == sorted(result.model.classes)
    hist = spark.read.parquet(f"{root}/history").collect()
    assert len(hist) == 1 and hist[0]["run_timestamp"] == result.version and len(hist[0]["confusion"]) == 9
    imp = result.model.importances(spark).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))


def test_probabilities_and_reload(spark, trained, tables):
    root, result = trained
    feats = result.state.transform(spark.read.parquet(f"{tables}/eval_readings.parquet"))
    pred = result.model.predict(feats).collect()
    for r in pred:
        p = r["probabilities"]
        assert set(p) == set(result.model.classes) and abs(sum(p.values()) - 1.0) < 1e-9
        best = max(result.model.classes, key=lambda c: (p[c], -result.model.classes.index(c)))
        assert r["predicted"] == best
    _, _, reloaded, meta = load_version(spark.newSession(), root, result.version)
    again = reloaded.predict(feats).collect()
    assert [r["predicted"] for r in again] == [r["predicted"] for r in pred]
    assert meta["model_version"] == result.version and meta["features"] == result.model.features


def test_unfitted_model_errors(spark):
    with pytest.raises(NotFittedError):
        ForestModel(None, ["a"], ["x"]).predict(spark.createDataFrame([(1.0,)], "a double"))


def test_evaluate_counts_null_labels(spark, trained, tables):
    root, result = trained
    ev = spark.read.parquet(f"{tables}/eval_readings.parquet")
    row = evaluate(spark, ev, root, result.version, SMALL).collect()[0]
    assert row["rows_evaluated"] == ev.where("size IS NOT NULL").count()
    assert row["rows_null_label"] == ev.where("size IS NULL").count()
    with pytest.raises(FileNotFoundError):
        evaluate(spark, ev, f"{root}/nothing-here")


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, the way files arrive in a folder."""
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_record_stream_restart(spark, tables, scratch):
    requests = spark.read.parquet(f"{tables}/score_requests.parquet")
    stage = f"{scratch}/stage"
    files = _land(requests, stage, 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    reader = lambda: spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    for i, f in enumerate(files):
        os.link(f"{stage}/{f}", f"{landing}/{f}")
        if i in (1, 3):  # stop and restart twice
            start_record_stream(reader(), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = read_records(spark, f"{scratch}/out")
    want = parse_records(requests, keep=("request_id", "received_at"))
    assert got.count() == requests.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0 and want.select(got.columns).exceptAll(got).count() == 0


def test_csv_stream_restart(spark, tables, scratch):
    lines = spark.read.parquet(f"{tables}/reading_lines.parquet")
    stage = f"{scratch}/stage"
    lines.repartition(4, "line_id").write.parquet(stage)  # the lines of each file land in all parts
    files = sorted(f for f in os.listdir(stage) if f.endswith(".parquet"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, f in enumerate(files):
        os.link(f"{stage}/{f}", f"{landing}/{f}")
        src = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        # A stop while a batch is committed leaves an unfinished write behind.
        os.makedirs(f"{scratch}/out/commits/_temporary/0", exist_ok=True)
        start_csv_stream(src, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = read_committed(spark, f"{scratch}/out")
    want, _ = csv.split_parsed(csv.parse_lines(lines))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_score_stream_equals_batch_and_refuses_batch_fallback(spark, trained, tables, scratch):
    root, result = trained
    requests = spark.read.parquet(f"{tables}/score_requests.parquet")
    stage = f"{scratch}/stage"
    _land(requests, stage, 3)
    src = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(stage)
    version, queries = start_score_stream(spark, src, root, f"{scratch}/out", f"{scratch}/ckpt")
    for q in queries:
        q.awaitTermination()
    assert start_score_stream(spark, src, root, f"{scratch}/out", f"{scratch}/ckpt")[0] == version
    with pytest.raises(ValueError):
        start_score_stream(spark, src, root, f"{scratch}/out", f"{scratch}/ckpt", version="20000101_000000")
    got = read_scored(spark, f"{scratch}/out")
    accepted, _ = split_requests(requests)
    want = Scorer(spark, root, version).score(accepted)
    key = ["request_id", "received_at", "sensor_id", "predicted_strength", "model_version"]
    assert got.count() == want.count()
    assert got.select(key).exceptAll(want.select(key)).count() == 0
    stream = spark.readStream.schema(requests.schema).parquet(stage)
    acc_stream, _ = split_requests(stream)
    with pytest.raises(ValueError):
        result.state.transform(acc_stream, fallback="batch")


def test_train_from_config_reads_csv_files(spark, tables, scratch):
    from apiary.plans.train import train_from_config

    # Write a CSV file of real readings rows, then train from a configuration naming it.
    df = spark.read.parquet(f"{tables}/readings.parquet").drop("row_id")
    df.coalesce(1).write.option("header", True).option("nullValue", "").csv(f"{scratch}/csv")
    part = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")][0]
    cfg = {
        "data": {"sources": [{"type": "csv", "path": f"{scratch}/csv/{part}"}], "target_column": "size"},
        "model": {"hyperparameters": {"n_estimators": 3, "max_depth": 3, "random_state": 42}},
        "training": {"test_size": 0.2, "stratify_by_target": True},
    }
    result = train_from_config(spark, cfg, f"{scratch}/registry")
    assert result.summary["train"]["rows"] > 0 and result.model.forest.getNumTrees == 3


def test_registry_returns_matching_version(spark, trained, tables):
    import time

    from apiary.plans.train import model_for
    from apiary.sources.model_store import find_version

    root, result = trained
    readings = f"{tables}/readings.parquet"
    t0 = time.perf_counter()
    assert model_for(spark, readings, root, SMALL) == result.version
    assert time.perf_counter() - t0 < 60
    other = TrainSettings(forest=ForestSettings(n_estimators=6, max_depth=4, random_state=42))
    from apiary.plans.train import settings_record

    assert find_version(spark, root, result.data_version, settings_record(other)) is None
    assert find_version(spark, root, "0" * 64, settings_record(SMALL)) is None
