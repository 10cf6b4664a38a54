"""A whole training run, from raw readings to a versioned model in the registry.

Order: check required columns, profile the input in one pass (gaps, ranges, means for gap
filling, and a fingerprint as data version; rows stay unchanged), learn the feature state and
training table, split with seed and strata, fit the forest on the train side only, measure
both sides, then write state, model, reports and one run-history row.  Only scalars, the count table and the
forest reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import TrainSettings
from apiary.operators import evaluation as ev
from apiary.operators import quality as q
from apiary.operators.model import ForestModel, fit_forest
from apiary.operators.profile import TableProfile, stored_profile, table_profile
from apiary.operators.split import assign_split
from apiary.plans.features import FeatureBuilder, FittedFeatures
from apiary.session import materialize, spread
from apiary.sources import model_store as store
from apiary.sources.run_history import append_run


@dataclass
class TrainResult:
    version: str
    root: str
    state: FittedFeatures
    model: ForestModel
    metrics: DataFrame  # split, metric, rows, value
    data_version: str
    summary: dict


def settings_record(s: TrainSettings) -> dict:
    """A JSON-ready record of everything that shapes a trained model."""
    import dataclasses
    import json

    return json.loads(json.dumps(dataclasses.asdict(s)))


def split_metrics(model: ForestModel, rows: DataFrame, label: str, split_col: str = "split") -> tuple[DataFrame, dict, DataFrame]:
    """Accuracy and macro F1 per split from one count table; also the per-split counts."""
    spark = rows.sparkSession
    labelled = rows.where(F.col(label).isNotNull()).withColumns({"split": F.col(split_col), "actual": F.col(label).cast("string")})
    counts = materialize(model.predicted_counts(model.like_rows(labelled, "split", "actual"), "split", "actual"))
    rows = []
    summary = {}
    for side in ("train", "validation"):
        c = counts.where(F.col("split") == side).drop("split")
        acc = ev.accuracy(c).collect()[0]
        f1 = ev.f1_macro(c).collect()[0]
        rows.append((side, "accuracy", int(acc["rows"]), acc["accuracy"]))
        rows.append((side, "f1_macro", int(acc["rows"]), f1["f1_macro"]))
        summary[side] = {"rows": int(acc["rows"]), "accuracy": acc["accuracy"], "f1_macro": f1["f1_macro"]}
    table = spark.createDataFrame(rows, "split string, metric string, rows bigint, value double")
    return table, summary, counts


def write_report(spark: SparkSession, profile: TableProfile, settings: TrainSettings, path: str) -> None:
    """Write the gaps and range violations that the settings ask for."""
    if settings.report_nulls:
        profile.null_table(spark).write.parquet(f"{path}/null_profile")
    if settings.range_rules:
        profile.range_table(spark).write.parquet(f"{path}/range_check")


def train(
    spark: SparkSession,
    readings: DataFrame,
    root: str,
    settings: TrainSettings | None = None,
    config_path: str = "",
    profile: TableProfile | None = None,
) -> TrainResult:
    """Run a training job and register the result under ``root``.

    ``profile`` is that of ``readings``, if known; otherwise it takes one pass.
    """
    s = settings or TrainSettings()
    fs = s.features
    builder = FeatureBuilder(fs)
    q.check_required_columns(readings, s.required_columns)
    version = store.new_version()
    vdir = store.version_dir(root, version)
    reports = f"{vdir}/reports"
    profile = profile or table_profile(readings, s.range_rules, builder.measures(readings))
    write_report(spark, profile, s, reports)
    data_version = profile.data_version

    state, table = builder.fit(readings, profile.fill_values())
    table = materialize(spread(table))
    split, sizes = assign_split(table, fs.row_id, fs.label, test_size=s.test_size, seed=s.seed, stratify=s.stratify)
    model = fit_forest(split.where(F.col("split") == "train"), state.features, fs.label, s.forest)
    metrics, summary, counts = split_metrics(model, split, fs.label)

    val_counts = counts.where(F.col("split") == "validation").drop("split")
    confusion = ev.confusion_matrix(val_counts, model.classes)
    order = {c: i for i, c in enumerate(model.classes)}
    conf_rows = sorted(confusion.collect(), key=lambda r: (order[r["actual"]], order[r["predicted"]]))
    confusion.write.parquet(f"{reports}/validation_confusion")
    model.importances(spark).write.parquet(f"{reports}/importances")

    state.save(f"{vdir}/state")
    run_metrics = {
        "train_accuracy": summary["train"]["accuracy"],
        "val_accuracy": summary["validation"]["accuracy"],
        "train_f1_macro": summary["train"]["f1_macro"],
        "val_f1_macro": summary["validation"]["f1_macro"],
    }
    model.save(
        f"{vdir}/model",
        {
            "model_version": version,
            "hyperparameters": s.forest.as_record(),
            "metrics": run_metrics,
            "trained_features": state.features,
            "data_version": data_version,
            "state_path": f"{vdir}/state",
            "train_settings": settings_record(s),
            "split_rows": {k: v["rows"] for k, v in summary.items()},
        },
    )
    append_run(
        spark,
        store.history_path(root),
        {
            "run_timestamp": version,
            "run_kind": "train",
            "config_path": config_path,
            "model_path": f"{vdir}/model",
            "preprocessor_state_path": f"{vdir}/state",
            "features_used": state.features,
            "hyperparameters": {k: (None if v is None else int(v)) for k, v in s.forest.as_record().items()},
            "metrics": {**run_metrics, "test_accuracy": None, "test_f1_macro": None},
            "classes": model.classes,
            "confusion": [int(r["n"]) for r in conf_rows],
            "importances": model.importance_list(),
        },
    )
    store.add_to_index(spark, root, version, data_version, settings_record(s))
    return TrainResult(version, root, state, model, metrics, data_version, summary)


def train_from_config(spark: SparkSession, config: dict, root: str, config_path: str = "") -> TrainResult:
    """Load the configured CSV source (with backup fallback), then run :func:`train`.

    Rejected CSV lines are written to ``<root>/quarantine/<version-like stamp>``.
    """
    from apiary.config import settings_from_config
    from apiary.sources.csv_files import load_readings

    settings = settings_from_config(config)
    readings, rejected = load_readings(spark, (config.get("data", {}) or {}).get("sources"))
    # CSV lines carry no row id; file name and line number identify a reading exactly.
    readings = readings.withColumn(
        settings.features.row_id, F.xxhash64("file_name", "line_no")
    ).drop("file_name", "line_no")
    rejected.write.parquet(f"{root.rstrip('/')}/quarantine/{store.new_version()}")
    return train(spark, readings, root, settings, config_path=config_path)


def known_profile(spark: SparkSession, table: str, root: str, settings: TrainSettings) -> TableProfile:
    """The profile of the Parquet table at ``table``; only files new to the registry are read."""
    measures = FeatureBuilder(settings.features).measures(spark.read.parquet(table))
    return stored_profile(spark, table, f"{root.rstrip('/')}/file_profiles", settings.range_rules, measures)


def train_on_table(spark: SparkSession, table: str, root: str, settings: TrainSettings | None = None) -> TrainResult:
    """:func:`train` on the Parquet table at ``table``, whose file profiles are kept."""
    s = settings or TrainSettings()
    return train(spark, spark.read.parquet(table), root, s, profile=known_profile(spark, table, root, s))


def model_for(spark: SparkSession, table: str, root: str, settings: TrainSettings | None = None) -> str:
    """The version under ``root`` trained on the Parquet table at ``table`` (same content
    fingerprint) with these settings; trains and registers one when there is none.

    If the registry knows the table's files, no reading is read to find the version.
    """
    s = settings or TrainSettings()
    found = store.find_version(spark, root, known_profile(spark, table, root, s).data_version, settings_record(s))
    return found or train_on_table(spark, table, root, s).version
