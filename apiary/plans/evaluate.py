"""Score a new labelled batch with a saved model and state, and report test metrics.

The batch is validated under the training rules, transformed with the saved state
(batch-mean fallback), and every row is predicted.  Rows without a label are excluded
and counted; labels compare as exact strings, so labels the model never saw count as
wrong and stay out of the confusion matrix, which covers the trained classes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import TrainSettings, settings_from_config
from apiary.functions.timestamps import utc_date, utc_instant
from apiary.operators import evaluation as ev
from apiary.operators import quality as q
from apiary.operators.model import ForestModel
from apiary.operators.profile import table_profile
from apiary.plans.features import FittedFeatures
from apiary.plans.train import write_report
from apiary.session import materialize
from apiary.sources import model_store as store
from apiary.sources.csv_files import load_readings
from apiary.sources.run_history import append_run


def load_version(spark: SparkSession, root: str, version: str | None = None):
    """(version, state, model, metadata) of ``version`` or the newest one."""
    version = version or store.newest_version(spark, root)
    vdir = store.version_dir(root, version)
    model, meta = ForestModel.load(spark, f"{vdir}/model")
    state = FittedFeatures.load(spark, meta.get("state_path", f"{vdir}/state"))
    if not state.features:
        state.features = list(model.features)
    return version, state, model, meta


def evaluate(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    version: str | None = None,
    settings: TrainSettings | None = None,
) -> DataFrame:
    """One row: rows_evaluated, rows_null_label, test_accuracy, test_f1_macro."""
    s = settings or TrainSettings()
    label = s.features.label
    version, state, model, meta = load_version(spark, root, version)
    q.check_required_columns(batch, s.required_columns)
    vdir = store.version_dir(root, version)
    tag = store.new_version()
    reports = f"{vdir}/evaluations/{tag}"
    if s.report_nulls or s.range_rules:
        write_report(spark, table_profile(batch, s.range_rules, hashed=False), s, reports)

    if label in batch.columns:
        renamed = batch.withColumnRenamed(label, "__actual")
    else:
        renamed = batch.withColumn("__actual", F.lit(None).cast("string"))
    feats = state.transform(renamed, fallback="batch", keep=("__actual",)).withColumn("actual", F.col("__actual").cast("string"))
    counts = materialize(model.predicted_counts(model.like_rows(feats, "actual"), "actual"))
    null_label = counts.where(F.col("actual").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0]
    labelled = counts.where(F.col("actual").isNotNull())
    acc = ev.accuracy(labelled).collect()[0]
    f1 = ev.f1_macro(labelled).collect()[0]
    confusion = ev.confusion_matrix(labelled, model.classes)
    confusion.write.parquet(f"{reports}/test_confusion")
    order = {c: i for i, c in enumerate(model.classes)}
    conf_rows = sorted(confusion.collect(), key=lambda r: (order[r["actual"]], order[r["predicted"]]))
    result = spark.createDataFrame(
        [(int(acc["rows"]), int(null_label), acc["accuracy"], f1["f1_macro"])],
        "rows_evaluated bigint, rows_null_label bigint, test_accuracy double, test_f1_macro double",
    )
    result.withColumn("model_version", F.lit(version)).write.parquet(f"{reports}/metrics")
    append_run(
        spark,
        store.history_path(root),
        {
            "run_timestamp": tag,
            "run_kind": "evaluate",
            "config_path": "",
            "model_path": f"{vdir}/model",
            "preprocessor_state_path": None,
            "features_used": model.features,
            "hyperparameters": {k: (None if v is None else int(v)) for k, v in meta.get("hyperparameters", {}).items()} or None,
            "metrics": {
                "train_accuracy": None,
                "val_accuracy": None,
                "train_f1_macro": None,
                "val_f1_macro": None,
                "test_accuracy": acc["accuracy"],
                "test_f1_macro": f1["f1_macro"],
            },
            "classes": model.classes,
            "confusion": [int(r["n"]) for r in conf_rows],
            "importances": None,
        },
    )
    return result


def evaluate_from_config(spark: SparkSession, config: dict, path: str, root: str, version: str | None = None) -> DataFrame:
    """Evaluate the CSV file at ``path`` under the rules of a training configuration.

    A missing file is replaced by its backup.  Rejected lines go to ``<root>/quarantine``.
    The label counts as required only if the configuration lists it; without labels, all
    rows are counted as unlabelled and the metrics are NULL.
    """
    settings = settings_from_config(config)
    batch, rejected = load_readings(spark, [{"type": "csv", "path": path}])
    batch = batch.withColumn(settings.features.row_id, F.xxhash64("file_name", "line_no")).drop("file_name", "line_no")
    rejected.write.parquet(f"{root.rstrip('/')}/quarantine/{store.new_version()}")
    return evaluate(spark, batch, root, version, settings)


def accuracy_by_day(spark: SparkSession, batch: DataFrame, root: str, version: str | None = None,
                    tolerance: float = 0.05, label: str = "size") -> DataFrame:
    """Accuracy of the saved model per UTC day of labelled readings, beside its validation accuracy.

    A day is degraded when its accuracy is more than ``tolerance`` below the validation's.
    Degraded days are also written, with the model version, to ``<root>/alerts``.
    """
    version, state, model, meta = load_version(spark, root, version)
    rows = batch.withColumns({"__day": utc_date(utc_instant(F.col("timestamp"))), "__actual": F.col(label)}).drop(label)
    pred = model.predict(state.transform(rows, fallback="batch", keep=("__day", "__actual"))).where("__actual is not null")
    expected = F.lit(meta["metrics"]["val_accuracy"]).cast("double")
    days = pred.groupBy(F.col("__day").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("__actual")).cast("double")).alias("test_accuracy"),
    )
    days = materialize(days.withColumns({
        "validation_accuracy": expected,
        "degraded": F.coalesce(F.col("test_accuracy") < expected - tolerance, F.lit(False)),
    }))
    days.where("degraded").withColumn("model_version", F.lit(version)).write.parquet(f"{root.rstrip('/')}/alerts/{store.new_version()}")
    return days
