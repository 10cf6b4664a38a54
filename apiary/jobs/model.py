"""Training, evaluation, prediction and scoring jobs over the readings tables.

Models live in one registry under ``spark.checkpoint.dir``.  ``train_job`` always trains
and registers a new version; the other jobs use the newest version trained on the same
readings (by content fingerprint, kept per data file) with the same settings, training one
only when none exists, and then work from what was saved, exactly as separate processes would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import FIXED_BAND_FEATURES, ForestSettings, LABEL, ROW_ID, TrainSettings
from apiary.operators.model import ForestModel, fit_forest
from apiary.operators.split import assign_split, sample_rows
from apiary.sources.fs import list_names
from apiary.sources.model_store import add_to_index, find_version, new_version, version_dir
from apiary.plans import drift
from apiary.plans.evaluate import accuracy_by_day, evaluate, load_version
from apiary.plans.evaluate_files import evaluate_files as evaluate_delivered_files
from apiary.plans.fixed_band import fixed_band_features
from apiary.plans.score import Scorer, split_requests, strength_by_sensor
from apiary.plans.train import known_profile, model_for, settings_record, train_on_table
from apiary.plans.tune import tune
from apiary.session import checkpoint_root, materialize, new_run_dir, spread
from apiary.sources.tables import read_table, table_path


FIXED_BAND_FOREST = ForestSettings(n_estimators=100, max_depth=15, min_samples_leaf=1, random_state=42)


def registry_root(spark: SparkSession) -> str:
    """The model registry shared by the jobs, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/apiary/registry"


def _train_readings(spark: SparkSession, tables_dir: str, settings: TrainSettings | None = None):
    """Always train on readings, registering the run in the shared registry."""
    root = registry_root(spark)
    result = train_on_table(spark, table_path(tables_dir, "readings"), root, settings)
    return root, result


def _model_for_readings(spark: SparkSession, tables_dir: str, settings: TrainSettings | None = None):
    """(root, version) of a registered model trained on these readings; trains if none."""
    root = registry_root(spark)
    return root, model_for(spark, table_path(tables_dir, "readings"), root, settings)


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training run on readings; accuracy and macro F1 per split."""
    _, result = _train_readings(spark, tables_dir)
    return result.metrics


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the forest fitted on the train split: classes, features, rows, trees."""
    root, version = _model_for_readings(spark, tables_dir)
    _, _, m, meta = load_version(spark, root, version)
    return spark.createDataFrame(
        [(m.classes, m.features, int(meta["split_rows"]["train"]), int(m.forest.getNumTrees))],
        "classes array<string>, features array<string>, train_rows bigint, trees int",
    )


def _eval_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, version = _model_for_readings(spark, tables_dir)
    _, state, model, _ = load_version(spark, root, version)
    feats = state.transform(read_table(spark, tables_dir, "eval_readings"), fallback="batch")
    return model.predict(feats)


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted colony strength for every eval_readings row."""
    return _eval_predictions(spark, tables_dir).select(ROW_ID, "predicted")


def forest_predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities for every eval_readings row, keyed by class name."""
    return _eval_predictions(spark, tables_dir).select(ROW_ID, "probabilities")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked impurity importances of the fitted forest, top five marked."""
    root, version = _model_for_readings(spark, tables_dir)
    return load_version(spark, root, version)[2].importances(spark)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of eval_readings before and after saving and reloading the model."""
    root, result = _train_readings(spark, tables_dir)
    feats = result.state.transform(read_table(spark, tables_dir, "eval_readings"), fallback="batch")
    other = spark.newSession()
    _, _, reloaded, _ = load_version(other, root, result.version)
    # Both models score the same rows in one plan: the reloaded one reads the features
    # that the original carried through.
    before = result.model.predict(feats, label_col="predicted_before", proba_col="p_before")
    both = reloaded.predict(before, label_col="predicted_after", proba_col="p_after")
    same = (F.size("p_before") == F.size("p_after")) & F.forall(
        F.map_keys("p_before"),
        lambda k: F.coalesce(F.abs(F.element_at("p_before", k) - F.element_at("p_after", k)) <= 1e-12, F.lit(False)),
    )
    return both.select(ROW_ID, "predicted_before", "predicted_after", same.alias("same_probabilities"))


def evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and macro F1 of the saved model on eval_readings."""
    root, version = _model_for_readings(spark, tables_dir)
    return evaluate(spark, read_table(spark, tables_dir, "eval_readings"), root, version)


def _scored_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Scores of all accepted requests, and the model's classes; rejected ones are set aside."""
    root, version = _model_for_readings(spark, tables_dir)
    scorer = Scorer(spark, root, version)
    accepted, rejected = split_requests(read_table(spark, tables_dir, "score_requests"))
    rejected.write.parquet(new_run_dir(spark, "rejected-requests"))
    return scorer.score(accepted), scorer.model.classes


def score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-score every accepted scoring request with the newest model of these readings."""
    return _scored_requests(spark, tables_dir)[0]


def per_sensor_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's majority strength and mean class probabilities over its scored requests."""
    return strength_by_sensor(*_scored_requests(spark, tables_dir))


def performance_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's accuracy on eval_readings day by day, with degraded days marked."""
    root, version = _model_for_readings(spark, tables_dir)
    return accuracy_by_day(spark, read_table(spark, tables_dir, "eval_readings"), root, version)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of eval_readings has moved from readings."""
    return drift.feature_drift(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "eval_readings"))


def _fixed_band_model(spark: SparkSession, tables_dir: str, grow: bool) -> tuple[ForestModel, DataFrame]:
    """The older recipe's forest and its split table; a saved forest is used unless ``grow``."""
    root, settings = f"{registry_root(spark)}-fixed-band", TrainSettings(forest=FIXED_BAND_FOREST, stratify=False)
    data_version = known_profile(spark, table_path(tables_dir, "readings"), root, settings).data_version
    table = materialize(spread(fixed_band_features(read_table(spark, tables_dir, "readings"))))
    split, _ = assign_split(table, ROW_ID, LABEL, test_size=0.2, seed=42, stratify=False)
    version = None if grow else find_version(spark, root, data_version, settings_record(settings))
    if version is not None:
        return ForestModel.load(spark, f"{version_dir(root, version)}/model")[0], split
    model, version = fit_forest(split.where(F.col("split") == "train"), list(FIXED_BAND_FEATURES), LABEL, FIXED_BAND_FOREST), new_version()
    model.save(f"{version_dir(root, version)}/model", {"recipe": "fixed_band"})
    add_to_index(spark, root, version, data_version, settings_record(settings))
    return model, split


def fixed_band_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older recipe's forest: ten features, 80/20 unstratified split, 100 trees of depth 15."""
    model, split = _fixed_band_model(spark, tables_dir, grow=True)
    counts = model.predicted_counts(model.like_rows(split, "split", LABEL), "split", LABEL)
    right = F.sum(F.when(F.col("predicted") == F.col(LABEL), F.col("n")).otherwise(0))
    return counts.groupBy("split").agg(F.sum("n").alias("rows"), (right / F.sum("n")).alias("accuracy"))


def validation_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation confusion counts of a training run, over the trained classes."""
    root, version = _model_for_readings(spark, tables_dir)
    return spark.read.parquet(f"{version_dir(root, version)}/reports/validation_confusion")


def evaluation_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test confusion counts of the saved model on eval_readings, over the trained classes."""
    root, version = _model_for_readings(spark, tables_dir)
    evaluate(spark, read_table(spark, tables_dir, "eval_readings"), root, version).collect()
    vdir = version_dir(root, version)
    newest = max(list_names(spark, f"{vdir}/evaluations"))
    return spark.read.parquet(f"{vdir}/evaluations/{newest}/test_confusion")


def sample_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded validation rows of the older recipe's saved forest: actual against predicted."""
    model, split = _fixed_band_model(spark, tables_dir, grow=False)
    picked = sample_rows(split.where(F.col("split") == "validation"), 5, 42, ROW_ID)
    return model.predict(picked).select(ROW_ID, F.col(LABEL).alias("actual"), "predicted")


def evaluate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the saved model on each delivered CSV file, with or without labels."""
    root, version = _model_for_readings(spark, tables_dir)
    return evaluate_delivered_files(spark, read_table(spark, tables_dir, "batch_files"), root, version)


def tune_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare forest parameters on sensors that the forests have not seen, and keep the best."""
    return tune(spark, read_table(spark, tables_dir, "readings"), registry_root(spark))
