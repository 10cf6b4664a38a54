"""How far the features of a new batch have moved from those of the training readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apiary.config import FeatureSettings
from apiary.operators.features import feature_candidates, select_features
from apiary.plans.features import FeatureBuilder


def feature_moments(readings: DataFrame, settings: FeatureSettings, prefix: str) -> DataFrame:
    """Mean and sample deviation of each feature, built from these readings alone and untrimmed."""
    _, _, rows = FeatureBuilder(settings).engineer_fit(readings)
    features = select_features(rows, feature_candidates(settings.base_temperatures, settings.signal))
    moments = [F.struct(F.lit(f).alias("feature"), F.avg(f).alias(f"{prefix}_mean"), F.stddev_samp(f).alias(f"{prefix}_std")) for f in features]
    return rows.agg(F.array(*moments).alias("moments")).select(F.inline("moments"))


def feature_drift(training: DataFrame, batch: DataFrame, settings: FeatureSettings | None = None) -> DataFrame:
    """Per feature: both means and deviations, the shift in training deviations, their ratio,
    and the share of the batch's sensors that training never saw."""
    s = settings or FeatureSettings()
    known = training.select(s.key).distinct().withColumn("known", F.lit(True))
    sensors = batch.select(s.key).where(F.col(s.key).isNotNull()).distinct().join(known, s.key, "left")
    unseen = sensors.agg(F.avg(F.col("known").isNull().cast("double"))).collect()[0][0]
    both = feature_moments(training, s, "training").join(feature_moments(batch, s, "batch"), "feature", "full")
    spread = F.nullif(F.col("training_std"), F.lit(0.0))
    return both.select(
        "feature", "training_mean", "batch_mean", "training_std", "batch_std",
        ((F.col("batch_mean") - F.col("training_mean")) / spread).alias("mean_shift"),
        (F.col("batch_std") / spread).alias("spread_ratio"),
        F.lit(unseen).cast("double").alias("unseen_sensor_share"),
    )
