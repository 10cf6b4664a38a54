"""Score scoring records with the newest registered model, in batch or as a stream.

Each record is scored alone: features come from the stored statistics and fill values
only (``fallback="row"``), so a result never depends on which other records share its
batch.  The model version is resolved once, when the job starts, and stamped on every
output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.plans.evaluate import load_version
from apiary.sources.records import parse_records

SCORED_COLUMNS = ("request_id", "received_at", "sensor_id", "predicted_strength", "prediction_probabilities", "model_version")


class Scorer:
    """A pinned model version with its state, ready to score parsed records."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.version, self.state, self.model, self.meta = load_version(spark, root, version)

    def score(self, accepted: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at", "sensor_id")) -> DataFrame:
        """Predicted strength, class probabilities and model version per accepted record."""
        feats = self.state.transform(accepted, fallback="row", keep=keep)
        pred = self.model.predict(feats, label_col="predicted_strength", proba_col="prediction_probabilities")
        return pred.select(
            *keep,
            "predicted_strength",
            "prediction_probabilities",
            F.lit(self.version).alias("model_version"),
        )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) parsed records; rejected rows keep their reason and body."""
    parsed = parse_records(requests, keep=("request_id", "received_at", "body"))
    accepted = parsed.where("accepted").drop("body")
    rejected = parsed.where(~F.col("accepted")).select("request_id", "received_at", "error", "body")
    return accepted, rejected


def strength_by_sensor(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Per sensor: requests, most frequent predicted strength and mean class probabilities.

    Redelivered and retried requests count once, by the row received last; rows received at
    the same time are told apart by their content.  Ties between strengths go to the first class.
    """
    probabilities = F.array(*[F.element_at("prediction_probabilities", c) for c in classes])
    rows = scored.select("request_id", "model_version", F.struct("received_at", "sensor_id", "predicted_strength", probabilities.alias("p")).alias("row"))
    last = rows.groupBy("request_id", "model_version").agg(F.max("row").alias("row")).select("model_version", "row.*")
    counts = [F.struct(F.count_if(F.col("predicted_strength") == c).alias("n"), F.lit(-i).alias("place"), F.lit(c).alias("class")) for i, c in enumerate(classes)]
    means = [x for i, c in enumerate(classes) for x in (F.lit(c), F.avg(F.col("p")[i]))]
    return last.groupBy("sensor_id", "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array_max(F.array(*counts))["class"].alias("majority_strength"),
        F.create_map(*means).alias("mean_probabilities"),
    ).select("sensor_id", "requests", "majority_strength", "mean_probabilities", "model_version")
