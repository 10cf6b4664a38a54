"""The colony-strength random forest.

Labels become class indexes by their sorted position (classes sorted as text), features
are taken in the fitted order, and the trees grow distributed by rows.
Predictions carry a class-probability map keyed by class name; the predicted label is
the class with the highest probability, ties to the first class in class order.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from apiary.config import ForestSettings
from apiary.operators.forest import Forest, grow_forest

MAX_DEPTH = 30
_PROBS = "__class_shares"
_IDX = "__label_index"
_RANGES = "__ranges"


class NotFittedError(RuntimeError):
    """Prediction was asked of a model that has not been fitted."""


def forest_params(settings: ForestSettings, n_features: int) -> dict:
    """The forest's parameters, named as in MLlib; unlimited depth maps to ``MAX_DEPTH``."""
    depth = MAX_DEPTH if settings.max_depth is None else int(settings.max_depth)
    if depth > MAX_DEPTH:
        raise ValueError(f"max_depth {depth} is above {MAX_DEPTH}, the deepest tree that grows")
    tried = settings.max_features or max(1, int(math.floor(math.sqrt(n_features))))
    return {
        "numTrees": int(settings.n_estimators),
        "maxDepth": depth,
        "minInstancesPerNode": int(settings.min_samples_leaf),
        "featureSubsetStrategy": str(int(tried)),
        "seed": int(settings.random_state),
        "maxBins": int(settings.max_bins),
        "impurity": {"log_loss": "entropy"}.get(settings.criterion, settings.criterion),
        "bootstrap": bool(settings.bootstrap),
        "subsamplingRate": 1.0 if settings.max_samples is None else float(settings.max_samples),
    }


def class_weights(counts: dict, class_weight: str | dict) -> dict:
    """Weight per class: given ones (1 where absent), or the inverse of its share for ``balanced``."""
    if class_weight == "balanced":
        rows = sum(counts.values())
        return {c: rows / (len(counts) * n) for c, n in counts.items()}
    if not isinstance(class_weight, dict):
        raise ValueError(f"unknown class_weight {class_weight!r}")
    return {c: float(class_weight.get(c, 1.0)) for c in counts}


@dataclass
class ForestModel:
    """A fitted forest with its feature order and sorted class names."""

    forest: Forest | None
    features: list[str]
    classes: list[str]
    settings: ForestSettings = field(default_factory=ForestSettings)

    def _require(self):
        if self.forest is None:
            raise NotFittedError("the model has not been fitted")

    def predict(self, df: DataFrame, label_col: str = "predicted", proba_col: str = "probabilities") -> DataFrame:
        """Add the predicted class and the class-probability map to every row."""
        inputs = self._inputs(df)
        return self._named(df.withColumn(_PROBS, self.forest.probabilities(*inputs)), label_col, proba_col)

    def like_rows(self, df: DataFrame, *by: str) -> DataFrame:
        """The rows of ``df`` by the columns ``by`` and by what the forest tells apart, with their number ``n``."""
        inputs = self._inputs(df)
        return df.select(*by, self.forest.ranges(*inputs).alias(_RANGES)).groupBy(*by, _RANGES).agg(F.count(F.lit(1)).alias("n"))

    def predicted_counts(self, like_rows: DataFrame, *by: str) -> DataFrame:
        """(``by``, predicted, n) for :meth:`like_rows`, which are predicted once each."""
        self._require()
        scored = like_rows.withColumn(_PROBS, self.forest.probabilities_of_ranges(F.col(_RANGES)))
        return self._named(scored, "predicted", "probabilities").groupBy(*by, "predicted").agg(F.sum("n").alias("n"))

    def _inputs(self, df: DataFrame) -> list[Column]:
        self._require()
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise ValueError(f"missing feature columns: {', '.join(missing)}")
        return [F.col(f) for f in self.features]

    def _named(self, scored: DataFrame, label_col: str, proba_col: str) -> DataFrame:
        """Turn the probabilities by class number into a map by class, and add the likeliest class."""
        probs = F.col(_PROBS)
        classes = F.array(*[F.lit(c) for c in self.classes])
        best = F.array_position(probs, F.array_max(probs))
        out = scored.withColumns(
            {
                proba_col: F.map_from_arrays(classes, probs),
                label_col: F.element_at(classes, best.cast("int")),
            }
        )
        return out.drop(_PROBS)

    def cut_to(self, settings: ForestSettings) -> "ForestModel":
        """The model that ``settings`` give, which differ from this model's only by a smaller depth."""
        self._require()
        return replace(self, forest=self.forest.cut_to(forest_params(settings, len(self.features))["maxDepth"]), settings=settings)

    def importances(self, spark: SparkSession, top: int = 5) -> DataFrame:
        """(rank, feature, importance, top_five): impurity importances, ties in feature order."""
        self._require()
        imp = self.forest.importances().tolist()
        order = sorted(range(len(self.features)), key=lambda i: (-imp[i], i))
        rows = [(r + 1, self.features[i], float(imp[i]), r + 1 <= top) for r, i in enumerate(order)]
        return spark.createDataFrame(rows, "rank int, feature string, importance double, top_five boolean")

    def importance_list(self) -> list[float]:
        self._require()
        return [float(x) for x in self.forest.importances().tolist()]

    # ------------------------------------------------------------ persistence
    def save(self, path: str, metadata: dict | None = None) -> None:
        self._require()
        spark = SparkSession.getActiveSession()
        self.forest.save(spark, f"{path}/forest")
        meta = {
            "features": self.features,
            "classes": self.classes,
            "settings": asdict(self.settings),
            **(metadata or {}),
        }
        spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> tuple["ForestModel", dict]:
        """Reload a saved model and its metadata; a missing model is ``FileNotFoundError``."""
        try:
            meta = json.loads(spark.read.text(f"{path}/metadata").collect()[0][0])
        except (AnalysisException, IndexError) as e:
            raise FileNotFoundError(f"no saved model at {path}") from e
        forest = Forest.load(spark, f"{path}/forest")
        s = meta.get("settings", {})
        settings = ForestSettings(**{k: v for k, v in s.items() if k in ForestSettings.__dataclass_fields__})
        return cls(forest, list(meta["features"]), list(meta["classes"]), settings), meta


def fit_forest(train: DataFrame, features: list[str], label: str, settings: ForestSettings | None = None) -> ForestModel:
    """Fit on ``train`` only.  Classes are the sorted distinct labels of ``train``."""
    settings = settings or ForestSettings()
    counts = {r[0]: r[1] for r in train.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    classes = sorted(counts)
    if not classes:
        raise ValueError("no labelled rows to train on")
    cls_arr = F.array(*[F.lit(c) for c in classes])
    data = train.where(F.col(label).isNotNull()).withColumn(_IDX, F.array_position(cls_arr, F.col(label)) - 1)
    # A small table read from few files is spread over the available cores first.  Large
    # inputs already have more partitions.
    cores = train.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < cores:
        data = data.repartition(cores)
    weights = {c: 1.0 for c in classes}
    if settings.class_weight not in (None, "none"):
        weights = class_weights(counts, settings.class_weight)
    forest = grow_forest(data, list(features), _IDX, [counts[c] for c in classes], [weights[c] for c in classes], forest_params(settings, len(features)))
    return ForestModel(forest, list(features), classes, settings)
