"""Search forest parameters by cross-validation on sensors that the forest has not seen.

Most features are the same for all readings of a sensor, so a split by rows would let a deep
forest recognise sensors.  Here all rows of a sensor lie in one fold.  Sensors are hashed to
buckets, and the Spark driver deals the buckets, largest first, to the fold with the fewest
rows; it reads ``BUCKETS`` counts, whatever the number of sensors.

Every candidate predicts each row once, by a forest grown on the other folds.  The candidate
with the highest macro F1 over all these predictions is kept in the registry, where
:func:`tuned_forest` finds it for later training runs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.config import ForestSettings, TrainSettings
from apiary.functions.hashing import seeded_order
from apiary.operators import evaluation as ev
from apiary.operators.model import fit_forest
from apiary.plans.features import FeatureBuilder
from apiary.session import materialize, spread
from apiary.sources.fs import exists
from apiary.sources.model_store import new_version

BUCKETS = 4096
FOLDS = 3
#: Forests that grow at the same time; their small steps leave cores idle one by one.
PARALLEL = 4


def default_candidates(base: ForestSettings | None = None) -> list[ForestSettings]:
    """Two depths, each with and without weights that balance the classes."""
    base = base or ForestSettings()
    return [replace(base, max_depth=depth, class_weight=weight) for depth in (10, 15) for weight in ("none", "balanced")]


def group_folds(df: DataFrame, key: str, folds: int = FOLDS, seed: int = 42) -> Column:
    """The fold, from 0, of each row of ``df``: the same for all rows with one key, and none empty.

    Rows without a key count as one group.  The folds follow from the data and the seed, not
    from partitioning.
    """
    if df.select(key).distinct().limit(folds).count() < folds:
        raise ValueError(f"fewer than {folds} different values of {key}")
    while True:
        bucket = F.pmod(seeded_order(seed, key), F.lit(BUCKETS))
        sizes = {r.bucket: r["count"] for r in df.groupBy(bucket.alias("bucket")).count().collect()}
        if len(sizes) >= folds:
            break
        seed += 1  # a few keys have met in one bucket
    total, fold_of = [0] * folds, [0] * BUCKETS
    for b in sorted(sizes, key=lambda b: (-sizes[b], b)):
        fold_of[b] = total.index(min(total))
        total[fold_of[b]] += sizes[b]
    # Spark makes a constant array of this text once, in which each row finds its bucket at once.
    return F.element_at(F.split(F.lit(",".join(map(str, fold_of))), ",").cast("array<int>"), bucket.cast("int") + 1)


def out_of_fold_counts(table: DataFrame, features: list[str], label: str, candidates: Sequence[ForestSettings], folds: int = FOLDS) -> DataFrame:
    """(candidate, actual, predicted, n) over the predictions of all rows of ``table``, which has a ``fold``."""

    # A forest of smaller depth is the upper part of a deeper one, so candidates that differ only in depth share it.
    deepest = lambda c: float("inf") if c.max_depth is None else c.max_depth
    alike: dict = {}
    for number, c in enumerate(candidates):
        alike.setdefault(json.dumps(asdict(replace(c, max_depth=None))), []).append(number)

    def predicted(task: tuple[list[int], int]) -> list[tuple]:
        numbers, fold = task
        model = fit_forest(table.where(F.col("fold") != fold), features, label, max((candidates[k] for k in numbers), key=deepest))
        labelled = table.where((F.col("fold") == fold) & F.col(label).isNotNull()).withColumn("actual", F.col(label).cast("string"))
        like = materialize(model.like_rows(labelled, "actual"))
        found = []
        for number in numbers:
            counts = model.cut_to(candidates[number]).predicted_counts(like, "actual").collect()
            found += [(number, r.actual, r.predicted, r.n) for r in counts]
        return found

    with ThreadPool(PARALLEL) as pool:
        tasks = [(numbers, fold) for numbers in alike.values() for fold in range(folds)]
        rows = [r for part in pool.map(inheritable_thread_target(table.sparkSession)(predicted), tasks, chunksize=1) for r in part]
    return table.sparkSession.createDataFrame(rows, "candidate int, actual string, predicted string, n long")


def tune(spark: SparkSession, readings: DataFrame, root: str, settings: TrainSettings | None = None, candidates: Sequence[ForestSettings] | None = None) -> DataFrame:
    """One row per candidate: max_depth, class_weight, rows, accuracy, f1_macro and chosen.

    Ties go to the smaller depth, then to no weights.
    """
    s = settings or TrainSettings()
    candidates = list(candidates or default_candidates(s.forest))
    key = s.features.key
    state, table = FeatureBuilder(s.features).fit(readings, keep=(key,))
    table = materialize(spread(table))
    table = table.withColumn("fold", group_folds(table, key, seed=s.seed))
    counts = out_of_fold_counts(table, state.features, s.features.label, candidates)
    found = {r.candidate: r for r in ev.metrics_by(counts, "candidate").collect()}
    depth = lambda c: float("inf") if c.max_depth is None else c.max_depth
    plain = lambda c: c.class_weight in (None, "none")
    best = min(found, key=lambda k: (-found[k].f1_macro, depth(candidates[k]), not plain(candidates[k])))
    stamp = new_version()
    rows = [(stamp, json.dumps(asdict(c)), c.max_depth, "none" if c.class_weight is None else str(c.class_weight), found[k].rows, found[k].accuracy, found[k].f1_macro, k == best) for k, c in enumerate(candidates)]
    result = spark.createDataFrame(rows, "tuned_at string, settings string, max_depth int, class_weight string, rows long, accuracy double, f1_macro double, chosen boolean")
    result.coalesce(1).write.mode("append").parquet(_tuning_path(root))
    return result.drop("tuned_at", "settings")


def _tuning_path(root: str) -> str:
    return f"{root.rstrip('/')}/tuning"


def tuned_forest(spark: SparkSession, root: str) -> ForestSettings:
    """The parameters that the latest search chose; ``FileNotFoundError`` if there was none."""
    if not exists(spark, _tuning_path(root)):
        raise FileNotFoundError(f"no parameter search under {root}")
    chosen = spark.read.parquet(_tuning_path(root)).where("chosen").orderBy(F.desc("tuned_at")).first()
    return ForestSettings(**json.loads(chosen.settings))
