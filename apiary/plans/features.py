"""Learn preprocessing state from readings and apply it to new batches.

Fitting, in order (each step sees the output of the last):

1. NaN reads as NULL; gaps in the raw measures take the column mean (or median).
2. Per-sensor statistics of the filled measures, materialised once.
3. Statistics are joined back by sensor; range, high-signal flag and deviation derived.
4. Trim rules keep rows inside exact quantile bounds, each rule fitted on the survivors
   of the last; NULL fails.
5. The features present and numeric are chosen in fixed order; their remaining gaps take
   the mean over kept rows (stored only for features that had gaps), then 0.
6. Rows without a label are dropped last, so they still count in steps 1-5.

Applying keeps every row: statistics come only from the fitted table (unseen sensors get
NULLs), trim bounds clip instead of filter, and features are put in fitted order.

Note for users: statistics are learned before any train/validation split and most
features are constant per sensor, so validation scores say little about unseen sensors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from apiary.config import FeatureSettings
from apiary.functions.columns import is_numeric, nan_as_null, nan_to_null
from apiary.operators.features import (
    add_ranges,
    add_signal_features,
    align_features,
    clip_columns,
    feature_candidates,
    feature_type,
    select_features,
)
from apiary.operators.impute import FillValues, apply_fill_values, fill_group_means, fit_fill_values
from apiary.operators.quantiles import exact_quantiles
from apiary.operators.stats import lookup_join, sensor_statistics
from apiary.session import materialize

# Name of the per-sensor row count while statistics are joined onto readings.
STAT_ROWS = "__sensor_rows"


@dataclass
class TrimRecord:
    column: str
    lower_p: float
    upper_p: float
    lower: float | None
    upper: float | None
    n: int
    removed: int | None


def save_trims(spark: SparkSession, trims: list[TrimRecord], path: str) -> None:
    """Write each rule's bounds and removed-row count, in the order applied."""
    rows = [(i, t.column, t.lower_p, t.upper_p, t.lower, t.upper, t.n, t.removed) for i, t in enumerate(trims, start=1)]
    columns = "position int, column_name string, lower_p double, upper_p double, lower double, upper double, n bigint, removed bigint"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(path)


@dataclass
class FittedFeatures:
    """Everything learned from the training readings.

    ``stats`` is a DataFrame keyed by sensor (never collected); the rest are scalars.
    """

    settings: FeatureSettings
    raw_fill: FillValues
    stats: DataFrame | None
    trims: list[TrimRecord]
    feature_fill: FillValues
    features: list[str]
    feature_types: dict = field(default_factory=dict)

    # ----------------------------------------------------------------- apply
    @property
    def bounds(self) -> dict:
        return {t.column: (t.lower, t.upper) for t in self.trims}

    def engineer(self, df: DataFrame, fallback: str = "batch", batch: str | None = None) -> DataFrame:
        """Fill raw gaps, attach fitted statistics and derive row features (no clip)."""
        s = self.settings
        df = nan_to_null(df)
        measures = [m for m in (*s.base_temperatures, s.signal) if m in df.columns]
        if batch is None:
            df = apply_fill_values(df, self.raw_fill, numeric=measures, fallback=fallback)
        else:
            df = apply_fill_values(df, self.raw_fill, numeric=measures, fallback="row")
            df = fill_group_means(df, [m for m in measures if m not in self.raw_fill.values], batch)
        if self.stats is not None and s.key in df.columns:
            wanted = []
            for t in s.base_temperatures:
                if t in df.columns:
                    wanted += [f"{t}_{x}" for x in ("mean", "std", "min", "max")]
            if s.signal in df.columns:
                wanted += [f"{s.signal}_mean_by_sensor", f"{s.signal}_std_by_sensor"]
            # An input column with a statistic's name keeps its own values.
            wanted = [c for c in wanted if c in self.stats.columns and c not in df.columns]
            if wanted:
                table = self.stats.select(s.key, *wanted, F.col("rows").alias(STAT_ROWS))
                df = lookup_join(df, table, s.key, "left").drop(STAT_ROWS)
        df = add_ranges(df, s.base_temperatures)
        return add_signal_features(df, s.signal, s.high_signal_threshold)

    def transform(self, df: DataFrame, fallback: str = "batch", keep: tuple[str, ...] = (), batch: str | None = None) -> DataFrame:
        """One feature row per input row: row id, fitted features in order, label if present.

        ``fallback="batch"`` fills features without a stored fill value from this batch's
        mean; ``fallback="row"`` uses 0, so each row depends only on itself and the state.
        ``batch`` names a column of ``keep`` that divides the rows into batches of their own.
        """
        s = self.settings
        df = clip_columns(self.engineer(df, fallback, batch), self.bounds)
        carried = [c for c in (s.row_id, *keep) if c in df.columns]
        label = [s.label] if s.label in df.columns and s.label not in carried else []
        out = align_features(df, self.features, self.feature_types, keep=carried, tail=label)
        if batch is not None:
            out = fill_group_means(out, [f for f in self.features if f not in self.feature_fill.values], batch)
            fallback = "row"
        return fill_features(out, self.features, self.feature_fill, fallback)

    # ----------------------------------------------------------- persistence
    def params(self) -> dict:
        return {
            "settings": asdict(self.settings),
            "raw_fill": self.raw_fill.to_record(),
            "trims": [asdict(t) for t in self.trims],
            "feature_fill": self.feature_fill.to_record(),
            "features": list(self.features),
            "feature_types": {k: v.simpleString() for k, v in self.feature_types.items()},
            "has_stats": self.stats is not None,
        }

    def save(self, path: str) -> None:
        """Write the state: statistics as a Parquet table keyed by sensor, scalars as JSON."""
        spark = (self.stats.sparkSession if self.stats is not None else SparkSession.getActiveSession())
        if self.stats is not None:
            self.stats.write.mode("errorifexists").parquet(f"{path}/stats")
        spark.createDataFrame([(json.dumps(self.params()),)], "params string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedFeatures":
        """Read state written by :meth:`save`; a missing state is a ``FileNotFoundError``."""
        try:
            text = spark.read.text(f"{path}/params").collect()
        except AnalysisException as e:
            raise FileNotFoundError(f"no fitted feature state at {path}") from e
        if not text:
            raise FileNotFoundError(f"no fitted feature state at {path}")
        p = json.loads(text[0][0])
        st = p["settings"]
        st["base_temperatures"] = tuple(st["base_temperatures"])
        st["trim_rules"] = tuple(tuple(r) for r in st["trim_rules"])
        settings = FeatureSettings(**st)
        stats = spark.read.parquet(f"{path}/stats") if p["has_stats"] else None
        from pyspark.sql.types import _parse_datatype_string

        return cls(
            settings=settings,
            raw_fill=FillValues.from_record(p["raw_fill"]),
            stats=stats,
            trims=[TrimRecord(**t) for t in p["trims"]],
            feature_fill=FillValues.from_record(p["feature_fill"]),
            features=list(p["features"]),
            feature_types={k: _parse_datatype_string(v) for k, v in p["feature_types"].items()},
        )


def feature_fill_by_sensor(kept_stats: DataFrame, features: list[str], signal: str, raw_fill: FillValues) -> FillValues | None:
    """Feature fill values over kept rows, computed from the kept sensors' statistics.

    Kept rows are exactly the rows of the kept sensors, so a per-sensor feature's gaps
    and mean over rows are its row-count-weighted gaps and mean over sensors.  The
    high-signal flag is never NULL; the deviation is NULL only where the filled signal
    is, which happens only when the signal column held no value at all.  Returns
    ``None`` when a feature is neither, so the caller falls back to a pass over rows.
    """
    exprs, row_level = {}, {}
    for f in features:
        if f in kept_stats.columns:
            exprs[f] = F.col(f)
        elif f.endswith("_range") and f"{f[:-6]}_max" in kept_stats.columns and f"{f[:-6]}_min" in kept_stats.columns:
            exprs[f] = F.col(f"{f[:-6]}_max") - F.col(f"{f[:-6]}_min")
        elif f == f"{signal}_high_signal":
            row_level[f] = False
        elif f == f"{signal}_deviation_from_sensor_mean":
            row_level[f] = signal in raw_fill.values and raw_fill.values[signal] is None
        else:
            return None
    w = F.col("rows")
    aggs = [F.sum(w).alias("__rows")]
    for i, (f, e) in enumerate(exprs.items()):
        aggs += [
            F.sum(F.when(e.isNull(), w).otherwise(0)).alias(f"g{i}"),
            F.sum(e * w).alias(f"s{i}"),
            F.sum(F.when(e.isNotNull(), w).otherwise(0)).alias(f"n{i}"),
        ]
    r = kept_stats.agg(*aggs).collect()[0]
    total = int(r["__rows"] or 0)
    values, gaps = {}, {}
    for i, f in enumerate(exprs):
        gaps[f] = int(r[f"g{i}"] or 0)
        if gaps[f] > 0:
            values[f] = (r[f"s{i}"] / r[f"n{i}"]) if r[f"n{i}"] else None
    for f, all_null in row_level.items():
        gaps[f] = total if all_null else 0
        if all_null and total > 0:
            values[f] = None
    return FillValues(values=values, gaps=gaps, strategy="mean", rows=total)


def fill_features(df: DataFrame, features: list[str], fill: FillValues, fallback: str) -> DataFrame:
    """Stored fill value, else the batch mean (``batch``) or nothing (``row``), then 0."""
    values = dict(fill.values)
    missing = [f for f in features if f not in values and f in df.columns]
    if fallback == "batch" and missing:
        if df.isStreaming:
            raise ValueError("batch fallback needs the whole batch and is not available on streams")
        row = df.agg(*[F.avg(nan_as_null(F.col(f).cast("double"))).alias(f) for f in missing]).collect()[0]
        values.update({f: row[f] for f in missing})
    new = {}
    for f in features:
        if f not in df.columns:
            continue
        dt = df.schema[f].dataType
        c = F.col(f)
        if values.get(f) is not None:
            c = F.coalesce(c, F.lit(values[f]).cast(dt))
        new[f] = F.coalesce(nan_as_null(c) if dt.typeName() in ("double", "float") else c, F.lit(0).cast(dt))
    return df.withColumns(new)


class FeatureBuilder:
    """Fits :class:`FittedFeatures` on a readings DataFrame."""

    def __init__(self, settings: FeatureSettings | None = None):
        self.settings = settings or FeatureSettings()

    def measures(self, df: DataFrame) -> list[str]:
        """The measures whose gaps are filled."""
        return [m for m in (*self.settings.base_temperatures, self.settings.signal) if m in df.columns and is_numeric(df, m)]

    def engineer_fit(self, df: DataFrame, raw_fill: FillValues | None = None):
        """Steps 1-3 of fitting: returns (raw fill, materialised statistics, joined rows).

        ``raw_fill`` saves a pass where the fill values of the measures are known.
        """
        s = self.settings
        df = nan_to_null(df)
        measures = self.measures(df)
        if raw_fill is None or s.fill_strategy == "median":
            raw_fill = fit_fill_values(df, numeric=measures, strategy=s.fill_strategy)
        filled = apply_fill_values(df, raw_fill, numeric=measures, fallback="row")
        stats = sensor_statistics(filled, s.key, s.base_temperatures, s.signal)
        if stats is not None:
            stats = materialize(stats)
            table = stats.withColumnRenamed("rows", STAT_ROWS)
            joined = lookup_join(filled, table, s.key, "left").drop(STAT_ROWS)
        else:
            joined = filled
        joined = add_ranges(joined, s.base_temperatures)
        joined = add_signal_features(joined, s.signal, s.high_signal_threshold)
        return raw_fill, stats, joined

    def trim(
        self, joined: DataFrame, stats: DataFrame | None, rows: int | None = None
    ) -> tuple[DataFrame, list[TrimRecord]]:
        kept, records, _ = self.trim_with_stats(joined, stats, rows)
        return kept, records

    def trim_with_stats(
        self, joined: DataFrame, stats: DataFrame | None, rows: int | None = None
    ) -> tuple[DataFrame, list[TrimRecord], DataFrame | None]:
        """:meth:`trim`, plus the statistics of the kept sensors when every applied rule
        was on a per-sensor statistic (then kept rows are exactly those sensors' rows).

        Trim rules apply in order, each fitted on the survivors of the previous ones.

        Rules on per-sensor statistics are fitted on the statistics table weighted by row
        counts, which equals the per-row quantile without another pass over readings.
        """
        s = self.settings
        kept = joined
        kept_stats = stats
        records: list[TrimRecord] = []
        rows_before = rows
        for col, lo_p, hi_p in s.trim_rules:
            if col not in kept.columns or not is_numeric(kept, col):
                continue
            by_sensor = kept_stats is not None and col in kept_stats.columns
            if by_sensor:
                (lo, hi), n = exact_quantiles(kept_stats, col, [lo_p, hi_p], weight="rows")
            else:
                (lo, hi), n = exact_quantiles(kept, col, [lo_p, hi_p])
            cond = F.col(col).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
            removed = None
            if by_sensor:
                if rows_before is None:
                    rows_before = joined.count()
                kept_stats = kept_stats.where(cond)
                kept_rows = kept_stats.agg(F.sum("rows")).collect()[0][0] or 0
                removed = int(rows_before - kept_rows)
                rows_before = kept_rows
            else:
                kept_stats = None
            kept = kept.where(cond)
            records.append(TrimRecord(col, lo_p, hi_p, lo, hi, n, removed))
        return kept, records, (kept_stats if records else None)

    def fit(self, df: DataFrame, raw_fill: FillValues | None = None, keep: tuple[str, ...] = ()) -> tuple[FittedFeatures, DataFrame]:
        """Learn the state and return it with the labelled training table.

        ``keep`` names further columns that the training table carries.
        """
        s = self.settings
        if s.label not in df.columns:
            raise ValueError(f"label column {s.label!r} is absent")
        raw_fill, stats, joined = self.engineer_fit(df, raw_fill)
        kept, trims, kept_stats = self.trim_with_stats(joined, stats, raw_fill.rows)
        candidates = feature_candidates(s.base_temperatures, s.signal)
        features = select_features(kept, candidates)
        if not features:
            raise ValueError("no usable feature columns")
        types = {f: kept.schema[f].dataType for f in features}
        feature_fill = None
        if kept_stats is not None:
            feature_fill = feature_fill_by_sensor(kept_stats, features, s.signal, raw_fill)
        if feature_fill is None:
            feature_fill = fit_fill_values(kept, numeric=features, strategy="mean")
        state = FittedFeatures(s, raw_fill, stats, trims, feature_fill, features, types)
        table = fill_features(kept.select(s.row_id, *keep, *features, s.label), features, feature_fill, "row")
        table = table.where(F.col(s.label).isNotNull())
        return state, table


def pre_fill_table(builder: FeatureBuilder, df: DataFrame) -> DataFrame:
    """The features after trimming and before their final fills (all kept rows)."""
    s = builder.settings
    raw_fill, stats, joined = builder.engineer_fit(df)
    kept, _ = builder.trim(joined, stats, raw_fill.rows)
    features = select_features(kept, feature_candidates(s.base_temperatures, s.signal))
    return kept.select(s.row_id, *features)
