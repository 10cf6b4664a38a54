"""Row-level features derived from readings and their sensor's statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType

from apiary.config import FEATURE_CANDIDATES, signal_features, temperature_features
from apiary.functions.columns import clip, flag_above, is_numeric


def add_ranges(df: DataFrame, temperatures) -> DataFrame:
    """``<t>_range = <t>_max - <t>_min`` for each temperature whose statistics are present."""
    new = {}
    for t in temperatures:
        if f"{t}_max" in df.columns and f"{t}_min" in df.columns:
            new[f"{t}_range"] = F.col(f"{t}_max") - F.col(f"{t}_min")
    return df.withColumns(new) if new else df


def add_signal_features(df: DataFrame, signal: str, threshold: float) -> DataFrame:
    """High-signal flag (0 for NULL) and absolute deviation from the sensor's mean signal."""
    if signal not in df.columns:
        return df
    new = {f"{signal}_high_signal": flag_above(F.col(signal), threshold)}
    mean_col = f"{signal}_mean_by_sensor"
    if mean_col in df.columns:
        new[f"{signal}_deviation_from_sensor_mean"] = F.abs(F.col(signal) - F.col(mean_col))
    return df.withColumns(new)


def select_features(df: DataFrame, candidates=FEATURE_CANDIDATES) -> list[str]:
    """The candidates present in ``df`` and numeric, in candidate order."""
    return [c for c in candidates if c in df.columns and is_numeric(df, c)]


def feature_candidates(temperatures, signal) -> list[str]:
    out: list[str] = []
    for t in temperatures:
        out += temperature_features(t)
    if signal:
        out += signal_features(signal)
    return out


def feature_type(name: str) -> DataType:
    return IntegerType() if name.endswith("_high_signal") else DoubleType()


def align_features(
    df: DataFrame, features: list[str], types: dict, keep: list[str] = (), tail: list[str] = ()
) -> DataFrame:
    """``keep`` columns, ``features`` in the given order (absent ones as typed NULLs),
    then ``tail`` columns; everything else is dropped."""
    cols = [F.col(k) for k in keep if k in df.columns]
    for f in features:
        dt = types.get(f)
        if f in df.columns:
            cols.append(F.col(f) if dt is None else F.col(f).cast(dt).alias(f))
        else:
            cols.append(F.lit(None).cast(dt or DoubleType()).alias(f))
    cols += [F.col(t) for t in tail if t in df.columns]
    return df.select(*cols)


def clip_columns(df: DataFrame, bounds: dict) -> DataFrame:
    """Clamp each column named in ``bounds`` to its (lower, upper) pair, keeping NULLs."""
    new = {c: clip(F.col(c), lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns and lo is not None}
    return df.withColumns(new) if new else df
