"""Null handling, flags, clipping and type tests as Spark column expressions.

Spark keeps NaN as a value: it poisons ``avg`` and ``max`` and compares greater than
every number.  The readings treat NaN as a missing value, so every public operator
turns NaN into NULL on entry (:func:`nan_as_null`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, BooleanType


def nan_as_null(c: Column | str) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_numeric(df: DataFrame, name: str) -> bool:
    """True for number columns (booleans count, as they are 0/1 measures)."""
    dt = df.schema[name].dataType
    return isinstance(dt, (NumericType, BooleanType))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the floating-point columns (all of them by default)."""
    names = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)) and (names is None or f.name in names):
            exprs.append(nan_as_null(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def missing(c: Column, floating: bool) -> Column:
    """True when a cell is NULL, or NaN in a floating-point column."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def flag_above(c: Column, threshold: float) -> Column:
    """1 when ``c`` is strictly above ``threshold``; 0 otherwise, NULL included."""
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def clip(c: Column, lower: float, upper: float) -> Column:
    """Clamp to ``[lower, upper]`` and keep NULL as NULL.

    ``least(greatest(NULL, lo), hi)`` would return ``lo``, so the NULL test is explicit.
    """
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(float(lower))), F.lit(float(upper))))


def outside(c: Column, lower: float, upper: float) -> Column:
    """True when ``c`` breaks an inclusive range; NULL and NaN never do."""
    v = nan_as_null(c.cast("double"))
    return F.coalesce((v < F.lit(float(lower))) | (v > F.lit(float(upper))), F.lit(False))


def null_double(name: str) -> Column:
    return F.lit(None).cast("double").alias(name)
