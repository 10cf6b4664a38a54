"""Seeded row orders and per-row digests, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def seeded_order(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random sort key fixed by ``seed`` and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _cell_text(df: DataFrame, name: str) -> Column:
    """An unambiguous text form of one cell: ``N`` for NULL, else ``V<len>:<text>``.

    NaN prints as ``NaN`` and so differs from NULL.
    """
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (DoubleType, FloatType)):
        text = F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    elif dt.typeName() in ("array", "map", "struct"):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def row_digest_parts(df: DataFrame, slices: int = 4) -> list[Column]:
    """Four 60-bit integer slices of the SHA-256 of each row's encoded cells."""
    encoded = F.concat_ws("|", *[_cell_text(df, c) for c in df.columns])
    digest = F.sha2(encoded, 256)
    out = []
    for i in range(slices):
        hex15 = F.substring(digest, 1 + 15 * i, 15)
        out.append(F.conv(hex15, 16, 10).cast("decimal(38,0)").alias(f"h{i}"))
    return out
