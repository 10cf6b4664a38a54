"""Per-sensor statistics and the joins that attach them to readings.

Statistics are one row per sensor, computed with a grouped aggregation that combines
partial results before the shuffle, so a sensor holding a third of all readings costs
no more than any other.  Rows without a sensor form no group.

Attaching statistics back to readings is a many-to-one equi-join.  A table small enough
(measured) is broadcast.  Otherwise both sides are shuffled by key, and rows of heavy keys
or without a key are dealt out further by a salt, so the readings are read and joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, MapType, NumericType, VariantType

# A lookup table is broadcast whole when its estimated size stays under this many bytes.
BROADCAST_BYTES = 32 * 1024 * 1024
# A key is "hot" when it holds more than this share of the rows.
HOT_KEY_SHARE = 0.002
# Rows of a hot key are dealt to this many places.
SALTS = 64


def sensor_statistics(
    df: DataFrame,
    key: str,
    temperatures: tuple[str, ...] | list[str] = (),
    signal: str | None = None,
    signal_names: tuple[str, str] = ("{s}_mean_by_sensor", "{s}_std_by_sensor"),
    rows_col: str = "rows",
) -> DataFrame:
    """Mean, sample std (n-1), min and max per temperature and mean/std of the signal.

    ``df`` should already have gaps filled and NaN read as NULL.  Absent columns are
    skipped; without ``key`` the result is ``None``.  Std is NULL for one-row sensors.
    """
    if key not in df.columns:
        return None
    aggs = [F.count(F.lit(1)).alias(rows_col)]
    for t in temperatures:
        if t not in df.columns:
            continue
        c = F.col(t).cast("double")
        aggs += [
            F.avg(c).alias(f"{t}_mean"),
            F.stddev_samp(c).alias(f"{t}_std"),
            F.min(c).alias(f"{t}_min"),
            F.max(c).alias(f"{t}_max"),
        ]
    if signal is not None and signal in df.columns:
        c = F.col(signal).cast("double")
        mean_name, std_name = (n.format(s=signal) for n in signal_names)
        aggs += [F.avg(c).alias(mean_name), F.stddev_samp(c).alias(std_name)]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def table_bytes(table: DataFrame) -> int:
    """Bytes of all values: 8 per fixed-width value, texts and nested values as measured."""
    fixed = [isinstance(f.dataType, (NumericType, BooleanType)) for f in table.schema.fields]
    size = F.lit(16 + 8 * sum(fixed))
    if not all(fixed):
        size += F.octet_length(F.to_json(F.struct(*[c for c, known in zip(table.columns, fixed) if not known])))
    return table.agg(F.sum(size.cast("long"))).first()[0] or 0


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Every key that holds more than ``share`` of the rows, and perhaps some others.

    One pass over the key column, which keeps ``1 / share`` keys at a time.
    """
    return [k for k in df.select(key).freqItems([key], share).first()[0] if k is not None]


def lookup_join(df: DataFrame, table: DataFrame, key: str, how: str = "left", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a per-key table onto a fact table (``how`` is ``left`` or ``inner``).

    The table side is unique by key.  If its measured size fits in ``broadcast_bytes`` it
    is broadcast.  Otherwise both sides are shuffled by key and salt: rows of hot keys and
    rows without a key get one of ``SALTS`` salts from their content, which a repeated task
    gives them again, and the table repeats only its hot rows for every salt.
    Streaming inputs get a plain stream-static join.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports left and inner joins")
    if df.isStreaming:
        return df.join(table, on=key, how=how)
    if table_bytes(table) <= broadcast_bytes:
        return df.join(F.broadcast(table), on=key, how=how)
    hot = F.col(key).isin(hot_keys(df, key))
    content = [f.name for f in df.schema.fields if not isinstance(f.dataType, (MapType, VariantType))]
    salt = F.when(F.col(key).isNull() | hot, F.pmod(F.xxhash64(*content), F.lit(SALTS)).cast("int")).otherwise(0)
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = table.withColumn("__salt", F.explode(copies))
    return df.withColumn("__salt", salt).join(salted, on=[key, "__salt"], how=how).drop("__salt")
