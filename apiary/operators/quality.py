"""Data-quality reports over readings: schema, gaps, ranges and a content fingerprint.

Reports never change rows.  Null counts and range violations for every column come
from a single aggregation pass; only the required-column check stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from apiary.functions.columns import is_floating, is_numeric, missing, outside
from apiary.functions.hashing import row_digest_parts


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns."""


def required_columns_report(spark: SparkSession, tables: dict, required) -> DataFrame:
    """One row per (table, required column): whether the schema has it (exact name)."""
    rows = []
    for name, df in tables.items():
        cols = set(df.columns)
        for i, c in enumerate(required, start=1):
            rows.append((name, i, c, c in cols))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, present boolean")


def check_required_columns(df: DataFrame, required) -> None:
    """Raise :class:`MissingColumnsError` listing absent columns in rule order."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise MissingColumnsError(f"missing required columns: {', '.join(absent)}")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for every column with at least one NULL (NaN counts in doubles)."""
    counts = df.agg(
        *[F.count_if(missing(F.col(c), is_floating(df, c))).alias(c) for c in df.columns]
    )
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])).alias("x")
    ).select("x.column_name", "x.nulls")
    return stacked.where(F.col("nulls") > 0)


def range_report(df: DataFrame, rules) -> DataFrame:
    """(column_name, min_value, max_value, violations) per rule on a present numeric column."""
    active = [(c, lo, hi) for c, lo, hi in rules if c in df.columns and is_numeric(df, c)]
    spark = df.sparkSession
    schema = "column_name string, min_value double, max_value double, violations bigint"
    if not active:
        return spark.createDataFrame([], schema)
    counts = df.agg(*[F.count_if(outside(F.col(c), lo, hi)).alias(f"v{i}") for i, (c, lo, hi) in enumerate(active)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(float(lo)).alias("min_value"),
                        F.lit(float(hi)).alias("max_value"),
                        F.col(f"v{i}").alias("violations"),
                    )
                    for i, (c, lo, hi) in enumerate(active)
                ]
            )
        ).alias("x")
    ).select("x.*")


def range_violation_examples(df: DataFrame, rules, order_by: str, per_rule: int = 3) -> DataFrame:
    """The first ``per_rule`` offending values of each rule, ordered by ``order_by``.

    The ranking is a window partitioned by rule with a row limit, which Spark evaluates
    as a per-partition top-k before the shuffle, so only a few rows per rule move.
    """
    from pyspark.sql.window import Window

    active = [(c, lo, hi) for c, lo, hi in rules if c in df.columns and is_numeric(df, c)]
    spark = df.sparkSession
    if not active:
        return spark.createDataFrame([], "column_name string, rank int, row_id bigint, value double")
    cells = df.select(
        F.col(order_by),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("double").alias("value"),
                        outside(F.col(c), lo, hi).alias("bad"),
                    )
                    for c, lo, hi in active
                ]
            )
        ).alias("x"),
    ).select(order_by, "x.*")
    bad = cells.where("bad")
    w = Window.partitionBy("column_name").orderBy(F.col(order_by), F.col("value"))
    ranked = bad.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_rule)
    return ranked.select("column_name", F.col("rank").cast("int"), F.col(order_by), "value")


def digest_header(df: DataFrame) -> str:
    """Column names and types, as they enter a table's fingerprint."""
    return "|".join(f"{len(f.name)}:{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: a 64-hex SHA-256 content digest and the row count.

    Each row is encoded with explicit NULL markers, NaN distinct from NULL and
    length-prefixed fields, then hashed with SHA-256.  Four 60-bit slices of the row
    hashes are summed as exact decimals (sums commute, so order and partitioning do not
    matter, and a repeated row adds its hash again).  The final digest hashes the
    column names and types, the row count and the four sums.
    """
    parts = row_digest_parts(df)
    sums = df.select(*parts).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(f"h{i}")).alias(f"s{i}") for i in range(len(parts))],
    )
    return sums.select(
        F.sha2(
            F.concat_ws(
                "|", F.lit(digest_header(df)), F.col("rows").cast("string"), *[F.coalesce(F.col(f"s{i}").cast("string"), F.lit("0")) for i in range(len(parts))]
            ),
            256,
        ).alias("fingerprint"),
        F.col("rows").cast("long").alias("rows"),
    )
