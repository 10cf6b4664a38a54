"""One pass over a table for everything that validation and gap filling ask of all rows.

A profile holds the row count, missing values by column, range violations by rule, the sums
that give each measure's mean, and the content digest that serves as data version.  All of
these add up, so the profile of a table is the sum of its files' profiles.  Profiles of files
are kept (:func:`stored_profile`): when files are added to a table, only those are read.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.functions.columns import is_floating, is_numeric, missing, nan_as_null, outside
from apiary.functions.hashing import row_digest_parts
from apiary.operators.impute import FillValues
from apiary.operators.quality import digest_header
from apiary.sources.fs import exists, list_files

NULLS, OUTSIDE, SUM = "nulls", "outside", "sum"
FILE_PROFILES = """file string, size long, changed long, asked string, rows long,
    counts array<struct<kind:string,name:string,n:bigint,total:double>>, digest array<decimal(38,0)>"""


@dataclass
class TableProfile:
    """What one pass found.  ``data_version`` is None if rows were not hashed."""

    rows: int
    nulls: dict[str, int]
    outside: list[tuple[str, float, float, int]]
    means: dict[str, float | None]
    data_version: str | None

    def null_table(self, spark: SparkSession) -> DataFrame:
        """(column_name, nulls) for every column with missing values."""
        return spark.createDataFrame([x for x in self.nulls.items() if x[1]], "column_name string, nulls bigint")

    def range_table(self, spark: SparkSession) -> DataFrame:
        """(column_name, min_value, max_value, violations) per rule."""
        return spark.createDataFrame(self.outside, "column_name string, min_value double, max_value double, violations bigint")

    def fill_values(self) -> FillValues:
        """The means of the measures that have gaps."""
        gaps = {c: self.nulls[c] for c in self.means}
        return FillValues({c: m for c, m in self.means.items() if gaps[c]}, gaps, "mean", self.rows)


def _active(df: DataFrame, rules, measures) -> tuple[list, list]:
    return [(c, float(lo), float(hi)) for c, lo, hi in rules if c in df.columns and is_numeric(df, c)], [m for m in measures if m in df.columns and is_numeric(df, m)]


def _aggregates(df: DataFrame, rules: list, measures: list) -> list[Column]:
    """The aggregates ``rows`` and ``counts``."""

    def cell(kind: str, name: str, n: Column, total: Column = F.lit(None)) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), n.cast("long").alias("n"), total.cast("double").alias("total"))

    cells = [cell(NULLS, c, F.count_if(missing(F.col(c), is_floating(df, c)))) for c in df.columns]
    cells += [cell(OUTSIDE, str(i), F.count_if(outside(F.col(c), lo, hi))) for i, (c, lo, hi) in enumerate(rules)]
    cells += [cell(SUM, m, F.count(v), F.sum(v)) for m in measures for v in [nan_as_null(F.col(m).cast("double"))]]
    return [F.count("*").alias("rows"), F.array(*cells).alias("counts")]


def _digests(df: DataFrame) -> tuple[dict[str, Column], Column]:
    """Each row's digest, in columns, and the aggregate ``digest`` of them."""
    parts = {f"__digest{i}": h for i, h in enumerate(row_digest_parts(df))}
    return parts, F.array(*[F.sum(h) for h in parts]).alias("digest")


def _profile(df: DataFrame, rules: list, measures: list, rows: int, digest: list | None, counts: list) -> TableProfile:
    found = {(c.kind, c.name): c for c in counts}
    n = lambda kind, name: found[kind, name].n if (kind, name) in found else 0
    version = None
    if digest is not None:
        version = hashlib.sha256("|".join([digest_header(df), str(rows), *(str(int(x or 0)) for x in digest)]).encode()).hexdigest()
    return TableProfile(
        rows, {c: n(NULLS, c) for c in df.columns}, [(*rule, n(OUTSIDE, str(i))) for i, rule in enumerate(rules)],
        {m: found[SUM, m].total / n(SUM, m) if n(SUM, m) else None for m in measures}, version)


def table_profile(df: DataFrame, rules=(), measures=(), hashed: bool = True) -> TableProfile:
    """Profile any DataFrame in a single pass."""
    rules, measures = _active(df, rules, measures)
    parts, digest = _digests(df) if hashed else ({}, F.lit(None).alias("digest"))
    found = df.withColumns(parts).agg(*_aggregates(df, rules, measures), digest).collect()[0]
    return _profile(df, rules, measures, found.rows, found.digest, found.counts)


def stored_profile(spark: SparkSession, table: str, store: str, rules=(), measures=()) -> TableProfile:
    """Profile the Parquet table at ``table``, reading only files that ``store`` does not know.

    A file is known by its address, size and time of change, for the same columns, rules and
    measures.
    """
    df = spark.read.parquet(table)
    rules, measures = _active(df, rules, measures)
    asked = hashlib.sha256(json.dumps([digest_header(df), rules, measures]).encode()).hexdigest()
    # Addresses are compared without their scheme, which is written in several ways.
    plain = lambda address: F.regexp_replace(address, "^[A-Za-z0-9+.-]+:/*", "/")
    files = spark.createDataFrame(list_files(spark, table), "path string, address string, size long, changed long")
    files = files.withColumns({"file": plain(F.col("address")), "asked": F.lit(asked)})
    key = ["file", "size", "changed", "asked"]
    known = spark.read.schema(FILE_PROFILES).parquet(store) if exists(spark, store) else spark.createDataFrame([], FILE_PROFILES)
    new = [r.path for r in files.join(known, key, "left_anti").collect()]
    if new:
        parts, digest = _digests(df)
        rows = spark.read.schema(df.schema).parquet(*new).select("*", plain(F.col("_metadata.file_path")).alias("__file"))
        profiles = rows.withColumns(parts).groupBy(F.col("__file").alias("file")).agg(*_aggregates(df, rules, measures), digest)
        files.join(profiles, "file").select(*known.columns).write.mode("append").parquet(store)
        known = spark.read.schema(FILE_PROFILES).parquet(store)
    # Two runs at a time may both have added a file.
    mine = known.join(files.select(key), key, "left_semi").dropDuplicates(key)
    totals = mine.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *[F.sum(F.col("digest")[i]) for i in range(len(_digests(df)[0]))]).collect()[0]
    counts = mine.select(F.inline("counts")).groupBy("kind", "name").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    return _profile(df, rules, measures, totals.rows, totals[1:], counts)
