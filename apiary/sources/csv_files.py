"""CSV files on storage, read into the lines table that :mod:`apiary.sources.csv_lines` parses.

Each file becomes rows ``(file_name, line_no, line)`` with exact 1-based line numbers,
read with Spark's splittable line reader, so large files and many files are both read
in parallel.

:func:`load_readings` follows a ``sources`` configuration: a list of entries such as
``{"type": "csv", "path": ".../colony_size.csv"}``, of which the first is read.  A file
that is absent is replaced by its sibling ``backup_<name>``; if neither exists the load
fails.  Quoted cells may contain line breaks; records are typed and quarantined exactly as
those of whole files in a table, and ``line_no`` is the record's number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.sources import csv_lines as csv
from apiary.sources.csv_records import read_csv_records
from apiary.sources.fs import exists


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the CSV files at ``paths`` (files, folders or globs), numbered from 1.

    Files are read with Spark's splittable line reader, so a large file is spread over
    many tasks.  Line numbers are exact: each split (file, block start) counts its lines
    in one small aggregate, a running sum over a file's splits gives each split's first
    line number, and a line's position inside its split comes from its row id, which
    increases in file order within a split.  Lines end at ``\n`` only, so a trailing
    carriage return stays on its line.
    """
    from pyspark.sql.window import Window

    from apiary.operators.stats import lookup_join

    raw = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("block_lines")
    )
    # The running sum runs over the per-split table only (one row per split).
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("block_lines").over(before), F.lit(0)))
    blocks = blocks.withColumn("split_key", F.concat_ws("@", "file_path", F.col("block_start").cast("string")))
    keyed = raw.withColumn("split_key", F.concat_ws("@", "file_path", F.col("block_start").cast("string")))
    joined = lookup_join(keyed, blocks.select("split_key", "first_pos", "lines_before"), "split_key", "inner")
    line_no = (F.col("lines_before") + F.col("row_pos") - F.col("first_pos") + 1).cast("int")
    return joined.select("file_name", line_no.alias("line_no"), "line")


def _backup_path(path: str) -> str:
    head, _, name = path.rpartition("/")
    return f"{head}/backup_{name}" if head else f"backup_{name}"


def resolve_source(spark: SparkSession, sources: list[dict] | None) -> str:
    """The path to read for a ``sources`` configuration (first entry; backup fallback)."""
    if not sources:
        raise ValueError("no data source configured")
    first = sources[0]
    kind = first.get("type", "csv")
    if kind != "csv":
        raise NotImplementedError(f"source type {kind!r} is not supported")
    path = first.get("path")
    if not path:
        raise ValueError("the data source has no path")
    if exists(spark, path):
        return path
    backup = _backup_path(path)
    if exists(spark, backup):
        return backup
    raise FileNotFoundError(f"neither {path} nor {backup} exists")


def load_readings(spark: SparkSession, sources: list[dict] | None) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantine) from the configured CSV source."""
    path = resolve_source(spark, sources)
    return csv.split_parsed(csv.type_cells(csv.split_cells(read_csv_records(spark, path))))
