"""Jobs that follow readings over time: UTC instants, lateness at gateways, daily hive climate."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apiary.config import RANGE_RULES
from apiary.functions.timestamps import utc_date, utc_instant
from apiary.sources.tables import read_table


def with_instants(readings: DataFrame) -> DataFrame:
    return readings.withColumns({"reading_time": utc_instant(F.col("timestamp")), "gateway_time": utc_instant(F.col("timestamp_gateway"))})


def utc_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading and gateway time of every reading as instants."""
    return with_instants(read_table(spark, tables_dir, "readings")).select("row_id", "reading_time", "gateway_time")


def gateway_lateness(readings: DataFrame) -> DataFrame:
    """Per gateway and UTC day: readings, and mean, median and longest time to the gateway in seconds.

    The exact median is found in two steps, so that no task holds all values of a large group:
    counts per whole second tell which second holds the middle, and only its values are ranked.
    """
    rows = with_instants(readings).select(
        "row_id", F.lower(F.regexp_replace("gateway_id", r"^\s+|\s+\z", "")).alias("gateway_id"), utc_date(F.col("reading_time")).alias("day"),
        (F.unix_micros("gateway_time") - F.unix_micros("reading_time")).alias("micros"))
    rows = rows.where("micros is not null").dropDuplicates(["row_id"])
    group = ["gateway_id", "day"]
    values = rows.groupBy(*group, F.floor(F.col("micros") / 1_000_000).alias("second"), "micros").agg(F.count("*").alias("n"))

    def before(*part: str, order: str):
        """Readings of the same part that come earlier in this order."""
        return F.sum("n").over(Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")

    seconds = F.col("micros") / 1e6
    bins = values.groupBy(*group, "second").agg(F.sum("n").alias("n"), F.sum(seconds * F.col("n")).alias("total"), F.max(seconds).alias("longest"))
    totals = bins.groupBy(*group).agg(F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("mean_seconds"), F.max("longest").alias("max_seconds"))

    def same(*names: str):
        return reduce(and_, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in names])

    # The middle readings by rank, counted from 0: one or two.
    low, high = F.expr("(readings - 1) div 2"), F.expr("readings div 2")
    placed = bins.select(*group, "second", "n", before(*group, order="second").alias("skipped"))
    middle = placed.alias("l").join(totals.alias("r"), same(*group)).where((F.col("skipped") <= high) & (F.col("skipped") + F.col("n") > low))
    middle = middle.select("l.gateway_id", "l.day", "second", "skipped", "readings", "mean_seconds", "max_seconds")
    ranked = values.alias("l").join(middle.alias("r"), same(*group, "second")).select("l.*", "skipped", "readings", "mean_seconds", "max_seconds")
    ranked = ranked.withColumn("first", F.col("skipped") + before(*group, "second", order="micros"))

    def at(rank):
        return F.max(F.when((F.col("first") <= rank) & (F.col("first") + F.col("n") > rank), seconds))

    found = ranked.groupBy(*group, "readings", "mean_seconds", "max_seconds").agg(((at(low) + at(high)) / 2).alias("median_seconds"))
    return found.select(*group, "readings", "mean_seconds", "median_seconds", "max_seconds")


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings reach each gateway, day by day."""
    return gateway_lateness(read_table(spark, tables_dir, "readings"))


def hive_climate(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: readings and temperatures, from plausible values alone."""
    limits = {name: (low, high) for name, low, high in RANGE_RULES}

    def usable(name: str):
        return F.when(F.col(name).between(*limits[name]), F.col(name))

    rows = with_instants(readings).where("sensor_id is not null and reading_time is not null")
    rows = rows.select("row_id", "sensor_id", utc_date(F.col("reading_time")).alias("day"), usable("temperature_sensor").alias("hive"), usable("temperature_gateway").alias("ambient"))
    return rows.dropDuplicates(["row_id"]).groupBy("sensor_id", "day").agg(
        F.count("*").alias("readings"), F.avg("hive").alias("temperature_sensor_mean"), F.min("hive").alias("temperature_sensor_min"),
        F.max("hive").alias("temperature_sensor_max"), F.avg("ambient").alias("temperature_gateway_mean"))


def daily_hive_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hive's temperatures beside the ambient mean, day by day."""
    return hive_climate(read_table(spark, tables_dir, "readings"))
