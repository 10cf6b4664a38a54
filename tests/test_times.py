"""Time texts and the jobs that group readings by UTC day, on rows made up for the tests."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from apiary.functions.timestamps import utc_instant
from apiary.jobs.times import gateway_lateness, hive_climate

COLUMNS = "row_id bigint, sensor_id bigint, timestamp string, timestamp_gateway string, gateway_id string, temperature_sensor double, temperature_gateway double"
NAN = float("nan")
ROWS = [
    (1, 5, "2024-06-01T23:30:00Z", "2024-06-01T23:30:10Z", " GW-1", 30.0, 20.0),
    (1, 5, "2024-06-01T23:30:00Z", "2024-06-01T23:30:10Z", " GW-1", 30.0, 20.0),
    (2, 5, "2024-06-02 01:00:00+02:00", "2024-06-01T23:00:20.5Z", "gw-1 ", 34.0, 61.0),
    (3, 5, "2024-06-01 10:00:00", "2024-06-01T09:59:00Z", "gw-1", NAN, None),
    (4, 5, "2024-06-02T00:00:00Z", None, "gw-1", 85.0, 10.0),
    (5, None, "2024-06-02T00:00:00Z", "2024-06-02T00:00:07Z", None, 30.0, 10.0),
    (6, 5, "yesterday", "2024-06-02T00:00:07Z", None, 30.0, 10.0),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instants(spark, zone):
    texts = {
        "2024-05-01T10:00:00Z": 1714557600, "2024-05-01 10:00:00": 1714557600, " 2024-05-01T12:00:00+02:00\n": 1714557600, "2024-05-01T10:00:00.25Z": 1714557600.25,
        "2024-02-30T10:00:00Z": None, "2024-05-01T25:00:00Z": None, "2024-05-01": None, "2024-05-01T10:00Z": None, "2024-05-01T10:00:00.1234567Z": None, "2024-05-01T10:00:00+99:00": None, "x": None, None: None,
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", (F.unix_micros(utc_instant(F.col("t"))) / 1e6).alias("s"))
        assert {r["t"]: r["s"] for r in df.collect()} == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lateness_and_climate_by_day(spark):
    readings = spark.createDataFrame(ROWS, COLUMNS)
    first, second = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    assert {tuple(r) for r in gateway_lateness(readings).collect()} == {("gw-1", first, 3, -29.5 / 3, 10.0, 20.5), (None, second, 1, 7.0, 7.0, 7.0)}
    assert {tuple(r) for r in hive_climate(readings).collect()} == {(5, first, 3, 32.0, 30.0, 34.0, 20.0), (5, second, 1, None, None, None, 10.0)}


def test_median_equals_the_middle_of_all_values(spark):
    """Groups of even and odd size, with repeated values, values below zero and a missing gateway."""
    draw, rows, wanted = random.Random(4), [], {}
    start = dt.datetime(2024, 6, 1, tzinfo=dt.UTC)
    for gateway, n in [("a", 1), ("b", 2), ("c", 501), (None, 500), ("d", 40)]:
        micros = [draw.choice([draw.randrange(-3_000_000, 3_000_000), 250_000, 7_000_000]) for _ in range(n)]
        wanted[gateway] = (n, statistics.median(micros) / 1e6, max(micros) / 1e6, statistics.mean(micros) / 1e6)
        for m in micros:
            late = (start + dt.timedelta(microseconds=m)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            rows.append((len(rows), 1, "2024-06-01T00:00:00Z", late, gateway, None, None))
    found = {r["gateway_id"]: (r["readings"], r["median_seconds"], r["max_seconds"], r["mean_seconds"]) for r in gateway_lateness(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[g] == pytest.approx(wanted[g]) for g in wanted)
