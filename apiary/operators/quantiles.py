"""Exact and approximate quantiles over rows.

Exact quantiles are linearly interpolated: sort the n values, take position
``p * (n - 1)`` counted from 0 and interpolate between its neighbours.  Values may carry
a weight (a row count), so a per-sensor table with its ``rows`` column gives the same
answer as the per-row values without materialising them.

The exact search sorts and shuffles no column.  A mergeable sketch gives cut points, one
small aggregate counts the weight between them, and only the brackets that hold a wanted
rank are looked at again, until each has ``collect_limit`` rows at most.  Only the different
values inside those are grouped and read by the Spark driver.  Several columns share every
pass.  Each cut point is a bracket of its own, so a value that fills much of a column is
settled at once and the others always shrink.  A table of few values needs none of this.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.functions.columns import nan_as_null

COLLECT_LIMIT = 100_000
BUCKETS = 256
#: A table of up to so many values, such as statistics of some thousand sensors, is read at once.
READ_AT_ONCE = 20_000


@dataclass
class Bracket:
    """The values of one column from ``low`` to ``high``, which hold the wanted ``ranks``."""

    column: int
    low: float
    high: float
    below: int  # weight of all smaller values
    rows: int
    ranks: list[int]


def _rank_targets(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """Per probability the ranks of both neighbours, and the way between them."""
    out = []
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
        k = math.floor(p * (n - 1))
        out.append((k, min(k + 1, n - 1), p * (n - 1) - k))
    return out


def _between(low: float, high: float, way: float) -> float:
    return low if way == 0 or low == high else low + (high - low) * way


def _weighted_quantiles(values: list[tuple[float, int]], probs: list[float]) -> tuple[list[float | None], int]:
    """Quantiles of a sorted list of values and weights, with the total weight."""
    ends = list(accumulate(w for _, w in values))
    if not ends:
        return [None] * len(probs), 0
    at = lambda rank: values[bisect_right(ends, rank)][0]
    return [_between(at(k), at(after), way) for k, after, way in _rank_targets(ends[-1], probs)], ends[-1]


def _sketched(parts: DataFrame, by: str, buckets: int) -> dict:
    """Weight, rows, bounds and about evenly spaced cut points of each part."""
    fractions = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    found = parts.groupBy(by).agg(
        F.sum("w").alias("weight"), F.count("*").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.percentile_approx("v", fractions, 4 * buckets).alias("cuts"))
    return {r[by]: r for r in found.collect()}


def _inside(cells: DataFrame, brackets: list[Bracket]) -> DataFrame:
    """The cells in any of the brackets, with the bracket's number as ``part``."""
    part = F.coalesce(*[F.when((F.col("column") == b.column) & F.col("v").between(b.low, b.high), i) for i, b in enumerate(brackets)])
    return cells.select(part.alias("part"), "v", "w").where("part is not null")


def _narrowed(cells: DataFrame, brackets: list[Bracket], cuts: Iterable[float]) -> list[Bracket]:
    """Divide the brackets at the cut points and keep the pieces that hold a wanted rank."""
    points = {x for c in cuts if math.isfinite(c) for x in (c, math.nextafter(c, math.inf))}
    edges = sorted({-math.inf, -sys.float_info.max, sys.float_info.max, math.inf} | points)
    pieces = Bucketizer(splits=edges, inputCol="v", outputCol="piece").transform(_inside(cells, brackets))
    sizes = pieces.groupBy("part", "piece").agg(F.sum("w").alias("weight"), F.count("*").alias("rows"), F.min("v").alias("low"), F.max("v").alias("high"))
    below = [b.below for b in brackets]
    out = []
    for r in sorted(sizes.collect(), key=lambda r: (r["part"], r["piece"])):
        bracket, start = brackets[r["part"]], below[r["part"]]
        below[r["part"]] = end = start + r["weight"]
        ranks = [k for k in bracket.ranks if start <= k < end]
        if ranks:
            out.append(Bracket(bracket.column, r["low"], r["high"], start, r["rows"], ranks))
    return out


def _values_at_ranks(cells: DataFrame, brackets: list[Bracket], cuts: list[float], collect_limit: int, buckets: int) -> dict:
    """Values by (column, rank).  ``cuts`` divide the brackets in the first round."""
    found: dict = {}
    while True:
        found |= {(b.column, k): b.low for b in brackets if b.low == b.high for k in b.ranks}
        brackets = [b for b in brackets if b.low < b.high]
        large = [b for b in brackets if b.rows > collect_limit]
        if not large:
            break
        if not cuts:
            cuts = [c for r in _sketched(_inside(cells, large), "part", buckets).values() for c in r["cuts"]]
        brackets = [b for b in brackets if b.rows <= collect_limit] + _narrowed(cells, large, cuts)
        cuts = []
    if brackets:
        values = _inside(cells, brackets).groupBy("part", "v").agg(F.sum("w").alias("w")).collect()
        below = [b.below for b in brackets]
        for r in sorted(values, key=lambda r: (r["part"], r["v"])):
            bracket, start = brackets[r["part"]], below[r["part"]]
            below[r["part"]] = end = start + r["w"]
            found |= {(bracket.column, k): r["v"] for k in bracket.ranks if start <= k < end}
    return found


def exact_quantiles_by_column(
    df: DataFrame,
    columns: list[str | Column],
    probs: list[float],
    weight: str | Column | None = None,
    collect_limit: int = COLLECT_LIMIT,
    buckets: int = BUCKETS,
) -> list[tuple[list[float | None], int]]:
    """Exact interpolated quantiles of several columns, each with its row count n.

    NULL and NaN values are skipped.  With ``weight`` each row stands for that many rows.
    A column without values gives ``([None] * len(probs), 0)``.  ``df`` is read several
    times and has to give the same values each time.
    """
    w = F.lit(1) if weight is None else F.col(weight) if isinstance(weight, str) else weight
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    # Adding 0.0 turns -0.0, which would sort below its equal, into 0.0.
    cells = [F.struct(F.lit(i).alias("column"), (nan_as_null(v.cast("double")) + F.lit(0.0)).alias("v"), w.cast("long").alias("w")) for i, v in enumerate(values)]
    cells = df.select(F.inline(F.array(*cells))).where("v is not null and w > 0")
    few = cells.limit(READ_AT_ONCE + 1).collect()
    if len(few) <= min(READ_AT_ONCE, collect_limit):
        return [_weighted_quantiles(sorted((r["v"], r["w"]) for r in few if r["column"] == i), probs) for i in range(len(columns))]
    totals = _sketched(cells, "column", buckets)
    targets = {i: _rank_targets(r["weight"], probs) for i, r in totals.items()}
    brackets = [Bracket(i, r["low"], r["high"], 0, r["rows"], sorted({k for t in targets[i] for k in t[:2]})) for i, r in totals.items()]
    at = _values_at_ranks(cells, brackets, [c for r in totals.values() for c in r["cuts"]], collect_limit, buckets)
    out: list = []
    for i in range(len(columns)):
        if i not in totals:
            out.append(([None] * len(probs), 0))
            continue
        out.append(([_between(at[i, k], at[i, after], way) for k, after, way in targets[i]], int(totals[i]["weight"])))
    return out


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: list[float],
    weight: str | Column | None = None,
    collect_limit: int = COLLECT_LIMIT,
    buckets: int = BUCKETS,
) -> tuple[list[float | None], int]:
    """:func:`exact_quantiles_by_column` for one column."""
    return exact_quantiles_by_column(df, [value], probs, weight, collect_limit, buckets)[0]


def approx_quantiles(
    df: DataFrame, value: str | Column, probs: list[float], relative_error: float = 1e-4
) -> tuple[list[float | None], int]:
    """Quantiles from Spark's mergeable sketch: rank error at most ``relative_error * n``.

    The sketch is built per partition and merged, so it costs one pass and a few
    kilobytes per task whatever the table size.  n is exact.
    """
    v = F.col(value) if isinstance(value, str) else value
    accuracy = max(1, int(round(1.0 / relative_error)))
    vv = nan_as_null(v.cast("double"))
    row = df.agg(
        F.percentile_approx(vv, F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("q"),
        F.count(vv).alias("n"),
    ).collect()[0]
    q = row["q"] or [None] * len(probs)
    return [None if x is None else float(x) for x in q], int(row["n"])
