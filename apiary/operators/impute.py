"""Gap filling: fit fill values once, apply them to any batch.

Fill values are global (one per column, not per sensor).  A value is stored only for a
column that had gaps when it was fitted; at apply time a column without a stored value
falls back to the batch's own mean or mode (``fallback="batch"``), or stays as it is
(``fallback="row"``), which keeps every row independent of the rest of its batch.

All statistics of all columns come from a single aggregation pass; the mode of text
columns is a grouped count, so no single task ever buffers every distinct value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.functions.columns import is_floating, missing, nan_as_null
from apiary.operators.quantiles import exact_quantiles_by_column
from apiary.operators.stats import lookup_join

UNKNOWN = "Unknown"
STRATEGIES = ("mean", "median")


@dataclass
class FillValues:
    """Fitted fill values.

    ``values`` holds one entry per column that had gaps at fit time (the value may be
    ``None`` for a column with no value at all); ``gaps`` counts the gaps per column.
    """

    values: dict = field(default_factory=dict)
    gaps: dict = field(default_factory=dict)
    strategy: str = "mean"
    rows: int | None = None

    def to_record(self) -> dict:
        return {"values": dict(self.values), "gaps": dict(self.gaps), "strategy": self.strategy, "rows": self.rows}

    @classmethod
    def from_record(cls, rec: dict) -> "FillValues":
        return cls(dict(rec.get("values", {})), dict(rec.get("gaps", {})), rec.get("strategy", "mean"), rec.get("rows"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per stored value: column_name, fill_number or fill_text, and gaps."""
        rows = []
        for name, value in self.values.items():
            text = isinstance(value, str)
            rows.append((name, None if text else value, value if text else None, self.gaps[name]))
        table = spark.createDataFrame(rows, "column_name string, fill_number double, fill_text string, gaps bigint")
        table.coalesce(1).write.parquet(path)


def _numeric_value(name: str) -> Column:
    return F.avg(nan_as_null(F.col(name).cast("double")))


def text_modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-null value per text column; ties go to the smallest value.

    Values are counted by a grouped aggregation over (column, value), so the work is
    spread by value and partially combined before the shuffle.  An all-null column
    maps to ``"Unknown"``.
    """
    if not columns:
        return {}
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("best")
    )
    found = {r["column_name"]: r["best"]["value"] for r in best.collect()}
    return {c: found.get(c, UNKNOWN) for c in columns}


def fit_fill_values(
    df: DataFrame,
    numeric: list[str] | tuple[str, ...] = (),
    text: list[str] | tuple[str, ...] = (),
    strategy: str = "mean",
) -> FillValues:
    """Learn fill values for the given columns (absent columns are ignored).

    An unknown strategy falls back to the mean.  Only columns with gaps get a value.
    """
    if strategy not in STRATEGIES:
        strategy = "mean"
    numeric = [c for c in numeric if c in df.columns]
    text = [c for c in text if c in df.columns]
    if not numeric and not text:
        return FillValues(strategy=strategy)
    aggs = [F.count(F.lit(1)).alias("rows__")]
    for c in numeric + text:
        aggs.append(F.count_if(missing(F.col(c), is_floating(df, c))).alias(f"gaps__{c}"))
    if strategy == "mean":
        for c in numeric:
            aggs.append(_numeric_value(c).alias(f"fill__{c}"))
    row = df.agg(*aggs).collect()[0]
    gaps = {c: int(row[f"gaps__{c}"]) for c in numeric + text}
    if strategy == "mean":
        values = {c: row[f"fill__{c}"] for c in numeric if gaps[c] > 0}
    else:
        with_gaps = [c for c in numeric if gaps[c] > 0]
        medians = exact_quantiles_by_column(df, with_gaps, [0.5]) if with_gaps else []
        values = {c: median for c, ((median,), _) in zip(with_gaps, medians)}
    need_text = [c for c in text if gaps[c] > 0]
    values.update(text_modes(df, need_text))
    return FillValues(values=values, gaps=gaps, strategy=strategy, rows=int(row["rows__"]))


def batch_fill_values(df: DataFrame, numeric: list[str], text: list[str]) -> dict:
    """The batch's own mean (numeric) or mode (text) per column, for fallback."""
    out: dict = {}
    numeric = [c for c in numeric if c in df.columns]
    if numeric:
        row = df.agg(*[F.avg(nan_as_null(F.col(c).cast("double"))).alias(c) for c in numeric]).collect()[0]
        out.update({c: row[c] for c in numeric})
    out.update(text_modes(df, [c for c in text if c in df.columns]))
    return out


def fill_expr(name: str, value, numeric: bool) -> Column:
    c = F.col(name)
    if numeric:
        c = nan_as_null(c.cast("double"))
        return F.coalesce(c, F.lit(value).cast("double")) if value is not None else c
    return F.coalesce(c, F.lit(value).cast("string")) if value is not None else c


def apply_fill_values(
    df: DataFrame,
    fill: FillValues,
    numeric: list[str] | tuple[str, ...] = (),
    text: list[str] | tuple[str, ...] = (),
    fallback: str = "batch",
) -> DataFrame:
    """Fill gaps with stored values; columns without one use ``fallback``.

    ``fallback="batch"`` uses the batch mean (numeric, even when fitted by median) or
    mode (text); ``fallback="row"`` leaves them unfilled.  Numeric columns come out as
    DOUBLE with NaN read as NULL.
    """
    if fallback not in ("batch", "row"):
        raise ValueError(f"unknown fallback {fallback!r}")
    numeric = [c for c in numeric if c in df.columns]
    text = [c for c in text if c in df.columns]
    values = dict(fill.values)
    missing_num = [c for c in numeric if c not in values]
    missing_txt = [c for c in text if c not in values]
    if fallback == "batch" and (missing_num or missing_txt):
        if df.isStreaming:
            raise ValueError("batch fallback needs the whole batch and is not available on streams")
        values.update(batch_fill_values(df, missing_num, missing_txt))
    replace = {c: fill_expr(c, values.get(c), True) for c in numeric}
    replace.update({c: fill_expr(c, values.get(c), False) for c in text})
    return df.withColumns(replace)


def fill_group_means(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """Fill gaps of numeric columns with the mean over the rows of the same group."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    means = df.groupBy(by).agg(*[_numeric_value(c).alias(f"__mean_{c}") for c in columns])
    filled = lookup_join(df, means, by)
    new = {c: F.coalesce(nan_as_null(F.col(c)) if is_floating(df, c) else F.col(c), F.col(f"__mean_{c}").cast(df.schema[c].dataType)) for c in columns}
    return filled.withColumns(new).select(df.columns)


def fill_zero(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Set every remaining NULL or NaN in the given numeric columns to 0."""
    cols = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: F.coalesce(nan_as_null(F.col(c)) if is_floating(df, c) else F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols}
    )


def approx_medians(df: DataFrame, columns: list[str], relative_error: float = 1e-4) -> dict:
    """Median per column from a mergeable quantile sketch (rank error ``relative_error * n``)."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(
        *[
            F.percentile_approx(nan_as_null(F.col(c).cast("double")), 0.5, accuracy).alias(c)
            for c in columns
        ]
    ).collect()[0]
    return {c: row[c] for c in columns}
