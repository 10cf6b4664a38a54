"""Classification metrics from one table of (actual, predicted, count).

All metrics derive from the same small count table, so predictions are scanned once.
Labels are compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """(actual, predicted, n) over rows with a non-null actual label."""
    return (
        df.where(F.col(actual).isNotNull())
        .groupBy(F.col(actual).cast("string").alias("actual"), F.col(predicted).cast("string").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accuracy(counts: DataFrame) -> DataFrame:
    """One row: rows, correct, accuracy (NULL when there are no rows)."""
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))), F.lit(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def per_label_f1(counts: DataFrame) -> DataFrame:
    """F1 per label found in actual or predicted: 2 tp / (support + predicted), 0 if undefined."""
    act = counts.groupBy(F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp")
    )
    pred = counts.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("predicted_n"))
    j = act.join(pred, on="label", how="full")
    support = F.coalesce(F.col("support"), F.lit(0))
    pn = F.coalesce(F.col("predicted_n"), F.lit(0))
    tp = F.coalesce(F.col("tp"), F.lit(0))
    f1 = F.coalesce(F.try_divide((2 * tp).cast("double"), (support + pn).cast("double")), F.lit(0.0))
    return j.select("label", support.alias("support"), pn.alias("predicted"), tp.alias("tp"), f1.alias("f1"))


def f1_macro(counts: DataFrame) -> DataFrame:
    """One row: labels (how many), f1_macro (unweighted mean of per-label F1)."""
    return per_label_f1(counts).agg(F.count(F.lit(1)).alias("labels"), F.avg("f1").alias("f1_macro"))


def metrics_by(counts: DataFrame, *by: str) -> DataFrame:
    """Rows, accuracy and macro F1 of every group of a count table that also has ``by`` columns."""
    equal = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    side = lambda label, support, predicted, hits: F.struct(F.col(label).alias("label"), support.alias("support"), predicted.alias("predicted_n"), hits.alias("tp"))
    sides = F.array(side("actual", F.col("n"), F.lit(0).cast("long"), equal), side("predicted", F.lit(0).cast("long"), F.col("n"), F.lit(0).cast("long")))
    labels = counts.select(*by, F.inline(sides)).groupBy(*by, "label").agg(*[F.sum(c).alias(c) for c in ("support", "predicted_n", "tp")])
    f1 = F.try_divide(2.0 * F.col("tp"), F.col("support") + F.col("predicted_n"))
    return labels.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"),
        F.avg(F.coalesce(f1, F.lit(0.0))).alias("f1_macro"))


def confusion_matrix(counts: DataFrame, classes: list[str]) -> DataFrame:
    """Dense (actual, predicted, n) over every pair of ``classes``, zeros included.

    Rows whose actual or predicted label is not a class are left out.  The class list is
    the model's (a handful of labels), so the k x k grid is built directly.
    """
    spark = counts.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    return grid.join(counts, on=["actual", "predicted"], how="left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def rule_prediction(temperature: Column) -> Column:
    """A fixed rule used to test metrics: S below 28 degrees, M below 33, else L (NULL/NaN: L)."""
    t = F.when(~F.isnan(temperature), temperature)
    return F.when(t < 28, F.lit("S")).when(t < 33, F.lit("M")).otherwise(F.lit("L"))


def matrix_metrics(confusion: Column, k: Column) -> tuple[Column, Column]:
    """Accuracy and macro F1 of a row-major k x k count array (JVM higher-order functions).

    Macro F1 averages over classes whose row or column sum is non-zero.
    """
    idx = F.sequence(F.lit(0), k - 1)
    diag = F.transform(idx, lambda i: F.element_at(confusion, i * k + i + 1))
    row_sum = F.transform(
        idx, lambda i: F.aggregate(F.slice(confusion, i * k + 1, k), F.lit(0).cast("long"), lambda a, x: a + x)
    )
    col_sum = F.transform(
        idx,
        lambda j: F.aggregate(
            F.transform(idx, lambda i: F.element_at(confusion, i * k + j + 1)), F.lit(0).cast("long"), lambda a, x: a + x
        ),
    )
    total = F.aggregate(confusion, F.lit(0).cast("long"), lambda a, x: a + x)
    correct = F.aggregate(diag, F.lit(0).cast("long"), lambda a, x: a + x)
    acc = F.try_divide(correct.cast("double"), total.cast("double"))
    per = F.transform(
        idx,
        lambda i: F.struct(
            ((F.element_at(row_sum, i + 1) + F.element_at(col_sum, i + 1)) > 0).alias("seen"),
            F.try_divide(
                (2 * F.element_at(diag, i + 1)).cast("double"),
                (F.element_at(row_sum, i + 1) + F.element_at(col_sum, i + 1)).cast("double"),
            ).alias("f1"),
        ),
    )
    seen = F.filter(per, lambda s: s["seen"])
    f1 = F.try_divide(
        F.aggregate(seen, F.lit(0.0), lambda a, s: a + F.coalesce(s["f1"], F.lit(0.0))),
        F.size(seen).cast("double"),
    )
    return acc, f1
