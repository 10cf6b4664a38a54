"""Seeded, exact-size train/validation splits that do not depend on partitioning.

Validation gets ``ceil(test_size * n)`` rows.  With strata, that total is shared among
labels in proportion to their counts by largest remainder (ties to the smaller label).
Within a label, rows are ordered by a seeded 64-bit hash of the row id.

Ranking a whole label with one window would send it to a single task.  Instead rows
are counted per (label, hash bucket) - 16384 buckets from the top hash bits - the
buckets wholly inside each quota are assigned from cumulative counts, and only the one
boundary bucket per label is ranked.  A boundary bucket of more than ``RANKED_ROWS`` rows
is first divided by further hash bits.  The bucket counts, at most 16384 per label, are
read by the Spark driver, so labels are expected to be classes and not free text.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apiary.functions.hashing import seeded_order

BUCKET_BITS = 14  # 16384 buckets
RANKED_ROWS = 1_000_000  # most rows that one task ranks
TRAIN, VALIDATION = "train", "validation"


class SplitError(ValueError):
    """The table cannot be split as asked."""


def validation_total(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly from the decimal value of ``test_size``."""
    return int(math.ceil(Fraction(str(test_size)) * n))


def quotas(counts: dict, test_size: float) -> dict:
    """Validation rows per label by largest remainder; ties go to the smaller label."""
    n = sum(counts.values())
    total = validation_total(n, test_size)
    base = {k: (total * v) // n for k, v in counts.items()}
    rem = {k: (total * v) % n for k, v in counts.items()}
    extra = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:extra]:
        base[k] += 1
    return base


def _boundaries(buckets: dict, wanted: dict) -> dict:
    """Per label the bucket that its quota ends in, the rows wanted of it and its size."""
    found = {}
    for label, sizes in buckets.items():
        cum = 0
        for b, size in sorted(sizes.items()):
            if cum + size > wanted[label]:
                found[label] = (b, wanted[label] - cum, size)
                break
            cum += size
        else:
            found[label] = (max(sizes) + 1, 0, 0)
    return found


def _per_label(values: dict) -> Column:
    pairs = [F.lit(x) for item in values.items() for x in item]
    return F.element_at(F.create_map(*pairs), F.col("__stratum"))


def _bucket_counts(rows: DataFrame, shift: int) -> dict:
    counted = rows.groupBy("__stratum", F.shiftright("__h", shift).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    buckets: dict = {}
    for r in counted.collect():
        buckets.setdefault(r["__stratum"], {})[r["b"]] = r["n"]
    return buckets


def assign_split(
    df: DataFrame,
    row_id: str,
    label: str | None,
    test_size: float = 0.2,
    seed: int = 42,
    stratify: bool = True,
    split_col: str = "split",
) -> tuple[DataFrame, dict]:
    """Add ``split_col`` ('train' or 'validation') to every row; return it with the sizes.

    Raises :class:`SplitError` when stratifying is impossible: a label with one row, or
    a side with fewer rows than labels.  A single-label table splits without strata.
    """
    key = F.lit("__all__") if (label is None or not stratify) else F.col(label)
    h = seeded_order(seed, row_id)
    work = df.withColumns({"__stratum": key, "__h": h})
    shift = 64 - BUCKET_BITS
    buckets = _bucket_counts(work, shift)
    counts = {label: sum(sizes.values()) for label, sizes in buckets.items()}
    if not counts:
        raise SplitError("nothing to split")
    if len(counts) == 1 and stratify and label is not None:
        return assign_split(df, row_id, label, test_size, seed, stratify=False, split_col=split_col)
    n = sum(counts.values())
    q = quotas(counts, test_size)
    if stratify and label is not None:
        if min(counts.values()) < 2:
            raise SplitError("a label has a single row; cannot stratify")
        v = sum(q.values())
        if v < len(counts) or n - v < len(counts):
            raise SplitError("a side would have fewer rows than labels")
    cuts = _boundaries(buckets, q)
    while shift > BUCKET_BITS and max(size for _, _, size in cuts.values()) > RANKED_ROWS:
        at_cut = F.shiftright("__h", shift) == _per_label({k: b for k, (b, _, _) in cuts.items()})
        shift -= BUCKET_BITS
        finer = _boundaries(_bucket_counts(work.where(at_cut), shift), {k: need for k, (_, need, _) in cuts.items()})
        # A label without rows at its boundary keeps it, in finer units.
        cuts = {k: finer.get(k, (b << BUCKET_BITS, 0, 0)) for k, (b, _, _) in cuts.items()}
    work = work.withColumns({
        "__b": F.shiftright("__h", shift),
        "__cut": _per_label({k: b for k, (b, _, _) in cuts.items()}),
        "__need": _per_label({k: need for k, (_, need, _) in cuts.items()}),
    })
    rest = work.where(F.col("__b") != F.col("__cut")).withColumn(
        split_col, F.when(F.col("__b") < F.col("__cut"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN))
    )
    w = Window.partitionBy("__stratum").orderBy("__h")
    edge = (
        work.where(F.col("__b") == F.col("__cut"))
        .withColumn("__rn", F.row_number().over(w))
        .withColumn(split_col, F.when(F.col("__rn") <= F.col("__need"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN)))
        .drop("__rn")
    )
    out = rest.unionByName(edge).drop("__stratum", "__h", "__b", "__cut", "__need")
    sizes = {
        "rows": counts,
        "validation": q,
        "train": {k: counts[k] - q[k] for k in counts},
    }
    return out, sizes


def sample_rows(df: DataFrame, n: int, seed: int, row_id: str) -> DataFrame:
    """``n`` rows drawn without replacement, fixed by ``seed`` whatever the partitioning.

    Rows are ordered by a seeded hash and the first ``n`` kept; Spark runs this as a
    per-partition top-n followed by one small merge.
    """
    return df.withColumn("__h", seeded_order(seed, row_id)).orderBy("__h", row_id).limit(n).drop("__h")
