"""Random forests for tables of any length, grown level by level from counts.

Every feature is cut into at most ``maxBins`` ranges, so that a row takes one byte per feature.
Rows with the same ranges and class are alike to every tree: they become one row with their
number.  How often a tree draws them follows the distribution of the sum of their single draws.

For each level, tasks count their rows by node, tried feature, range and class, one tree after
the other.  All places that they look up exist, so ``take`` clips them, which is twice as fast as a check.  Spark brings the counts of a node together, where its best split is chosen.  Only the
splits reach the Spark driver, which sends the grown trees back for the next level.

A tree's random draws follow from the seed, its number, the rows' ranges and the level.  So they
don't depend on partitions, and a tree of smaller depth is the upper part of a deeper one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.session import materialize

#: Rows that are handled together; few enough for a processor's cache.
BLOCK = 1 << 14
#: Rows that one task holds, and nodes whose counts travel together.
TASK_ROWS = 1 << 22
NODES = 512
#: Like rows that are drawn together; more of them are drawn in several parts.
ALIKE = 31
#: A leaf's ``cut``, above every range.
LAST = 1 << 31


@dataclass
class Tree:
    """Nodes in order of depth.  Rows above ``cut`` go to ``left + 1``; a leaf leads to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    counts: np.ndarray

    def leaves(self, bins: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        """The node that each of ``rows`` reaches; ``bins`` has one line per feature."""
        flat, line, at = bins.reshape(-1), self.feature * bins.shape[1], np.zeros(len(rows), np.int64)
        cut = np.minimum(self.cut, np.iinfo(bins.dtype).max).astype(bins.dtype)
        for _ in range(depth):
            place = line.take(at, mode="clip")
            place += rows
            above = flat.take(place, mode="clip") > cut.take(at, mode="clip")
            at = self.left.take(at, mode="clip")
            at += above
        return at

    def grow(self, nodes: np.ndarray, splits: np.ndarray) -> tuple["Tree", np.ndarray]:
        """The tree with the splits of its open ``nodes``, and the new nodes that may be split again."""
        k = self.counts.shape[1]
        found = splits[:, 2] > 0
        nodes, splits = nodes[found], splits[found]
        size, new = len(self.left), 2 * len(nodes)
        self.feature[nodes], self.cut[nodes], self.gain[nodes] = splits[:, 0], splits[:, 1], splits[:, 2]
        self.left[nodes] = size + 2 * np.arange(len(nodes))
        counts = splits[:, 3:].reshape(new, k)
        added = np.arange(size, size + new)
        tree = Tree(*(np.concatenate(pair) for pair in (
            (self.feature, np.zeros(new, np.int64)), (self.cut, np.full(new, LAST, np.int64)),
            (self.left, added), (self.gain, np.zeros(new)), (self.counts, counts))))
        return tree, added[(counts > 0).sum(axis=1) > 1]


@dataclass
class Forest:
    """Grown trees with the upper limits of each feature's ranges."""

    trees: list[Tree]
    limits: list[np.ndarray]
    depth: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def cut_to(self, depth: int) -> "Forest":
        """The forest that the same settings with a smaller depth give."""
        trees = []
        for t in self.trees:
            level = np.zeros(1, np.int64)
            for _ in range(depth):
                inner = level[t.left[level] != level]
                level = np.concatenate([t.left[inner], t.left[inner] + 1])
            left, gain, cut = t.left.copy(), t.gain.copy(), t.cut.copy()
            left[level], gain[level], cut[level] = level, 0, LAST
            size = int(level.max()) + 1 if len(level) else len(left)
            trees.append(Tree(t.feature[:size], cut[:size], left[:size], gain[:size], t.counts[:size]))
        return replace(self, trees=trees, depth=min(depth, self.depth))

    def importances(self) -> np.ndarray:
        """Each feature's share of the impurity that its splits remove, averaged over the trees."""
        total = np.zeros(len(self.limits))
        for t in self.trees:
            own = np.bincount(t.feature, t.gain * t.counts.sum(axis=1), len(total))
            total += own / (own.sum() or 1)
        return total / (total.sum() or 1)

    def probabilities(self, *features: Column) -> Column:
        """The class probabilities of a row: the mean of the class shares in its leaves."""
        limits, kind, shares = self.limits, self._kind(), self._shares()

        @F.arrow_udf("array<double>")
        def of_values(*columns: pa.Array) -> pa.Array:
            return shares(to_bins(columns, limits, kind))

        return of_values(*[f.cast("double") for f in features])

    def ranges(self, *features: Column) -> Column:
        """The ranges that a row's features lie in, as bytes; rows with the same ones are alike to the forest."""
        limits, kind = self.limits, self._kind()

        @F.arrow_udf("binary")
        def coded(*columns: pa.Array) -> pa.Array:
            return to_bytes(to_bins(columns, limits, kind))

        return coded(*[f.cast("double") for f in features])

    def probabilities_of_ranges(self, ranges: Column) -> Column:
        """:meth:`probabilities` of rows whose :meth:`ranges` are known."""
        features, kind, shares = len(self.limits), self._kind(), self._shares()

        @F.arrow_udf("array<double>")
        def of_ranges(column: pa.Array) -> pa.Array:
            return shares(np.ascontiguousarray(np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, features).T))

        return of_ranges(ranges)

    def _kind(self) -> type:
        """The smallest type for the number of a range."""
        return np.min_scalar_type(max(map(len, self.limits)) + 1).type

    def _shares(self):
        depth = self.depth
        trees = [replace(t, gain=None, counts=t.counts / t.counts.sum(axis=1, keepdims=True)) for t in self.trees]

        def shares(bins: np.ndarray) -> pa.Array:
            rows = np.arange(bins.shape[1])
            p = sum(t.counts.take(t.leaves(bins, rows, depth), axis=0, mode="clip") for t in trees)
            p /= p.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32()), pa.array(p.reshape(-1)))

        return shares

    def save(self, spark: SparkSession, path: str) -> None:
        """One row per tree, and the ranges' limits."""
        parts = [[getattr(t, c).reshape(-1) for t in self.trees] for c in ("feature", "cut", "left", "gain", "counts")]
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, p)]).astype(np.int32), pa.array(np.concatenate(p))) for p in parts]
        table = pa.table([pa.array(range(len(self.trees))), *lists], ["tree", "feature", "cut", "left", "gain", "counts"])
        spark.createDataFrame(table).write.parquet(f"{path}/trees")
        limits = [(i, self.depth, x.tolist()) for i, x in enumerate(self.limits)]
        spark.createDataFrame(limits, "feature int, depth int, limits array<double>").coalesce(1).write.parquet(f"{path}/limits")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        limits = spark.read.parquet(f"{path}/limits").orderBy("feature").collect()
        table = spark.read.parquet(f"{path}/trees").orderBy("tree").toArrow().drop_columns("tree")
        trees = []
        for i in range(table.num_rows):
            *parts, counts = [c[i].values.to_numpy(zero_copy_only=False) for c in table.columns]
            trees.append(Tree(*parts, counts.reshape(len(parts[0]), -1)))
        return cls(trees, [np.array(r.limits, float) for r in limits], limits[0].depth)


def to_bins(columns, limits: list[np.ndarray], kind) -> np.ndarray:
    """The range of every value, one line per feature."""
    out = np.empty((len(limits), len(columns[0])), kind)
    for line, column, limit in zip(out, columns, limits):
        values = column.to_numpy(zero_copy_only=False)
        if column.null_count or np.isnan(values).any():
            raise ValueError("a feature has gaps; fill them first")
        line[:] = np.searchsorted(limit, values)
    return out


def to_bytes(rows: np.ndarray) -> pa.Array:
    """Each column of ``rows`` as one binary value."""
    ends = np.arange(rows.shape[1] + 1, dtype=np.int32) * (len(rows) * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), rows.shape[1], [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows.T))])


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to 512 evenly spaced values of each sorted feature, and the rows that each stands for."""
    found, rows = [], 0
    for b in batches:
        if b.num_rows:
            values = np.sort([c.to_numpy(zero_copy_only=False) for c in b.columns], axis=1)
            found.append(values[:, :: max(1, b.num_rows // 640)])
            rows += b.num_rows
    if rows:
        values = np.sort(np.hstack(found), axis=1)
        values = values[:, np.linspace(0, values.shape[1] - 1, min(values.shape[1], 512)).astype(int)]
        yield pa.RecordBatch.from_pydict({"rows": [rows / values.shape[1]], "ordered": [values.tobytes()]})


def range_limits(values: DataFrame, bins: int) -> list[np.ndarray]:
    """Upper limits that divide each column into at most ``bins`` ranges with about as many rows."""
    parts = values.mapInArrow(_ordered, "rows double, ordered binary").collect()
    ordered = [np.frombuffer(p.ordered).reshape(len(values.columns), -1) for p in parts]
    rows = np.concatenate([np.full(o.shape[1], p.rows) for p, o in zip(parts, ordered)])
    limits = []
    for column in np.hstack(ordered):
        order = column.argsort(kind="stable")
        upto = rows[order].cumsum()
        limits.append(np.unique(column[order][np.searchsorted(upto, upto[-1] * np.arange(bins - 1) / (bins - 1))]))
    return limits


def _coded(limits: list[np.ndarray], classes: int, kind):
    """Each row as bytes: for each feature, its range and the row's class in one number."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = to_bins(b.columns[:-1], limits, kind) * kind(classes) + b.column(len(limits)).to_numpy().astype(kind)
            yield pa.RecordBatch.from_arrays([to_bytes(rows)], ["row"])

    return coded


def _packed(features: int, kind):
    """Blocks of different rows, one line per feature, with each row's number and hash."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.frombuffer(b"".join(b["row"].to_pylist()), kind).reshape(-1, features), b["alike"].to_numpy(), b["hash"].to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        rows, alike, hashes = map(np.concatenate, zip(*parts))
        for start in range(0, len(rows), BLOCK):
            part = slice(start, start + BLOCK)
            yield pa.RecordBatch.from_pydict({"rows": [rows[part].T.tobytes()], "alike": [alike[part].astype(np.uint8).tobytes()], "hashes": [hashes[part].tobytes()]})

    return packed


def row_blocks(data: DataFrame, limits: list[np.ndarray], classes: int, kind) -> DataFrame:
    """The rows of ``data``, whose last column is the class, as blocks of different rows."""
    rows = data.mapInArrow(_coded(limits, classes, kind), "row binary").groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    part = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / ALIKE))).alias("part")
    parts = rows.select("row", "n", part).select("row", F.least(F.col("n") - F.col("part") * ALIKE, F.lit(ALIKE)).alias("alike"), F.xxhash64("row", "part").alias("hash"))
    return parts.mapInArrow(_packed(len(limits), kind), "rows binary, alike binary, hashes binary")


def _draws(params: dict) -> np.ndarray:
    """How often like rows are drawn for a tree, by their number and a random one below 65,536."""
    rate, at = params["subsamplingRate"], (np.arange(1 << 16) + 0.5) / (1 << 16)
    drawn = np.zeros((ALIKE + 1, 1 << 16), np.uint8)
    for n in range(1, ALIKE + 1):
        if params["bootstrap"]:
            chances = [math.exp(k * math.log(n * rate) - n * rate - math.lgamma(k + 1)) for k in range(128)]
        else:
            chances = [math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n)]
        drawn[n] = np.searchsorted(np.cumsum(chances), at)
    return drawn.reshape(-1)


def _tried(params: dict, tree: int, level: int, nodes: int, features: int) -> np.ndarray:
    """The features that each open node of a level may be split by."""
    order = np.random.default_rng((params["seed"], tree, level, 1)).random((nodes, features)).argsort(axis=1)
    return order[:, : int(params["featureSubsetStrategy"])]


def _counted(trees: list[Tree], opened: list[np.ndarray], level: int, params: dict, features: int, classes: int, kind):
    """Rows by node, tried feature, range and class, for the rows of one task."""
    bins, draws = params["maxBins"], _draws(params)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for r in (r for b in batches for r in b.to_pylist()):
            alike = np.frombuffer(r["alike"], np.uint8).astype(np.int32) << 16
            blocks.append((np.frombuffer(r["rows"], kind).reshape(features, -1), alike, np.frombuffer(r["hashes"], np.uint64)))
        for number, (tree, nodes) in enumerate(zip(trees, opened)):
            if not len(nodes) or not blocks:
                continue
            place = np.full(len(tree.left), -1)
            place[nodes] = np.arange(len(nodes))
            tree = replace(tree, cut=tree.cut * classes + classes - 1)
            tried = _tried(params, number, level, len(nodes), features)
            per_node = tried.shape[1] * bins * classes
            first = np.arange(tried.size).reshape(tried.shape).T * bins * classes
            factor = np.random.default_rng((params["seed"], number)).integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            counts = np.zeros(len(nodes) * per_node)
            for x, alike, hashes in blocks:
                random = hashes * factor
                random >>= np.uint64(48)
                random = random.view(np.int64)
                random += alike
                drawn = draws.take(random, mode="clip")
                rows = np.flatnonzero(drawn > 0)
                node = place.take(tree.leaves(x, rows, level), mode="clip")
                if node.min(initial=0) < 0:
                    kept = np.flatnonzero(node >= 0)
                    rows, node = rows.take(kept, mode="clip"), node.take(kept, mode="clip")
                weight, flat = drawn.take(rows, mode="clip").astype(np.float64), x.reshape(-1)
                for feature, start in zip(tried.T * x.shape[1], first):
                    at = feature.take(node, mode="clip")
                    at += rows
                    key = start.take(node, mode="clip")
                    key += flat.take(at, mode="clip")
                    np.add.at(counts, key, weight)
            for start in range(0, len(nodes), NODES):
                part = counts[start * per_node : (start + NODES) * per_node]
                part = part.astype(np.min_scalar_type(int(part.max()))).tobytes()
                yield pa.RecordBatch.from_pydict({"tree": pa.array([number], pa.int32()), "start": pa.array([start], pa.int32()), "counts": [part]})

    return counted


def _impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    share = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-300)
    if kind == "entropy":
        return -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=-1)
    return 1 - (share * share).sum(axis=-1)


def _split(sizes: list[int], level: int, params: dict, features: int, weights: np.ndarray):
    """The best split of each node: feature, range, gain, and the class counts of both sides."""

    def split(table: pa.Table) -> pa.Table:
        number, start = table["tree"][0].as_py(), table["start"][0].as_py()
        tried = _tried(params, number, level, sizes[number], features)[start : start + NODES]
        rows = np.zeros((*tried.shape, params["maxBins"], len(weights)), np.int64)
        for c in table["counts"]:
            part = c.as_buffer()
            rows += np.frombuffer(part, f"u{part.size // rows.size}").reshape(rows.shape)
        rows = rows.cumsum(axis=2)
        low, high = rows[:, :, :-1], rows[:, :, -1:] - rows[:, :, :-1]
        allowed = np.minimum(low.sum(axis=-1), high.sum(axis=-1)) >= max(1, params["minInstancesPerNode"])
        low, high = low * weights, high * weights
        n_low, n_high = low.sum(axis=-1), high.sum(axis=-1)
        after = (n_low * _impurity(low, params["impurity"]) + n_high * _impurity(high, params["impurity"])) / np.maximum(n_low + n_high, 1e-300)
        gain = np.where(allowed, _impurity(low + high, params["impurity"]) - after, 0).reshape(len(tried), -1)
        best, at = gain.argmax(axis=1), np.arange(len(tried))
        j, cut = np.divmod(best, params["maxBins"] - 1)
        gain = np.where(gain[at, best] > 1e-12, gain[at, best], 0)
        found = np.column_stack([tried[at, j], cut, gain, low[at, j, cut], high[at, j, cut]])
        return pa.table({"tree": pa.array([number], pa.int32()), "start": pa.array([start], pa.int32()), "splits": [found.tobytes()]})

    return split


def grow_forest(data: DataFrame, features: list[str], label: str, rows: list[int], weights: list[float], params: dict) -> Forest:
    """Grow a forest on ``data``, whose ``label`` is a class number; ``rows`` and ``weights`` are by class."""
    values = [F.col(f).cast("double").alias(f) for f in features]
    limits = range_limits(data.select(*values), params["maxBins"])
    kind = np.min_scalar_type(params["maxBins"] * len(rows)).type
    blocks = materialize(row_blocks(data.select(*values, F.col(label).cast("int")), limits, len(rows), kind))
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, math.ceil(sum(rows) / TASK_ROWS))
    blocks = blocks.coalesce(tasks)

    weights, total = np.array(weights, float), np.array([rows], float) * weights
    root = lambda: Tree(np.zeros(1, np.int64), np.full(1, LAST, np.int64), np.zeros(1, np.int64), np.zeros(1), total.copy())
    trees = [root() for _ in range(params["numTrees"])]
    opened = [np.zeros(1, np.int64) for _ in trees]
    for level in range(params["maxDepth"]):
        if not any(map(len, opened)):
            break
        slim = [replace(t, gain=None, counts=None) for t in trees]
        counts = blocks.mapInArrow(_counted(slim, opened, level, params, len(features), len(rows), kind), "tree int, start int, counts binary")
        split = _split([len(o) for o in opened], level, params, len(features), weights)
        splits: dict = {}
        for r in sorted(counts.groupBy("tree", "start").applyInArrow(split, "tree int, start int, splits binary").collect()):
            splits.setdefault(r.tree, []).append(np.frombuffer(r.splits).reshape(-1, 3 + 2 * len(rows)))
        for number, parts in splits.items():
            chosen = np.concatenate(parts)
            if level == 0 and chosen[0, 3:].any():
                trees[number].counts[0] = chosen[0, 3:].reshape(2, -1).sum(axis=0)
            trees[number], opened[number] = trees[number].grow(opened[number], chosen)
    return Forest(trees, limits, params["maxDepth"])
