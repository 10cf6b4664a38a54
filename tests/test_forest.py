"""The forest's trees: counted by hand, cut to a smaller depth, and kept."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from apiary.config import ForestSettings
from apiary.operators.forest import Forest, Tree, _counted
from apiary.operators.model import fit_forest, forest_params

PLAIN = ForestSettings(n_estimators=1, max_depth=3, max_features=2, min_samples_leaf=2, bootstrap=False)


@pytest.fixture(scope="module")
def rows(spark):
    # The label is "b" where x is above 5 and y is not 0; made up for the test.
    made_up = [(i % 10 + 0.5, i % 7 % 3, "b" if i % 10 >= 5 and i % 7 % 3 else "a") for i in range(700)]
    return spark.createDataFrame(made_up, "x double, y int, label string").repartition(5)


def test_a_tree_counts_every_row_and_finds_the_rule(rows):
    model = fit_forest(rows, ["x", "y"], "label", PLAIN)
    tree = model.forest.trees[0]
    assert tree.counts[0].tolist() == [500, 200]
    leaves = tree.left == np.arange(len(tree.left))
    assert len(tree.left) == 5 and tree.counts[leaves].sum() == 700 and (tree.counts[leaves] == 0).any(axis=1).all()
    assert model.predict(rows).where("predicted != label").count() == 0
    assert sum(model.importance_list()) == pytest.approx(1)


def test_like_rows_count_together_whatever_their_partitions(rows):
    many = rows.crossJoin(rows.sparkSession.range(5))
    one, other = (fit_forest(many.repartition(n), ["x", "y"], "label", ForestSettings(n_estimators=3)).forest for n in (3, 8))
    for a, b in zip(one.trees, other.trees, strict=True):
        assert all(np.array_equal(getattr(a, c), getattr(b, c)) for c in ("feature", "left", "cut", "counts"))
    drawn = [t.counts[0].sum() for t in one.trees]
    assert len(set(drawn)) > 1 and all(abs(n - 3500) < 350 for n in drawn)  # about six standard deviations
    assert fit_forest(many, ["x", "y"], "label", PLAIN).forest.trees[0].counts[0].tolist() == [2500, 1000]


def test_like_rows_are_predicted_once_and_all_counted(rows):
    model = fit_forest(rows, ["x", "y"], "label", ForestSettings(n_estimators=3))
    like = model.like_rows(rows.union(rows), "label")
    assert like.count() == rows.distinct().count() == 30
    counts = {(r.label, r.predicted): r.n for r in model.predicted_counts(like, "label").collect()}
    single = model.predict(rows.union(rows)).groupBy("label", "predicted").count().collect()
    assert counts == {(r.label, r.predicted): r["count"] for r in single} and sum(counts.values()) == 1400


def test_a_smaller_depth_is_the_upper_part(rows, spark, scratch):
    settings = lambda depth: ForestSettings(n_estimators=4, max_depth=depth, max_features=1)
    deep, flat = (fit_forest(rows, ["x", "y"], "label", settings(d)) for d in (6, 2))
    assert any(len(t.left) > 7 for t in deep.forest.trees)
    deep.forest.save(spark, f"{scratch}/forest")
    for forest in (deep.cut_to(settings(2)).forest, Forest.load(spark, f"{scratch}/forest").cut_to(2)):
        for a, b in zip(forest.trees, flat.forest.trees, strict=True):
            assert all(np.array_equal(getattr(a, c), getattr(b, c)) for c in ("left", "cut", "gain", "counts"))


def test_rows_with_gaps_are_refused(rows):
    model = fit_forest(rows, ["x", "y"], "label", PLAIN)
    with pytest.raises(Exception, match="a feature has gaps"):
        model.predict(rows.selectExpr("nullif(x, 0.5) x", "y")).collect()


def test_counting_a_level_keeps_only_its_counts():
    # A tree with 2,000 open nodes, all rows being in the first one; the rows are made up for the test.
    rng, size, nodes = np.random.default_rng(1), 4096, np.arange(2000)
    tree = Tree(np.zeros(2000, np.int64), np.full(2000, 31), nodes, np.zeros(2000), np.zeros((2000, 2)))
    blocks = [(rng.integers(0, 64, (4, size)).astype(np.uint8), rng.integers(0, 1 << 63, size).astype(np.uint64)) for _ in range(40)]
    batch = pa.RecordBatch.from_pylist([{"rows": x.tobytes(), "alike": b"\1" * size, "hashes": h.tobytes()} for x, h in blocks])
    params = forest_params(ForestSettings(max_features=4, bootstrap=False), 4)
    tracemalloc.start()
    parts = [np.frombuffer(c, f"u{len(c) // (min(2000 - start, 512) * 4 * 64)}") for b in _counted([tree], [nodes], 0, params, 4, 2, np.uint8)(iter([batch]))
             for start, c in zip(b["start"].to_pylist(), b["counts"].to_pylist())]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    counts = np.concatenate(parts).reshape(2000, 4, 64)
    assert sorted(map(tuple, counts[0])) == sorted(tuple(sum(np.bincount(x[f], minlength=64) for x, _ in blocks)) for f in range(4))
    assert not counts[1:].any()
    assert peak < 3 * 8 * counts.size
