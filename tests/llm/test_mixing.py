import random

from apiary.llm.mixing import fair_mix, mixed_documents, source_targets


def poured(sizes, weights, share, most):
    """Targets by repeated sharing of what full sources cannot take."""
    left, target, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while left > 1e-9 and open_:
        total = sum(weights[i % len(weights)] for i in open_)
        give = {i: left * weights[i % len(weights)] / total for i in open_}
        left = 0.0
        for i, words in give.items():
            target[i] += words
            if target[i] >= most * sizes[i]:
                left += target[i] - most * sizes[i]
                target[i] = most * sizes[i]
                open_.discard(i)
    return target


def test_targets_equal_repeated_sharing(spark):
    draw = random.Random(3)
    for _ in range(4):
        sizes = [draw.choice([0, 5, 40, 900]) * draw.randint(1, 9) for _ in range(7)]
        rows = [(f"s{i}", n) for i, n in enumerate(sizes[:-1])] + [(None, sizes[-1])]
        found = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame(rows, "source string, size long"), (3, 1, 2), 1.5, 2).collect()}
        for (source, _), target in zip(rows, poured(sizes, (3, 1, 2), 1.5, 2)):
            assert abs(found[source] - target) < 1e-6 * (1 + target)


def test_sources_reach_their_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(1, 60), draw.choice("aaaabc")) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mixed_documents(docs).collect()
    _, cuts = fair_mix(docs)
    taken = {}
    for row in mixed:
        taken[row["source"]] = taken.get(row["source"], 0) + len(row["text"].split())
    for cut in cuts.collect():
        assert abs(taken[cut["source"]] - cut["target"]) <= 60
    repeats = {}
    for row in mixed:
        repeats[row["doc_id"]] = repeats.get(row["doc_id"], 0) + 1
    assert max(repeats.values()) <= 2
    # The sources are interleaved: the first half holds about half of each.
    half = [r["source"] for r in mixed[: len(mixed) // 2]]
    for source in "abc":
        share = half.count(source) / sum(r["source"] == source for r in mixed)
        assert 0.4 < share < 0.6


def test_odd_rows(odd_docs, no_docs):
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {r["doc_id"] for r in mixed.collect()} <= {1, 2, 3, 4, 5, None, 7, 8, 9}
    assert mixed_documents(no_docs).count() == 0
