from collections import Counter

from apiary.llm.sharding import bounded_shards, fill_shards


def test_rows_differ_by_one_and_slots_have_no_gaps(spark):
    docs = spark.range(1003).selectExpr("id doc_id", "cast(id % 7 as string) text", "'x' shard").repartition(4)
    rows = bounded_shards(docs).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and len(counts) == 8 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in bounded_shards(docs.repartition(9)).collect()} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_a_new_shard_moves_few_rows():
    counts = {cell: 20 + cell % 3 for cell in range(0, 1 << 14, 2)}

    def owner(shards):
        return {(cell, i): shard for cell, first, last, shard, _ in fill_shards(counts, shards) for i in range(first, last + 1)}

    before, after = owner(8), owner(9)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.35  # a modulus by shard count would move eight ninths


def test_odd_rows(odd_docs, no_docs):
    rows = bounded_shards(odd_docs).collect()
    assert len(rows) == 10 and {r["size"] for r in rows if r["doc_id"] in (3, 4)} == {1}
    assert bounded_shards(no_docs).count() == 0
