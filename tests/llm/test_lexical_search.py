import math
import re
from collections import Counter

import numpy as np

from apiary.llm import lexical_search
from apiary.llm.lexical_search import item_documents, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_by_pattern(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked_by_definition(items, docs, best=50):
    """Every document is scored for every item."""
    counts = [(d, Counter(terms_by_pattern(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_by_pattern(text)))
            if score > 0:
                scored.append((-score, d is None, d))
        found += [(item, rank, d, -score) for rank, (score, _, d) in enumerate(sorted(scored)[:best], 1)]
    return found


def test_equal_to_definition(spark):
    draw = np.random.default_rng(1)
    words = [f"W{i}é" if i % 7 else f"w-{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(k), 59)] for k in draw.exponential(12, n))
    docs = [(i, text(draw.choice([0, 1, 3, 10, 80]))) for i in range(500)]
    items = [(i, text(draw.choice([0, 1, 4, 30]))) for i in range(25)] + [(99, "no such term"), (3, "w1é")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    for best, max_terms in ((5, 1_000_000), (50, 1000)):
        rows = ranked_documents(spark.createDataFrame(items, "item_id int, text string"), table, best, max_terms).collect()
        assert sorted(map(tuple, rows)) == sorted(ranked_by_definition(items, docs, best))


def test_pruned_search_equals_full_sums(monkeypatch):
    """Small windows and blocks, so that lists are left out and blocks are skipped."""
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "WINDOW", 16)
    draw = np.random.default_rng(2)
    for _ in range(60):
        damping = draw.integers(50, 300, 400)
        lists, sums = [], np.zeros(400, np.int64)
        for share in draw.choice([0.01, 0.1, 0.9], 6):
            docs = np.flatnonzero(draw.random(400) < share)
            if len(docs):
                counts, weight = draw.integers(1, 9, len(docs)), int(draw.integers(1, 9000))
                lists.append((weight, lexical_search.PostingList(docs, counts, damping)))
                sums[docs] += weight * lexical_search.saturated(counts, damping[docs])
        expected = [(s, d) for s, d in sorted((-s, d) for d, s in enumerate(sums.tolist()) if s)[:10]]
        docs, scores = lexical_search.search(lists, damping, 10)
        assert sorted(zip((-scores).tolist(), docs.tolist())) == expected


def test_documents_of_benchmark_items(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pairs = [[tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(c, "text").collect()] for t, c in (("benchmark", "item_id"), ("documents", "doc_id"))]
    assert sorted(map(tuple, item_documents(spark, folder).collect())) == sorted(ranked_by_definition(*pairs))


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "Say AGAIN"), (1, "say again"), (2, None), (3, ""), (None, "eleven one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, ranked_documents(table, odd_docs).collect())) == order(ranked_by_definition(items, docs))
    assert ranked_documents(table, no_docs).collect() == ranked_documents(table.limit(0), odd_docs).collect() == []
