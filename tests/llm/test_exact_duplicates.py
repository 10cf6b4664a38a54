import hashlib
import re
from collections import Counter

import numpy as np

from apiary.llm.exact_duplicates import QuotientFilter, equal_texts, repeated_fingerprints, without_duplicates
from tests.llm.conftest import ODD_TEXTS


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_groups_equal_brute_force(odd_docs, no_docs):
    rows = equal_texts(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    groups = {}
    for doc_id, text, _ in ODD_TEXTS:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id))
    by_sha = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for row in rows:
        members = by_sha[row["text_sha256"]]
        assert row["keep_id"] == min(members)[2] and row["group_size"] == len(members)
    assert sum(r["kept"] for r in rows) == len(groups)
    assert equal_texts(no_docs).count() == 0


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = without_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [bare(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({bare(t) for _, t, _ in ODD_TEXTS})
    assert without_duplicates(no_docs).count() == 0


def test_filters_merge_without_loss():
    draw = np.random.default_rng(3)
    for bits, size in ((64, 700), (12, 900), (5, 40), (40, 0)):
        numbers = [draw.integers(0, 2**bits, size, np.uint64, endpoint=False) if bits < 64 else draw.integers(0, 2**64, size, np.uint64, endpoint=False) for _ in range(4)]
        numbers.append(numbers[0][: size // 2])
        filters = [QuotientFilter.build(n, np.ones(len(n), np.int64), bits) for n in numbers]
        whole = QuotientFilter.merge(filters)
        expected = Counter(np.concatenate(numbers).tolist())
        assert dict(zip(whole.numbers().tolist(), whole.counts.tolist())) == expected
        assert whole.numbers().tolist() == sorted(expected)


def test_repeated_fingerprints_in_few_and_many_ranges(spark):
    values = [-(2**63), 2**63 - 1, 0, -1, 5, *range(7, 40_000_000_000_000_000, 20_000_000_000_000)]
    prints = spark.createDataFrame([(v,) for v in values + values[:300] + values[:1] * 50], "print long").repartition(5)
    for size in (16, 1 << 22):
        assert sorted(r[0] for r in repeated_fingerprints(prints, size).collect()) == sorted(values[:300])
