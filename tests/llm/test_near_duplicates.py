import random

import numpy as np

from apiary.llm.near_duplicates import aligned_share, labelled_windows, near_duplicate_classes, order_sketches, without_near_duplicates
from tests.llm.conftest import ODD_TEXTS


def similarity(a, b):
    """Aligned windows over all windows, by the textbook table of common subsequences."""
    a, b = ([tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] for w in (a.split(), b.split()))
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def edited(draw, text, edits):
    text = text.split()
    for _ in range(edits):
        at = draw.randrange(len(text))
        text[at : at + draw.randint(0, 2)] = [f"new{draw.random()}"] * draw.randint(0, 2)
    return " ".join(text) or "empty"


def test_alignment_equals_the_full_table():
    draw = random.Random(7)
    for _ in range(300):
        a = " ".join(f"w{draw.randint(0, 400)}" for _ in range(draw.randint(1, 120)))
        b = edited(draw, a, draw.randint(0, 4))
        codes = {w: i for i, w in enumerate({*a.split(), *b.split()})}
        share = aligned_share(*(np.array([codes[w] for w in t.split()], np.uint16) for t in (a, b)))
        real = similarity(a, b)
        assert share == (real if real >= 0.8 else share) and (share >= 0.8) == (real >= 0.8)


def test_windows_and_sketches_do_not_depend_on_the_texts_beside_them():
    """Some texts repeat a window and some don't; each must look the same alone and in company."""
    plain = np.arange(100, dtype=np.uint32)
    texts = [plain, np.concatenate([plain, plain[:6]]), np.zeros(20, np.uint32), plain[:3]]
    together, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    alone = [(labelled_windows(t, np.array([len(t)]))[0], order_sketches(t, np.array([len(t)]))) for t in texts]
    assert (labelled_windows(together, lengths)[0] == np.concatenate([w for w, _ in alone])).all()
    assert (order_sketches(together, lengths) == np.concatenate([s for _, s in alone])).all()
    assert len(np.intersect1d(alone[0][0], alone[1][0])) == 96 and len(set(alone[2][0])) == 16


def test_classes_equal_brute_force(spark):
    """Random word lists with copies, edited copies, and one passage that many share."""
    draw = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = []
    for n in range(40):
        base = " ".join(f"d{n}w{draw.randint(0, 10**6)}" for _ in range(draw.randint(30, 200)))
        texts += [base, f"{base} {passage}"] + [edited(draw, base, draw.randint(0, 3)) for _ in range(n % 6)]
    draw.shuffle(texts)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))}


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_classes(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {r["class_id"] for r in rows if r["doc_id"] in (1, 2)} == {1} and {r["class_id"] for r in rows if r["doc_id"] in (3, 4, 5)} == {3}
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "7", "8", "9", "None"]
    assert near_duplicate_classes(no_docs).count() == 0 and without_near_duplicates(no_docs).count() == 0


def test_near_copies_on_a_common_template_are_all_found(spark):
    """Made-up pages: most words are a template, and every page has one edited copy."""
    draw = random.Random(9)
    template = [f"t{i}" for i in range(160)]
    texts = []
    for n in range(1000):
        own = [f"p{n}w{i}" for i in range(40)]
        copy = own[:16] + [f"edit{n}"] + own[17:]
        for words in (own, copy):
            changed = template.copy()
            changed[draw.randrange(160)] = f"c{draw.random()}"
            texts.append(" ".join(changed + words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_short_texts_are_only_alike_when_equal(spark):
    """Many texts of one to eight words, so that some of their hashes agree."""
    rows = [(i, f"w{i}") for i in range(150_000)] + [(200_000 + i, f"a b c d e f g{i // 2}") for i in range(2000)] + [(300_001, "w138121"), (300_002, "w314567")]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = {r.class_size: r["count"] for r in classes.groupBy("class_size").count().collect()}
    assert sizes == {1: 149_999 + 1, 2: 2002}
