import random
from collections import Counter

from apiary.llm import repeated_passages
from apiary.llm.repeated_passages import LENGTH, without_repeats
from tests.llm.conftest import ODD_TEXTS


def expected(texts):
    texts = [(t or "").encode() for t in texts]
    often = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if often[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        yield len(text), bytes(b for b, g in zip(text, gone) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))


def test_removal_equals_brute_force(spark, monkeypatch):
    """Random letters with passages of many lengths, self-repeats, periods and copies."""
    draw = random.Random(9)

    def letters(n):
        return "".join(draw.choices("abcdé ", k=n))

    passages = [letters(n) for n in (395, 399, 400, 401, 450, 700, 1500)]
    texts = []
    for _ in range(60):
        parts = [letters(draw.randint(0, 500)) for _ in range(3)]
        for p in draw.sample(passages, 2):
            cut = draw.choice((0, 0, 30, 150))
            parts.insert(draw.randint(0, 3), p[cut:] if draw.random() < 0.5 else p[: len(p) - cut])
        texts.append("".join(parts))
    texts += [texts[0], texts[1] + "x", "a" * 900, "ab" * 399, passages[4] + "-" + passages[4], None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    wanted = dict(enumerate(expected(texts)))
    for group in (1000, 3):  # with and without groups that are too large for one task
        monkeypatch.setattr(repeated_passages, "GROUP", group)
        found = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in without_repeats(docs).collect()}
        assert found == wanted


def test_long_texts_are_parsed_in_parts(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", 1000)
    import pyarrow as pa

    text = "".join(random.Random(1).choices("abcdefgh", k=5321)).encode()
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([text], pa.binary())], ["doc", "text"])
    rows = [r for b in repeated_passages._phrases(iter([batch])) for r in b.to_pylist()]
    covered = sorted(i for r in rows for i in range(r["start"], r["start"] + r["starts"]))
    assert covered == list(range(len(text) - LENGTH + 1))


def test_odd_rows(odd_docs, no_docs):
    rows = {(r["doc_id"], r["n_bytes"], len(r["kept"])) for r in without_repeats(odd_docs).collect()}
    assert len(rows) == len(ODD_TEXTS) - 1 and without_repeats(no_docs).count() == 0
