import hashlib
import os
import random
import re
import time

from apiary.llm.personal_data import KINDS, _loose_spans, find_personal_data, personal_data_spans, strict_spans
from tests.llm.conftest import ODD_TEXTS


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_search(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def test_strict_forms_equal_plain_search():
    """Texts are random strings of parts that identifiers consist of."""
    draw = random.Random(5)
    parts = ["a", "b.c", "@", "@x.yz", ".", "1", "255", "256", "0001", "4111 1111 1111 1111", "-", " ", "+1", "(555)", "555-0100 99", "+", "é", "_", "\n", "12.3.4.5"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert strict_spans(text) == plain_search(text), text


def test_long_runs_take_linear_time():
    for run in ("a", "1", "1.", "a@", "1-", "+1"):
        strict_spans(run * 300_000)


def test_contexts_find_loose_identifiers(spark):
    """Made-up people, addresses and numbers."""
    rows = [(i, f"Hello, please write to user{i}@mail.example.com and wait") for i in range(20)]
    rows += [(50, "Hello, please write to bob (at) mail.example.com and wait"), (51, "it happened (at) home.today"), (52, "order 1234567 arrived")]
    rows += [(60 + i, f"for help dial +1 (555) 010-{1000 + i} now") for i in range(9)] + [(80, "for help dial 555-010-7788 now")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    cut = {d: [(s["kind"], texts[d][s["start"] : s["end"]]) for s in r["spans"]] for d, r in found.items()}
    assert cut[50] == [(0, "bob (at) mail.example.com")] and cut[80] == [(3, "555-010-7788")]
    assert cut[51] == cut[52] == [] and cut[3] == [(0, "user3@mail.example.com")] and not found[50]["strict"]


def test_odd_rows(odd_docs, no_docs):
    assert find_personal_data(odd_docs).count() == len(ODD_TEXTS)
    assert find_personal_data(no_docs).count() == 0


def test_every_document_equals_plain_search(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_search(texts[r["doc_id"]])
        assert [r[f"n_{name}"] for name in KINDS] == [sum(s[1] == k for s in spans) for k in range(4)]
        written = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()


def test_an_address_with_spaces_needs_no_other_sign(spark):
    """Made-up addresses; the last text has no digit and no other address."""
    rows = [(i, f"please write to user{i}@mail.example.com now") for i in range(20)] + [(50, "please write to joe @ home.org")]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["start"], s["kind"], s["end"]) for s in found[50]] == [(16, 0, 30)]


def test_no_kind_contradicts_its_form(spark):
    """Made-up addresses, and numbers of several lengths that follow the same words."""
    rows = [(i, f"please write to user{i}@mail.example.com now") for i in range(20)]
    rows += [(30 + i, f"please dial +1 (555) 010-{1000 + i} now") for i in range(20)]
    rows += [(50, "please write to 555-010-7788"), (51, "please dial joe @ home.org"), (52, "please dial 4111 1111 1111 1111 22"), (53, "please dial 555-010-7788")]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[50] == found[51] == found[52] == [] and [s["kind"] for s in found[53]] == [3]


def test_many_values_in_one_text_take_seconds():
    """100,000 made-up addresses and numbers."""
    text = " ".join(f"mail a{i}@b.org or dial 555-{i:07}" for i in range(50_000))
    started = time.monotonic()
    strict = strict_spans(text)
    assert len(strict) == len(list(_loose_spans(text, strict))) == 50_000
    assert time.monotonic() - started < 10
