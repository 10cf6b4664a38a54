import random
import re
from collections import Counter

import pytest

from apiary.llm.line_quality import good_documents, judged_documents
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_brute_force(spark, odd_docs, no_docs):
    texts = {d: t for d, t, _ in ODD_TEXTS}
    more = ["a b c d e x a b c d e y", "a a a a a a a", "l1 #\nl1 #\n\n l1 #\nl2 |x|", "1 2 3 4 5 6 1 2 3 4 5 6 7", "p q r s"]
    extra = spark.createDataFrame([(100 + i, t, None) for i, t in enumerate(more)], "doc_id long, text string, source string")
    texts |= {100 + i: t for i, t in enumerate(more)}
    for docs in (odd_docs, extra):
        for r in judged_documents(docs).collect():
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == measures(texts[r["row"]["doc_id"]])
    assert judged_documents(no_docs).count() == 0
    assert good_documents(odd_docs).columns == odd_docs.columns


def test_boilerplate_goes_and_copies_stay(spark):
    """Made-up pages: a shared notice, pages with little else, and many copies of one text."""
    notice = "We use cookies to improve this site and you accept them by reading on today"

    def line(name, k):
        return " ".join(f"{name}{k}{letter}" for letter in "abcdefgh")

    rows = [(i, "\n".join(line(f"page{i}", k) for k in range(4)) + f"\n{notice}", "h") for i in range(60)]
    rows += [(100 + i, f"{notice}\nsee {i}", "h") for i in range(15)]
    copy = "\n".join(line("copied", k) for k in range(8))
    rows += [(200 + i, copy + ("" if i % 5 else f"\nseen on mirror {i}"), "h") for i in range(40)]
    kept = {r["doc_id"]: r["text"] for r in good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert set(kept) == {*range(60), *range(200, 240)}
    texts = {r[0]: r[1] for r in rows}
    assert all(text == texts[i].removesuffix(f"\n{notice}") for i, text in kept.items())


def test_pages_of_many_repeated_lines_are_rejected(spark):
    """Made-up pages: ten lines that all share and one of their own, beside full pages and copies."""
    shared = [" ".join(f"menu{k}{letter}" for letter in "abcdefgh") for k in range(10)]
    rows = [(i, "\n".join([*shared, f"only page{i} says this"]), "h") for i in range(60)]
    full = {100 + i: "\n".join(f"page{i} line{k} tells story{i}x{k} in its own{i}y{k} words{i}z{k}" for k in range(12)) for i in range(20)}
    rows += [(i, "\n".join([*shared, text]), "h") for i, text in full.items()]
    copies = {200 + i: "\n".join(f"copied{k} text{k} with{k} many{k} words{k}" for k in range(8)) for i in range(30)}
    rows += [(i, text, "h") for i, text in copies.items()]
    kept = good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == full | copies


def verdicts(rows):
    """The ids that stay, by the rules as stated: one pass over all lines of each host."""
    form = lambda line: " ".join(WORD.findall(line)).lower()
    lines = lambda text: [x for x in (text or "").split("\n") if WORD.search(x)]
    holders, texts = Counter(), Counter()
    for host, held in {(h, frozenset(map(form, lines(t)))) for _, t, h in rows}:
        texts[host] += 1
        holders.update((host, x) for x in held)
    for doc_id, text, host in rows:
        n = measures(text)
        left = sum(len(WORD.findall(x)) for x in lines(text) if holders[host, form(x)] < 10 or holders[host, form(x)] <= 0.01 * texts[host])
        if not n[-1] and left >= 0.2 * n[0]:
            yield doc_id


@pytest.mark.parametrize("copies", [0, 150, 10_000])
def test_a_notice_goes_whatever_is_copied_beside_it(spark, copies):
    """Made-up pages with one notice, and copies of a page that has it too."""
    notice = "all rights to these pages are reserved by their owners"
    page = lambda i: f"page{i} tells{i} of{i} its{i} own{i} things{i} and{i} no{i} others{i} here{i}\n{notice}"
    rows = [(i, page(i), "h") for i in range(100)] + [(1000 + i, page("copied"), "h") for i in range(copies)]
    kept = good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(kept) == 100 + copies and not any(notice in r["text"] for r in kept)


def test_verdicts_equal_brute_force(spark):
    """Made-up pages of few lines drawn from common and rare ones, some of them copies."""
    draw = random.Random(4)
    line = lambda name, k: " ".join(f"{name}{k}{x}" for x in "abcdef"[: draw.choice((1, 6))])
    lines = [[line("often", k) for k in range(12)], [line("rare", k) for k in range(4000)]]
    texts = ["\n".join(draw.choice(lines[draw.random() < 0.4]) for _ in range(draw.randint(1, 9))) for _ in range(700)]
    rows = [(i, draw.choice(texts).replace(" ", draw.choice((" ", "  "))).swapcase(), draw.choice(("a", "b", None))) for i in range(1500)]
    found = judged_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").select("row.doc_id").collect()
    expected = set(verdicts(rows))
    assert {r.doc_id for r in found} == expected and 100 < len(expected) < 1400
