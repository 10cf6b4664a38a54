import itertools

import pytest

from apiary.llm.url_rules import RULES, build_trie, judge_urls


def expected(url, rules=RULES):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append((len(rule), verdict, rule))
    return (host, path, max(fits)[2], max(fits)[1]) if fits else (host, path, None, "allow")


URLS = [f"http{s}://{h}{p}" for s, h, p in itertools.product(
    ("", "s"), ("a.example.net", "EXAMPLE.net", "example.com", "x.example.com", "notexample.com", "b.org", "net", "net.com", "a..net", "example.net:80", "É.net"),
    ("", "/", "/en", "/en/", "/en/7?x=/de/", "/de/1#/", "/fr/a/b", "?q=http://c.net/", "//en/", "/\n/"))] + [None, "", "no address", "mailto:a@b.net"]


def test_rules_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    wanted = {i: expected(u) for i, u in enumerate(URLS)}
    assert {r[0]: tuple(r[1:]) for r in judge_urls(pages).collect()} == wanted
    table = spark.createDataFrame(RULES, "rule string, verdict string")
    assert {r[0]: tuple(r[1:]) for r in judge_urls(pages, table).collect()} == wanted
    assert {r[0]: tuple(r[1:]) for r in judge_urls(pages, table, max_rules=2).collect()} == wanted


def test_equal_rules_block_and_bad_rules_fail():
    assert build_trie([("a.b/", "block"), ("a.b/", "allow")])["b"]["a"]["/"][None] == "block"
    with pytest.raises(ValueError):
        build_trie([("a.b/page", "block")])


@pytest.mark.parametrize("max_rules", [2, 500_000])
def test_empty_table_and_repeated_rows(spark, max_rules):
    table = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, table, max_rules=max_rules).collect() == []
    pages = spark.createDataFrame([(1, "http://a.net/en/"), (1, "http://a.net/en/"), (1, None), (None, "http://b.org/fr/")], "page_id long, url string")
    rows = sorted(map(tuple, judge_urls(pages, table, max_rules=max_rules).collect()), key=str)
    assert rows == sorted([(1, "a.net", "/en/", "net/", "block")] * 2 + [(1, "", "", None, "allow"), (None, "b.org", "/fr/", "org/fr/", "allow")], key=str)
