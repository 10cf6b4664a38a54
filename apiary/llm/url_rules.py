"""Allow and block rules for web addresses, looked up in a trie.

A rule is a host and the start of a path, like ``example.net/en/``.  It covers the host
and all its subdomains.  The trie holds host labels from the right, then path segments;
of all rules that an address passes on its way, the longest decides.  The trie is
broadcast, so it only takes up to ``MAX_RULES`` rules; a longer table is matched by a join.

Defined results: an address that is NULL or has no ``://`` has an empty host and path and
gets the default verdict; of equal rules, the blocking one counts; repeated rows are judged
each; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.sources.tables import read_table

#: Rule and verdict.  A rule's path consists of whole segments and ends with a slash.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
MAX_RULES = 500_000
VERDICTS = ("allow", "block")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an address, without query and fragment."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dictionaries by host label and path segment; a rule's verdict is under None."""
    trie: dict = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        if not host or not slash or not rule.endswith("/") or verdict not in VERDICTS:
            raise ValueError(f"not a rule like 'example.com/news/' with allow or block: {rule!r}, {verdict!r}")
        node = trie
        for step in [*reversed(host.split(".")), *_segments(slash + path)]:
            node = node.setdefault(step, {})
        node[None] = max(verdict, node.get(None, verdict))
    return trie


def _segments(path: str) -> list[str]:
    """The folders of a path, each with its slash: ``/en/7`` gives ``/`` and ``en/``."""
    return re.findall("[^/]*/", path)


def longest_rule(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that covers the address, and its verdict."""
    labels, folders = host.split("."), _segments(path)
    best, found, node = None, None, trie
    for depth in range(1, len(labels) + 1):
        node = node.get(labels[-depth])
        if node is None:
            break
        below, covered = node, ".".join(labels[-depth:])
        for folder in folders:
            below = below.get(folder)
            if below is None:
                break
            covered += folder
            if None in below and (best is None or len(covered) >= len(best)):
                best, found = covered, below[None]
    return best, found


def _by_trie(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([longest_rule(trie.value, h, p) for h, p in zip(host, path)], columns=["rule", "verdict"])

    return pages.withColumn("found", look_up("host", "path"))


def _by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up every host suffix with every folder of each different address."""
    labels, folders = F.split("host", r"\."), F.regexp_extract_all("path", F.lit("[^/]*/"), F.lit(0))
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(folders)), lambda i: F.array_join(F.slice(folders, 1, i), ""))
    asked = pages.select("host", "path").distinct()
    asked = asked.withColumn("asked_host", F.explode(hosts)).withColumn("asked_path", F.explode(paths))
    asked = asked.withColumn("asked", F.concat("asked_host", "asked_path"))
    order = F.struct(F.length("rule"), F.length("asked_host"), "verdict")
    found = asked.join(rules, F.col("asked") == F.col("rule")).groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("found"))
    return pages.join(found, ["host", "path"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame | Iterable[tuple[str, str]] = RULES, default: str = "allow", max_rules: int = MAX_RULES) -> DataFrame:
    """One row per page (page_id, url): page_id, host, path, rule and verdict.

    ``rules`` are pairs of rule and verdict, or a table of both for lists of any length.
    """
    host, path = host_and_path(F.col("url"))
    asked = pages.select("page_id", host.alias("host"), path.alias("path"))
    if isinstance(rules, DataFrame):
        some = rules.select("rule", "verdict").limit(max_rules + 1).collect()
        judged = _by_join(asked, rules.select("rule", "verdict")) if len(some) > max_rules else _by_trie(asked, [tuple(r) for r in some])
    else:
        judged = _by_trie(asked, list(rules))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deciding rule and the verdict for the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
