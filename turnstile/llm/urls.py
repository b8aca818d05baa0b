"""Allow and block lists for page addresses."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min(i for i in (rest.find("?"), rest.find("#"), len(rest)) if i >= 0)
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


#: Key of a node's rules, by the start of the segment that follows; no label or segment looks like it.
ENDS = "//"


class RuleTrie:
    """Rules in a trie over reversed host labels, then over path segments.

    ``com`` > ``example`` > ``/`` > ``de/`` holds the rule ``example.com/de/``.
    A path's last segment may lack its slash (``/de``); it then fits every
    segment that starts with it.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment + "/", {})
            node.setdefault(ENDS, {})[rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits: most host labels first, then the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._below(node, path) or found
        return found

    @staticmethod
    def _below(node: dict, path: str) -> Rule | None:
        found = None
        for segment in path.split("/"):
            fits = [rule for start, rule in node.get(ENDS, {}).items() if segment.startswith(start)]
            found = max(fits, key=lambda rule: len(rule.path), default=found)
            node = node.get(segment + "/")
            if node is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every address.

    Returns ``key``, ``host``, ``path``, ``rule`` (such as ``example.com/de/``;
    null if none fits) and ``verdict`` (the rule's, else ``default``). The rules
    are given by the caller, so they are few; the trie is broadcast. One row in,
    one row out: repeated rows stay, a null address gets the default verdict.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in map(split_url, urls):
            rule = trie.value.find(host, path)
            rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select(F.col(key), judged(F.col(url)).alias("judged")).select(key, "judged.*")


#: The crawl's standing rules.
CRAWL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), CRAWL_RULES)
