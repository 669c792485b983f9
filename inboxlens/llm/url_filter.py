"""Allow and block lists for URLs, held in a trie.

A rule names a host and the start of a path, like ``example.com/en/``. It fits
that host and all its subdomains. The trie is keyed by host labels from the
right, then by path segments, so one walk along a URL meets every rule that
fits it, the most specific last.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = ("host", "path", "rule", "verdict")


def build_trie(rules: list[tuple[str, str]]) -> dict:
    """``rules``: (verdict, host and path). A node maps a label or segment to a node,
    ``"/"`` to the root of the paths of its host, and ``None`` to the rules that end
    there, each with the start of the segment it asks for. Of equal rules, block wins."""
    root: dict = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault((label,), {})
        *whole, last = (slash + path).split("/")
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault(segment, {})
        ends = node.setdefault(None, {})
        if ends.get(last, (None, "allow"))[1] != "block":
            ends[last] = (rule, verdict)
    return root


def find_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the longest host that fits, and among those the longest path."""
    node, best = trie, None
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.get((label,))
        if node is None:
            break
        at, found = node.get("/"), None
        for segment in segments:
            if at is None:
                break
            fits = [start for start in at.get(None, ()) if segment.startswith(start)]
            found = at[None][max(fits, key=len)] if fits else found
            at = at.get(segment)
        best = found or best
    return best


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased A-Z) and path; both empty without ``://``."""
    parts = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(parts[0], F.lit("")), upper, lower), F.coalesce(parts[1], F.lit(""))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    The trie goes to every executor once; it is as large as the list the caller
    passes. Null URLs and texts that are no URL have an empty host and get
    ``default``. Repeated rows stay, an empty table gives an empty result, and input
    columns named like result columns are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [find_rule(trie.value, h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], names=["rule", "verdict"])

    host, path = split_url(F.col(url_col))
    return (pages.withColumns({"host": host, "path": path}).withColumn("_url_rule", judge("host", "path"))
            .withColumns({"rule": F.col("_url_rule.rule"), "verdict": F.col("_url_rule.verdict")}).drop("_url_rule"))
