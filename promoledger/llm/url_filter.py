"""Allow and block rules for URLs, looked up in a trie over host labels and path segments.

Rules are few and pages are many, so the trie is built once from the caller's
rule list, broadcast to the executors and walked once per URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased.

    Empty for a null URL and for one without ``://``.
    """
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, *_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Rules keyed by reversed host labels, then by path segments.

    ``rules`` are pairs of a verdict (allow or block) and ``host/path``.
    ``com/`` covers ``com`` and all its subdomains. If the same rule is both
    allowed and blocked, it blocks.
    """
    root = _host_node()
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict {verdict!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in _labels(host.lower()):
            node = node["next"].setdefault(label, _host_node())
        *segments, rest = (slash + path).split("/")
        place = node["paths"]
        for segment in segments:
            place = place["next"].setdefault(segment, _path_node())
        if place["ends"].get(rest, ("", ""))[1] != BLOCK:
            place["ends"][rest] = (rule, verdict)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The winning rule and its verdict, or None.

    A rule's path must start the URL's path. The deepest host wins, then the
    longest path.
    """
    pieces, node = path.split("/"), trie
    found = _longest(node["paths"], pieces)
    for label in _labels(host):
        node = node["next"].get(label)
        if node is None:
            break
        found = _longest(node["paths"], pieces) or found
    return found


def _host_node() -> dict:
    return {"next": {}, "paths": _path_node()}


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _path_node() -> dict:
    """``next``: by whole segment; ``ends``: rules that end within the segment that follows."""
    return {"next": {}, "ends": {}}


def _longest(node: dict, pieces: list[str]) -> tuple[str, str] | None:
    found = None
    for depth, piece in enumerate(pieces):
        fitting = [rest for rest in node["ends"] if piece.startswith(rest)]
        if fitting:
            found = node["ends"][max(fitting, key=len)]
        node = node["next"].get(piece) if depth < len(pieces) - 1 else None
        if node is None:
            break
    return found


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rule`` is the text of the longest fitting rule. Where none fits, it is
    null and ``verdict`` is ``default``. Null and malformed URLs have an empty
    host and path, which only a rule without a host can fit. Columns of
    ``pages`` that bear one of the four names are replaced. An empty table
    gives an empty result, and repeated rows are judged each.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    url = F.col(f"`{url_col}`")
    judged = look_up(url_host(url), url_path(url))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    # Apart from each other, the caller's columns and the new ones can't clash.
    found = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"), judged.alias("judged"))
    return found.select(*[F.col(f"page.`{c}`") for c in kept], "host", "path", "judged.rule", "judged.verdict")
