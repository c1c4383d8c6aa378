"""Allow and block pages by rules on host and path, the longest rule first.

The rules form a trie: host labels from the last to the first, then path segments. One walk
along a URL's labels, and from every host node down its path, meets all rules that fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


@dataclass
class _Node:
    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    #: Rules that end here: how the next segment begins (None: any or no path), rule, verdict.
    ends: list[tuple[str | None, str, str]] = field(default_factory=list)


class UrlTrie:
    """Rules ``(verdict, "host/path")``; a rule covers subdomains and longer paths.

    The rule with the most characters wins; of the same rule given twice, a block wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root = _Node()
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks, not {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")) if host else ():
                node = node.labels.setdefault(label, _Node())
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends.append((last if slash else None, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict."""
        segments, best = path[1:].split("/"), None
        node: _Node | None = self.root
        labels = reversed(host.split(".")) if host else iter(())
        while node is not None:
            down, depth = node, 0
            while down is not None:
                here = segments[depth]
                for begins, rule, verdict in down.ends:
                    fits = begins is None or path and here.startswith(begins)
                    if fits and (best is None or (len(rule), verdict == "block") > (len(best[0]), best[1] == "block")):
                        best = rule, verdict
                depth += 1
                down = down.segments.get(here) if depth < len(segments) else None
            node = node.labels.get(next(labels, None))
        return best


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    key: str = "page_id",
    url: str = "url",
    otherwise: str = "allow",
    most_rules: int = 2_000_000,
) -> DataFrame:
    """Judge every URL: the key, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    The trie is broadcast; more than ``most_rules`` rules are refused, as it would not fit
    the executors' memory. A URL that no rule fits has a NULL rule and the verdict
    ``otherwise``; so has a NULL URL or one without ``://``. Repeated rows stay.
    """
    rules = list(rules)
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules; at most {most_rules} can be broadcast")
    shared = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = shared.value.match
        for batch in batches:
            hosts, paths, found, verdicts = [], [], [], []
            for value in batch["url"].to_pylist():
                host, path = split_url(value)
                rule, verdict = match(host, path) or (None, otherwise) if host else (None, otherwise)
                hosts.append(host)
                paths.append(path)
                found.append(rule)
                verdicts.append(verdict)
            columns = [batch["key"], *(pa.array(c, pa.string()) for c in (hosts, paths, found, verdicts))]
            yield pa.RecordBatch.from_arrays(columns, [key, "host", "path", "rule", "verdict"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
