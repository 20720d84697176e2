"""URL allowlist and blocklist filtering using a trie of host and path rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
)
from pyspark.sql.types import StructType

from watchmart.llm.corpus import sanitize_text
from watchmart.llm.ordering import collect_in_blocks
from watchmart.llm.tasks import make_batch_udf
from watchmart.workspace import materialize

VERDICTS = ("allow", "block")
# Roughly 100,000 rules. Larger rule sets are split into multiple tries and applied sequentially.
TRIE_BYTES = 8 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT = r"(?s)^.*@|\.?(:\d*)?\z"
_MATCH_FIELDS = "host_labels int, path_length int, verdict string, rule string"


class RuleMatch(NamedTuple):
    """A matching rule. The greatest tuple takes precedence; `block` sorts after `allow`."""

    host_labels: int
    path_length: int
    verdict: str
    rule: str


@dataclass(slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    # Rules that terminate at this node, keyed by the required prefix of the next path segment.
    endings: dict[str, RuleMatch] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """A trie of rules keyed by reversed host labels, then `/`, then path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root = _TrieNode()
        for verdict, host, path in rules:
            if verdict not in VERDICTS or "/" in host:
                raise ValueError(f"not a rule: {verdict} {host!r} {path!r}")
            labels = host.split(".") if host else []
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (*reversed(labels), "/", *segments):
                node = node.children.setdefault(key, _TrieNode())
            match = RuleMatch(len(labels), len(path), verdict, host + path)
            node.endings[last_segment] = max(
                match, node.endings.get(last_segment, match)
            )
            node.longest_ending = max(node.longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[RuleMatch]:
        for host_node in _walk_trie(self._root, reversed(host.split("."))):
            for path_node, segment in zip(
                _walk_trie(host_node.children.get("/"), segments), segments
            ):
                for length in range(min(len(segment), path_node.longest_ending) + 1):
                    if match := path_node.endings.get(segment[:length]):
                        yield match


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    trie_bytes: int = TRIE_BYTES,
    bare_hosts: bool = False,
) -> DataFrame:
    """Match each row's `url` against the rules and add `host`, `path`, `rule` and `verdict`, without a shuffle.

    The host runs from the first `://` to the next `/`, `?` or `#`. It is ASCII-lowercased and includes any port.
    The path runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. With `bare_hosts`,
    userinfo, port and trailing dot are stripped from the host so that they cannot be used to bypass a rule.

    `rules_df` has columns `verdict` (`allow` or `block`), `host` and `path`. A rule matches by path prefix on its host
    and all subdomains; an empty host matches any host. The longest host takes precedence, then the longest path, and
    `block` wins ties. If no rule matches, `rule` is null and the verdict is `default`.

    All rows are evaluated, including duplicates. Input columns with the same names as the four new ones are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default is one of {VERDICTS}, not {default!r}")
    sc = pages_df.sparkSession.sparkContext
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(host, _USERINFO_AND_PORT, "")
    matches_df = pages_df.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        lit(None).cast(StructType.fromDDL(_MATCH_FIELDS)).alias("match"),
    )
    clean_rules_df = rules_df.select(
        "verdict",
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path"),
    )
    for index, block in enumerate(
        collect_in_blocks(
            clean_rules_df, octet_length(concat("host", "path")), trie_bytes
        )
    ):
        trie = sc.broadcast(
            RuleTrie((rule.verdict, rule.host, rule.path) for rule in block)
        )
        # Materialize between passes so that a task never holds more than one trie.
        matches_df = materialize(matches_df, "urls") if index else matches_df
        matches_df = matches_df.withColumn(
            "match", greatest("match", _longest_match(trie))
        )
    verdict = coalesce("match.verdict", lit(default))
    return matches_df.select(
        "page.*", "host", "path", "match.rule", verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _walk_trie(node: _TrieNode | None, keys: Iterable[str]) -> Iterator[_TrieNode]:
    keys = iter(keys)
    while node is not None:
        yield node
        node = node.children.get(next(keys, None))


def _longest_match(trie: Broadcast) -> Column:
    return make_batch_udf(
        lambda host, path: trie.value.longest_match(host, path), _MATCH_FIELDS
    )("host", "path")
