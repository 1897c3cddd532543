"""URL allowlist and blocklist filtering, where the longest matching rule takes precedence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.columns import with_pushdown_barrier
from feedtally.llm.expressions import null_to_empty, pack_rows, unpack_rows
from feedtally.llm.tables import read_corpus
from feedtally.operators.skew import join_lookup
from feedtally.workspace import MaterializedFrame, materialize_with_stats

ALLOW, BLOCK = "allow", "block"

# The (host, path, verdict) rules applied to crawled pages.
PAGE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Holds the edges keyed by (node, URL component), the (rule, verdict) pairs keyed by (node, trailing segment prefix),
# and the maximum prefix length. Uses only built-in types so executors can deserialize it without this package.
Trie = tuple[dict[tuple[int, str], int], dict[tuple[int, str], tuple[str, str]], int]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its longest matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's; an empty or null host or path is a wildcard. The longest host takes precedence, then the
    longest path. A rule listed with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, includes any username or port, and is lowercased
    (ASCII only). The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. All
    rows are preserved, including duplicates, and empty input gives empty output.

    If the rules' measured size is within the broadcast limit, they are broadcast as a trie and pages are not shuffled.
    Larger rule sets fall back to a join, with the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pack_rows(pages, host=_ascii_lower(host), path=path)
    rule_set = _deduplicate_rules(rules)
    matched = (
        _match_by_trie(parsed, rule_set)
        if rule_set.fits_broadcast
        else _match_by_join(parsed, rule_set)
    )
    classified = matched.withColumns(
        {
            "rule": F.col("match.rule"),
            "verdict": F.coalesce("match.verdict", F.lit(default)),
        }
    )
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def build_trie(rules: Iterable[Row]) -> Trie:
    """Build a trie that indexes each rule by its reversed host labels, followed by its complete path segments."""
    edges, terminals = {}, {}
    for host, path, verdict in rules:
        *segments, prefix = path.split("/")
        node = 0
        for component in (
            *reversed(host.split(".") if host else []),
            *(f"{segment}/" for segment in segments),
        ):
            node = edges.setdefault((node, component), len(edges) + 1)
        terminals[node, prefix] = (host + path, verdict)
    return edges, terminals, max((len(prefix) for _, prefix in terminals), default=0)


def _iter_matching_rules(trie: Trie, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield each matching rule and its verdict, from least to most specific."""
    edges, terminals, max_prefix_length = trie
    labels = host.split(".")
    segments = path.split("/")
    domain_node = 0
    while domain_node is not None:
        node = domain_node
        for segment in segments:
            keys = (
                (node, segment[:length])
                for length in range(min(len(segment), max_prefix_length) + 1)
            )
            yield from (terminals[key] for key in keys if key in terminals)
            if (node := edges.get((node, f"{segment}/"))) is None:
                break
        domain_node = edges.get((domain_node, labels.pop())) if labels else None


def _match_by_trie(pages: DataFrame, rules: MaterializedFrame) -> DataFrame:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        build_trie(rules.frame.collect())
    )

    @F.arrow_udf("rule string, verdict string")
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [
            [None, *_iter_matching_rules(broadcast_trie.value, host, path)][-1]
            for host, path in urls
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return pages.withColumn(
        "match", with_pushdown_barrier(find_longest_match("host", "path"))
    )


def _match_by_join(pages: DataFrame, rules: MaterializedFrame) -> DataFrame:
    """Join on each domain suffix of the host, then on the path prefix of each length used by that domain's rules."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels,
        lambda _, index: F.array_join(F.slice(labels, index + 1, F.size(labels)), "."),
    )
    keyed_rules = rules.narrowed(
        lambda df: df.withColumnsRenamed({"host": "domain", "path": "start"})
    )
    prefix_lengths = keyed_rules.frame.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )

    urls = (
        pages.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(F.array_append(domains, "")))
    )
    prefixes = F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    candidates = join_lookup(urls, prefix_lengths, ["domain"]).withColumn(
        "start", prefixes
    )
    matches = join_lookup(candidates, keyed_rules, ["domain", "start"])
    match = F.struct(F.concat("domain", "start").alias("rule"), "verdict")
    best_match = F.max_by(match, F.struct(F.length("domain"), F.length("start")))
    return join_lookup(
        pages,
        matches.groupBy("host", "path").agg(best_match.alias("match")),
        ["host", "path"],
        "left",
    )


def _deduplicate_rules(rules: DataFrame) -> MaterializedFrame:
    is_invalid = ~null_to_empty("verdict").isin(ALLOW, BLOCK)
    distinct = rules.groupBy(
        _ascii_lower(null_to_empty("host")).alias("host"),
        null_to_empty("path").alias("path"),
    ).agg(F.when(~F.bool_or(is_invalid), F.max("verdict")).alias("verdict"))
    rule_set = materialize_with_stats(distinct, flag=F.col("verdict").isNull())
    if rule_set.flagged:
        raise ValueError(
            f"{rule_set.flagged} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    return rule_set


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each crawled page."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in PAGE_RULES)))
    )
    classified = apply_url_rules(
        read_corpus(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")
