import re
from itertools import product

import pytest

from feedtally import statements
from feedtally.llm.url_filter import apply_url_rules, page_verdicts
from tests.compare import assert_matches_sql, get_query_plan, collect_rows
from tests.llm.corpus import make_typed_df, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("com", "/", "allow"),
    ("Example.com", "/en/", "block"),
    ("example.com", "/en/a", "allow"),
    ("example.com", "/en/ab", "block"),
    ("example.com", "/en/a/b/", "block"),
    ("www.example.com", "", "allow"),
    ("net", "/es/", "allow"),
    ("net", "/es/", "block"),
    (None, "/ad", "block"),
]
HOSTS = [
    "com",
    "EXAMPLE.com",
    "a.b.example.com",
    "www.example.com",
    "badexample.com",
    "example.com:80",
    "É.net",
    ".",
]
PATHS = [
    "",
    *"/ /en /en/ /EN/ /en/a /en/abc?x=/ /en/a/b /en/a/b/c //es/ /es/#x ?/es/ /ads".split(),
]
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "x://a.net/es/?u=http://b.com/",
    "http://a.net/es/\n",
]


def reference_verdict(url):
    host, path = (
        re.search(r"://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = host.encode().lower().decode()
    rules = (
        ((domain or "").lower(), path_prefix, verdict)
        for domain, path_prefix, verdict in RULES
    )
    host_rules = (
        rule for rule in rules if not rule[0] or f".{host}".endswith(f".{rule[0]}")
    )
    matching_rules = [rule for rule in host_rules if path.startswith(rule[1])]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0]), len(rule[1]), rule[2]),
        default=None,
    )
    return host, path, best and best[0] + best[1], best[2] if best else "block"


def test_trie_and_join_both_select_longest_matching_rule(spark, any_limits):
    urls = [*URLS, *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS))]
    pages_df = with_conflicting_columns(
        make_typed_df(spark, [*enumerate(urls)] * 2, "page_id bigint, url string"),
        "host",
        "match",
    )
    verdicts_df = apply_url_rules(
        pages_df, make_typed_df(spark, RULES, RULES_SCHEMA), default="block"
    )
    expected = [
        (page_id, "mine", *reference_verdict(url))
        for page_id, url in enumerate(urls)
        for _ in range(2)
    ]
    assert (
        collect_rows(verdicts_df, "page_id", "match", "host", "path", "rule", "verdict")
        == expected
    )


def test_handles_empty_tables_and_long_urls_and_rejects_unknown_verdicts(spark):
    pages_df = make_typed_df(
        spark, [("http://" + "a." * 50_000 + "net" + "/es" * 50_000,)], "url string"
    )
    rules_df = make_typed_df(spark, RULES, RULES_SCHEMA)
    assert collect_rows(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        ("net/es/", "block")
    ]
    assert collect_rows(
        apply_url_rules(pages_df, make_typed_df(spark, [], RULES_SCHEMA)),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="1 rules have a verdict other"):
        apply_url_rules(
            pages_df, make_typed_df(spark, [("com", "/", None)], RULES_SCHEMA)
        )


def test_page_verdicts_match_sql_without_shuffling_or_reading_html(spark, sample_dir):
    verdicts_df = page_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, statements.load_all()["page_verdicts"])
    assert not re.search("Exchange|html", get_query_plan(verdicts_df))
