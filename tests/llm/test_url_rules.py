from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from rankloom.llm.url_rules import apply_url_rules
from tests.llm import corpus

RULES_SCHEMA = "verdict string, host string, path string"


def apply_reference_rules(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


def test_longest_rule_wins_despite_hash_prefix_collisions(
    spark, either_join, no_python_workers
):
    rules = [
        ("allow", "com", "/"),
        ("block", "a.com", "/en/"),
        ("allow", "w.a.com", "/en/"),
        ("block", "a.com", "/en/x/ad"),
        ("block", "net", "/e"),
        ("allow", "net", "/e"),
        ("allow", "a.net", ""),
        *(("block", f"other{i}.org", "/") for i in range(600)),
    ]
    hosts = ["com", "a.com", "aa.com", "w.a.com", "x.y.w.a.com", "a.com:80", "a.com."]
    hosts += ["a.net", "b.net", "other7.org", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x/",
        "/en/x/adverts/1",
        "//en/",
        "/es/en/",
        "/x/en/",
    ]
    urls_df = corpus.table(
        spark,
        [(f"http://{host}{path}",) for host, path in product(hosts, paths)],
        "url string",
    )
    actual = apply_url_rules(
        urls_df, corpus.table(spark, rules, RULES_SCHEMA), prefix_bytes=1
    ).collect()
    assert Counter(row[1:] for row in actual) == Counter(
        apply_reference_rules(*url, rules) for url in product(hosts, paths)
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("block", "A.com", "/en/"),
        ("block", "a.com", "/en/"),
        ("block", None, "/"),
        (None, "com", "/"),
    ]
    deep_host = "x." * 50_000 + "a.com"
    deep_path = "/en" * 50_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "HTTP://Ü.A.COM/en/X?q=/1#z": ("Ü.a.com", "/en/X", "a.com/en/", "block"),
        "x://a.com?/en/": ("a.com", "", None, "allow"),
        "x://b.org/\n://a.com/en/": ("b.org", "/\n://a.com/en/", "b.org", "block"),
        f"x://{deep_host}{deep_path}": (deep_host, deep_path, "a.com/en/", "block"),
    }
    urls_df = corpus.with_conflicting_columns(
        corpus.table(spark, zip([*expected] * 2), "url string")
    )
    actual = apply_url_rules(
        urls_df, corpus.table(spark, [*rules, ("block", "b.org", None)], RULES_SCHEMA)
    ).collect()
    assert len(actual) == 2 * len(expected)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        for row in actual
    )
    assert corpus.preserves_conflicting_columns(actual, but=["host", "path"])


def test_empty_inputs_and_default_verdict(spark):
    urls_df = corpus.table(spark, [("x://a/",)], "url string")
    rules_df = corpus.table(spark, [("allow", "a", "/")], RULES_SCHEMA)
    assert apply_url_rules(urls_df.limit(0), rules_df).collect() == []
    assert apply_url_rules(urls_df, rules_df.limit(0), default="block").collect() == [
        ("x://a/", "a", "/", None, "block")
    ]
    with pytest.raises(ValueError, match="default"):
        apply_url_rules(urls_df, rules_df, default="maybe")
