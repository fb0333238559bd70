"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm import url_filter
from trendboard.llm.cascade import build_cascade
from trendboard.llm.url_filter import apply_url_rules

RULE_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_cascade_is_compact_and_exact_on_its_universe(spark):
    universe = spark.range(60_000).select(
        F.format_string("host-%d.example", "id").alias("key"), "id"
    )
    cascade = build_cascade(universe.filter("id % 20 = 0"), universe.union(universe))
    membership = cascade.contains([f"host-{i}.example".encode() for i in range(60_000)])
    assert list(membership) == [i % 20 == 0 for i in range(60_000)]
    assert (
        len(cascade.levels) >= 3
        and sum(words.nbytes for words, _ in cascade.levels) < 3 * 3000
    )


@pytest.mark.parametrize("rules_per_cascade", [1000, 40])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(
            [*rng.choices(["a", "b", "ab", "é"], k=rng.randint(0, 3)), "test"]
        )

    def generate_path() -> str:
        return "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "X", "xy", "ü b"], k=rng.randint(0, 2))
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            f"{rng.choice('ab')}.{generate_host()}",
            generate_path(),
        )
        for _ in range(70)
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.test/x",
        "://",
        "X://A.TEST",
        "x://É.a.test/",
        "x://a.test:80/x",
        "x://a.test./",
    ]
    urls += [
        "x://.a.test",
        "?u=http://b.test/x\n/y://a.test",
        "http://" + "a." * 30_000 + "test/" + "x" * 100_000,
    ]
    pages = with_conflicting_columns(spark.createDataFrame(zip(urls), "url string"))
    with mock.patch.object(url_filter, "RULES_PER_CASCADE", rules_per_cascade):
        result_df = apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA))
    assert_same_rows(
        result_df,
        [
            (url, *CONFLICTING_COLUMN_NAMES, *reference_verdict(url, rules))
            for url in urls
        ],
    )


def test_handles_edge_case_rules_without_join_or_shuffle(spark, capsys):
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "c.test", "/"),
        ("allow", "A.test", None),
    ]
    rules += [("allow", "b.test", "/"), ("block", "b.test", "/")]
    pages = spark.createDataFrame(
        [(f"x://{name}.test/", 0) for name in "abc"], "url string, verdict int"
    )
    result_df = apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), default="block"
    )
    assert_same_rows(
        result_df.select("rule", "verdict"),
        [("a.test", "allow"), ("b.test/", "block"), (None, "block")],
    )
    apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA)).explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_tables(spark):
    pages = spark.createDataFrame([("x://a",)], "url string")
    rules = spark.createDataFrame([("block", "a", "")], RULE_SCHEMA)
    assert collect_sorted_rows(
        apply_url_rules(pages, rules.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages.limit(0), rules).collect() == []
