"""Exact URL allowlist and blocklist filtering by host and path, without joining the corpus to the rules.

A URL's candidate keys are all the rules that could match it, limited to the rule shapes present in the list.
The candidate keys of the whole corpus form the universe of a Bloom filter cascade, which is broadcast and used
to test which candidates are actual rules.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.llm.cascade import build_cascade, filter_listed_keys
from trendboard.llm.selection import unpack_doc_struct
from trendboard.llm.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# A cascade takes at most about 10 bytes per rule. Larger rule lists are applied in multiple passes.
RULES_PER_CASCADE = 10_000_000


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the best matching rule) and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the
    rule's path; a null path is treated as empty. The longest matching rule wins, with ties going to the longer
    host and then to block rules. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate
    rules, rules without a host and rules with a verdict other than allow or block are ignored. Each row is
    evaluated independently, and a URL that is null or lacks ``://`` has an empty host and path.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    rules = _normalize_rules(rules)
    rule_shapes = (
        rules.groupBy(F.size(F.split("host", r"\.")), F.length("path"), "verdict")
        .count()
        .collect()
    )
    n_passes = math.ceil(
        sum(shape["count"] for shape in rule_shapes) / RULES_PER_CASCADE
    )
    rule_keys = rules.select(
        _rule_key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")
    )

    host, path = split_url(F.col("url"))
    empty_matches = F.array().cast("array<string>").alias("fitting")
    rows = pages.select(
        F.struct("*").alias("doc"),
        host.alias("host"),
        path.alias("path"),
        empty_matches,
    )
    for bucket in range(n_passes):
        rows = _with_matching_rules(
            materialize(rows) if bucket else rows,
            rule_keys,
            _candidate_rule_keys(rule_shapes),
            bucket,
            n_passes,
        )

    rows = rows.withColumn(
        "best", F.array_max(F.transform("fitting", _rule_precedence))
    )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return unpack_doc_struct(
        rows,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=verdict,
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host, including any port, and the path without query string or fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_well_formed = host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    valid_rules = rules.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select("verdict", host.alias("host"), path.alias("path"))


def _with_matching_rules(
    rows: DataFrame, rule_keys: DataFrame, keys: Column, bucket: int, n_buckets: int
) -> DataFrame:
    def is_in_bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)) == bucket

    keys = F.filter(keys, is_in_bucket)
    cascade = build_cascade(
        rule_keys.filter(is_in_bucket(F.col("key"))),
        rows.select(F.explode(keys).alias("key")),
    )
    return rows.withColumn(
        "fitting",
        F.concat("fitting", filter_listed_keys(rows.sparkSession, cascade, keys)),
    )


def _candidate_rule_keys(rule_shapes: list[tuple]) -> Column:
    """Build the row's candidate key for each rule shape (host label count, path length, verdict)."""
    n_labels, n_chars, verdicts = (
        F.lit([shape[field] for shape in rule_shapes]) for field in range(3)
    )

    def build_key(verdict: Column, index: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -F.get(n_labels, index)
        )
        return _rule_key(verdict, domain, F.left("path", F.get(n_chars, index)))

    return F.transform(verdicts, build_key)


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _rule_precedence(key: Column) -> Column:
    verdict = F.substring_index(key, " ", 1)
    rule = F.substr(key, F.length(verdict) + 2)
    host_length = F.length(F.substring_index(rule, "/", 1))
    return F.struct(
        F.length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
