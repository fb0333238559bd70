"""Tests for operators that split hot keys and large groups, using partitions small enough to force a split."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_query_matches_sql,
    assert_same_rows,
    day,
    make_raw_row,
    collect_sorted_rows,
)
from trendboard.operators import watchlists
from trendboard.operators.identity import identity_groups
from trendboard.operators.joins import salted_join
from trendboard.operators.ordering import exact_quantiles, range_partition_and_sort
from trendboard.operators.reports import parse_valid_rows
from trendboard.schema import RAW_SCHEMA

pytestmark = pytest.mark.usefixtures("small_partitions")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 4,000 rows, about three quarters of which have key 0."""
    return spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3000, 0).otherwise(F.col("id") % 50)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    left_df = lopsided.union(
        spark.createDataFrame(
            [(1, None), (None, 0), (2, 0), (2, 0)], "id bigint, key bigint"
        )
    )
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (99, "e")],
        "key bigint, value string",
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], ["id"], how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    joined_df = salted_join(lopsided, spark.range(50).toDF("key"), ["key"], ["id"])
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert max(sizes) < 2 * 4000 / 8


def test_range_partitioning_splits_hot_key(lopsided):
    partitioned_df = range_partition_and_sort(lopsided, ["key", "id"])
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            partitioned_df.groupBy("slice_no").count(), "count"
        )
    ]
    assert max(sizes) < 2 * 4000 / 8


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0.0, rng.uniform(-5, 50)]) for _ in range(size)]
        for size in (1, 2, 5, 900)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = [
        (key, key, *map(float, np.quantile(values, [0.25, 0.9])))
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", {"low": 0.25, "high": 0.9}), expected
    )


def test_long_chains_and_hot_keys_each_form_one_identity_group(spark):
    chain_names = random.Random(2).sample([f"Chain {i}" for i in range(70)], 70)
    hot_key_names = [f"Crowd {i}" for i in range(500)]
    rows = [
        make_raw_row(name, 1, geo_id=f"G{(i + 1) // 2}", country_code=f"C{i // 2}")
        for i, name in enumerate(chain_names)
    ]
    rows += [make_raw_row(name, 1, country_code="CROWD") for name in hot_key_names]
    rows += [
        make_raw_row("Chain 40", 2),
        make_raw_row("Alone", 1, geo_id="CROWD", country_code=""),
    ]
    expected = [(name, "Chain 40", 70) for name in chain_names] + [
        (name, "Crowd 0", 500) for name in hot_key_names
    ]
    groups = identity_groups(parse_valid_rows(spark.createDataFrame(rows, RAW_SCHEMA)))
    assert_same_rows(groups, [*expected, ("Alone", "Alone", 1)])


@pytest.mark.parametrize("max_entries", [0, 12])
def test_long_watchlists_are_ranked_across_tasks(spark, odd_tables, max_entries):
    with mock.patch.object(watchlists, "MAX_ENTRIES_IN_ONE_ROW", max_entries):
        assert_query_matches_sql(spark, "watchlist_top_ten", odd_tables)


@pytest.mark.parametrize(
    "name",
    [
        "daily_rank_movement",
        "aligned_outbreak_curves",
        "district_top_ten",
        "watchlist_top_ten",
        "delivery_load",
    ],
)
def test_query_matches_sql_without_broadcast_joins(spark, odd_tables, name):
    assert_query_matches_sql(spark, name, odd_tables)
