"""Task count must scale with input size while task size stays bounded. All test data is synthetic."""

import re
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, day, get_reference_sql
from trendboard import task_sizes
from trendboard.operators.leagues import lists_for_all_days
from trendboard.operators.quality import redistribute_cases
from trendboard.operators.trend import daily_trend
from trendboard.plans.catalog import QUERIES
from trendboard.session import overridden
from trendboard.sources.tables import read_reports
from trendboard.storage.exports import publish_result
from trendboard.storage.files import input_bytes
from trendboard.storage.scratch import materialize

N_TASKS = 5
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_BELOW_SERIES_SORT = (
    r"Sort \[country#\d+ ASC NULLS FIRST, date_rep#.*\n(?:(?!.*Exchange).*\n)*"
    r".*Exchange hashpartitioning\(country#\d+, (\d+)\)"
)
SERIES_QUERIES = [
    "evened_top_ten",
    "reproduction_number",
    "relative_increase_top_ten",
    "smoothed_level_and_slope",
    "exported_top_ten",
    "republish_after_delivery",
    "top_k_per_day",
    "top_ten_streaks",
    "top_ten_turnover",
    "daily_top_ten",
    "top_ten_causes",
    "top_ten_all_days",
    "continent_per_capita_top_ten",
    "continent_trend",
    "reunited_top_ten",
    "growth_rate_fit",
    "absorb_negative_corrections",
    "growth_runs",
]


def simulate_large_input():
    """Patch the input size estimate so that every input requires ``N_TASKS`` tasks."""
    return mock.patch.object(
        task_sizes, "input_bytes", return_value=N_TASKS * task_sizes.SERIES_BYTES
    )


def write_sample_reports(spark, path, n_countries: int):
    """Write 100 days per country to one Parquet file with small row groups, and read it back."""
    row_id = F.col("id")
    reports = spark.range(100 * n_countries, numPartitions=1).select(
        F.floor(row_id / 100).cast("string").alias("country"),
        F.date_add(F.lit(day(1)), (row_id % 100).cast("int")).alias("date_rep"),
        F.rand(1).alias("cases"),
    )
    reports.write.option("parquet.block.size", 8192).parquet(str(path))
    return spark.read.parquet(str(path))


def assert_scans_small_splits(spark, path, write) -> None:
    reports = write_sample_reports(spark, path, 200)
    with mock.patch.object(task_sizes, "SCAN_BYTES", input_bytes(reports) // 10):
        written = write(reports)
    assert (
        len(written.inputFiles()) >= 8
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    )
    assert_same_rows(written, reports)


def test_trend_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    def max_partition_rows(n_countries: int) -> int:
        trend = daily_trend(
            write_sample_reports(
                spark, tmp_path / f"{n_countries} countries, 100%", n_countries
            )
        )
        return (
            trend.groupBy(F.spark_partition_id())
            .agg(F.count("mov_average").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    with mock.patch.object(task_sizes, "SERIES_BYTES", 64 * 1024):
        assert max_partition_rows(2400) < 2 * max_partition_rows(300)


def test_chained_series_operators_share_one_shuffle(spark, odd_tables, capsys):
    with simulate_large_input():
        daily_trend(redistribute_cases(read_reports(spark, odd_tables))).explain()
    assert re.findall(
        r"hashpartitioning\(country#\d+, (\d+)\)", capsys.readouterr().out
    ) == [str(N_TASKS)]


def test_small_tasks_only_lowers_settings_and_restores_them_on_exit(spark):
    with overridden(
        spark, {MAX_PARTITION_BYTES_KEY: "1MB", ADVISORY_PARTITION_SIZE_KEY: "1g"}
    ):
        with task_sizes.small_tasks(spark):
            assert (
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
            ) == ("1MB", str(task_sizes.SHUFFLE_BYTES))
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1g"


def test_overlapping_small_tasks_contexts_restore_settings_on_last_exit(spark):
    with ExitStack() as stack:
        with task_sizes.small_tasks(spark):
            stack.enter_context(task_sizes.small_tasks(spark))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == str(
            task_sizes.SCAN_BYTES
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_materialize_scans_small_splits(spark, tmp_path):
    assert_scans_small_splits(spark, tmp_path / "reports", materialize)


def test_export_scans_small_splits(spark, tmp_path):
    assert_scans_small_splits(
        spark,
        tmp_path / "reports",
        lambda df: publish_result(df, str(tmp_path), "export"),
    )


def test_lists_for_all_days_returns_plan_without_shuffle(spark, tmp_path, capsys):
    with simulate_large_input():
        lists = lists_for_all_days(
            write_sample_reports(spark, tmp_path / "reports", 30)
        )
    lists.explain()
    assert "Exchange" not in capsys.readouterr().out
    expected = [(day(day_number), 30, 10) for day_number in range(1, 101)]
    assert_same_rows(lists.select("day", "n_countries", F.size("top_ten")), expected)


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_series_sort_partition_count_scales_with_input_size(
    spark, odd_tables, capsys, name
):
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    write_with_explain = property(lambda df: df.explain() or get_writer(df))
    with simulate_large_input(), mock.patch.object(
        df_class, "write", write_with_explain
    ):
        result = QUERIES[name](spark, odd_tables)
    write_plans = capsys.readouterr().out
    result.explain()
    result_plan = capsys.readouterr().out
    assert set(re.findall(SHUFFLE_BELOW_SERIES_SORT, write_plans + result_plan)) == {
        str(N_TASKS)
    }
    assert not re.search(r"HashAggregate\(keys=\[country#\d+, date_rep#", result_plan)
    if get_reference_sql(name):
        assert_matches_sql(result, get_reference_sql(name), odd_tables)
    else:
        assert_same_rows(result, QUERIES[name](spark, odd_tables))
