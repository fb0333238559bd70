"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from unittest import mock

import pytest
from trendboard.operators.trend import daily_trend
from trendboard.plans.catalog import QUERIES
from trendboard.sources.tables import read_reports


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plans_of(spark, sample_tables, plan_of):
    """Return a function that captures the plan of each table a query writes, followed by its result plan."""

    def get_query_plans(name: str) -> str:
        written_dfs, df_class = [], type(spark.range(0))
        get_writer = df_class.write.fget
        with mock.patch.object(
            df_class,
            "write",
            property(lambda df: written_dfs.append(df) or get_writer(df)),
        ):
            result = QUERIES[name](spark, sample_tables)
        return "".join(map(plan_of, [*written_dfs, result]))

    return get_query_plans


def test_trend_prunes_columns_and_shuffles_once_after_aggregation(
    spark, sample_tables, plan_of
):
    plan = plan_of(daily_trend(read_reports(spark, sample_tables)))
    assert "ReadSchema: struct<date_rep:string,cases:string,country:string>" in plan
    assert plan.count("Exchange") == 2 and "partial_sum" in plan
    assert plan.count("avg(") == 1


def test_ranking_finds_common_days_without_extra_scan_or_sort(plans_of):
    first_plan = plans_of("top_k_per_day").split("== Physical Plan ==")[1]
    assert first_plan.count("FileScan") == 1
    assert (first_plan.count("Exchange"), first_plan.count("Sort [")) == (3, 4)


def test_country_filter_is_pushed_down(spark, sample_tables, plan_of):
    assert "EqualTo(country,Velmora)" in plan_of(
        QUERIES["country_slice"](spark, sample_tables), "formatted"
    )


def test_delivery_load_pushes_file_id_filter_down_to_every_line_scan(plans_of):
    scans = re.findall("FileScan .*report_lines.parquet.*", plans_of("delivery_load"))
    assert scans and all(
        re.search(r"PushedFilters: .*(In|EqualTo)\(file_id", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["score_lookup", "reporting_countries", "top_ten_all_days"]
)
def test_raw_reports_are_parsed_once(plans_of, name):
    plans = plans_of(name)
    assert (
        plans.count("daily_reports.parquet") == 1
        and plans.count("score_requests.parquet") <= 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_k_per_day",
        "top_ten_all_days",
        "top_ten_turnover",
        "relative_increase_top_ten",
        "continent_per_capita_top_ten",
        "district_top_ten",
        "user_activity_top_ten",
    ],
)
def test_rankings_apply_group_limit_before_shuffle_and_avoid_python_udfs(
    plans_of, name
):
    plan = plans_of(name)
    assert (
        len(re.findall(r"WindowGroupLimit .* 10, Partial", plan))
        == plan.count("Window [row_number")
        > 0
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
