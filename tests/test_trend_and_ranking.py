"""Tests for gap filling, trends and daily rankings, using examples that can be verified by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    create_reports_df,
    collect_sorted_rows,
    get_reference_sql,
)
from trendboard.functions.numbers import round_for_comparison
from trendboard.operators.coverage import (
    common_days,
    common_window,
    daily_coverage,
    trim_to_common_days,
    report_ranges,
)
from trendboard.operators.gaps import fill_gaps, find_gaps
from trendboard.operators.leagues import explain_ranks
from trendboard.operators.ranking import (
    collect_ranked_lists,
    daily_lists,
    daily_ranking,
)
from trendboard.operators.reports import sum_per_day, parse_valid_rows
from trendboard.operators.trend import daily_trend, packed_scores, with_growth
from trendboard.session import overridden
from trendboard.sources.tables import read_raw_reports

CASES = {"A": {1: 10, 2: 20, 5: 30}, "B": {2: 4, 3: 8, 4: 6, 5: 6, 6: 1}}


def collect_series(df, country, column):
    return [
        row[column]
        for row in df.filter(df.country == country).orderBy("date_rep").collect()
    ]


@pytest.fixture
def reports(spark):
    return create_reports_df(spark, CASES)


def test_find_gaps_lists_days_strictly_between_reports(reports):
    assert collect_sorted_rows(find_gaps(reports)) == [
        ("A", day(2), day(5), 3, [day(3), day(4)])
    ]


def test_fill_gaps_imputes_missing_days_from_next_report(reports):
    assert collect_series(fill_gaps(reports), "A", "cases") == [10, 20, 7.5, 7.5, 30]
    assert collect_series(fill_gaps(reports, conserve_total=True), "A", "cases") == [
        10,
        20,
        10,
        10,
        10,
    ]


def test_fill_gaps_is_idempotent(reports):
    filled = fill_gaps(reports)
    assert_same_rows(fill_gaps(filled).drop("is_filled"), filled.drop("is_filled"))


def test_moving_average_and_score(reports):
    trend = with_growth(daily_trend(reports))
    assert collect_series(trend, "A", "mov_average") == [10, 15, 12.5, 11.25, 15]
    assert collect_series(trend, "A", "perc_increase") == pytest.approx(
        [0, 0.05, -0.025, -0.0125, 0.0375]
    )
    assert collect_series(trend, "B", "growth_pct") == pytest.approx(
        [None, 50, 0, 0, -100 / 6]
    )


def test_moving_average_ignores_nulls_and_respects_window_size(spark):
    trend = daily_trend(
        create_reports_df(spark, {"A": {1: 8, 2: 4, 4: None, 5: 6}}), days=2
    )
    assert collect_series(trend, "A", "mov_average") == [8, 6, 4, None, 6]
    assert collect_series(trend, "A", "perc_increase") == [0, -0.02, -0.02, 0, 0]


def test_ranking_excludes_last_common_day(reports):
    assert collect_sorted_rows(common_window(reports)) == [(day(2), day(5), 3)]
    assert collect_sorted_rows(daily_lists(reports)) == [
        (day(2), ["A", "B"]),
        (day(3), ["B", "A"]),
        (day(4), ["B", "A"]),
    ]


def test_lists_support_custom_length_and_reverse_order(reports):
    assert [names for _, names in collect_sorted_rows(daily_lists(reports, k=1))] == [
        ["A"],
        ["B"],
        ["B"],
    ]
    assert collect_sorted_rows(
        collect_ranked_lists(daily_ranking(reports), lowest_first=True)
    )[0] == (day(2), ["B", "A"])


def test_disjoint_date_ranges_produce_empty_ranking(spark):
    reports = create_reports_df(spark, {"A": {1: 1, 2: 1}, "B": {4: 1}})
    assert collect_sorted_rows(common_window(reports)) == [(day(4), day(2), 0)]
    assert (
        collect_sorted_rows(common_days(report_ranges(reports)))
        == collect_sorted_rows(daily_lists(reports))
        == []
    )
    assert trim_to_common_days(packed_scores(reports), "perc_increase").isEmpty()
    assert (day(3), 0, 0, False) in collect_sorted_rows(daily_coverage(reports))


def test_ties_at_six_decimals_are_broken_by_code_point(spark):
    increases = {
        "b": 1.00002,
        "\N{GRINNING FACE}": 1.00001,
        "B": 1,
        "\N{FULLWIDTH TILDE}": 1,
        "z": 1.001,
    }
    reports = create_reports_df(
        spark, {name: {1: 0, 2: increase, 3: 0} for name, increase in increases.items()}
    )
    assert collect_sorted_rows(daily_lists(reports))[1] == (
        day(2),
        ["z", "B", "b", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"],
    )


def test_ranking_is_unchanged_above_window_group_limit_threshold(
    spark, small_partitions
):
    reports = create_reports_df(
        spark, {f"C{i}": {1: 0, 2: i % 4, 3: i % 7, 4: 0} for i in range(60)}
    )
    expected = collect_sorted_rows(daily_ranking(reports, k=45))
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert collect_sorted_rows(daily_ranking(reports, k=45)) == expected


@pytest.mark.parametrize("arguments", [{"k": 0}, {"days": 0}])
def test_rejects_zero_list_length_or_window_size(reports, arguments):
    with pytest.raises(ValueError, match="at least one"):
        daily_lists(reports, **arguments)


def test_lists_are_independent_of_row_order_and_session_config(spark, odd_tables):
    with overridden(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        shuffled = read_raw_reports(spark, odd_tables).repartition(7, F.rand(2))
        lists = daily_lists(sum_per_day(parse_valid_rows(shuffled)))
        assert_matches_sql(lists, get_reference_sql("daily_top_ten"), odd_tables)


def test_country_outside_top_k_still_bounds_common_days(spark):
    reports = create_reports_df(
        spark, {"A": {i: 100 * i for i in range(1, 9)}, "Z": {3: 9, 4: 5, 5: 1}}
    )
    assert collect_sorted_rows(daily_lists(reports, k=1)) == [
        (day(3), ["A"]),
        (day(4), ["A"]),
    ]


def test_explain_ranks_assigns_cause_to_each_entry(spark):
    reports = create_reports_df(
        spark, {"A": {1: -5, 2: 5, 4: 9, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5}}
    )
    causes = [
        cause
        for _, cause in collect_sorted_rows(explain_ranks(reports), "day", "cause")
    ]
    assert causes == ["reported"] * 2 + ["filled_day", "catch_up"] + [
        "reported"
    ] * 3 + ["recount_left"]


def test_round_for_comparison_matches_spark_round_near_midpoints(spark):
    rng = random.Random(9)
    midpoints = [
        (rng.randrange(10**digits) + 0.5) / 1e6
        for digits in range(17)
        for _ in range(100)
    ]
    values = [
        x
        for mid in midpoints
        for x in (mid, math.nextafter(mid, 0), mid * rng.uniform(0.99, 1.01))
    ]
    rows = [
        (sign * value,)
        for value in [*values, 0.0, 1e-300, 1e305, math.inf, math.nan]
        for sign in (1, -1)
    ]
    df = spark.createDataFrame([*rows, (None,)], "value double")
    assert df.filter(
        ~round_for_comparison("value").eqNullSafe(F.round("value", 6))
    ).isEmpty()
