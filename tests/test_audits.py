"""Tests for report data quality checks and corrections, using synthetic examples that can be verified by hand."""

from tests.support import (
    assert_same_rows,
    day,
    make_raw_row,
    create_reports_df,
    collect_sorted_rows,
)
from trendboard.operators.identity import identity_groups, merge_reports_by_identity
from trendboard.operators.lookups import suggest_names
from trendboard.operators.quality import (
    find_copied_weeks,
    redistribute_cases,
    find_partial_reports,
)
from trendboard.operators.reports import sum_per_day, parse_valid_rows
from trendboard.schema import RAW_SCHEMA

MONDAY = 2


def test_copied_weeks_require_exact_match_and_exclude_constant_or_small_counts(spark):
    week = [40, 50, 60, 70, 80, None, 90]
    weeks = {
        "A": week,
        "B": week,
        "C": week,
        "Shifted": [*week[:5], 90],
        "Off by one": [41, *week[1:]],
    }
    weeks |= {f"Flat {suffix}": [50] * 7 for suffix in "AB"} | {
        f"Small {suffix}": [1, 2, 3, 4, 5] for suffix in "AB"
    }
    reports = create_reports_df(
        spark, {name: dict(enumerate(counts, MONDAY)) for name, counts in weeks.items()}
    )
    assert collect_sorted_rows(find_copied_weeks(reports)) == [
        (name, day(MONDAY), 390, 3, "A") for name in "ABC"
    ]


def test_report_is_partial_during_district_reporting_gap(spark):
    rows = [
        make_raw_row("A", day_num, 1, geo_id="North") for day_num in (1, 2, 3, 5, 6)
    ]
    rows += [
        make_raw_row("A", 2, 7, geo_id="South"),
        make_raw_row("A", 5, 30, geo_id="South"),
    ]
    assert collect_sorted_rows(
        find_partial_reports(parse_valid_rows(spark.createDataFrame(rows, RAW_SCHEMA)))
    ) == [("A", day(3), 1, 1, 10)]


def test_redistributed_cases_are_non_negative_and_preserve_total(spark):
    redistributed_df = redistribute_cases(
        create_reports_df(spark, {"A": {1: 10, 2: 5, 3: -7, 4: None, 6: 30}})
    )
    assert [
        cases for _, cases in collect_sorted_rows(redistributed_df, "date_rep", "cases")
    ] == [8, 0, 0, 10, 10, 10]


def test_redistribution_preserves_date_ranges(spark):
    reports = create_reports_df(
        spark,
        {
            "Leading": {1: None, 3: 8},
            "None": {1: None, 2: None},
            "Trailing": {1: 8, 3: None},
        },
    )
    cases = [
        cases
        for _, _, cases in collect_sorted_rows(
            redistribute_cases(reports), "country", "date_rep", "cases"
        )
    ]
    assert cases == [None, 4, 4, None, None, 8, None, None]


def test_aggregates_country_aliases_under_most_frequent_name(spark):
    rows = [
        make_raw_row("Old", 1, 1, geo_id="X"),
        make_raw_row("New", 1, 2, geo_id="X"),
    ]
    rows += [make_raw_row("New", 2, 4), make_raw_row("B", 1, 8)]
    valid_df = parse_valid_rows(spark.createDataFrame(rows, RAW_SCHEMA))
    merged_df = merge_reports_by_identity(
        sum_per_day(valid_df), identity_groups(valid_df)
    )
    assert collect_sorted_rows(merged_df) == [
        ("B", day(1), 8),
        ("New", day(1), 3),
        ("New", day(2), 4),
    ]


def test_suggests_most_frequent_similar_spelling_for_unmatched_names(spark):
    countries = spark.createDataFrame(
        [("North_Isle", 9), ("NORTH ISLE", 2)], "country string, n_rows bigint"
    )
    names = ["north-isle", "north-isle", "NORTH ISLE", "South Isle", "", None]
    input_df = spark.createDataFrame([(name,) for name in names], "country string")
    assert_same_rows(
        suggest_names(input_df, countries),
        [("north-isle", 2, "North_Isle"), ("South Isle", 1, None)],
    )
