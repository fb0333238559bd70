"""Tests for parsing dates, counts and CSV text. The invalid values are synthetic."""

from datetime import date
from unittest import mock

import pytest

from tests.odd_tables import BAD_DATES, EDGE_CASE_NAMES, EDGE_CASE_COUNTS
from tests.support import assert_same_rows, day, line, make_raw_row, collect_sorted_rows
from trendboard.functions.parsing import parse_count, parse_day
from trendboard.operators.deliveries import invalid_lines, scan_lines
from trendboard.operators.reports import country_series, sum_per_day, parse_valid_rows
from trendboard.schema import (
    BYTE_ORDER_MARK,
    LINE_SCHEMA,
    RAW_HEADERS,
    RAW_SCHEMA,
    validate_raw_schema,
)
from trendboard.sources import report_csv
from trendboard.sources.report_csv import read_report_csv, write_report_csv

HEADER = ",".join(RAW_HEADERS.values())


def apply_parser(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [(1, line_no, text) for line_no, text in enumerate(lines)], LINE_SCHEMA
    )


def test_parse_day_accepts_only_valid_day_month_year_dates(spark):
    valid = {
        "1/3/2020": day(1),
        "01/03/2020": day(1),
        "29/2/2020": day(0),
        "10/10/1582": date(1582, 10, 10),
    }
    assert apply_parser(
        spark, parse_day, [*valid, *BAD_DATES]
    ) == valid | dict.fromkeys(BAD_DATES)


def test_parse_count_accepts_only_finite_decimals(spark):
    valid = {
        "12.5": 12.5,
        "+12": 12,
        " 12 ": 12,
        "1.2E1": 12,
        ".5": 0.5,
        "5.": 5,
        "-0": 0,
        "-7": -7,
        "007": 7,
    }
    valid["0000000000000000012"] = 12
    assert (
        apply_parser(spark, parse_count, EDGE_CASE_COUNTS)
        == dict.fromkeys(EDGE_CASE_COUNTS) | valid
    )


def test_schema_validation_rejects_missing_and_non_string_columns(spark):
    raw_df = spark.createDataFrame([], RAW_SCHEMA)
    with pytest.raises(ValueError, match="cases, continent"):
        validate_raw_schema(
            raw_df.drop("continent").withColumn("cases", raw_df.cases.cast("int"))
        )


def test_country_series_filters_by_exact_name(spark):
    names = ["d'Or", 'say "hi"', "`tick`", "x' OR '1'='1", "country"]
    rows = [
        make_raw_row(name, date_str, i)
        for i, name in enumerate(names)
        for date_str in ("02/03/2020", "1/4/2020")
    ]
    reports = sum_per_day(parse_valid_rows(spark.createDataFrame(rows, RAW_SCHEMA)))
    for i, name in enumerate(names):
        assert collect_sorted_rows(country_series(reports, name)) == [
            (day(2), i, 1),
            (day(32), i, 2),
        ]
    assert collect_sorted_rows(country_series(reports, "D'OR")) == []


def test_report_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        make_raw_row(name, 1, " 1,234 ", continent="")
        for name in [*EDGE_CASE_NAMES, "", None]
    ]
    rows += [make_raw_row("A", date_str) for date_str in [*BAD_DATES, "#5/3/2020"]]
    write_report_csv(spark.createDataFrame(rows, RAW_SCHEMA), str(tmp_path / "csv"))
    assert_same_rows(read_report_csv(spark, str(tmp_path / "csv")), rows)


def test_read_report_csv_raises_on_malformed_line_or_oversized_multi_line_file(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text("\n".join([line('"Open', 1, 5), line("B", 1, 6)]))
    with pytest.raises(Exception, match="malformed report line"):
        read_report_csv(spark, str(tmp_path)).filter("country = 'B'").collect()
    with mock.patch.object(report_csv, "MAX_MULTI_LINE_FILE_BYTES", 10), pytest.raises(
        ValueError, match="too large"
    ):
        read_report_csv(spark, str(tmp_path), multi_line=True)


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_report_csv_skips_header_rows(spark, tmp_path, multi_line):
    (tmp_path / "marked.csv").write_text(
        "\r\n".join([BYTE_ORDER_MARK + HEADER, line("A", 1, 5), HEADER]), "utf-8"
    )
    (tmp_path / "headless.csv").write_text(
        "\n".join([line("B", 1, 6), line("B", 1, 6)]), "utf-8"
    )
    df = read_report_csv(spark, str(tmp_path), multi_line)
    assert collect_sorted_rows(df, "country", "cases") == [
        ("A", "5"),
        ("B", "6"),
        ("B", "6"),
    ]


def test_scan_lines_unquotes_fields_without_other_changes(spark):
    lines = [
        line('"Upper, ""Lower"""', 1, " 5"),
        line('"Open', 1, 5),
        line("C:\\", 1, '""'),
        BYTE_ORDER_MARK + HEADER,
    ]
    parsed_df = scan_lines(create_lines_df(spark, lines))
    assert sorted(collect_sorted_rows(parsed_df, "line_no", "country", "cases")) == [
        (0, 'Upper, "Lower"', " 5"),
        (2, "C:\\", None),
    ]


def test_invalid_lines_reports_first_matching_reason(spark):
    lines = [
        "a;b",
        line("", "x", "x"),
        line("A", "x", "x"),
        line("A", 1, 5, "x"),
        line("A", 1),
        "",
        HEADER,
    ]
    assert sorted(
        collect_sorted_rows(
            invalid_lines(create_lines_df(spark, lines)),
            "line_no",
            "reason",
            "rejected",
        )
    ) == [
        (0, "malformed", True),
        (1, "no_country", True),
        (2, "bad_date", True),
        (3, "bad_count", False),
    ]
