"""Tests for batch job output and idempotency across reruns and restarts. All input is synthetic."""

import json
import random

import pytest

from tests.support import (
    REPORT_SCHEMA,
    assert_same_rows,
    day,
    line,
    make_raw_row,
    collect_sorted_rows,
)
from trendboard.jobs import tables
from trendboard.jobs.normalize import normalize, normalize_and_recover
from trendboard.jobs.top_ten import METRICS_FILE, run_top_ten
from trendboard.schema import RAW_SCHEMA
from trendboard.sources.report_csv import write_report_csv

REVISION_SCHEMA = f"{REPORT_SCHEMA}, revised boolean, removed boolean"


@pytest.fixture
def report_csv(tmp_path) -> str:
    rows = [
        ("A", 1, 10),
        ("A", 2, 20),
        ("A", 5, 30),
        ("B", 2, 4),
        ("B", 3, 8),
        ("B", 6, 1),
        ("!", "undated", 1),
    ]
    (tmp_path / "reports.csv").write_text("\n".join(line(*row) for row in rows))
    return str(tmp_path / "reports.csv")


def test_top_ten_rerun_overwrites_lists_and_metrics(spark, report_csv, tmp_path):
    output_dir = tmp_path / "out"
    first_run = run_top_ten(spark, report_csv, str(output_dir))
    assert (first_run.dataset_size, first_run.n_countries, first_run.lists.count()) == (
        7,
        3,
        3,
    )

    limited_run = run_top_ten(spark, report_csv, str(output_dir), country_limit=2)
    published_df = spark.read.parquet(str(output_dir / tables.TOP_TEN))
    assert collect_sorted_rows(published_df) == [
        (day(day_no), ["A"]) for day_no in range(1, 5)
    ]
    metrics = json.loads((output_dir / METRICS_FILE).read_text())
    assert (limited_run.n_countries, metrics["dataset_size"]) == (2, "4")
    assert float(metrics["execution_time"]) > 0


@pytest.mark.parametrize(("limit", "n_countries"), [(0, 0), (10**12, 3)])
def test_country_limit_accepts_zero_and_large_values(
    spark, report_csv, tmp_path, limit, n_countries
):
    assert (
        run_top_ten(spark, report_csv, str(tmp_path / "out"), limit).n_countries
        == n_countries
    )


@pytest.mark.parametrize("limit", [2.5, "10", True, -1])
def test_country_limit_rejects_non_integer_and_negative_values(
    spark, report_csv, tmp_path, limit
):
    with pytest.raises(ValueError, match="whole number"):
        run_top_ten(spark, report_csv, str(tmp_path / "out"), limit)


@pytest.mark.parametrize("multi_line", [False, True])
def test_invalid_lines_are_quarantined_and_counted_without_affecting_valid_lines(
    spark, tmp_path, multi_line
):
    valid_lines = [
        line(country, day_no, day_no)
        for country in ("A", '"B, b"', "C")
        for day_no in (1, 2, 3)
    ]
    invalid_lines = {
        line('"Unclosed', 1, 5): "malformed",
        line("A", 1) + ",": "malformed",
        line("", 1): "no_country",
    }
    invalid_lines[line("C", "31/2/2020")] = "bad_date"
    (tmp_path / "in.csv").write_text(
        "\n".join([*valid_lines[:2], *invalid_lines, *valid_lines[2:], line("", 1)])
    )
    run = run_top_ten(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), 2, multi_line=multi_line
    )
    assert (run.dataset_size, run.n_countries, run.n_rejected) == (6, 2, 5)
    assert collect_sorted_rows(run.lists) == [
        (day(day_no), ["A", "B, b"]) for day_no in (1, 2)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_lines")).select(
        "line_text", "reason"
    )
    assert_same_rows(rejected_df, [*invalid_lines.items(), (line("", 1), "no_country")])
    assert (
        json.loads((tmp_path / "out" / METRICS_FILE).read_text())["rejected_lines"]
        == "5"
    )


def test_multi_line_country_name_is_ranked_intact_or_rejected(spark, tmp_path):
    raw_df = spark.createDataFrame(
        [make_raw_row("Two\nlines", day_no, 1) for day_no in (1, 2)], RAW_SCHEMA
    )
    write_report_csv(raw_df, str(tmp_path / "own"))
    assert collect_sorted_rows(
        run_top_ten(spark, str(tmp_path / "own"), str(tmp_path / "out")).lists
    ) == [(day(1), ["Two\nlines"])]
    (tmp_path / "foreign.csv").write_text(
        "\n".join(line('"Two\nlines"', day_no, 1) for day_no in (1, 2))
    )
    run = run_top_ten(spark, str(tmp_path / "foreign.csv"), str(tmp_path / "out"))
    assert (run.lists.count(), run.n_rejected) == (0, 4)


def test_normalize_quarantines_invalid_rows_unchanged(spark, tmp_path):
    invalid_rows = [
        make_raw_row("", 1, 5),
        make_raw_row(None, 1, 5),
        make_raw_row("A", "2020-03-01", " 5"),
        make_raw_row("A", None),
    ]
    valid_rows = [
        make_raw_row("A", 1, 5),
        make_raw_row("A", "1/3/2020", 5),
        make_raw_row("A", 1, "n/a"),
    ]
    for _ in range(2):
        normalize(
            spark.createDataFrame(valid_rows + invalid_rows, RAW_SCHEMA), str(tmp_path)
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / tables.REPORTS))) == [
        ("A", day(1), 10, None, 3)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / tables.UNUSABLE_ROWS)), invalid_rows
    )


def test_recovery_is_idempotent_and_quarantines_unrecoverable_rows(spark, tmp_path):
    unrecoverable_rows = [
        make_raw_row("", 1, 5, geo_id="Other"),
        make_raw_row("country", "dateRep"),
    ]
    raw_df = spark.createDataFrame(
        [
            make_raw_row("A", 1, 1, geo_id="G"),
            make_raw_row(None, 1, 2, geo_id="G"),
            *unrecoverable_rows,
        ],
        RAW_SCHEMA,
    )
    for _ in range(2):
        normalize_and_recover(raw_df, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / tables.REPORTS))) == [
        ("A", day(1), 3, None, 2)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / tables.UNUSABLE_ROWS)), unrecoverable_rows
    )
