"""Parsing and validation of delivered CSV files, and reconciliation against the published reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.csv_lines import (
    is_header,
    is_well_formed,
    fields_to_columns,
    split_fields,
)
from trendboard.functions.numbers import round_for_comparison, zero_if_null
from trendboard.functions.parsing import with_pushdown_barrier, parse_count
from trendboard.operators.changes import changes_between
from trendboard.operators.coverage import report_ranges
from trendboard.operators.joins import make_key_filter
from trendboard.operators.reports import sum_per_day, typed_rows, parse_valid_rows
from trendboard.schema import REPORT_KEYS
from trendboard.storage.scratch import materialize

QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "rejected", "line_text")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Parse each well-formed, non-header line into its twelve raw fields."""
    return (
        _parse_lines(lines)
        .filter(F.col("fields").isNotNull())
        .select("file_id", "line_no", *fields_to_columns(F.col("fields")))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty, non-header lines into typed fields, recording the first validation error as ``reason``.

    Any error marks the line as ``rejected``, except an invalid count, which loads as null.
    """

    def is_invalid_count(name: str) -> Column:
        return F.col(name).isNotNull() & parse_count(name).isNull()

    reason = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(F.col("country").isNull(), "no_country")
        .when(F.col("date_rep").isNull(), "bad_date")
        .when(F.col("has_bad_count"), "bad_count")
    )
    return (
        _parse_lines(lines)
        .select("*", *fields_to_columns(F.col("fields")))
        .withColumn(
            "has_bad_count", is_invalid_count("cases") | is_invalid_count("deaths")
        )
        .transform(typed_rows)
        .withColumns(
            {
                "reason": reason,
                "rejected": F.col("country").isNull() | F.col("date_rep").isNull(),
            }
        )
        .drop("fields", "has_bad_count")
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with any validation error, in the quarantine schema."""
    return (
        validate_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def files_with_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the logged files with at least one received line."""
    return files.join(lines.select("file_id").distinct(), "file_id", "left_semi")


def latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest delivery for each file name, breaking ties by highest ID."""
    latest = F.max(F.struct("delivered_at", "file_id"))
    return (
        files.groupBy("file_name")
        .agg(latest["file_id"].alias("file_id"))
        .select("file_id")
    )


def filter_lines_by_file(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Filter lines to the given files, pruning the scan and avoiding skew from large files."""
    return lines.transform(make_key_filter(file_ids.select("file_id"), ["line_no"]))


def current_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines from the latest non-empty version of each logged file."""
    return filter_lines_by_file(
        lines, materialize(latest_file_ids(files_with_lines(files, lines)))
    )


def delivered_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate the current files into one report per country and day."""
    return sum_per_day(parse_valid_rows(scan_lines(current_lines(files, lines))))


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per logged or received file, with its line counts and first failed check, if any."""
    is_header_line = is_header(F.col("line_text"))
    line_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(~is_header_line & is_well_formed(F.col("line_text"))).alias(
            "n_parsed"
        ),
        F.min_by(is_header_line, "line_no").alias("has_header"),
    )
    current_files = latest_file_ids(files_with_lines(files, lines)).withColumn(
        "is_current", F.lit(True)
    )
    status = (
        F.when(F.col("file_name").isNull(), "unlisted")
        .when(F.col("n_lines").isNull(), "missing")
        .when(F.col("is_current").isNull(), "superseded")
        .when(F.col("declared_lines") != F.col("n_lines"), "count_mismatch")
        .when(~F.col("has_header"), "no_header")
        .otherwise("ok")
    )
    counts = (zero_if_null(name).alias(name) for name in ("n_lines", "n_parsed"))
    return (
        files.join(current_files, "file_id", "left")
        .join(line_stats, "file_id", "full")
        .select(
            "file_id", "file_name", "declared_lines", *counts, status.alias("status")
        )
    )


def range_overwrite_changes(published: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the changes needed to overwrite the published reports within each country's delivered date range."""
    return changes_between(
        _filter_to_delivered_ranges(published, delivered), delivered, REPORT_KEYS
    )


def compare_with_published(published: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the reports that a delivery adds, removes or revises within each country's delivered date range."""
    counts = F.struct("cases", "deaths")
    old = _filter_to_delivered_ranges(published, delivered).select(
        *REPORT_KEYS, counts.alias("old")
    )
    new = delivered.select(*REPORT_KEYS, counts.alias("new"))

    def has_changed(measure: str) -> Column:
        return ~round_for_comparison(f"old.{measure}").eqNullSafe(
            round_for_comparison(f"new.{measure}")
        )

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(has_changed("cases") | has_changed("deaths"), "revised")
    )
    values = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("cases", "deaths")
        for side in ("old", "new")
    )
    compared = old.join(new, list(REPORT_KEYS), "full").select(
        *REPORT_KEYS, change_type.alias("change"), *values
    )
    return compared.filter(F.col("change").isNotNull())


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and split the rest into ``fields`` (null if malformed)."""
    text = F.col("line_text")
    return lines.filter((text != "") & ~is_header(text)).withColumn(
        "fields", with_pushdown_barrier(split_fields(text))
    )


def _filter_to_delivered_ranges(
    published: DataFrame, delivered: DataFrame
) -> DataFrame:
    return (
        published.join(report_ranges(delivered), "country")
        .filter(F.col("date_rep").between(F.col("first_day"), F.col("last_day")))
        .select(*published.columns)
    )
