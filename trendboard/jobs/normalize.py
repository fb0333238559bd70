"""Normalize raw rows into the published report table used by downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.jobs import tables
from trendboard.operators.recovery import (
    is_recovered,
    repair_rows,
    merge_recovered_rows,
)
from trendboard.operators.reports import is_invalid_row, sum_per_day, parse_valid_rows
from trendboard.schema import RAW_COLUMNS, REPORT_KEYS, validate_raw_schema
from trendboard.storage.exports import publish_result
from trendboard.storage.scratch import materialize


def normalize(raw: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish and return ``reports``, one row per country and day. Invalid rows go to ``unusable_rows`` unchanged."""
    raw = validate_raw_schema(raw)
    publish_result(raw.filter(is_invalid_row()), output_dir, tables.UNUSABLE_ROWS)
    return publish_result(
        sum_per_day(parse_valid_rows(raw)), output_dir, tables.REPORTS
    )


def normalize_and_recover(raw: DataFrame, output_dir: str | None) -> DataFrame:
    """Like ``normalize``, but include repairable rows. Return only the reports that contain recovered rows.

    Both tables are rebuilt from the raw rows and overwritten, so reruns do not create duplicates.
    """
    raw = validate_raw_schema(raw)
    repaired = materialize(repair_rows(raw))
    reports = materialize(merge_recovered_rows(parse_valid_rows(raw), repaired))
    publish_result(
        repaired.filter(~is_recovered()).select(*RAW_COLUMNS),
        output_dir,
        tables.UNUSABLE_ROWS,
    )
    publish_result(
        reports.select(*REPORT_KEYS, "cases", "deaths", "n_rows"),
        output_dir,
        tables.REPORTS,
    )
    is_new = (F.col("n_recovered") == F.col("n_rows")).alias("is_new")
    return reports.filter("n_recovered > 0").select(
        *REPORT_KEYS, "n_recovered", is_new, "old_cases", "cases", "deaths"
    )
