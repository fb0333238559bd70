"""Queries for reporting coverage, gaps and the date range common to all countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.jobs import tables
from trendboard.operators.coverage import (
    common_days,
    common_window,
    daily_coverage,
    quorum_windows,
    report_ranges,
)
from trendboard.operators.gaps import find_gaps
from trendboard.operators.senders import active_senders, daily_summaries
from trendboard.sources.tables import read_reports, read_valid_rows
from trendboard.storage.exports import publish_result


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap between a country's consecutive reports, with the missing dates."""
    return find_gaps(read_reports(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and missing date within its range, i.e. the reports to request from senders."""
    return report_gaps(spark, data_dir).select(
        "country", F.explode("missing_days").alias("missing_day")
    )


def report_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's first and last report dates, with counts of reported and missing days."""
    return report_ranges(read_reports(spark, data_dir))


def common_reporting_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection of all countries' date ranges, which is the period the ranking covers."""
    return common_window(read_reports(spark, data_dir))


def day_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each day that has a top-ten ranking."""
    return common_days(report_date_range(spark, data_dir))


def reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, count the countries whose date range includes it and those that actually reported."""
    return daily_coverage(read_reports(spark, data_dir))


def quorum_reporting_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common window at each quorum, showing how it widens when not all countries are required."""
    return quorum_windows(read_reports(spark, data_dir))


def approx_active_senders(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write daily sender sketches and use them to estimate distinct senders over the last 1, 7 and 28 days."""
    summaries = daily_summaries(read_valid_rows(spark, data_dir))
    return active_senders(
        publish_result(summaries, output_path, tables.SENDER_SUMMARIES)
    )
