"""Data quality audits of the source reports and of their preprocessing for ranking."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.operators import quality
from trendboard.sources.tables import (
    read_raw_reports,
    read_reports,
    read_materialized_cases,
    read_valid_rows,
)


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per country with a missing, unparseable or suspect date or case count."""
    return quality.count_parse_errors(read_raw_reports(spark, data_dir))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports per sender and day, with the surplus cases added by exact duplicates."""
    return quality.find_duplicate_reports(read_raw_reports(spark, data_dir))


def fill_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much gap filling inflates each country's case total."""
    return quality.fill_inflation(read_reports(spark, data_dir))


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-negative daily counts by deducting each negative correction from the preceding days."""
    return quality.absorb_recounts(read_materialized_cases(spark, data_dir))


def weekday_reporting_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's reporting frequency and case count seasonality by day of week."""
    return quality.weekday_pattern(read_reports(spark, data_dir))


def report_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers, such as backlogs and corrections, against each country's trailing four-week baseline."""
    return quality.find_spikes(read_reports(spark, data_dir))


def partial_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a country's total is missing some districts, which gap filling does not detect."""
    return quality.find_partial_reports(read_valid_rows(spark, data_dir))


def copied_figures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which multiple countries published identical daily case counts."""
    return quality.find_copied_weeks(read_reports(spark, data_dir))
