"""Totals and rates by week, month, continent and population."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.operators import totals
from trendboard.operators.gaps import fill_gaps
from trendboard.plans.reports import country_profile
from trendboard.sources.tables import read_reports, read_materialized_cases


def continent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gap-filled cases by continent and worldwide, with a moving average and score for each area."""
    return totals.area_trends(
        fill_gaps(read_materialized_cases(spark, data_dir)),
        country_profile(spark, data_dir),
    )


def incidence_14_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 14-day cases and deaths, as totals and per 100,000 people."""
    return totals.incidence(
        read_reports(spark, data_dir), country_profile(spark, data_dir)
    )


def weekly_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals and week-over-week growth, making daily and weekly reporters comparable."""
    return totals.weekly_totals(read_reports(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, deaths and reporting countries by continent and month, with subtotals."""
    return totals.monthly_subtotals(
        read_reports(spark, data_dir), country_profile(spark, data_dir)
    )


def cumulative_doubling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and the case doubling time in days."""
    return totals.doubling_times(read_reports(spark, data_dir))
