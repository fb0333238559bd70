"""Gap-filled time series, moving averages, scores and lookups."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.jobs import tables
from trendboard.operators.gaps import fill_gaps
from trendboard.operators.lookups import (
    lookup_latest_reports,
    lookup_scores,
    suggest_names,
)
from trendboard.operators.reports import rows_per_country
from trendboard.operators.trend import daily_trend, with_growth, with_moving_averages
from trendboard.sources.tables import read_raw_reports, read_reports, read_table
from trendboard.storage.exports import publish_result
from trendboard.storage.scratch import materialize


def fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases and deaths over each country's date range, imputing missing dates from the next report."""
    return fill_gaps(read_reports(spark, data_dir), ("cases", "deaths"))


def fill_conserving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each report evenly over the days it covers, preserving the reported totals."""
    return fill_gaps(read_reports(spark, data_dir), conserve_total=True)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing averages of gap-filled cases (7, 14 and 28 days) and deaths (7 days)."""
    averages = with_moving_averages(
        fill_missing_dates(spark, data_dir), {"cases": (7, 14, 28), "deaths": (7,)}
    )
    return averages.drop("cases", "deaths", "is_filled")


def country_trend(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish each country's gap-filled cases with their 7-day moving average and daily score."""
    trend = daily_trend(read_reports(spark, data_dir)).drop("is_filled")
    return publish_result(trend, output_path, tables.TREND)


def percentage_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published score and the true percentage growth for each country and day."""
    trend = with_growth(daily_trend(read_reports(spark, data_dir)))
    return trend.select("country", "date_rep", "perc_increase", "growth_pct")


def score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the moving average and score for each request's country and date."""
    return lookup_scores(
        read_table(spark, data_dir, "score_requests"),
        daily_trend(read_reports(spark, data_dir)),
    )


def latest_report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country's latest reported case count, and its age in days, as of each requested date."""
    return lookup_latest_reports(
        read_table(spark, data_dir, "score_requests"), read_reports(spark, data_dir)
    )


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched country names from requests and watchlists, with suggested spellings."""
    requests, watchlists = (
        read_table(spark, data_dir, name) for name in ("score_requests", "watchlists")
    )
    input_names = requests.select("country").union(watchlists.select("country"))
    return suggest_names(
        input_names, materialize(rows_per_country(read_raw_reports(spark, data_dir)))
    )
