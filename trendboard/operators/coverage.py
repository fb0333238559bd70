"""Date coverage of each country's reports, and the date range common to all countries.

Reports are first aggregated to one row per country, then grouped by first and last day. The size
of the resulting table is bounded by the number of dates, regardless of the number of countries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import days_between, explode_date_range, in_period
from trendboard.functions.numbers import clamp_non_negative, zero_if_null
from trendboard.operators.series import trim_to_range
from trendboard.storage.scratch import materialize, materialize_and_measure

QUORUM_PERCENTAGES = (100, 99, 95, 90, 75)


def report_ranges(reports: DataFrame) -> DataFrame:
    """Return each country's first and last report date, with counts of reported and missing days."""
    ranges = reports.groupBy("country").agg(
        F.min("date_rep").alias("first_day"),
        F.max("date_rep").alias("last_day"),
        F.count("*").alias("n_reports"),
    )
    return ranges.withColumn(
        "n_missing", days_between("first_day", "last_day") + 1 - F.col("n_reports")
    )


def common_window_aggregates() -> list[Column]:
    """Return aggregate expressions for the intersection of date ranges, excluding the last shared day."""
    return [
        F.max("first_day").alias("start_day"),
        F.min("last_day").alias("end_day_exclusive"),
    ]


def common_window(reports: DataFrame) -> DataFrame:
    """Return one row with the date range common to all countries and its length (0 if empty)."""
    return (
        report_ranges(reports)
        .agg(*common_window_aggregates())
        .withColumn("n_days", _span_length())
    )


def common_days(ranges: DataFrame) -> DataFrame:
    """Return one row per ``day`` in the common date range: at most 3.7 million with four-digit years."""
    days = explode_date_range(F.col("start_day"), F.date_sub("end_day_exclusive", 1))
    return ranges.agg(*common_window_aggregates()).select(days.alias("day"))


def materialize_with_common_window(
    df: DataFrame, first_day: Column, last_day: Column
) -> tuple[DataFrame, Column, Column]:
    """Materialize ``df`` and compute the start and exclusive end of its common date range in the same pass."""
    materialized, bounds = materialize_and_measure(
        df, start=F.unix_date(F.max(first_day)), end=F.unix_date(F.min(last_day))
    )
    start, end = (
        F.date_from_unix_date(F.lit(bounds[name] or 0)) for name in ("start", "end")
    )
    return materialized, start, end


def trim_to_common_days(packed: DataFrame, value_col: str) -> DataFrame:
    """Trim each series from ``pack_filled`` to the common date range, computing the series only once."""
    materialized, start, end = materialize_with_common_window(
        packed, F.col("first_day"), F.col("last_day")
    )
    return trim_to_range(materialized, value_col, start, end)


def countries_in_range(reports: DataFrame) -> DataFrame:
    """Count the countries whose date range covers each day as ``n_countries``, omitting uncovered days."""
    return _countries_per_day(_countries_per_range(reports))


def daily_coverage(reports: DataFrame) -> DataFrame:
    """Return daily counts of in-range and reporting countries, flagging days in the common date range.

    A single pass yields both daily counts and ranges by also grouping each country's first report by its range end.
    """
    day = F.col("date_rep")
    country_window = Window.partitionBy("country")
    range_end = F.when(
        day == F.min(day).over(country_window), F.max(day).over(country_window)
    )
    counts = materialize(
        reports.select(day.alias("day"), range_end.alias("end"))
        .groupBy("day", "end")
        .count()
    )
    ranges = counts.dropna().toDF("first_day", "last_day", "n_countries")
    bounds = ranges.agg(
        F.min("first_day").alias("earliest"),
        F.max("last_day").alias("latest"),
        *common_window_aggregates()
    )
    reported = counts.groupBy("day").agg(F.sum("count").alias("n_reported"))
    return (
        bounds.withColumn("day", explode_date_range(F.col("earliest"), F.col("latest")))
        .join(_countries_per_day(ranges), "day", "left")
        .join(reported, "day", "left")
        .select(
            "day",
            zero_if_null("n_countries").alias("n_countries"),
            zero_if_null("n_reported").alias("n_reported"),
            in_period(F.col("day"), "start_day", "end_day_exclusive").alias(
                "is_common"
            ),
        )
    )


def quorum_windows(
    reports: DataFrame, percentages: Sequence[int] = QUORUM_PERCENTAGES
) -> DataFrame:
    """Return one date range per quorum, where each bound only needs to hold for that percentage of countries."""
    quorums = F.explode(F.lit(list(percentages)).cast("array<bigint>"))
    ranges = _countries_per_range(reports).withColumn("quorum_pct", quorums)
    starts = _day_reaching_quorum(ranges, "first_day", descending=False).toDF(
        "quorum_pct", "start_day"
    )
    ends = _day_reaching_quorum(ranges, "last_day", descending=True).toDF(
        "quorum_pct", "end_day_exclusive"
    )
    covers_window = (F.col("first_day") <= F.col("start_day")) & (
        F.col("last_day") >= F.col("end_day_exclusive")
    )
    return (
        ranges.join(F.broadcast(starts.join(ends, "quorum_pct")), "quorum_pct")
        .groupBy("quorum_pct", "start_day", "end_day_exclusive")
        .agg(
            _span_length().alias("n_days"),
            zero_if_null(F.sum(F.when(covers_window, F.col("n_countries")))).alias(
                "n_covering"
            ),
        )
    )


def _countries_per_range(reports: DataFrame) -> DataFrame:
    return (
        report_ranges(reports)
        .groupBy("first_day", "last_day")
        .agg(F.count("*").alias("n_countries"))
    )


def _countries_per_day(ranges: DataFrame) -> DataFrame:
    days = ranges.select(
        explode_date_range(F.col("first_day"), F.col("last_day")).alias("day"),
        "n_countries",
    )
    return days.groupBy("day").agg(F.sum("n_countries").alias("n_countries"))


def _span_length() -> Column:
    return clamp_non_negative(days_between("start_day", "end_day_exclusive"))


def _day_reaching_quorum(
    ranges: DataFrame, day_col: str, descending: bool
) -> DataFrame:
    """Return the day on which the running total of countries first reaches each quorum."""
    by_quorum = Window.partitionBy("quorum_pct")
    running_total = F.sum("n").over(
        by_quorum.orderBy(F.desc(day_col) if descending else F.asc(day_col))
    )
    threshold = F.col("quorum_pct") * F.sum("n").over(by_quorum)
    return (
        ranges.groupBy("quorum_pct", day_col)
        .agg(F.sum("n_countries").alias("n"))
        .withColumn(
            "reaches",
            (100 * running_total >= threshold)
            & (100 * (running_total - F.col("n")) < threshold),
        )
        .filter("reaches")
        .select("quorum_pct", day_col)
    )
