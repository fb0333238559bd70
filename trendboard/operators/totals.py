"""Weekly, monthly, regional and cumulative report totals."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import (
    date_range_window,
    days_between,
    date_ordered_window,
    week_start,
)
from trendboard.functions.numbers import (
    round_for_comparison,
    snap_to_zero,
    zero_if_null,
    per_100k,
    percent_change,
    safe_divide,
)
from trendboard.operators.gaps import explode_gaps
from trendboard.operators.profiles import with_profile
from trendboard.operators.series import pack_series, unpack_series
from trendboard.operators.trend import AVERAGE_DAYS, change_score

INCIDENCE_DAYS = 14


def running_total(value: Column | str) -> Column:
    """Return the cumulative sum per country up to and including the row's day, treating null as 0."""
    return F.sum(zero_if_null(value)).over(
        date_ordered_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def weekly_totals(reports: DataFrame) -> DataFrame:
    """Compute totals per country and Monday-to-Sunday week, with week-over-week growth."""
    weeks = (
        reports.repartition("country")
        .groupBy("country", week_start("date_rep").alias("week_start"))
        .agg(
            F.count("*").alias("n_reports"),
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
        )
    )
    # An ISO week belongs to the year of its Thursday.
    iso_week = F.format_string(
        "%04d-W%02d", F.year(F.date_add("week_start", 3)), F.weekofyear("week_start")
    )
    previous_week_cases = F.max("cases").over(
        date_range_window(-7, -7, day="week_start")
    )
    growth = percent_change(F.col("cases"), F.col("previous"))
    return weeks.withColumn("previous", previous_week_cases).select(
        "country",
        "week_start",
        iso_week.alias("iso_week"),
        "n_reports",
        "cases",
        "deaths",
        growth.alias("growth_pct"),
    )


def monthly_subtotals(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute totals by continent and month, with subtotals for each dimension and a grand total."""
    sums = [F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")]
    months = reports.groupBy(
        "country", F.trunc("date_rep", "month").alias("month")
    ).agg(F.count("*").alias("n_reports"), *sums)
    level = F.lit(["continent_month", "continent", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        with_profile(months, profiles)
        .cube("continent", "month")
        .agg(
            level.alias("level"),
            F.count_distinct("country").alias("n_countries"),
            F.sum("n_reports").alias("n_reports"),
            *sums,
        )
        .select(
            "level",
            F.coalesce("continent", F.lit("ALL")).alias("continent"),
            F.coalesce(
                F.substring(F.col("month").cast("string"), 1, 7), F.lit("ALL")
            ).alias("month"),
            "n_countries",
            "n_reports",
            "cases",
            "deaths",
            safe_divide(F.col("deaths"), F.col("cases")).alias("fatality_ratio"),
        )
    )


def area_trends(filled: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up gap-filled country series to continent and world level, each with a moving average and score.

    An area has no row for days that none of its countries cover, so the windows use date ranges, not row counts.
    """
    continent_totals = (
        with_profile(filled, profiles)
        .groupBy("continent", F.col("date_rep").alias("day"))
        .agg(F.count("*").alias("n_countries"), F.sum("cases").alias("cases"))
    )
    area_by_scope = F.create_map(
        F.lit("continent"), F.col("continent"), F.lit("world"), F.lit("World")
    )
    area_keys = ("scope", "area")
    average = F.avg("cases").over(
        date_range_window(1 - AVERAGE_DAYS, 0, area_keys, "day")
    )
    previous_average = F.max("mov_average").over(
        date_range_window(-1, -1, area_keys, "day")
    )
    return (
        continent_totals.select(
            F.explode(area_by_scope).alias(*area_keys), "day", "n_countries", "cases"
        )
        .groupBy(*area_keys, "day")
        .agg(
            F.sum("n_countries").alias("n_countries"),
            snap_to_zero(F.sum("cases")).alias("cases"),
        )
        .withColumn("mov_average", snap_to_zero(average))
        .withColumn(
            "perc_increase", change_score(F.col("mov_average"), previous_average)
        )
    )


def incidence(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute rolling 14-day reported cases and deaths, in total and per 100,000 people, for full windows only."""
    incidence_window = date_ordered_window().rowsBetween(1 - INCIDENCE_DAYS, 0)

    def sum_reported(measure: str) -> Column:
        return zero_if_null(
            F.sum(F.when(~F.col("is_filled"), F.col(measure))).over(incidence_window)
        )

    rolling_sums = explode_gaps(reports).select(
        "country",
        F.col("date_rep").alias("day"),
        sum_reported("cases").alias("cases_14d"),
        sum_reported("deaths").alias("deaths_14d"),
        F.row_number().over(date_ordered_window()).alias("day_no"),
    )
    return with_profile(
        rolling_sums.where(F.col("day_no") >= INCIDENCE_DAYS), profiles
    ).select(
        "country",
        "day",
        "cases_14d",
        "deaths_14d",
        per_100k(F.col("cases_14d")).alias("cases_per_100k"),
        per_100k(F.col("deaths_14d")).alias("deaths_per_100k"),
    )


def doubling_times(reports: DataFrame) -> DataFrame:
    """Compute running totals and the number of days since the case total was last at most half its current value."""
    totals = reports.withColumns(
        {"total_cases": running_total("cases"), "total_deaths": running_total("deaths")}
    )
    total = F.col("total_cases")
    rounded = totals.withColumns(
        {
            "level": round_for_comparison(total),
            "half": F.when(total > 0, round_for_comparison(total / 2)),
        }
    )
    search_udf = F.pandas_udf(_last_earlier_at_most, "array<int>")
    packed = pack_series(
        rounded, "total_cases", "total_deaths", "level", "half"
    ).withColumns({"days": F.col("date_rep"), "found": search_udf("level", "half")})
    doubling_days = days_between(F.get("days", "found"), "date_rep")
    return unpack_series(packed, "total_cases", "total_deaths", "found").select(
        "country",
        "date_rep",
        "total_cases",
        "total_deaths",
        doubling_days.alias("doubling_days"),
    )


def _last_earlier_at_most(levels: pd.Series, limits: pd.Series) -> pd.Series:
    """For each index ``i`` of each series, return the largest ``j < i`` with ``level[j] <= limit[i]``, or -1.

    Negative corrections make totals non-monotonic, which rules out binary search. Instead, a vectorized sparse
    table search skips back over blocks of halving length whose minimum exceeds the limit, in O(n log n).
    """

    def search(level: np.ndarray, limit: np.ndarray) -> np.ndarray:
        block_minima = [level]
        for power in range(len(level).bit_length() - 1):
            block_minima.append(
                np.minimum(
                    block_minima[-1][: -(2**power)], block_minima[-1][2**power :]
                )
            )
        end = np.arange(len(level))
        for power in reversed(range(len(block_minima))):
            start = end - 2**power
            has_match = block_minima[power][np.maximum(start, 0)] <= limit
            end = np.where((start < 0) | has_match, end, start)
        return end - 1

    return pd.Series([search(level, limit) for level, limit in zip(levels, limits)])
