"""Variants of the daily top ten that rank other entities or use other metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import per_100k
from trendboard.operators.coverage import countries_in_range
from trendboard.operators.joins import lookup_join
from trendboard.operators.profiles import with_profile
from trendboard.operators.ranking import (
    LIST_LENGTH,
    collect_ranked_lists,
    rank_common_days,
    rank_top,
)
from trendboard.operators.reports import sum_per_day
from trendboard.operators.trend import (
    AVERAGE_DAYS,
    SCORE_DIVISOR,
    daily_trend,
    trend_with_ends,
    with_growth,
)
from trendboard.schema import REPORT_KEYS, SENDER_KEYS
from trendboard.storage.scratch import materialize


def lists_for_all_days(reports_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Build top-k lists for every day, not just the common days, from the countries whose date range covers it.

    The daily lists are materialized so that the reports are shuffled in small tasks, not in the caller's input splits.
    """
    reports_df = materialize(reports_df.select(*REPORT_KEYS, "cases"))
    lists_df = collect_ranked_lists(rank_top(daily_trend(reports_df), k))
    return materialize(
        lists_df.join(countries_in_range(reports_df), "day").select(
            "day", "n_countries", "top_ten"
        )
    )


def rank_by_growth(reports_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank countries on each common day by percentage growth of the average, which does not favour large countries."""
    return rank_common_days(
        with_growth(trend_with_ends(reports_df)),
        k,
        score="growth_pct",
        shown=["mov_average"],
    )


def rank_per_capita(
    reports_df: DataFrame, profiles_df: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank countries per continent and common day by the increase in the moving average per 100,000 people."""
    increase_per_100k = per_100k(F.col("perc_increase") * SCORE_DIVISOR)
    scored_df = with_profile(trend_with_ends(reports_df), profiles_df).withColumn(
        "rise_per_100k", increase_per_100k
    )
    return rank_common_days(scored_df, k, score="rise_per_100k", within=["continent"])


def explain_ranks(reports_df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the daily ranking with the case counts that entered and left each moving average window.

    ``cause`` is the first that applies: 'filled_day' (nothing was reported), 'recount_left' (a negative
    count left the window), 'catch_up' (the report ends a gap) or 'reported'.
    """
    date_window = date_ordered_window()
    cause = (
        F.when(F.col("is_filled"), "filled_day")
        .when(F.col("cases_week_before") < 0, "recount_left")
        .when(F.col("ends_gap"), "catch_up")
        .otherwise("reported")
    )
    annotated_df = (
        trend_with_ends(reports_df)
        .withColumn("cases_week_before", F.lag("cases", AVERAGE_DAYS).over(date_window))
        .withColumn("ends_gap", F.lag("is_filled").over(date_window))
        .withColumn("cause", cause)
    )
    return rank_common_days(
        annotated_df, k, shown=["cause", "cases", "cases_week_before"]
    )


def rank_districts(df: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank districts within their country, for the countries that have at least two.

    Each district is a separate series, so a country with many districts is distributed across the cluster.
    """
    districts_df = df.filter(F.col("geo_id") != "")
    multi_district_df = materialize(
        districts_df.select(*SENDER_KEYS)
        .distinct()
        .groupBy("country")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    reports_df = lookup_join(
        sum_per_day(districts_df, SENDER_KEYS),
        multi_district_df,
        ["country"],
        ["geo_id"],
        "left_semi",
    )
    ranked_df = rank_top(
        daily_trend(reports_df, SENDER_KEYS), k, entity="geo_id", within=["country"]
    )
    return ranked_df.select("country", "day", "rank", "geo_id", "perc_increase")
