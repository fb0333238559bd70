"""Moving averages of gap-filled series and their day-over-day change."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import snap_to_zero, zero_if_null, percent_change
from trendboard.operators.gaps import fill_gaps
from trendboard.operators.series import pack_filled
from trendboard.schema import COUNTRY_KEYS

AVERAGE_DAYS = 7
SCORE_DIVISOR = 100


def trailing_mean(
    measure: str, days: int, keys: Sequence[str] = COUNTRY_KEYS
) -> Column:
    """Return the mean of a gap-filled series over the ``days`` days ending at the current row, ignoring nulls."""
    if days < 1:
        raise ValueError(f"an average needs at least one day, not {days}")
    return F.avg(measure).over(date_ordered_window(keys).rowsBetween(1 - days, 0))


def change_score(average: Column, previous: Column) -> Column:
    """Return the published score: the change in the average divided by 100, or 0 if either value is null."""
    return snap_to_zero(zero_if_null((average - previous) / SCORE_DIVISOR))


def with_moving_averages(
    filled: DataFrame, window_sizes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add ``<measure>_avg_<days>`` for every measure and each of its window sizes."""
    means = {
        f"{measure}_avg_{days}": trailing_mean(measure, days)
        for measure in window_sizes
        for days in window_sizes[measure]
    }
    return filled.withColumns(means).withColumns(
        {name: snap_to_zero(F.col(name)) for name in means}
    )


def with_trend(
    filled: DataFrame, keys: Sequence[str] = COUNTRY_KEYS, days: int = AVERAGE_DAYS
) -> DataFrame:
    """Add ``mov_average``, the moving average of cases, and ``perc_increase``, its day-over-day change score.

    Despite its established name, ``perc_increase`` is a scaled difference; ``with_growth`` adds the
    true percentage.
    """
    averaged = filled.withColumn("mov_average", trailing_mean("cases", days, keys))
    averaged = averaged.withColumn("mov_average", snap_to_zero(F.col("mov_average")))
    return _with_change(averaged, keys, "perc_increase", change_score)


def with_growth(trend: DataFrame, keys: Sequence[str] = COUNTRY_KEYS) -> DataFrame:
    """Add ``growth_pct``, the average's day-over-day percent change; null unless the previous average is positive."""
    return _with_change(
        trend,
        keys,
        "growth_pct",
        lambda current, previous: snap_to_zero(percent_change(current, previous)),
    )


def daily_trend(
    reports: DataFrame, keys: Sequence[str] = COUNTRY_KEYS, days: int = AVERAGE_DAYS
) -> DataFrame:
    """Fill gaps and compute moving averages and scores for all series, with a single shuffle on the series keys."""
    return with_trend(fill_gaps(reports, keys=keys), keys, days)


def trend_with_ends(reports: DataFrame, days: int = AVERAGE_DAYS) -> DataFrame:
    """Return ``daily_trend`` with each country's first and last day flagged by ``is_first`` and ``is_last``."""
    window = date_ordered_window()
    false_lit = F.lit(False)
    boundary_flags = {
        "is_first": F.lag(false_lit, 1, True).over(window),
        "is_last": F.lead(false_lit, 1, True).over(window),
    }
    return with_trend(fill_gaps(reports).withColumns(boundary_flags), days=days)


def packed_scores(reports: DataFrame) -> DataFrame:
    """Return one row per country, with ``perc_increase`` as an array from ``first_day`` to ``last_day``."""
    return pack_filled(daily_trend(reports), "perc_increase")


def _with_change(
    averaged: DataFrame,
    keys: Sequence[str],
    output_col: str,
    change_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``output_col`` by applying ``change_fn`` to the current and previous moving averages.

    A window expression is evaluated once per reference, so the previous average is stored in a temporary column.
    """
    return (
        averaged.withColumn(
            "previous", F.lag("mov_average").over(date_ordered_window(keys))
        )
        .withColumn(output_col, change_fn(F.col("mov_average"), F.col("previous")))
        .drop("previous")
    )
