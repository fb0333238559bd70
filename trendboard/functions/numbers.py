"""Numeric expressions that keep floating-point error from affecting signs, ties and thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9
COMPARISON_DECIMALS = 6


def snap_to_zero(value: Column) -> Column:
    """Replace values with a magnitude below 1e-9, including negative zero, with 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def round_for_comparison(value: Column | str) -> Column:
    """Round half up to six decimal places for ranking and comparison.

    Spark's ``round`` allocates a decimal object for every row. Floating-point arithmetic gives the same
    result unless the value is very large or near a rounding midpoint, so only those fall back to ``round``.
    """
    scale = float(10**COMPARISON_DECIMALS)
    scaled = (F.col(value) if isinstance(value, str) else value) * scale
    nearest = F.rint(scaled)
    use_fast_path = F.abs(scaled - nearest) + 1e-15 * F.abs(scaled) < 0.499
    return F.when(use_fast_path, nearest / scale).otherwise(
        F.round(value, COMPARISON_DECIMALS)
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change if ``previous`` is positive, otherwise null."""
    return safe_divide(100 * (current - previous), previous)


def per_100k(value: Column) -> Column:
    """Return the rate per 100,000 people, using the ``population`` column."""
    return value * 100_000 / F.col("population")


def median_of_sorted(values: Column) -> Column:
    """Return the median of an ascending array: its middle value, or the mean of the middle two."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
