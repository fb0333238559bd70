"""Date arithmetic and window specs for daily time series. All functions are independent of the time zone."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from trendboard.schema import COUNTRY_KEYS


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if the range is empty."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def in_period(day: Column, start: str, end_exclusive: str) -> Column:
    """Return whether ``day`` is in ``[start, end_exclusive)``. A null end means the period is open-ended."""
    return (day >= F.col(start)) & (
        F.col(end_exclusive).isNull() | (day < F.col(end_exclusive))
    )


def week_start(day: str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def date_ordered_window(
    keys: Sequence[str] = COUNTRY_KEYS, day: str = "date_rep"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date.

    Use it on data already aggregated to one row per series and day, so that partition size is
    bounded by the date range regardless of the raw row count.
    """
    return Window.partitionBy(*keys).orderBy(day)


def date_range_window(
    start: int, end: int, keys: Sequence[str] = COUNTRY_KEYS, day: str = "date_rep"
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` days after the current row's date, for series with gaps."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(day)).rangeBetween(start, end)
