"""Parsing and aggregation of raw text rows into one report per country and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import zero_if_null
from trendboard.functions.parsing import (
    with_pushdown_barrier,
    null_if_empty,
    parse_count,
    parse_day,
)
from trendboard.operators.ordering import with_row_numbers
from trendboard.schema import COUNTRY_KEYS, HEADER_MARKER

# Spark runs the final step of orderBy().limit() in a single task; larger limits use a distributed sort instead.
MAX_NAMES_IN_ONE_TASK = 100_000


def drop_headers(raw: DataFrame) -> DataFrame:
    """Drop header rows left in the data by file concatenation."""
    return raw.filter(~F.col("date_rep").eqNullSafe(HEADER_MARKER))


def has_country() -> Column:
    """Return a predicate for non-header rows with a country, whether or not their date and counts are valid."""
    return ~F.col("date_rep").eqNullSafe(HEADER_MARKER) & (F.col("country") != "")


def rows_with_country(raw: DataFrame) -> DataFrame:
    """Return the non-header raw rows that have a country."""
    return raw.filter(has_country())


def typed_rows(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse the ``date_rep``, ``cases`` and ``deaths`` strings. Unparseable values become null."""
    return raw.withColumn(
        "date_rep", with_pushdown_barrier(parse_day("date_rep", date_format))
    ).withColumns({"cases": parse_count("cases"), "deaths": parse_count("deaths")})


def parse_valid_rows(raw: DataFrame) -> DataFrame:
    """Return parsed rows that have a country and a valid date. An unparseable count does not invalidate a row."""
    return typed_rows(raw.filter(F.col("country") != "")).filter(
        F.col("date_rep").isNotNull()
    )


def is_invalid_row() -> Column:
    """Return a predicate for the raw rows that ``parse_valid_rows`` drops."""
    return null_if_empty("country").isNull() | parse_day("date_rep").isNull()


def sum_per_day(rows: DataFrame, keys: Sequence[str] = COUNTRY_KEYS) -> DataFrame:
    """Aggregate parsed rows, including duplicates, into ``cases``, ``deaths`` and ``n_rows`` per series and day.

    This step removes data skew: each task partially aggregates before the shuffle, and even a country
    with a third of the input is reduced to at most one row per day.
    """
    return rows.groupBy(*keys, "date_rep").agg(
        F.sum("cases").alias("cases"),
        F.sum("deaths").alias("deaths"),
        F.count("*").alias("n_rows"),
    )


def rows_per_country(raw: DataFrame) -> DataFrame:
    """Count the raw rows for each distinct country name."""
    return rows_with_country(raw).groupBy("country").agg(F.count("*").alias("n_rows"))


def dataset_size(row_counts: DataFrame) -> DataFrame:
    """Return a single row with the sum of ``n_rows`` and the number of distinct countries."""
    return row_counts.agg(
        zero_if_null(F.sum("n_rows")).alias("dataset_size"),
        F.count_distinct("country").alias("n_countries"),
    )


def check_country_limit(limit: int) -> None:
    """Refuse a country limit that is not a whole number of at least 0."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"the country limit must be a whole number, not {limit!r}")


def limit_countries(rows: DataFrame, limit: int) -> DataFrame:
    """Keep the rows of the first ``limit`` country names in code point order.

    Filtering against the last of these names takes a single comparison and avoids shuffling the rows.
    """
    return rows.filter(F.col("country") <= country_cutoff(rows, limit).scalar())


def country_cutoff(rows: DataFrame, limit: int) -> DataFrame:
    """Return a single row with the last of the first ``limit`` sorted country names, or null if there are none."""
    check_country_limit(limit)
    names = rows.filter(F.col("country").isNotNull()).select("country").distinct()
    if limit <= MAX_NAMES_IN_ONE_TASK:
        selected_names = names.orderBy("country").limit(limit)
    else:
        selected_names = with_row_numbers(names, [], ["country"]).filter(
            F.col("position") <= limit
        )
    return selected_names.agg(F.max("country"))


def country_series(reports: DataFrame, country: str) -> DataFrame:
    """Return one country's reports, numbered by date. The name is a literal, never interpolated into SQL."""
    position = F.row_number().over(date_ordered_window()).cast("long")
    return reports.filter(F.col("country") == F.lit(country)).select(
        "date_rep", "cases", position.alias("position")
    )
