"""Helpers for packing a daily series into one row of arrays, for operations that need the whole series.

Only pack data already aggregated to one row per series and day, so array size is bounded by the date range.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATRIX_CELLS = 100_000


def pack_series(rows: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per country, with ``date_rep`` and each value column collected into a date-ordered array."""
    columns = ("date_rep", *value_cols)
    packed = rows.groupBy("country").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("days")
    )
    return packed.select(
        "country", *(F.col("days")[name].alias(name) for name in columns)
    )


def unpack_series(packed: DataFrame, *value_cols: str) -> DataFrame:
    """Explode ``date_rep`` and the value arrays into one row per day, repeating the other columns."""
    columns = ("date_rep", *value_cols)
    other_cols = [name for name in packed.columns if name not in columns]
    return packed.select(*other_cols, F.inline(F.arrays_zip(*columns)))


def pack_filled(filled: DataFrame, *value_cols: str) -> DataFrame:
    """Apply ``pack_series`` to gap-free series, replacing the date array with ``first_day`` and ``last_day``."""
    days = F.col("date_rep")
    return pack_series(filled, *value_cols).select(
        "country",
        F.element_at(days, 1).alias("first_day"),
        F.element_at(days, -1).alias("last_day"),
        *value_cols,
    )


def unpack_filled(packed: DataFrame, value_col: str) -> DataFrame:
    """Explode an array starting on ``first_day`` into one row per ``date_rep``, repeating the other columns."""
    exploded = packed.select(
        *packed.drop(value_col).columns,
        F.posexplode(value_col).alias("day_no", value_col),
    )
    return exploded.withColumn("date_rep", F.date_add("first_day", "day_no")).drop(
        "day_no", "first_day", "last_day"
    )


def value_on(day_col: str, value_col: str) -> Column:
    """Look up a day's value in an array starting on ``first_day``, returning null if it is out of range."""
    return F.get(value_col, F.datediff(day_col, "first_day"))


def trim_to_range(
    packed: DataFrame, value_col: str, start: Column, end_exclusive: Column
) -> DataFrame:
    """Slice packed series to a date range that must lie within their bounds. Rows with an empty range are dropped."""
    sliced = F.slice(
        value_col, F.datediff(start, "first_day") + 1, F.datediff(end_exclusive, start)
    )
    return packed.where(start < end_exclusive).withColumns(
        {
            value_col: sliced,
            "first_day": start,
            "last_day": F.date_sub(end_exclusive, 1),
        }
    )


def iter_padded_batches(
    series: pd.Series,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch a task's series into matrices of shape (days, series) for vectorized NumPy processing.

    Yields the series' positions, their lengths and the matrix, with shorter series padded with trailing NaNs.
    Series are batched by length, so one very long series does not inflate the padding of the others.
    """
    lengths = np.fromiter(
        (len(values) for values in series), dtype=np.int64, count=len(series)
    )
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        n_days = lengths[remaining[0]]
        positions, remaining = np.split(
            remaining, [max(1, _MATRIX_CELLS // max(1, n_days))]
        )
        matrix = np.full((n_days, len(positions)), np.nan)
        for column, position in enumerate(positions):
            matrix[: lengths[position], column] = series.iat[position]
        yield positions, lengths[positions], matrix
