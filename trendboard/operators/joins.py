"""Joins that handle key skew on the left side."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.session import get_shuffle_partitions

BROADCAST_BYTES = 16 * 1024 * 1024
MAX_PUSHED_VALUES = 500
# Salts are themselves hash-partitioned. With one salt per task, some tasks would get three and others none.
SALTS_PER_TASK = 8


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, salting the join key to distribute it across tasks.

    The salt is a hash of ``salt_cols``, columns that vary within a key, so it is deterministic across task
    retries. A table row is replicated only for the salts that occur with its key: a hot key reaches
    every task, and a rare key is not replicated at all.
    """
    salted_df = with_salt(rows, salt_cols)
    replicated_df = salted_df.select(*keys, "salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column for distributing each key's rows across all tasks."""
    n_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn("salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast. This scans the table, so it should be cheap to read."""
    n_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= BROADCAST_BYTES


def make_lookup_join(
    table: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that joins rows to ``table``, by broadcast if it is small enough, else by ``salted_join``."""
    if fits_broadcast(table):
        return lambda rows: rows.join(F.broadcast(table), list(keys), how)
    return lambda rows: salted_join(rows, table, keys, salt_cols, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Build and apply a ``make_lookup_join`` transform for a one-off join."""
    return rows.transform(make_lookup_join(table, keys, salt_cols, how))


def make_key_filter(
    keys_df: DataFrame, salt_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows matching ``keys_df``, which is inspected once for all calls.

    If the first column has few distinct values, they are also pushed down to the Parquet reader as a predicate.
    This enables data skipping on tables sorted by that column.
    """
    first_col, *other_cols = keys_df.columns
    values = [
        value
        for (value,) in keys_df.select(first_col)
        .dropna()
        .distinct()
        .take(MAX_PUSHED_VALUES + 1)
    ]
    can_push_down = len(values) <= MAX_PUSHED_VALUES
    predicate = F.col(first_col).isin(values) if can_push_down else F.lit(True)
    if can_push_down and not other_cols:
        return lambda rows: rows.filter(predicate)
    semi_join = make_lookup_join(
        keys_df.distinct(), keys_df.columns, salt_cols, "left_semi"
    )
    return lambda rows: semi_join(rows.filter(predicate)).select(*rows.columns)
