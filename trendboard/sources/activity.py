"""Aggregate transactions and events into daily reports to reuse the trend and ranking logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_per_day(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """Return one report per entity and calendar date, with the row count as ``cases``."""
    return (
        df.filter(F.col(entity_col).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(entity_col, F.to_date(time_col).alias("date_rep"))
        .agg(F.count("*").cast("double").alias("cases"))
    )


def orders_per_nation(
    orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Return one report per nation name and order date, with the order count as ``cases``.

    Orders are pre-aggregated by day before each join to limit skew: each customer or nation
    contributes at most one row per day.
    """
    total_cases = F.sum("cases").alias("cases")
    return (
        count_per_day(orders, "o_custkey", "o_orderdate")
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_nationkey", "date_rep")
        .agg(total_cases)
        .join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(F.col("n_name").alias("country"), "date_rep")
        .agg(total_cases)
    )
