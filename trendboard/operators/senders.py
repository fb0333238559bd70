"""Approximate distinct sender counts over any date range, using one theta sketch per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import explode_date_range
from trendboard.functions.numbers import zero_if_null
from trendboard.operators.figures import with_sender
from trendboard.schema import SENDER_KEYS
from trendboard.session import get_shuffle_partitions

# A theta sketch of 2**14 hashes takes 128 KB, counts exactly up to that many senders and has a
# standard error of 0.8% above that. Unlike HyperLogLog, its estimate does not depend on row order.
SKETCH_BITS = 14


def daily_summaries(rows: DataFrame) -> DataFrame:
    """Return the exact row count and a sender sketch for each day with data."""
    sender_sketch = F.theta_sketch_agg(F.xxhash64(*SENDER_KEYS), SKETCH_BITS)
    return (
        with_sender(rows)
        .groupBy(F.col("date_rep").alias("day"))
        .agg(F.count("*").alias("n_rows"), sender_sketch.alias("senders"))
    )


def distinct_senders(sketches: Column | str = "senders") -> Column:
    """Return an aggregate expression that merges daily sketches and estimates the distinct sender count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_BITS))


def active_senders(
    summaries: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return each calendar day's row count and its distinct senders per trailing window as ``senders_<days>d``."""
    age = F.col("age")
    # Keep adjacent days in the same partition so most sketches are merged before the shuffle.
    rolling_counts = (
        summaries.repartitionByRange(
            get_shuffle_partitions(summaries.sparkSession), F.trunc("day", "month")
        )
        .withColumn("age", F.explode(F.lit(list(range(max(window_sizes))))))
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.sum(F.when(age == 0, F.col("n_rows"))).alias("n_rows"),
            *(
                distinct_senders(F.when(age < days, F.col("senders"))).alias(
                    f"senders_{days}d"
                )
                for days in window_sizes
            ),
        )
    )
    date_bounds = summaries.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    calendar = date_bounds.select(
        explode_date_range(F.col("first_day"), F.col("last_day")).alias("day")
    )
    count_cols = (
        zero_if_null(name).alias(name) for name in rolling_counts.drop("day").columns
    )
    return calendar.join(rolling_counts, "day", "left").select("day", *count_cols)
