"""Changes in the daily ranking, day over day and between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window


def with_rank_change(ranked_df: DataFrame) -> DataFrame:
    """Add each country's day-over-day ``places_gained``. Expects a full ranking of consecutive days."""
    previous_rank = F.lag("rank").over(date_ordered_window(day="day"))
    return ranked_df.withColumn("places_gained", previous_rank - F.col("rank"))


def streaks(ranked_df: DataFrame) -> DataFrame:
    """Return each run of consecutive days that a country spent in a top-k ranking. Reads the input twice."""
    # Gaps and islands: the date minus the row number is constant within a run, so it identifies the run.
    run_id = F.date_sub("day", F.row_number().over(date_ordered_window(day="day")))
    return (
        ranked_df.withColumn("run", run_id)
        .groupBy("country", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").alias("n_days"),
            F.min("rank").alias("best_rank"),
        )
        .withColumn("ongoing", F.col("end_day") == ranked_df.agg(F.max("day")).scalar())
        .drop("run")
    )


def turnover(lists_df: DataFrame) -> DataFrame:
    """Return the countries that entered and left each day's list, compared with the previous day."""
    # Explode each list to its own day and the next, so that the ranking is computed only once.
    exploded_df = lists_df.withColumn("age", F.explode(F.lit([0, 1])))
    pairs_df = exploded_df.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.col("top_ten"))).alias("today"),
        F.max(F.when(F.col("age") == 1, F.col("top_ten"))).alias("yesterday"),
    )
    n_retained = F.size(F.array_intersect("today", "yesterday")).cast("long")
    return pairs_df.filter(
        F.col("today").isNotNull() & F.col("yesterday").isNotNull()
    ).select(
        "day", *_entered_and_dropped("yesterday", "today"), n_retained.alias("n_stayed")
    )


def restatements(old_lists_df: DataFrame, new_lists_df: DataFrame) -> DataFrame:
    """Return the days whose list differs between two snapshots or exists in only one of them."""
    return (
        old_lists_df.withColumnRenamed("top_ten", "old_top_ten")
        .join(new_lists_df.withColumnRenamed("top_ten", "new_top_ten"), "day", "full")
        .filter(~F.col("old_top_ten").eqNullSafe(F.col("new_top_ten")))
        .select(
            "day",
            "old_top_ten",
            "new_top_ten",
            *_entered_and_dropped("old_top_ten", "new_top_ten")
        )
    )


def _entered_and_dropped(old_col: str, new_col: str) -> list[Column]:
    old_list, new_list = (F.coalesce(name, F.array()) for name in (old_col, new_col))
    return [
        F.array_except(new_list, old_list).alias("entered"),
        F.array_except(old_list, new_list).alias("dropped"),
    ]
