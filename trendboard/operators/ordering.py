"""Row numbers and exact quantiles for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.storage.scratch import materialize


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Sort rows globally into range partitions of similar size, regardless of group skew.

    Adds ``slice_no``, the partition ID in sort order, and ``slice_row``, which is consecutive within a partition.
    Partition boundaries are sampled, so the result is materialized: every consumer must see the same ones.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "slice_row": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` and ``group_size`` without shuffling a whole group to one task.

    A row's position is its row number within its group and partition, plus the group's row count in earlier
    partitions. The group columns must not contain nulls.
    """
    sorted_df = range_partition_and_sort(df, [*group_cols, *sort_cols])
    group_window = Window.partitionBy(*group_cols)
    n_preceding_rows = F.sum("n").over(group_window.orderBy("slice_no")) - F.col("n")
    offsets_df = (
        sorted_df.groupBy(*group_cols, "slice_no")
        .agg(F.count("*").alias("n"), F.min("slice_row").alias("first_row"))
        .select(
            *group_cols,
            "slice_no",
            (n_preceding_rows + 1 - F.col("first_row")).alias("offset"),
            F.sum("n").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("slice_row") + F.col("offset")).alias("position")
    return sorted_df.join(offsets_df, [*group_cols, "slice_no"]).select(
        *df.columns, position, "group_size"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute, per group, ``group_size`` and a linearly interpolated quantile of ``value_col`` per named probability.

    Rows get a unique tiebreaker so that many equal values can also be split across partitions. They are
    materialized because the sort reads them twice.
    """
    values_df = df.filter(F.col(value_col).isNotNull()).select(*group_cols, value_col)
    indexed_df = materialize(
        values_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    ranked_df = with_row_numbers(indexed_df, group_cols, [value_col, "row_no"])

    def interpolate_quantile(probability: float) -> Column:
        target_position = 1 + probability * (F.col("group_size") - 1)
        lower, upper = (
            F.max(
                F.when(F.col("position") == round_fn(target_position), F.col(value_col))
            )
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (target_position - F.floor(target_position))

    return ranked_df.groupBy(*group_cols, "group_size").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
