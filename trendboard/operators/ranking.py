"""Daily rankings of time series by score.

Scores are compared at six decimal places and ties are broken by name in ascending order, so rankings are
deterministic regardless of input order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.numbers import round_for_comparison
from trendboard.operators.coverage import materialize_with_common_window
from trendboard.operators.ordering import with_row_numbers
from trendboard.operators.trend import AVERAGE_DAYS, trend_with_ends

LIST_LENGTH = 10


def rank_all(
    trend: DataFrame,
    score: str = "perc_increase",
    entity: str = "country",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``rank`` within its ``day``, using a distributed sort."""
    scored = trend.withColumnRenamed("date_rep", "day").withColumn(
        "compared", round_for_comparison(score)
    )
    numbered = with_row_numbers(
        scored, [*within, "day"], [F.desc("compared"), F.asc(entity)]
    )
    return numbered.withColumnRenamed("position", "rank").drop("compared", "group_size")


def rank_top(
    trend: DataFrame,
    k: int = LIST_LENGTH,
    score: str = "perc_increase",
    entity: str = "country",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per ``day`` and ``within`` group, with their ``rank``.

    Spark pushes the rank filter down as a window group limit before the shuffle, so each task emits at most
    ``k`` rows per day. This only applies up to a configured threshold; a larger ``k`` falls back to ``rank_all``.
    """
    if k < 1:
        raise ValueError(f"a ranking needs at least one place, not {k}")
    if k > int(
        trend.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_all(trend, score, entity, within).filter(F.col("rank") <= k)
    rank_window = Window.partitionBy("day", *within).orderBy(
        round_for_comparison(score).desc(), entity
    )
    return (
        trend.withColumnRenamed("date_rep", "day")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("long"))
    )


def rank_common_days(
    trend: DataFrame,
    k: int = LIST_LENGTH,
    score: str = "perc_increase",
    within: Sequence[str] = (),
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` countries for each day in the common window, with the ``shown`` columns.

    Expects the output of ``trend_with_ends``. A single pass finds both the window and the top rows: the first
    and last rows of the series are ranked in separate partitions, so the few candidates per day still include
    every date on which a series starts or ends. Null scores are excluded.
    """
    day = F.col("day")
    partition_cols = [*within, "is_first", "is_last"]
    top_rows = rank_top(
        trend.select(*partition_cols, "date_rep", "country", *shown, score),
        k,
        score,
        within=partition_cols,
    ).drop("rank")
    candidates, start, end = materialize_with_common_window(
        top_rows, F.when(F.col("is_first"), day), F.when(F.col("is_last"), day)
    )
    eligible = candidates.filter(
        (day >= start) & (day < end) & F.col(score).isNotNull()
    )
    return rank_top(eligible, k, score, within=within).select(
        *within, "day", "rank", "country", *shown, score
    )


def collect_ranked_lists(
    ranked: DataFrame, within: Sequence[str] = (), lowest_first: bool = False
) -> DataFrame:
    """Aggregate the output of ``rank_top`` into one ``top_ten`` array of countries per day."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("rank", "country")), asc=not lowest_first
    )
    return ranked.groupBy(*within, "day").agg(
        sorted_entries["country"].alias("top_ten")
    )


def daily_ranking(
    reports: DataFrame, k: int = LIST_LENGTH, days: int = AVERAGE_DAYS
) -> DataFrame:
    """Return the top ``k`` countries by moving average increase, one row per rank and day in the common window."""
    return rank_common_days(trend_with_ends(reports, days), k)


def daily_lists(
    reports: DataFrame,
    k: int = LIST_LENGTH,
    days: int = AVERAGE_DAYS,
    lowest_first: bool = False,
) -> DataFrame:
    """Return ``daily_ranking`` as one array per day, reversed if ``lowest_first`` is set."""
    return collect_ranked_lists(
        daily_ranking(reports, k, days), lowest_first=lowest_first
    )


def score_quantiles(
    trend: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate daily score percentiles (``p05``, ``p50``, etc.) with at most 0.1% rank error."""
    estimates = F.percentile_approx(
        "perc_increase", [percentile / 100 for percentile in percentiles], 1000
    )
    percentile_cols = (
        F.col("estimates")[index].alias(f"p{value:02d}")
        for index, value in enumerate(percentiles)
    )
    return (
        trend.groupBy(F.col("date_rep").alias("day"))
        .agg(F.count("*").alias("n_countries"), estimates.alias("estimates"))
        .select("day", "n_countries", *percentile_cols)
    )
