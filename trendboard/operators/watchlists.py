"""Daily rankings for many user-defined country watchlists at once.

Scores are computed once per country and joined to the watchlists as one array per member. The joins are
salted to handle skew: one country may be on most watchlists, and one watchlist may contain most countries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.numbers import round_for_comparison
from trendboard.operators.coverage import common_window_aggregates
from trendboard.operators.joins import lookup_join, salted_join
from trendboard.operators.ranking import LIST_LENGTH, collect_ranked_lists, rank_top
from trendboard.operators.series import trim_to_range, pack_filled, unpack_filled
from trendboard.operators.trend import daily_trend
from trendboard.session import get_shuffle_partitions
from trendboard.storage.scratch import materialize

# Largest watchlist whose scores are collected into a single row (3 MB per year of data at this size).
MAX_ENTRIES_IN_ONE_ROW = 1000


def watchlist_lists(
    watchlists: DataFrame, reports: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each watchlist's top ``k`` countries for every day in its members' common window."""
    scores = pack_filled(
        daily_trend(reports).withColumn("score", round_for_comparison("perc_increase")),
        "score",
    )
    entries = watchlists.select("watchlist_id", "country").distinct()
    large_lists = (
        entries.groupBy("watchlist_id")
        .count()
        .filter(F.col("count") > MAX_ENTRIES_IN_ONE_ROW)
    )
    if large_lists.isEmpty():
        return _rank_with_arrays(entries, scores, k)
    scores, large_lists = materialize(scores), materialize(large_lists)
    small_list_entries, large_list_entries = (
        lookup_join(entries, large_lists, ["watchlist_id"], ["country"], how)
        for how in ("left_anti", "left_semi")
    )
    return _rank_with_arrays(small_list_entries, scores, k).unionByName(
        _rank_distributed(large_list_entries, scores, k)
    )


def _rank_with_arrays(entries: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Rank small watchlists by sorting each day's scores as an array, without exploding to a row per member and day.

    Scores are first trimmed to the watchlist's common window, so one member's outlier date cannot inflate the row.
    """

    def get_top_k(day: Column) -> Column:
        def build_sort_key(member: Column) -> Column:
            score = member["score"][F.datediff(day, member["first_day"])]
            return F.struct(
                (-score).alias("behind"), member["country"].alias("country")
            )

        top_k = F.slice(F.sort_array(F.transform("members", build_sort_key)), 1, k)
        return F.struct(day.alias("day"), top_k["country"].alias("top_ten"))

    days = F.sequence("start_day", F.date_sub("end_day_exclusive", 1))
    watchlist_window = Window.partitionBy("watchlist_id")
    date_bounds = {
        "start": F.max("first_day").over(watchlist_window),
        "end": F.min("last_day").over(watchlist_window),
    }
    members = _with_scores(entries, scores, "watchlist_id").withColumns(date_bounds)
    return (
        trim_to_range(members, "score", F.col("start"), F.col("end"))
        .withColumn("last_day", F.col("end"))
        .groupBy("watchlist_id")
        .agg(
            *common_window_aggregates(),
            F.collect_list(F.struct("country", "first_day", "score")).alias("members")
        )
        .select("watchlist_id", F.inline(F.transform(days, get_top_k)))
    )


def _rank_distributed(entries: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    members = materialize(
        salted_join(entries, scores.drop("score"), ["country"], ["watchlist_id"])
    )
    common_windows = members.groupBy("watchlist_id").agg(*common_window_aggregates())
    members = salted_join(
        members.select("watchlist_id", "country"),
        common_windows,
        ["watchlist_id"],
        ["country"],
    )
    packed = _with_scores(members, scores, "watchlist_id", "country")
    trimmed = trim_to_range(
        packed, "score", F.col("start_day"), F.col("end_day_exclusive")
    )
    ranked = rank_top(
        unpack_filled(trimmed, "score"), k, score="score", within=["watchlist_id"]
    )
    return collect_ranked_lists(ranked, within=["watchlist_id"])


def _with_scores(
    entries: DataFrame, scores: DataFrame, *partition_cols: str
) -> DataFrame:
    """Join scores to entries and repartition for full parallelism, since even small rows are expensive to process."""
    packed = salted_join(entries, scores, ["country"], ["watchlist_id"])
    return packed.repartition(
        get_shuffle_partitions(entries.sparkSession), *partition_cols
    )
