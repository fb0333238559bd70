"""The daily top ten, its variants, and rank changes over time."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.jobs import tables
from trendboard.jobs.top_ten import run_top_ten
from trendboard.models.confidence import estimate_rank_confidence
from trendboard.operators import leagues, movement
from trendboard.operators.coverage import trim_to_common_days
from trendboard.operators.identity import identity_groups, merge_reports_by_identity
from trendboard.operators.profiles import country_profiles
from trendboard.operators.quality import redistribute_cases
from trendboard.operators.ranking import (
    LIST_LENGTH,
    daily_lists,
    daily_ranking,
    rank_all,
    rank_top,
    score_quantiles,
)
from trendboard.operators.series import unpack_filled
from trendboard.operators.trend import daily_trend, packed_scores
from trendboard.operators.watchlists import watchlist_lists
from trendboard.sources.activity import count_per_day, orders_per_nation
from trendboard.sources.report_csv import write_report_csv
from trendboard.sources.tables import (
    read_raw_reports,
    read_reports,
    read_table,
    read_valid_rows,
)
from trendboard.storage.exports import publish_result
from trendboard.storage.scratch import create_scratch_dir


def daily_top_ten(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    country_limit: int | None = None,
) -> DataFrame:
    """Write the raw reports to CSV and use it to publish the daily top ten countries by moving average increase."""
    csv_path = f"{create_scratch_dir(spark, 'csv')}/reports"
    write_report_csv(read_raw_reports(spark, data_dir), csv_path)
    return run_top_ten(
        spark,
        csv_path,
        output_path or create_scratch_dir(spark, "top-ten"),
        country_limit,
    ).lists


def daily_top_ten_subset(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    country_limit: int = 10,
) -> DataFrame:
    """Publish the daily top ten for the first ``country_limit`` countries by name, over their common date range."""
    return daily_top_ten(spark, data_dir, output_path, country_limit)


def top_k_per_day(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` countries with their scores, one row per day and rank."""
    return daily_ranking(read_reports(spark, data_dir), k)


def top_ten_confidence(
    spark: SparkSession, data_dir: str, error: float = 0.1
) -> DataFrame:
    """Estimate each entry's probability of staying in the top ten and of ranking first under relative report error."""
    return estimate_rank_confidence(read_reports(spark, data_dir), error)


def exported_top_ten(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "csv",
    replace: bool = True,
) -> DataFrame:
    """Export the daily top-ten lists to files and return the data read back from them."""
    return publish_result(
        daily_lists(read_reports(spark, data_dir)),
        output_path,
        tables.TOP_TEN,
        file_format,
        replace,
    )


def top_ten_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each top-ten entry to a regular report, a filled gap or a negative correction."""
    return leagues.explain_ranks(read_reports(spark, data_dir))


def evened_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten after redistributing cases to avoid spikes from corrections and default gap filling."""
    return daily_lists(redistribute_cases(read_reports(spark, data_dir)))


def reunited_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten after merging each country's spelling variants and former names."""
    groups = identity_groups(read_valid_rows(spark, data_dir))
    return daily_lists(merge_reports_by_identity(read_reports(spark, data_dir), groups))


def top_ten_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a top ten for every day in the dataset, ranking the countries whose date range includes that day."""
    return leagues.lists_for_all_days(read_reports(spark, data_dir))


def relative_increase_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten countries by percentage growth in the moving average."""
    return leagues.rank_by_growth(read_reports(spark, data_dir))


def continent_per_capita_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per continent and day by moving average increase per 100,000 people."""
    return leagues.rank_per_capita(
        read_reports(spark, data_dir),
        country_profiles(read_valid_rows(spark, data_dir)),
    )


def watchlist_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten countries within each watchlist."""
    return watchlist_lists(
        read_table(spark, data_dir, "watchlists"), read_reports(spark, data_dir)
    )


def district_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten districts per country and day by moving average increase."""
    return leagues.rank_districts(read_valid_rows(spark, data_dir))


def nation_orders_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten nations by increase in the seven-day average order count."""
    orders, customers, nations = (
        read_table(spark, data_dir, name) for name in ("orders", "customer", "nation")
    )
    return daily_lists(orders_per_nation(orders, customers, nations))


def user_activity_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten users by increase in the seven-day average event count."""
    daily_counts = count_per_day(read_table(spark, data_dir, "events"), "user_id", "ts")
    ranked = rank_top(daily_trend(daily_counts, keys=["user_id"]), entity="user_id")
    return ranked.select("day", "rank", "user_id", "perc_increase")


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country's rank in the full daily ranking and its day-over-day rank change."""
    scores = trim_to_common_days(
        packed_scores(read_reports(spark, data_dir)), "perc_increase"
    )
    ranked = rank_all(unpack_filled(scores, "perc_increase"))
    return movement.with_rank_change(ranked).select(
        "day", "country", "rank", "places_gained"
    )


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's streaks of consecutive days in the top ten."""
    return movement.streaks(top_k_per_day(spark, data_dir))


def top_ten_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that entered and left the top ten each day."""
    return movement.turnover(daily_lists(read_reports(spark, data_dir)))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each day's scores as a baseline for the top-ten scores."""
    return score_quantiles(daily_trend(read_reports(spark, data_dir)))
