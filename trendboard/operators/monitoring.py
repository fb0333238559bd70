"""Feed monitoring: message volume and inactivity alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.functions.days import days_between
from trendboard.functions.numbers import zero_if_null
from trendboard.functions.parsing import parse_day
from trendboard.operators.reports import is_invalid_row
from trendboard.schema import DELETED

BACKDATED_DAYS = 7
SILENCE_HOURS = 72
VOLUME_KEYS = ("window_start", "change_kind")


def deduplicate_messages(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a message stream in update mode and add the ``unusable`` and ``backdated`` flags.

    ``dropDuplicates`` would shuffle all duplicates of a message to one task. Partial aggregation combines
    them first, and a message is new as long as all its duplicates have the same batch timestamp.
    """
    is_invalid = is_invalid_row()
    is_backdated = ~is_invalid & (
        days_between(parse_day("date_rep"), F.to_date("sent_at")) > BACKDATED_DAYS
    )
    return (
        updates_df.withColumns(
            {
                "unusable": is_invalid,
                "backdated": is_backdated,
                "batch_time": F.current_timestamp(),
            }
        )
        .groupBy("update_id", "sent_at", "change_kind", "unusable", "backdated")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def message_volume(
    messages_df: DataFrame,
    previous_df: DataFrame | None = None,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Count messages per sliding window and change kind, adding any previous counts for the same keys."""
    count_exprs = {
        "n_messages": F.count("*"),
        "n_unusable": F.count_if("unusable"),
        "n_backdated": F.count_if("backdated"),
    }
    new_counts_df = (
        messages_df.groupBy(F.window("sent_at", duration, slide), "change_kind")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select(
            F.col("window.start").alias("window_start"), "change_kind", *count_exprs
        )
    )
    if previous_df is None:
        return new_counts_df
    totals = (
        (new_counts_df[name] + zero_if_null(previous_df[name])).alias(name)
        for name in count_exprs
    )
    return new_counts_df.join(previous_df, list(VOLUME_KEYS), "left").select(
        *VOLUME_KEYS, *totals
    )


def extract_heartbeats(updates_df: DataFrame) -> DataFrame:
    """Select country and send time. Null countries become empty strings, as those messages also advance event time."""
    return updates_df.fillna({"country": ""}).select("country", "sent_at")


def active_spells(
    heartbeats_df: DataFrame,
    previous_df: DataFrame | None = None,
    gap_hours: int = SILENCE_HOURS,
) -> DataFrame:
    """Sessionize heartbeats per country, merging with previous sessions and splitting on gaps over ``gap_hours``.

    Each session has ``first_sent_at``, ``last_sent_at``, the next session's start as ``resumed_at``, and the
    end of the country's last session as ``last_heard``. No such gap fits in a tumbling window of ``gap_hours``,
    so only each window's first and last timestamps are shuffled, regardless of message volume.
    """
    first_sent_at = F.col("first_sent_at")
    last_sent_at = F.col("last_sent_at")
    intervals_df = (
        heartbeats_df.groupBy("country", F.window("sent_at", f"{gap_hours} hours"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .drop("window")
    )
    if previous_df is not None:
        intervals_df = intervals_df.unionByName(
            previous_df.select(*intervals_df.columns)
        )
    country_window = Window.partitionBy("country").orderBy(first_sent_at)
    previous_end = F.max(last_sent_at).over(
        country_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_seen = F.max(last_sent_at).over(
        country_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        intervals_df.withColumn(
            "resumes", is_overdue(previous_end, first_sent_at, gap_hours)
        )
        .withColumn("spell_no", F.count_if("resumes").over(country_window))
        .groupBy("country", "spell_no")
        .agg(
            F.min(first_sent_at).alias("first_sent_at"),
            F.max(last_sent_at).alias("last_sent_at"),
        )
        .withColumns(
            {
                "resumed_at": F.lead(first_sent_at).over(country_window),
                "last_heard": last_seen,
            }
        )
        .drop("spell_no")
    )


def is_overdue(
    last_seen: Column, now: Column, gap_hours: int = SILENCE_HOURS
) -> Column:
    """Check whether more than ``gap_hours`` have passed since ``last_seen``."""
    return now > last_seen + F.make_dt_interval(hours=F.lit(gap_hours))


def alert_changes(
    sessions_df: DataFrame, now: Column, gap_hours: int = SILENCE_HOURS
) -> DataFrame:
    """Return an inactivity alert change per session. A country's latest alert is marked deleted until it is overdue."""
    is_alert = F.col("resumed_at").isNotNull() | is_overdue(
        F.col("last_sent_at"), now, gap_hours
    )
    return sessions_df.filter(F.col("country") != "").select(
        "country",
        F.col("last_sent_at").alias("silent_since"),
        "resumed_at",
        (~is_alert).alias(DELETED),
    )
