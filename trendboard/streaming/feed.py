"""Streaming queries over feed messages that maintain live totals and the top ten, and monitor feed health."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendboard.jobs import tables
from trendboard.jobs.revisions import apply_messages, merge_figures
from trendboard.operators.figures import usable_messages
from trendboard.operators.joins import make_key_filter
from trendboard.operators.monitoring import (
    VOLUME_KEYS,
    active_spells,
    alert_changes,
    deduplicate_messages,
    is_overdue,
    message_volume,
    extract_heartbeats,
)
from trendboard.schema import COUNTRY_KEYS, DELETED, REPORT_KEYS
from trendboard.session import overridden
from trendboard.storage.store import TableStore
from trendboard.streaming.runner import start_into_store

_EVENT_TIME_COLUMN = "latest_sent_at"

# State grows unbounded without a watermark, so store it on disk with RocksDB instead of on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def maintain_revisions(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``figures`` in a seeded store, along with ``trend`` and ``top_ten`` if they exist."""
    return start_into_store(
        usable_messages(updates),
        store,
        partial(apply_messages, store),
        interval=interval,
    )


def maintain_reports(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily totals of non-withdrawn figures in ``reports``, re-aggregating only the days that changed."""

    def null_if_withdrawn(col_name: str) -> Column:
        return F.when(~F.col("withdrawn"), F.col(col_name))

    def process_batch(batch_df: DataFrame) -> None:
        changed_days_filter = make_key_filter(
            merge_figures(store, batch_df).select(*REPORT_KEYS), ["geo_id"]
        )
        totals_df = (
            store.read(tables.FIGURES, changed_days_filter)
            .groupBy(*REPORT_KEYS)
            .agg(
                F.sum(null_if_withdrawn("cases")).alias("cases"),
                F.sum(null_if_withdrawn("deaths")).alias("deaths"),
                F.count_if(~F.col("withdrawn")).alias("n_figures"),
                F.max(null_if_withdrawn("sent_at")).alias("last_sent_at"),
            )
        )
        store.merge(
            tables.REPORTS,
            totals_df.withColumn(DELETED, F.col("n_figures") == 0),
            REPORT_KEYS,
        )

    return start_into_store(
        usable_messages(updates), store, process_batch, interval=interval
    )


def monitor_silences(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Open, close and retract rows in ``alerts`` as countries become inactive, resume or send late messages.

    Each micro-batch rewrites the countries it contains and those that time out during it. Timeouts use the
    maximum event time across all countries, so a replay produces the same alerts as the live feed.
    """

    def get_max_event_time() -> Column:
        return F.lit(store.notes.get(_EVENT_TIME_COLUMN)).cast("timestamp_ntz")

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = None
        if tables.ACTIVE_SPELLS in store:
            stored_df = store.read(tables.ACTIVE_SPELLS).join(
                batch_df.select("country").distinct(), "country", "left_semi"
            )
        updated_df = store.merge(
            tables.ACTIVE_SPELLS, active_spells(batch_df, stored_df), COUNTRY_KEYS
        )

        prev_time = get_max_event_time()
        store.notes[_EVENT_TIME_COLUMN] = updated_df.agg(
            F.greatest(F.max("last_heard"), prev_time).cast("string")
        ).first()[0]
        now = get_max_event_time()
        last_seen = F.col("last_heard")
        timed_out_df = store.read(tables.ACTIVE_SPELLS).filter(
            is_overdue(last_seen, now) & ~is_overdue(last_seen, prev_time)
        )
        store.merge(
            tables.ALERTS,
            alert_changes(updated_df.unionByName(timed_out_df), now).distinct(),
            COUNTRY_KEYS,
        )

    return start_into_store(
        extract_heartbeats(updates), store, process_batch, interval=interval
    )


def monitor_volume(
    updates: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain message counts per sliding window in ``feed_volume``, upserting the windows with new messages."""

    def process_batch(batch_df: DataFrame) -> None:
        stored_df = (
            store.read(tables.FEED_VOLUME) if tables.FEED_VOLUME in store else None
        )
        store.merge(
            tables.FEED_VOLUME, message_volume(batch_df, stored_df), VOLUME_KEYS
        )

    # A streaming query copies the session config at startup, so a temporary override is enough.
    with overridden(updates.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_into_store(
            deduplicate_messages(updates), store, process_batch, "update", interval
        )
