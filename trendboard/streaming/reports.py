"""Streaming queries that ingest delivered lines and maintain the trend from raw report rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendboard.jobs import tables
from trendboard.operators.deliveries import QUARANTINE_COLUMNS, validate_lines
from trendboard.operators.joins import make_key_filter, make_lookup_join
from trendboard.operators.refresh import trend_changes
from trendboard.operators.reports import sum_per_day, parse_valid_rows
from trendboard.operators.trend import daily_trend
from trendboard.schema import REPORT_KEYS
from trendboard.storage.store import TableStore
from trendboard.streaming.runner import start_into_store
from trendboard.task_sizes import repartition_by_series

_INGESTED_FIELDS = ("country", "geo_id", "date_rep", "cases", "deaths")


def ingest_lines(
    lines: DataFrame, files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines, with typed fields and source file name, to ``lines`` and rejected lines to ``quarantine``."""
    with_file_name = make_lookup_join(
        files.select("file_id", "file_name"), ["file_id"], ["line_no"], "left"
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            valid_df = with_file_name(batch_df.filter(~F.col("rejected")))
            store.append(
                tables.LINES,
                valid_df.select("file_id", "line_no", "file_name", *_INGESTED_FIELDS),
            )
            store.append(
                tables.QUARANTINE,
                batch_df.filter("rejected").select(*QUARANTINE_COLUMNS),
            )
        finally:
            batch_df.unpersist()

    validated_df = validate_lines(lines).select(*QUARANTINE_COLUMNS, *_INGESTED_FIELDS)
    return start_into_store(validated_df, store, process_batch, interval=interval)


def maintain_trend(
    raw_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``trend`` over all raw rows received so far, regardless of arrival order.

    The trend's reported (not gap-filled) days also serve as the aggregation state. Each micro-batch's daily
    totals are added to them, and the trend is recomputed only around the affected days.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_df = sum_per_day(parse_valid_rows(batch_df)).select(
            *REPORT_KEYS, "cases", F.lit(True).alias("revised")
        )
        if tables.TREND not in store:
            store.replace(tables.TREND, daily_trend(new_df))
            return
        trend_df = store.read(
            tables.TREND, make_key_filter(batch_df.select("country"), ["date_rep"])
        )
        stored_df = trend_df.filter(~F.col("is_filled")).select(
            *REPORT_KEYS, "cases", F.lit(False).alias("revised")
        )
        # Each side has at most one row per country and day, so the aggregation can share the window shuffle by country.
        reports_df = (
            repartition_by_series(stored_df.unionByName(new_df).repartition("country"))
            .groupBy(*REPORT_KEYS)
            .agg(
                F.sum("cases").alias("cases"),
                F.bool_or("revised").alias("revised"),
                F.lit(False).alias("removed"),
            )
        )
        store.merge(tables.TREND, trend_changes(reports_df), REPORT_KEYS)

    return start_into_store(raw_df, store, process_batch, interval=interval)
