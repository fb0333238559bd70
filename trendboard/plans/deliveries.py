"""Ingestion and validation of the weekly CSV files delivered by reporting offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.jobs import tables
from trendboard.jobs.deliveries import (
    load_files,
    publish_reports,
    quarantine_lines,
    republish,
)
from trendboard.jobs.top_ten import run_top_ten
from trendboard.operators.deliveries import (
    audit_files,
    compare_with_published,
    current_lines,
    delivered_reports,
    scan_lines,
)
from trendboard.schema import REPORT_KEYS
from trendboard.sources.backlog import in_time_batches
from trendboard.sources.report_csv import write_delivered_files
from trendboard.sources.tables import read_deliveries, read_reports, read_table
from trendboard.storage.scratch import materialize, create_scratch_dir
from trendboard.storage.store import open_store


def report_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed delivered line into twelve string columns."""
    return scan_lines(read_table(spark, data_dir, "report_lines"))


def report_csv_quarantine(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Quarantine fully or partially invalid lines, recording the reason for the sender."""
    store = open_store(spark, store_path)
    quarantine_lines(store, read_table(spark, data_dir, "report_lines"))
    return store.read(tables.QUARANTINE)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file against the delivery log: unlisted, missing, superseded, line count mismatch or no header."""
    return audit_files(*read_deliveries(spark, data_dir))


def delivery_load(
    spark: SparkSession, data_dir: str, store_path: str | None = None, n_runs: int = 2
) -> DataFrame:
    """Incrementally load the logged files into the reports table in ``n_runs`` batches, oldest first."""
    files, lines = read_deliveries(spark, data_dir)
    store = open_store(spark, store_path)
    for batch in in_time_batches(files, "delivered_at", n_runs):
        load_files(store, batch, lines)
    return store.read(tables.REPORTS)


def csv_folder_publication(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish the trend and ascending top-ten lists for the current files, and return the trend with list positions."""
    csv_path = f"{create_scratch_dir(spark, 'csv')}/files"
    write_delivered_files(current_lines(*read_deliveries(spark, data_dir)), csv_path)
    output_path = output_path or create_scratch_dir(spark, "publication")
    run = run_top_ten(spark, csv_path, output_path, lowest_first=True, with_trend=True)
    entries = run.lists.select(
        F.col("day").alias("date_rep"),
        F.posexplode("top_ten").alias("before", "country"),
    )
    position = (F.col("before") + 1).cast("long").alias("list_position")
    return run.trend.join(entries, list(REPORT_KEYS), "left").select(
        *run.trend.columns, position
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivered reports against the published ones, returning added, removed and revised days."""
    delivered = materialize(delivered_reports(*read_deliveries(spark, data_dir)))
    return compare_with_published(read_reports(spark, data_dir), delivered)


def republish_after_delivery(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Publish the daily top ten, overwrite the delivered weeks, and republish."""
    store = open_store(spark, store_path)
    if tables.REPORTS not in store:
        publish_reports(store, read_reports(spark, data_dir))
    republish(store, delivered_reports(*read_deliveries(spark, data_dir)))
    return store.read(tables.TOP_TEN)
