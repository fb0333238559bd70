"""Jobs that load delivered files, quarantine invalid lines and republish after a delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.jobs import tables
from trendboard.operators.deliveries import (
    invalid_lines,
    files_with_lines,
    latest_file_ids,
    filter_lines_by_file,
    scan_lines,
    range_overwrite_changes,
)
from trendboard.operators.joins import make_key_filter
from trendboard.operators.ranking import daily_lists
from trendboard.operators.reports import sum_per_day, parse_valid_rows
from trendboard.schema import DELETED, REPORT_KEYS
from trendboard.storage.scratch import materialize
from trendboard.storage.store import TableStore


def quarantine_lines(store: TableStore, lines: DataFrame) -> None:
    """Append invalid lines to ``quarantine``, skipping those already quarantined."""
    invalid = invalid_lines(lines)
    if tables.QUARANTINE in store:
        invalid = invalid.join(
            store.read(tables.QUARANTINE), ["file_id", "line_no"], "left_anti"
        )
    with store.transaction():
        store.append(tables.QUARANTINE, invalid)


def load_files(store: TableStore, files: DataFrame, lines: DataFrame) -> None:
    """Incrementally update ``reports`` from the files that have lines and are not yet loaded.

    ``loaded_files`` tracks every file seen, and ``file_reports`` holds each current file's daily totals.
    A redelivered file replaces the totals of its previous version, and only the days affected by either
    version are re-aggregated. All three tables are updated in one commit. Filters on new and superseded
    file ids are pushed down to the ``lines`` and ``file_reports`` scans, so they skip other files' rows.
    """
    loaded = (
        store.read(tables.LOADED_FILES)
        if tables.LOADED_FILES in store
        else files.limit(0)
    )
    pending = files.join(loaded.select("file_id"), "file_id", "left_anti")
    with store.transaction():
        new_files = store.append(
            tables.LOADED_FILES,
            files_with_lines(pending, filter_lines_by_file(lines, pending)),
        )
        latest_ids = materialize(latest_file_ids(store.read(tables.LOADED_FILES)))
        rows = parse_valid_rows(
            scan_lines(
                filter_lines_by_file(
                    lines, latest_ids.join(new_files, "file_id", "left_semi")
                )
            )
        )
        new_reports = sum_per_day(rows, ["file_id", "country"])
        if tables.FILE_REPORTS in store:
            _merge_report_totals(
                store,
                new_reports,
                latest_file_ids(loaded).join(latest_ids, "file_id", "left_anti"),
            )
        else:
            file_reports = store.replace(
                tables.FILE_REPORTS, new_reports, [*REPORT_KEYS, "file_id"]
            )
            store.replace(tables.REPORTS, _aggregate_file_reports(file_reports))


def publish_reports(store: TableStore, reports: DataFrame) -> None:
    """Overwrite ``reports`` and rebuild ``top_ten`` from it in one commit."""
    with store.transaction():
        store.replace(
            tables.TOP_TEN, daily_lists(store.replace(tables.REPORTS, reports))
        )


def republish(store: TableStore, delivered: DataFrame) -> None:
    """Overwrite each country's delivered date range in ``reports`` and rebuild ``top_ten`` in one commit."""
    with store.transaction():
        store.merge(
            tables.REPORTS,
            range_overwrite_changes(store.read(tables.REPORTS), materialize(delivered)),
            REPORT_KEYS,
        )
        store.replace(tables.TOP_TEN, daily_lists(store.read(tables.REPORTS)))


def _merge_report_totals(
    store: TableStore, new_reports: DataFrame, superseded_ids: DataFrame
) -> None:
    stale_reports = store.read(
        tables.FILE_REPORTS, make_key_filter(superseded_ids, REPORT_KEYS)
    )
    changes = new_reports.withColumn(DELETED, F.lit(False)).unionByName(
        stale_reports.withColumn(DELETED, F.lit(True))
    )
    affected_keys = (
        store.merge(tables.FILE_REPORTS, changes, ["file_id", *REPORT_KEYS])
        .select(*REPORT_KEYS)
        .distinct()
    )
    file_reports = store.read(
        tables.FILE_REPORTS, make_key_filter(affected_keys, ["file_id"])
    )
    totals = affected_keys.join(
        _aggregate_file_reports(file_reports), list(REPORT_KEYS), "left"
    )
    store.merge(
        tables.REPORTS,
        totals.withColumn(DELETED, F.col("n_rows").isNull()),
        REPORT_KEYS,
    )


def _aggregate_file_reports(file_reports: DataFrame) -> DataFrame:
    return file_reports.groupBy(*REPORT_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("cases", "deaths", "n_rows"))
    )
