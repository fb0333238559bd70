"""Main job: compute the daily top ten countries by moving average increase from report CSV files."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.functions.parsing import null_if_empty
from trendboard.jobs import tables
from trendboard.operators.ranking import LIST_LENGTH, daily_lists
from trendboard.operators.reports import (
    check_country_limit,
    dataset_size,
    has_country,
    country_cutoff,
    rows_with_country,
    sum_per_day,
    typed_rows,
)
from trendboard.operators.trend import AVERAGE_DAYS, daily_trend
from trendboard.sources.report_csv import parse_csv_fields, read_report_lines
from trendboard.storage.exports import publish_result, validate_output_path
from trendboard.storage.files import Location
from trendboard.storage.metrics import record_metrics
from trendboard.storage.scratch import materialize_and_measure

METRICS_FILE = "metrics.json"

_EXPLODE_CHUNK_SIZE = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TopTenRun:
    """A run's published outputs, read back from storage, and its metrics."""

    lists: DataFrame
    trend: DataFrame | None
    dataset_size: int
    n_countries: int
    n_rejected: int
    seconds: float


def run_top_ten(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    country_limit: int | None = None,
    *,
    list_length: int = LIST_LENGTH,
    average_days: int = AVERAGE_DAYS,
    lowest_first: bool = False,
    with_trend: bool = False,
    date_format: str | None = None,
    multi_line: bool = False,
    file_format: str = "parquet",
    replace: bool = True,
) -> TopTenRun:
    """Rank the reports at ``input_path``, optionally limited to the first ``country_limit`` countries by name.

    Writes directories of plain files under ``output_path``: ``top_ten``, optionally ``trend``, and ``rejected_lines``
    for lines that are malformed or lack a country or a valid date. ``metrics.json`` records the row count for the
    selected countries, the rejected line count and the elapsed time. Existing outputs are overwritten, or raise an
    error if ``replace`` is false. An existing trend is refreshed even without ``with_trend``, to match the lists.

    A single CSV scan materializes the daily totals and rejected lines, and all outputs derive from those. With a
    country limit, an extra scan first selects the countries so that other rows are never aggregated or shuffled.
    """
    if country_limit is not None:
        check_country_limit(country_limit)
    with_trend = with_trend or (Location(spark, output_path) / tables.TREND).exists()
    for name in [tables.TOP_TEN, tables.REJECTED_LINES, *[tables.TREND] * with_trend]:
        validate_output_path(spark, f"{output_path}/{name}", replace)

    def publish(result: DataFrame, name: str) -> DataFrame:
        return publish_result(result, output_path, name, file_format, replace)

    start_time = time.perf_counter()
    lines = parse_csv_fields(read_report_lines(spark, input_path, multi_line))
    is_rejected = F.col("rejected").isNotNull()
    rejected_count_expr = F.sum(F.when(is_rejected, F.col("n_rows")))
    totals, metrics = materialize_and_measure(
        _aggregate_daily(lines, country_limit, date_format),
        n_rejected=rejected_count_expr,
    )
    size = dataset_size(totals.filter(F.col("country").isNotNull())).first()
    n_rejected = metrics["n_rejected"] or 0
    log.info(
        "kept %d rows of %d countries, and rejected %d lines",
        size.dataset_size,
        size.n_countries,
        n_rejected,
    )

    reports = totals.filter(~is_rejected)
    lists = publish(
        daily_lists(reports, list_length, average_days, lowest_first), tables.TOP_TEN
    )
    trend = (
        publish(daily_trend(reports, days=average_days).drop("is_filled"), tables.TREND)
        if with_trend
        else None
    )
    publish(
        _replicate_rows(totals.filter(is_rejected)).select("rejected.*"),
        tables.REJECTED_LINES,
    )

    elapsed_seconds = time.perf_counter() - start_time
    record_metrics(
        spark,
        f"{output_path}/{METRICS_FILE}",
        size.dataset_size,
        elapsed_seconds,
        rejected_lines=n_rejected,
    )
    return TopTenRun(
        lists, trend, size.dataset_size, size.n_countries, n_rejected, elapsed_seconds
    )


def _aggregate_daily(
    lines: DataFrame, country_limit: int | None, date_format: str | None
) -> DataFrame:
    """Return daily totals for the selected countries, plus each distinct ``rejected`` line with its row count.

    A rejected line retains its country only if that country is selected, in which case its date is null.
    """
    is_selected = has_country()
    if country_limit is not None:
        is_selected &= F.col("country") <= F.lit(
            country_cutoff(rows_with_country(lines), country_limit).first()[0]
        )
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(null_if_empty("country").isNull(), "no_country")
        .when(F.col("date_rep").isNull(), "bad_date")
    )
    rejected = F.when(reason.isNotNull(), F.struct(reason.alias("reason"), "line_text"))
    rows = typed_rows(lines.withColumn("is_kept", is_selected), date_format).filter(
        F.col("is_kept") | reason.isNotNull()
    )
    labelled = rows.withColumns(
        {"country": F.when(F.col("is_kept"), F.col("country")), "rejected": rejected}
    )
    return sum_per_day(labelled, ["country", "rejected"]).drop("deaths")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, exploding in chunks to avoid building one large array."""
    chunk_start = F.col("first")
    n_rows = F.col("n_rows")
    chunks = df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), n_rows, F.lit(_EXPLODE_CHUNK_SIZE)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + _EXPLODE_CHUNK_SIZE - 1, n_rows)
            )
        ),
    )
