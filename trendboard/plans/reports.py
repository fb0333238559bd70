"""Normalization, size metrics and country metadata for the raw reports table."""

import time

from pyspark.sql import DataFrame, SparkSession

from trendboard.jobs.normalize import normalize, normalize_and_recover
from trendboard.jobs.top_ten import METRICS_FILE
from trendboard.operators.identity import identity_groups
from trendboard.operators.profiles import attribute_history, country_profiles
from trendboard.operators.reports import (
    country_series,
    dataset_size,
    limit_countries,
    rows_with_country,
    rows_per_country,
)
from trendboard.sources.tables import read_raw_reports, read_reports, read_valid_rows
from trendboard.storage.metrics import record_metrics
from trendboard.storage.scratch import materialize, create_scratch_dir


def normalized_reports(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one typed report per country and day, quarantining invalid rows."""
    return normalize(read_raw_reports(spark, data_dir), output_path)


def rejected_row_recovery(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the reports, recovering rows with a repairable date or country, and return the affected reports."""
    return normalize_and_recover(read_raw_reports(spark, data_dir), output_path)


def run_metrics(
    spark: SparkSession, data_dir: str, metrics_path: str | None = None
) -> DataFrame:
    """Count the input rows and countries, and record the dataset size and elapsed time in a JSON file."""
    start_time = time.perf_counter()
    counts = materialize(
        dataset_size(rows_per_country(read_raw_reports(spark, data_dir)))
    )
    path = metrics_path or f"{create_scratch_dir(spark, 'metrics')}/{METRICS_FILE}"
    record_metrics(
        spark, path, counts.first().dataset_size, time.perf_counter() - start_time
    )
    return counts


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct country spelling with its raw row count."""
    return rows_per_country(read_raw_reports(spark, data_dir))


def country_subset(
    spark: SparkSession, data_dir: str, country_limit: int = 10
) -> DataFrame:
    """Return the raw date, cases and country columns for the first ``country_limit`` countries by name."""
    rows = rows_with_country(read_raw_reports(spark, data_dir)).select(
        "date_rep", "cases", "country"
    )
    return limit_countries(rows, country_limit)


def country_slice(
    spark: SparkSession, data_dir: str, country: str = "Velmora"
) -> DataFrame:
    """Return one country's daily reports, numbered in date order."""
    return country_series(read_reports(spark, data_dir), country)


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest code, continent and population, and its distinct sender count."""
    return country_profiles(read_valid_rows(spark, data_dir))


def country_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each country's continent and population with validity ranges (SCD Type 2)."""
    return attribute_history(read_valid_rows(spark, data_dir))


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country names linked by shared codes, using each group's most frequent name as the canonical name."""
    return identity_groups(read_valid_rows(spark, data_dir))
