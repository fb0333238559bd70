"""Readers for the Parquet tables in a data directory, in raw and commonly used typed forms."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.operators.figures import usable_messages
from trendboard.operators.reports import sum_per_day, parse_valid_rows
from trendboard.operators.trend import daily_trend
from trendboard.schema import REPORT_KEYS, validate_raw_schema
from trendboard.storage.scratch import materialize


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published report rows as twelve string columns."""
    return validate_raw_schema(read_table(spark, data_dir, "daily_reports"))


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published rows that have a country and a valid date, parsing dates and counts."""
    return parse_valid_rows(read_raw_reports(spark, data_dir))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports aggregated to one row per country and day."""
    return sum_per_day(read_valid_rows(spark, data_dir))


def read_materialized_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eagerly materialize the cases from ``read_reports`` in small tasks, for use in lazily evaluated results."""
    return materialize(read_reports(spark, data_dir).select(*REPORT_KEYS, "cases"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the valid messages from the revision feed."""
    return usable_messages(read_table(spark, data_dir, "report_updates"))


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the file delivery log and the delivered lines."""
    return read_table(spark, data_dir, "report_files"), read_table(
        spark, data_dir, "report_lines"
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register ``raw_reports``, ``reports`` and ``trend`` as temp views. Country filters push down to the scan."""
    reports = read_reports(spark, data_dir)
    views = {
        "raw_reports": read_raw_reports(spark, data_dir),
        "reports": reports,
        "trend": daily_trend(reports),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
