"""Read and write the published report CSV format, which has twelve string fields per row.

Each line is parsed strictly and independently, so a malformed line cannot affect other rows.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendboard.functions.csv_lines import (
    is_header,
    fields_to_columns,
    split_fields,
    split_records,
)
from trendboard.functions.parsing import with_pushdown_barrier
from trendboard.schema import RAW_COLUMNS, RAW_HEADERS, validate_raw_schema
from trendboard.storage.exports import CSV_WRITE_OPTIONS
from trendboard.storage.files import Location

# Rows with embedded line breaks are written to this subdirectory so that all other files remain splittable.
MULTI_LINE_FOLDER = "multi_line"
MULTI_LINE_ROWS_PER_FILE = 2_000
MAX_MULTI_LINE_FILE_BYTES = 128 * 1024 * 1024


def read_report_lines(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a report file or directory into a ``line_text`` column, skipping headers and empty lines.

    If ``multi_line`` is set, and always in the ``multi_line`` subdirectory, a well-formed record spanning several
    lines is read as one row. These files are not splittable, so any larger than 128 MB is rejected.
    """
    lines = (
        _read_csv_records(spark, path)
        if multi_line
        else spark.read.text(str(path)).select("value")
    )
    multi_line_dir = Location(spark, path) / MULTI_LINE_FOLDER
    if multi_line_dir.exists():
        lines = lines.union(_read_csv_records(spark, multi_line_dir.path))
    line_text = F.col("line_text")
    return lines.toDF("line_text").filter((line_text != "") & ~is_header(line_text))


def parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Add the twelve raw columns, parsed by position, and ``is_malformed``. Malformed lines get all-null fields."""
    parsed_df = lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("line_text")))
    )
    fields = F.col("fields")
    return parsed_df.select(
        *lines.columns,
        *fields_to_columns(fields, keep_empty=True),
        fields.isNull().alias("is_malformed"),
    )


def read_report_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read raw report rows, failing on malformed lines. Use ``parse_csv_fields`` to quarantine them instead."""
    parsed_df = parse_csv_fields(read_report_lines(spark, path, multi_line))
    malformed_error = F.raise_error(
        F.concat(F.lit("malformed report line: "), "line_text")
    )
    return parsed_df.filter(
        F.when(F.col("is_malformed"), malformed_error).otherwise(True)
    ).select(*RAW_COLUMNS)


def write_report_csv(raw_df: DataFrame, path: str) -> None:
    """Write raw report rows to a new directory as CSV files with headers, leaving values unchanged."""
    df = validate_raw_schema(raw_df).toDF(*RAW_HEADERS.values())
    row_text = F.concat_ws("", *df.columns)
    is_multi_line = row_text.contains("\n") | row_text.contains("\r")
    observation = Observation()
    options = CSV_WRITE_OPTIONS | {"header": True, "lineSep": "\n"}
    df.observe(observation, F.count_if(is_multi_line).alias("n")).filter(
        ~is_multi_line
    ).write.options(**options).csv(path)
    if observation.get["n"]:
        writer = df.filter(is_multi_line).write.options(
            **options, maxRecordsPerFile=MULTI_LINE_ROWS_PER_FILE
        )
        writer.csv(f"{path}/{MULTI_LINE_FOLDER}")


def write_delivered_files(lines: DataFrame, path: str) -> None:
    """Write lines unchanged and in order to a new directory, partitioned by ``file_id``.

    A large delivery may span several part files.
    """
    sorted_lines = lines.repartitionByRange("file_id", "line_no").sortWithinPartitions(
        "file_id", "line_no"
    )
    sorted_lines.select("file_id", "line_text").write.partitionBy("file_id").text(path)


def _read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    largest_file_bytes = (
        spark.read.format("binaryFile").load(str(path)).agg(F.max("length")).first()[0]
        or 0
    )
    if largest_file_bytes > MAX_MULTI_LINE_FILE_BYTES:
        raise ValueError(
            f"{path} has a file of {largest_file_bytes} bytes, too large to read with line breaks inside values"
        )
    files = spark.read.text(str(path), wholetext=True)
    return files.select(F.explode(split_records(F.col("value"))))
