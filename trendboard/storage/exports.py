"""Export results as plain Parquet, JSON or CSV for consumers that do not use this library."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trendboard.storage.files import Location
from trendboard.storage.scratch import create_scratch_dir
from trendboard.task_sizes import small_tasks

FORMATS = ("parquet", "json", "csv")
# Sibling directory that archives previous versions of an export. Readers skip underscore-prefixed names.
SUPERSEDED_DIR = "_superseded"

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark distinguishes a quoted empty string from a missing field only if nullValue is not "".
# The sentinel is a Unicode noncharacter reserved for internal use, so it cannot collide with valid text.
CSV_READ_OPTIONS = CSV_WRITE_OPTIONS | {"nullValue": "\uffff"}

# Spark's default timestamp formats only have millisecond precision.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_result(
    df: DataFrame, path: str, file_format: str = "parquet", replace: bool = False
) -> None:
    """Write a DataFrame to a directory. For CSV, array columns are serialized as JSON strings.

    The directory must not exist, unless it holds a previous export and ``replace`` is set. New files are fully
    staged before being swapped in, so a failed write leaves the previous export in place. Replaced exports are
    never deleted: they move to the sibling ``_superseded`` directory for rollback or external retention policies.
    """
    _validate_format(file_format)
    validate_output_path(df.sparkSession, path, replace)
    target = Location(df.sparkSession, path)
    parent, name = target.split()
    with parent.working_folder("_draft") as staging_dir, small_tasks(
        df.sparkSession, df
    ):
        _write(df, f"{staging_dir.path}/{name}", file_format)
        if target.exists():
            version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            parent.rename_entry(name, f"{SUPERSEDED_DIR}/{name}-{version}")
        parent.rename_entry(f"{staging_dir.name}/{name}", name)


def publish_result(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    file_format: str = "parquet",
    replace: bool = True,
) -> DataFrame:
    """Export ``df`` to ``<output_dir>/<name>`` and read it back, using a scratch directory if none is given."""
    spark = df.sparkSession
    path = f"{output_dir or create_scratch_dir(spark, 'export')}/{name}"
    export_result(df, path, file_format, replace)
    return read_export(spark, path, df.schema, file_format)


def validate_output_path(spark: SparkSession, path: str, replace: bool) -> None:
    """Reject an existing path unless ``replace`` is set and it contains only a previous export's files."""
    target = Location(spark, path)
    if not target.exists():
        return
    if not replace:
        raise FileExistsError(f"{path} already exists")
    names = target.names("*")
    if not names or not all(
        name.lstrip(".").startswith(("part-", "_SUCCESS")) for name in names
    ):
        raise FileExistsError(
            f"{path} already exists and is not just an earlier export"
        )


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the output of ``export_result`` using the given schema."""
    _validate_format(file_format)
    reader = spark.read.options(**_TIMESTAMP_FORMAT_OPTIONS)
    if file_format != "csv":
        return reader.schema(schema).format(file_format).load(path)
    array_columns = _get_array_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in array_columns else f
            for f in schema
        ]
    )
    df = reader.options(**CSV_READ_OPTIONS).csv(
        path, csv_schema, header=True, multiLine=True, lineSep="\n"
    )
    return df.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in array_columns}
    )


def _write(df: DataFrame, path: str, file_format: str) -> None:
    if file_format == "csv":
        serialized_df = df.withColumns(
            {name: F.to_json(name) for name in _get_array_columns(df.schema)}
        )
        serialized_df.write.options(
            **CSV_WRITE_OPTIONS, **_TIMESTAMP_FORMAT_OPTIONS
        ).csv(path, header=True)
    else:
        df.write.options(**_TIMESTAMP_FORMAT_OPTIONS).format(file_format).save(path)


def _get_array_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, ArrayType)]


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
