"""Test data builders and assertion helpers."""

import importlib.util
import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from trendboard.plans.catalog import QUERIES
from trendboard.schema import RAW_COLUMNS
from trendboard.storage.files import Location

REPORT_SCHEMA = "country string, date_rep date, cases double"
FILE_SCHEMA = "file_id bigint, file_name string, delivered_at timestamp_ntz, declared_lines bigint"

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2020."""
    return date(2020, 3, 1) + timedelta(days=number - 1)


def timestamp_at_hour(number: float) -> datetime:
    """Return the timestamp ``number`` hours after the start of 1 March 2020."""
    return datetime(2020, 3, 1) + timedelta(hours=number)


def format_day(report_day: int | str | None) -> str | None:
    return (
        day(report_day).strftime("%d/%m/%Y")
        if isinstance(report_day, int)
        else report_day
    )


def make_raw_row(
    country: str | None,
    report_day: int | str | None,
    cases: object = None,
    **fields: str | None,
) -> tuple:
    """Build a raw report row. ``report_day`` is a day number or a date string."""
    base_fields = {
        "country": country,
        "date_rep": format_day(report_day),
        "cases": None if cases is None else str(cases),
    }
    return tuple((base_fields | fields).get(name) for name in RAW_COLUMNS)


def make_update_row(
    update_id, sent_hour, country, report_day, cases=None, kind="report", geo_id=None
) -> tuple:
    """Build a row for the update feed."""
    count = None if cases is None else str(cases)
    return (
        update_id,
        timestamp_at_hour(sent_hour),
        kind,
        format_day(report_day),
        count,
        None,
        country,
        geo_id,
    )


def line(
    country: str, report_day: int | str, cases: object = "", deaths: object = ""
) -> str:
    """Build a CSV line for a report file."""
    return f"{format_day(report_day)},,,,{cases},{deaths},{country},,,,,"


def create_reports_df(
    spark: SparkSession, cases_by_country: dict[str, dict[int, float | None]]
) -> DataFrame:
    """Create a reports DataFrame from a ``{country: {day number: cases}}`` mapping."""
    rows = [
        (country, day(day_num), None if count is None else float(count))
        for country, series in cases_by_country.items()
        for day_num, count in series.items()
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_sort_key)
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ, first: {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def stop_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or after) the ``number``-th store commit and assert that the block raises it."""
    write_json = Location.write_json
    commit_counter = itertools.count(1)

    def write_or_fail(file: Location, content: dict, replace: bool = False) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            write_json(file, content, replace)
        if should_fail:
            raise OSError("stopped by the test")

    with mock.patch.object(Location, "write_json", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match the output of a DuckDB query."""
    with open_duckdb(data_dir) as connection:
        columns = [
            (name, _to_spark_type(dtype))
            for name, dtype, *_ in connection.execute(f"DESCRIBE {sql}").fetchall()
        ]
        assert result.dtypes == columns, f"{result.dtypes} instead of {columns}"
        assert_same_rows(result, connection.execute(sql).fetchall())


def assert_query_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    """Assert that a catalog query returns the same result as its reference SQL."""
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


def _to_spark_type(kind: str) -> str:
    return (
        f"array<{_to_spark_type(kind[:-2])}>"
        if kind.endswith("[]")
        else _SPARK_TYPES.get(kind, kind.lower())
    )


def _sort_key(row: tuple) -> tuple:
    non_numeric = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (int, float))
    ]
    numeric = [round(value, 6) for value in row if isinstance(value, (int, float))]
    return non_numeric, numeric, [value is None for value in row]


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        a == b
        or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )
        for a, b in zip(left, right)
    )
