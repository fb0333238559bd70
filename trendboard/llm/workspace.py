"""Intermediate tables for corpus jobs that survive executor loss and are deleted when no longer needed."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendboard.session import overridden
from trendboard.storage.scratch import create_scratch_dir, working_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a table is written, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a table on shared storage for the lifetime of the application."""
    return _write_and_reload(df, f"{create_scratch_dir(df.sparkSession, 'table')}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    table_ids = itertools.count()
    with working_folder(spark, "work") as work_dir:
        yield lambda df: _write_and_reload(df, f"{work_dir.path}/{next(table_ids)}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
