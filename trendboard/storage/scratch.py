"""Intermediate tables stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trendboard.storage.files import Location
from trendboard.task_sizes import small_tasks

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is shared by all executors and deleted when the application exits."""
    return (
        Location(spark, _get_shared_root_dir(spark)).new_temporary_folder(prefix).path
    )


def working_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Location]:
    """Provide a new directory that is shared by all executors and deleted when the ``with`` block exits."""
    return Location(spark, _get_shared_root_dir(spark)).working_folder(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    with small_tasks(spark, rows):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return the materialized DataFrame and the named aggregates observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def _get_shared_root_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        Location(spark, tempfile.gettempdir()).new_temporary_folder("trendboard").path
    )
    return sc.getCheckpointDir()
