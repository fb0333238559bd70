"""Spark session creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LAUNCH_SETTINGS = {
    # Unattended jobs should not open a web UI port.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch overflows the default codegen cache of 100 classes, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, each micro-batch gets its own class loader and misses the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid building detailed plan descriptions, which are unused.
    "spark.sql.ui.explainMode": "simple",
}

# Local mode runs tasks in the driver JVM, where throughput matters more than GC pauses.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xlog:disable"
}

# Report rows compress to about ten bytes but are expensive to process. With Spark's default minimums of 4 MB
# per split and 1 MB per shuffle partition, a modest input would leave most cores idle.
_MIN_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for report data. ``settings`` override the tuned defaults."""
    defaults = _LAUNCH_SETTINGS | (
        _LOCAL_SETTINGS if str(master).partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("trendboard").config(
        map=defaults | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _MIN_PARTITION_SIZE_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
