"""Partition sizing that bounds the number of rows per task, regardless of input size.

Spark sizes tasks by compressed bytes. A report takes about 10 bytes compressed but about 100 in each sort or hash
table that holds it, so default-sized tasks need gigabytes. These settings affect speed and memory use, never results.
"""

import math
import re
import threading
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendboard.schema import COUNTRY_KEYS
from trendboard.session import overridden, get_shuffle_partitions
from trendboard.storage.files import input_bytes

SCAN_BYTES = 16 * 1024 * 1024
SHUFFLE_BYTES = 8 * 1024 * 1024
# Window functions over a series run several sorts in one task, and gap filling adds rows.
SERIES_BYTES = 2 * 1024 * 1024
# Above this limit, shuffle tracking overhead costs more than letting sorts spill to disk.
MAX_TASKS = 20_000

_INITIAL_WIDTH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_settings_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_overrides: dict[SparkSession, ExitStack] = defaultdict(ExitStack)


def repartition_by_series(
    rows: DataFrame, keys: Sequence[str] = COUNTRY_KEYS
) -> DataFrame:
    """Repartition by series keys, with a partition count based on input file size. Return small inputs unchanged.

    Downstream windows partitioned by these keys need no additional shuffle, and neither does a later call to this
    function. If applied directly after another ``repartition``, this repartition replaces it.
    """
    n_tasks = _estimate_task_count(rows, SERIES_BYTES)
    return (
        rows.repartition(n_tasks, *keys)
        if n_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


@contextmanager
def small_tasks(spark: SparkSession, rows: DataFrame | None = None) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes, with enough shuffle partitions to compute ``rows``.

    Settings that already produce smaller tasks are preserved. Threads share the session config, so when their
    contexts overlap, the last one to exit restores the original values.
    """
    n_tasks = 0 if rows is None else _estimate_task_count(rows, SCAN_BYTES)
    with _settings_lock:
        if settings := _build_task_size_overrides(spark, n_tasks):
            _overrides[spark].enter_context(overridden(spark, settings))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _overrides.pop(spark, ExitStack()).close()


def _build_task_size_overrides(spark: SparkSession, n_tasks: int) -> dict[str, str]:
    size_limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
    }
    settings = {
        name: str(limit)
        for name, limit in size_limits.items()
        if limit < _get_conf_bytes(spark, name)
    }
    if n_tasks > int(
        spark.conf.get(_INITIAL_WIDTH, None) or get_shuffle_partitions(spark)
    ):
        settings[_INITIAL_WIDTH] = str(n_tasks)
    return settings


def _estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    return min(
        math.ceil(input_bytes(rows) / bytes_per_task),
        max(MAX_TASKS, get_shuffle_partitions(rows.sparkSession)),
    )


def _get_conf_bytes(spark: SparkSession, name: str) -> float:
    """Return a size config value such as '64MB' in bytes, or infinity if it is unset."""
    size_match = re.match(
        r"\s*(\d+)([kmgtp]?)", (spark.conf.get(name, None) or "").lower()
    )
    return (
        int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2])
        if size_match
        else math.inf
    )
