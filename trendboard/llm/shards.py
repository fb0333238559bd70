"""Shuffle billions of (key, value) integer pairs as packed arrays, with one row per slice and shard.

When shards outnumber the pairs in a slice, this degrades to a regular shuffle with one pair per row.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.llm.arrays import run_bounds
from trendboard.llm.tasks import (
    encode_binary_runs,
    decode_binary_runs,
    map_partitions,
    iter_key_groups,
)
from trendboard.session import get_shuffle_partitions

PACKETS = "shard long, keys binary, values binary"
PAIRS_PER_SHARD = 500_000


def shard_count(spark: SparkSession, n_pairs: int) -> int:
    """Return a shard count that keeps each shard within worker memory and divides evenly across tasks."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(n_pairs / PAIRS_PER_SHARD / n_partitions))


def pack_by_shard(
    shard_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack unsigned keys and signed values into one row per shard. Requires at least one pair."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    bounds = run_bounds(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
            "keys": encode_binary_runs(keys[order], bounds),
            "values": encode_binary_runs(values[order], bounds),
        }
    )


def map_shards(
    rows: DataFrame,
    func: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    summed: bool = False,
) -> DataFrame:
    """Repartition packed rows by shard and call ``func`` with each shard's id, keys and values, sorted by key.

    If ``summed`` is set, values are summed by key. The aggregation is incremental, so a hot key that occurs in
    every slice uses no more memory than any other key.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in iter_key_groups(batches, "shard"):
            keys = np.empty(0, np.uint64)
            values = np.empty(0, np.int64)
            for chunk in chunks:
                if summed and len(keys) > 2 * PAIRS_PER_SHARD:
                    keys, values = _sort_and_combine(keys, values, summed)
                keys = np.concatenate(
                    [keys, decode_binary_runs(chunk["keys"], np.uint64)]
                )
                values = np.concatenate(
                    [values, decode_binary_runs(chunk["values"], np.int64)]
                )
            yield func(shard_id, *_sort_and_combine(keys, values, summed))

    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionById(
        n_partitions, (F.col("shard") % n_partitions).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions("shard"), process_partition, schema
    )


def _sort_and_combine(
    keys: np.ndarray, values: np.ndarray, summed: bool
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    if not summed:
        return keys, values
    run_starts = run_bounds(keys)[:-1]
    return keys[run_starts], np.add.reduceat(values, run_starts)
