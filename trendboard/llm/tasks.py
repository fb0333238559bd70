"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendboard.llm.arrays import run_bounds

SLICE_BYTES = 1 << 19
BATCH_BYTES = 1 << 22


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of UTF-8 encoded texts, treating null as empty."""
    _limit_arrow_batch_size(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)(as_bytes(text))


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of the ``text`` column and return its rows, e.g. per-slice word counts."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return map(func, _iter_slices(batch.column(0), slice_bytes))

    return map_batches(
        docs.select(as_bytes(F.col("text")).alias("text")), process_batch, schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and flatten the results."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in func(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups and their offsets. ``df`` must be partitioned by the integer key.

    Unlike ``applyInArrow``, this has almost no per-group overhead. The caller must bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch, run_bounds(batch[key].to_numpy()))

    return map_partitions(df.sortWithinPartitions(key), process_partition, schema)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by an integer key, yielding each key with an iterator over its chunks of rows."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch[key].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk[key][0].as_py())


def broadcast_namedtuple[T: tuple](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a named tuple and return a getter to call inside tasks.

    Only the fields are broadcast, so the class does not have to be importable on executors.
    """
    tuple_cls = type(value)
    fields = spark.sparkContext.broadcast(tuple(value))
    return lambda: tuple_cls(*fields.value)


def as_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def encode_binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each run of ``values`` as one binary value, which Spark transfers much faster than a numeric array."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def decode_binary_runs(runs: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column produced by ``encode_binary_runs`` into a flat numeric array."""
    return np.frombuffer(b"".join(runs.to_numpy(zero_copy_only=False)), dtype)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB unless the user set it, as each task holds several copies of a batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(BATCH_BYTES)))


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[list[bytes]]:
    text_slice, n_bytes = [], 0
    for text in texts.to_numpy(zero_copy_only=False):
        if n_bytes >= slice_bytes:
            yield text_slice
            text_slice, n_bytes = [], 0
        text_slice.append(text)
        n_bytes += len(text)
    yield text_slice


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans multiple batches."""
    pending, pending_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
