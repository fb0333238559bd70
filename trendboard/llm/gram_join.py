"""Sum the n-gram weights of each text by joining against a large weight table."""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import sizes_to_offsets
from trendboard.llm.bloom import BloomFilter, build_filter, required_filter_words
from trendboard.llm.tasks import broadcast_namedtuple, apply_text_udf
from trendboard.llm.words import extract_ngrams
from trendboard.llm.workspace import materialize, workspace

MAX_HOT_NGRAMS = 500_000
MAX_HOT_FRACTION = 1 / 8
MAX_FILTER_WORDS = 1 << 22
# Weights are summed as integer multiples of this unit, so the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32

_SCAN_SCHEMA = "n_tokens long, units long, n_found long, cold array<long>"


class _HotNgrams(NamedTuple):
    keys: pd.Index
    units: np.ndarray


def sum_ngram_weights(docs: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Return each row as a ``doc`` struct, with its matched n-gram count (``n_found``) and their total ``weight``.

    In the struct, ``text`` is replaced by ``n_tokens``.

    ``weights`` must be materialized and have one row per ``gram``, with its ``weight`` and a positive frequency
    estimate, ``heat``. N-gram occurrences are joined to it with a shuffle on ``gram``. Two optimizations reduce
    shuffle size and skew without affecting the result: hot keys are summed map-side using a size-limited broadcast,
    and a size-limited Bloom filter drops most unmatched n-grams before the join. The join does not require all rows
    for a key in one partition, so Spark can split a skewed partition if an n-gram is more frequent than estimated.
    """
    spark = docs.sparkSession
    weights = weights.select(
        "gram",
        F.round(F.col("weight") / _FIXED_POINT_UNIT).cast("long").alias("units"),
        _frequency_bucket(),
    )
    min_hot_bucket, n_cold = _find_broadcast_threshold(weights)
    cold = weights.where(F.col("heat_class") < min_hot_bucket).select("gram", "units")
    hot = weights.where(F.col("heat_class") >= min_hot_bucket).toArrow()
    hot_grams = broadcast_namedtuple(
        spark, _HotNgrams(pd.Index(hot["gram"].to_numpy()), hot["units"].to_numpy())
    )
    cold_filter = broadcast_namedtuple(
        spark,
        build_filter(
            cold.select("gram"),
            min(required_filter_words(3 * n_cold), MAX_FILTER_WORDS),
        ),
    )

    scan = apply_text_udf(
        partial(_scan_ngrams, order, hot_grams, cold_filter),
        F.col("text"),
        _SCAN_SCHEMA,
    )
    doc = F.col("doc").withField("n_tokens", F.col("scan.n_tokens")).dropFields("text")
    with workspace(spark) as store:
        scanned = docs.select(F.struct("*").alias("doc"), scan.alias("scan"))
        scanned = store(
            scanned.withColumns({"doc": doc, "row": F.monotonically_increasing_id()})
        )
        cold_totals = (
            scanned.select("row", F.explode("scan.cold").alias("gram"))
            .join(cold, "gram")
            .groupBy("row")
            .agg(F.sum("units").alias("units"), F.count("*").alias("n_found"))
        )
        units, n_found = (
            F.col(f"scan.{name}") + F.coalesce(name, F.lit(0))
            for name in ("units", "n_found")
        )
        totals = n_found.alias("n_found"), (units * _FIXED_POINT_UNIT).alias("weight")
        return materialize(
            scanned.join(cold_totals, "row", "left").select("doc", *totals)
        )


def _frequency_bucket() -> Column:
    return F.floor(4 * F.log2("heat")).alias("heat_class")


def _find_broadcast_threshold(weights: DataFrame) -> tuple[float, int]:
    """Return the lowest frequency bucket to broadcast and the number of n-grams below it."""
    bucket_sizes = sorted(weights.groupBy("heat_class").count().collect(), reverse=True)
    n_total = sum(size for _, size in bucket_sizes)
    min_hot_bucket, n_hot = math.inf, 0
    for bucket, size in bucket_sizes:
        if n_hot + size > min(MAX_HOT_NGRAMS, MAX_HOT_FRACTION * n_total):
            break
        min_hot_bucket, n_hot = bucket, n_hot + size
    return min_hot_bucket, n_total - n_hot


def _scan_ngrams(
    order: int,
    hot_grams: Callable[[], _HotNgrams],
    cold_filter: Callable[[], BloomFilter],
    texts: list[bytes],
) -> pa.Array:
    ngrams = extract_ngrams(texts, order)
    hot = hot_grams()
    keys = np.stack(ngrams.keys, axis=1).view(np.int64).ravel()
    lookup_indices = hot.keys.get_indexer(keys)
    hot_indices = np.flatnonzero(lookup_indices >= 0)
    unmatched_indices = np.flatnonzero(lookup_indices < 0)
    cold_indices = unmatched_indices[cold_filter().contains(keys[unmatched_indices])]
    hot_offsets, cold_offsets = (
        np.searchsorted(indices, order * ngrams.text_bounds)
        for indices in (hot_indices, cold_indices)
    )
    fields = {
        "n_tokens": np.diff(ngrams.text_bounds) - 1,
        "units": np.diff(
            sizes_to_offsets(hot.units[lookup_indices[hot_indices]])[hot_offsets]
        ),
        "n_found": np.diff(hot_offsets),
        "cold": pa.ListArray.from_arrays(
            cold_offsets.astype(np.int32), keys[cold_indices]
        ),
    }
    return pa.record_batch(fields).to_struct_array()
