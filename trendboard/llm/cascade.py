"""Bloom filter cascades: exact membership tests over a known key universe, using a few bytes per listed key.

Based on Larisch et al., "CRLite" (2017). The first level stores the listed keys. The second stores the first level's
false positives from the universe, the third stores the listed keys that are false positives in the second, and so on
until none remain. A key in the universe is listed if it matches an odd number of levels before its first miss.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.llm.arrays import sizes_to_offsets, hash_spans
from trendboard.llm.bloom import (
    FALSE_POSITIVE_RATE,
    BloomFilter,
    build_filter,
    required_filter_words,
)
from trendboard.llm.tasks import broadcast_namedtuple, apply_text_udf
from trendboard.llm.workspace import workspace


class BloomCascade(NamedTuple):
    """The bit array and probe count of each level's filter. Each level hashes keys with a different seed."""

    levels: list[tuple[np.ndarray, int]]

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Return whether each key is listed. Keys outside the universe may be false positives."""
        data = b"".join(keys)
        offsets = sizes_to_offsets([len(key) for key in keys])
        lengths = np.diff(offsets)
        candidates = np.arange(len(keys))
        is_listed = np.zeros(len(keys), bool)
        for depth, level in enumerate(self.levels):
            hashes = hash_spans(data, offsets[candidates], lengths[candidates], depth)
            candidates = candidates[BloomFilter(*level).contains(hashes)]
            is_listed[candidates] = depth % 2 == 0
        return is_listed


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that identifies ``listed_keys`` within ``universe``.

    Both inputs need a non-null string column ``key`` and may contain duplicates. The universe is scanned twice and
    never shuffled. The first level is sized to produce no more false positives than there are listed keys, so the
    cascade grows linearly with the list and only logarithmically with the universe.
    """
    levels = []
    with workspace(listed_keys.sparkSession) as store:
        included, excluded = store(
            listed_keys.select("key").distinct()
        ), universe.select("key")
        n_excluded = excluded.agg(F.approx_count_distinct("key")).first()[0]
        while n_included := included.count():
            depth = len(levels)
            n_probes = max(
                1,
                math.ceil(
                    math.log(n_included / max(n_excluded, 1), FALSE_POSITIVE_RATE)
                ),
            )
            level = build_filter(
                included.select(_key_hash_column(depth)),
                required_filter_words(n_included * n_probes),
                n_probes,
            )
            levels.append(tuple(level))
            candidates = excluded.filter(
                _might_contain(listed_keys.sparkSession, level, depth)
            ).distinct()
            included, excluded, n_excluded = (
                store(candidates.join(included, "key", "left_anti")),
                included,
                n_included,
            )
    return BloomCascade(levels)


def filter_listed_keys(
    spark: SparkSession, cascade: BloomCascade, keys: Column
) -> Column:
    """Broadcast the cascade and filter the array column ``keys`` to the listed keys."""
    broadcast = broadcast_namedtuple(spark, cascade)

    @F.arrow_udf("array<binary>")
    def filter_keys(key_arrays: pa.Array) -> pa.Array:
        flat_keys = key_arrays.flatten()
        match_indices = np.flatnonzero(
            broadcast().contains(flat_keys.to_numpy(zero_copy_only=False))
        )
        offsets = np.searchsorted(
            match_indices, sizes_to_offsets(key_arrays.value_lengths().to_numpy())
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_keys.take(match_indices)
        )

    return filter_keys(keys.cast("array<binary>")).cast("array<string>")


def _hash_slice(keys: list[bytes], depth: int) -> np.ndarray:
    offsets = sizes_to_offsets([len(key) for key in keys])
    return hash_spans(b"".join(keys), offsets[:-1], np.diff(offsets), depth)


def _key_hash_column(depth: int) -> Column:
    return apply_text_udf(
        lambda keys: pa.array(_hash_slice(keys, depth).view(np.int64)),
        F.col("key"),
        "long",
    )


def _might_contain(
    spark: SparkSession, bloom_filter: BloomFilter, depth: int
) -> Column:
    broadcast = broadcast_namedtuple(spark, bloom_filter)
    return apply_text_udf(
        lambda keys: pa.array(broadcast().contains(_hash_slice(keys, depth))),
        F.col("key"),
        "boolean",
    )
