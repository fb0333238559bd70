"""Blocked Bloom filters over 64-bit keys: a probe tests four bits of one word, in one memory access."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import mix64
from trendboard.llm.tasks import map_batches

BITS_PER_ENTRY = 10
# False positive rate of a single probe for a filter sized at BITS_PER_ENTRY.
FALSE_POSITIVE_RATE = 0.02

_SINGLE_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = (_SINGLE_BITS[:, None] | _SINGLE_BITS).ravel()


class BloomFilter(NamedTuple):
    """A probabilistic set with no false negatives and a false positive rate of ``FALSE_POSITIVE_RATE ** n_probes``."""

    words: np.ndarray
    n_probes: int

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for salt in range(self.n_probes):
            slots, masks = probe_bits(keys, salt, len(self.words))
            found &= self.words[slots] & masks == masks
        return found


def probe_bits(
    keys: np.ndarray, salt: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key for the given salt."""
    hashes = mix64(keys.view(np.uint64) ^ mix64(np.array([salt])))
    signed = hashes.view(np.int64)
    return (hashes >> 24).view(np.int64) % n_words, _BIT_PAIRS[
        signed & 4095
    ] | _BIT_PAIRS[(signed >> 12) & 4095]


def required_filter_words(n_entries: int) -> int:
    """Return the number of 64-bit words a filter needs for ``n_entries`` entries."""
    return max(1, math.ceil(n_entries * BITS_PER_ENTRY / 64))


def build_filter(keys: DataFrame, n_words: int, n_probes: int = 1) -> BloomFilter:
    """Build a Bloom filter from a column of long keys. Executors set and merge bits; only the filter is collected."""

    def set_bits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for salt in range(n_probes):
            slots, masks = probe_bits(batch.column(0).to_numpy(), salt, n_words)
            yield pa.record_batch({"slot": slots, "bits": masks.view(np.int64)})

    bits = map_batches(keys, set_bits, "slot long, bits long")
    merged = bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[merged["slot"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(words, n_probes)
