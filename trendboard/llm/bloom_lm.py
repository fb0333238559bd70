"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each count is quantized to its bit
length, called its *level*, and the n-gram is inserted once for each level up to that value. A lookup probes
successive levels until the first miss. No n-grams are pruned, most take about ten bits, and a level is never
underestimated.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import sizes_to_offsets, run_bounds
from trendboard.llm.bloom import probe_bits, required_filter_words
from trendboard.llm.selection import unpack_doc_struct
from trendboard.llm.shards import PACKETS, map_shards, pack_by_shard, shard_count
from trendboard.llm.tasks import (
    BATCH_BYTES,
    as_bytes,
    encode_binary_runs,
    decode_binary_runs,
    map_batches,
    map_partitions,
    map_texts,
    iter_key_groups,
    broadcast_namedtuple,
    apply_text_udf,
)
from trendboard.llm.unigrams import UnigramModel, count_unigrams
from trendboard.llm.words import extract_ngrams
from trendboard.llm.workspace import materialize

MAX_BROADCAST_BYTES = 192 << 20
BLOCK_BYTES = 1 << 21

LevelReader = Callable[[np.ndarray], np.ndarray]
Scorer = Callable[[LevelReader, list[bytes]], pa.Array]


class LogFrequencyFilter(NamedTuple):
    """The concatenated Bloom filters of all shards. A key belongs to shard ``key % n_shards``."""

    words: np.ndarray
    shard_bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of successful probes before the first miss."""
        shards = (keys % (len(self.shard_bounds) - 1)).view(np.int64)
        offsets = self.shard_bounds[shards]
        sizes = np.diff(self.shard_bounds)[shards]
        levels = np.zeros(len(keys), np.int8)
        candidates = np.flatnonzero(sizes)
        for level in range(1, 64):
            slots, masks = probe_bits(keys[candidates], level, sizes[candidates])
            candidates = candidates[
                self.words[offsets[candidates] + slots] & masks == masks
            ]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each n-gram order with the next lower order, down to add-one smoothed unigrams.

    For a context seen c times, the relative frequency is weighted by ``max_trust * c / (c + half_trust_count)``.
    """

    order: int = 2
    max_trust: float = 0.7
    half_trust_count: float = 50.0

    def __post_init__(self):
        if self.order < 1 or not 0 <= self.max_trust < 1 or self.half_trust_count <= 0:
            raise ValueError(
                "order and half_trust_count must be positive, and max_trust from 0 to below 1"
            )

    def log_probabilities(
        self, unigram_total: int, read_levels: LevelReader, texts: list[bytes]
    ) -> pa.Array:
        ngrams = extract_ngrams(texts, self.order)
        codes, unique_keys = pd.factorize(np.concatenate(ngrams.keys))
        lower_counts, *higher_counts = dequantize_counts(read_levels(unique_keys))[
            codes
        ].reshape(self.order, -1)
        probs = (lower_counts + 1) / unigram_total
        for counts in higher_counts:
            context_counts = lower_counts[ngrams.previous]
            # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects most filter errors.
            lower_counts = np.minimum(counts, np.minimum(context_counts, lower_counts))
            scale = self.max_trust / (context_counts + self.half_trust_count)
            probs = scale * lower_counts + (1 - scale * context_counts) * probs
        return pa.array(
            ngrams.sum_per_text(np.log10(np.minimum(probs, 1)) * ngrams.is_token)
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A materialized table of filter ``shards`` and the exact unigram model that provides the totals."""

    shards: DataFrame
    n_shards: int
    unigrams: UnigramModel
    smoothing: Smoothing

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add or replace ``score``, the log10 probability of the text including its end-of-text token.

        Rows are scored independently, including duplicates and rows with null ids. Null text is treated as empty.
        The filter is broadcast if its size is at most ``max_broadcast_bytes``. Otherwise it stays sharded and the
        lookups are shuffled to the shards. Both strategies produce the same scores.
        """
        scorer = partial(
            self.smoothing.log_probabilities,
            self.unigrams.n_tokens + self.unigrams.n_types + 1,
        )
        if (
            8 * (self.shards.agg(F.sum("n_words")).first()[0] or 0)
            > max_broadcast_bytes
        ):
            return self._score_by_shuffle(docs, scorer)
        broadcast_filter = broadcast_namedtuple(docs.sparkSession, self._whole_filter())
        score = apply_text_udf(
            lambda texts: scorer(broadcast_filter().levels, texts),
            F.col("text"),
            "double",
        )
        return docs.withColumn("score", score)

    def _whole_filter(self) -> LogFrequencyFilter:
        sizes = dict(self.shards.select("shard", "n_words").collect())
        offsets = sizes_to_offsets(
            [sizes.get(shard, 0) for shard in range(self.n_shards)]
        )
        words = np.empty(offsets[-1], np.uint64)
        for shard, bits in self.shards.select("shard", "bits").toLocalIterator():
            words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint64)
        return LogFrequencyFilter(words, offsets)

    def _score_by_shuffle(self, docs: DataFrame, scorer: Scorer) -> DataFrame:
        """Score blocks of texts by looking up each block's distinct n-grams in the sharded filter.

        Lookups are salted into waves of about ``n_shards`` blocks, and the filter is replicated for each wave.
        Requests are streamed, so a hot n-gram requested by every block cannot exhaust a task's memory.
        """
        text = as_bytes(F.col("doc.text"))
        packed = docs.select(
            F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")
        )
        indexed = materialize(
            packed.withColumn(
                "block", F.arrow_udf(_assign_blocks, "long")("row", F.length(text))
            )
        )
        texts = indexed.select("row", "block", text.alias("text"))
        n_waves = max(
            1,
            math.ceil(
                indexed.where(F.col("row") == F.col("block")).count() / self.n_shards
            ),
        )

        build_requests = partial(
            _build_lookup_requests, self.smoothing.order, self.n_shards
        )
        requests = map_batches(
            texts, build_requests, "shard long, block long, data binary"
        )
        salted = requests.withColumn(
            "wave", F.pmod(F.xxhash64("block"), F.lit(n_waves))
        )
        replicas = self.shards.select(
            "shard",
            F.lit(None),
            "bits",
            F.explode(F.sequence(F.lit(0), F.lit(n_waves - 1))),
        )
        shuffled = (
            salted.union(replicas)
            .repartition("shard", "wave")
            .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        )
        responses = map_partitions(
            shuffled, _serve_lookup_requests, "block long, grams binary, levels binary"
        )

        cogrouped = texts.groupBy("block").cogroup(responses.groupBy("block"))
        scores = cogrouped.applyInArrow(
            lambda block, results: _score_block(scorer, block, results),
            "row long, score double",
        )
        return unpack_doc_struct(
            indexed.join(materialize(scores), "row"), score=F.col("score")
        )


def train_bloom_lm(
    docs: DataFrame, smoothing: Smoothing = Smoothing()
) -> BloomLanguageModel:
    """Count all n-grams in the corpus by shard and build one Bloom filter per shard.

    Duplicate rows are counted each time they occur, and null text is treated as empty. A model trained on an
    empty DataFrame scores every text as 0.
    """
    unigrams = count_unigrams(docs)
    n_shards = shard_count(
        docs.sparkSession, unigrams.n_tokens * max(1, smoothing.order - 1)
    )
    counts = map_texts(
        docs,
        partial(_count_ngrams, smoothing.order, n_shards),
        PACKETS,
        BATCH_BYTES // 2,
    )
    shards = materialize(
        map_shards(
            counts,
            _build_shard_filter,
            "shard long, n_words long, bits binary",
            summed=True,
        )
    )
    return BloomLanguageModel(shards, n_shards, unigrams, smoothing)


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of the level's minimum and maximum counts."""
    limits = np.ldexp(1.0, np.arange(64))
    return np.sqrt(limits / 2 * (limits - 1))[levels]


def _count_ngrams(order: int, n_shards: int, texts: list[bytes]) -> pa.RecordBatch:
    keys, counts = np.unique(
        np.concatenate(extract_ngrams(texts, order).keys), return_counts=True
    )
    return pack_by_shard(keys % n_shards, keys, counts)


def _build_shard_filter(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    _, levels = np.frexp(counts)
    words = np.zeros(required_filter_words(int(levels.sum())), np.uint64)
    for level in count(1):
        np.bitwise_or.at(words, *probe_bits(keys, level, len(words)))
        keys = keys[levels > level]
        levels = levels[levels > level]
        if not len(keys):
            return pa.record_batch(
                {"shard": [shard], "n_words": [len(words)], "bits": [words.tobytes()]}
            )


def _assign_blocks(rows: pa.Array, n_bytes: pa.Array) -> pa.Array:
    """Group consecutive rows into blocks of at most ``BLOCK_BYTES`` plus one text, keyed by their first row id."""
    block_indices = sizes_to_offsets(n_bytes.to_numpy())[:-1] // BLOCK_BYTES
    return rows.take(np.searchsorted(block_indices, block_indices))


def _build_lookup_requests(
    order: int, n_shards: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for block, (rows,) in iter_key_groups([batch], "block"):
        keys = pd.unique(
            np.concatenate(extract_ngrams(rows["text"].to_pylist(), order).keys)
        )
        keys = keys[np.argsort(keys % n_shards)]
        offsets = run_bounds(keys % n_shards)
        shards = (keys[offsets[:-1]] % n_shards).view(np.int64)
        blocks = np.full_like(shards, block)
        yield pa.record_batch(
            {
                "shard": shards,
                "block": blocks,
                "data": encode_binary_runs(keys, offsets),
            }
        )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream the lookup responses for each shard. Its filter rows (null ``block``) must precede its requests."""
    for _, chunks in iter_key_groups(batches, "shard"):
        words = np.empty(0, np.uint64)
        for chunk in chunks:
            if n_replicas := chunk["block"].null_count:
                words = decode_binary_runs(chunk["data"][:1], np.uint64)
            blocks = chunk["block"][n_replicas:]
            ngrams = chunk["data"][n_replicas:]
            if len(ngrams):
                levels = LogFrequencyFilter(
                    words, sizes_to_offsets([len(words)])
                ).levels(decode_binary_runs(ngrams, np.uint64))
                offsets = sizes_to_offsets(
                    pc.binary_length(ngrams).to_numpy() // words.itemsize
                )
                yield pa.record_batch(
                    {
                        "block": blocks,
                        "grams": ngrams,
                        "levels": encode_binary_runs(levels, offsets),
                    }
                )


def _score_block(scorer: Scorer, block: pa.Table, responses: pa.Table) -> pa.Table:
    # Deduplicate the responses: a block that spans two batches requests some n-grams twice.
    ngrams, first_indices = np.unique(
        decode_binary_runs(responses["grams"], np.uint64), return_index=True
    )
    ngram_index = pd.Index(ngrams)
    levels = decode_binary_runs(responses["levels"], np.int8)[first_indices]
    scores = scorer(
        lambda keys: levels[ngram_index.get_indexer(keys)], block["text"].to_pylist()
    )
    return pa.table({"row": block["row"], "score": scores})
