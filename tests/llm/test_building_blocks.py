"""Test tokenization, hashing, grouping, Bloom filters and union-find against pure Python. All input is synthetic."""

import random
import re
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendboard.llm import components, shards
from trendboard.llm.arrays import sizes_to_offsets, hash_spans
from trendboard.llm.bloom import (
    FALSE_POSITIVE_RATE,
    build_filter,
    required_filter_words,
)
from trendboard.llm.tasks import map_batches, map_groups
from trendboard.llm.words import (
    PUNCTUATION_SEPARATORS,
    WHITESPACE_SEPARATORS,
    split_words,
)
from trendboard.llm.workspace import workspace
from trendboard.session import overridden

PATTERNS = {
    WHITESPACE_SEPARATORS: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_SEPARATORS: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\v\f\r\x00\x1c\xa0aZ9_.É語", max_size=20).map(str.encode),
        max_size=5,
    )
)
def test_split_words_matches_regex(texts):
    for separators, pattern in PATTERNS.items():
        words = split_words(texts, separators)
        expected = [re.findall(pattern, text.lower()) for text in texts]
        word_indices = np.arange(words.text_bounds[-1])
        assert list(words.phrases(word_indices, word_indices + 1)) == sum(expected, [])
        assert list(np.diff(words.text_bounds)) == list(map(len, expected))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"aaaaaaaa", b"bbbbbbbb"]), max_size=5
        ).map(b"".join)
    )
)
def test_span_hashes_match_iff_spans_are_equal(spans):
    offsets = sizes_to_offsets([len(span) for span in spans])
    hashes = hash_spans(b"".join(spans), offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def compute_group_sizes(batch, offsets):
        yield pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}
        )

    df = spark.range(900).select(F.floor(F.sqrt("id")).alias("key"))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = map_groups(
            df.repartition("key"), "key", compute_group_sizes, "key long, size long"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(30)]


def test_map_shards_sums_values_by_key_incrementally(spark):
    def shard_batch(batch):
        keys = batch["id"].to_numpy().view(np.uint64) % 7
        yield shards.pack_by_shard(keys % 3, keys, np.ones(len(keys), np.int64))

    def build_totals_batch(shard, keys, values):
        return pa.record_batch({"key": keys.view(np.int64), "total": values})

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        with mock.patch.object(shards, "PAIRS_PER_SHARD", 2):
            sharded_df = map_batches(spark.range(700), shard_batch, shards.PACKETS)
            actual = shards.map_shards(
                sharded_df, build_totals_batch, "key long, total long", summed=True
            ).collect()
    assert sorted(actual) == [(key, 100) for key in range(7)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(spark.range(20_000), required_filter_words(20_000))
    assert bloom.contains(np.arange(20_000)).all()
    assert bloom.contains(np.arange(20_000, 120_000)).mean() < 1.2 * FALSE_POSITIVE_RATE


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(1)
    groups = [
        list(range(300)),
        [-(2**63), *range(1000, 1200)],
        [2**63 - 1, 5000],
        list(range(2000, 2030)),
    ]
    edges = (
        [(node, node + 1) for node in range(299)]
        + [(1199, node) for node in groups[1]]
        + [tuple(groups[2])] * 2
    )
    edges += [(src, dst) for src in groups[3] for dst in rng.sample(groups[3], 8)]
    with mock.patch.object(components, "LINKS_PER_TASK", 120), workspace(
        spark
    ) as store:
        component_ids = dict(
            components.connected_components(
                spark.createDataFrame(edges, components.LINKS), store
            ).collect()
        )
    assert set(component_ids) == set(sum(groups, []))
    for group in groups:
        (component_id,) = {component_ids[node] for node in group}
        assert component_id in group


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as outer:
        outer_df = outer(spark.range(3))
        with workspace(spark) as inner:
            files = [
                Path(urlparse(file).path) for file in inner(spark.range(3)).inputFiles()
            ]
        assert files and not any(file.exists() for file in files)
        assert outer_df.count() == 3
