"""Test SimHash grouping against brute-force pairwise comparison. All input is synthetic."""

import random
from itertools import combinations
from unittest import mock

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    DOC_SCHEMA,
    brute_force_components,
    create_docs_df,
    prose,
    with_conflicting_columns,
    replace_random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm import simhash
from trendboard.llm.components import connected_components
from trendboard.llm.workspace import workspace

ALL_BITS = 2**64 - 1


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(1)
    originals = [prose(rng, 300) for _ in range(20)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É b",
        "é b",
        "a b c d e",
        "a\xa0b",
        prose(rng, 70_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = brute_force_components(
        range(len(texts)),
        lambda left, right: distance(fingerprints[left], fingerprints[right]) <= 4,
    )
    actual = simhash.simhash_groups(
        with_conflicting_columns(create_docs_df(spark, texts))
    )
    assert collect_sorted_rows(actual) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in range(len(texts))
    ]
    assert len(set(component_ids.values())) < len(set(fingerprints))


def test_splitting_skewed_grid_cells_preserves_components(spark, small_partitions):
    rng = random.Random(2)
    fingerprints = [0, ALL_BITS, rng.getrandbits(64)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([3, 1000])]) ^ flip_mask
        )
    nodes = sorted(set(map(signed, fingerprints)))
    with mock.patch.object(simhash, "POINTS_PER_BLOCK", 8), workspace(spark) as store:
        edges = simhash.find_near_duplicate_edges(
            spark.createDataFrame(zip(nodes), "node long"), 4, store
        )
        component_ids = dict(connected_components(edges, store).collect())
    expected = brute_force_components(
        nodes, lambda left, right: distance(left, right) <= 4
    )
    assert (
        brute_force_components(
            nodes,
            lambda left, right: component_ids.get(left, left)
            == component_ids.get(right, right),
        )
        == expected
    )


def test_embedding_distance_is_manhattan_and_lower_bounds_hamming_distance(spark):
    rng = random.Random(3)
    fingerprints_df = spark.createDataFrame(
        [(signed(rng.getrandbits(64)),) for _ in range(40)], "bits long"
    )
    rows = fingerprints_df.select(
        "bits", simhash.segment_counts(F.col("bits"))
    ).collect()
    for (left, left_embedding), (right, right_embedding) in combinations(rows, 2):
        segment_diffs = (
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert (
            distance(left_embedding, right_embedding)
            == sum(segment_diffs)
            <= distance(left, right)
        )


@pytest.mark.parametrize("n_points", [10, 10**8, 10**11])
def test_at_least_one_grid_mask_excludes_any_four_changed_segments(n_points):
    rng = random.Random(4)
    masks = simhash.build_grid_masks(n_points, 4)
    for _ in range(500):
        changed_bits = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(not mask & changed_bits for mask in masks)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (5, None),
        (4, ""),
        (6, "other"),
    ]
    rows += [(3, "unrelated, under the id of a copy"), (None, "no id"), (None, "no id")]
    expected = [(2, "A  b"), (None, "alone"), (4, ""), (6, "other"), *rows[-3:-1]]
    actual = simhash.drop_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    )
    assert_same_rows(
        actual, with_conflicting_columns(spark.createDataFrame(expected, DOC_SCHEMA))
    )


def test_tie_breaking_is_independent_of_row_order(spark, small_partitions):
    rows = [(1, "a b", {"crawl": crawl_id}) for crawl_id in range(40)]
    (forward_result,), (reversed_result,) = (
        simhash.drop_near_duplicates(
            spark.createDataFrame(
                ordered_rows, f"{DOC_SCHEMA}, `meta.data` map<string, int>"
            )
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and tuple(forward_result) in rows


def test_empty_input_returns_no_groups(spark):
    assert simhash.simhash_groups(create_docs_df(spark, [])).collect() == []
