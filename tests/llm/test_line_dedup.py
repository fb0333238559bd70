"""Test line deduplication against brute-force pairwise comparison. All text is synthetic."""

import random
from functools import cache
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    DOC_SCHEMA,
    brute_force_components,
    create_docs_df,
    prose,
    with_conflicting_columns,
    replace_random_words,
)
from tests.support import assert_same_rows
from trendboard.llm import line_dedup
from trendboard.llm.line_dedup import dedup_lines
from trendboard.llm.minhash import MinHash, unique_shingles


@cache
def shingles(line: str) -> frozenset:
    return frozenset(line[start : start + 5] for start in range(max(1, len(line) - 4)))


def jaccard(left: str, right: str) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def brute_force_dedup(texts: list[str]) -> list[tuple]:
    lines = {line for text in texts for line in text.split("\n")}
    cluster_by_line = brute_force_components(
        lines, lambda left, right: jaccard(left, right) >= 0.8
    )
    seen = set()

    def is_first_in_cluster(line: str) -> bool:
        is_new = cluster_by_line[line] not in seen
        seen.add(cluster_by_line[line])
        return is_new

    return [
        (doc_id, "\n".join(filter(is_first_in_cluster, text.split("\n"))))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate unrelated lines, exact duplicates, many near-threshold variants and a chain of one-word edits."""
    rng = random.Random(2)
    base_line = prose(rng, 40)
    edit_chain = [prose(rng, 50)]
    for _ in range(40):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    lines = (
        [prose(rng, rng.randint(1, 30)) for _ in range(150)] + edit_chain + ["ab"] * 100
    )
    lines += [
        replace_random_words(rng, base_line, rng.randint(0, 4)) for _ in range(200)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


def test_keeps_first_line_of_each_duplicate_cluster(spark, texts):
    assert_same_rows(
        dedup_lines(create_docs_df(spark, texts)), brute_force_dedup(texts)
    )


def test_splitting_skewed_buckets_preserves_clusters(spark, texts, small_partitions):
    with mock.patch.multiple(line_dedup, BLOCK_BYTES=8000, MEMBERS_PER_BATCH=3):
        actual = dedup_lines(
            create_docs_df(spark, texts), MinHash(n_bands=16, band_size=3)
        )
    assert_same_rows(actual, brute_force_dedup(texts))


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_edge_case_rows(spark, drop_emptied):
    long_line = prose(random.Random(3), 150_000)
    cases = [
        (None, "no id\nshared", "no id\nshared"),
        (1, None, None),
        (2, "", ""),
        (3, " \n\t\n", " \n\t\n"),
        (4, "twice\n\ntwice\n \nshared\nx\n", "twice\n\n \nx\n"),
        (5, "repeated row", "repeated row"),
        (5, "repeated row", "repeated row"),
        (5, "x\nsame id", "same id"),
        (6, "twice\n\nx", ""),
        (7, long_line, long_line),
        (8, f"{long_line} more\nown", "own"),
        (9, "abcdefgh\nabcdefghi\nuvwxyz0\nuvwxyz01", "abcdefgh\nuvwxyz0\nuvwxyz01"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([case[:2] for case in cases], DOC_SCHEMA)
    )
    expected = [
        (doc_id, expected_text)
        for doc_id, _, expected_text in cases
        if not (drop_emptied and doc_id == 6)
    ]
    actual = dedup_lines(docs, drop_emptied=drop_emptied)
    assert actual.columns == docs.columns
    assert_same_rows(
        actual, with_conflicting_columns(spark.createDataFrame(expected, DOC_SCHEMA))
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [12, 60, 400])
def test_lsh_recall_is_high_for_pairs_just_above_threshold(n_words):
    rng, minhash = random.Random(4), MinHash()
    originals = [prose(rng, n_words) for _ in range(1000)]
    pairs = [
        (line, replace_random_words(rng, line, rng.randint(1, n_words // 8)))
        for line in originals
    ]
    near_threshold_pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.87]
    left_buckets, right_buckets = (
        minhash.buckets([line.encode() for line in lines])
        for lines in zip(*near_threshold_pairs)
    )
    assert (
        len(near_threshold_pairs) > 50
        and (left_buckets == right_buckets).any(axis=1).mean() >= 0.98
    )


def test_similarity_uses_characters_not_bytes():
    lines = ["語語語語語ab", "語語語語語ac"]
    shingle_codes, offsets = MinHash().shingles([line.encode() for line in lines])
    shingle_sets = [
        unique_shingles(line_codes)
        for line_codes in np.split(shingle_codes, offsets[1:-1])
    ]
    assert MinHash(threshold=0.5).are_alike(*shingle_sets) and not MinHash(
        threshold=0.51
    ).are_alike(*shingle_sets)
