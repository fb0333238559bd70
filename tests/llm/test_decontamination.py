"""Test benchmark decontamination against a brute-force n-gram search. All text is synthetic."""

import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOC_SCHEMA,
    WORDS,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm import decontamination
from trendboard.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(13, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("bytes_per_pass", [10**6, 900])
def test_find_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(1)
    items = [
        (item_id, prose(rng, rng.randint(2, 40), WORDS[500:])) for item_id in range(14)
    ]
    excerpts = [
        " ".join(text.split()[rng.randint(0, 3) : rng.randint(10, 40)])
        for _, text in items * 4
    ]
    items += [
        (100, items[2][1]),
        (2, items[2][1]),
        (20, None),
        (21, "?!"),
        (22, "Solo"),
        (None, "no id"),
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 500))}\n{excerpt.replace(' ', ' - ')}. {excerpts[9]}"
        for excerpt in excerpts
    ]
    texts += [
        None,
        "",
        "SOLO_no,id",
        "x " * 19 + "solo",
        "x " * 20 + "solo",
        "no",
        "id",
    ]
    texts += [prose(rng, 90_000) + " solo"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "solo")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    with mock.patch.object(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass):
        actual = find_contamination(docs, with_conflicting_columns(benchmark))
    assert_same_rows(
        actual.drop("spans"),
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )


def test_removes_only_contaminated_documents_or_spans(spark):
    filler = "Füll " * 60
    cases = [
        (1, f"{filler}(Who, wrote-it?) Tail", f"{filler}(?) Tail"),
        (2, "who wrote it", ""),
        (3, None, None),
    ]
    cases += [(None, "Who wrote this?", "Who wrote this?")]
    docs, expected = (
        with_conflicting_columns(
            spark.createDataFrame(
                [(case[0], case[text_index]) for case in cases], DOC_SCHEMA
            )
        )
        for text_index in (1, 2)
    )
    benchmark = spark.createDataFrame([(7, "Who wrote it?")], BENCHMARK_SCHEMA)
    assert_same_rows(remove_contaminated_spans(docs, benchmark), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.filter("NOT doc_id <=> 2")
    )


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(7, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(create_docs_df(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        find_contamination(create_docs_df(spark, ["a"]), benchmark.limit(0))
    ) == [(0, 1, 0, [], [], False)]


def test_hash_collision_does_not_cause_false_match():
    def constant_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
        return np.zeros(len(word_hashes) - width + 1, np.uint64)

    with mock.patch.object(decontamination, "_window_hashes", constant_hashes):
        index = decontamination._index_windows(
            pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]}), 13
        )
        (actual,) = decontamination._match_slice(
            lambda: index, [b"x y c d"]
        ).to_pylist()
    assert (actual["spans"], actual["item_ids"]) == ([{"first": 2, "end": 4}], ["2"])
