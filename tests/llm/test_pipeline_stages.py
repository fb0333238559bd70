"""Test each pipeline stage on nulls, duplicates, very long texts and column name conflicts. All text is synthetic."""

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from tests.llm.support import DOC_SCHEMA, WORDS, prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

TYPICAL_TEXT = prose(random.Random(1), 60, WORDS[:30])
LONG_TEXT = prose(random.Random(2), 60_000, WORDS[:30])
BENCHMARK_QUESTION = (
    "which of the three moons of the made-up planet rises first in its long winter"
)

NULL_ROW = (None, None, None, None, None)
EMPTY_TEXT_ROW = (1, "", None, "web", 0)
REPEATED_ROW = (2, TYPICAL_TEXT, "en", None, len(TYPICAL_TEXT))
DUPLICATE_TEXT_ROW = (3, TYPICAL_TEXT, "en", "web", len(TYPICAL_TEXT))
LONG_ROW_WITH_DUPLICATE_ID = (3, LONG_TEXT, "fr", "web", len(LONG_TEXT))
CONTAMINATED_ROW = (4, BENCHMARK_QUESTION, "de", "web", len(BENCHMARK_QUESTION))
JUNK_ROW_WITH_NULL_ID = (None, "$$$ ### @@@", "en", "web", 11)
ROWS = [
    NULL_ROW,
    EMPTY_TEXT_ROW,
    REPEATED_ROW,
    REPEATED_ROW,
    DUPLICATE_TEXT_ROW,
    LONG_ROW_WITH_DUPLICATE_ID,
    CONTAMINATED_ROW,
    JUNK_ROW_WITH_NULL_ID,
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, f"{DOC_SCHEMA}, lang string, source string, n_chars long"
        )
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(2, 1), (2, 1), (3, 1), (None, 1), (4, None)]
    benchmark_items = [
        (1, BENCHMARK_QUESTION),
        (1, BENCHMARK_QUESTION),
        (2, None),
        (None, ""),
    ]
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality", [JUNK_ROW_WITH_NULL_ID]),
        ("line_dedup", [DUPLICATE_TEXT_ROW]),
        ("simhash_dedup", [NULL_ROW, REPEATED_ROW, DUPLICATE_TEXT_ROW]),
        ("decontamination", [CONTAMINATED_ROW]),
    ],
)
def test_stage_removes_only_expected_rows(spark, data_dir, name, removed):
    expected = ROWS.copy()
    for row in removed:
        expected.remove(row)
    actual = dict(corpus_pipeline.STAGES)[name](spark, documents(spark, ROWS), data_dir)
    assert actual.dtypes == documents(spark, expected).dtypes
    assert_same_rows(actual, documents(spark, expected))


def test_packs_every_row_without_truncation(spark, data_dir):
    manifest_df = corpus_pipeline.pack(spark, documents(spark, ROWS), data_dir)
    token_counts = [
        n_tokens
        for (n_tokens,) in collect_sorted_rows(
            manifest_df.filter("start = 0"), "doc_tokens"
        )
    ]
    assert (
        len(token_counts) == len(ROWS)
        and token_counts.count(1) == 2
        and max(token_counts) > 60_000
    )
    assert sum(
        length for (length,) in collect_sorted_rows(manifest_df, "length")
    ) == sum(token_counts)


def test_pipeline_output_has_no_duplicate_texts(spark, data_dir):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir).filter("start = 0"), "doc_id"
    ) == [(1,), (2,), (3,)]
