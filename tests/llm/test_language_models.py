"""Test the n-gram models and quality filter against dictionary-based reference models. All text is synthetic."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOC_SCHEMA,
    WORDS,
    create_docs_df,
    prose,
    vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm import bloom_lm
from trendboard.llm.bloom_lm import Smoothing, train_bloom_lm
from trendboard.llm.kneser_ney import DEFAULT_DISCOUNTS, discounts, train_kneser_ney
from trendboard.llm.quality import QualityConfig, drop_low_quality, evaluate_quality
from trendboard.session import overridden

EDGE_CASE_TEXTS = [None, "", " \t", "Ka ka KA", "Ka ka KA", "É é", "x" * 100_000]


def reference_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def generate_bigram_text(rng: random.Random, n_bigrams: int) -> str:
    """Generate text where each word from the start of the vocabulary is followed by a fixed word from the end."""
    return " ".join(
        f"{word} {WORDS[-1 - WORDS.index(word)]}"
        for word in prose(rng, n_bigrams, WORDS[:300]).split()
    )


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(1)
    return [
        generate_bigram_text(rng, rng.randint(1, 60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def unseen() -> list[str | None]:
    rng = random.Random(2)
    return (
        [generate_bigram_text(rng, 40) for _ in range(20)]
        + [prose(rng, 80) for _ in range(20)]
        + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def bloom_model(spark, training):
    return train_bloom_lm(
        with_conflicting_columns(create_docs_df(spark, training)), Smoothing(order=3)
    )


def test_unigram_scores_are_exact(spark, bloom_model, training, unseen):
    counts = Counter(ngram for text in training for ngram in reference_ngrams(text, 1))
    rows = [
        *enumerate(unseen),
        (0, unseen[0]),
        (None, "ka"),
        (99, prose(random.Random(3), 200_000)),
    ]

    def compute_expected(text: str | None) -> tuple:
        token_counts = [counts[ngram] for ngram in reference_ngrams(text, 1)]
        score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), score

    actual = bloom_model.unigrams.score(
        with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *CONFLICTING_COLUMN_NAMES, *compute_expected(text))
            for doc_id, text in rows
        ],
    )


def test_bloom_scores_approximate_exact_scores(spark, bloom_model, training, unseen):
    counts = Counter(
        ngram
        for text in training
        for order in (1, 2, 3)
        for ngram in reference_ngrams(text, order)
    )
    counts["start",] = counts["start", "start"] = len(training)
    total = bloom_model.unigrams.n_tokens + bloom_model.unigrams.n_types + 1

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        weight = 0.7 / (counts[ngram[:-1]] + 50)
        return weight * counts[ngram] + (
            1 - weight * counts[ngram[:-1]]
        ) * compute_probability(ngram[1:])

    scores = dict(
        collect_sorted_rows(
            bloom_model.score(create_docs_df(spark, unseen)), "doc_id", "score"
        )
    )
    for doc_id, text in enumerate(unseen):
        exact_score = sum(
            math.log10(compute_probability(ngram))
            for ngram in reference_ngrams(text, 3)
        )
        assert scores[doc_id] == pytest.approx(exact_score, rel=0.05, abs=0.7)
    assert min(scores[doc_id] for doc_id in range(20)) > max(
        scores[doc_id] for doc_id in range(20, 40)
    )


def test_scores_match_when_filter_is_too_large_to_broadcast(spark, bloom_model, unseen):
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(unseen), (None, "ka"), (None, "lo")] * 120, DOC_SCHEMA
        )
    )
    assert_same_rows(
        bloom_model.score(docs, max_broadcast_bytes=0), bloom_model.score(docs)
    )


def test_shuffle_scores_match_broadcast_across_multiple_passes_and_batches(
    spark, bloom_model, unseen, small_partitions
):
    docs = create_docs_df(spark, unseen * 3)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        with mock.patch.object(bloom_lm, "BLOCK_BYTES", 1000):
            actual = bloom_model.score(docs, max_broadcast_bytes=0)
    assert_same_rows(actual, bloom_model.score(docs))
    assert (
        bloom_model.score(create_docs_df(spark, []), max_broadcast_bytes=0).collect()
        == []
    )


def test_bloom_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_bloom_lm(create_docs_df(spark, []))
    assert collect_sorted_rows(
        model.unigrams.score(model.score(create_docs_df(spark, ["a b"])))
    ) == [(0, 0, 3, 0, 0)]
    assert model.unigrams.score(model.score(create_docs_df(spark, []))).collect() == []


class ReferenceKneserNey:
    """Reference implementation of modified Kneser-Ney smoothing using the standard recursive formula."""

    def __init__(self, texts: list[str | None], order: int):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in reference_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            self.discounts[n] = (
                0,
                *discounts(Counter(count for count in counts.values() if count <= 4)),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.chance(ngram[1:])
        next_word_counts = self.followers[ngram[:-1]]
        order_discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return backoff_prob
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(
            order_discounts[min(word_count, 3)]
            for word_count in next_word_counts.values()
        )
        return (
            count - order_discounts[min(count, 3)] + discount_mass * backoff_prob
        ) / sum(next_word_counts.values())


@pytest.mark.parametrize("order", [1, 3])
def test_kneser_ney_matches_reference(spark, training, unseen, order, small_partitions):
    reference = ReferenceKneserNey(training, order)
    context = reference_ngrams(training[0], order)[1][:-1]
    assert sum(
        reference.chance((*context, word))
        for word in [*reference.followers[()], "unknown"]
    ) == pytest.approx(1)

    model = train_kneser_ney(create_docs_df(spark, training), order)
    scored_df = model.score(
        with_conflicting_columns(create_docs_df(spark, unseen)).withColumn(
            "lang", F.lit("xx")
        )
    )
    for doc_id, perplexity in collect_sorted_rows(scored_df, "doc_id", "perplexity"):
        log_probs = [
            math.log10(reference.chance(ngram))
            for ngram in reference_ngrams(unseen[doc_id], order)
        ]
        assert perplexity == pytest.approx(
            10 ** -(sum(log_probs) / len(log_probs)), rel=1e-7
        )
    assert scored_df.count() == len(unseen)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 9}) == discounts({1: 100, 2: 1, 3: 50, 4: 1}) == DEFAULT_DISCOUNTS
    )


def test_drops_junk_and_keeps_good_text_per_language(spark):
    rng = random.Random(4)
    vocab_by_lang = {"small": WORDS[:40], "large": WORDS, None: vocabulary(300, seed=5)}
    good_rows = [
        (prose(rng, 80, vocab_by_lang[lang]), lang)
        for lang in vocab_by_lang
        for _ in range(300)
    ]
    junk_rows = [
        (" ".join(f"{word}!!" for word in text.split()), lang)
        for text, lang in good_rows[::12]
    ]
    # This text is typical of the large-vocabulary language, but not of the language it is labelled with.
    mislabelled_rows = [(prose(rng, 80), "small")] * 2
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(good_rows + junk_rows + mislabelled_rows)
    ]
    rows += [
        (doc_id, text, "small")
        for doc_id in (None, -1)
        for text in ("??? !!!", good_rows[0][0])
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, f"{DOC_SCHEMA}, lang string")
    )
    trusted_df = spark.createDataFrame(
        zip([*range(0, 900, 2), 0, None, 10**9]), "doc_id long"
    )

    filtered_df = drop_low_quality(
        docs, trusted_df, QualityConfig(order=2, max_training_docs=250)
    )
    assert filtered_df.columns == docs.columns
    assert (
        filtered_df.filter("doc_id >= 900").isEmpty()
        and filtered_df.filter("doc_id >= 0").count() >= 0.96 * 900
    )
    assert (
        collect_sorted_rows(filtered_df.filter("doc_id IS NULL OR doc_id = -1"), "text")
        == [(good_rows[0][0],)] * 2
    )


@pytest.mark.parametrize(
    ("n_trusted", "n_junk_texts"),
    [(300, 1), (300, 200), (15, 1)],
    ids=["copies", "distinct junk", "copies and little trusted text"],
)
def test_rejects_junk_when_it_is_one_third_of_corpus(spark, n_trusted, n_junk_texts):
    rng = random.Random(6)
    good_texts = [prose(rng, 60, WORDS[:200]) for _ in range(400)]
    # Synthetic low-quality text.
    junk_texts = [f"$$$ ### {i % n_junk_texts} @@@ %%% &&&" for i in range(200)]
    docs = create_docs_df(spark, good_texts + junk_texts).withColumn(
        "lang", F.lit("en")
    )
    scored_df = evaluate_quality(
        docs, docs.filter(F.col("doc_id") < n_trusted), QualityConfig(order=2)
    )
    retained_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(scored_df.filter("keep"), "doc_id")
    ]
    assert (
        max(retained_ids) < 400
        and len(retained_ids) >= (0.96 if n_trusted == 300 else 0.85) * 400
    )


def test_duplicate_trusted_texts_do_not_lower_perplexity_threshold(spark):
    rng = random.Random(7)
    texts = [prose(rng, 60) for _ in range(400)]
    docs = create_docs_df(spark, texts[:200] + texts[200:] * 12).withColumn(
        "lang", F.lit("en")
    )
    scored_df = evaluate_quality(
        docs, docs.filter("doc_id >= 200"), QualityConfig(order=2)
    )
    assert scored_df.filter("keep AND doc_id < 200").count() >= 0.9 * 200


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["no rows", "odd rows"])
def test_keeps_all_documents_without_trusted_text(spark, texts):
    docs = create_docs_df(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    scored_df = evaluate_quality(docs, docs.limit(0), QualityConfig(order=2))
    assert collect_sorted_rows(scored_df, "perplexity", "keep") == [(1, True)] * len(
        texts
    )
