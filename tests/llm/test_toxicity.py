"""Tests for positive-unlabelled (PU) training of the toxicity classifier. All texts and insults are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOC_SCHEMA,
    WORDS,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from trendboard.llm.queries import toxicity_scores
from trendboard.llm.toxicity import (
    FeatureMatrix,
    TrainingConfig,
    fit_non_negative_pu,
    train_toxicity,
)

INSULT_STEMS = ("zorp", "Blixx")


def insulting(chance: random.Random, n_words: int) -> str:
    insults = [
        chance.choice(INSULT_STEMS) + prose(chance, 1) for _ in range(2 + n_words // 40)
    ]
    return f"{prose(chance, n_words)} {', '.join(insults)}!"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus that is 20% toxic, with only a third of the toxic texts labelled."""
    rng = random.Random(1)
    texts = [
        (prose if i % 5 else insulting)(rng, rng.randint(5, 200)) for i in range(1500)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(texts), (None, "x"), (-1, None), (-1, "")], DOC_SCHEMA
        )
    )
    return train_toxicity(
        docs, docs.filter("doc_id % 15 = 0 OR doc_id IS NULL"), prior=0.2
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [
        (insulting if i % 2 else prose)(rng, rng.randint(1, 400)) for i in range(400)
    ]
    predictions = collect_sorted_rows(
        model.score(create_docs_df(spark, texts)), "doc_id", "predicted"
    )
    assert (
        np.mean([predicted == doc_id % 2 for doc_id, predicted in predictions]) >= 0.98
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, "..."),
        (3, insulting(random.Random(3), 200_000)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA)).withColumn(
        "score", F.lit("old")
    )
    scored_df = model.score(docs)
    assert scored_df.columns == [*docs.columns, "predicted"]
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert (
        len(scores) == 5
        and len(set(scores)) == 2
        and 0 < min(scores) < 0.5 < max(scores) <= 1
    )
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("texts", [[], ["ka lo"]])
def test_score_falls_back_to_prior_without_toxic_examples(spark, texts):
    docs = create_docs_df(spark, texts)
    scored_df = train_toxicity(docs, docs.limit(0), prior=0.25).score(
        create_docs_df(spark, ["zorp"])
    )
    assert scored_df.first().score == pytest.approx(0.25)


def test_unmatched_ids_do_not_count_towards_sample_limit(spark):
    rng = random.Random(4)
    docs = create_docs_df(
        spark, [(prose if i % 5 else insulting)(rng, 30) for i in range(300)]
    )
    toxic_ids = spark.range(0, 10**6, 5).toDF("doc_id")
    model = train_toxicity(
        docs, toxic_ids, prior=0.2, training=TrainingConfig(max_toxic_docs=50)
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 5 == 0)
                for row in model.score(docs).collect()
            ]
        )
        >= 0.98
    )


def test_heavily_duplicated_toxic_text_does_not_change_scores(spark, tmp_path):
    rng = random.Random(5)
    texts = [(prose if i % 5 else insulting)(rng, 40) for i in range(1000)]

    def compute_scores(name: str, n_duplicates: int) -> list[tuple]:
        docs = create_docs_df(spark, texts + texts[:1] * n_duplicates)
        is_toxic = F.expr("int(doc_id % 5 = 0 OR doc_id >= 1000)").alias("toxic")
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        docs.filter("doc_id % 2 = 0").select("doc_id", is_toxic).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return collect_sorted_rows(
            toxicity_scores(spark, f"{tmp_path}/{name}").filter("doc_id < 1000"),
            "doc_id",
            "score",
        )

    scores = compute_scores("copies", 500)
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores])
        >= 0.98
    )
    assert scores == compute_scores("plain", 0)


def test_learns_insults_with_balanced_classes(spark):
    rng = random.Random(6)
    docs = create_docs_df(
        spark, [(insulting if i % 2 else prose)(rng, 40) for i in range(900)]
    )
    model = train_toxicity(docs, docs.filter("doc_id % 6 = 1"), prior=0.5)
    assert (
        np.mean(
            [row.predicted == row.doc_id % 2 for row in model.score(docs).collect()]
        )
        >= 0.98
    )


def test_learns_large_insult_vocabulary(spark):
    rng = random.Random(7)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(300)]
    texts = [
        f"{prose(rng, 10, WORDS[:50])} {suffix}"
        for suffix in insults * 12 + [""] * 14_400
    ]
    docs = create_docs_df(spark, texts)
    model = train_toxicity(docs, docs.filter("doc_id < 3600"), prior=0.2)
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id < 3600)
                for row in model.score(docs).collect()
            ]
        )
        >= 0.999
    )


def test_distributed_training_matches_local_weights(spark):
    rng = random.Random(8)
    docs = create_docs_df(
        spark,
        [(prose if i % 5 else insulting)(rng, 40) for i in range(500)] + [None, ""],
    )
    configs = TrainingConfig(n_steps=20), TrainingConfig(
        n_steps=20, max_local_entries=0
    )
    local, distributed = (
        train_toxicity(docs, docs.filter("doc_id % 15 = 0"), 0.2, config)
        for config in configs
    )
    assert len(local.vocabulary) > 0 and list(distributed.vocabulary) == list(
        local.vocabulary
    )
    assert distributed.weights == pytest.approx(local.weights)


def test_corrected_risk_stays_non_negative():
    # Each example has a unique feature, so an unconstrained fit would drive the negative-class risk down to -0.4.
    toxic, unlabelled = (
        FeatureMatrix(np.arange(50), offset + np.arange(50), np.ones(50), 50)
        for offset in (0, 50)
    )
    weights = fit_non_negative_pu(
        toxic, unlabelled, 100, 0.4, TrainingConfig(weight_decay=0)
    )
    assert (
        unlabelled.chances(weights).mean() - 0.4 * toxic.chances(weights).mean() > -0.02
    )
