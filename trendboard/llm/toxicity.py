"""A toxicity classifier learned from confirmed toxic documents and unlabelled ones, without clean examples.

Moderators confirm toxic text, but seldom certify clean text. Unlabelled text is a mixture of both, so its loss as
a negative class is corrected by the known share of positives in it. That estimate can fall below zero, which is
overfitting, and training then steps back (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).

The features are words and their beginnings, so that the forms of one stem add up.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import pack_span_prefixes, offsets_to_run_ids
from trendboard.llm.selection import (
    join_label_keys,
    select_one_row_per_key,
    sample_texts,
    text_key,
    exclude_keys,
)
from trendboard.llm.tasks import (
    map_batches,
    map_texts,
    broadcast_namedtuple,
    apply_text_udf,
)
from trendboard.llm.words import PUNCTUATION_SEPARATORS, WordBatch, split_words
from trendboard.llm.workspace import Materializer, workspace

STEM_BYTES = range(3, 9)
# A feature's value levels off once it makes up about this share of a text's words.
SATURATION_FREQUENCY = 0.005
# Added to the words of every text, so that a single word of a very short one is not a large share.
SMOOTHING_WORDS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """The bound of the toxic sample, which is drawn by hash, and the settings of the fit.

    Every feature is used that the toxic sample has at least ``min_lift`` times as often as clean text, and in which
    it differs from all unlabelled text by ``min_evidence`` standard errors. A feature matrix of more than
    ``max_local_entries`` rows and values stays on the executors, which gives the same weights.
    """

    max_toxic_docs: int = 4000
    max_local_entries: int = 4_000_000
    min_lift: float = 3.0
    min_evidence: float = 3.0
    n_steps: int = 400
    learning_rate: float = 0.1
    weight_decay: float = 1e-5


class FeatureMatrix(NamedTuple):
    """A sparse matrix with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """The logistic model's output per row. The last weight is the intercept."""
        margins = (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
            + weights[-1]
        )
        return (1 + np.tanh(margins / 2)) / 2

    def loss_sums(self, weights: np.ndarray) -> np.ndarray:
        """The gradient of the summed loss of taking all rows as negative, and last that loss."""
        chances = self.chances(weights)
        slopes = chances * (1 - chances)
        gradient = np.bincount(
            self.columns, self.values * slopes[self.rows], len(weights) - 1
        )
        return np.append(gradient, [slopes.sum(), chances.sum()])


class DistributedFeatureMatrix(NamedTuple):
    """A sparse matrix on the executors, in blocks of rows that each hold the fields of ``Features``."""

    blocks: RDD
    n_rows: int

    def loss_sums(self, weights: np.ndarray) -> np.ndarray:
        """``Features.loss_sums`` over all blocks, in one job."""
        return self.blocks.map(
            lambda block: FeatureMatrix(*block).loss_sums(weights)
        ).treeReduce(np.add)


class _Candidates(NamedTuple):
    keys: pd.Index


@dataclass(frozen=True)
class ToxicityModel:
    """The keys of the chosen features, their weights, and last the intercept."""

    vocabulary: pd.Index
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5, or replace columns of those names.

        Only the whole text decides, and each row is scored on its own. Null and empty texts get the score of a
        text without any feature.
        """

        def chances(texts: list[bytes]) -> pa.Array:
            return pa.array(
                _extract_features(self.vocabulary, texts).chances(self.weights)
            )

        scored = docs.withColumn(
            "score", apply_text_udf(chances, F.col("text"), "double")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Learn from the documents that ``toxic_ids`` names by ``doc_id``, and from all ``docs`` as unlabelled text.

    Equal texts count once, and ``prior`` is the share of toxic ones among the distinct texts. Null and unknown ids
    name no example. Without any toxic example, the model gives every text the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    confirmed = join_label_keys(docs, toxic_ids.select("doc_id"))
    with workspace(docs.sparkSession) as store:
        toxic = store(sample_texts(docs, confirmed, training.max_toxic_docs, seed=1))
        if toxic.isEmpty():
            return ToxicityModel(
                pd.Index([], np.int64), np.array([math.log(prior / (1 - prior))])
            )
        unlabelled, n_unlabelled = _deduplicate_texts(docs, store)
        vocabulary = _select_features(toxic, unlabelled, n_unlabelled, prior, training)
        examples = _to_feature_matrix(_vectorize_texts(toxic, vocabulary).toArrow())
        with _open_feature_matrix(
            store(_vectorize_texts(unlabelled, vocabulary)), training.max_local_entries
        ) as corpus:
            return ToxicityModel(
                vocabulary,
                fit_non_negative_pu(examples, corpus, len(vocabulary), prior, training),
            )


def fit_non_negative_pu(
    toxic: FeatureMatrix,
    unlabelled: FeatureMatrix | DistributedFeatureMatrix,
    n_features: int,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> np.ndarray:
    """Minimise ``prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))`` under the sigmoid loss, by Adam.

    R+ and R- are the mean losses of taking rows as positive and as negative. While the second term is negative,
    the step raises it instead. The loss is the chance given to the wrong class. Being bounded, it keeps a few
    blatant examples from swinging that term.
    """
    weights = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    momentum = np.zeros_like(weights)
    energy = np.zeros_like(weights)
    for step in range(1, training.n_steps + 1):
        on_toxic = prior * toxic.loss_sums(weights) / toxic.n_rows
        on_clean = unlabelled.loss_sums(weights) / unlabelled.n_rows - on_toxic
        toxic_gradient = on_toxic[:-1]
        negative_gradient = on_clean[:-1]
        negative_risk = on_clean[-1]
        gradient = (
            -negative_gradient
            if negative_risk < 0
            else negative_gradient - toxic_gradient
        )
        gradient[:-1] += training.weight_decay * weights[:-1]

        momentum += 0.1 * (gradient - momentum)
        energy += 0.01 * (gradient**2 - energy)
        rate = (
            training.learning_rate
            * (1 - step / training.n_steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        weights -= rate * momentum / (np.sqrt(energy) + 1e-8)
        # Every feature was chosen as a sign of toxicity.
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def _deduplicate_texts(docs: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Each ``text`` once, and their number. Only texts that have copies are grouped."""
    texts = docs.select("text").fillna("")
    repeated = store(
        texts.groupBy(text_key().alias("key")).count().where(F.col("count") > 1)
    )
    n_copies = repeated.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    distinct = exclude_keys(texts, text_key(), repeated).union(
        store(select_one_row_per_key(texts, text_key(), repeated))
    )
    return distinct, texts.count() - n_copies


def _select_features(
    toxic: DataFrame,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
    training: TrainingConfig,
) -> pd.Index:
    """The features that far more toxic texts have than clean ones, by a test of two proportions.

    Unlabelled text holds the toxic texts too, so no lift over it can exceed ``1 / prior``. Their part is taken out.
    """

    def counts(
        texts: DataFrame, count: Callable[[list[bytes]], pa.RecordBatch]
    ) -> pd.Series:
        sums = (
            map_texts(texts, count, "feature long, n long")
            .groupBy("feature")
            .agg(F.sum("n").alias("n"))
        )
        return sums.toArrow().to_pandas().set_index("feature")["n"].sort_index()

    n_toxic = toxic.count()
    in_toxic = counts(toxic, _document_frequencies) / n_toxic
    candidates = broadcast_namedtuple(toxic.sparkSession, _Candidates(in_toxic.index))
    usual = (
        counts(
            unlabelled, lambda texts: _document_frequencies(texts, candidates().keys)
        )
        / n_unlabelled
    )
    clean = np.maximum(0, usual - prior * in_toxic) / (1 - prior)
    evidence = (
        2
        * (np.asin(np.sqrt(in_toxic)) - np.asin(np.sqrt(usual)))
        / math.sqrt(1 / n_toxic + 1 / n_unlabelled)
    )
    return in_toxic[
        (evidence >= training.min_evidence) & (in_toxic >= training.min_lift * clean)
    ].index


@contextmanager
def _open_feature_matrix(
    feature_rows: DataFrame, max_local_entries: int
) -> Iterator[FeatureMatrix | DistributedFeatureMatrix]:
    """All the stored rows as a matrix. A small one is collected, which saves a job in every step of the fit."""
    n_rows, n_values = feature_rows.agg(F.count("*"), F.sum(F.size("entries"))).first()
    if n_rows + n_values <= max_local_entries:
        yield _to_feature_matrix(feature_rows.toArrow())
        return

    def packed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"block": [pickle.dumps(tuple(_to_feature_matrix(pa.table(batch))))]}
        )

    blocks = map_batches(feature_rows, packed, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield DistributedFeatureMatrix(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), n_rows
        )
    finally:
        blocks.unpersist()


def _vectorize_texts(texts: DataFrame, vocabulary: pd.Index) -> DataFrame:
    sparse = apply_text_udf(
        partial(_build_sparse_rows, vocabulary),
        F.col("text"),
        "array<struct<column: long, value: double>>",
    )
    return texts.select(text_key().alias("key"), sparse.alias("entries"))


def _to_feature_matrix(feature_rows: pa.Table) -> FeatureMatrix:
    rows = feature_rows.sort_by("key")["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in rows.flatten().flatten())
    return FeatureMatrix(
        rows.value_parent_indices().to_numpy(), columns, values, len(rows)
    )


def _build_sparse_rows(vocabulary: pd.Index, texts: list[bytes]) -> pa.Array:
    rows, columns, values, n_rows = _extract_features(vocabulary, texts)
    entries = pa.record_batch({"column": columns, "value": values}).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), entries
    )


def _extract_features(vocabulary: pd.Index, texts: list[bytes]) -> FeatureMatrix:
    words = split_words(texts, PUNCTUATION_SEPARATORS)
    owners, keys = _feature_occurrences(words)
    places = vocabulary.get_indexer(keys)
    used = np.flatnonzero(places >= 0)
    cells, counts = np.unique(owners[used] << 32 | places[used], return_counts=True)
    rows, columns = np.divmod(cells, 1 << 32)
    shares = counts / (np.diff(words.text_bounds)[rows] + SMOOTHING_WORDS)
    return FeatureMatrix(
        rows, columns, np.tanh(shares / SATURATION_FREQUENCY), len(texts)
    )


def _document_frequencies(
    texts: list[bytes], among: pd.Index | None = None
) -> pa.RecordBatch:
    owners, keys = _feature_occurrences(split_words(texts, PUNCTUATION_SEPARATORS))
    places, distinct = pd.factorize(keys)
    counts = pa.record_batch(
        {"feature": distinct, "n": np.bincount(pd.unique(places << 32 | owners) >> 32)}
    )
    return counts if among is None else counts.filter(among.get_indexer(distinct) >= 0)


def _feature_occurrences(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The text and the key of every feature that occurs. A short word's space is part of its longest stem."""
    owners = offsets_to_run_ids(words.text_bounds)
    sizes = np.diff(words.byte_bounds)
    heads = pack_span_prefixes(words.data, words.byte_bounds[:-1], sizes)
    kinds = [(heads & np.uint64((1 << 8 * n) - 1), sizes >= n) for n in STEM_BYTES]
    kinds.append((words.hashes(), sizes > max(STEM_BYTES)))
    chosen = [np.flatnonzero(applies) for _, applies in kinds]
    keys = np.concatenate([keys[places] for (keys, _), places in zip(kinds, chosen)])
    return owners[np.concatenate(chosen)], keys.view(np.int64)
