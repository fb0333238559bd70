"""Perplexity-based quality filtering with a Kneser-Ney model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.kneser_ney import train_kneser_ney
from trendboard.llm.selection import (
    document_key,
    join_label_keys,
    sample_texts,
    text_key,
    exclude_keys,
)
from trendboard.llm.workspace import materialize
from trendboard.operators.joins import lookup_join
from trendboard.operators.ordering import exact_quantiles

# Hold out one in this many trusted texts, along with its duplicates, to measure perplexity on unseen good text.
# The text with the smallest key is never held out, so a single trusted text is enough to train a model.
HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class QualityConfig:
    """Settings for model training and per-language perplexity thresholds.

    A language's threshold is the exact ``trusted_quantile`` of the perplexities of its held-out trusted texts, so it
    does not depend on the amount of low-quality text. Fewer than ``min_held_out`` texts give an unreliable estimate,
    since about one good text in n + 1 scores above n others. Only in that case is the threshold raised to the
    ``corpus_quantile`` of all the language's texts. The model is trained on a hash-based sample of at most
    ``max_training_docs`` trusted texts.
    """

    order: int = 3
    max_training_docs: int = 4000
    corpus_quantile: float = 0.85
    trusted_quantile: float = 0.998
    min_held_out: int = 20

    def __post_init__(self):
        if not (0 <= self.corpus_quantile <= 1 and 0 <= self.trusted_quantile <= 1):
            raise ValueError("quantiles must lie from 0 to 1")


def evaluate_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's ``max_perplexity`` and ``keep`` per row.

    ``trusted_ids`` references ``docs`` by ``doc_id``; null, duplicate and unknown ids are tolerated. Null text is
    scored as empty text, and null and empty ``lang`` are treated as one language. The threshold is inclusive, so
    identical texts in a language get the same result. Duplicates count once in training and in the threshold. If
    there is no trusted text, every row is kept.
    """
    scored = _score_documents(
        docs.select("doc_id", "lang", "text"), trusted_ids, config
    )
    return scored.select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "keep"
    )


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return exactly the rows that ``evaluate_quality`` keeps, with all columns, even if ids are null or duplicated."""
    key = F.struct(document_key().alias("document"), "lang")
    scored = _score_documents(
        docs.select("doc_id", "lang", "text", key.alias("key")), trusted_ids, config
    )
    return exclude_keys(docs, key, scored.filter(~F.col("keep")))


def _score_documents(
    docs: DataFrame, trusted_ids: DataFrame, config: QualityConfig
) -> DataFrame:
    docs = docs.withColumns(
        {"text_key": text_key(), "language": F.coalesce("lang", F.lit(""))}
    )
    trusted = materialize(
        join_label_keys(docs, trusted_ids.select("doc_id"), "language")
        .drop("doc_id")
        .distinct()
    )
    min_key = trusted.agg(F.min("text_key")).first()[0]
    is_held_out = (F.pmod("text_key", F.lit(HOLDOUT_MODULUS)) == 0) & (
        F.col("text_key") != F.lit(min_key)
    )
    training = sample_texts(
        docs, trusted.filter(~is_held_out), config.max_training_docs
    )
    scores = train_kneser_ney(training, config.order).score(docs)

    texts = scores.select("language", "text_key", "perplexity").distinct()
    held_out = texts.join(
        trusted.filter(is_held_out), ["language", "text_key"], "left_semi"
    )
    covered_languages = (
        trusted.filter(is_held_out)
        .groupBy("language")
        .count()
        .filter(F.col("count") >= config.min_held_out)
    )
    fallback_texts = texts.join(F.broadcast(covered_languages), "language", "left_anti")
    calibration_texts = fallback_texts.withColumn(
        "is_trusted", F.lit(False)
    ).unionByName(held_out.withColumn("is_trusted", F.lit(True)))
    quantile_levels = {
        "of_corpus": config.corpus_quantile,
        "of_trusted": config.trusted_quantile,
    }
    quantiles = exact_quantiles(
        calibration_texts, ["language", "is_trusted"], "perplexity", quantile_levels
    )
    threshold = F.max(
        F.when(F.col("is_trusted"), F.col("of_trusted")).otherwise(F.col("of_corpus"))
    )
    thresholds = materialize(
        quantiles.groupBy("language").agg(threshold.alias("max_perplexity"))
    )

    with_thresholds = lookup_join(scores, thresholds, ["language"], ["doc_id"])
    return with_thresholds.withColumn(
        "keep", F.col("perplexity") <= F.col("max_perplexity")
    )
