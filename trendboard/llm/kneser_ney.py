"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) that trains and scores using joins."""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.gram_join import sum_ngram_weights
from trendboard.llm.selection import unpack_doc_struct
from trendboard.llm.tasks import map_texts
from trendboard.llm.words import extract_ngrams
from trendboard.llm.workspace import materialize, workspace

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A Kneser-Ney model stored as additive weights, so scoring takes a single join.

    A text's log10 probability is ``unknown_weight`` per token plus the ``weight`` of each of its n-grams found in
    ``weights``. An n-gram's weight is its log-probability gain over backing off, plus its backoff penalty as the
    context of the next token (Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012).
    """

    weights: DataFrame
    unknown_weight: float
    order: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` (words plus one end token) and ``perplexity``, keeping other columns."""
        perplexity = F.pow(
            10, -F.col("weight") / F.col("doc.n_tokens") - self.unknown_weight
        )
        return unpack_doc_struct(
            sum_ngram_weights(docs, self.weights, self.order), perplexity=perplexity
        )


def train_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train the model on all n-grams in the corpus. Null text is treated as empty, and duplicate rows all count.

    Text is split on ASCII whitespace, with A-Z lowercased. Out-of-vocabulary words map to a single unknown token,
    which receives a share of the discounted unigram mass. If the corpus is empty, every perplexity is 1.
    """
    if order < 1:
        raise ValueError("order must be positive")
    with workspace(docs.sparkSession) as store:
        tokens = map_texts(
            docs,
            partial(_extract_token_keys, order),
            ", ".join(f"{name} long" for name in _key_column_names(order)),
        )
        # The highest order uses raw counts; lower orders use continuation counts (distinct preceding words).
        counts, rows = {}, tokens.withColumn("n_seen", F.lit(1))
        for n in range(order, 0, -1):
            agg_exprs = F.count("*").alias("count"), F.sum("n_seen").alias("n_seen")
            counts[n] = rows = store(
                rows.groupBy(*_key_column_names(n)).agg(*agg_exprs)
            )

        unigrams = _with_discounts(counts[1]).withColumnRenamed("gram_1", "gram")
        total, total_discount, n_types = unigrams.agg(
            F.sum("count"), F.sum("discount"), F.count("*")
        ).first()
        unknown_prob = total_discount / total / (n_types + 1) if n_types else 1.0
        probs_by_order = [
            _interpolate_probabilities(
                unigrams.withColumns(
                    {"total": F.lit(total or 1), "backed_off": F.lit(unknown_prob)}
                )
            )
        ]
        weight_dfs = []
        for n in range(2, order + 1):
            renames = {
                f"gram_{n}": "gram",
                f"context_{n}": "context",
                f"gram_{n - 1}": "suffix",
            }
            ngrams = _with_discounts(counts[n]).withColumnsRenamed(renames)
            backoff_weight = (F.sum("discount") / F.sum("count")).alias("back_off")
            contexts = store(
                ngrams.groupBy("context").agg(
                    F.sum("count").alias("total"), backoff_weight
                )
            )
            lower_probs = probs_by_order[-1].select(
                F.col("gram").alias("suffix"), F.col("chance").alias("lower_chance")
            )
            joined = ngrams.join(contexts, "context").join(lower_probs, "suffix")
            backoff_prob = F.col("back_off") * F.col("lower_chance")
            probs_by_order.append(
                store(
                    _interpolate_probabilities(
                        joined.withColumn("backed_off", backoff_prob)
                    )
                )
            )
            weight_dfs.append(
                contexts.select("context", F.log10("back_off"), F.lit(0.0))
            )

        weight_dfs += [
            probs.select("gram", "weight", "heat") for probs in probs_by_order
        ]
        weights = reduce(DataFrame.union, weight_dfs).toDF("gram", "weight", "heat")
        weights = weights.groupBy("gram").agg(
            F.sum("weight").alias("weight"), F.max("heat").alias("heat")
        )
        # Only start-of-text contexts are not also n-grams. They occur in every text, so treat them as hot keys.
        frequency = (
            F.when(F.col("heat") > 0, F.col("heat")).otherwise(total or 1).cast("float")
        )
        return KneserNeyModel(
            materialize(weights.withColumn("heat", frequency)),
            math.log10(unknown_prob),
            order,
        )


def discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if len(count_of_counts) < 4:
        return DEFAULT_DISCOUNTS
    ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        c - (c + 1) * ratio * count_of_counts[c + 1] / count_of_counts[c]
        for c in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else DEFAULT_DISCOUNTS


def _with_discounts(ngrams: DataFrame) -> DataFrame:
    count_of_counts = (
        ngrams.filter(F.col("count") <= 4)
        .groupBy(F.col("count").alias("occurrences"))
        .count()
    )
    discount_by_count = F.lit(list(discounts(dict(count_of_counts.collect()))))
    return ngrams.withColumn(
        "discount",
        F.element_at(discount_by_count, F.least("count", F.lit(3)).cast("int")),
    )


def _interpolate_probabilities(ngrams: DataFrame) -> DataFrame:
    """Compute each ``gram``'s conditional probability (``chance``), ``weight`` and smoothed frequency (``heat``)."""
    prob = (F.col("count") - F.col("discount")) / F.col("total") + F.col("backed_off")
    return ngrams.select(
        "gram",
        prob.alias("chance"),
        F.log10(prob / F.col("backed_off")).alias("weight"),
        (prob * F.col("total") + F.col("n_seen") - F.col("count")).alias("heat"),
    )


def _key_column_names(order: int) -> list[str]:
    """Return the key column names for an n-gram, its suffixes and their contexts."""
    return [f"gram_{n}" for n in range(1, order + 1)] + [
        f"context_{n}" for n in range(2, order + 1)
    ]


def _extract_token_keys(order: int, texts: list[bytes]) -> pa.RecordBatch:
    ngrams = extract_ngrams(texts, order)
    keys = [
        *ngrams.keys,
        *(lower_keys[ngrams.previous] for lower_keys in ngrams.keys[:-1]),
    ]
    return pa.record_batch(
        [column[ngrams.is_token].view(np.int64) for column in keys],
        _key_column_names(order),
    )
