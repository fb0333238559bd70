"""Exact corpus word counts and a baseline unigram model with add-one (Laplace) smoothing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.gram_join import sum_ngram_weights
from trendboard.llm.selection import unpack_doc_struct
from trendboard.llm.tasks import BATCH_BYTES, map_texts
from trendboard.llm.words import extract_ngrams
from trendboard.llm.workspace import materialize


@dataclass(frozen=True)
class UnigramModel:
    """Each token's ``count``, keyed by its 64-bit hash ``gram``, along with the total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_types: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, the text's log10 probability.

        A token with count c has probability (c + 1) / (n_tokens + n_types + 1). Other columns are preserved.
        """
        weights = self.counts.select(
            "gram",
            F.log10(F.col("count") + 1).alias("weight"),
            F.col("count").alias("heat"),
        )
        base_score = F.col("weight") - F.col("doc.n_tokens") * math.log10(
            self.n_tokens + self.n_types + 1
        )
        return unpack_doc_struct(
            sum_ngram_weights(docs, weights, order=1),
            n_known=F.col("n_found"),
            base_score=base_score,
        )


def count_unigrams(docs: DataFrame) -> UnigramModel:
    """Count tokens in all texts, splitting on ASCII whitespace, lowercasing A-Z and adding one end token per text."""
    partial_counts = map_texts(
        docs, _count_slice, "gram long, count long", BATCH_BYTES // 2
    )
    counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_types = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_types)


def _count_slice(texts: list[bytes]) -> pa.RecordBatch:
    ngrams = extract_ngrams(texts, order=1)
    token_hashes, counts = np.unique(
        ngrams.keys[0][ngrams.is_token], return_counts=True
    )
    return pa.record_batch({"gram": token_hashes.view(np.int64), "count": counts})
