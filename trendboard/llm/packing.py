"""Build training sequences without padding or cross-document attention.

Based on Pouransari et al., "Dataset Decomposition" (2024): each document is split into chunks by the binary
decomposition of its length, and chunks are bucketed by length. Each chunk is a complete sequence. A trainer fills
each batch from a single bucket, using more sequences per batch for shorter lengths.
"""

from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.llm.tasks import BATCH_BYTES, broadcast_namedtuple, apply_text_udf
from trendboard.llm.token_ids import ID_TYPE, CachingEncoder, load_encoder
from trendboard.storage.scratch import create_scratch_dir

_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "doc_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
)
_CHUNKS_SPARK_TYPE = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 2048,
    path: str | None = None,
) -> DataFrame:
    """Write sequences to Parquet partitions ``length=1`` to ``length=<max_tokens>`` and return the written data.

    Each row is one sequence: a unique ``sequence_id``, ``doc_id``, ``start`` (token offset within the document),
    ``doc_tokens``, ``ids`` (little-endian uint32 token ids) and ``length``. ``end_id`` is appended to every
    document's tokens, so a null or empty text yields a single one-token sequence. Every input row is packed
    regardless of its id, and other columns are ignored. ``path`` must not already exist and defaults to a scratch
    directory. No shuffle is required.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    spark = docs.sparkSession
    chunk_texts = partial(
        _tokenize_and_chunk,
        broadcast_namedtuple(spark, load_encoder(tokenizer_path)),
        end_id,
        max_tokens,
    )
    chunks = docs.select(
        "doc_id",
        F.inline(
            apply_text_udf(
                chunk_texts, F.col("text"), _CHUNKS_SPARK_TYPE, BATCH_BYTES // 2
            )
        ),
    )
    sequences = chunks.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    path = str(path or f"{create_scratch_dir(spark, 'sequences')}/buckets")
    sequences.write.partitionBy("length").parquet(path)
    return spark.read.schema(sequences.schema).parquet(path)


def chunk_lengths(n_tokens: int, max_tokens: int) -> list[int]:
    """Return chunk lengths, longest first: all full-length chunks, then one per set bit of the remainder."""
    n_full, remainder = divmod(n_tokens, max_tokens)
    return [max_tokens] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _tokenize_and_chunk(
    encoder: Callable[[], CachingEncoder],
    end_id: int,
    max_tokens: int,
    texts: list[bytes],
) -> pa.Array:
    end_token = np.array([end_id], ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def split_into_chunks(ids: bytes) -> list[tuple]:
        n_tokens = len(ids) // itemsize
        offsets = accumulate(chunk_lengths(n_tokens, max_tokens), initial=0)
        return [
            (start, stop - start, n_tokens, ids[itemsize * start : itemsize * stop])
            for start, stop in pairwise(offsets)
        ]

    return pa.array(
        [
            split_into_chunks(ids.tobytes() + end_token)
            for ids in encoder().encode(texts)
        ],
        _CHUNKS_ARROW_TYPE,
    )
