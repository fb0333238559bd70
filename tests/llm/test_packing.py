"""Test that packed sequences preserve every document's token IDs. All text is synthetic."""

import os
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOC_SCHEMA,
    create_docs_df,
    prose,
    with_conflicting_columns,
)
from trendboard.llm import token_ids
from trendboard.llm.packing import pack_documents, chunk_lengths
from trendboard.llm.queries import TOKENIZER_FILE
from trendboard.llm.token_ids import ID_TYPE, load_encoder

FRAGMENTS = [
    *" \t\n\r\v\x1c\x00\xa0\u2003\u0301\u0338.,;!?'<=|aZs7éΣİ語😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def encoder(tokenizers):
    return load_encoder(tokenizers / TOKENIZER_FILE)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, texts):
    assert encoder.memory is not None
    with mock.patch.object(token_ids, "MAX_REMEMBERED_IDS", 200):
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert len(encoder.memory["ids"]) <= 200 + sum(map(len, actual))


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packing_preserves_document_token_ids(spark, tokenizers, tmp_path, file_name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(tokenizers / file_name))
    texts = [prose(rng, rng.randint(1, 90)) for _ in range(30)] + [
        None,
        "",
        "a " * 63,
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "No id.")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    sequences = pack_documents(
        docs, tokenizers / file_name, 1, max_tokens=64, path=tmp_path / "out"
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert expected == Counter(
        (sequence.doc_id, sequence.doc_tokens, *indexed_token)
        for sequence in sequences
        for indexed_token in enumerate(
            np.frombuffer(sequence.ids, ID_TYPE).tolist(), sequence.start
        )
    )
    assert all(len(sequence.ids) == 4 * sequence.length for sequence in sequences)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert {
        partition_dir.name for partition_dir in (tmp_path / "out").glob("length=*")
    } == {f"length={2**n}" for n in range(7)}


def test_chunk_lengths_follow_binary_decomposition():
    assert chunk_lengths(4096 + 1024 + 5, 2048) == [2048, 2048, 1024, 4, 1]
    assert chunk_lengths(2048, 2048) == [2048]


def test_handles_empty_input_and_rejects_non_power_of_two_max_tokens(spark, tokenizers):
    assert (
        pack_documents(
            create_docs_df(spark, []), tokenizers / TOKENIZER_FILE, 1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_docs_df(spark, []), tokenizers / TOKENIZER_FILE, 1, max_tokens=1000
        )
