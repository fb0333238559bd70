"""Encode texts as token ids, with per-word caching where the tokenizer allows it."""

from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from trendboard.llm.arrays import sizes_to_offsets, positions_in_runs, hash_spans

ID_TYPE = np.dtype("<u4")
# A worker resets its cache once it exceeds this many ids, about 70 MB including the word entries.
MAX_REMEMBERED_IDS = 1 << 23

_WORDS_PER_CALL = 128
_SPACE, _LETTER, _STOP, _OTHER = range(4)
_KINDS = bytes(
    (
        _SPACE
        if byte in b" \t\n\r"
        else (
            _LETTER
            if bytes([byte]).isalpha()
            else _STOP if byte in b".,;:!?" else _OTHER
        )
    )
    for byte in range(256)
)
# Covers whitespace, case, contractions, digits and accents to detect tokenization that depends on adjacent words.
_TRIAL_TEXT = " It's the  END,\tisn't it?\r\n\n  New York: 12.5 e.g. café \N{COMBINING ACUTE ACCENT}Ünï,x;y!? "


class CachingEncoder(NamedTuple):
    """A tokenizer with an optional word cache, used when it encodes each word independently of context.

    The cache, ``memory``, holds sorted 64-bit word ``hashes``, along with the start offset (``firsts``) and length
    (``sizes``) of each word's run in ``ids``.
    """

    tokenizer: Tokenizer
    memory: dict[str, np.ndarray] | None

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if self.memory is None:
            results = (
                self.tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                )
                for text in texts
            )
            return [np.array(result.ids, ID_TYPE) for result in results]
        data = b" ".join([b"", *texts, b""])
        starts, ends = _word_spans(data)
        cache_offsets, sizes = self._runs_of(data, starts, ends)
        bounds = sizes_to_offsets(sizes)
        ids = self.memory["ids"][
            np.repeat(cache_offsets, sizes) + positions_in_runs(bounds)
        ]
        text_bounds = bounds[
            np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
        ]
        return [ids[start:end] for start, end in pairwise(text_bounds)]

    def _runs_of(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and length of each word's ids, first tokenizing and caching any misses."""
        cache = self.memory
        if not cache or len(cache["ids"]) > MAX_REMEMBERED_IDS:
            dtypes = {
                "hashes": np.uint64,
                "firsts": np.int32,
                "sizes": np.int32,
                "ids": ID_TYPE,
            }
            cache.update({name: np.empty(0, dtype) for name, dtype in dtypes.items()})
        codes, hashes = pd.factorize(hash_spans(data, starts, ends - starts), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))

        positions = np.searchsorted(cache["hashes"], hashes)
        is_miss = positions == np.searchsorted(cache["hashes"], hashes, "right")
        spans = zip(
            starts[word_indices[is_miss]].tolist(), ends[word_indices[is_miss]].tolist()
        )
        ids, sizes = self._encode_words(
            [data[start:end].decode(errors="replace") for start, end in spans]
        )
        new_entries = {
            "hashes": hashes[is_miss],
            "firsts": len(cache["ids"]) + sizes_to_offsets(sizes)[:-1],
            "sizes": sizes,
        }
        cache.update(
            {
                name: np.insert(cache[name], positions[is_miss], values)
                for name, values in new_entries.items()
            }
        )
        cache["ids"] = np.concatenate([cache["ids"], ids])

        positions += sizes_to_offsets(is_miss)[:-1]
        return cache["firsts"][positions][codes], cache["sizes"][positions][codes]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        ids, sizes = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            result = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += result.ids
            sizes += np.bincount(
                np.array(result.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return np.array(ids, ID_TYPE), np.array(sizes, np.int64)


def load_encoder(tokenizer_path: str) -> CachingEncoder:
    """Load a ``tokenizers`` file, enabling the word cache only if cached and uncached ids match on probe texts."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe_texts = [
        text.encode()
        for text in (_TRIAL_TEXT, " ".join(added_tokens), "a".join(added_tokens))
    ]
    cached_ids, uncached_ids = (
        CachingEncoder(tokenizer, cache).encode(probe_texts) for cache in ({}, None)
    )
    return CachingEncoder(
        tokenizer, {} if all(map(np.array_equal, cached_ids, uncached_ids)) else None
    )


def _word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in ``data``, which must begin and end with a space.

    Punctuation after a letter starts a new word.
    """
    classes = np.frombuffer(data.translate(_KINDS), np.uint8)
    is_space = classes == _SPACE
    is_split = (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:] | is_split) + 1
    return starts, np.flatnonzero(~is_space[:-1] & is_space[1:] | is_split) + 1
