"""Vectorized tokenization of a batch of texts into words and n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trendboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_run_ids,
    hash_spans,
)

_SPACE = ord(" ")
_ALL_BYTES = [bytes([byte]) for byte in range(256)]

# Translation tables that lowercase A-Z and map every word separator to a space.
WHITESPACE_SEPARATORS = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
PUNCTUATION_SEPARATORS = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower()
    for byte in _ALL_BYTES
)

START, END = np.uint64(1), np.uint64(2)


class WordBatch(NamedTuple):
    """The words of a batch of texts in one buffer, each followed by a single space."""

    data: bytes
    byte_bounds: np.ndarray
    text_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(
            self.data, self.byte_bounds[:-1], np.diff(self.byte_bounds) - 1
        )

    def phrases(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words of each range from ``word_starts`` to ``word_ends`` (exclusive)."""
        data = self.data
        starts = self.byte_bounds[word_starts]
        stops = self.byte_bounds[word_ends] - 1
        return (
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        )


class NgramBatch(NamedTuple):
    """A batch of texts as token positions: each text has a start token, one token per word and an end token.

    ``keys[n - 1]`` holds the 64-bit key of the n-gram that ends at each position, left-padded with start tokens.
    """

    keys: list[np.ndarray]
    previous: np.ndarray
    text_bounds: np.ndarray

    @property
    def is_token(self) -> np.ndarray:
        """Mask of the positions that a language model predicts: all except the start tokens."""
        return self.keys[0] != START

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.text_bounds[:-1])


def split_words(texts: list[bytes], separators: bytes) -> WordBatch:
    """Split texts into words using ``WHITESPACE_SEPARATORS`` or ``PUNCTUATION_SEPARATORS``.

    Only ASCII characters are lowercased or treated as separators.
    """
    normalized = np.frombuffer(b" ".join([*texts, b""]).translate(separators), np.uint8)
    in_word = normalized != _SPACE
    is_boundary = np.diff(in_word, prepend=False)
    starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    text_bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return WordBatch(
        normalized[in_word | is_boundary].tobytes(),
        sizes_to_offsets(ends - starts + 1),
        text_bounds,
    )


def extract_ngrams(texts: list[bytes], order: int) -> NgramBatch:
    """Extract n-grams of up to ``order`` tokens, splitting words on ASCII whitespace."""
    words = split_words(texts, WHITESPACE_SEPARATORS)
    text_bounds = sizes_to_offsets(np.diff(words.text_bounds) + 2)
    tokens = np.full(text_bounds[-1], END)
    tokens[text_bounds[:-1]] = START
    tokens[
        np.arange(words.text_bounds[-1]) + 2 * offsets_to_run_ids(words.text_bounds) + 1
    ] = words.hashes()
    prev_positions = np.arange(text_bounds[-1]) - 1
    prev_positions[text_bounds[:-1]] += 1
    keys = [tokens]
    while len(keys) < order:
        keys.append(mix64(keys[-1][prev_positions] * GOLDEN_GAMMA + tokens))
    return NgramBatch(keys, prev_positions, text_bounds)
