"""Detect benchmark text in training documents and remove the contaminated spans or documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII
case, punctuation and whitespace. The hashes of all benchmark windows are broadcast, each task scans its documents
with a sliding window, and every hash match is verified word for word. The corpus is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    positions_in_runs,
    offsets_to_run_ids,
)
from trendboard.llm.selection import unpack_doc_struct
from trendboard.llm.tasks import as_bytes, broadcast_namedtuple, apply_text_udf
from trendboard.llm.words import PUNCTUATION_SEPARATORS, WordBatch, split_words
from trendboard.llm.workspace import materialize

# Bytes of benchmark text per broadcast; the index is about ten times as large. Larger benchmarks take multiple passes.
BENCHMARK_BYTES_PER_PASS = 16 << 20

_WORD = re.compile(rb"[^ ]+")
_SPAN = pa.struct({"first": pa.int64(), "end": pa.int64()})
_MATCHES = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(_SPAN), "item_ids": pa.list_(pa.string())}
)
_MATCHES_TYPE = (
    "n_words long, spans array<struct<first: long, end: long>>, item_ids array<string>"
)


class _WindowIndex(NamedTuple):
    """A hash index of benchmark windows. The n-th run of ``first_words`` holds the window starts for ``hashes[n]``."""

    hashes: pd.Index
    run_bounds: np.ndarray
    first_words: np.ndarray
    widths: np.ndarray
    item_ids: list[str | None]
    words: tuple

    def items_with(self, hash_idx: int, phrase: bytes) -> set[str | None]:
        """Return the ids of items with a window that has the hash at ``hash_idx`` and exactly matches ``phrase``."""
        words = WordBatch(*self.words)
        starts = self.first_words[
            self.run_bounds[hash_idx] : self.run_bounds[hash_idx + 1]
        ]
        item_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
        windows = words.phrases(starts, starts + self.widths[item_indices])
        return {
            self.item_ids[item_idx]
            for item_idx, window in zip(item_indices, windows)
            if window == phrase
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if
    it is shorter. A document word is matched if it lies within any occurrence of a window. ``spans`` lists the runs
    of matched words as word index ranges from ``first`` to ``end`` (exclusive), and ``item_ids`` lists the matching
    items as sorted strings. A document is contaminated if it has matches covering at least ``min_percent`` percent
    of its words.

    Null text is treated as empty in both inputs. Rows are evaluated independently, regardless of id. Duplicate item
    ids are listed once. Items with a null id still match words but are omitted from ``item_ids``.
    """
    scanned = _scan_documents(docs.select("doc_id", "text"), benchmark, window_words)
    is_contaminated = _is_contaminated(min_percent).alias("contaminated")
    return scanned.select(
        "doc.doc_id",
        "n_words",
        _matched_word_count().alias("n_hit"),
        "spans",
        "item_ids",
        is_contaminated,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return (
        _scan_documents(docs, benchmark, window_words)
        .where(~_is_contaminated(min_percent))
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove each matched span from ``text``, first word through last. All rows and other content are preserved."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    text = F.col("doc.text")
    has_match = F.size("spans") > 0
    cleaned = F.when(
        has_match,
        remove_spans_udf(as_bytes(F.when(has_match, text)), "spans").cast("string"),
    ).otherwise(text)
    return unpack_doc_struct(
        _scan_documents(docs, benchmark, window_words), text=cleaned
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each row as a ``doc`` struct, along with its ``n_words`` and the matched ``spans`` and ``item_ids``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), as_bytes(F.col("text")).alias("text")
    ).distinct()
    n_bytes = (
        items.agg(
            F.sum(F.length("text") + F.length(as_bytes(F.col("item_id"))))
        ).first()[0]
        or 0
    )
    n_passes = max(1, math.ceil(n_bytes / BENCHMARK_BYTES_PER_PASS))

    def find_matches(pass_idx: int) -> Column:
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        ).toArrow()
        index = broadcast_namedtuple(
            docs.sparkSession, _index_windows(pass_items, window_words)
        )
        return apply_text_udf(
            partial(_match_slice, index), F.col("doc.text"), _MATCHES_TYPE
        )

    scanned = (
        docs.select(F.struct("*").alias("doc"))
        .select("doc", find_matches(0).alias("new"))
        .select("doc", "new.*")
    )
    for pass_idx in range(1, n_passes):
        spans = _merge_spans(F.concat("spans", "new.spans")).alias("spans")
        item_ids = F.sort_array(F.array_union("item_ids", "new.item_ids")).alias(
            "item_ids"
        )
        scanned = (
            materialize(scanned)
            .withColumn("new", find_matches(pass_idx))
            .select("doc", "n_words", spans, item_ids)
        )
    return scanned


def _matched_word_count() -> Column:
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["first"],
    )


def _is_contaminated(min_percent: float) -> Column:
    return 100 * _matched_word_count() >= F.greatest(
        min_percent * F.col("n_words"), F.lit(1)
    )


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge overlapping or adjacent ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_span = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["first"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    hashes = word_hashes[: max(0, len(word_hashes) - width + 1)].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + len(hashes)]
    return hashes


def _index_windows(items: pa.Table, window_words: int) -> _WindowIndex:
    words = split_words(items["text"].to_pylist(), PUNCTUATION_SEPARATORS)
    n_words = np.diff(words.text_bounds)
    word_hashes = words.hashes()
    widths = np.minimum(n_words, window_words)
    offsets = sizes_to_offsets(np.where(n_words > 0, n_words - widths + 1, 0))
    item_indices = offsets_to_run_ids(offsets)
    starts = words.text_bounds[item_indices] + positions_in_runs(offsets)
    hashes = np.zeros(len(starts), np.uint64)
    for width in set(widths[widths > 0].tolist()):
        mask = widths[item_indices] == width
        hashes[mask] = _window_hashes(word_hashes, width)[starts[mask]]
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    starts_by_hash = starts[np.argsort(hashes)]
    item_ids = items["item_id"].to_pylist()
    return _WindowIndex(
        pd.Index(unique_hashes),
        sizes_to_offsets(counts),
        starts_by_hash,
        widths,
        item_ids,
        tuple(words),
    )


def _match_slice(
    shared_index: Callable[[], _WindowIndex], texts: list[bytes]
) -> pa.Array:
    index = shared_index()
    words = split_words(texts, PUNCTUATION_SEPARATORS)
    word_hashes = words.hashes()
    items_by_phrase = {}
    spans = defaultdict(list)
    phrases = defaultdict(set)
    for width in np.flatnonzero(np.bincount(index.widths[index.widths > 0])).tolist():
        hash_indices = index.hashes.get_indexer(_window_hashes(word_hashes, width))
        starts = np.flatnonzero(hash_indices >= 0)
        doc_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
        is_within_doc = starts + width <= words.text_bounds[doc_indices + 1]
        starts = starts[is_within_doc]
        doc_indices = doc_indices[is_within_doc]
        local_starts = (starts - words.text_bounds[doc_indices]).tolist()
        for doc_idx, local_start, start, phrase in zip(
            doc_indices.tolist(),
            local_starts,
            starts,
            words.phrases(starts, starts + width),
        ):
            if phrase not in items_by_phrase:
                items_by_phrase[phrase] = index.items_with(hash_indices[start], phrase)
            if items_by_phrase[phrase]:
                spans[doc_idx].append((local_start, local_start + width))
                phrases[doc_idx].add(phrase)
    matches = [
        (
            n_words,
            _group_window_runs(spans[doc_idx]),
            sorted(set().union(*map(items_by_phrase.get, phrases[doc_idx])) - {None}),
        )
        for doc_idx, n_words in enumerate(np.diff(words.text_bounds).tolist())
    ]
    return pa.array(matches, _MATCHES)


def _group_window_runs(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    runs = []
    for start, end in sorted(windows):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    word_bounds = [
        word.span() for word in _WORD.finditer(text.translate(PUNCTUATION_SEPARATORS))
    ]
    segment_starts = [0, *(word_bounds[span["end"] - 1][1] for span in spans)]
    segment_ends = [*(word_bounds[span["first"]][0] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(segment_starts, segment_ends))
