"""Hashing and offset utilities for ragged arrays, stored as variable-length runs in flat numpy arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys. The array must be non-empty."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to 64-bit integers. Distinct inputs never collide."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def pack_span_prefixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Pack up to the first eight bytes of each span of ``data`` into one integer."""
    overlapping_words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    return overlapping_words[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span of ``data``."""
    hashes = mix64(
        pack_span_prefixes(data, starts, lengths) ^ mix64(np.array([seed << 32]))
    )
    long_span_ids = np.flatnonzero(lengths > 8)
    if len(long_span_ids):
        run_offsets = sizes_to_offsets((lengths[long_span_ids] - 1) // 8)
        span_ids = long_span_ids[offsets_to_run_ids(run_offsets)]
        byte_offsets = 8 * (positions_in_runs(run_offsets) + 1)
        chunks = pack_span_prefixes(
            data, starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
        )
        hashes[long_span_ids] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets + (seed << 32))), run_offsets[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64))
