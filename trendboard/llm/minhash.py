"""Character shingling, MinHash LSH banding and Jaccard similarity for lines of text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from trendboard.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

_EMPTY_BIN = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH candidate generation for near-duplicate lines.

    With the defaults, the probability that a pair collides in at least one band is 0.998 at similarity 0.8,
    0.9999 at 0.85, and 0.001 at 0.2.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    n_bands: int = 20
    band_size: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.n_bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def shingles(
        self, lines: list[bytes], dtype: type = np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and each line's offsets into them. Short lines are padded to one shingle."""
        overlap = self.shingle_chars - 1
        multiplier = GOLDEN_GAMMA.astype(dtype)
        padded = [
            line.decode(errors="replace").ljust(self.shingle_chars, "\n")
            for line in lines
        ]
        chars = np.frombuffer(
            "".join([*padded, "\n" * overlap]).encode("utf-32-le"), "<u4"
        ).astype(dtype)
        n_chars = np.array([len(line) for line in padded], np.int64)
        hashes = chars[: len(chars) - overlap] * multiplier
        for shift in range(1, self.shingle_chars):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= multiplier
        is_within_line = np.ones(len(hashes), bool)
        is_within_line[
            np.cumsum(n_chars)[:, None] - np.arange(1, self.shingle_chars)
        ] = False
        return hashes[is_within_line], sizes_to_offsets(n_chars - overlap)

    def signatures(self, lines: list[bytes]) -> np.ndarray:
        """Return one MinHash signature per line, using one-permutation hashing so each shingle is hashed only once.

        Shingles are binned by hash, and each bin keeps its minimum. An empty bin copies the first non-empty bin in
        its own random probe sequence (Shrivastava, "Optimal Densification", 2017). 32-bit hashes are sufficient for
        candidate generation.
        """
        n_bins = self.n_bands * self.band_size
        hashes, bounds = self.shingles(lines, np.uint32)
        hashes ^= hashes >> 16
        hashes *= GOLDEN_GAMMA.astype(np.uint32)
        bins = np.repeat(np.arange(len(lines)) * n_bins, np.diff(bounds))
        bins += (hashes >> 16) * n_bins >> 16
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint32)
        np.minimum.at(min_hashes, bins, hashes)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bin_ids = empty_indices % n_bins
        for probe_offsets in self._steps_to_donors:
            if not len(empty_indices):
                break
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[bin_ids]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bin_ids = bin_ids[still_empty]
        return densified.reshape(len(lines), n_bins)

    def buckets(self, lines: list[bytes]) -> np.ndarray:
        """Return the LSH bucket keys, with one row per line and one column per band."""
        keys = mix64(np.arange(self.n_bands))
        for min_hashes in np.split(self.signatures(lines), self.band_size, axis=1):
            keys = mix64(keys + min_hashes)
        return keys

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two sorted shingle sets meets the threshold."""
        if min(len(left), len(right)) / max(len(left), len(right)) < self.threshold:
            return False
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        n_common = np.count_nonzero(merged[1:] == merged[:-1])
        return n_common / (len(merged) - n_common) >= self.threshold

    @cached_property
    def _steps_to_donors(self) -> np.ndarray:
        """Densification probe offsets: row i holds the offset from each bin to the bin it probes on attempt i."""
        n_bins = self.n_bands * self.band_size
        return np.argsort(
            mix64(np.arange(n_bins**2)).reshape(n_bins, n_bins), axis=0
        ) - np.arange(n_bins)


def unique_shingles(shingles: np.ndarray) -> np.ndarray:
    """Sort and deduplicate a non-empty array of shingles."""
    sorted_shingles = np.sort(shingles)
    is_first = np.ones(len(sorted_shingles), bool)
    np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_first[1:])
    return sorted_shingles[is_first]
