"""Detect near-duplicate documents with SimHash, using a grid index over per-segment bit counts.

A 64-bit fingerprint is split into 32 segments and mapped to a point whose coordinates are the segments' bit
counts. Flipping one bit changes one coordinate by one, so the Manhattan distance between two points never exceeds
the Hamming distance between their fingerprints. A range join on the points therefore finds every near-duplicate
pair, and the candidates are then verified against the fingerprints. Segments are two bits wide because the counts
of wider segments concentrate around their mean and have poor selectivity.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import sizes_to_offsets, positions_in_runs
from trendboard.llm.components import (
    LINKS,
    connected_components,
    replicate_to_tiles,
    union_sets,
    with_component_min,
)
from trendboard.llm.selection import document_key, select_one_row_per_key, exclude_keys
from trendboard.llm.tasks import map_groups, apply_text_udf
from trendboard.llm.words import WHITESPACE_SEPARATORS, split_words
from trendboard.llm.workspace import Materializer, materialize, workspace
from trendboard.operators.joins import lookup_join

HASH_SEED = 42
N_SEGMENTS = 32
POINTS_PER_BLOCK = 1024
# Cost of shuffling one additional point, measured in comparisons within a cell.
COMPARISONS_PER_SHUFFLED_POINT = 200

_LOW_BIT_OF_SEGMENTS = 0x5555555555555555
_CHANCE_OF_EQUAL_COUNTS = 3 / 8


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id``, the minimum id in the row's connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null texts and texts without words
    have fingerprint zero and are matched like any other. There is one output row per input row, including
    duplicates. Rows with null ids are matched but ignored for the minimum, so ``component_id`` is null if all ids
    in the component are null. Other columns are ignored.
    """
    return _with_group_min_key(
        docs, F.col("doc_id"), shingle_words, max_distance
    ).select(
        F.col("key").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.coalesce("least", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, preserving all columns.

    The row with the lowest id is kept, nulls last. Ties are broken by hash, and identical rows are kept only once.
    Unrelated texts that share an id or have a null id do not affect each other.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), document_key().alias("document")
    )
    is_min_key = F.col("key") == F.col("least")
    clustered = _with_group_min_key(docs, key, shingle_words, max_distance).filter(
        F.col("least").isNotNull()
    )
    duplicates = materialize(
        clustered.groupBy("key", "least")
        .count()
        .filter(~is_min_key | (F.col("count") > 1))
    )
    return exclude_keys(docs, key, duplicates).union(
        select_one_row_per_key(docs, key, duplicates.filter(is_min_key))
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    Repeated shingles count each time. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text without words has fingerprint zero.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), text, "long")


def segment_counts(fingerprints: Column) -> Column:
    """Pack the bit counts of all segments into one long, each encoded in unary as 00, 01 or 11.

    With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low, high = (
        bits.bitwiseAND(_LOW_BIT_OF_SEGMENTS)
        for bits in (fingerprints, F.shiftright(fingerprints, 1))
    )
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Build a coordinate bitmask per grid, such that points within range share a cell in at least one grid.

    Coordinates are assigned to groups round-robin. Points within range differ in at most ``max_distance`` groups, so
    there is one grid for each way of omitting that many groups. More groups produce more grids with sparser cells.
    The group count is chosen to minimize the estimated cost for ``n_points`` and does not affect which pairs match.
    """

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * _CHANCE_OF_EQUAL_COUNTS ** (
            N_SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            COMPARISONS_PER_SHUFFLED_POINT + points_per_cell / 2
        )

    n_groups = min(
        range(min(max_distance + 2, N_SEGMENTS), N_SEGMENTS + 1), key=estimate_cost
    )
    groups = [
        sum(0b11 << 2 * segment for segment in range(start, N_SEGMENTS, n_groups))
        for start in range(n_groups)
    ]
    masks = [sum(subset) for subset in combinations(groups, n_groups - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, store: Materializer
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node`` with the same connectivity as all matching pairs.

    Skewed cells are split into blocks, which are paired up in tiles. Each tile emits a spanning forest rather than
    every pair.
    """
    grids = F.explode(
        F.lit(build_grid_masks(fingerprints.count(), max_distance)).cast("array<long>")
    )
    points = fingerprints.select(
        "node", segment_counts(F.col("node")).alias("point"), grids.alias("grid")
    )
    cells = points.select(
        "node",
        "point",
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell"),
    )
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / POINTS_PER_BLOCK).alias("n_blocks")
    )
    joined = lookup_join(
        cells,
        store(block_counts.filter(F.col("n_blocks") > 1)),
        ["cell"],
        ["node"],
        "left",
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tiles = replicate_to_tiles(
        joined, "cell", F.pmod(F.xxhash64("node"), n_blocks), n_blocks
    ).select("tile", "node", "point")
    return map_groups(
        tiles.repartition("tile"),
        "tile",
        partial(_find_tile_edges, max_distance),
        LINKS,
    )


def _with_group_min_key(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and minimum group key (``least``, null for singletons)."""
    if shingle_words < 1 or not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {N_SEGMENTS - 1}"
        )
    fingerprints = materialize(
        docs.select(
            key.alias("key"), fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    with workspace(docs.sparkSession) as store:
        nodes = store(
            fingerprints.groupBy("node").agg(
                F.min("key").alias("first"), F.count("*").alias("copies")
            )
        )
        components = connected_components(
            find_near_duplicate_edges(nodes, max_distance, store), store
        )
        clustered = store(
            nodes.join(components, "node", "left")
            .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
            .withColumn("component", F.coalesce("component", "node"))
        )
        min_keys = materialize(
            with_component_min(clustered, "first", store).select("node", "least")
        )
    return lookup_join(fingerprints, min_keys, ["node"], ["key"], "left")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    words = split_words(texts, WHITESPACE_SEPARATORS)
    nonempty_rows = np.flatnonzero(np.diff(words.text_bounds))
    n_words = np.diff(words.text_bounds)[nonempty_rows]
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    bounds = sizes_to_offsets(n_shingles)
    starts = np.repeat(
        words.text_bounds[nonempty_rows], n_shingles
    ) + positions_in_runs(bounds)
    shingles = words.phrases(
        starts, starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes.view(np.int64) >> bit) & 1, bounds[:-1])
        fingerprints[nonempty_rows] |= (2 * bit_counts > n_shingles).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)


def _find_tile_edges(
    max_distance: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Find edges by comparing each row with the rows at offsets 1, 2, ... in its tile, vectorized across tiles."""
    fingerprints, points = (
        tiles[name].to_numpy().view(np.uint64) for name in ("node", "point")
    )
    rows = np.arange(len(fingerprints))
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    roots, left = rows.copy(), rows
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        in_range = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        verified = in_range[
            np.bitwise_count(fingerprints[in_range] ^ fingerprints[in_range + offset])
            <= max_distance
        ]
        union_sets(roots, verified, verified + offset)
    nodes = fingerprints.view(np.int64)
    is_non_root = roots != rows
    yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
