"""Corpus-wide deduplication of exact and near-duplicate lines.

1. Identical lines are grouped into one node, which stores their first position and their MinHash LSH buckets.
2. Nodes that share a bucket are candidates. Line text is joined back only for these nodes.
3. Each candidate is compared with one pivot of its bucket by exact Jaccard similarity. This connects almost all
   members of a near-duplicate cluster of any size at linear cost.
4. If a bucket still spans several components, nodes outside its largest component are compared with every node in
   the bucket. The resulting components are the same as if every candidate pair had been verified.
5. The line with the earliest position in each connected component is retained.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.llm.arrays import mix64, positions_in_runs, run_bounds
from trendboard.llm.components import (
    LINKS,
    connected_components,
    replicate_to_tiles,
    with_component_min,
)
from trendboard.llm.minhash import MinHash, unique_shingles
from trendboard.llm.selection import document_key
from trendboard.llm.shards import PACKETS, map_shards, pack_by_shard, shard_count
from trendboard.llm.tasks import (
    encode_binary_runs,
    decode_binary_runs,
    map_batches,
    map_groups,
    apply_text_udf,
)
from trendboard.llm.workspace import Materializer, materialize, workspace
from trendboard.operators.joins import lookup_join

BLOCK_BYTES = 1 << 18
# Overhead added to every line's size, which also bounds the row count of a block of short lines.
BYTES_PER_LINE = 256
# Maximum members of a bucket that one batch sends to the unsalted shard. Must exceed two, so that a larger bucket
# is not mistaken for a pair.
MEMBERS_PER_BATCH = 4


def dedup_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), drop_emptied: bool = False
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``, keeping the first occurrence in the corpus.

    Lines are split on ``\\n`` and compared without normalization. Two lines are duplicates if a chain of similar
    lines connects them. Occurrences are ordered by ``doc_id`` (nulls first), then by line number. Blank lines and
    null or empty texts are always preserved. Rows with the same id and text are treated as one document and all get
    the same result. Other columns are unchanged. ``drop_emptied`` drops documents that had non-blank lines and lost
    all of them.
    """
    retained = _find_retained_lines(
        docs.select(document_key().alias("document"), "text"), minhash
    )
    line_numbers = retained["line_numbers"]
    joined = docs.join(retained, document_key() == retained["document"], "left")
    if drop_emptied:
        joined = joined.filter(
            line_numbers.isNotNull() | docs["text"].isNull() | _is_blank(docs["text"])
        )
    return joined.withColumn("text", _filter_lines(docs["text"], line_numbers)).drop(
        retained["document"], line_numbers
    )


def _find_retained_lines(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``line_numbers`` of the retained non-blank lines for each ``document`` that has any."""
    with workspace(texts.sparkSession) as store:
        nodes = store(_distinct_lines(texts, minhash))
        members = store(_find_candidate_buckets(nodes, minhash))
        lines = store(
            _join_line_text(
                nodes.join(members.select("node").distinct(), "node", "left_semi"),
                texts,
            )
        )

        initial_components = connected_components(
            _verify_candidates(_build_pivot_tiles(members), lines, minhash), store
        )
        missed_edges = _verify_candidates(
            _build_unresolved_tiles(members, lines, initial_components, store),
            lines,
            minhash,
        )
        components = connected_components(
            initial_components.toDF("a", "b").union(missed_edges), store
        )

        clustered = with_component_min(
            components.join(lines.select("node", "position"), "node"), "position", store
        )
        duplicates = clustered.filter(F.col("position") != F.col("least"))
        first_occurrences = nodes.join(duplicates, "node", "left_anti").select(
            "position.*"
        )
        return materialize(
            first_occurrences.groupBy("document").agg(
                F.collect_list("line_number").alias("line_numbers")
            )
        )


def _distinct_lines(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one ``node`` per distinct line (by 96-bit hash), with its first ``position`` and LSH ``buckets``."""

    def compute_buckets(lines: list[bytes]) -> pa.Array:
        return encode_binary_runs(
            minhash.buckets(lines).ravel(), np.arange(len(lines) + 1) * minhash.n_bands
        )

    line = F.col("line")
    return (
        texts.select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
        )
        .filter(~_is_blank(line))
        .select(
            F.xxhash64(line).alias("hash"),
            F.crc32(line.cast("binary")).alias("checksum"),
            F.struct("document", "line_number").alias("position"),
            apply_text_udf(compute_buckets, line, "binary").alias("buckets"),
        )
        .groupBy("hash", "checksum")
        .agg(F.min("position").alias("position"), F.first("buckets").alias("buckets"))
        .select(F.monotonically_increasing_id().alias("node"), "position", "buckets")
    )


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``bucket``, ``node``, ``pivot`` and ``is_pair`` for the members of every bucket with multiple nodes."""
    n_shards = shard_count(nodes.sparkSession, nodes.count() * minhash.n_bands)
    packets = map_batches(
        nodes.select("node", "buckets"),
        partial(_shard_bucket_members, n_shards),
        PACKETS,
    )
    return map_shards(
        packets,
        _drop_singleton_buckets,
        "bucket long, node long, pivot long, is_pair boolean",
    )


def _shard_bucket_members(
    n_shards: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Shard members by bucket. A hot bucket goes to a salted shard, with a few members copied to its unsalted shard."""
    buckets = decode_binary_runs(batch["buckets"], np.uint64)
    order = np.argsort(buckets)
    buckets, nodes = (
        buckets[order],
        batch["node"].to_numpy()[order // (len(buckets) // len(batch))],
    )
    bounds = run_bounds(buckets)
    sizes = np.diff(bounds)
    is_representative = positions_in_runs(bounds) < MEMBERS_PER_BATCH
    yield pack_by_shard(
        buckets[is_representative] % n_shards,
        buckets[is_representative],
        nodes[is_representative],
    )
    is_hot = np.repeat(sizes > MEMBERS_PER_BATCH, sizes)
    if is_hot.any():
        yield pack_by_shard(
            (buckets[is_hot] ^ mix64(nodes[:1])) % n_shards,
            buckets[is_hot],
            nodes[is_hot],
        )


def _drop_singleton_buckets(
    _shard: int, buckets: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    bounds = run_bounds(buckets)
    sizes = np.diff(bounds)
    is_shared = sizes > 1
    is_candidate = np.repeat(is_shared, sizes)
    return pa.record_batch(
        {
            "bucket": buckets[is_candidate].view(np.int64),
            "node": nodes[is_candidate],
            "pivot": np.repeat(
                np.minimum.reduceat(nodes, bounds[:-1])[is_shared], sizes[is_shared]
            ),
            "is_pair": np.repeat(sizes[is_shared] == 2, sizes[is_shared]),
        }
    )


def _join_line_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node``, ``position``, ``line`` and ``n_bytes`` once per node, even if its source row is duplicated."""
    nodes_by_doc = nodes.groupBy("position.document").agg(
        F.collect_list(F.struct("node", "position")).alias("wanted")
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda node: node.withField(
                "line", F.get(lines, node["position"]["line_number"])
            ),
        )

    return (
        texts.join(nodes_by_doc, "document")
        .select(F.inline(_apply_to_lines(F.col("text"), attach_text)))
        .distinct()
        .withColumns(
            {
                "line": F.col("line").cast("binary"),
                "n_bytes": F.octet_length("line") + BYTES_PER_LINE,
            }
        )
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each distinct (node, pivot) pair that shares a bucket."""
    pairs = (
        members.filter(F.col("node") != F.col("pivot"))
        .select("node", "pivot")
        .distinct()
    )
    endpoints = pairs.select(
        F.xxhash64("node", "pivot").alias("tile"),
        F.explode(F.array("node", "pivot")).alias("node"),
    )
    return endpoints.withColumns({"block": F.lit(0), "component": F.col("node")})


def _build_unresolved_tiles(
    members: DataFrame, lines: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Build tiles that pair each node outside its bucket's largest component with every other node in the bucket."""
    node_components = lines.join(components, "node", "left").select(
        "node", "n_bytes", F.coalesce("component", "node").alias("component")
    )
    labelled = store(
        members.filter(~F.col("is_pair"))
        .select("bucket", "node")
        .join(node_components, "node")
    )
    unresolved = store(
        labelled.groupBy("bucket", "component")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", "n_bytes").alias("largest"),
            F.max("n_bytes").alias("largest_bytes"),
            F.sum("n_bytes").alias("all_bytes"),
        )
        .filter(F.col("largest_bytes") < F.col("all_bytes"))
    )
    # Unless the whole bucket fits in one block, isolate the largest component in its own blocks, which do not need
    # to be compared with each other.
    isolated_bytes = F.when(
        F.col("all_bytes") > BLOCK_BYTES, F.col("largest_bytes")
    ).otherwise(0)
    is_isolated = (isolated_bytes > 0) & (F.col("component") == F.col("largest"))
    n_mixed = F.ceil((F.col("all_bytes") - isolated_bytes) / BLOCK_BYTES)
    n_isolated = F.ceil(isolated_bytes / BLOCK_BYTES)
    node_hash = F.xxhash64("node")
    block = F.when(is_isolated, n_mixed + F.pmod(node_hash, n_isolated)).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    n_paired_blocks = F.when(is_isolated, n_mixed).otherwise(n_mixed + n_isolated)
    return replicate_to_tiles(
        lookup_join(labelled, unresolved, ["bucket"], ["node"]),
        "bucket",
        block,
        n_paired_blocks,
    )


def _verify_candidates(
    tiles: DataFrame, lines: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components that have near-duplicate lines in the same tile.

    A hot bucket has a separate pivot in each salted shard, so no single node skews the join.
    """
    with_text = tiles.join(lines.select("node", "line"), "node").select(
        "tile", "block", "component", "line"
    )
    return map_groups(
        with_text.repartition("tile"), "tile", partial(_find_tile_edges, minhash), LINKS
    )


def _find_tile_edges(
    minhash: MinHash, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    shingles, line_bounds = minhash.shingles(
        tiles["line"].to_numpy(zero_copy_only=False)
    )
    shingle_sets = [
        unique_shingles(shingles[start:end])
        for start, end in pairwise(line_bounds.tolist())
    ]
    blocks, components = (
        tiles[name].to_numpy().tolist() for name in ("block", "component")
    )
    edges = [
        edge
        for start, end in pairwise(bounds.tolist())
        for edge in _find_spanning_edges(
            minhash, shingle_sets[start:end], blocks[start:end], components[start:end]
        )
    ]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"a": left, "b": right})


def _find_spanning_edges(
    minhash: MinHash,
    shingle_sets: list[np.ndarray],
    blocks: list[int],
    components: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components within a tile. In a two-block tile, only cross-block pairs are compared."""
    is_single_block = len(set(blocks)) == 1
    for i in range(len(shingle_sets)):
        for j in range(i):
            src, dst = components[i], components[j]
            should_compare = src != dst and (is_single_block or blocks[i] != blocks[j])
            if should_compare and minhash.are_alike(shingle_sets[i], shingle_sets[j]):
                yield src, dst
                components = [
                    dst if component == src else component for component in components
                ]


def _is_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) == ""


def _filter_lines(text: Column, line_numbers: Column) -> Column:
    """Keep only blank lines and the lines listed in ``line_numbers``, preserving their order."""

    def rebuild_text(lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
        )
        retained_indices = F.sort_array(
            F.coalesce(F.concat(blank_indices, line_numbers), blank_indices)
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    return _apply_to_lines(text, rebuild_text)


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines. Binding it to a lambda variable stops Spark from re-splitting per line."""
    return F.transform(F.array(F.split(text, "\n")), func)[0]
