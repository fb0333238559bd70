"""Distributed union-find, and tiling to split the search for edges in skewed buckets across tasks."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.llm.arrays import mix64
from trendboard.llm.workspace import Materializer
from trendboard.operators.joins import lookup_join

LINKS = "a long, b long"
LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, store: Materializer, level: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges (``a``, ``b``), ignoring self-loops.

    A component is identified by one of its nodes. Each task runs union-find on a bounded partition of the edges.
    Each node is then attached to its best-ranked root across tasks, nodes with the same root are contracted, and
    the contracted graph is solved recursively. Ranks are rehashed at each level, so even a long chain shrinks by a
    constant factor per level.
    """
    edges = store(edges.filter(F.col("a") != F.col("b")))
    n_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    trees = edges.repartition(n_tasks).mapInArrow(
        partial(_local_union_find, level), "node long, root long, rank long"
    )
    if n_tasks == 1:
        return store(trees.select("node", F.col("root").alias("component")))

    with_parent = store(
        trees.withColumn(
            "parent", F.min_by("root", "rank").over(Window.partitionBy("node"))
        )
    )
    parents = store(with_parent.select("node", "parent").distinct())
    contracted = (
        with_parent.select("root", "parent")
        .distinct()
        .toDF("root", "a")
        .join(parents.toDF("root", "b"), "root")
    )
    components = connected_components(
        contracted.select("a", "b").distinct(), store, level + 1
    ).toDF("parent", "component")
    resolved = lookup_join(parents, components, ["parent"], ["node"], "left")
    return store(
        resolved.select("node", F.coalesce("component", "parent").alias("component"))
    )


def with_component_min(
    members: DataFrame, value: str, store: Materializer
) -> DataFrame:
    """Add ``least``, the minimum of ``value`` within each ``node``'s ``component``. Handles components of any size."""
    component_mins = store(
        members.groupBy("component").agg(F.min(value).alias("least"))
    )
    return lookup_join(members, component_mins, ["component"], ["node"])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair of elements in place. ``roots`` maps each element to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def replicate_to_tiles(
    members: DataFrame, bucket: str, block: Column, n_partners: Column
) -> DataFrame:
    """Add ``block`` and ``tile``, replicating each row to pair its block with the bucket's first ``n_partners`` blocks.

    A tile contains a pair of blocks, or one block paired with itself, so no task has to load a whole bucket.
    """
    replicated = members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    tile = F.xxhash64(
        bucket, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return replicated.withColumn("tile", tile).drop("partner")


def _local_union_find(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
        for batch in batches
    ]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        ranks, first_indices, inverse = np.unique(
            mix64(endpoints + level).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(ranks))
        union_sets(roots, inverse[::2], inverse[1::2])
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )
