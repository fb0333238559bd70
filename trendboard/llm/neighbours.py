"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

The trees are built on a sample and broadcast, and every row is assigned to one leaf per tree. Each query selects
leaves to probe from a priority queue shared by all trees, is shuffled to those leaves, and is scored exactly against
their rows. The search width (the number of leaves probed) is calibrated so that a sample of the queries reaches the
target recall against brute force. Clustered data therefore gets a narrow search, and unclustered data a wide one.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendboard.llm.arrays import positions_in_runs, run_bounds
from trendboard.llm.forest import RandomProjectionForest, build_forest
from trendboard.llm.tasks import map_batches, map_groups, broadcast_namedtuple
from trendboard.llm.workspace import materialize

ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
SAMPLE_ROWS_PER_LEAF = 8

_PAIRS = "query_id long, vec_id long, score double"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Search:
    """Forest size and target recall.

    The trees are built on a sample of at most ``max_sample_values`` vector components, and each has about
    sqrt(row count) leaves. The search width is calibrated on at most ``n_trial_queries`` queries. Both samples are
    hash-based.
    """

    n_trees: int = 8
    recall: float = 0.97
    max_sample_values: int = 1 << 22
    n_trial_queries: int = 256

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_sample_values, self.n_trial_queries) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the recall above 0 and at most 1"
            )


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int = 5, config: Search = Search()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine similarity).

    Both inputs need an integer ``vec_id`` and an ``embedding``. Rows with the query's own id are excluded, ties are
    broken by the smaller id, and a query with fewer than ``k`` candidates gets all of them. Rows are skipped if their
    id is null, or their vector is null, is all zeros, contains a null or non-finite value, or does not have the most
    common dimension. For duplicate ids, the nearest row is used. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = rows.sparkSession
    rows, queries = _select_valid_vectors(rows), _select_valid_vectors(queries)
    dimension = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if dimension is None:
        return _select_top_k(spark.createDataFrame([], _PAIRS), k)
    rows, queries = (
        df.filter(F.size("vector") == dimension).distinct() for df in (rows, queries)
    )

    # Identical vectors tie, so only the first k + 1 duplicates can appear in any result.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows, queries = materialize(
        rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    ), materialize(queries)
    forest = _build_forest_from_sample(rows, dimension, config)
    trees = broadcast_namedtuple(spark, forest)
    index = rows.withColumn(
        "leaves", _leaf_ids_column(lambda vectors: list(trees().leaves(vectors)))
    )
    row_counts = _count_rows_per_leaf(index, forest)

    width = _calibrate_search_width(index, queries, forest, k, config)
    select_leaves = partial(
        _select_probe_leaves, trees, row_counts, width, config.n_trees * (k + 1)
    )
    probes = materialize(queries.withColumn("leaves", _leaf_ids_column(select_leaves)))
    block_counts = {
        "leaf": np.arange(forest.n_leaves),
        "n_row_blocks": -(-row_counts // ROWS_PER_BLOCK),
        "n_query_blocks": -(-_count_rows_per_leaf(probes, forest) // QUERIES_PER_BLOCK),
    }
    blocks = F.broadcast(
        spark.createDataFrame(pa.table(block_counts)).filter(
            F.col("n_query_blocks") > 0
        )
    )
    tiles = _replicate_to_tiles(index, blocks, is_query=False).union(
        _replicate_to_tiles(probes, blocks, is_query=True)
    )
    return _select_top_k(
        map_groups(
            tiles.repartition("tile"), "tile", partial(_rerank_tiles, k), _PAIRS
        ),
        k,
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _sample_by_hash(rows: DataFrame, n_rows: int) -> pa.RecordBatch | None:
    """Sample up to ``n_rows`` rows by hash. Pre-filtering avoids having every task send ``n_rows`` rows."""
    hash_fraction = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 52)) / (1 << 52)
    candidates = rows.filter(hash_fraction <= (2 * n_rows + 64) / max(rows.count(), 1))
    batches = (
        candidates.orderBy(hash_fraction)
        .limit(n_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    return batches[0] if batches and len(batches[0]) else None


def _build_forest_from_sample(
    rows: DataFrame, dimension: int, config: Search
) -> RandomProjectionForest:
    sample = _normalize_vectors(
        _sample_by_hash(rows, max(1, config.max_sample_values // dimension))["vector"]
    )
    n_leaves = min(math.sqrt(rows.count()), len(sample) / SAMPLE_ROWS_PER_LEAF)
    return build_forest(sample, config.n_trees, max(0, round(math.log2(n_leaves))))


def _calibrate_search_width(
    index: DataFrame,
    queries: DataFrame,
    forest: RandomProjectionForest,
    k: int,
    config: Search,
) -> int:
    """Return the number of leaves that a sample of the queries must probe to reach the target recall."""
    query_sample = _sample_by_hash(queries, config.n_trial_queries)
    if query_sample is None:
        return 0
    exact_pairs = map_batches(
        index.select("id", "vector"),
        lambda batch: _exact_knn(query_sample, batch, k),
        _PAIRS,
    )
    ground_truth = F.broadcast(_select_top_k(exact_pairs, k)).join(
        index, F.col("vec_id") == F.col("id")
    )
    neighbour_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaves")).collect()
    )
    required_widths = []
    for query_id, vector in zip(
        query_sample["id"].to_pylist(), _normalize_vectors(query_sample["vector"])
    ):
        remaining = [set(leaves) for leaves in neighbour_leaves.get(query_id, [])]
        for n_visited, leaf in enumerate(forest.visiting_order(vector), 1):
            if not remaining:
                break
            required_widths += [n_visited for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
    width = max(
        config.n_trees,
        int(np.quantile(required_widths or [0], config.recall, method="higher")),
    )
    recall = np.mean(np.array(required_widths or [0]) <= width)
    _log.info(
        "visiting %d of %d leaves finds %.3f of the trial queries' neighbours",
        width,
        forest.n_leaves,
        recall,
    )
    return width


def _select_probe_leaves(
    trees: Callable[[], RandomProjectionForest],
    row_counts: np.ndarray,
    width: int,
    min_entries: int,
    vectors: np.ndarray,
) -> list[list[int]]:
    """Return the non-empty leaves among each query's first ``width``, adding more until they hold ``min_entries``."""

    def select_leaves(vector: np.ndarray) -> Iterator[int]:
        n_entries = 0
        for n_visited, leaf in enumerate(trees().visiting_order(vector)):
            if n_visited >= width and n_entries >= min_entries:
                return
            if row_counts[leaf]:
                n_entries += row_counts[leaf]
                yield leaf

    return [list(select_leaves(vector)) for vector in vectors]


def _leaf_ids_column(assign_leaves: Callable[[np.ndarray], list]) -> Column:
    @F.arrow_udf("array<long>")
    def compute_leaf_ids(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_leaves(_normalize_vectors(vectors)), pa.list_(pa.int64())
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again in an inferred filter.
    return compute_leaf_ids.asNondeterministic()("vector")


def _count_rows_per_leaf(rows: DataFrame, forest: RandomProjectionForest) -> np.ndarray:
    counts = dict(
        rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()
    )
    return np.array([counts.get(leaf, 0) for leaf in range(forest.n_leaves)])


def _replicate_to_tiles(df: DataFrame, blocks: DataFrame, is_query: bool) -> DataFrame:
    """Hash each leaf's rows or queries into blocks and replicate them to one tile per (query block, row block) pair."""
    count_col, other_count_col = (
        ("n_query_blocks", "n_row_blocks")
        if is_query
        else ("n_row_blocks", "n_query_blocks")
    )
    exploded = df.select("id", "vector", F.explode("leaves").alias("leaf")).join(
        blocks, "leaf"
    )
    replicated = exploded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col(other_count_col) - 1))
    )
    block = F.pmod(F.xxhash64("id", "vector"), F.col(count_col))
    tile = (
        F.xxhash64("leaf", block, "other")
        if is_query
        else F.xxhash64("leaf", "other", block)
    )
    return replicated.select(
        tile.alias("tile"), F.lit(is_query).alias("is_query"), "id", "vector"
    )


def _rerank_tiles(
    k: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(bounds):
        tile = tiles[start:end]
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            yield from _exact_knn(tile.filter(is_query), tile.filter(~is_query), k)


def _exact_knn(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest rows by exact cosine similarity.

    A matrix product selects the candidates. Its rounding error depends on row position, so scores in or near the
    top ``k`` are recomputed pairwise to make identical vectors tie exactly.
    """
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_vectors = _normalize_vectors(queries["vector"])
    row_vectors = _normalize_vectors(rows["vector"])
    approx_scores = query_vectors @ row_vectors.T
    approx_scores[query_ids[:, None] == row_ids] = -np.inf
    top_n = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids))
    thresholds = np.maximum(
        np.partition(approx_scores, -top_n, axis=1)[:, -top_n] - 1e-12, -2
    )
    query_idx, row_idx = np.nonzero(approx_scores >= thresholds[:, None])
    if len(query_idx):
        chunks = np.array_split(
            np.arange(len(query_idx)), math.ceil(len(query_idx) / ROWS_PER_BLOCK)
        )
        scores = np.concatenate(
            [
                (query_vectors[query_idx[chunk]] * row_vectors[row_idx[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        top_idx = np.lexsort((row_ids[row_idx], -scores, query_idx))[
            positions_in_runs(run_bounds(query_idx)) < top_n
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "vec_id": row_ids[row_idx],
                "score": scores,
            }
        ).take(top_idx)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as L2-normalized float64 rows. Rows are rescaled first to avoid overflow when squaring."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return distinct_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
