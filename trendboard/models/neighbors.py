"""Approximate nearest-neighbor search for the countries with the most correlated curves.

Each random projection tree sorts the curves by a hash of 62 random hyperplanes, one per level, and is split into leaves
of bounded size. The leaf count scales with the data, and no task or process holds a whole tree. The leaf size is tuned
by brute-force search on a sample. Only then are the curves shuffled, once per tree and as int16 sketches, so larger
leaves cost CPU but no extra disk. Each curve's top candidates are re-ranked by exact correlation.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendboard.functions.numbers import round_for_comparison
from trendboard.functions.parsing import with_pushdown_barrier
from trendboard.operators.ordering import with_row_numbers
from trendboard.storage.scratch import materialize

LEAF_SIZE = 64
FIRST_TREES = 12
# Maximum values (curves x days) per leaf. If recall is still too low at this size, trees are added instead.
MAX_LEAF_VALUES = 20_000_000
# The sample is only used to tune the search: to generate the hyperplanes and estimate recall.
SAMPLE_SIZE = 512
MAIN_VARIANCE = 0.995

_LEVELS = 62
_SKETCH_SCALE = np.iinfo(np.int16).max
# Quantisation error in the dot product of two sketches is about 1e-5, so closer estimates may be misordered.
_SKETCH_MARGIN = 1e-4
_ROWS_AT_ONCE = 128
_PAIRS = "country string, neighbor string, correlation double"

log = logging.getLogger(__name__)


def find_nearest_neighbors(
    curves: DataFrame, k: int = 5, tolerance: float = 0.01, target_recall: float = 0.96
) -> DataFrame:
    """Return the top ``k`` neighbors of each non-constant curve by Pearson ``correlation``.

    Correlations are exact. The leaf size, then the tree count, is doubled until ``target_recall`` of the sample's
    results are within ``tolerance`` of the true correlation at their rank. ``curves`` is read several times.
    """
    is_non_constant = round_for_comparison(F.array_min("curve")) < round_for_comparison(
        F.array_max("curve")
    )
    curves = curves.select("country", "curve")
    non_constant_curves = curves.withColumn(
        "curve", with_pushdown_barrier(F.col("curve"))
    ).where(is_non_constant)
    sketches = materialize(
        non_constant_curves.select(
            "country", F.pandas_udf(_quantise, "binary")("curve").alias("sketch")
        )
    )
    n_curves = sketches.count()
    if n_curves < 2:
        return _top_k_neighbors(curves.sparkSession.createDataFrame([], _PAIRS), k)

    sample = _dequantise(_sample_curves(sketches, n_curves)["sketch"])
    n_trees = FIRST_TREES
    leaf_size = max(LEAF_SIZE, 2 * k + 2)
    n_leaves = math.ceil(n_curves / leaf_size)
    n_sizes = max(
        1, min(2 * n_leaves - 1, MAX_LEAF_VALUES // (leaf_size * sample.shape[1]))
    ).bit_length()
    while True:
        indexed = materialize(_assign_leaves(sketches, sample, n_trees, n_leaves))
        for n_doublings, recall in enumerate(
            _estimate_recall(
                indexed, _sample_curves(indexed, n_curves), n_sizes, k, tolerance
            )
        ):
            n_comparisons = n_trees * leaf_size * 2**n_doublings
            log.info(
                "%d comparisons per curve, of %d, fill %.3f of the places",
                n_comparisons,
                n_curves,
                recall,
            )
            if recall >= target_recall:
                return materialize(
                    _top_k_neighbors(
                        _with_exact_correlations(
                            _candidate_pairs(indexed, n_doublings, k), curves
                        ),
                        k,
                    )
                )
        n_trees *= 2


def _standardise(curves: pd.Series) -> np.ndarray:
    """Scale each curve to zero mean and unit L2 norm, so that dot products equal correlations."""
    matrix = np.stack(curves)
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _quantise(curves: pd.Series) -> pd.Series:
    """Standardise the curves and encode them as bytes, with one int16 per day."""
    return pd.Series(
        [
            row.tobytes()
            for row in np.rint(_standardise(curves) * _SKETCH_SCALE).astype("<i2")
        ]
    )


def _dequantise(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<i2").reshape(
        len(sketches), -1
    ) / np.float32(_SKETCH_SCALE)


def _sample_curves(sketches: DataFrame, n_curves: int) -> pd.DataFrame:
    """Collect a deterministic sample of up to ``SAMPLE_SIZE`` rows, selected by hashing the country."""
    hash_bucket = F.pmod(F.xxhash64("country"), F.lit(n_curves))
    return (
        sketches.where(hash_bucket < 2 * SAMPLE_SIZE)
        .orderBy(hash_bucket, "country")
        .limit(SAMPLE_SIZE)
        .toArrow()
        .to_pandas()
    )


def _pca_project(sample: np.ndarray) -> np.ndarray:
    """Project the centred curves onto the fewest components that explain ``MAIN_VARIANCE`` of the variance."""
    centred = sample - sample.mean(axis=0, dtype=float)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    cumulative_variance = np.cumsum(singular_values**2)
    top_components = components[
        : np.searchsorted(cumulative_variance, MAIN_VARIANCE * cumulative_variance[-1])
        + 1
    ]
    return centred @ top_components.T @ top_components


def _assign_leaves(
    sketches: DataFrame, sample: np.ndarray, n_trees: int, n_leaves: int
) -> DataFrame:
    """Add ``leaves``, the curve's leaf ID in each tree. Ties are broken by hash, so identical curves cause no skew.

    Leaf IDs follow the tree's sort order, so shifting them right by one bit merges adjacent pairs of leaves.
    """
    rng = np.random.default_rng(0)
    n_planes = n_trees * _LEVELS
    normals = _pca_project(sample).T @ rng.standard_normal((len(sample), n_planes))
    offsets = np.array(
        [
            np.quantile(projections, rng.uniform(0.25, 0.75))
            for projections in (sample @ normals).T
        ]
    )

    @F.pandas_udf("array<bigint>")
    def encode_paths(values: pd.Series) -> pd.Series:
        matrix = _dequantise(values).astype(float)
        bit_weights = 1 << np.arange(_LEVELS)
        path_bits = (
            matrix @ normals[:, planes] > offsets[planes]
            for planes in np.split(np.arange(n_planes), n_trees)
        )
        # Decode as a Gray code so that paths adjacent in sort order differ in few bits.
        codes = [
            np.logical_xor.accumulate(is_above, axis=1) @ bit_weights
            for is_above in path_bits
        ]
        return pd.Series(list(np.column_stack(codes)))

    paths = sketches.select(
        "country", F.posexplode(encode_paths("sketch")).alias("tree", "path")
    )
    ordered = with_row_numbers(paths, ["tree"], ["path", F.xxhash64("country", "tree")])
    leaf = F.floor((F.col("position") - 1) * n_leaves / F.col("group_size")).cast("int")
    leaves = F.sort_array(F.collect_list(F.struct("tree", leaf.alias("leaf"))))["leaf"]
    return sketches.join(
        ordered.groupBy("country").agg(leaves.alias("leaves")), "country"
    )


def _estimate_recall(
    indexed: DataFrame, queries: pd.DataFrame, n_sizes: int, k: int, tolerance: float
) -> np.ndarray:
    """Estimate the queries' recall@k, within ``tolerance``, after doubling the leaf size 0, 1, 2, ... times."""
    countries = pd.Index(queries["country"])
    sample = _dequantise(queries["sketch"])
    query_leaves = np.stack(queries["leaves"])
    # The last radius covers all leaves, which gives the brute-force ground truth.
    radii = [
        *(2**n_doublings for n_doublings in range(n_sizes)),
        np.iinfo(np.int32).max,
    ]
    shape = (len(radii), len(sample), k)

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_scores = np.full(shape, -np.inf, np.float32)
        for batch in batches:
            matrix = _dequantise(batch["sketch"])
            leaves = np.stack(batch["leaves"], axis=1)
            self_indices = countries.get_indexer(batch["country"])
            for rows in _batch_indices(len(sample)):
                scores = np.where(
                    rows[:, None] == self_indices, -np.inf, sample[rows] @ matrix.T
                )
                xor_distances = np.full(scores.shape, radii[-1], np.int32)
                for query_leaf_ids, batch_leaf_ids in zip(query_leaves[rows].T, leaves):
                    np.minimum(
                        xor_distances,
                        query_leaf_ids[:, None] ^ batch_leaf_ids,
                        out=xor_distances,
                    )
                for running_top_k, radius in zip(top_scores, radii):
                    candidate_scores = np.where(xor_distances < radius, scores, -np.inf)
                    running_top_k[rows] = _pop_top_k(
                        np.hstack([running_top_k[rows], candidate_scores]), k
                    )[1]
        yield pd.DataFrame(
            {"trial": np.arange(top_scores.size) // k, "estimate": top_scores.ravel()}
        )

    rank = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("estimate")))
    trials = indexed.mapInPandas(
        search_partition, "trial bigint, estimate float"
    ).withColumn("place", rank)
    top_k = (
        trials.where(F.col("place") <= k)
        .toArrow()
        .to_pandas()
        .sort_values(["trial", "place"])
    )
    *retrieved, ground_truth = top_k["estimate"].to_numpy().reshape(shape)
    return (np.array(retrieved) >= ground_truth - tolerance)[
        :, np.isfinite(ground_truth)
    ].mean(axis=1)


def _candidate_pairs(indexed: DataFrame, n_doublings: int, k: int) -> DataFrame:
    """Return each curve's top ``k`` candidates from its leaves, plus up to ``2 * k`` ties within ``_SKETCH_MARGIN``."""

    def search_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        leaf = leaf.sort_values("country")
        countries = leaf["country"].to_numpy()
        matrix = _dequantise(leaf["sketch"])
        batch_results = []
        for rows in _batch_indices(len(countries)):
            similarities = matrix[rows] @ matrix.T
            similarities[np.arange(len(rows)), rows] = -np.inf
            batch_results.append(_pop_top_k(similarities, 3 * k))
        neighbors, scores = map(np.vstack, zip(*batch_results))
        selected = np.nonzero(scores > scores[:, [k - 1]] - _SKETCH_MARGIN)
        pairs = {
            "country": countries[selected[0]],
            "neighbor": countries[neighbors[selected]],
            "correlation": scores[selected],
        }
        return pd.DataFrame(pairs)

    exploded = indexed.select(
        "country", "sketch", F.posexplode("leaves").alias("tree", "leaf")
    )
    leaves = exploded.withColumn("leaf", F.shiftright("leaf", n_doublings)).groupBy(
        "tree", "leaf"
    )
    kth_correlation = F.nth_value("correlation", k).over(_correlation_window())
    is_close = F.coalesce(
        F.col("correlation") > kth_correlation - _SKETCH_MARGIN, F.lit(True)
    )
    candidates = _top_k_neighbors(
        leaves.applyInPandas(search_leaf, _PAIRS), 3 * k
    ).withColumn("is_close", is_close)
    return candidates.where("is_close").select("country", "neighbor")


def _batch_indices(n_rows: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_rows), math.ceil(n_rows / _ROWS_AT_ONCE))


def _pop_top_k(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pop each row's ``k`` largest entries in place. Return their column indices and values, padded with ``-inf``."""
    rows = np.arange(len(matrix))
    columns = []
    values = []
    for _ in range(k):
        columns.append(matrix.argmax(axis=1))
        values.append(matrix[rows, columns[-1]])
        matrix[rows, columns[-1]] = -np.inf
    return np.column_stack(columns), np.column_stack(values)


def _with_exact_correlations(candidates: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact correlation. Pairs must share a leaf, so there are no hot join keys."""

    @F.pandas_udf("double")
    def correlate(left: pd.Series, right: pd.Series) -> pd.Series:
        products = (
            _standardise(left.iloc[rows]) * _standardise(right.iloc[rows])
            for rows in _batch_indices(len(left))
        )
        return pd.Series(
            np.clip(np.concatenate([block.sum(axis=1) for block in products]), -1, 1)
        )

    pairs = candidates.join(curves, "country").join(
        curves.toDF("neighbor", "other"), "neighbor"
    )
    return pairs.select(
        "country", "neighbor", correlate("curve", "other").alias("correlation")
    )


def _correlation_window() -> WindowSpec:
    return Window.partitionBy("country").orderBy(F.desc("correlation"), "neighbor")


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    by_country = pairs.repartition("country")
    deduplicated = by_country.groupBy("country", "neighbor").agg(
        F.max("correlation").alias("correlation")
    )
    ranked = deduplicated.withColumn(
        "rank", F.row_number().over(_correlation_window())
    ).where(F.col("rank") <= k)
    return ranked.select(
        "country", F.col("rank").cast("long"), "neighbor", "correlation"
    )
