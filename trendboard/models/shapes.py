"""K-means clustering and PCA of country curves, represented as vectors over the common date range."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.numbers import EPSILON, clamp_non_negative
from trendboard.operators.coverage import trim_to_common_days
from trendboard.operators.series import pack_filled, unpack_filled
from trendboard.operators.trend import daily_trend


def common_curves(reports: DataFrame, value: Column) -> DataFrame:
    """Return one ``curve`` per country: ``value`` evaluated on its trend for each common day from ``first_day``.

    The curves are materialized, so repeated reads are cheap.
    """
    packed = pack_filled(daily_trend(reports).withColumn("curve", value), "curve")
    return trim_to_common_days(packed, "curve").drop("last_day")


def curve_shapes(reports: DataFrame) -> DataFrame:
    """Return each country's moving averages on the common days as a unit ``shape`` vector, if any is positive."""
    curves = common_curves(reports, clamp_non_negative("mov_average")).filter(
        F.array_max("curve") > 0
    )
    vectors = curves.withColumn("curve", array_to_vector("curve"))
    return (
        Normalizer(inputCol="curve", outputCol="shape").transform(vectors).drop("curve")
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Run k-means on the shapes and return each country's ``cluster`` and ``distance`` to its centroid."""
    if shapes.isEmpty():
        return shapes.select(
            "country",
            F.lit(0).cast("long").alias("cluster"),
            F.lit(0.0).alias("distance"),
        )
    kmeans = KMeans(
        featuresCol="shape",
        predictionCol="cluster",
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=5e-3,
    )
    # The block solver fails if there are fewer distinct shapes than clusters.
    assigned = kmeans.setSolver("row").fit(shapes).transform(shapes)
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("shape"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        vector_to_array("shape"), "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "country", F.col("cluster").cast("long"), distance.alias("distance")
    )


def principal_patterns(shapes: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the leading principal components of the shapes, one row per component and common day.

    Only a days-by-days matrix is collected to the driver, regardless of the number of countries. Each component's
    sign is chosen so that its largest loading is positive. Components that explain no variance are dropped.
    """
    variance_ratios, loadings = _principal_components(shapes, n_components)
    components = pa.table(
        {
            "component": np.arange(1, len(variance_ratios) + 1),
            "explained_share": variance_ratios,
            "loading": pa.array(
                [row * np.sign(row[np.abs(row).argmax()]) for row in loadings],
                pa.list_(pa.float64()),
            ),
        }
    )
    first_day = shapes.agg(F.min("first_day")).scalar()
    return (
        unpack_filled(
            shapes.sparkSession.createDataFrame(components).withColumn(
                "first_day", first_day
            ),
            "loading",
        )
        .filter(F.col("explained_share") >= EPSILON)
        .select(
            "component", F.col("date_rep").alias("day"), "explained_share", "loading"
        )
    )


def _principal_components(
    shapes: DataFrame, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and loadings, or empty arrays if the total variance is negligible."""
    variances = (
        []
        if shapes.isEmpty()
        else shapes.agg(Summarizer.variance(F.col("shape"))).first()[0].toArray()
    )
    if sum(variances) <= EPSILON**2:
        return np.empty(0), np.empty((0, 0))
    model = PCA(k=min(n_components, len(variances)), inputCol="shape").fit(shapes)
    return model.explainedVariance.toArray(), model.pc.toArray().T
