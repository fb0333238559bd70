"""Machine learning models fitted across all countries' case curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendboard.functions.numbers import zero_if_null
from trendboard.models.forecast import backtest_forecast, backtest_surges
from trendboard.models.imputation import impute_cases
from trendboard.models.neighbors import find_nearest_neighbors
from trendboard.models.shapes import (
    cluster_shapes,
    common_curves,
    curve_shapes,
    principal_patterns,
)
from trendboard.operators.trend import daily_trend
from trendboard.sources.tables import read_reports


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest week-ahead forecasts of the seven-day average against actuals over the last twelve weeks."""
    return backtest_forecast(daily_trend(read_reports(spark, data_dir)))


def surge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predicted probability that an average grows 50% in two weeks, over the last twelve weeks."""
    return backtest_surges(daily_trend(read_reports(spark, data_dir)))


def learned_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing case counts, holding out the 10th and 20th of each month for evaluation."""
    return impute_cases(
        read_reports(spark, data_dir), held_out=F.day("date_rep").isin(10, 20)
    )


def similar_curve_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbors by curve correlation."""
    return find_nearest_neighbors(
        common_curves(read_reports(spark, data_dir), zero_if_null("mov_average"))
    )


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into six clusters by curve shape, independent of scale."""
    return cluster_shapes(curve_shapes(read_reports(spark, data_dir)))


def curve_principal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three principal components that explain the most variance across countries' curves."""
    return principal_patterns(curve_shapes(read_reports(spark, data_dir)))
