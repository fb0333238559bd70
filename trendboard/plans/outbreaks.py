"""Per-country outbreak analysis: growth, waves, alarms and infection estimates."""

from pyspark.sql import DataFrame, SparkSession

from trendboard.models.infections import back_project
from trendboard.models.phases import growth_phases
from trendboard.models.reproduction import estimate_reproduction
from trendboard.models.smoothing import smooth_cases
from trendboard.operators import growth
from trendboard.operators.gaps import fill_gaps
from trendboard.operators.trend import daily_trend
from trendboard.plans.reports import country_profile
from trendboard.plans.trends import moving_averages
from trendboard.sources.tables import read_reports, read_materialized_cases


def growth_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's exponential growth rate and doubling time as of every Sunday."""
    return growth.weekly_growth_rates(
        daily_trend(read_materialized_cases(spark, data_dir))
    )


def growth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least seven consecutive daily increases in a country's moving average."""
    return growth.rising_runs(daily_trend(read_materialized_cases(spark, data_dir)))


def wave_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's wave peaks and the number of days between them."""
    return growth.find_peaks(daily_trend(read_reports(spark, data_dir)))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's case-to-death lag in days and the fatality ratio at that lag."""
    return growth.best_death_lags(moving_averages(spark, data_dir))


def aligned_outbreak_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average quartiles across countries, aligned by days since each country's 100th case."""
    return growth.aligned_quartiles(daily_trend(read_reports(spark, data_dir)))


def cusum_outbreak_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms for countries whose cases persistently exceed their recent baseline."""
    return growth.cusum_alarms(fill_gaps(read_reports(spark, data_dir)))


def smoothed_level_and_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's exponentially smoothed case level and daily slope."""
    return smooth_cases(fill_gaps(read_materialized_cases(spark, data_dir)))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country's curve into phases of steady growth or decline."""
    return growth_phases(daily_trend(read_reports(spark, data_dir)))


def infection_back_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily infections by back-projecting cases over the infection-to-report delay."""
    return back_project(daily_trend(read_reports(spark, data_dir)))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's daily reproduction number with a 95% interval and shrinkage toward its continent."""
    return estimate_reproduction(
        read_reports(spark, data_dir), country_profile(spark, data_dir)
    )
