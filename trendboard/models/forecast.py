"""Backtests of two models trained across all countries: a forecast of next week's average and a surge classifier.

Both avoid look-ahead leakage. A gap-filled day depends on the next report, so examples are taken only on
days with an actual report, when all earlier values are final. An example is used for training only if its
label also comes from an actual report on or before the cutoff.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import (
    clamp_non_negative,
    round_for_comparison,
    zero_if_null,
)
from trendboard.models.linear import fit_linear, fit_logistic
from trendboard.operators.trend import AVERAGE_DAYS
from trendboard.storage.scratch import materialize_and_measure

BACKTEST_DAYS = 84
MAX_LOG_CHANGE = 5.0
_LOOKBACKS = (3, 7, 14, 21, 28)


def backtest_forecast(
    trend: DataFrame, horizon: int = 7, backtest_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Forecast the moving average ``horizon`` days after each report in the last ``backtest_days``."""
    train_df, test_df, features = _train_test_split(
        trend, horizon, backtest_days, F.lit(True)
    )
    log_level = _log1p_non_negative("mov_average")
    log_change = _clip(
        fit_linear(
            train_df, features, _log1p_non_negative("later_average") - log_level
        ),
        MAX_LOG_CHANGE,
    )
    return test_df.select(
        "country",
        F.col("date_rep").alias("origin_day"),
        F.col("mov_average").alias("current_average"),
        F.col("later_average").alias("actual_average"),
        clamp_non_negative(F.expm1(log_level + log_change)).alias("predicted_average"),
    )


def backtest_surges(
    trend: DataFrame,
    horizon: int = 14,
    factor: float = 1.5,
    min_average: float = 10,
    backtest_days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Predict the probability that the average grows by ``factor``, for each report in the last ``backtest_days``."""
    train_df, test_df, features = _train_test_split(
        trend,
        horizon,
        backtest_days,
        round_for_comparison("mov_average") >= min_average,
    )
    surged = round_for_comparison("later_average") >= round_for_comparison(
        factor * F.col("mov_average")
    )
    probability = fit_logistic(train_df, features, surged)
    return test_df.select(
        "country",
        F.col("date_rep").alias("day"),
        surged.alias("surged"),
        probability.alias("probability"),
    )


def _train_test_split(
    trend: DataFrame, horizon: int, backtest_days: int, is_eligible: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split the examples by date and return the training set, the test set and the feature names."""
    date_window = date_ordered_window()
    day = F.col("date_rep")
    features_df, features = _with_features(trend)
    lead_columns = {
        "later_average": F.lead("mov_average", horizon).over(date_window),
        "later_is_filled": F.lead("is_filled", horizon).over(date_window),
    }
    is_example = (
        is_eligible
        & F.col("mov_average").isNotNull()
        & F.col("later_average").isNotNull()
    )
    # The last reports of each series have no label, but are materialized too because they determine the cutoff.
    candidates = features_df.withColumns(lead_columns).filter(
        ~F.col("is_filled") & (is_example | F.col("later_is_filled").isNull())
    )
    materialized, metrics = materialize_and_measure(
        candidates.select("country", day, "mov_average", *lead_columns, *features),
        last_day=zero_if_null(F.unix_date(F.max(day))),
    )
    cutoff = F.date_from_unix_date(F.lit(metrics["last_day"] - backtest_days))
    examples = materialized.filter(is_example)
    is_label_known = (day <= F.date_sub(cutoff, horizon)) & ~F.col("later_is_filled")
    return examples.filter(is_label_known), examples.filter(day >= cutoff), features


def _with_features(trend: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add daily features for recent growth, weekly variability, the fraction of gap-filled days and case volume."""
    date_window = date_ordered_window()
    log_level = F.col("level")
    week_window = date_window.rowsBetween(1 - AVERAGE_DAYS, 0)
    weekly_features = {
        "lumpiness": zero_if_null(log_level - F.avg("log_cases").over(week_window)),
        "peakedness": zero_if_null(F.max("log_cases").over(week_window) - log_level),
        "filled_share": F.avg(F.col("is_filled").cast("double")).over(week_window),
    }
    base_features = {
        **weekly_features,
        **{
            f"growth_{days}": zero_if_null(
                log_level - F.lag(log_level, days).over(date_window)
            )
            for days in _LOOKBACKS
        },
        "smallness": F.exp(-log_level),
    }
    # Steady growth tends to persist, while spikes and fluctuations in small counts tend to revert.
    derived_features = {
        **{
            f"earlier_{name}": F.lag(name, AVERAGE_DAYS, 0.0).over(date_window)
            for name in weekly_features
        },
        **{
            f"steady_{days}": _clip(F.col(f"growth_{days}"), days / 14)
            for days in _LOOKBACKS
        },
        **{
            f"small_growth_{days}": F.col(f"growth_{days}") * F.col("smallness")
            for days in (7, 14, 28)
        },
    }
    log_scaled = trend.withColumns(
        {
            "level": _log1p_non_negative("mov_average"),
            "log_cases": _log1p_non_negative("cases"),
        }
    )
    return log_scaled.withColumns(base_features).withColumns(derived_features), [
        *base_features,
        *derived_features,
    ]


def _log1p_non_negative(column_name: str) -> Column:
    return F.when(
        F.col(column_name).isNotNull(), F.log1p(clamp_non_negative(column_name))
    )


def _clip(value: Column, bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))
