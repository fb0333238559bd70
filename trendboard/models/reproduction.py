"""Estimation of the daily reproduction number R per country, with continent-level priors.

Following Cori et al. (2013), a week's cases are R times the week's infection pressure (past cases
weighted by the serial interval), so a gamma prior gives a gamma posterior. Here the prior is fitted
to the continent's countries on the same day, and each country's weekly likelihood is downweighted
for missing reports and overdispersion.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import clamp_non_negative, zero_if_null, safe_divide
from trendboard.operators.joins import lookup_join
from trendboard.operators.profiles import with_profile
from trendboard.operators.quality import redistribute_cases
from trendboard.storage.scratch import materialize

WINDOW_DAYS = 7
MAX_INTERVAL_DAYS = 14
VAGUE_PRIOR_VARIANCE = 1.0
MIN_VARIANCE = 0.05**2


def serial_interval(mean: float, stddev: float) -> list[float]:
    """Return gamma distribution weights for days 1 to ``MAX_INTERVAL_DAYS``, normalised to sum to 1."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    density = [
        day ** (shape - 1) * math.exp(-day / scale)
        for day in range(1, MAX_INTERVAL_DAYS + 1)
    ]
    return [value / sum(density) for value in density]


def estimate_reproduction(
    reports: DataFrame,
    profiles: DataFrame,
    interval_mean: float = 4.7,
    interval_stddev: float = 2.9,
    credible_level: float = 0.95,
) -> DataFrame:
    """Estimate R, its credible interval and the prior's weight for every day in each country's date range.

    ``prior_weight`` is the weight of ``continent_r`` in ``r_mean``. It is 1 for a week with no counts
    or no earlier cases, and until the end of a country's third week, because its infection pressure
    is incomplete before then.
    """
    weights = serial_interval(interval_mean, interval_stddev)
    likelihood_terms = materialize(
        with_profile(_weekly_likelihood_terms(reports, weights), profiles).drop(
            "population"
        )
    )
    priors = materialize(_continent_priors(likelihood_terms))
    prior_rate = F.col("continent_r") / F.col("prior_variance")
    posterior = lookup_join(
        likelihood_terms, priors, ["continent", "day"], ["country"]
    ).withColumns(
        {
            "shape": F.col("continent_r") * prior_rate + F.col("cases"),
            "rate": prior_rate + F.col("pressure"),
        }
    )
    z = NormalDist().inv_cdf((1 + credible_level) / 2)
    return posterior.select(
        "country",
        "day",
        "continent",
        (F.col("shape") / F.col("rate")).alias("r_mean"),
        _gamma_quantile(-z).alias("r_lower"),
        _gamma_quantile(z).alias("r_upper"),
        "continent_r",
        (prior_rate / F.col("rate")).alias("prior_weight"),
    )


def _weekly_likelihood_terms(reports: DataFrame, weights: list[float]) -> DataFrame:
    """Return rolling weekly ``cases`` and ``pressure``, downweighted for missing reports and overdispersion."""
    date_window = date_ordered_window()
    week_window = date_window.rowsBetween(1 - WINDOW_DAYS, 0)
    cases = F.col("cases")
    pressure = F.col("pressure")
    weighted_lags = (
        weight * F.lag(cases, lag).over(date_window)
        for lag, weight in enumerate(weights, start=1)
    )
    weekly_totals = (
        redistribute_cases(reports)
        .withColumn("pressure", sum(weighted_lags, F.lit(0.0)))
        .select(
            "country",
            F.col("date_rep").alias("day"),
            F.count(cases + pressure).over(week_window).alias("n_days"),
            F.count_if(~F.col("is_filled")).over(week_window).alias("n_reports"),
            F.sum(safe_divide(cases * cases, pressure))
            .over(week_window)
            .alias("squares"),
            F.sum(F.when(pressure > 0, cases)).over(week_window).alias("cases"),
            F.sum(pressure).over(week_window).alias("pressure"),
        )
    )
    # Pearson's statistic per degree of freedom: 1 for Poisson counts, far more after a backlog dump.
    dispersion = F.greatest(
        (safe_divide(F.col("squares") * pressure, cases) - cases) / (WINDOW_DAYS - 1),
        F.lit(1),
    )
    likelihood_weight = F.when(
        F.col("n_days") == WINDOW_DAYS, F.col("n_reports") / WINDOW_DAYS / dispersion
    )
    return weekly_totals.select(
        "country",
        "day",
        *(
            zero_if_null(likelihood_weight * F.col(name)).alias(name)
            for name in ("cases", "pressure")
        ),
    )


def _continent_priors(likelihood_terms: DataFrame) -> DataFrame:
    """Estimate R's mean and variance per continent and day by the method of moments, net of Poisson noise.

    A pseudo-observation with R = 1 and ``VAGUE_PRIOR_VARIANCE`` keeps both defined when data is sparse.
    """
    cases = F.col("cases")
    pressure = F.col("pressure")
    is_informative = pressure >= 1
    totals = likelihood_terms.groupBy("continent", "day").agg(
        F.count_if(is_informative).alias("n"),
        *(
            zero_if_null(F.sum(F.when(is_informative, value))).alias(name)
            for name, value in {
                "squares": cases * cases / pressure,
                "cases": cases,
                "pressure": pressure,
            }.items()
        ),
    )
    mean = (cases + 1) / (pressure + 1)
    degrees_of_freedom = clamp_non_negative(F.col("n") - 1)
    sum_of_squares = F.col("squares") - zero_if_null(
        safe_divide(cases * cases, pressure)
    )
    between_variance = clamp_non_negative(
        safe_divide(sum_of_squares - degrees_of_freedom * mean, pressure)
    )
    variance = (F.col("n") * between_variance + VAGUE_PRIOR_VARIANCE) / (
        degrees_of_freedom + 1
    )
    # The cap keeps the gamma shape at 1 or more, where the quantile formula below is accurate.
    variance = F.least(F.greatest(variance, F.lit(MIN_VARIANCE)), mean * mean)
    return totals.select(
        "continent", "day", mean.alias("continent_r"), variance.alias("prior_variance")
    )


def _gamma_quantile(z: float) -> Column:
    """Return the Wilson-Hilferty approximation of the gamma quantile at standard normal score ``z``."""
    variance = 1 / (9 * F.col("shape"))
    return (
        F.col("shape")
        / F.col("rate")
        * F.pow(clamp_non_negative(1 - variance + z * F.sqrt(variance)), 3)
    )
