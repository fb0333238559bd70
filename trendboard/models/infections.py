"""Back-project cases from their report date to the estimated infection date."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.functions.numbers import clamp_non_negative, snap_to_zero
from trendboard.operators.series import pack_series

# Unnormalized probabilities that an infection is reported 1, 2, ... days later.
REPORT_DELAY = (1, 2, 3, 4, 5, 4, 3, 2, 1)


def back_project(
    trend: DataFrame,
    delay_weights: Sequence[float] = REPORT_DELAY,
    iterations: int = 20,
) -> DataFrame:
    """Estimate daily ``infections``, from the maximum delay before a country's first report to the day before its last.

    Uses the expectation-maximization algorithm of Becker, Watson and Carlin (1991). All iterations for a
    country run locally on its packed series; implemented as joins, they would need two shuffles each.
    """
    weights = np.array(delay_weights) / sum(delay_weights)

    @F.pandas_udf("array<double>")
    def deconvolve(series: pd.Series) -> pd.Series:
        return pd.Series(
            [_deconvolve(reported, weights, iterations) for reported in series]
        )

    packed = pack_series(
        trend.withColumn("reported", clamp_non_negative("mov_average")), "reported"
    )
    daily_infections = packed.select(
        "country",
        F.date_sub(F.col("date_rep")[0], len(delay_weights)).alias("origin"),
        F.posexplode(deconvolve("reported")).alias("offset", "infections"),
    )
    return daily_infections.select(
        "country",
        F.date_add("origin", "offset").alias("day"),
        snap_to_zero(F.col("infections")).alias("infections"),
    )


def _deconvolve(
    reported: np.ndarray, weights: np.ndarray, iterations: int
) -> np.ndarray:
    p_observed = np.convolve(np.ones_like(reported), weights[::-1])
    infections = np.ones_like(p_observed)
    for _ in range(iterations):
        expected = np.convolve(infections, weights, "valid")
        ratio = np.divide(
            reported, expected, out=np.zeros_like(expected), where=expected > 0
        )
        infections *= np.convolve(ratio, weights[::-1]) / p_observed
    return infections
