"""Holt's exponential smoothing, which responds to trend changes faster than a seven-day moving average."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.functions.numbers import snap_to_zero
from trendboard.operators.series import pack_filled, iter_padded_batches


def smooth_cases(
    filled: DataFrame, level_weight: float = 0.3, slope_weight: float = 0.1
) -> DataFrame:
    """Return each day's smoothed ``level`` and ``slope``. Both are null before a country's first observation.

    Each day depends on the previous day's result, a recurrence that window functions cannot express.
    """

    @F.pandas_udf("level array<double>, slope array<double>")
    def smooth(series: pd.Series) -> pd.DataFrame:
        results = [None] * len(series)
        for positions, lengths, cases in iter_padded_batches(series):
            levels, slopes = _holt(cases, level_weight, slope_weight)
            for position, length, level, slope in zip(
                positions, lengths, levels.T, slopes.T
            ):
                results[position] = (level[:length], slope[:length])
        return pd.DataFrame(results, columns=["level", "slope"])

    packed = pack_filled(filled, "cases").select(
        "country", "first_day", smooth("cases").alias("smoothed")
    )
    exploded = packed.select(
        "*", F.posexplode("smoothed.level").alias("day_no", "level")
    )
    values = {"level": F.col("level"), "slope": F.get("smoothed.slope", "day_no")}
    cleaned = (
        snap_to_zero(F.nanvl(value, F.lit(None))).alias(name)
        for name, value in values.items()
    )
    return exploded.select(
        "country", F.date_add("first_day", "day_no").alias("date_rep"), *cleaned
    )


def _holt(cases: np.ndarray, level_weight: float, slope_weight: float) -> np.ndarray:
    """Compute the levels and slopes of a days-by-series matrix in about 3 * sqrt(days) vectorised steps.

    The days are split into blocks that are smoothed in parallel. A block's final state is affine in its initial state,
    so three probe states give the coefficients to chain the blocks. A second pass then uses the true initial states.
    """
    n_days, n_series = cases.shape
    has_started = np.logical_or.accumulate(~np.isnan(cases))
    first_valid_indices = has_started.argmax(axis=0), np.arange(n_series)
    block_size = math.isqrt(n_days) + 1
    padded = np.full((block_size * block_size, n_series), np.nan)
    padded[:n_days], padded[first_valid_indices] = cases, np.nan
    blocks = padded.reshape(block_size, block_size, n_series).swapaxes(0, 1)

    def update_state(state: np.ndarray, observed: np.ndarray) -> np.ndarray:
        forecast = state[0] + state[1]
        correction = level_weight * np.nan_to_num(observed - forecast)
        return np.stack([forecast + correction, state[1] + slope_weight * correction])

    # The first probe uses a zero state and the real input; the others use a unit level or slope and zero input.
    probes = np.zeros((2, 3, block_size, n_series))
    input_mask = np.array([1.0, 0.0, 0.0])[:, None, None]
    probes[0, 1] = probes[1, 2] = 1
    for observed in blocks:
        probes = update_state(probes, observed * input_mask)
    state = np.zeros((2, block_size, n_series))
    state[0, 0] = np.nan_to_num(cases[first_valid_indices])
    for block in range(block_size - 1):
        state[:, block + 1] = probes[:, 0, block] + (
            probes[:, 1:, block] * state[:, block]
        ).sum(axis=1)

    smoothed = np.empty((2, block_size, block_size, n_series))
    for day, observed in enumerate(blocks):
        smoothed[:, :, day] = state = update_state(state, observed)
    return np.where(has_started, smoothed.reshape(2, -1, n_series)[:, :n_days], np.nan)
