"""Changepoint detection that segments each curve into phases of steady exponential growth or decline."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.functions.numbers import clamp_non_negative
from trendboard.operators.series import pack_filled, iter_padded_batches

# Prune a candidate start once it cannot improve the cost by this fraction of the penalty. This adds at most
# the same fraction to the total cost, and avoids quadratic time on long constant runs.
_PRUNING_SLACK = 1e-3
# Within a constant run, candidate changepoints are spaced geometrically from each edge by this ratio. That covers every
# day for the first 200, and gives only a few thousand candidates for a gap of millennia, e.g. from a mistyped year.
_CUT_SPACING = 1.005


def growth_phases(
    trend: DataFrame, min_days: int = 14, penalty: float = 1.0
) -> DataFrame:
    """Return one row per phase, with the ``daily_slope`` of a linear fit to ln(1 + average).

    The segmentation minimises the squared residuals plus ``penalty`` per phase, subject to a minimum
    phase length of ``min_days``. A shorter series is a single phase.
    """

    @F.pandas_udf("array<struct<first: int, last: int, daily_slope: double>>")
    def segment_series(series: pd.Series) -> pd.Series:
        results = [None] * len(series)
        for positions, lengths, values in iter_padded_batches(series):
            starts = _optimal_phase_starts(
                np.nan_to_num(values), lengths, min_days, penalty
            )
            for position, length, curve, start_by_end in zip(
                positions, lengths, values.T, starts.T
            ):
                results[position] = _backtrack_phases(curve[:length], start_by_end)
        return pd.Series(results)

    packed = pack_filled(
        trend.withColumn("log_average", F.log1p(clamp_non_negative("mov_average"))),
        "log_average",
    )
    phases = packed.select(
        "country",
        F.col("first_day").alias("origin"),
        F.inline(segment_series("log_average")),
    )
    return phases.select(
        "country",
        F.date_add("origin", "first").alias("start_day"),
        F.date_add("origin", "last").alias("end_day"),
        "daily_slope",
    )


def _optimal_phase_starts(
    values: np.ndarray, lengths: np.ndarray, min_days: int, penalty: float
) -> np.ndarray:
    """Return the start of the last phase in the optimal segmentation of each prefix of each series (column).

    Uses optimal partitioning with PELT pruning (Killick, Fearnhead and Eckley, 2012). The total sum of squares
    is the same for all segmentations, so a phase's cost is the penalty minus its explained sum of squares.
    """
    n_days, n_series = values.shape
    zeros = np.zeros((1, n_series))
    prefix_sums = np.vstack([zeros, values.cumsum(axis=0)])
    prefix_moments = np.vstack(
        [zeros, (values * np.arange(n_days)[:, None]).cumsum(axis=0)]
    )
    costs = np.zeros((n_days + 1, n_series))
    best_starts = np.zeros((n_days + 1, n_series), dtype=np.int64)
    active_until = np.full(n_days + 1, n_days + 1)
    changepoints = np.union1d(_candidate_changepoints(values), lengths)
    changepoints = changepoints[changepoints >= min_days]
    starts = np.array([0])
    n_added = 0
    for end in changepoints:
        n_eligible = np.searchsorted(changepoints, end - min_days, "right")
        starts = np.append(
            starts[active_until[starts] > end], changepoints[n_added:n_eligible]
        )
        n_added = n_eligible
        days = (end - starts)[:, None].astype(float)
        total = prefix_sums[end] - prefix_sums[starts]
        centred_moment = (
            prefix_moments[end]
            - prefix_moments[starts]
            - total * ((starts + end - 1) / 2)[:, None]
        )
        candidate_costs = (
            costs[starts]
            - total**2 / days
            - centred_moment**2 / np.maximum((days**3 - days) / 12, 0.5)
        )
        best_starts[end] = starts[candidate_costs.argmin(axis=0)]
        costs[end] = candidate_costs.min(axis=0) + penalty
        pruned_starts = starts[
            (candidate_costs >= costs[end] - _PRUNING_SLACK * penalty).all(axis=1)
        ]
        active_until[pruned_starts] = np.minimum(
            active_until[pruned_starts], end + min_days
        )
    return best_starts


def _candidate_changepoints(values: np.ndarray) -> np.ndarray:
    """Return candidate phase starts: every day near a change in any series, and geometrically spaced further away."""
    has_changed = (values[1:] != values[:-1]).any(axis=1)
    run_boundaries = np.flatnonzero(np.concatenate([[True], has_changed, [True]]))
    n_steps = math.ceil(math.log(len(values), _CUT_SPACING))
    steps = np.unique(np.ceil(_CUT_SPACING ** np.arange(n_steps)).astype(np.int64))
    candidates = [run_boundaries]
    for run_index in np.flatnonzero(np.diff(run_boundaries) > 1):
        start, end = run_boundaries[run_index : run_index + 2]
        offsets = steps[2 * steps <= end - start]
        candidates += [start + offsets, end - offsets]
    return np.concatenate(candidates)


def _backtrack_phases(curve: np.ndarray, start_by_end: np.ndarray) -> list[dict]:
    phases, end = [], len(curve)
    while end > 0:
        start = int(start_by_end[end])
        offsets = np.arange(end - start) - (end - start - 1) / 2
        slope = (
            offsets @ curve[start:end] / (offsets @ offsets) if end - start > 1 else 0.0
        )
        phases.append({"first": start, "last": end - 1, "daily_slope": slope})
        end = start
    return phases[::-1]
