"""Monte Carlo confidence estimates for the daily ranking, assuming a random relative error in every report.

A score is a weighted sum of its country's reports, so with normal errors it is also normal and its standard
deviation has a closed form. Only the ranking is simulated: each day's competitors are hash-partitioned into blocks,
and each block counts how many of its countries outrank each top-k country over the same set of trials.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendboard.functions.days import date_ordered_window
from trendboard.functions.numbers import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    zero_if_null,
)
from trendboard.operators.ranking import LIST_LENGTH, rank_common_days
from trendboard.operators.trend import AVERAGE_DAYS, SCORE_DIVISOR, trend_with_ends
from trendboard.storage.scratch import materialize, materialize_and_measure

RIVALS_PER_BLOCK = 50_000
# Prune competitors that need more than this many standard deviations to outrank a top-k country (1 in 10^12).
HOPELESS_DEVIATIONS = 7

_RIVALS_AT_ONCE = 32
_PLACE = "day date, rank bigint, country string"


def estimate_rank_confidence(
    reports: DataFrame,
    relative_error: float = 0.1,
    k: int = LIST_LENGTH,
    n_trials: int = 3000,
) -> DataFrame:
    """Return the daily ranking with the probabilities of ranking in the top k (``p_top_ten``) and first (``p_first``).

    Each report is modeled as multiplied by an independent normal factor with mean 1 and standard deviation
    ``relative_error``. The standard error of each probability is at most ``0.5 / sqrt(n_trials)``. Trials are
    seeded, so results are reproducible.
    """
    scored = with_score_deviation(trend_with_ends(reports), relative_error).withColumn(
        "score", round_for_comparison("perc_increase")
    )
    columns = "country", "date_rep", "score", "deviation", "is_first", "is_last"
    trend, metrics = materialize_and_measure(
        scored.select(*columns), n_countries=F.count_if("is_first")
    )
    n_blocks = max(1, math.ceil(metrics["n_countries"] / RIVALS_PER_BLOCK))

    top_k = materialize(rank_common_days(trend, k, score="score", shown=["deviation"]))
    replicated_top_k = top_k.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    block_id = F.pmod(F.xxhash64("country"), F.lit(n_blocks)).cast("int").alias("block")
    competitors = trend.select(
        F.col("date_rep").alias("day"), block_id, "country", "score", "deviation"
    )
    cogrouped = replicated_top_k.groupBy("day", "block").cogroup(
        competitors.groupBy("day", "block")
    )

    def simulate_block(
        top_k_pdf: pd.DataFrame, competitors_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _count_higher_ranked(k, n_trials, top_k_pdf, competitors_pdf)

    def aggregate_blocks(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        return _rank_probabilities(k, counts_pdf)

    block_counts = cogrouped.applyInPandas(simulate_block, f"{_PLACE}, n_ahead binary")
    return block_counts.groupBy("day").applyInPandas(
        aggregate_blocks, f"{_PLACE}, p_top_ten double, p_first double"
    )


def with_score_deviation(trend: DataFrame, relative_error: float) -> DataFrame:
    """Add ``deviation``, the standard deviation of ``perc_increase`` given each report's ``relative_error``.

    A score is a weighted sum of eight days of cases. Errors on gap-filled days are fully correlated with the next
    report, so contributions are summed per report before they are squared.
    """
    date_window = date_ordered_window()
    lags = range(AVERAGE_DAYS, -1, -1)
    temp_columns = {
        f"{name}_{lag}": F.lag(name, lag).over(date_window)
        for name in ("cases", "is_filled")
        for lag in lags
    }
    temp_columns["n_now"] = F.count("cases").over(
        date_window.rowsBetween(1 - AVERAGE_DAYS, 0)
    )
    temp_columns["n_before"] = F.count("cases").over(
        date_window.rowsBetween(-AVERAGE_DAYS, -1)
    )

    variance = contribution = F.lit(0.0)
    for lag in lags:
        weight = F.try_divide(F.lit(int(lag < AVERAGE_DAYS)), "n_now") - F.try_divide(
            F.lit(int(lag > 0)), "n_before"
        )
        contribution += weight * zero_if_null(f"cases_{lag}")
        report_continues = F.col(f"is_filled_{lag}") & F.lit(lag > 0)
        variance += F.when(report_continues, 0.0).otherwise(F.pow(contribution, 2))
        contribution = F.when(report_continues, contribution).otherwise(0.0)
    stddev = zero_if_null(relative_error * F.sqrt(variance) / SCORE_DIVISOR)
    return (
        trend.withColumns(temp_columns)
        .withColumn("deviation", stddev)
        .drop(*temp_columns)
    )


def _simulate_scores(
    countries: pd.DataFrame, n_trials: int, rng: np.random.Generator
) -> np.ndarray:
    scores, stddevs = (
        countries[name].to_numpy()[:, None] for name in ("score", "deviation")
    )
    return scores + np.round(
        stddevs * rng.standard_normal((len(countries), n_trials)), COMPARISON_DECIMALS
    )


def _count_higher_ranked(
    k: int, n_trials: int, top_k: pd.DataFrame, competitors: pd.DataFrame
) -> pd.DataFrame:
    """Count how many of the block's countries outrank each top-k country in each trial.

    Competitors are processed in descending order of their score's upper bound. Those that cannot affect any trial
    in which a country is still in the top k are skipped.
    """
    result = top_k[["day", "rank", "country"]].assign(n_ahead=b"")
    if top_k.empty:
        return result
    top_k = top_k.sort_values("rank")
    day = top_k["day"].iat[0].toordinal()
    block_id = top_k["block"].iat[0]
    top_scores = _simulate_scores(top_k, n_trials, np.random.default_rng([day, 0]))
    top_names = top_k["country"].to_numpy()

    def count_ahead(scores: np.ndarray, names: np.ndarray) -> np.ndarray:
        wins_ties = (names[:, None] < top_names)[:, :, None]
        return (
            (scores[:, None] > top_scores) | (scores[:, None] == top_scores) & wins_ties
        ).sum(axis=0, dtype=np.int32)

    is_in_block = top_k["country"].isin(competitors["country"]).to_numpy()
    n_ahead = count_ahead(top_scores[is_in_block], top_names[is_in_block])
    competitors = competitors.assign(
        reach=competitors["score"] + HOPELESS_DEVIATIONS * competitors["deviation"]
    )
    candidates = competitors[~competitors["country"].isin(top_names)].sort_values(
        ["reach", "country"], ascending=[False, True]
    )
    rng = np.random.default_rng([day, block_id + 1])
    for start in range(0, len(candidates), _RIVALS_AT_ONCE):
        batch = candidates.iloc[start : start + _RIVALS_AT_ONCE]
        if batch["reach"].iat[0] < top_scores[n_ahead < k].min(initial=np.inf):
            break
        n_ahead += count_ahead(
            _simulate_scores(batch, n_trials, rng), batch["country"].to_numpy()
        )
    return result.loc[top_k.index].assign(
        n_ahead=[counts.tobytes() for counts in n_ahead]
    )


def _rank_probabilities(k: int, block_counts: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for rank, blocks in block_counts.groupby("rank"):
        n_ahead = sum(np.frombuffer(counts, np.int32) for counts in blocks["n_ahead"])
        rows.append(
            (
                blocks["day"].iat[0],
                rank,
                blocks["country"].iat[0],
                (n_ahead < k).mean(),
                (n_ahead == 0).mean(),
            )
        )
    return pd.DataFrame(rows)
