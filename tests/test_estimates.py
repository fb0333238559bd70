"""Tests for trained models against held-out values, and for sketches against exact counts."""

import math
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import REPORT_SCHEMA, day, create_reports_df, collect_sorted_rows
from trendboard.models import confidence
from trendboard.models.forecast import backtest_forecast, backtest_surges
from trendboard.models.imputation import impute_cases
from trendboard.models.linear import fit_linear, fit_logistic
from trendboard.operators.ranking import daily_ranking, score_quantiles
from trendboard.operators.senders import active_senders, daily_summaries
from trendboard.operators.trend import daily_trend
from trendboard.plans.catalog import QUERIES
from trendboard.sources.tables import read_reports, read_valid_rows


def mean_absolute_log_error(estimates: pd.Series, actual: pd.Series) -> float:
    return (
        (np.log1p(estimates.clip(lower=0)) - np.log1p(actual.clip(lower=0)))
        .abs()
        .mean()
    )


def load_backtest_days(spark, data_dir: str, horizon: int) -> pd.DataFrame:
    """Return reported days in the last 12 weeks with a moving average on that day and ``horizon`` days later."""
    trend = (
        daily_trend(read_reports(spark, data_dir))
        .toPandas()
        .sort_values(["country", "date_rep"])
    )
    trend["later"] = trend.groupby("country")["mov_average"].shift(-horizon)
    is_recent = trend["date_rep"] >= trend["date_rep"].max() - timedelta(days=84)
    return trend[is_recent & ~trend["is_filled"]].dropna(
        subset=["mov_average", "later"]
    )


def forecasts_of(spark, data_dir: str) -> pd.DataFrame:
    result = (
        QUERIES["week_ahead_forecast"](spark, data_dir)
        .toPandas()
        .sort_values(["country", "origin_day"])
    )
    expected = load_backtest_days(spark, data_dir, 7)[
        ["country", "date_rep", "mov_average", "later"]
    ]
    assert result.iloc[:, :4].to_numpy().tolist() == expected.to_numpy().tolist()
    assert result["predicted_average"].between(0, 1e300).all()
    return result


def warnings_of(spark, data_dir: str) -> pd.DataFrame:
    result = (
        QUERIES["surge_classifier"](spark, data_dir)
        .toPandas()
        .sort_values(["country", "day"])
    )
    days = load_backtest_days(spark, data_dir, 14)
    days = days.assign(
        surged=days["later"].round(6) >= (1.5 * days["mov_average"]).round(6)
    )
    expected = days.loc[
        days["mov_average"].round(6) >= 10, ["country", "date_rep", "surged"]
    ]
    assert result.iloc[:, :3].to_numpy().tolist() == expected.to_numpy().tolist()
    assert result["probability"].between(0, 1).all()
    return result


def imputations_of(spark, data_dir: str) -> pd.DataFrame:
    """Return held-out reports with their estimates and a forward-fill baseline in ``carried``."""
    reports = (
        read_reports(spark, data_dir).toPandas().sort_values(["country", "date_rep"])
    )
    is_held_out = pd.to_datetime(reports["date_rep"]).dt.day.isin([10, 20]) & (
        reports["cases"] >= 0
    )
    observed_cases = reports["cases"].where(~is_held_out & (reports["cases"] >= 0))
    forward_filled = observed_cases.groupby(reports["country"]).ffill().fillna(0)
    expected = reports.assign(carried=forward_filled)[
        is_held_out | reports["cases"].isna()
    ]
    result = QUERIES["learned_count_imputation"](spark, data_dir).toPandas()
    matched = result.merge(expected, on=["country", "date_rep"])
    assert len(result) == len(expected) == len(matched) and matched[
        "actual_cases"
    ].equals(matched["cases"])
    assert result["estimated_cases"].between(0, 1e300).all()
    return matched.dropna(subset="cases")


def test_forecast_beats_naive_baseline(spark, samples):
    result = forecasts_of(spark, str(samples / "sf0.01"))
    errors = [
        mean_absolute_log_error(result[column], result["actual_average"])
        for column in ("predicted_average", "current_average")
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_surge_classifier_meets_auc_threshold(spark, samples):
    result = warnings_of(spark, str(samples / "sf0.01"))
    n_positive = result["surged"].sum()
    n_negative = (~result["surged"]).sum()
    concordant_pairs = (
        result["probability"].rank()[result["surged"]].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert concordant_pairs / (n_positive * n_negative) >= 0.75


def test_imputation_beats_forward_fill_baseline(spark, samples):
    result = imputations_of(spark, str(samples / "sf0.01"))
    assert mean_absolute_log_error(
        result["estimated_cases"], result["cases"]
    ) <= 0.8 * mean_absolute_log_error(result["carried"], result["cases"])


@pytest.mark.parametrize(
    "checked_estimates", [forecasts_of, warnings_of, imputations_of]
)
def test_estimates_are_complete_and_finite_for_edge_cases(
    spark, odd_tables, checked_estimates
):
    assert not checked_estimates(spark, odd_tables).empty


@pytest.mark.parametrize("backtest", [backtest_forecast, backtest_surges])
def test_future_reports_do_not_leak_into_predictions(spark, sample_tables, backtest):
    reports = read_reports(spark, sample_tables)
    cutoff = reports.agg(F.max("date_rep")).first()[0] - timedelta(days=84)
    perturbed = reports.withColumn(
        "cases", F.when(F.col("date_rep") > cutoff, 12345.0).otherwise(F.col("cases"))
    )
    expected, actual = (
        {
            row[0]: row[-1]
            for row in backtest(daily_trend(df)).collect()
            if row[1] == cutoff
        }
        for df in (reports, perturbed)
    )
    assert expected and actual == pytest.approx(expected, rel=1e-8)


def test_held_out_counts_do_not_leak_into_imputations(spark, sample_tables):
    reports = read_reports(spark, sample_tables)
    is_held_out = F.day("date_rep").isin(10, 11)
    perturbed = reports.withColumn(
        "cases", F.when(is_held_out, 50 * F.col("cases")).otherwise(F.col("cases"))
    )
    expected, actual = (
        {
            row[:2]: row.estimated_cases
            for row in impute_cases(df, is_held_out).collect()
        }
        for df in (reports, perturbed)
    )
    assert actual == pytest.approx(expected, rel=1e-8)


def test_models_fall_back_to_naive_baseline_without_history(spark):
    trend = daily_trend(
        spark.createDataFrame(
            [("A", day(day_no), 20.0) for day_no in range(1, 17)], REPORT_SCHEMA
        )
    )
    assert [
        row.predicted_average for row in backtest_forecast(trend).collect()
    ] == pytest.approx([20] * 9)
    assert [row.probability for row in backtest_surges(trend).collect()] == [0.5] * 2


def test_models_fit_minimal_training_sets(spark):
    train_df = spark.createDataFrame(
        [(1.0, 7.0), (3.0, 7.0)], "x double, constant double"
    )
    prediction = fit_linear(train_df, train_df.columns, 2 * F.col("x"))
    probability = fit_logistic(train_df, ["x"], F.col("x") > 2)
    assert np.array(
        collect_sorted_rows(
            train_df.select(prediction.alias("y"), probability.alias("p"))
        )
    ) == pytest.approx(np.array([[2, 0], [6, 1]]), abs=0.02)
    assert train_df.select(fit_linear(train_df.limit(1), ["x"], F.lit(4.0))).first()[
        0
    ] == pytest.approx(4)


@pytest.mark.parametrize("rivals_per_block", [1000, 4])
def test_rank_confidence_matches_monte_carlo_simulation(spark, rivals_per_block):
    rng = np.random.default_rng(1)
    n_days = 16
    n_trials = 5000
    cases = {f"Still {suffix}": dict.fromkeys((1, n_days), 0) for suffix in "AB"}
    for country in "ABCDEFGHIJ":
        days = [
            1,
            *(day_no for day_no in range(2, n_days) if rng.random() < 0.7),
            n_days,
        ]
        cases[country] = {
            day_no: None if rng.random() < 0.1 else rng.integers(80, 120)
            for day_no in days
        }

    def simulate_scores(series: dict) -> np.ndarray:
        filled = np.full((n_days, n_trials), np.nan)
        for prev_day_no, day_no in pairwise([0, *series]):
            if series[day_no] is not None:
                count = series[day_no] * rng.normal(1, 0.1, n_trials)
                filled[prev_day_no : day_no - 1], filled[day_no - 1] = (
                    count / (day_no - prev_day_no + 1),
                    count,
                )
        return (
            pd.DataFrame(filled)
            .rolling(7, min_periods=1)
            .mean()
            .diff()
            .fillna(0)
            .to_numpy()
            / 100
        )

    countries = sorted(cases)
    scores = np.round([simulate_scores(cases[country]) for country in countries], 6)
    ranks = np.argsort(np.argsort(-scores, axis=0, kind="stable"), axis=0)
    with mock.patch.object(confidence, "RIVALS_PER_BLOCK", rivals_per_block):
        result = collect_sorted_rows(
            confidence.estimate_rank_confidence(create_reports_df(spark, cases), k=4)
        )
    ranking = daily_ranking(create_reports_df(spark, cases), 4)
    assert {row[:3] for row in result} == set(
        collect_sorted_rows(ranking, "day", "rank", "country")
    )
    for ranked_day, _, country, p_listed, p_first in result:
        country_ranks = ranks[countries.index(country), (ranked_day - day(1)).days]
        assert (p_listed, p_first) == pytest.approx(
            ((country_ranks < 4).mean(), (country_ranks == 0).mean()), abs=0.045
        )


def test_score_quantile_rank_error_is_within_half_a_percent(spark):
    sizes = {day(1): 1, day(2): 7, day(3): 50_000}
    days = spark.createDataFrame(sizes.items(), "date_rep date, size int")
    trend = days.withColumn(
        "perc_increase", F.explode(F.sequence(F.lit(1), "size").cast("array<double>"))
    )
    result = collect_sorted_rows(score_quantiles(trend.repartition(16)))
    assert [row[:2] for row in result] == list(sizes.items())
    for _, size, *estimates in result:
        for quantile, rank in zip((0.05, 0.5, 0.95, 0.99), estimates, strict=True):
            assert (
                math.floor((quantile - 0.005) * size)
                <= rank
                <= math.ceil((quantile + 0.005) * size) + 1
            )


def test_sender_counts_are_exact_at_low_cardinality(spark, odd_tables):
    rows = read_valid_rows(spark, odd_tables).collect()
    first_day = min(row.date_rep for row in rows)
    last_day = max(row.date_rep for row in rows)

    def compute_exact_counts(as_of_date):
        ages = [
            ((as_of_date - row.date_rep).days, row.country, row.geo_id or "")
            for row in rows
        ]
        sender_counts = (
            len({tuple(sender) for age, *sender in ages if 0 <= age < window})
            for window in (1, 7, 28)
        )
        return (as_of_date, sum(age == 0 for age, *_ in ages), *sender_counts)

    expected = [
        compute_exact_counts(first_day + timedelta(days=i))
        for i in range((last_day - first_day).days + 1)
    ]
    assert (
        sorted(collect_sorted_rows(QUERIES["approx_active_senders"](spark, odd_tables)))
        == expected
    )


def test_high_cardinality_sender_sketches_are_accurate_bounded_and_ignore_duplicates(
    spark,
):
    reports = spark.range(300_000).select(
        F.lit("A").alias("country"),
        F.col("id").cast("string").alias("geo_id"),
        F.date_add(F.lit(day(1)), (F.col("id") % 2).cast("int")).alias("date_rep"),
    )
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            active_senders(daily_summaries(df)), "day", "senders_1d", "senders_7d"
        )
        for df in (reports, reports.union(reports).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert counts[1][1:] == pytest.approx((150_000, 300_000), rel=0.03)
    assert daily_summaries(reports).agg(F.max(F.length("senders"))).first()[0] < 140_000
