"""Models of single curves and of curve shapes, against direct computations."""

import logging
import math
from functools import cache
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from tests.support import (
    REPORT_SCHEMA,
    assert_query_matches_sql,
    day,
    collect_sorted_rows,
)
from trendboard.models import neighbors
from trendboard.models.phases import growth_phases
from trendboard.models.reproduction import estimate_reproduction, serial_interval
from trendboard.models.shapes import cluster_shapes, curve_shapes, principal_patterns
from trendboard.models.smoothing import smooth_cases
from trendboard.operators import growth
from trendboard.plans.catalog import QUERIES
from trendboard.storage.scratch import materialize


@pytest.fixture(scope="module")
def curves(spark, samples) -> pd.DataFrame:
    """The sample countries' averages: a row per country and a column per common day."""
    data_dir = str(samples / "sf0.01")
    trend = QUERIES["country_trend"](spark, data_dir).toPandas()
    days = sorted(QUERIES["day_axis"](spark, data_dir).toPandas()["day"])
    return trend.pivot(index="country", columns="date_rep", values="mov_average")[
        days
    ].fillna(0)


@pytest.fixture(scope="module")
def shapes(curves) -> pd.DataFrame:
    positive = curves[curves.max(axis=1) > 0].clip(lower=0)
    return positive.div(np.linalg.norm(positive, axis=1), axis=0)


@pytest.fixture(scope="module")
def odd_averages(spark, odd_tables) -> dict[str, pd.Series]:
    """Each odd country's averages by day, with null and negative ones as 0."""
    trend = (
        QUERIES["country_trend"](spark, odd_tables)
        .toPandas()
        .set_index("date_rep")
        .sort_index()
    )
    return {
        name: rows["mov_average"].fillna(0).clip(lower=0)
        for name, rows in trend.groupby("country")
    }


def segment_cost(values: np.ndarray) -> float:
    offsets = np.arange(len(values)) - (len(values) - 1) / 2
    centred = values - values.mean()
    return 1 + centred @ centred - (offsets @ centred) ** 2 / (offsets @ offsets)


def min_segmentation_cost(values: np.ndarray) -> float:
    @cache
    def up_to(end: int) -> float:
        splits = (
            up_to(start) + segment_cost(values[start:end])
            for start in range(14, end - 13)
        )
        return min([segment_cost(values[:end]), *splits])

    return up_to(len(values))


def test_phases_cover_each_range_at_the_least_cost(spark, odd_tables, odd_averages):
    found = (
        QUERIES["trend_change_points"](spark, odd_tables)
        .toPandas()
        .sort_values("start_day")
    )
    assert set(found["country"]) == set(odd_averages)
    for name, phases in found.groupby("country"):
        curve = np.log1p(odd_averages[name])
        pieces = [
            curve[phase.start_day : phase.end_day] for phase in phases.itertuples()
        ]
        assert (
            list(pd.concat(pieces).index) == list(curve.index)
            and min(map(len, pieces)) >= 14
        )
        slopes = [np.polyfit(range(len(piece)), piece, 1)[0] for piece in pieces]
        assert list(phases["daily_slope"]) == pytest.approx(slopes, abs=1e-9)
        assert sum(
            segment_cost(piece.to_numpy()) for piece in pieces
        ) <= 1.001 * min_segmentation_cost(curve.to_numpy())


def test_short_series_are_one_phase_and_a_flat_century_is_too(spark):
    rising = [math.expm1(step / 2) for step in range(13)]
    averages = {"One": [5.0], "Short": rising, "Long": [3.0] * 36_500 + [900.0] * 20}
    rows = [
        (name, day(number), value)
        for name in averages
        for number, value in enumerate(averages[name], 1)
    ]
    phases = collect_sorted_rows(
        growth_phases(
            spark.createDataFrame(
                rows, "country string, date_rep date, mov_average double"
            )
        )
    )
    assert [(*row[:3], round(row[3], 9)) for row in phases] == [
        ("Long", day(1), day(36_500), 0),
        ("Long", day(36_501), day(36_520), 0),
        ("One", day(1), day(1), 0),
        ("Short", day(1), day(13), 0.5),
    ]


def test_back_projection_equals_the_iteration_written_as_matrices(
    spark, odd_tables, odd_averages
):
    found = (
        QUERIES["infection_back_projection"](spark, odd_tables)
        .toPandas()
        .sort_values("day")
    )
    assert set(found["country"]) == set(odd_averages)
    for name, rows in found.groupby("country"):
        reported = odd_averages[name]
        delays = np.array(
            [
                [(report - infection).days for infection in rows["day"]]
                for report in reported.index
            ]
        )
        assert (delays[0, 0], delays[-1, -1], len(rows)) == (9, 1, len(reported) + 8)
        weights = np.maximum(5 - abs(delays - 5), 0) / 25
        infections = np.ones(len(rows))
        for _ in range(20):
            expected = weights @ infections
            surprise = np.where(
                expected > 0, reported / np.where(expected > 0, expected, 1), 0
            )
            infections *= surprise @ weights / weights.sum(axis=0)
        assert list(rows["infections"]) == pytest.approx(infections, rel=1e-9, abs=1e-9)


def test_reproduction_number_recovers_a_known_value_and_leans_on_the_continent(spark):
    daily_growth = 0.04
    true_r = 1 / sum(
        weight * math.exp(-daily_growth * lag)
        for lag, weight in enumerate(serial_interval(4.7, 2.9), 1)
    )
    chance = np.random.default_rng(5)
    sizes = {f"Large {number}": 2000 for number in range(12)} | {"Tiny": 0.5}
    rows = [
        (
            name,
            day(number),
            float(chance.poisson(size * math.exp(daily_growth * number))),
        )
        for name, size in sizes.items()
        for number in range(1, 61)
    ]
    rows += [
        ("Silent", day(1), 5.0),
        ("Silent", day(60), 500.0),
        ("Apart", day(1), 0.0),
        ("Apart", day(60), -4.0),
    ]
    rows += [("Brief", day(31), 5.0), ("Brief", day(40), 9.0)]
    rows += [("Uncounted", day(31), None), ("Uncounted", day(40), None)]
    members = [
        (name, "North", None) for name in [*sizes, "Silent", "Brief", "Uncounted"]
    ] + [("Apart", None, None)]
    profiles = spark.createDataFrame(
        members, "country string, continent string, population bigint"
    )
    found = estimate_reproduction(
        spark.createDataFrame(rows, REPORT_SCHEMA), profiles
    ).toPandas()

    assert len(found) == 15 * 60 + 2 * 10 and found.notna().all(axis=None)
    assert (
        (0 <= found["r_lower"])
        & (found["r_lower"] < found["r_mean"])
        & (found["r_mean"] < found["r_upper"])
    ).all()
    assert (found[found["day"] < day(21)]["prior_weight"] == 1).all()
    assert (
        found[found["country"].isin(["Brief", "Uncounted"])]["prior_weight"] == 1
    ).all()
    found = found[found["day"] >= day(21)]
    large, tiny, silent = (
        found[found["country"].str.startswith(name)]
        for name in ("Large", "Tiny", "Silent")
    )
    assert large["r_mean"].to_numpy() == pytest.approx(true_r, rel=0.03)
    assert ((large["r_lower"] < true_r) & (true_r < large["r_upper"])).mean() > 0.9
    assert large["prior_weight"].max() < 0.01 < 0.1 < tiny["prior_weight"].min()
    waiting = silent[silent["day"] < day(60)]
    assert waiting["r_mean"].to_numpy() == pytest.approx(
        waiting["continent_r"].to_numpy()
    )


def assert_neighbor_recall(found: pd.DataFrame, curves: pd.DataFrame) -> None:
    varying = curves[curves.round(6).nunique(axis=1) > 1]
    correlations = np.corrcoef(varying)
    np.fill_diagonal(correlations, -np.inf)
    found = found.sort_values(["country", "rank"])
    own, other = (
        varying.index.get_indexer(found[column]) for column in ("country", "neighbor")
    )
    assert list(found["rank"]) == list(range(1, min(6, len(varying)))) * len(varying)
    assert not found.duplicated(["country", "neighbor"]).any()
    assert found["correlation"].to_numpy() == pytest.approx(
        correlations[own, other], abs=1e-9
    )
    assert (found.groupby("country")["correlation"].diff().dropna() <= 0).all()
    best = np.sort(correlations, axis=1)[own, -found["rank"]]
    assert (found["correlation"] >= best - 0.01).mean() >= 0.95


def test_neighbors_are_nearly_all_the_true_best(spark, samples, curves):
    assert_neighbor_recall(
        QUERIES["similar_curve_neighbors"](spark, str(samples / "sf0.01")).toPandas(),
        curves,
    )


@pytest.mark.parametrize(("n_noisy", "n_copies"), [(2, 0), (0, 9), (400, 200)])
def test_neighbors_among_pure_noise_and_a_crowd_of_copies(spark, n_noisy, n_copies):
    chance = np.random.default_rng(6)
    values = np.vstack(
        [
            chance.random((n_noisy, 40)),
            np.tile(chance.random(40), (n_copies, 1)),
            np.ones((1, 40)),
        ]
    )
    curves = pd.DataFrame(
        values, index=[f"C{number:03d}" for number in range(len(values))]
    )
    frame = spark.createDataFrame(
        zip(curves.index, values.tolist()), "country string, curve array<double>"
    )
    with mock.patch.object(neighbors, "LEAF_SIZE", 24):
        assert_neighbor_recall(
            neighbors.find_nearest_neighbors(frame).toPandas(), curves
        )


def test_sixteen_times_the_curves_need_at_most_twice_the_comparisons_each(
    spark, caplog
):
    def comparisons_per_curve(n_curves: int) -> int:
        peaks, widths, echoes = np.random.default_rng(7).random((3, n_curves, 1))
        days = np.linspace(0, 1, 40)
        values = (
            np.exp(-(((days - peaks) / (0.05 + widths / 5)) ** 2))
            + echoes * np.sin(9 * days) / 2
        )
        curves = pd.DataFrame(
            {"country": map(str, range(n_curves)), "curve": values.tolist()}
        )
        with caplog.at_level(logging.INFO, neighbors.__name__):
            neighbors.find_nearest_neighbors(materialize(spark.createDataFrame(curves)))
        return [
            record for record in caplog.records if record.name == neighbors.__name__
        ][-1].args[0]

    assert comparisons_per_curve(16_000) <= 2 * comparisons_per_curve(1000) < 2000


def test_curves_travel_once_per_first_tree_however_far_the_search_widens(spark, caplog):
    values = np.random.default_rng(8).random((1500, 40))
    curves = pd.DataFrame(
        values, index=[f"C{number:04d}" for number in range(len(values))]
    )
    frame = spark.createDataFrame(
        zip(curves.index, values.tolist()), "country string, curve array<double>"
    )
    spy = mock.patch.object(
        GroupedData,
        "applyInPandas",
        autospec=True,
        side_effect=GroupedData.applyInPandas,
    )
    with spy as searches, caplog.at_level(logging.INFO, neighbors.__name__):
        assert_neighbor_recall(
            neighbors.find_nearest_neighbors(frame).toPandas(), curves
        )
    assert sum(record.name == neighbors.__name__ for record in caplog.records) > 2
    leaf_sizes = [
        row["count"]
        for call in searches.call_args_list
        for row in call.args[0].count().collect()
    ]
    assert sum(leaf_sizes) == neighbors.FIRST_TREES * len(values)


def test_trees_are_added_once_the_leaves_may_grow_no_further(spark):
    values = np.random.default_rng(9).random((600, 40))
    curves = pd.DataFrame(
        values, index=[f"C{number:03d}" for number in range(len(values))]
    )
    frame = spark.createDataFrame(
        zip(curves.index, values.tolist()), "country string, curve array<double>"
    )
    with mock.patch.object(neighbors, "MAX_LEAF_VALUES", 1):
        assert_neighbor_recall(
            neighbors.find_nearest_neighbors(frame).toPandas(), curves
        )


def test_a_series_of_centuries_is_smoothed_like_a_short_one(spark):
    counts = [
        None,
        5.0,
        *(None if step % 11 == 0 else float(step % 97) for step in range(60_000)),
    ]
    filled = spark.createDataFrame(
        [("A", day(number), count) for number, count in enumerate(counts)],
        REPORT_SCHEMA,
    )
    expected = [(5.0, 0.0)]
    for count in counts[2:]:
        level, slope = expected[-1]
        moved = level + slope if count is None else 0.3 * count + 0.7 * (level + slope)
        expected.append((moved, 0.1 * (moved - level) + 0.9 * slope))
    found = (
        smooth_cases(filled)
        .toPandas()
        .sort_values("date_rep")[["level", "slope"]]
        .to_numpy()
    )
    assert np.isnan(found[0]).all() and np.allclose(
        found[1:], expected, rtol=0, atol=1e-9
    )


def test_lags_are_the_same_when_a_series_is_cut_into_blocks(spark, odd_tables):
    with mock.patch.object(growth, "DAYS_PER_BLOCK", 17):
        assert_query_matches_sql(spark, "case_death_lag", odd_tables)


def test_clusters_are_tight_and_their_distances_true(spark, samples, shapes):
    found = (
        QUERIES["curve_shape_clusters"](spark, str(samples / "sf0.01"))
        .toPandas()
        .set_index("country")
    )
    assert sorted(found.index) == sorted(shapes.index) and set(found["cluster"]) == set(
        range(6)
    )
    found = found.loc[shapes.index]
    means = shapes.groupby(found["cluster"]).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - means, axis=2)
    assert found["distance"].to_numpy() == pytest.approx(
        distances[range(len(found)), found["cluster"]], abs=1e-9
    )
    assert (distances.argmin(axis=1) == found["cluster"]).mean() >= 0.97
    assert (found["distance"] ** 2).sum() <= 0.6 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()


def test_patterns_equal_the_singular_vectors(spark, samples, shapes):
    found = QUERIES["curve_principal_patterns"](
        spark, str(samples / "sf0.01")
    ).toPandas()
    loadings = found.pivot(index="component", columns="day", values="loading")
    _, singular_values, directions = np.linalg.svd(shapes - shapes.mean())
    assert list(loadings.columns) == list(shapes.columns)
    assert abs(loadings.to_numpy() @ directions[:3].T) == pytest.approx(
        np.eye(3), abs=1e-8
    )
    shares = singular_values[:3] ** 2 / (singular_values**2).sum()
    assert found.groupby("component")[
        "explained_share"
    ].max().to_numpy() == pytest.approx(shares)


@pytest.mark.parametrize(("n_different", "n_components"), [(1, 0), (2, 1)])
def test_few_different_shapes_give_few_patterns_and_exact_clusters(
    spark, n_different, n_components
):
    rows = [
        (f"C{size}", day(number), size * 1.1 * number ** (size % n_different))
        for size in range(1, 8)
        for number in range(1, 12)
    ]
    shapes = curve_shapes(spark.createDataFrame(rows, REPORT_SCHEMA))
    assert principal_patterns(shapes).count() == 10 * n_components
    assert max(row.distance for row in cluster_shapes(shapes).collect()) < 1e-9
