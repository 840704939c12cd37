"""Test calibration, inequality, forecasting and clustering against brute force or holdout data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubeyard import Store
from cubeyard.operators.clustering import cluster_profiles
from cubeyard.operators.forecasting import forecast_series
from cubeyard.operators.regional import compute_gini_by_state
from cubeyard.queries import analysis
from cubeyard.sources.schemas import create_literal_df
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    make_cell,
    cube,
    data_dir,
    collect_sorted,
    make_store,
    table,
    make_geo_unit,
)


def reference_raking_weights(store: Store) -> dict[int, float]:
    census_filter = (
        "table_id = 103 AND variable_code = '3' AND period_code = '2022' AND cat3 = '0'"
    )
    cells = store.cells.filter(
        f"{census_filter} AND geo_level = 'n6' AND cell_value > 0"
    ).collect()
    targets = {
        (row.geo_code, row.cat1, row.cat2): float(row.cell_value) for row in cells
    }
    margins, weights = {}, {}
    for row in store.table("survey_records").collect():
        keys = (row.city_code, row.c1, "0"), (row.city_code, "0", row.c2)
        is_valid = (
            row.weight and 0 < row.weight < math.inf and "0" not in (row.c1, row.c2)
        )
        if is_valid and all(key in targets for key in keys):
            margins[row.record_id], weights[row.record_id] = keys, row.weight
    for axis in (0, 1) * 20:
        margin_totals = Counter()
        for record_id, weight in weights.items():
            margin_totals[margins[record_id][axis]] += weight
        for record_id, keys in margins.items():
            weights[record_id] *= targets[keys[axis]] / margin_totals[keys[axis]]
    return weights


@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_raked_weights_match_reference_implementation(spark, tmp_path, tables):
    write_edge_case_tables(tmp_path, seed=1)
    input_dir = data_dir("sf0.01") if tables == "shared" else str(tmp_path)
    expected = reference_raking_weights(Store.open(spark, input_dir))
    actual = collect_sorted(
        analysis.rake_weights(spark, input_dir), "record_id", "raked_weight"
    )
    assert len(actual) == len(expected) > 5
    assert dict(actual) == pytest.approx(expected, rel=1e-10)


def test_gini_matches_pairwise_formula(spark, as_if_large):
    rng = random.Random(6)
    skewed_values = [rng.choice([0, 7, rng.randrange(10**9)]) for _ in range(150)]
    values_by_year = {
        "2021": skewed_values,
        "2022": [0.1] * 150,
        "2023": [0, 0],
        "2024": [5, None, -1],
    }
    store = make_store(
        spark,
        cube_catalog=[cube(1)],
        cube_variables=[(1, "1", None, 0, 0, True, True)],
        geo_units=[make_geo_unit(f"n6/{n}", "n3/1") for n in range(150)],
        cube_cells=[
            make_cell(value, unit=f"n6/{n}", period=year)
            for year, values in values_by_year.items()
            for n, value in enumerate(values)
        ],
    )
    expected_gini = sum(abs(a - b) for a, b in combinations(skewed_values, 2)) / (
        150 * sum(skewed_values)
    )
    assert collect_sorted(compute_gini_by_state(store), "period_code", "gini") == [
        ("2021", pytest.approx(expected_gini, rel=1e-12)),
        ("2022", 0),
        ("2023", None),
    ]


def test_forecasts_outperform_seasonal_naive_baseline(spark, shared_store):
    spending_rows = shared_store.cells.filter(
        "table_id = 101 AND variable_code = '1'"
    ).collect()
    values_by_key = {row[:8]: row.cell_value for row in spending_rows}
    errors = []
    for row in analysis.series_forecast(spark, data_dir("sf0.01")).collect():
        assert math.isfinite(row.forecast)
        prior_year_value = values_by_key.get(
            (*row[:3], str(int(row.period_code) - 100), *row[4:8])
        )
        if prior_year_value is not None and (row.actual_value or 0) > 0:
            errors.append(
                [
                    abs(x / row.actual_value - 1)
                    for x in (row.forecast, float(prior_year_value))
                ]
            )
    model_error, naive_error = np.mean(errors, axis=0)
    assert len(errors) >= 300
    assert model_error <= 0.8 * naive_error


def test_forecasts_ignore_values_after_cutoff_and_are_finite_on_edge_cases(spark):
    months = [f"{year}{month:02d}" for year in (2023, 2024) for month in range(1, 13)]
    histories = {
        "n6/zero": [0] * 24,
        "n6/signs": [(-1) ** n * n for n in range(24)],
        "n6/huge": [10**18, None] * 12,
        "n6/short": [None] * 12 + [1] * 12,
    }
    rows = [
        make_cell(value, unit=key, period=month)
        for key, values in histories.items()
        for month, value in zip(months, values, strict=True)
    ]
    cells_df = table(spark, "cube_cells", rows)
    modified_df = cells_df.withColumn(
        "cell_value", F.expr("IF(period_code > '202411', 5, cell_value)")
    )
    columns = ("geo_code", "period_code", "n_history", "forecast")
    forecasts = collect_sorted(forecast_series(cells_df, "202411", horizon=2), *columns)
    assert [row[:3] for row in forecasts] == [
        (code, period, n)
        for code, n in (("huge", 12), ("signs", 23), ("zero", 23))
        for period in ("202412", "202501")
    ]
    assert all(math.isfinite(row[3]) for row in forecasts)
    assert (
        collect_sorted(forecast_series(modified_df, "202411", horizon=2), *columns)
        == forecasts
    )


def test_city_clusters_are_compact_and_converged(spark):
    store = Store.open(spark, data_dir("sf0.1"))
    detail_df = store.cells.filter(
        """table_id = 103 AND variable_code = '3' AND period_code = '2022' AND geo_level = 'n6'
           AND cat1 IN ('1', '2') AND cat2 IN ('1', '2', '3') AND cat3 IN ('1', '2')
           AND cell_value >= 0"""
    )
    values_by_city = {}
    for code, *_, value in collect_sorted(
        detail_df, "geo_code", "cat1", "cat2", "cat3", "cell_value"
    ):
        values_by_city.setdefault(code, []).append(float(value))
    complete_cities = {
        code: values
        for code, values in values_by_city.items()
        if len(values) == 12 and sum(values)
    }
    assignments = collect_sorted(analysis.city_clusters(spark, data_dir("sf0.1")))
    assert [row[:2] for row in assignments] == [
        (code, sum(values)) for code, values in complete_cities.items()
    ]
    profiles = np.array(
        [np.array(values) / sum(values) for values in complete_cities.values()]
    )
    labels = np.array([row[2] for row in assignments])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[np.arange(len(labels)), labels].sum()
    assert inertia <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("n_profiles", [0, 1, 6])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, n_profiles):
    rows = [(n % 2, [float(n % 2), 0.5]) for n in range(n_profiles)]
    profiles_df = create_literal_df(spark, rows, "kind int, profile array<double>")
    assignments = collect_sorted(cluster_profiles(profiles_df, 5))
    assert len(assignments) == n_profiles
    assert (
        len(set(assignments))
        == len({label for _, label in assignments})
        == min(n_profiles, 2)
    )
