"""Tests for exact recovery of null cells from totals and imputation of the remaining nulls."""

import random
from decimal import Decimal, localcontext
from itertools import count, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from cubeyard import Store, queries
from cubeyard.model import CELL_KEY
from cubeyard.operators.imputation import impute_cells, impute_with_holdout
from cubeyard.operators.recovery import recover_cells
from tests.support import (
    STORE_TABLES,
    assert_same_rows,
    make_cell,
    cube,
    data_dir,
    collect_sorted,
    make_store,
)

ADDITIVE = [(1, "1", None, 0, 0, True, True)]


def reference_imputation(store: Store) -> list[tuple]:
    values = {tuple(row[:9]): row.cell_value for row in store.cells.collect()}
    additive = set(
        collect_sorted(store.variables.filter("additive"), "table_id", "variable_code")
    )
    axes = {row.table_id: row.classifications or [] for row in store.catalog.collect()}
    codes_by_axis = {}
    for table_id, axis, code, _ in store.categories.collect():
        codes_by_axis.setdefault((table_id, axis), []).append(code)
    equations = []
    for total in values:
        for k, axis in enumerate(axes.get(total[0], []), 1):
            if (
                (total[0], total[4]) in additive
                and axis[2] is not None
                and total[4 + k] == axis[2]
            ):
                codes = [
                    code
                    for code in codes_by_axis.get((total[0], axis[0]), [])
                    if code != axis[2]
                ]
                details = [(*total[: 4 + k], code, *total[5 + k :]) for code in codes]
                if details and all(detail in values for detail in details):
                    equations.append((k, total, details))
    recovered = []
    for pass_no in count(1):
        solutions = {}
        for k, total, details in sorted(equations, key=lambda equation: equation[0]):
            null_keys = [
                cell_key for cell_key in (total, *details) if values[cell_key] is None
            ]
            if len(null_keys) == 1:
                with localcontext(prec=50):
                    known_sum = sum(values[detail] or 0 for detail in details)
                    value = (
                        known_sum if null_keys == [total] else values[total] - known_sum
                    )
                solutions.setdefault(null_keys[0], (value, pass_no, k))
        if not solutions:
            return recovered
        values.update(
            {cell_key: solution[0] for cell_key, solution in solutions.items()}
        )
        recovered += [
            (*cell_key, *solution) for cell_key, solution in solutions.items()
        ]


def make_grid_store(spark, size: int, value_fn) -> Store:
    """Build a two-classification cube with values ``value_fn(row, column)``; 0 is the total."""
    codes = [str(code) for code in range(size)]
    return make_store(
        spark,
        cube_catalog=[cube(1, ("c1", None, "0"), ("c2", None, "0"))],
        cube_variables=ADDITIVE,
        cube_categories=[
            (1, axis, code, None) for axis in ("c1", "c2") for code in codes
        ],
        cube_cells=[
            make_cell(value_fn(int(a), int(b)), a, b) for a, b in product(codes, codes)
        ],
    )


def test_recovery_matches_reference_implementation(shared_store):
    assert set(collect_sorted(recover_cells(shared_store))) == set(
        reference_imputation(shared_store)
    )


def test_recovers_long_chain_of_dependent_nulls_at_full_precision(spark, as_if_large):
    rng = random.Random(5)

    def generate_value(row: int, column: int) -> str | None:
        return (
            None if column - row in (0, 1) else f"{rng.randrange(10**19)}.{column:09d}"
        )

    store = make_grid_store(spark, 10, generate_value)
    expected = reference_imputation(store)
    assert max(row[-2] for row in expected) > 8
    assert collect_sorted(recover_cells(store)) == sorted(
        expected, key=lambda row: row[5:7]
    )


def test_allocates_remainder_of_total_across_null_details(spark):
    values_by_year = {
        "2022": (40, 10, 30),
        "2023": (100, None, None),
        "2024": (50, None, 20),
    }
    store = make_store(
        spark,
        cube_catalog=[cube(1, ("c1", None, "0"))],
        cube_variables=ADDITIVE,
        cube_categories=[(1, "c1", code, None) for code in "012"],
        cube_cells=[
            make_cell(value, str(code), period=year)
            for year, values in values_by_year.items()
            for code, value in enumerate(values)
        ],
    )
    estimates_df = impute_cells(store)
    first, second, exact = collect_sorted(
        estimates_df, "period_code", "cat1", "method", "estimate"
    )
    assert exact == ("2024", "1", "arithmetic", 30)
    assert (first[:3], second[:3]) == (
        ("2023", "1", "published_total"),
        ("2023", "2", "published_total"),
    )
    assert first[3] + second[3] == pytest.approx(100)
    assert first[3] < second[3]


def test_selects_best_available_imputation_method_per_cell(spark):
    series = {
        ("n6/1", "1"): (10, 20, 30),
        ("n6/2", "1"): (100, 200, None),
        ("n6/3", "1"): (None,),
        ("n6/4", "1"): (None,),
        ("n3/1", "3"): (4, None, 8),
        ("n3/1", "2"): (None,),
    }
    cells = [
        make_cell(value, unit=geo_key, variable=variable, period=str(year))
        for (geo_key, variable), values in series.items()
        for year, value in enumerate(values, 2020)
    ]
    # A second cube puts city 3 at 100 times the size of city 1. No cube has a value for city 4.
    cells += [
        make_cell(size, table=2, unit=f"n6/{n}")
        for n, size in enumerate((1, 10, 100), 1)
    ]
    variables = [*ADDITIVE, (2, *ADDITIVE[0][1:])]
    estimates_df = impute_cells(
        make_store(spark, cube_variables=variables, cube_cells=cells)
    )
    assert collect_sorted(estimates_df, "method", "estimate") == [
        ("none", None),
        ("none", None),
        ("peers", pytest.approx(1000, rel=0.4)),
        ("series", pytest.approx(6)),
        ("series_and_peers", pytest.approx(300, rel=0.3)),
    ]


def test_estimates_are_close_to_masked_values(spark, shared_store):
    is_masked = F.pmod(F.xxhash64(*CELL_KEY), 8) == 0
    tables = {name: shared_store.table(name) for name in STORE_TABLES}
    masked_df = shared_store.cells.withColumn(
        "cell_value", F.when(~is_masked, F.col("cell_value"))
    )
    estimates = impute_cells(
        Store.of(spark, **tables | {"cube_cells": masked_df})
    ).collect()
    additive = set(
        collect_sorted(
            shared_store.variables.filter("additive"), "table_id", "variable_code"
        )
    )
    actuals = {
        row[:9]: row.cell_value
        for row in shared_store.cells.filter(is_masked).collect()
    }
    errors_by_method = {}
    for row in estimates:
        if (
            (row.table_id, row.variable_code) in additive
            and actuals.get(row[:9])
            and row.estimate
        ):
            relative_error = abs(Decimal(row.estimate) / actuals[row[:9]] - 1)
            errors_by_method.setdefault(row.method, []).append(relative_error)
    assert len(estimates) == len({row[:9] for row in estimates})
    for method in ("published_total", "series_and_peers"):
        assert len(errors_by_method[method]) > 500
        assert median(errors_by_method[method]) < 0.06


def test_holdout_median_error_is_within_tolerance(spark):
    estimates_df = queries.analysis.missing_cell_estimates(spark, data_dir("sf0.1"))
    holdout_df = estimates_df.filter(
        "held_out AND actual_value > 0 AND estimate IS NOT NULL"
    )
    errors_df = holdout_df.groupBy(F.expr("n_known > 0")).agg(
        F.count("*"), F.expr("median(abs(estimate / actual_value - 1))")
    )
    (_, n_isolated, isolated_error), (_, n_in_series, in_series_error) = collect_sorted(
        errors_df
    )
    assert n_isolated >= 400 and isolated_error <= 0.6
    assert n_in_series >= 1000 and in_series_error <= 0.035


def test_holdout_values_do_not_leak_into_estimates(shared_store):
    is_held_out = F.expr(
        "pmod(xxhash64(geo_code, period_code), 9) = 0 AND variable_code = '1'"
    )
    cells_df = shared_store.cube(101)
    perturbed_df = cells_df.withColumn(
        "cell_value", F.when(is_held_out, -1).otherwise(1) * F.col("cell_value")
    )
    baseline_estimates, perturbed_estimates = (
        impute_with_holdout(shared_store.with_cells(df), is_held_out)
        .drop("actual_value")
        .toArrow()
        for df in (cells_df, perturbed_df.to(cells_df.schema))
    )
    assert_same_rows(baseline_estimates, perturbed_estimates)
