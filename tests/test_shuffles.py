"""Tests for the number and parallelism of cell shuffles when no catalog table is broadcast."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.codes import collect_code_index, lookup_code
from cubeyard.operators import imputation, recovery, regional, series, totals
from cubeyard.operators.inventory import find_orphan_codes
from cubeyard.operators.presentation import apply_format
from cubeyard.operators.selectors import select_additive_variables
from cubeyard.plans import lanes
from cubeyard.plans.sizing import CELL_EXPANSION_FACTOR, get_input_bytes
from cubeyard.plans.staging import stage_to_disk
from cubeyard.selection import Format
from tests.support import (
    make_cell,
    cube,
    collect_sorted,
    make_store,
    table,
    make_geo_unit,
)

MONTHS = [f"{year}{month:02d}" for year in (2023, 2024) for month in range(1, 13)]
CITIES = [f"n6/{number}" for number in range(20)]
N_CELLS = 3 * len(MONTHS) * (len(CITIES) + 1)
N_TASKS = 16


class ShuffleStats(NamedTuple):
    n_rows: int
    n_tasks: int


def iter_shuffles(plan) -> Iterator[ShuffleStats]:
    operator = plan.nodeName()
    if operator == "AdaptiveSparkPlan":
        yield from iter_shuffles(plan.executedPlan())
    elif operator.endswith("QueryStage"):
        yield from iter_shuffles(plan.plan())
    elif operator == "Exchange":
        yield ShuffleStats(
            plan.metrics().apply("shuffleRecordsWritten").value(), plan.numPartitions()
        )
    for index in range(plan.children().size()):
        yield from iter_shuffles(plan.children().apply(index))


def collect_with_shuffles(
    df: DataFrame, least: int = N_CELLS // 4
) -> tuple[list, list[ShuffleStats]]:
    """Return the rows of ``df`` and stats for each shuffle that wrote more than ``least`` rows."""
    rows = df.collect()
    shuffles = iter_shuffles(df._jdf.queryExecution().executedPlan())
    return rows, [shuffle for shuffle in shuffles if shuffle.n_rows > least]


@pytest.fixture(scope="module")
def store(spark):
    """Build 20 identical cities and their nation, with one null detail and one inflated total."""
    overrides = {("n6/0", "202303", "1"): None, ("n6/1", "202304", "0"): 4}
    cells = [
        make_cell(
            overrides.get((geo_key, month, code), value * scale),
            code,
            unit=geo_key,
            period=month,
        )
        for geo_key, scale in [("n1/1", len(CITIES)), *((city, 1) for city in CITIES)]
        for month in MONTHS
        for code, value in (("0", 3), ("1", 1), ("2", 2))
    ]
    base_store = make_store(
        spark,
        cube_cells=cells,
        cube_catalog=[cube(1, ("c1", "Kind", "0"))],
        cube_periods=[(1, month, f"Month {month}") for month in MONTHS],
        cube_variables=[(1, "1", "Count", 0, 0, True, True)],
        cube_categories=[(1, "c1", code, f"Kind {code}") for code in "012"],
        geo_units=[
            make_geo_unit("n1/1"),
            *(make_geo_unit(city, "n1/1", name=city) for city in CITIES[1:]),
        ],
    )
    return base_store.with_cells(stage_to_disk(base_store.cells, "cells"))


def test_code_lookup_matches_only_indexed_codes(spark):
    index_df = spark.range(500).agg(
        F.expr(collect_code_index("string(id)", "-id")).alias("codes")
    )
    probe_df = spark.range(502).crossJoin(index_df)
    result_df = probe_df.selectExpr(
        "id", lookup_code("codes", "nullif(string(id), '501')")
    )
    assert collect_sorted(result_df) == [
        (n, -n if n < 500 else None) for n in range(502)
    ]


def test_series_fit_uses_one_shuffle(store, as_if_large):
    rows, shuffles = collect_with_shuffles(imputation._fit_series(store))
    assert sum(row.n_known for row in rows) == N_CELLS - 1
    assert [shuffle.n_rows for shuffle in shuffles] == [N_CELLS]


@pytest.fixture(scope="module")
def crowded_store(spark, store):
    """Extend the store with 300 single-cell cubes, each in its own geographic unit."""
    table_ids = range(2, 302)
    extra_rows = {
        "cube_cells": [make_cell(n, table=n, unit=f"n10/{n}") for n in table_ids],
        "cube_periods": [(n, "2024", f"Year of {n}") for n in table_ids[1:]],
        "geo_units": [
            make_geo_unit(f"n10/{n}", name=f"District {n}") for n in table_ids[:-1]
        ],
    }
    extra_rows["cube_cells"] += [
        make_cell(7, "9", unit="n10/2"),
        make_cell(8, table=3, unit="n6/1"),
    ]
    tables = {
        name: store.table(name).union(table(spark, name, rows))
        for name, rows in extra_rows.items()
    }
    return store.with_tables(
        **{name: stage_to_disk(df, name) for name, df in tables.items()}
    )


@pytest.mark.parametrize(
    "shown",
    [
        Format.CODES_AND_NAMES,
        Format.TERRITORY_CODES_AND_NAMES,
        Format.NAMES,
    ],
)
def test_name_lookup_avoids_shuffle_for_hot_cubes_and_units(
    crowded_store, configure, monkeypatch, shown
):
    expected = apply_format(crowded_store.cells, crowded_store, shown, [1]).collect()
    monkeypatch.setattr(lanes, "WORTH_PARTING_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    rows, shuffles = collect_with_shuffles(
        apply_format(crowded_store.cells, crowded_store, shown, [1])
    )
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert shuffles == []


def test_orphan_detection_does_not_shuffle_cells(store, as_if_large):
    rows, shuffles = collect_with_shuffles(find_orphan_codes(store))
    assert rows == [(1, "unit", "n6/0", 3 * len(MONTHS))]
    assert shuffles == []


def test_category_totals_audit_uses_one_shuffle(store, as_if_large):
    rows, shuffles = collect_with_shuffles(totals.audit_category_totals(store))
    assert [(row.geo_code, row.total_value, row.detail_sum) for row in rows] == [
        ("1", 4, 3)
    ]
    assert len(shuffles) == 1


def test_recovery_shuffles_only_groups_with_nulls(store, as_if_large):
    rows, shuffles = collect_with_shuffles(recovery._get_null_terms(store))
    assert [(row.period_code, row.n_unknown, row.remainder) for row in rows] == [
        ("202303", 1, 1)
    ]
    assert shuffles == []


@pytest.fixture
def small_tasks(store, configure):
    """Set the advisory partition size so cells span twice the session's shuffle partitions."""
    partition_bytes = get_input_bytes(store.cells) * CELL_EXPANSION_FACTOR // N_TASKS
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))


def test_territory_totals_audit_sizes_partitions_by_memory(
    store, as_if_large, small_tasks
):
    rows, shuffles = collect_with_shuffles(
        regional.audit_territory_totals(store), least=N_CELLS * 9 // 10
    )
    assert len(rows) == 3 * len(MONTHS)
    assert {(row.n_cities, row.verdict) for row in rows} == {
        (len(CITIES) - 1, "cities_below")
    }
    assert min(shuffle.n_tasks for shuffle in shuffles) >= N_TASKS


def test_resampling_uses_one_shuffle_and_sizes_partitions_by_memory(
    store, as_if_large, small_tasks
):
    rows, shuffles = collect_with_shuffles(
        series.resample_quarterly_and_yearly(store.cells, store.variables)
    )
    assert sorted(row.span_code for row in rows if not row.is_complete) == [
        "2023",
        "2023Q1",
    ]
    assert [shuffle.n_tasks >= N_TASKS for shuffle in shuffles] == [True]


def test_gap_detection_uses_one_shuffle(store, as_if_large):
    rows, shuffles = collect_with_shuffles(series.find_gaps(store.cells, store.periods))
    assert [row[-4:] for row in rows] == [("202303", "202303", 1, 1)]
    assert len(shuffles) == 1


def test_compute_shares_uses_one_shuffle(store, as_if_large):
    rows, shuffles = collect_with_shuffles(totals.compute_shares(store))
    assert {row.share for row in rows} == {1 / 3, 2 / 3, 1 / 4, 2 / 4, None}
    assert len(shuffles) == 1


def test_seasonal_adjustment_sizes_partitions_by_memory(
    store, as_if_large, small_tasks
):
    additive_df = select_additive_variables(store.cells, store.variables)
    rows, shuffles = collect_with_shuffles(series.adjust_for_seasonality(additive_df))
    assert len(rows) == N_CELLS - len(MONTHS)
    assert min(shuffle.n_tasks for shuffle in shuffles) >= N_TASKS
