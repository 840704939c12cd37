"""Test cube design validation and sketch-based approximate measures."""

from bisect import bisect_left, bisect_right
import re
from dataclasses import replace
from datetime import date

import pytest

from cubeyard import (
    Classification,
    CubeDesign,
    Measure,
    Store,
)
from cubeyard.queries import cubes
from cubeyard.sources.published import publish
from cubeyard.sources.schemas import create_literal_df
from tests.support import (
    data_dir,
    create_duckdb_views,
    collect_sorted,
    table,
    make_geo_unit,
)

DESIGN = CubeDesign(
    table_id=7,
    title="Sales",
    unit_level="n6",
    unit_column="city",
    levels=("n3", "n6"),
    date_column="day",
    period="year",
    classifications=(Classification("c1", "Kind", "kind"),),
    measures=(
        Measure("1", "Sales", "count"),
        Measure("2", "Least price", "min", "price"),
    ),
)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1, date(2024, 1, 1), "a", 5),
        (1, date(2024, 2, 1), "0", 3),
        (2, date(2024, 3, 1), None, None),
        (2, date(2023, 3, 1), "a", None),
        (9, date(2024, 1, 1), "a", 1),
        (1, None, "a", 1),
    ]
    return create_literal_df(spark, rows, "city int, day date, kind string, price int")


@pytest.fixture
def territories(spark, tmp_path):
    units_df = table(
        spark,
        "geo_units",
        [make_geo_unit("n6/1", "n3/1", "n3/2"), make_geo_unit("n6/2", "n3/1")],
    )
    publish(units_df, f"{tmp_path}/geo_units")
    return Store.open(spark, str(tmp_path))


def test_rejects_invalid_designs():
    with pytest.raises(ValueError, match="aggregate"):
        Measure("1", "Mean", "avg", "price")
    with pytest.raises(ValueError, match="at least one measure"):
        replace(DESIGN, measures=[])


@pytest.fixture(scope="module")
def records_by_cell(spark):
    """Group the shared survey records by every geographic unit and period they roll up to."""
    store = Store.open(spark, data_dir("sf0.1"))
    rollup_units = {
        code: [("n6", code)]
        for (code,) in collect_sorted(
            store.units.filter("geo_level = 'n6'"), "geo_code"
        )
    }
    for _, code, *ancestor, _ in collect_sorted(store.containment("n6")):
        if ancestor[0] in ("n1", "n2", "n3"):
            rollup_units[code].append(tuple(ancestor))
    records = create_duckdb_views(data_dir("sf0.1")).execute(
        """SELECT DISTINCT record_id, city_code, year(observed_on)::VARCHAR, respondent_id, amount
           FROM survey_records WHERE observed_on IS NOT NULL"""
    )
    cells = {}
    for _, city, year, *measure_values in records.fetchall():
        for geo_key in rollup_units.get(city, []):
            for period in (year, "all"):
                cells.setdefault((*geo_key, period), []).append(measure_values)
    return cells


def get_known_values(records_by_cell: dict, index: int) -> dict:
    values_by_cell = {
        key: [r[index] for r in rows if r[index] is not None]
        for key, rows in records_by_cell.items()
    }
    return {key: sorted(values) for key, values in values_by_cell.items() if values}


def test_approx_distinct_respondents_are_within_tolerance(spark, records_by_cell):
    ids_by_cell = get_known_values(records_by_cell, 0)
    rows = collect_sorted(cubes.cube_distinct_respondents(spark, data_dir("sf0.1")))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(ids) for key, ids in ids_by_cell.items()
    }
    errors = [
        (abs(row[4] - len(set(ids_by_cell[row[:3]]))), len(set(ids_by_cell[row[:3]])))
        for row in rows
    ]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, records_by_cell
):
    amounts_by_cell = get_known_values(records_by_cell, 1)
    rows = collect_sorted(cubes.cube_amount_quantiles(spark, data_dir("sf0.1")))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(values) for key, values in amounts_by_cell.items()
    }
    for row in rows:
        amounts = amounts_by_cell[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * len(amounts)
            assert upper_rank >= (quantile - 0.01) * len(amounts)
