"""Tests for slice_cube, for single requests and tables of requests."""

import re
from itertools import product

import pytest

from cubeyard import Store, slice_cube
from cubeyard.operators.selectors import find_missing_totals
from cubeyard.selection import parse_path
from tests.support import (
    make_cell,
    cube,
    data_dir,
    get_physical_plan,
    collect_sorted,
    make_store,
    table,
    make_geo_unit,
)


@pytest.fixture(scope="module")
def store(spark) -> Store:
    return make_store(
        spark,
        cube_catalog=[cube(1, ("c1", "Tipo", "9"), ("c2", "TIPO", None)), cube(2)],
        cube_periods=[
            (1, "2023", "Ano 2023"),
            (1, "2024", "Ano 2024"),
            (2, "2024", None),
        ],
        cube_variables=[
            (1, "1", "Gasto", 2, 3, True, True),
            (1, "2", "Outro", None, None, False, True),
            (2, "1", "Gasto", 0, 0, True, True),
        ],
        cube_categories=[(1, "c1", "9", "Total"), (1, "c2", "a", "Primeira")],
        geo_units=[
            make_geo_unit("n1/1", name="País"),
            make_geo_unit("n3/1", "n1/1"),
            make_geo_unit("n6/1", "n3/1", "n3/2"),
            make_geo_unit("n6/2", "n6/1"),
        ],
        cube_cells=[
            make_cell("1.005", "9", "a"),
            make_cell(None, "1", "a"),
            make_cell("-2.5", "9", "a", variable="2"),
            make_cell(4, "9", "a", period="2023"),
            make_cell(5, "9", "a", period="2025"),
            *(
                make_cell(6, table=2, unit=key)
                for key in ("n1/1", "n3/1", "n6/1", "n6/2", "n6/3")
            ),
        ],
    )


def test_default_slice_returns_latest_national_data_with_codes_and_names(store):
    slice_df = slice_cube(store, 1)
    assert slice_df.columns == [
        *("Nível (Código)", "Nível", "Território (Código)", "Território"),
        *("Período (Código)", "Período", "Variável (Código)", "Variável"),
        *("Tipo (Código)", "Tipo", "TIPO (Código) (2)", "TIPO (2)", "Valor"),
    ]
    row_prefix = ("n1", "Brazil", "1", "País", "2024", "Ano 2024", "1", "Gasto")
    assert collect_sorted(slice_df) == [
        (*row_prefix, "1", None, "a", "Primeira", None),
        (*row_prefix, "9", "Total", "a", "Primeira", 1.01),
    ]


@pytest.mark.parametrize(
    ("number", "columns"),
    [
        (1, "geo_level geo_code period_code variable_code c2"),
        (2, "level_name geo_name period_name variable_name c2_name"),
        (3, "geo_level level_name geo_code geo_name period_name variable_name c2_name"),
    ],
)
def test_omitted_classification_defaults_to_total_in_every_format(
    store, number, columns
):
    slice_df = slice_cube(store, 1, classific="c2", header=False, format=number)
    assert slice_df.columns == [*columns.split(), "cell_value"]
    assert collect_sorted(slice_df, "cell_value") == [(1.01,)]


@pytest.mark.parametrize(
    ("digits", "values"),
    [
        ("default", [1.01, -2.5]),
        ("max", [1.005, -2.5]),
        (0, [1, -3]),
        ({2: 0}, [1.01, -3]),
    ],
)
def test_ties_round_away_from_zero(store, digits, values):
    slice_df = slice_cube(
        store, 1, [1, 2], classific="c2", header=False, format=1, digits=digits
    )
    assert [
        value for _, value in collect_sorted(slice_df, "variable_code", "cell_value")
    ] == values


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"table": 3}, "no table 3"),
        ({"table": 1, "variable": [1, 7]}, r"no variables \['7'\]"),
        ({"table": 1, "classific": ["c2", "c5"]}, r"no classifications \['c5'\]"),
        ({"table": 1, "classific": "c1"}, "c2 of table 1 has no total"),
    ],
)
def test_missing_catalog_entries_raise_value_error(store, arguments, message):
    with pytest.raises(ValueError, match=message):
        slice_cube(store, **arguments)


def test_reports_cubes_with_missing_totals(store):
    assert collect_sorted(find_missing_totals(store.catalog, ["c1"])) == [
        (1, "c2", "TIPO")
    ]
    assert collect_sorted(find_missing_totals(store.catalog, ["c2"])) == []


def test_path_overrides_other_arguments_and_logs_message(store, caplog):
    slice_df = slice_cube(
        store, [7, 8], geo="Nowhere", path="/t/2/n6/in n3 1,2/n6/1/f/c/h/n"
    )
    assert collect_sorted(slice_df, "geo_code") == [("1",), ("2",)]
    assert "other arguments are ignored" in caplog.text


def test_slice_scans_cells_once_with_predicate_pushdown(shared_store):
    slice_df = slice_cube(
        shared_store,
        101,
        1,
        "202401-202406",
        ["State", "City"],
        [None, {"State": 3}],
        "c1",
        [[1]],
    )
    plan = get_physical_plan(slice_df)
    (pushed_filters,) = re.findall(r"cube_cells\.parquet\]\nPushedFilters: (.*)", plan)
    for fragment in (
        "EqualTo(table_id,101)",
        "EqualTo(variable_code,1)",
        "EqualTo(cat1,1)",
        "202406",
    ):
        assert fragment in pushed_filters
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_slice_keeps_pushdown_and_limits_shuffles_when_catalog_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    large_store = Store.open(spark, data_dir("sf0.1"))
    plan = get_physical_plan(
        slice_cube(large_store, 101, 2, {"last": 12}, "State", None, "c1", [[0]])
    )
    (pushed_filters,) = re.findall(r"cube_cells\.parquet\]\nPushedFilters: (.*)", plan)
    assert "In(period_code, [202401," in pushed_filters
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    assert shuffle_keys == [
        "geo_level",
        "right_geo_level",
    ], "only the units' names need a shuffle"
