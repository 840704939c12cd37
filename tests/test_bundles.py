"""Test that bundled shuffles match unbundled results without shuffling individual cell rows."""

import pytest
from pyspark.sql import functions as F

from cubeyard import queries
from cubeyard.operators.presentation import apply_format
from cubeyard.plans import bundles
from cubeyard.plans.joins import join_cells, sort_merge_join
from cubeyard.plans.staging import stage_to_disk
from cubeyard.queries import sql
from cubeyard.selection import Format
from cubeyard.sources.schemas import create_literal_df
from tests.support import make_cell, cube, make_store, table, make_geo_unit
from tests.test_shuffles import collect_with_shuffles

YEARS = [str(year) for year in range(1995, 2025)]
CELLS = [
    make_cell(city + int(year), code, unit=f"n6/{city}", period=year)
    for city in range(60)
    for year in YEARS
    for code in "01"
]
EDGE_CASE_CELLS = [
    *[make_cell(None, "9", unit="n3/1", period="1900")] * 2,
    make_cell("-1234567890123456789.123456789", table=2),
    make_cell(1, "0", None, "", None, "5", table=3),
]


@pytest.fixture(scope="module")
def store(spark):
    base_store = make_store(
        spark,
        cube_cells=CELLS + EDGE_CASE_CELLS,
        cube_catalog=[cube(1, ("c1", "Kind", "0"))],
        cube_periods=[(1, year, f"Year {year}") for year in YEARS],
        cube_variables=[(1, "1", "Count", 0, 0, True, True)],
        cube_categories=[(1, "c1", "0", "Total"), (1, "c1", "1", None)],
        geo_units=[
            make_geo_unit(f"n6/{city}", name=f"São {city}") for city in range(1, 60)
        ],
    )
    return base_store.with_cells(stage_to_disk(base_store.cells, "cells"))


@pytest.fixture
def in_bundles(as_if_large, monkeypatch):
    """Force bundling at any row count, with chunks small enough that a task gets several."""
    monkeypatch.setattr(bundles, "WORTH_BUNDLING_ROWS", 0)
    monkeypatch.setattr(bundles, "PORTION_BYTES", 2000)


def sort_rows(rows: list) -> list:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("shown", [Format.TERRITORY_CODES_AND_NAMES, Format.NAMES])
def test_name_lookup_avoids_row_level_shuffle(store, request, shown):
    expected = apply_format(store.cells, store, shown, [1]).collect()
    request.getfixturevalue("in_bundles")
    formatted_df = apply_format(store.cells, store, shown, [1])
    rows, shuffles = collect_with_shuffles(
        formatted_df.select("*", F.spark_partition_id()), least=len(CELLS) // 4
    )
    assert sort_rows([row[:-1] for row in rows]) == sort_rows(expected)
    assert len({row[-1] for row in rows if row.table_id == 1}) > 1
    assert shuffles == []


def test_name_lookup_splits_only_large_cubes_across_partitions(
    spark, store, as_if_large
):
    n_small_cubes = 20 * spark.sparkContext.defaultParallelism + 80
    small_size = 1200
    large_size = 30_000
    keys_df = spark.range(large_size + n_small_cubes * small_size).selectExpr(
        f"IF(id < {large_size}, 1, 2 + (id - {large_size}) DIV {small_size}) AS table_id",
        "string(id) AS geo_code",
    )
    template_df = store.cells.filter("table_id = 1").limit(1).drop(*keys_df.columns)
    cells_df = stage_to_disk(keys_df.crossJoin(F.broadcast(template_df)), "cells")
    formatted_df = apply_format(cells_df, store, Format.NAMES, [1]).withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = (F.count("*"), F.count("period_name"), F.count_distinct("task") > 1)
    assert sorted(
        map(tuple, formatted_df.groupBy("table_id").agg(*agg_exprs).collect())
    ) == [
        (1, large_size, large_size, True),
        *((2 + n, small_size, 0, False) for n in range(n_small_cubes)),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_bundled_join_matches_sort_merge_join_on_null_and_duplicate_keys(
    spark, in_bundles, how
):
    keys = [
        (code, category, more_cats)
        for code in (None, "", "1")
        for category in (None, "", "é")
        for more_cats in (None, [], [""], [None], [None, "a"], ["a"], ["a", ""])
    ]
    schema = "geo_code string, cat1 string, more_cats array<string>, n int"
    left_df, right_df = (
        create_literal_df(spark, [(*key, n) for n, key in enumerate(side_keys)], schema)
        for side_keys in (keys[3:] + keys[::5], keys[:-3] + keys[::4])
    )
    left_df = left_df.selectExpr("*", "true AS is_left")
    right_df = right_df.selectExpr("* EXCEPT (n)", "n / 2 AS half", "true AS is_right")
    join_keys = ["geo_code", "cat1", "more_cats"]
    bundled_df = join_cells(left_df, right_df, join_keys, how)
    expected_df = sort_merge_join(left_df, right_df, join_keys, how)
    assert bundled_df.dtypes == expected_df.dtypes
    assert sort_rows(bundled_df.collect()) == sort_rows(expected_df.collect())
