"""Test helpers for locating shared datasets, building small tables and comparing results."""

import contextlib
import io
import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cubeyard import Store
from cubeyard.sources.schemas import SCHEMAS, create_literal_df

STORE_TABLES = (
    "cube_cells",
    "cube_catalog",
    "cube_periods",
    "cube_variables",
    "cube_categories",
    "geo_units",
)
# Disable automatic broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_duckdb_views(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view per Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    order_by = ", ".join(f'"{name}"' for name in exact_cols + float_cols)
    actual, expected = (
        duckdb.from_arrow(t).order(order_by).to_arrow_table()
        for t in (actual, expected)
    )
    for name in exact_cols:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert actual_value == expected_value, [
                t.slice(index, 1).to_pylist() for t in (actual, expected)
            ]
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values, expected_values = (
            t[name].cast("double").to_numpy() for t in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-11, atol=1e-11, err_msg=name
        )


def make_timestamp(hours: float = 0) -> datetime:
    """Return midnight on 2025-01-01 offset by ``hours``."""
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def make_cell(
    value, *categories, table=1, unit="n1/1", period="2024", variable="1", hours=0
) -> tuple:
    """Build a ``cube_cells`` row."""
    cell_value = None if value is None else Decimal(str(value))
    padded_categories = (
        *(*categories, None, None, None)[:3],
        list(categories[3:]) or None,
    )
    return (
        table,
        *unit.split("/"),
        period,
        variable,
        *padded_categories,
        cell_value,
        make_timestamp(hours),
    )


def make_geo_unit(key: str, *parents: str, name: str | None = None) -> tuple:
    """Build a ``geo_units`` row. ``key`` and ``parents`` use the format 'level/code'."""
    return (*key.split("/"), name, [tuple(parent.split("/")) for parent in parents])


def cube(table: int, *axes: tuple, title: str | None = None) -> tuple:
    """Build a ``cube_catalog`` row. Each axis is (classification code, name, total code)."""
    return (table, title, None, None, list(axes))


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame from ``rows`` using the declared schema of table ``name``."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def make_store(spark: SparkSession, **rows_by_table: list) -> Store:
    """Build a store from the given rows, leaving unspecified tables empty."""
    return Store.of(
        spark,
        **{
            name: table(spark, name, rows_by_table.get(name, []))
            for name in STORE_TABLES
        },
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_reply(
    reply_id: int, body, *, table=1, hours=0, header=False, path="/t/1"
) -> tuple:
    """Build a ``saved_replies`` row, serializing ``body`` to JSON if it is a list."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (reply_id, table, path, make_timestamp(hours), header, body_text)


def make_record(value, *categories, unit="1/1", period="2024", variable="1") -> dict:
    """Build a reply record with dimension codes. ``unit`` uses the format 'level number/code'."""
    level, code = unit.split("/")
    category_fields = {
        f"D{position}C": category for position, category in enumerate(categories, 4)
    }
    return {
        "NC": level,
        "D1C": code,
        "D2C": period,
        "D3C": variable,
        **category_fields,
        "V": value,
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
