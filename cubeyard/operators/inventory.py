"""Summarize stored cells and check their referential integrity against the catalog."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.categories import category_at
from cubeyard.model import PERIOD_KEY, UNIT_KEY, VARIABLE_KEY
from cubeyard.operators.classifications import (
    get_cube_axes,
    get_categories_with_position,
)
from cubeyard.plans.joins import sort_merge_join, lookup_join
from cubeyard.store import Store


def manifest(cells: DataFrame) -> DataFrame:
    """Summarize cells per cube and period. The checksum deliberately sums both totals and details."""
    return cells.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_cells"),
        F.count_if(F.isnull("cell_value")).alias("n_null"),
        F.count_distinct(*UNIT_KEY).alias("n_units"),
        F.sum("cell_value").alias("value_checksum"),
        F.max("updated_at").alias("last_updated"),
    )


def with_catalog_flag(cells: DataFrame, store: Store) -> DataFrame:
    """Add ``is_listed``, which is true if a cell's cube, period and variable are in the catalog."""
    lookups = {
        ("table_id",): store.catalog,
        PERIOD_KEY: store.periods,
        VARIABLE_KEY: store.variables,
    }
    flag_cols = [f"lists_{join_keys[-1]}" for join_keys in lookups]
    for (join_keys, lookup_df), flag_col in zip(
        lookups.items(), flag_cols, strict=True
    ):
        cells = lookup_join(
            cells, lookup_df.selectExpr(*join_keys, f"true AS {flag_col}"), join_keys
        )
    return cells.withColumn(
        "is_listed", F.expr(f"({' AND '.join(flag_cols)}) IS TRUE")
    ).drop(*flag_cols)


def find_orphan_codes(store: Store) -> DataFrame:
    """Find codes missing from the catalog, with cell counts per cube, ``problem`` and code.

    ``problem`` is 'table' if the cube itself is not catalogued; otherwise it is 'period',
    'variable', 'unit', 'cat1', 'cat2' and so on. Cells are aggregated before the catalog join.
    """
    orphan_members = _find_orphan_members(store)
    orphan_units = _find_orphan_units(store)
    orphans = orphan_members.unionByName(orphan_units, allowMissingColumns=True)
    is_reportable = """problem = 'table' OR axes IS NOT NULL AND (
        code IS NOT NULL OR classific_no IS NULL OR get(axes, classific_no - 1) IS NOT NULL)"""
    problems = sort_merge_join(
        orphans, get_cube_axes(store.catalog), ["table_id"], "left"
    ).filter(is_reportable)
    return problems.groupBy("table_id", "problem", "code").agg(
        F.sum("count").alias("n_cells")
    )


def _find_orphan_members(store: Store) -> DataFrame:
    """Find orphan table, period, variable and category codes.

    Each column is aggregated separately, since a cube has few members but many combinations.
    """
    checks = [
        ("table", "string(table_id)", None),
        ("period", "period_code", None),
        ("variable", "variable_code", None),
        *((f"cat{k}", category_at(k), k) for k in store.positions),
    ]
    count_dfs = (
        store.cells.groupBy("table_id", F.expr(code_sql).alias("code"))
        .count()
        .withColumns({"problem": F.lit(problem), "classific_no": F.lit(k).cast("int")})
        for problem, code_sql, k in checks
    )
    categories = get_categories_with_position(
        store.catalog, store.categories.hint("merge")
    )
    catalog_codes = (
        store.catalog.selectExpr(
            "table_id", "string(table_id) AS code", "'table' AS problem"
        )
        .union(store.periods.selectExpr(*PERIOD_KEY, "'period'"))
        .union(store.variables.selectExpr(*VARIABLE_KEY, "'variable'"))
        .union(
            categories.selectExpr("table_id", "category_code", "'cat' || classific_no")
        )
    )
    counts = reduce(DataFrame.union, count_dfs)
    flagged_codes = catalog_codes.selectExpr("*", "true AS is_listed")
    joined = sort_merge_join(counts, flagged_codes, catalog_codes.columns, "left")
    return joined.filter("is_listed IS NULL").drop("is_listed")


def _find_orphan_units(store: Store) -> DataFrame:
    counts = store.cells.groupBy("table_id", *UNIT_KEY).count()
    # Avoid a semi or anti join: Spark would push it below the aggregation and sort every cell.
    joined = lookup_join(
        counts, store.units.selectExpr(*UNIT_KEY, "true AS is_listed"), UNIT_KEY
    )
    return joined.filter("is_listed IS NULL").selectExpr(
        "table_id", "'unit' AS problem", "geo_level || '/' || geo_code AS code", "count"
    )


def count_rows_by_cube(**tables: DataFrame) -> DataFrame:
    """Count rows per cube, with one count column named after each input table.

    The tables are unioned rather than joined, so large cubes are partially aggregated before
    the only shuffle.
    """
    tagged_dfs = (
        df.select("table_id", F.lit(name).alias("origin"))
        for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("origin") == name).alias(name) for name in tables)
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("table_id").agg(*count_exprs)
    )
