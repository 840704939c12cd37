"""Reconcile stored totals with their detail cells and compute shares.

For an additive variable, each classification with a total defines *equations*: the total cell
equals the sum of the cells that differ from it only in that classification. An equation has
one term per category of one classification, regardless of cube size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.categories import category_at, replace_category_at
from cubeyard.functions.codes import collect_code_index, lookup_code
from cubeyard.model import CELL_KEY, BASE_CELL_KEY, VARIABLE_KEY
from cubeyard.operators.classifications import (
    get_categories_with_position,
    explode_classifications,
)
from cubeyard.plans.joins import sort_merge_join, lookup_join, prefilter_by_keys
from cubeyard.plans.parts import SALT_COLUMN, SaltedPartitioner
from cubeyard.store import Store

EQUATION_KEY = (*CELL_KEY, "classific_no")


def build_equation_terms(store: Store) -> DataFrame:
    """Return one row per additive cell and classification with a total, keyed by the total cell.

    ``category_code`` is the cell's original category, and ``is_total`` flags the total itself.
    Grouping the terms by equation and ``part_no`` needs no shuffle.
    """
    return _build_terms(store, _get_axes_with_totals(store))


def term_cell_key() -> list[Column]:
    """Return the key columns of a term's original cell."""
    categories = _replace_category_code("category_code")
    return [
        categories[name] if name in categories else F.col(name) for name in CELL_KEY
    ]


def restore_cell_keys(terms: DataFrame) -> DataFrame:
    """Replace the total's key on each equation term with the term's original cell key."""
    return terms.withColumns(_replace_category_code("category_code"))


def get_listed_terms(store: Store) -> DataFrame:
    """Return totals and the details in catalog categories, with the category count ``n_listed``."""
    axis_key = ["table_id", "classific_no"]
    detail_categories = (
        get_categories_with_position(store.catalog, store.categories.hint("merge"))
        .filter("category_code != total_code")
        .groupBy(*axis_key)
        .agg(
            F.expr(collect_code_index("category_code", "true")).alias("details"),
            F.count("*"),
        )
        .toDF(*axis_key, "details", "n_listed")
    )
    axes = sort_merge_join(
        _get_axes_with_totals(store), detail_categories, axis_key, "left"
    )
    n_listed = F.expr(f"IF({lookup_code('details', 'category_code')}, n_listed, NULL)")
    terms = (
        _build_terms(store, axes, store.categories)
        .withColumn("n_listed", n_listed)
        .drop("details")
    )
    return terms.filter("is_total OR n_listed IS NOT NULL")


def compute_shares(store: Store) -> DataFrame:
    """Compute each detail cell's share of its stored total, once per applicable classification."""
    terms = build_equation_terms(store).withColumn(
        "cell_value", F.col("cell_value").cast("double")
    )
    total = F.expr("max(IF(is_total, cell_value, NULL))").over(
        Window.partitionBy(*EQUATION_KEY, SALT_COLUMN)
    )
    details = terms.withColumn("total_value", total).filter("NOT is_total")
    return restore_cell_keys(details).selectExpr(
        *EQUATION_KEY,
        "cell_value",
        "total_value",
        "cell_value / nullif(total_value, 0) AS share",
    )


def audit_category_totals(store: Store) -> DataFrame:
    """Return totals that differ from the exact sum of their details, where no detail is missing."""
    return (
        get_listed_terms(store)
        .filter("cell_value IS NOT NULL")
        .groupBy(*EQUATION_KEY, SALT_COLUMN)
        .agg(
            F.expr("max(IF(is_total, cell_value, NULL)) AS total_value"),
            F.expr("sum(IF(is_total, NULL, cell_value)) AS detail_sum"),
            F.count("n_listed").alias("n_details"),
            F.max("n_listed").alias("n_listed"),
        )
        .filter("n_details = n_listed AND total_value != detail_sum")
        .drop("n_listed", SALT_COLUMN)
    )


def _get_axes_with_totals(store: Store) -> DataFrame:
    axes = explode_classifications(store.catalog).filter("total_code IS NOT NULL")
    return axes.select("table_id", "classific_no", "total_code")


def _build_terms(store: Store, axes: DataFrame, *sized_by: DataFrame) -> DataFrame:
    """Expand cells into terms after co-partitioning each equation's cells on their base key."""
    has_total = "exists(classifications, axis -> axis.total_code IS NOT NULL)"
    cubes = store.catalog.filter(has_total).select("table_id")
    additive_variables = lookup_join(
        store.variables.filter("additive"), cubes, ["table_id"], "semi"
    )
    variable_indexes = additive_variables.groupBy("table_id").agg(
        F.expr(collect_code_index("variable_code", "true")).alias("summed")
    )
    partitioner = SaltedPartitioner(
        store.cells, ["table_id"], [store.variables, *sized_by]
    )
    cells = prefilter_by_keys(
        store.cells.select(*CELL_KEY, "cell_value"),
        additive_variables.select(*VARIABLE_KEY),
    )
    return (
        partitioner.join(
            partitioner.deal(cells, BASE_CELL_KEY),
            sort_merge_join(axes, variable_indexes, ["table_id"]),
            "inner",
        )
        .withColumn("category_code", F.expr(category_at("classific_no")))
        .filter(
            f"category_code IS NOT NULL AND {lookup_code('summed', 'variable_code')}"
        )
        .withColumns(_replace_category_code("total_code"))
        .withColumn("is_total", F.expr("category_code = total_code"))
        .drop("total_code", "summed")
    )


def _replace_category_code(code_col: str) -> dict[str, Column]:
    return {
        name: F.expr(sql)
        for name, sql in replace_category_at("classific_no", code_col).items()
    }
