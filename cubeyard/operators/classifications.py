"""Map cell categories to cube classifications."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.categories import (
    N_LEADING_CATEGORIES,
    all_categories_match,
    category_at,
)
from cubeyard.plans.joins import lookup_join

# Predicate for ``all_categories_match``: the category is the axis total, or null if there is no axis.
IS_TOTAL_SQL = "IF({axis} IS NULL, {cat} IS NULL, {cat} = {axis}.total_code)"


def explode_classifications(catalog: DataFrame) -> DataFrame:
    """Return one row per cube and classification, with its 1-based position as ``classific_no``."""
    entries = catalog.selectExpr(
        "table_id", "posexplode(classifications) AS (index, entry)"
    )
    return entries.filter("entry IS NOT NULL").selectExpr(
        "table_id", "index + 1 AS classific_no", "entry.*"
    )


def get_categories_with_position(
    catalog: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join each category to the 1-based position of its classification."""
    positions = explode_classifications(catalog).drop("classific_name")
    return categories.join(positions, ["table_id", "classific_code"])


def get_cube_axes(catalog: DataFrame) -> DataFrame:
    """Return one row per cube with ``axes``, a possibly empty array of classifications by position."""
    return catalog.selectExpr("table_id", "coalesce(classifications, array()) AS axes")


def get_category_positions(catalog: DataFrame) -> range:
    """Return the range of classification positions in use, always including the leading three."""
    (max_axes,) = catalog.selectExpr("max(array_size(classifications))").first()
    return range(1, max(max_axes or 0, N_LEADING_CATEGORIES) + 1)


def with_category_columns(cells: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Add a ``catK`` column, like the leading three, for each position K in ``positions``."""
    return cells.withColumns({f"cat{k}": F.expr(category_at(k)) for k in positions})


def filter_grand_totals(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the cells of catalogued cubes in which every category is its classification's total."""
    is_grand_total = F.expr(all_categories_match(IS_TOTAL_SQL))
    return lookup_join(
        cells, get_cube_axes(catalog), ["table_id"], "semi", where=is_grand_total
    )
