"""Filter cells by dimension, for a single cube or for all cubes at once.

Selectors only filter stored cells. They never aggregate, since many measures are not additive,
and a cell that is requested twice is returned once. Explicit code lists become plain predicates,
which are pushed down to the Parquet scan.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.categories import all_categories_match, category_at
from cubeyard.model import CATEGORY_COLUMNS, PERIOD_KEY, UNIT_KEY, VARIABLE_KEY
from cubeyard.operators.classifications import IS_TOTAL_SQL, get_cube_axes
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.parts import salted_lookup_join
from cubeyard.plans.staging import run_concurrently
from cubeyard.selection import Periods, Territory
from cubeyard.store import Store

# At or above this count, periods are joined to the cells instead of being inlined in a filter.
MAX_RESOLVED_PERIODS = 1000


def select_listed_variables(
    cells: DataFrame, variables: DataFrame, codes: Sequence[str]
) -> DataFrame:
    """Return the cells of the variables in ``codes`` that their cube lists, adding ``variable_name``."""
    is_requested = F.col("variable_code").isin(list(codes))
    variable_names = variables.filter(is_requested).select(
        *VARIABLE_KEY, "variable_name"
    )
    return lookup_join(
        cells.filter(is_requested), variable_names, VARIABLE_KEY, "inner"
    )


def select_default_variables(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Return the cells whose variable is in their cube's default set."""
    return lookup_join(
        cells,
        variables.filter("in_default").select(*VARIABLE_KEY),
        VARIABLE_KEY,
        "semi",
    )


def select_additive_variables(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Return the cells whose variable is additive in their cube."""
    additive_keys = variables.filter("additive").select(*VARIABLE_KEY).distinct()
    # Use an inner join: Spark would push a semi join below the shuffle that sizes its tasks.
    return salted_lookup_join(cells, additive_keys, VARIABLE_KEY, "inner")


def get_boundary_periods(periods: DataFrame, edge: str, n_periods: int) -> DataFrame:
    """Return each cube's 'first' or 'last' ``n_periods`` listed periods, with a 1-based ``period_rank``."""
    sort_order = {"first": F.asc, "last": F.desc}[edge]("period_code")
    rank = F.row_number().over(Window.partitionBy("table_id").orderBy(sort_order))
    return periods.select(*PERIOD_KEY, rank.alias("period_rank")).filter(
        F.col("period_rank") <= n_periods
    )


def select_periods(
    cells: DataFrame, periods: DataFrame, selection: Periods
) -> DataFrame:
    """Return the cells of the selected periods. First and last refer to each cube's listed periods."""
    if selection.edge:
        period_keys = get_boundary_periods(
            periods, selection.edge, selection.count
        ).select(*PERIOD_KEY)
        return lookup_join(cells, period_keys, PERIOD_KEY, "semi")
    return (
        cells.filter(in_period_ranges(selection.ranges)) if selection.ranges else cells
    )


def resolve_periods(periods: DataFrame, selection: Periods) -> Periods:
    """Resolve one cube's first or last ``periods`` to explicit codes, so the scan can be pruned."""
    if not selection.edge:
        return selection
    sorted_codes = periods.select("period_code").sort(
        "period_code", ascending=selection.edge == "first"
    )
    ranges = tuple(
        (code, code)
        for (code,) in sorted_codes.head(min(selection.count, MAX_RESOLVED_PERIODS))
    )
    return (
        Periods(ranges=ranges) if 0 < len(ranges) < MAX_RESOLVED_PERIODS else selection
    )


def in_period_ranges(ranges: Sequence[tuple[str, str]]) -> Column:
    """Return whether the period is in any of ``ranges``. Year ranges don't match monthly periods."""
    code = F.col("period_code")
    range_predicates = [
        code.between(low, high) & (F.length(code) == len(low))
        for low, high in ranges
        if low != high
    ]
    return reduce(
        or_, range_predicates, code.isin([low for low, high in ranges if low == high])
    )


def select_territories(
    cells: DataFrame, store: Store, territories: Sequence[Territory]
) -> DataFrame:
    """Return the cells whose unit matches any of ``territories``, scanning the cells once."""
    direct_predicates = [
        _matches_units(t.level, t.codes)
        for t in territories
        if t.inside in (None, t.level)
    ]
    nested_territories = [territory for territory in territories if territory.inside]
    is_direct_match = reduce(or_, direct_predicates, F.lit(False))
    if not nested_territories:
        return cells.filter(is_direct_match)
    levels = sorted({territory.level for territory in nested_territories})
    descendants = _get_descendant_units(store, nested_territories)
    candidates = cells.filter(is_direct_match | F.col("geo_level").isin(levels))
    if not direct_predicates:
        return lookup_join(candidates, descendants, UNIT_KEY, "semi")
    flagged_df = lookup_join(
        candidates,
        descendants.distinct().selectExpr("*", "true AS is_inside"),
        UNIT_KEY,
    )
    return flagged_df.filter(is_direct_match | F.col("is_inside")).drop("is_inside")


def select_breakdown(
    cells: DataFrame, catalog: DataFrame, categories: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Break cubes down by the requested classifications, filtering all others to their totals.

    ``categories`` maps classification codes to the categories to keep, or to None for all.
    Cubes that do not list each classification exactly once are excluded. The result replaces the
    category columns with one column per requested classification, whatever its position in each cube.
    """

    def flag_axis(axis: Column) -> Column:
        is_named = axis.classific_code.isin(list(categories)).alias("is_named")
        return F.when(
            axis.isNotNull(), F.struct(is_named, axis.total_code.alias("total_code"))
        )

    position_cols = {code: f"position_{index}" for index, code in enumerate(categories)}
    cube_axes = get_cube_axes(
        _filter_by_classifications(catalog, list(categories))
    ).select(
        "table_id",
        F.transform("axes", flag_axis).alias("axes"),
        *(
            F.array_position("axes.classific_code", c)
            .cast("int")
            .alias(position_cols[c])
            for c in position_cols
        ),
    )
    is_named_or_total = F.expr(
        all_categories_match("{axis}.is_named OR " + IS_TOTAL_SQL)
    )
    breakdown_df = lookup_join(
        cells, cube_axes, ["table_id"], "inner", where=is_named_or_total
    )
    for code, category_codes in categories.items():
        category = F.expr(category_at(position_cols[code]))
        breakdown_df = breakdown_df.withColumn(code, category)
        if category_codes is not None:
            breakdown_df = breakdown_df.filter(category.isin(list(category_codes)))
    return breakdown_df.drop(*CATEGORY_COLUMNS, "axes", *position_cols.values())


def find_missing_totals(
    catalog: DataFrame, classification_codes: Sequence[str]
) -> DataFrame:
    """Find the missing totals that prevent a breakdown by ``classification_codes`` alone.

    For cubes with those classifications, return one row per other classification that has no total.
    """
    entries = _filter_by_classifications(catalog, classification_codes).selectExpr(
        "table_id", "inline(classifications)"
    )
    return entries.filter(
        ~F.col("classific_code").isin(list(classification_codes))
        & F.isnull("total_code")
    ).drop("total_code")


def _filter_by_classifications(catalog: DataFrame, codes: Sequence[str]) -> DataFrame:
    listed_codes = F.col("classifications.classific_code")
    for code in codes:
        occurrences = F.array_size(listed_codes) - F.array_size(
            F.array_remove(listed_codes, code)
        )
        catalog = catalog.filter(occurrences == 1)
    return catalog


def _matches_units(level: str, codes: Sequence[str] | None) -> Column:
    at_level = F.col("geo_level") == level
    return at_level if codes is None else at_level & F.col("geo_code").isin(list(codes))


def _get_descendant_units(store: Store, territories: Sequence[Territory]) -> DataFrame:
    """Return the descendant units at the requested levels, with one traversal per set of containers."""

    def find_descendants(container_level: str, codes: Sequence[str]) -> DataFrame:
        levels = [
            t.level
            for t in territories
            if (t.inside, t.codes) == (container_level, codes)
        ]
        return store.units_within(container_level, codes).filter(
            F.col("geo_level").isin(levels)
        )

    containers = dict.fromkeys(
        (territory.inside, territory.codes) for territory in territories
    )
    descendant_dfs = run_concurrently(
        store.spark, *(partial(find_descendants, *args) for args in containers)
    )
    return reduce(DataFrame.union, descendant_dfs)
