"""Estimate result sizes for a table of validated paths using only catalog metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.model import SERVICE_VALUE_LIMIT, UNIT_KEY
from cubeyard.operators.matching import (
    WHOLE_SET,
    handles_of,
    ranked_periods,
    territory_handles,
    with_periods,
    with_unit_handles,
    with_variables,
)
from cubeyard.plans.joins import lookup_join
from cubeyard.store import Store


def estimate_request_sizes(
    selections: DataFrame, store: Store, limit: int = SERVICE_VALUE_LIMIT
) -> DataFrame:
    """Count the catalog members each request selects per dimension, without scanning cells.

    ``n_values`` is the product of these counts, and ``over_limit`` flags those above ``limit``.
    """
    periods = with_periods(selections, ranked_periods(store.periods))
    variables = with_variables(selections, store.variables)
    counts = selections.select("request_id")
    for dimension_counts in (
        _count_selected_units(selections, store),
        periods.selectExpr("request_id", "1L AS n_periods"),
        variables.selectExpr("request_id", "1L AS n_variables"),
        _count_category_combinations(selections, store.categories),
    ):
        counts = counts.unionByName(dimension_counts, allowMissingColumns=True)
    return (
        counts.groupBy("request_id")
        .agg(
            F.expr("coalesce(sum(n_units), 0) AS n_units"),
            F.expr("coalesce(sum(n_periods), 0) AS n_periods"),
            F.expr("coalesce(sum(n_variables), 0) AS n_variables"),
            F.expr("coalesce(sum(n_combinations), 1) AS n_combinations"),
        )
        .withColumn(
            "n_values", F.expr("n_units * n_periods * n_variables * n_combinations")
        )
        .withColumn("over_limit", F.col("n_values") > limit)
    )


def _count_selected_units(selections: DataFrame, store: Store) -> DataFrame:
    """Return partial ``n_units`` counts that sum to each request's number of distinct units.

    Expanding a region to its cities for every request would be quadratic, and summing container
    sizes would double-count cities in overlapping containers. Instead, units that match the same
    requested handles (join keys) are counted once as an equivalence class, and requests are joined
    to the classes. Classes are built separately for each combination of handle types (``mix``),
    so that fine-grained filters don't fragment the classes of coarse ones.
    """
    handle_types_expr = (
        "transform(handles, handle -> regexp_extract(handle, '^(n[0-9]+|.)'))"
    )
    requested = (
        territory_handles(selections)
        .withColumn(
            "mix",
            F.expr(f"array_join(sort_array(array_distinct({handle_types_expr})), ',')"),
        )
        .selectExpr(
            "request_id", "geo_level", "mix", "explode_outer(handles) AS handle"
        )
    )
    group_keys = ["geo_level", "mix"]
    distinct_handles = requested.select(*group_keys, "handle").distinct()
    unit_handles = with_unit_handles(store.units.select(*UNIT_KEY), store)
    unit_classes = (
        lookup_join(unit_handles, distinct_handles, ["geo_level", "handle"], "inner")
        .groupBy(*group_keys, "geo_code")
        .agg(F.expr("sort_array(collect_set(handle)) AS unit_class"))
        .groupBy(*group_keys, "unit_class")
        .agg(F.count("*").alias("n_units"))
        .withColumn("handle", F.explode("unit_class"))
    )
    matched = (
        lookup_join(requested, unit_classes, [*group_keys, "handle"], "inner")
        .drop("handle")
        .distinct()
    )
    return matched.select("request_id", "n_units")


def _count_category_combinations(
    selections: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the selected combinations of catalog categories for requests with classifications."""
    join_keys = ["table_id", "classific_code", "handle"]
    requested = selections.selectExpr(
        "request_id", "table_id", "inline(named)"
    ).selectExpr(
        "request_id",
        "table_id",
        "classific_code",
        f"explode({handles_of('codes')}) AS handle",
    )
    category_counts = (
        categories.selectExpr(
            "*", f"explode(array('=' || category_code, {WHOLE_SET})) AS handle"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_listed"))
    )
    return (
        lookup_join(requested, category_counts, join_keys)
        .groupBy("request_id", "classific_code")
        .agg(F.expr("coalesce(sum(n_listed), 0) AS n_selected"))
        .groupBy("request_id")
        .agg(
            F.expr(
                "reduce(collect_list(n_selected), 1L, (a, b) -> a * b) AS n_combinations"
            )
        )
    )
