"""Describe cubes using the stored catalog."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.levels import level_map
from cubeyard.model import CLASSIFICATION_KEY, TABLE_HEADING, UNIT_KEY, VARIABLE_KEY
from cubeyard.operators.classifications import filter_grand_totals
from cubeyard.plans.joins import lookup_join
from cubeyard.store import Store


def describe_cubes(
    store: Store, table_ids: int | Iterable[int] | None = None
) -> DataFrame:
    """Return one row per cube with its heading, periods, variables, classifications and levels.

    ``table_ids`` is a single ID, an iterable of IDs, or None for the whole catalog.
    """
    if table_ids is not None:
        store = store.only(
            *map(int, [table_ids] if isinstance(table_ids, (int, str)) else table_ids)
        )
    periods = store.periods.groupBy("table_id").agg(
        F.expr("array_join(sort_array(collect_list(period_code)), ', ') AS period_text")
    )
    variables = store.variables.groupBy("table_id").agg(
        _collect_members("variable").alias("variables")
    )
    categories = (
        store.categories.groupBy(*CLASSIFICATION_KEY)
        .agg(_collect_members("category").alias("members"))
        .groupBy("table_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(classific_code, members))) AS members"
            )
        )
    )
    level_names = level_map(store.levels, "code", "name")
    ranked_levels = F.lit(
        [level.code for level in sorted(store.levels, key=lambda level: level.rank)]
    )
    published_levels = F.filter(
        ranked_levels, lambda code: F.array_contains("level_codes", code)
    )
    heading = F.format_string(TABLE_HEADING, "table_id", F.expr("coalesce(title, '')"))
    joined = store.catalog
    for metadata_df in (periods, variables, categories):
        joined = joined.join(metadata_df, "table_id", "left")
    return joined.select(
        "table_id",
        heading.alias("table_text"),
        "period_text",
        F.expr("coalesce(variables, array()) AS variables"),
        F.expr("""IF(exists(classifications, c -> c IS NOT NULL),
                  transform(array_compact(classifications), c -> struct(
                      c.classific_code AS code,
                      c.classific_name AS name,
                      coalesce(members[c.classific_code], array()) AS categories)),
                  NULL) AS classifications"""),
        F.array_distinct(
            F.transform(published_levels, lambda code: level_names[code])
        ).alias("levels"),
    )


def get_latest_totals(
    store: Store, cubes: DataFrame, levels: Iterable[str]
) -> DataFrame:
    """Return the latest non-null grand total per cube, default variable and unit at ``levels``.

    ``cubes`` must have ``table_id`` and ``title`` columns, as search results do.
    """
    non_null_cells = store.cells.filter(
        F.col("geo_level").isin(list(levels)) & F.isnotnull("cell_value")
    )
    default_variables = store.variables.filter("in_default").select(
        *VARIABLE_KEY, "variable_name"
    )
    cells = lookup_join(non_null_cells, cubes, ["table_id"], "inner")
    cells = lookup_join(
        filter_grand_totals(cells, store.catalog),
        default_variables,
        VARIABLE_KEY,
        "inner",
    )
    return cells.groupBy(
        "table_id", *UNIT_KEY, "variable_code", "title", "variable_name"
    ).agg(
        F.max("period_code").alias("period_code"),
        F.count("*").alias("n_periods"),
        F.max_by("cell_value", "period_code").cast("double").alias("cell_value"),
    )


def _collect_members(prefix: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(struct({prefix}_code AS code, {prefix}_name AS name)))"
    )
