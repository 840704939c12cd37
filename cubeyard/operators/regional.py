"""Compare and aggregate values across territories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.periods import is_dated, is_yearly, year_of
from cubeyard.model import (
    CELL_KEY,
    CATEGORY_COLUMNS,
    CITY_LEVEL,
    STATE_LEVEL,
    UNIT_KEY,
    VARIABLE_KEY,
)
from cubeyard.operators.classifications import filter_grand_totals
from cubeyard.operators.presentation import with_unit_names
from cubeyard.operators.selectors import select_additive_variables
from cubeyard.operators.territory import get_containers_at_level
from cubeyard.plans.joins import sort_merge_join, lookup_join, prefilter_by_keys
from cubeyard.plans.ordering import with_position
from cubeyard.plans.parts import salted_lookup_join
from cubeyard.plans.staging import stage_to_disk
from cubeyard.store import Store

MEASURE_KEY = ("table_id", "period_code", "variable_code")
STATE_MEASURE_KEY = (*MEASURE_KEY, "state_code")


def with_residents(df: DataFrame, resident_counts: DataFrame) -> DataFrame:
    """Add ``residents`` and ``residents_year`` from the unit's latest count as of each row's ``year``.

    ``resident_counts`` holds cells with one series per unit. Each count is valid until the next,
    so the as-of lookup becomes a range join with at most one match per row.
    """
    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("period_code")
    intervals = resident_counts.filter(is_yearly() & F.isnotnull("cell_value")).select(
        *UNIT_KEY,
        F.expr("CAST(cell_value AS double) AS residents"),
        F.col("period_code").alias("residents_year"),
        year_of().alias("from_year"),
        F.lead(year_of()).over(unit_window).alias("until_year"),
    )
    in_interval = F.expr(
        "year >= from_year AND (until_year IS NULL OR year < until_year)"
    )
    joined_df = lookup_join(
        df, stage_to_disk(intervals, "residents"), UNIT_KEY, where=in_interval
    )
    return joined_df.drop("from_year", "until_year")


def compute_per_thousand_residents(
    cells: DataFrame, resident_counts: DataFrame
) -> DataFrame:
    """Compute each yearly or monthly value per 1,000 residents, using the unit's count as of that year."""
    dated_cells = cells.filter(is_dated()).withColumn("year", year_of())
    return with_residents(dated_cells, resident_counts).selectExpr(
        *CELL_KEY,
        "residents",
        "residents_year",
        "1000 * CAST(cell_value AS double) / nullif(residents, 0) AS per_1000",
    )


def get_top_cities(store: Store, top_n: int = 3) -> DataFrame:
    """Return each state's ``top_n`` cities by value, per cube, period and variable.

    Spark keeps only each task's top rows before the shuffle, so large states don't cause skew.
    """
    rank_window = Window.partitionBy(*STATE_MEASURE_KEY).orderBy(
        F.desc("cell_value"), "geo_code"
    )
    top_cities = (
        _get_city_totals_by_state(store.cells.filter("cell_value IS NOT NULL"), store)
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
    )
    return with_unit_names(top_cities, store.units).selectExpr(
        *STATE_MEASURE_KEY,
        "city_rank",
        "geo_code AS city_code",
        "geo_name AS city_name",
        "CAST(cell_value AS double) AS cell_value",
    )


def compute_gini_by_state(store: Store) -> DataFrame:
    """Compute the Gini index of each additive measure over a state's cities with non-negative values.

    In ascending order, the ith of n values is the larger in i - 1 pairs and the smaller in
    n - i, so the sum of pairwise differences can be computed from ranks without a self-join.
    """
    eligible_cells = select_additive_variables(
        store.cells.filter("cell_value >= 0"), store.variables
    )
    city_values = _get_city_totals_by_state(eligible_cells, store).selectExpr(
        *STATE_MEASURE_KEY, "geo_code", "CAST(cell_value AS double) AS value"
    )
    return (
        with_position(city_values, STATE_MEASURE_KEY, ["value", "geo_code"])
        .filter("group_size >= 2")
        .groupBy(*STATE_MEASURE_KEY)
        .agg(
            F.count("*").alias("n_cities"),
            F.sum("value").alias("total_value"),
            F.expr(
                """IF(min(value) = max(value), 0, sum((2 * position - group_size - 1) * value))
                   / nullif(count(*) * sum(value), 0) AS gini"""
            ),
        )
    )


def roll_up_cities(store: Store, level: str) -> DataFrame:
    """Roll up additive city cells to the units of ``level``, for cubes with no cells at that level.

    ``is_complete`` indicates whether every city within the unit reported a value.
    """
    memberships = get_containers_at_level(
        store.containment(CITY_LEVEL), level, "outer_code"
    )
    city_cells = select_additive_variables(
        store.cells.filter(F.col("geo_level") == CITY_LEVEL), store.variables
    )
    sums = (
        lookup_join(city_cells, memberships, UNIT_KEY, "inner")
        .groupBy(
            "table_id", "outer_code", "period_code", "variable_code", *CATEGORY_COLUMNS
        )
        .agg(
            F.sum("cell_value").alias("cell_value"),
            F.count("cell_value").alias("n_reported"),
        )
    )
    cubes_with_level = (
        store.cells.filter(F.col("geo_level") == level).select("table_id").distinct()
    )
    city_counts = memberships.groupBy("outer_code").agg(F.count("*").alias("n_members"))
    rollup_df = lookup_join(
        lookup_join(sums, cubes_with_level, ["table_id"], "anti"),
        city_counts,
        ["outer_code"],
    )
    return rollup_df.withColumn("is_complete", F.expr("n_reported = n_members"))


def audit_territory_totals(store: Store) -> DataFrame:
    """Reconcile each additive value of a higher-level unit with the exact sum over its cities."""
    non_null_cells = store.cells.filter("cell_value IS NOT NULL")
    is_city = F.col("geo_level") == CITY_LEVEL
    # Aggregate cities only to the levels that have stored values to compare against.
    variable_levels = (
        non_null_cells.select(*VARIABLE_KEY, "geo_level")
        .distinct()
        .groupBy(*VARIABLE_KEY)
        .agg(F.collect_list(F.when(~is_city, F.col("geo_level"))), F.bool_or(is_city))
        .toDF(*VARIABLE_KEY, "levels", "has_cities")
        .filter("has_cities AND array_size(levels) > 0")
    )
    additive_keys = store.variables.filter("additive").select(*VARIABLE_KEY).distinct()
    audited_vars = stage_to_disk(
        sort_merge_join(
            variable_levels.drop("has_cities"), additive_keys, VARIABLE_KEY
        ),
        "audited",
    )
    candidate_cells = prefilter_by_keys(
        non_null_cells, audited_vars.select(*VARIABLE_KEY)
    )
    stored_totals = candidate_cells.filter(~is_city)
    city_cells = salted_lookup_join(
        candidate_cells.filter(is_city), audited_vars, VARIABLE_KEY, "inner"
    )
    city_sums = (
        salted_lookup_join(
            city_cells,
            store.containment(CITY_LEVEL),
            UNIT_KEY,
            "inner",
            non_null_cells.filter(is_city),
        )
        .filter("array_contains(levels, outer_level)")
        .groupBy(*MEASURE_KEY, *CATEGORY_COLUMNS, "outer_level", "outer_code")
        .agg(F.sum("cell_value").alias("city_sum"), F.count("*").alias("n_cities"))
        .withColumnsRenamed({"outer_level": "geo_level", "outer_code": "geo_code"})
    )
    return sort_merge_join(stored_totals, city_sums, CELL_KEY).selectExpr(
        *CELL_KEY,
        "cell_value AS stored_value",
        "city_sum",
        "n_cities",
        """CASE WHEN city_sum = cell_value THEN 'equal'
                WHEN city_sum < cell_value THEN 'cities_below'
                ELSE 'cities_above' END AS verdict""",
    )


def _get_city_totals_by_state(cells: DataFrame, store: Store) -> DataFrame:
    """Return the grand-total city cells, with one row per state that contains the city."""
    city_totals = filter_grand_totals(
        cells.filter(F.col("geo_level") == CITY_LEVEL), store.catalog
    )
    city_states = get_containers_at_level(
        store.containment(CITY_LEVEL), STATE_LEVEL, "state_code"
    )
    return lookup_join(city_totals, city_states, UNIT_KEY, "inner")
