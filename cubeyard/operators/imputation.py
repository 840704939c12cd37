"""Impute null cells that cannot be recovered exactly from totals and details."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.codes import collect_code_index, lookup_code
from cubeyard.model import (
    CELL_KEY,
    CATEGORY_COLUMNS,
    BASE_CELL_KEY,
    SERIES_KEY,
    UNIT_KEY,
    VARIABLE_KEY,
)
from cubeyard.operators.recovery import recover_cells, solve_equations
from cubeyard.operators.totals import EQUATION_KEY, restore_cell_keys
from cubeyard.plans.joins import sort_merge_join, lookup_join
from cubeyard.plans.parts import SALT_COLUMN, SaltedPartitioner
from cubeyard.plans.staging import run_concurrently, stage_to_disk
from cubeyard.store import Store

# A peer group contains series that differ only in their geographic unit.
PEER_GROUP_KEY = (*VARIABLE_KEY, "geo_level", *CATEGORY_COLUMNS)
_VARIABLE_PERIOD_KEY = (*VARIABLE_KEY, "period_code")


def impute_with_holdout(store: Store, holdout_condition: Column) -> DataFrame:
    """Impute the null cells that cannot be recovered exactly, plus a holdout set for evaluation.

    Non-null cells of additive variables that match ``holdout_condition`` are flagged ``held_out``.
    They are masked before imputation and returned with their ``actual_value`` and the estimate.
    """
    is_candidate = (F.isnotnull("cell_value") & holdout_condition).eqNullSafe(True)
    additivity = store.variables.select(*VARIABLE_KEY, "additive")
    candidates = stage_to_disk(
        lookup_join(store.cells.filter(is_candidate), additivity, VARIABLE_KEY), "trial"
    )
    masked = candidates.withColumn(
        "cell_value", F.expr("IF(additive, NULL, cell_value)")
    )
    training_cells = store.cells.filter(~is_candidate).unionByName(
        masked.drop("additive")
    )
    estimates, recovered_keys = run_concurrently(
        store.spark,
        lambda: impute_cells(store.with_cells(training_cells)),
        lambda: recover_cells(store).select(*CELL_KEY),
    )
    actuals = candidates.filter("additive").selectExpr(
        *CELL_KEY, "double(cell_value) AS actual_value"
    )
    imputed = sort_merge_join(estimates, recovered_keys, CELL_KEY, "anti")
    return sort_merge_join(imputed, actuals, CELL_KEY, "left").selectExpr(
        *CELL_KEY,
        "actual_value IS NOT NULL AS held_out",
        *("actual_value", "n_known", "estimate", "method"),
    )


def impute_cells(store: Store) -> DataFrame:
    """Return one row per null cell with its ``estimate``, ``method`` and ``n_known``.

    ``n_known`` is the number of non-null cells in the series. ``method`` is one of:

    - 'arithmetic': the exact value, when published totals and details determine it.
    - 'series_and_peers': the series level plus the period effect shared by the variable's series.
    - 'series': the series level alone, when no period effect is available.
    - 'peers': the peer group mean, when the series has no known values. Additive values are
      scaled by the unit's size, which must be estimable from its other values.
    - 'published_total': one of the estimates above, rescaled so that the missing details sum to
      the published total minus the known details. Takes precedence over the unscaled estimate.
    - 'none': no comparable data is available, and the estimate is null.
    """
    terms, initial_estimates = run_concurrently(
        store.spark,
        lambda: solve_equations(store),
        lambda: _compute_initial_estimates(store),
    )
    total_categories = F.struct(*CATEGORY_COLUMNS)
    equations = restore_cell_keys(terms.withColumn("total_at", total_categories))
    joined = sort_merge_join(
        initial_estimates, equations, CELL_KEY, "left"
    ).repartition(*BASE_CELL_KEY)
    extra_keys = ("total_at", F.isnull("solution"))
    equation_window = Window.partitionBy(
        *(c for c in EQUATION_KEY if c not in CATEGORY_COLUMNS), *extra_keys
    )
    can_rescale = F.expr(
        "bool_and(coalesce(NOT is_total AND guess >= 0 AND remainder >= 0, false))"
    )
    share = F.try_divide("guess", F.sum("guess").over(equation_window))
    scaled = F.when(
        can_rescale.over(equation_window), share * F.col("remainder").cast("double")
    )
    return (
        joined.withColumn("scaled", scaled)
        .groupBy(*CELL_KEY, "n_known", "guess", "method")
        .agg(
            F.avg("scaled").alias("scaled"),
            F.max("solution.value").cast("double").alias("exact"),
        )
        .selectExpr(
            *CELL_KEY,
            "n_known",
            "coalesce(exact, scaled, guess) AS estimate",
            """CASE WHEN exact IS NOT NULL THEN 'arithmetic'
                    WHEN scaled IS NOT NULL THEN 'published_total' ELSE method END AS method""",
        )
    )


def _compute_initial_estimates(store: Store) -> DataFrame:
    """Estimate each null cell from its series and peer group, returning ``guess`` and ``method``."""
    series = stage_to_disk(_fit_series(store), "series-levels")
    unit_effects = stage_to_disk(_estimate_unit_effects(series), "unit-sizes")
    fitted_series, null_cells = (
        lookup_join(df, unit_effects, UNIT_KEY).withColumn(
            "unit_size", F.expr("IF(additive, unit_size, 0)")
        )
        for df in (
            series.filter("level IS NOT NULL"),
            series.selectExpr("* EXCEPT (null_cells)", "inline(null_cells)"),
        )
    )
    peer_means = fitted_series.groupBy(*PEER_GROUP_KEY).agg(
        F.expr("avg(level - unit_size) AS standing")
    )
    fitted_sql = "IF(n_known > 0, level, standing + unit_size) + zeroifnull(movement)"
    return lookup_join(
        null_cells, stage_to_disk(peer_means, "peers"), PEER_GROUP_KEY
    ).selectExpr(
        *CELL_KEY,
        "n_known",
        f"coalesce(IF(additive, exp({fitted_sql}), {fitted_sql}), mean_value) AS guess",
        """CASE WHEN level + movement IS NOT NULL THEN 'series_and_peers'
                WHEN n_known > 0 THEN 'series'
                WHEN guess IS NOT NULL THEN 'peers' ELSE 'none' END AS method""",
    )


def _fit_series(store: Store) -> DataFrame:
    """Fit each series' ``level`` and collect its ``null_cells`` with their period effects.

    A value is modelled as its series level plus a period effect (``movement``) shared by all
    series of the variable. Additive values change proportionally, so they are modelled on a log
    scale. For robustness to outliers, log-scale deviations are clipped and levels are medians.
    """
    cells = store.cells.selectExpr(*CELL_KEY, "double(cell_value) AS value")
    partitioner = SaltedPartitioner(cells, VARIABLE_KEY)
    values = partitioner.join(
        partitioner.deal(cells, SERIES_KEY),
        store.variables.select(*VARIABLE_KEY, "additive"),
    )
    values = values.withColumn("scaled", F.expr("IF(additive, ln(value), value)"))
    series_window = Window.partitionBy(*partitioner.group(SERIES_KEY))
    deviation = F.when(
        F.count("scaled").over(series_window) > 1,
        F.col("scaled") - F.avg("scaled").over(series_window),
    )
    period_effects = (
        values.withColumn("apart", deviation)
        .groupBy(*_VARIABLE_PERIOD_KEY)
        .agg(
            F.expr(
                "avg(IF(additive AND abs(apart) > 1, sign(apart), apart)) AS movement"
            )
        )
        .groupBy(*VARIABLE_KEY)
        .agg(F.expr(collect_code_index("period_code", "movement")).alias("movements"))
    )
    median_terms = (
        f"get(levels, int((array_size(levels) - {offset}) DIV 2))" for offset in (0, 1)
    )
    return (
        partitioner.join(values, period_effects)
        .withColumn("movement", F.expr(lookup_code("movements", "period_code")))
        .groupBy(*partitioner.group(SERIES_KEY), "additive")
        .agg(
            F.count("value").alias("n_known"),
            F.avg("value").alias("mean_value"),
            F.expr("sort_array(collect_list(scaled - zeroifnull(movement))) AS levels"),
            F.collect_list(
                F.expr("IF(value IS NULL, struct(period_code, movement), NULL)")
            ).alias("null_cells"),
        )
        .withColumn("level", F.expr(" + ".join(median_terms)) / 2)
        .drop(SALT_COLUMN, "levels")
    )


def _estimate_unit_effects(series: DataFrame) -> DataFrame:
    """Estimate ``unit_size``, the weighted mean log ratio of a unit's additive series to its peers."""
    series_levels = series.filter("additive AND level IS NOT NULL").select(
        *SERIES_KEY, "level"
    )
    peer_stats = series_levels.groupBy(*PEER_GROUP_KEY).agg(
        F.avg("level").alias("typical"), F.count("*").alias("n")
    )
    # Weight by ln(n): small peer groups are less informative, and single-unit groups get no weight.
    effect_sql = "try_divide(sum(ln(n) * (level - typical)), sum(ln(n))) AS unit_size"
    return (
        lookup_join(
            series_levels, stage_to_disk(peer_stats, "typical-levels"), PEER_GROUP_KEY
        )
        .groupBy(*UNIT_KEY)
        .agg(F.expr(effect_sql))
    )
