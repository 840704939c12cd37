"""Calibrate sampling weights to official totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.numbers import is_finite
from cubeyard.operators.microdata import deduplicate_records
from cubeyard.plans.joins import join_on, lookup_join
from cubeyard.plans.staging import stage_to_disk


def compute_raked_weights(
    records: DataFrame,
    c1_targets: DataFrame,
    c2_targets: DataFrame,
    iterations: int = 20,
) -> DataFrame:
    """Calibrate weights to two sets of city totals by iterative proportional fitting.

    The target columns are ``city_code, c1, target`` and ``city_code, c2, target``. Records
    without a positive weight and two positive targets are dropped. All records in a stratum
    (city, c1, c2) share a scaling factor, so the iterations run on stratum sums and the records
    are joined only once.
    """
    stratum_key = ["city_code", "c1", "c2"]
    valid_records = deduplicate_records(records, *stratum_key, "weight").filter(
        is_finite("weight") & (F.col("weight") > 0)
    )
    strata = valid_records.groupBy(*stratum_key).agg(F.sum("weight").alias("initial"))
    for margin, targets in (("c1", c1_targets), ("c2", c2_targets)):
        positive_targets = targets.filter("target > 0").selectExpr(
            "city_code", margin, f"CAST(target AS double) AS {margin}_target"
        )
        strata = join_on(strata, positive_targets, ["city_code", margin])
    factors = stage_to_disk(_fit_raking_factors(strata, iterations), "raking-factors")
    return lookup_join(valid_records, factors, stratum_key, "inner").selectExpr(
        "record_id", "city_code", "weight * factor AS raked_weight"
    )


def _fit_raking_factors(strata: DataFrame, iterations: int) -> DataFrame:
    """Compute each stratum's ``factor`` as the product of its c1 and c2 factors.

    A city has one stratum per pair of categories, so its contingency table fits in a single row
    and all iterations run without another shuffle.
    """
    cities = strata.groupBy("city_code").agg(
        F.expr(
            "sort_array(collect_list(struct(c1, c2, initial, c1_target, c2_target))) AS strata"
        )
    )
    cities = cities.selectExpr(
        "*",
        "array_distinct(strata.c1) AS c1_codes",
        "array_distinct(strata.c2) AS c2_codes",
    )

    def index_sql(margin: str) -> str:
        return f"CAST(array_position({margin}_codes, s.{margin}) AS int) - 1"

    def shares_sql(margin: str, other_margin: str) -> str:
        """Build SQL listing each ``margin`` category's target shares by ``other_margin`` index."""
        return f"""transform({margin}_codes, code -> transform(
            filter(strata, s -> s.{margin} = code),
            s -> struct({index_sql(other_margin)} AS other, s.initial / s.{margin}_target AS share)))"""

    def factors_sql(margin: str, other_factors: str) -> str:
        """Build SQL for the factors that meet the ``margin`` targets, given ``other_factors``."""
        return f"""transform({margin}_lines, line -> try_divide(
            1, reduce(line, 0D, (reached, s) -> reached + s.share * {other_factors}[s.other])))"""

    initial_factors = (
        "struct(transform(c1_codes, c -> 1D) AS c1, transform(c2_codes, c -> 1D) AS c2)"
    )
    margin_sequence = f"flatten(array_repeat(array('c1', 'c2'), {iterations:d}))"
    fitted_factors = f"""reduce({margin_sequence}, {initial_factors}, (f, margin) -> IF(margin = 'c1',
        struct({factors_sql("c1", "f.c2")} AS c1, f.c2 AS c2),
        struct(f.c1 AS c1, {factors_sql("c2", "f.c1")} AS c2)))"""
    return (
        cities.selectExpr("*", f"{shares_sql('c1', 'c2')} AS c1_lines")
        .selectExpr("*", f"{shares_sql('c2', 'c1')} AS c2_lines")
        .selectExpr("*", f"{fitted_factors} AS factors")
        .selectExpr(
            "city_code",
            f"""inline(transform(strata, s -> struct(
                s.c1 AS c1, s.c2 AS c2,
                factors.c1[{index_sql("c1")}] * factors.c2[{index_sql("c2")}] AS factor)))""",
        )
    )
