"""Approximate non-additive measures at every rollup level of a cube.

Records are scanned once to build one sketch per city and year. Sketches are small and mergeable,
so coarser geographic and time levels are computed by merging them, without rescanning the records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.periods import yearly_code
from cubeyard.model import CITY_LEVEL, NATION_LEVEL, REGION_LEVEL, STATE_LEVEL, UNIT_KEY
from cubeyard.operators.building import expand_to_rollup_units, build_rollup_mapping
from cubeyard.operators.microdata import deduplicate_records
from cubeyard.store import Store

ROLLUP_LEVELS = (CITY_LEVEL, STATE_LEVEL, REGION_LEVEL, NATION_LEVEL)
ALL_YEARS = "all"
# 2^13 HyperLogLog registers give a standard error of about 1.2%.
HLL_PRECISION = 13
# A KLL sketch of this size has a rank error within 0.3% at 99% confidence.
QUANTILE_SKETCH_SIZE = 1024


def estimate_distinct_respondents(records: DataFrame, store: Store) -> DataFrame:
    """Return the exact ``n_records`` and approximate ``n_respondents`` per unit and year."""
    sketches = _roll_up_sketches(
        deduplicate_records(records, "city_code", "observed_on", "respondent_id"),
        store,
        F.hll_sketch_agg("respondent_id", HLL_PRECISION),
        F.hll_union_agg("sketch"),
    )
    return sketches.withColumn("n_respondents", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_amount_quantiles(records: DataFrame, store: Store) -> DataFrame:
    """Return ``n_records`` and the approximate p10, p50 and p90 amounts per unit and year."""
    sketches = _roll_up_sketches(
        deduplicate_records(records, "city_code", "observed_on", "amount"),
        store,
        F.kll_sketch_agg_bigint(
            F.expr("CAST(amount * 100 AS bigint)"), QUANTILE_SKETCH_SIZE
        ),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    quantile_cents = F.expr(
        "kll_sketch_get_quantile_bigint(sketch, array(0.1D, 0.5D, 0.9D))"
    )
    return sketches.withColumn("cents", quantile_cents).selectExpr(
        "* EXCEPT (sketch, cents)",
        *(
            f"CAST(cents[{index}] * 0.01 AS decimal(14,2)) AS {name}"
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )


def _roll_up_sketches(
    records: DataFrame, store: Store, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    city_year_sketches = (
        records.dropna()
        .groupBy(
            F.col("city_code").alias("geo_code"),
            yearly_code("observed_on").alias("year"),
        )
        .agg(F.count("*").alias("n_records"), sketch_agg.alias("sketch"))
    )
    return (
        expand_to_rollup_units(
            city_year_sketches, build_rollup_mapping(store, CITY_LEVEL, ROLLUP_LEVELS)
        )
        .withColumn("period_code", F.explode(F.array("year", F.lit(ALL_YEARS))))
        .groupBy(*UNIT_KEY, "period_code")
        .agg(F.sum("n_records").alias("n_records"), merge_agg.alias("sketch"))
    )
