"""Aggregate detail rows into a cube, with geographic rollups and classification totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.categories import ALL_CATEGORIES, to_category_columns
from cubeyard.functions.periods import monthly_code, yearly_code
from cubeyard.model import CATEGORY_COLUMNS, CONTAINER_KEY, BASE_CELL_KEY, UNIT_KEY
from cubeyard.operators.territory import with_self_pairs
from cubeyard.plans.joins import lookup_join
from cubeyard.sources.schemas import SCHEMAS, create_literal_df
from cubeyard.store import Store

TOTAL_CODE = "0"
TOTAL_NAME = "Total"
UNKNOWN_CODE = "unknown"

# Aggregate function that merges the partial results of each measure type.
_MERGE_AGGREGATES = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
# Number of classifications to total per batch; each one doubles the rows to aggregate.
_AXES_PER_BATCH = 3
_PERIOD_CODE_BUILDERS = {"month": monthly_code, "year": yearly_code}


@dataclass(frozen=True)
class Classification:
    """A cube dimension whose categories are the values of ``column`` in the detail rows."""

    code: str
    name: str
    column: str


@dataclass(frozen=True)
class Measure:
    """A cube variable, computed as the 'count', 'sum', 'min' or 'max' of ``column``."""

    code: str
    name: str
    aggregate: str
    column: str = "*"
    digits: int = 0

    def __post_init__(self) -> None:
        if self.aggregate not in _MERGE_AGGREGATES:
            raise ValueError(
                f"aggregate must be one of {list(_MERGE_AGGREGATES)}, not {self.aggregate!r}."
            )

    @property
    def additive(self) -> bool:
        """Whether detail values can be summed to produce a total."""
        return self.aggregate in ("count", "sum")


@dataclass(frozen=True)
class CubeDesign:
    """Specification for aggregating detail rows into a cube.

    ``unit_column`` holds the code of each row's unit at ``unit_level``. Rows are rolled up to
    the units at ``levels`` that contain that unit. ``period`` sets the time grain, either
    'month' or 'year', which is derived from ``date_column``.
    """

    table_id: int
    title: str
    unit_level: str
    unit_column: str
    levels: Sequence[str]
    date_column: str
    period: str
    classifications: Sequence[Classification]
    measures: Sequence[Measure]

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("A cube takes at least one measure.")
        if self.period not in _PERIOD_CODE_BUILDERS:
            raise ValueError(
                f"period must be one of {list(_PERIOD_CODE_BUILDERS)}, not {self.period!r}."
            )

    @property
    def period_code(self) -> Column:
        """Column expression for the period code of a detail row."""
        return _PERIOD_CODE_BUILDERS[self.period](self.date_column)

    @property
    def category_columns(self) -> dict[str, Classification]:
        """Classifications keyed by category column name."""
        return {
            f"cat{k}": classification
            for k, classification in enumerate(self.classifications, 1)
        }

    @property
    def measure_columns(self) -> dict[str, Measure]:
        """Measures keyed by the intermediate column name used during aggregation."""
        return {
            f"measure_{index}": measure for index, measure in enumerate(self.measures)
        }


def build_rollup_mapping(
    store: Store, unit_level: str, levels: Sequence[str]
) -> DataFrame:
    """Map each catalogued unit at ``unit_level`` to the units at ``levels`` it rolls up to."""
    base_units = store.units.filter(F.col("geo_level") == unit_level)
    pairs = with_self_pairs(
        store.containment(unit_level).filter("outer_level != geo_level"), base_units
    )
    return pairs.filter(F.col("outer_level").isin(list(levels))).drop("geo_level")


def expand_to_rollup_units(df: DataFrame, rollup_mapping: DataFrame) -> DataFrame:
    """Join to ``rollup_mapping`` on ``geo_code`` and re-key each row to its rollup units."""
    expanded = lookup_join(df, rollup_mapping, ["geo_code"], "inner").drop("geo_code")
    return expanded.withColumnsRenamed(dict(zip(CONTAINER_KEY, UNIT_KEY, strict=True)))


def validate_and_preaggregate(
    details: DataFrame, units: DataFrame, design: CubeDesign
) -> DataFrame:
    """Validate detail rows and aggregate the valid ones to the finest grain in a single pass.

    Invalid rows are preserved in the ``rejected`` struct, with ``reason`` 'no_period' or
    'unknown_unit'. Categories that are null or equal to ``TOTAL_CODE`` become ``UNKNOWN_CODE``.
    """

    def normalize_category(classification: Classification) -> Column:
        code = F.col(classification.column).cast("string")
        return F.when(code != TOTAL_CODE, code).otherwise(UNKNOWN_CODE)

    known_units = units.filter(F.col("geo_level") == design.unit_level).selectExpr(
        "geo_code AS unit_code", "true AS is_known"
    )
    keyed_details = details.withColumn(
        "unit_code", F.col(design.unit_column).cast("string")
    )
    reason = F.when(design.period_code.isNull(), "no_period")
    reason = reason.when(F.isnull("is_known"), "unknown_unit")
    rejected_row = F.struct(
        *(f"`{name}`" for name in details.drop("reason").columns),
        reason.alias("reason"),
    )
    grouped = lookup_join(keyed_details, known_units, ["unit_code"]).groupBy(
        F.col("unit_code").alias("geo_code"),
        design.period_code.alias("period_code"),
        *(
            normalize_category(c).alias(name)
            for name, c in design.category_columns.items()
        ),
        F.when(reason.isNotNull(), rejected_row).alias("rejected"),
    )
    measures = design.measure_columns.items()
    return grouped.agg(
        F.count("*").alias("n_rows"),
        *(getattr(F, m.aggregate)(m.column).alias(name) for name, m in measures),
    )


def get_rejected_details(preaggregated: DataFrame) -> DataFrame:
    """Return the detail rows rejected by ``validate_and_preaggregate``, including duplicates."""
    rejected = preaggregated.filter("rejected IS NOT NULL")
    return rejected.selectExpr("inline(array_repeat(rejected, CAST(n_rows AS int)))")


def aggregate_cells(
    preaggregated: DataFrame, rollup_mapping: DataFrame, design: CubeDesign
) -> DataFrame:
    """Compute the cube's cells, stamped with the current time. Empty combinations are omitted.

    The output of ``validate_and_preaggregate`` is first rolled up using ``rollup_mapping``.
    Classification totals are then added in batches, re-aggregating after each batch to limit
    row explosion.
    """
    category_cols = list(design.category_columns)
    group_keys = [*UNIT_KEY, "period_code", *category_cols]
    measures = design.measure_columns.items()
    merge_exprs = [
        _MERGE_AGGREGATES[measure.aggregate](name).alias(name)
        for name, measure in measures
    ]
    expanded = expand_to_rollup_units(
        preaggregated.filter("rejected IS NULL"), rollup_mapping
    )
    cells = expanded.groupBy(*group_keys).agg(*merge_exprs)
    for batch_start in range(0, len(category_cols), _AXES_PER_BATCH):
        for name in category_cols[batch_start : batch_start + _AXES_PER_BATCH]:
            cells = cells.withColumn(name, F.explode(F.array(name, F.lit(TOTAL_CODE))))
        cells = cells.groupBy(*group_keys).agg(*merge_exprs)
    return _unpivot_measures(cells, design)


def build_catalog_tables(cells: DataFrame, design: CubeDesign) -> dict[str, DataFrame]:
    """Build a cube's catalog entry, variables, periods and categories, keyed by table name."""
    spark = cells.sparkSession
    table_id = design.table_id
    axes = [(c.code, c.name, TOTAL_CODE) for c in design.classifications]
    catalog_rows = [(table_id, design.title, None, list(design.levels), axes)]
    variable_rows = [
        (table_id, m.code, m.name, m.digits, m.digits, True, m.additive)
        for m in design.measures
    ]
    periods = cells.select("table_id", "period_code").distinct()
    return {
        "cube_catalog": create_literal_df(spark, catalog_rows, SCHEMAS["cube_catalog"]),
        "cube_variables": create_literal_df(
            spark, variable_rows, SCHEMAS["cube_variables"]
        ),
        "cube_periods": periods.withColumn("period_name", F.col("period_code")),
        "cube_categories": _extract_categories(cells, design),
    }


def _unpivot_measures(wide_df: DataFrame, design: CubeDesign) -> DataFrame:
    measure_structs = [
        F.struct(
            F.lit(measure.code).alias("variable_code"),
            F.col(name).cast("decimal(28,9)").alias("cell_value"),
        )
        for name, measure in design.measure_columns.items()
    ]
    cells = wide_df.select("*", F.inline(F.array(*measure_structs)))
    return cells.withColumn(
        "table_id", F.lit(design.table_id).cast("bigint")
    ).selectExpr(
        *BASE_CELL_KEY,
        *to_category_columns(list(design.category_columns)),
        "cell_value",
        "convert_timezone('UTC', localtimestamp()) AS updated_at",
    )


def _extract_categories(cells: DataFrame, design: CubeDesign) -> DataFrame:
    axis_codes = F.lit([c.code for c in design.classifications]).cast("array<string>")
    category_codes = F.expr(ALL_CATEGORIES).alias("category_code")
    members = F.arrays_zip(axis_codes.alias("classific_code"), category_codes)
    name_sql = f"IF(category_code = '{TOTAL_CODE}', '{TOTAL_NAME}', category_code) AS category_name"
    combinations = cells.select("table_id", *CATEGORY_COLUMNS).distinct()
    return (
        combinations.select("table_id", F.inline(members))
        .dropna()
        .distinct()
        .selectExpr("*", name_sql)
    )
