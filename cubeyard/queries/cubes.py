"""Queries that build, refresh and store cubes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.functions.categories import CATEGORY_TEXT
from cubeyard.functions.numbers import is_finite
from cubeyard.jobs.cubes import (
    build_cube,
    copy_store,
    publish_containment,
    refresh_periods,
    store_cells,
)
from cubeyard.model import (
    CITY_LEVEL,
    NATION_LEVEL,
    NATION_CODE,
    BASE_CELL_KEY,
    REGION_LEVEL,
    STATE_LEVEL,
    UNIT_KEY,
)
from cubeyard.operators.building import Classification, CubeDesign, Measure
from cubeyard.operators.inventory import manifest, with_catalog_flag
from cubeyard.operators.microdata import deduplicate_records, get_monthly_city_records
from cubeyard.operators.sketches import (
    estimate_amount_quantiles,
    estimate_distinct_respondents,
)
from cubeyard.operators.slicing import slice_cube
from cubeyard.operators.territory import get_direct_containment
from cubeyard.plans.joins import sort_merge_join, lookup_join
from cubeyard.plans.staging import new_staging_path
from cubeyard.sources.files import read_table
from cubeyard.sources.published import PublishedTable, publish_all
from cubeyard.sources.schemas import SCHEMAS, create_literal_df
from cubeyard.store import Store

_IS_LATE_SQL = "received_at >= TIMESTAMP_NTZ '2025-01-01 00:00:00'"


def cube_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a monthly cube from the survey records, rolled up from city to national level."""
    store = Store.open(spark, data_dir)
    design = CubeDesign(
        table_id=1,
        title="Records and their amounts, by month",
        unit_level=CITY_LEVEL,
        unit_column="city_code",
        levels=(NATION_LEVEL, REGION_LEVEL, STATE_LEVEL, CITY_LEVEL),
        date_column="observed_on",
        period="month",
        classifications=(
            Classification("c1", "First classification", "c1"),
            Classification("c2", "Second classification", "c2"),
        ),
        measures=(
            Measure("1", "Records", "count"),
            Measure("2", "Total amount", "sum", "amount", digits=2),
            Measure("3", "Greatest amount", "max", "amount", digits=2),
        ),
    )
    records = deduplicate_records(
        store.table("survey_records"), "city_code", "observed_on", "c1", "c2", "amount"
    )
    cells = build_cube(
        records, store, design, output_dir or new_staging_path(spark, "cube")
    )
    return cells.selectExpr(
        *UNIT_KEY,
        "period_code",
        "cat1 AS c1",
        "cat2 AS c2",
        "variable_code",
        "cell_value",
    )


def cube_refresh_late(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish city totals from records received before 2025, then apply late-arriving records."""
    records = get_monthly_city_records(read_table(spark, data_dir, "survey_records"))
    initial_totals = _aggregate_city_totals(records.filter(f"NOT ({_IS_LATE_SQL})"))
    output_dir = output_dir or new_staging_path(spark, "cube")
    cube = PublishedTable(spark, f"{output_dir}/city_totals", initial_totals.schema)
    if not cube.exists():
        cube.replace(initial_totals, partition_by="period_code")
    replaced_periods = refresh_periods(
        cube, records, records.filter(_IS_LATE_SQL), _aggregate_city_totals
    )
    return cube.read().withColumn(
        "period_replaced", F.col("period_code").isin(replaced_periods)
    )


def orders_cube_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an orders cube and slice it to status F in Region 3 over the last twelve months.

    Nations are mapped to the state level. Prices are summed as exact decimals.
    """
    orders, customers, nations = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("orders", "customer", "nation")
    )
    customer_lookup = customers.selectExpr(
        "c_custkey AS o_custkey", "c_nationkey", "c_mktsegment"
    )
    price = F.when(
        is_finite("o_totalprice"), F.col("o_totalprice").cast("decimal(21,2)")
    )
    enriched_orders = lookup_join(orders, customer_lookup, ["o_custkey"]).withColumn(
        "price", price
    )
    design = CubeDesign(
        table_id=2,
        title="Price of orders, by month",
        unit_level=STATE_LEVEL,
        unit_column="c_nationkey",
        levels=(REGION_LEVEL, STATE_LEVEL),
        date_column="o_orderdate",
        period="month",
        classifications=(
            Classification("c1", "Status", "o_orderstatus"),
            Classification("c2", "Priority", "o_orderpriority"),
            Classification("c3", "Market segment", "c_mktsegment"),
        ),
        measures=(Measure("1", "Total price", "sum", "price", digits=2),),
    )
    output_dir = output_dir or new_staging_path(spark, "cube")
    publish_all(output_dir, _build_territory_tables(nations))
    build_cube(
        enriched_orders,
        Store.open(spark, output_dir),
        design,
        output_dir,
        by_period=False,
    )
    return slice_cube(
        Store.open(spark, output_dir),
        design.table_id,
        period={"last": 12},
        geo="State",
        geo_filter={"Region": 3},
        classific="c1",
        category=[["F"]],
        header=False,
    ).select("geo_code", "period_code", "geo_name", "cell_value")


def many_axis_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cube of order lines with five classifications, and slice it by four of them.

    The slice covers the last two years for all regions and for the states in Region 3. It selects
    returned lines in the building segment and the all-segment total. Order priority is rolled up.
    """
    order_lines, territories, design = _prepare_order_line_inputs(
        spark, data_dir, table_id=3
    )
    output_dir = output_dir or new_staging_path(spark, "cube")
    publish_all(output_dir, territories)
    build_cube(order_lines, Store.open(spark, output_dir), design, output_dir)
    return slice_cube(
        Store.open(spark, output_dir),
        design.table_id,
        period={"last": 2},
        geo=["Region", "State"],
        geo_filter=[None, {"Region": 3}],
        classific=["c5", "c1", "c2", "c3"],
        category=[["BUILDING", "0"], ["R"]],
        header=False,
        format=1,
        digits=9,
    )


def multi_cube_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build two cubes in a copy of the store, rebuild one, and scan cubes of any dimensionality.

    Cube 1 counts orders by month and is then rebuilt by year. Cube 2 aggregates order lines by five
    classifications. ``categories`` lists a cell's categories by position, e.g. '1=R/2=0'.
    """
    store_dir = output_dir or new_staging_path(spark, "store")
    copy_store(Store.open(spark, data_dir), store_dir)
    orders = spark.read.parquet(f"{data_dir}/orders.parquet")
    orders = orders.withColumn("nation_code", F.lit(NATION_CODE))
    units = create_literal_df(
        spark, [(NATION_LEVEL, NATION_CODE, None, [])], SCHEMAS["geo_units"]
    )
    national_store = Store.of(
        spark, geo_units=units, geo_containment=get_direct_containment(units)
    )
    monthly_design = CubeDesign(
        table_id=1,
        title="Orders, by month",
        unit_level=NATION_LEVEL,
        unit_column="nation_code",
        levels=(NATION_LEVEL,),
        date_column="o_orderdate",
        period="month",
        classifications=(),
        measures=(Measure("1", "Orders", "count"),),
    )
    order_lines, territories, order_line_design = _prepare_order_line_inputs(
        spark, data_dir, table_id=2
    )
    build_cube(orders, national_store, monthly_design, store_dir, by_period=False)
    build_cube(
        order_lines, Store.of(spark, **territories), order_line_design, store_dir
    )
    yearly_design = replace(monthly_design, title="Orders, by year", period="year")
    build_cube(orders, national_store, yearly_design, store_dir, by_period=False)
    store = Store.open(spark, store_dir)
    return with_catalog_flag(store.cells, store).selectExpr(
        *BASE_CELL_KEY,
        f"{CATEGORY_TEXT} AS categories",
        "double(cell_value) AS cell_value",
        "is_listed",
    )


def cube_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all cells into a store that supports per-cube reads, and return its manifest."""
    cells = Store.open(spark, data_dir).cells
    return manifest(
        store_cells(cells, output_dir or new_staging_path(spark, "store")).read()
    )


def geo_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the transitive closure of the territory hierarchy as unit-ancestor pairs."""
    units = read_table(spark, data_dir, "geo_units")
    return publish_containment(
        units, output_dir or new_staging_path(spark, "territories")
    )


def cube_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct respondents per year, from city to national level."""
    store = Store.open(spark, data_dir)
    return estimate_distinct_respondents(store.table("survey_records"), store)


def cube_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, median and p90 amounts per year, from city to national level."""
    store = Store.open(spark, data_dir)
    return estimate_amount_quantiles(store.table("survey_records"), store)


def _prepare_order_line_inputs(
    spark: SparkSession, data_dir: str, table_id: int
) -> tuple[DataFrame, dict[str, DataFrame], CubeDesign]:
    """Return the fact rows, territory tables and design for a five-classification order line cube."""
    lines, orders, customers, nations = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("lineitem", "orders", "customer", "nation")
    )
    quantity = F.when(is_finite("l_quantity"), F.col("l_quantity")).alias("quantity")
    lines = lines.select(
        "l_orderkey", "l_shipdate", "l_returnflag", "l_linestatus", quantity
    )
    orders = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority"
    )
    customer_lookup = customers.selectExpr(
        "c_custkey AS o_custkey", "c_nationkey", "c_mktsegment"
    )
    enriched_lines = sort_merge_join(
        lines,
        lookup_join(orders, customer_lookup, ["o_custkey"]),
        ["l_orderkey"],
        "left",
    )
    design = CubeDesign(
        table_id=table_id,
        title="Order lines and their quantities, by year",
        unit_level=STATE_LEVEL,
        unit_column="c_nationkey",
        levels=(REGION_LEVEL, STATE_LEVEL),
        date_column="l_shipdate",
        period="year",
        classifications=(
            Classification("c1", "Return flag", "l_returnflag"),
            Classification("c2", "Line status", "l_linestatus"),
            Classification("c3", "Order status", "o_orderstatus"),
            Classification("c4", "Priority", "o_orderpriority"),
            Classification("c5", "Market segment", "c_mktsegment"),
        ),
        measures=(
            Measure("1", "Order lines", "count"),
            Measure("2", "Quantity", "sum", "quantity", digits=2),
        ),
    )
    return enriched_lines, _build_territory_tables(nations), design


def _aggregate_city_totals(records: DataFrame) -> DataFrame:
    flagged_records = records.withColumn("is_late", F.expr(_IS_LATE_SQL))
    return (
        deduplicate_records(
            flagged_records, "city_code", "period_code", "amount", "is_late"
        )
        .groupBy("city_code", "period_code")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.count_if("is_late").alias("n_late"),
        )
    )


def _build_territory_tables(nations: DataFrame) -> dict[str, DataFrame]:
    """Map nations to states. Regions have no parents, so the direct links are the full closure."""
    region = f"struct('{REGION_LEVEL}' AS geo_level, CAST(n_regionkey AS string) AS geo_code)"
    units = nations.selectExpr(
        f"'{STATE_LEVEL}' AS geo_level",
        "CAST(n_nationkey AS string) AS geo_code",
        "n_name AS geo_name",
        f"array({region}) AS parents",
    )
    return {"geo_units": units, "geo_containment": get_direct_containment(units)}
