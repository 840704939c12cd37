"""Queries that slice a single cube or apply a selector, format or precision across all cubes."""

from pyspark.sql import DataFrame, SparkSession

from cubeyard.jobs.cubes import export_slice
from cubeyard.model import CELL_KEY, PERIOD_KEY, BASE_CELL_KEY
from cubeyard.operators import selectors
from cubeyard.operators.presentation import (
    select_unrounded,
    round_to_precision,
    apply_format,
    with_names,
    with_rounded_columns,
    with_unit_names,
)
from cubeyard.operators.slicing import slice_cube
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.staging import new_staging_path
from cubeyard.queries.shapes import addressed_as_stored
from cubeyard.selection import (
    Format,
    Periods,
    Precision,
    parse_categories,
    parse_territories,
)
from cubeyard.sources.published import publish
from cubeyard.store import Store

_NAME_COLUMNS = ("level_name", "geo_name", "period_name", "variable_name")


def cube_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall price change in the cities of State 3 for the last twelve months."""
    return slice_cube(
        Store.open(spark, data_dir),
        table=101,
        variable=2,
        period={"last": 12},
        geo="City",
        geo_filter={"State": 3},
        classific="c1",
        category=[[0]],
        header=False,
        format=3,
    )


def path_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice by request path: recent population and output of the nation, states and Region 3 cities."""
    path = "/t/102/n1/all/n3/all/n6/in%20n2%203/v/3,4/p/last%202/d/v4%201"
    code_columns = BASE_CELL_KEY[1:]
    sliced = slice_cube(Store.open(spark, data_dir), path=path)
    return _rename_by_position(sliced, code_columns, _NAME_COLUMNS).select(
        *code_columns, *_NAME_COLUMNS, "cell_value"
    )


def slice_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all city populations by every classification to text files, and read them back."""
    store = Store.open(spark, data_dir)
    sliced = slice_cube(store, 103, variable=3, period="all", geo="City", digits=0)
    exported = export_slice(
        sliced, output_dir or new_staging_path(spark, "slice-export")
    )
    category_columns = ("c1", "c2", "c3")
    category_name_columns = ("c1_name", "c2_name", "c3_name")
    return _rename_by_position(
        exported,
        (*BASE_CELL_KEY[1:], *category_columns),
        (*_NAME_COLUMNS, *category_name_columns),
    ).select(
        *("geo_code", "period_code", *category_columns),
        *(
            "geo_level",
            "level_name",
            "geo_name",
            "period_name",
            "variable_code",
            "variable_name",
        ),
        *(*category_name_columns, "cell_value"),
    )


@addressed_as_stored
def default_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cube's default slice: its latest national values, with all codes and names."""
    store = Store.open(spark, data_dir)
    cells = lookup_join(
        _slice_by_territories(store, None), store.catalog, ["table_id"], "semi"
    )
    cells = selectors.select_periods(cells, store.periods, Periods("last"))
    cells = selectors.select_default_variables(cells, store.variables)
    named_cells = with_names(
        round_to_precision(cells, store.variables, Precision()), store, store.positions
    )
    category_name_columns = (f"cat{k}_name" for k in store.positions)
    return named_cells.select(
        *CELL_KEY, *_NAME_COLUMNS, *category_name_columns, "cell_value"
    )


@addressed_as_stored
def cube_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the monthly spending cube as stored."""
    return Store.open(spark, data_dir).cube(101)


@addressed_as_stored
def variable_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select variables 3, 5 and 7 from every cube that lists them."""
    store = Store.open(spark, data_dir)
    cells = selectors.select_listed_variables(
        store.cells, store.variables, ["3", "5", "7", "3"]
    )
    return select_unrounded(cells, *CELL_KEY, "variable_name")


@addressed_as_stored
def variable_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for each cube's default variables."""
    store = Store.open(spark, data_dir)
    return select_unrounded(
        selectors.select_default_variables(store.cells, store.variables), *CELL_KEY
    )


@addressed_as_stored
def period_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for the years 2012 and 2022 and for June 2024."""
    return _slice_by_periods(Store.open(spark, data_dir), "2012,2022,202406")


@addressed_as_stored
def period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for a mix of single periods and overlapping ranges."""
    return _slice_by_periods(
        Store.open(spark, data_dir), "202212,202401-202406,202403,2018-2021"
    )


@addressed_as_stored
def period_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for each cube's three latest catalog periods."""
    return _slice_by_boundary_periods(Store.open(spark, data_dir), "last", 3)


@addressed_as_stored
def period_first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for each cube's two earliest catalog periods."""
    return _slice_by_boundary_periods(Store.open(spark, data_dir), "first", 2)


@addressed_as_stored
def geo_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select national-level cells from all cubes."""
    return select_unrounded(
        _slice_by_territories(Store.open(spark, data_dir), "Brazil"), *CELL_KEY
    )


@addressed_as_stored
def geo_level_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select state-level cells from all cubes."""
    return select_unrounded(
        _slice_by_territories(Store.open(spark, data_dir), "State"), *CELL_KEY
    )


@addressed_as_stored
def level_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select state cells for 2020, 2022 and December 2024, with codes only and default precision."""
    store = Store.open(spark, data_dir)
    requested_periods = Periods.parse("2020,2022,202412")
    cells = selectors.select_periods(
        _slice_by_territories(store, "State"), store.periods, requested_periods
    )
    return round_to_precision(cells, store.variables, Precision()).select(
        *CELL_KEY, "cell_value"
    )


@addressed_as_stored
def geo_unit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for a list of cities from all cubes."""
    store = Store.open(spark, data_dir)
    cells = _slice_by_territories(store, "City", [["1", "3", "7", "1", "0"]])
    return select_unrounded(with_unit_names(cells, store.units), *CELL_KEY, "geo_name")


@addressed_as_stored
def geo_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells for the cities and neighborhoods within States 3 and 8."""
    store = Store.open(spark, data_dir)
    state_filter = {"State": [3, 8]}
    return select_unrounded(
        _slice_by_territories(
            store, ["City", "Neighborhood"], [state_filter, state_filter]
        ),
        *CELL_KEY,
    )


@addressed_as_stored
def geo_multi_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select cells at multiple territorial levels, each with its own optional filter."""
    cells = _slice_by_territories(
        Store.open(spark, data_dir),
        ["State", "City", "City", "Region"],
        [{"Region": 3}, {"MetroRegion": [1, 2]}, {"City": [1, 7]}],
    )
    return select_unrounded(cells, *CELL_KEY)


@addressed_as_stored
def classific_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogued cube's cells with the cube's ordered classification codes."""
    store = Store.open(spark, data_dir)
    codes_sql = "coalesce(classifications.classific_code, array()) AS classific_codes"
    cells = lookup_join(
        store.cells,
        store.catalog.selectExpr("table_id", codes_sql),
        ["table_id"],
        "inner",
    )
    return select_unrounded(cells, *CELL_KEY, "classific_codes")


def classific_named(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down cubes by c2 only; write cubes missing a required total to ``unanswerable_cubes``."""
    store = Store.open(spark, data_dir)
    output_dir = output_dir or new_staging_path(spark, "classific-named")
    publish(
        selectors.find_missing_totals(store.catalog, ["c2"]),
        f"{output_dir}/unanswerable_cubes",
    )
    cells = selectors.select_breakdown(
        store.cells, store.catalog, parse_categories("c2")
    )
    return select_unrounded(cells.filter("c2 IS NOT NULL"), *BASE_CELL_KEY, "c2")


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select categories 1 and 2 from every cube with c1, using totals for other classifications."""
    store = Store.open(spark, data_dir)
    cells = selectors.select_breakdown(
        store.cells, store.catalog, parse_categories("c1", [[1, 2]])
    )
    return select_unrounded(cells, *BASE_CELL_KEY, "c1")


def category_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select specific categories of c1 and c2, and all categories of c3."""
    store = Store.open(spark, data_dir)
    requested_categories = parse_categories(["c1", "c2", "c3"], [["1"], ["0", "2"]])
    cells = selectors.select_breakdown(store.cells, store.catalog, requested_categories)
    return select_unrounded(cells, *BASE_CELL_KEY, *requested_categories)


def format_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all cells with codes only."""
    return _format_cells(Store.open(spark, data_dir), Format.CODES)


def format_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all cells with names instead of codes."""
    return _format_cells(Store.open(spark, data_dir), Format.NAMES)


def format_geo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all cells with names, plus codes for the territory."""
    return _format_cells(Store.open(spark, data_dir), Format.TERRITORY_CODES_AND_NAMES)


def format_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all cells with both codes and names."""
    return _format_cells(Store.open(spark, data_dir), Format.CODES_AND_NAMES)


@addressed_as_stored
def digits_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each cell to its variable's default precision."""
    return _round_cells(Store.open(spark, data_dir), cell_value=Precision())


@addressed_as_stored
def digits_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each cell to its variable's maximum precision."""
    return _round_cells(Store.open(spark, data_dir), cell_value=Precision("max"))


@addressed_as_stored
def digits_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each cell to two decimal places."""
    return _round_cells(Store.open(spark, data_dir), cell_value=Precision(2))


@addressed_as_stored
def digits_per_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round variable 1 to zero decimal places and all other variables to their default precision."""
    return _round_cells(
        Store.open(spark, data_dir), cell_value=Precision(by_variable={"1": 0})
    )


@addressed_as_stored
def digits_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each cell in all four precision modes, with one column per mode."""
    return _round_cells(
        Store.open(spark, data_dir),
        value_default=Precision(),
        value_max=Precision("max"),
        value_fixed=Precision(2),
        value_override=Precision(by_variable={"1": 0}),
    )


def _rename_by_position(
    sliced: DataFrame, code_columns: tuple[str, ...], name_columns: tuple[str, ...]
) -> DataFrame:
    """Replace a slice's descriptive headers with alternating code and name columns, by position."""
    columns = [
        column
        for pair in zip(code_columns, name_columns, strict=True)
        for column in pair
    ]
    return sliced.toDF(*columns, "cell_value")


def _slice_by_territories(
    store: Store, geo: str | list | None, geo_filter: list | None = None
) -> DataFrame:
    territories = parse_territories(geo, geo_filter)
    return selectors.select_territories(store.cells, store, territories)


def _slice_by_periods(store: Store, periods: str) -> DataFrame:
    period_filter = selectors.in_period_ranges(Periods.parse(periods).ranges)
    return select_unrounded(store.cells.filter(period_filter), *CELL_KEY)


def _slice_by_boundary_periods(store: Store, boundary: str, count: int) -> DataFrame:
    boundary_periods = selectors.get_boundary_periods(store.periods, boundary, count)
    return select_unrounded(
        lookup_join(store.cells, boundary_periods, PERIOD_KEY, "inner"),
        *CELL_KEY,
        "period_rank",
    )


def _format_cells(store: Store, output_format: Format) -> DataFrame:
    return apply_format(store.cells, store, output_format, store.positions)


def _round_cells(store: Store, **precisions: Precision) -> DataFrame:
    return with_rounded_columns(store.cells, store.variables, precisions).select(
        *CELL_KEY, *precisions
    )
