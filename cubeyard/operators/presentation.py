"""Format cells for output: join names to codes, select each format's columns, and round values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.codes import collect_code_index, lookup_code
from cubeyard.functions.levels import level_map
from cubeyard.functions.numbers import round_half_up
from cubeyard.model import CELL_KEY, PERIOD_KEY, UNIT_KEY, VARIABLE_KEY
from cubeyard.operators.classifications import (
    get_categories_with_position,
    with_category_columns,
)
from cubeyard.plans import bundles
from cubeyard.plans.bundles import TASK_COLUMN, BuildSide
from cubeyard.plans.joins import sort_merge_join, lookup_join
from cubeyard.plans.lanes import (
    Lane,
    build_join_routes,
    build_single_route,
    apply_join_routes,
)
from cubeyard.plans.parts import SALT_COLUMN, PARTS_PER_TASK, SaltedPartitioner
from cubeyard.plans.sizing import fits_broadcast, is_scan
from cubeyard.plans.staging import run_concurrently, stage_to_disk
from cubeyard.selection import Format, Precision
from cubeyard.store import Store

# The code and name columns of the dimensions that every cube has.
DESCRIPTORS = (
    ("geo_level", "level_name"),
    ("geo_code", "geo_name"),
    ("period_code", "period_name"),
    ("variable_code", "variable_name"),
)
# Memory overhead per name, excluding its text: the code, offsets and padding.
_NAME_OVERHEAD_BYTES = 48


def with_rounded_columns(
    cells: DataFrame, variables: DataFrame, precisions: Mapping[str, Precision]
) -> DataFrame:
    """Add one double column per entry of ``precisions``, each rounded from the stored value."""
    catalog_digit_cols = ("default_digits", "max_digits")
    if any(isinstance(precision.digits, str) for precision in precisions.values()):
        cells = lookup_join(
            cells, variables.select(*VARIABLE_KEY, *catalog_digit_cols), VARIABLE_KEY
        )
    scale_cols = {
        f"{name}_decimals": _decimal_places(precision)
        for name, precision in precisions.items()
    }
    rounded_cols = {
        name: round_half_up("cell_value", f"{name}_decimals") for name in precisions
    }
    return (
        cells.withColumns(scale_cols)
        .withColumns(rounded_cols)
        .drop(*scale_cols, *catalog_digit_cols)
    )


def round_to_precision(
    cells: DataFrame, variables: DataFrame, precision: Precision
) -> DataFrame:
    """Replace the stored ``cell_value`` with a double rounded to ``precision``."""
    return with_rounded_columns(cells, variables, {"cell_value": precision})


def select_unrounded(cells: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, followed by the unrounded ``cell_value`` cast to double."""
    return cells.selectExpr(*columns, "CAST(cell_value AS double) AS cell_value")


def with_unit_names(df: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``geo_name``, which is null if the unit is unnamed or missing from ``units``."""
    return lookup_join(df, units.select(*UNIT_KEY, "geo_name"), UNIT_KEY)


def with_names(cells: DataFrame, store: Store, positions: Sequence[int]) -> DataFrame:
    """Add the level, unit, period and variable names, and ``catK_name`` for each of ``positions``.

    A missing name is null; no cell is dropped. If both units and members are too large to
    broadcast, a large cells table is shuffled once, in bundles. Otherwise the names of the most
    frequent cubes and units are broadcast, and the remaining cells are shuffled at most once for
    the unit name and once for all member names of their cube.
    """
    cells = with_category_columns(cells, positions)
    units_fit = fits_broadcast(store.units)
    members_fit = all(
        map(fits_broadcast, (store.periods, store.variables, store.categories))
    )
    level_name = level_map(store.levels, "code", "name")[F.col("geo_level")]
    if (
        not units_fit
        and not members_fit
        and _should_bundle_name_joins(cells, store, positions)
    ):
        return _join_names_bundled(cells, store, positions).withColumn(
            "level_name", level_name
        )
    row_key = [name for name in ("request_id", *CELL_KEY) if name in cells.columns]

    def plan_unit_routes() -> list[Lane]:
        if units_fit:
            return build_single_route(lambda df: with_unit_names(df, store.units))
        names = store.units.selectExpr(
            *UNIT_KEY, "geo_name", f"{_name_size_sql('geo_name')} AS n_bytes"
        )
        return build_join_routes(cells, names, UNIT_KEY, row_key)

    def plan_member_routes() -> list[Lane]:
        if members_fit:
            return build_single_route(
                lambda df: _with_member_names(df, store, positions)
            )
        return _build_member_routes(cells, store, positions, row_key)

    named_df = apply_join_routes(
        cells, *run_concurrently(store.spark, plan_unit_routes, plan_member_routes)
    )
    return named_df.withColumn("level_name", level_name)


def get_format_columns(output_format: Format, positions: Sequence[int]) -> list[str]:
    """Return the code and name columns of ``output_format``, in output order."""
    descriptors = [*DESCRIPTORS, *((f"cat{k}", f"cat{k}_name") for k in positions)]
    columns = []
    for code_col, name_col in descriptors:
        is_territory_code = (
            output_format == Format.TERRITORY_CODES_AND_NAMES and code_col in UNIT_KEY
        )
        if output_format in (Format.CODES, Format.CODES_AND_NAMES) or is_territory_code:
            columns.append(code_col)
        if output_format != Format.CODES:
            columns.append(name_col)
    return columns


def apply_format(
    cells: DataFrame, store: Store, output_format: Format, positions: Sequence[int]
) -> DataFrame:
    """Select ``table_id``, the format's columns and ``cell_value``. Codes-only output needs no join."""
    if output_format == Format.CODES:
        output_df = with_category_columns(cells, positions)
    else:
        # Drop the unused column up front, since Spark can't prune columns inside a bundle.
        output_df = with_names(cells.drop("updated_at"), store, positions)
    return select_unrounded(
        output_df, "table_id", *get_format_columns(output_format, positions)
    )


def _with_member_names(
    df: DataFrame, store: Store, positions: Sequence[int]
) -> DataFrame:
    named_df = lookup_join(
        df, store.periods.select(*PERIOD_KEY, "period_name"), PERIOD_KEY
    )
    named_df = lookup_join(
        named_df, store.variables.select(*VARIABLE_KEY, "variable_name"), VARIABLE_KEY
    )
    categories = get_categories_with_position(store.catalog, store.categories)
    for k in positions:
        category_names = categories.filter(f"classific_no = {k}").selectExpr(
            "table_id", f"category_code AS cat{k}", f"category_name AS cat{k}_name"
        )
        named_df = lookup_join(
            named_df, category_names, ["table_id", f"cat{k}"], sized_by=store.categories
        )
    return named_df


def _should_bundle_name_joins(
    cells: DataFrame, store: Store, positions: Sequence[int]
) -> bool:
    """Return whether a bundled join is both supported and worthwhile.

    It reads the cells three times and compares codes without Spark's implicit casts, so the
    cells must be a scan and the codes must be strings.
    """
    tables = (cells, store.periods, store.variables, store.categories)
    code_cols = {"category_code", *_get_member_code_columns(positions).values()}
    has_string_codes = all(
        dtype == "string" for t in tables for c, dtype in t.dtypes if c in code_cols
    )
    can_bundle = has_string_codes and is_scan(cells) and bundles.can_bundle(cells)
    return can_bundle and bundles.should_bundle(cells.count())


def _join_names_bundled(
    cells: DataFrame, store: Store, positions: Sequence[int]
) -> DataFrame:
    """Partition cells by cube, salting large cubes by unit, and send each task the names it needs.

    A cube is split only as much as needed to balance the tasks, so bundles don't shrink as the
    task count grows.
    """
    n_cells = cells.count()
    n_tasks = bundles.estimate_task_count(cells, n_cells)
    partitioner = SaltedPartitioner(
        cells, ["table_id"], part_rows=n_cells // (n_tasks * PARTS_PER_TASK)
    )
    cells, cubes = (
        bundles.with_task_id(df, ["table_id", SALT_COLUMN], n_tasks).drop(SALT_COLUMN)
        for df in (
            partitioner.number(cells, UNIT_KEY),
            partitioner.copies(partitioner.counts),
        )
    )
    build_sides = [
        _build_unit_name_side(cells, store),
        *_build_member_name_sides(cubes, store, positions),
    ]
    return bundles.hash_join_by_task(cells, build_sides, n_tasks)


def _build_unit_name_side(cells: DataFrame, store: Store) -> BuildSide:
    """Return the build side for unit names, with one row per task and unit in ``cells``."""
    task_units = cells.select(TASK_COLUMN, *UNIT_KEY).distinct()
    return BuildSide(
        sort_merge_join(
            task_units, store.units.select(*UNIT_KEY, "geo_name"), UNIT_KEY
        ),
        UNIT_KEY,
    )


def _build_member_name_sides(
    cubes: DataFrame, store: Store, positions: Sequence[int]
) -> list[BuildSide]:
    """Return one build side per member name column, replicating a cube's names to each of its tasks."""
    task_cubes = cubes.select(TASK_COLUMN, "table_id").distinct()
    members = stage_to_disk(
        sort_merge_join(task_cubes, _get_member_names(store), ["table_id"]),
        "member-names",
    )
    build_sides = []
    for name_col, code_col in _get_member_code_columns(positions).items():
        names_df = members.filter(F.col("kind") == name_col)
        names_df = names_df.selectExpr(
            TASK_COLUMN, "table_id", f"code AS {code_col}", f"name AS {name_col}"
        )
        build_sides.append(BuildSide(names_df, ["table_id", code_col]))
    return build_sides


def _get_member_code_columns(positions: Sequence[int]) -> dict[str, str]:
    """Map each cube-specific name column to its code column."""
    code_cols = {"period_name": "period_code", "variable_name": "variable_code"}
    return code_cols | {f"cat{k}_name": f"cat{k}" for k in positions}


def _get_member_names(store: Store) -> DataFrame:
    """Return the ``code`` and ``name`` of each cube's members, with the target name column as ``kind``."""
    categories = get_categories_with_position(
        store.catalog, store.categories.hint("merge")
    ).selectExpr(
        "table_id", "category_code", "category_name", "'cat' || classific_no || '_name'"
    )
    return (
        store.periods.selectExpr(*PERIOD_KEY, "period_name", "'period_name' AS kind")
        .union(
            store.variables.selectExpr(
                *VARIABLE_KEY, "variable_name", "'variable_name' AS kind"
            )
        )
        .union(categories)
        .toDF("table_id", "code", "name", "kind")
    )


def _build_member_routes(
    cells: DataFrame, store: Store, positions: Sequence[int], row_key: Sequence[str]
) -> list[Lane]:
    """Build routes that add all member names in one join.

    The lookup table has one row per cube, with a code-to-name index for each name column.
    """
    code_cols = _get_member_code_columns(positions)
    index_exprs = (
        f"{collect_code_index('code', 'name', f'kind = {name!r}')} AS {name}_index"
        for name in code_cols
    )
    cube_indexes = (
        _get_member_names(store)
        .groupBy("table_id")
        .agg(
            F.expr(f"sum({_name_size_sql('name')}) AS n_bytes"),
            *map(F.expr, index_exprs),
        )
    )

    def lookup_names(df: DataFrame) -> DataFrame:
        name_cols = {
            name: F.expr(lookup_code(f"{name}_index", code))
            for name, code in code_cols.items()
        }
        return df.withColumns(name_cols).drop(*(f"{name}_index" for name in code_cols))

    return build_join_routes(cells, cube_indexes, ["table_id"], row_key, lookup_names)


def _name_size_sql(name_col: str) -> str:
    return f"{_NAME_OVERHEAD_BYTES} + zeroifnull(octet_length({name_col}))"


def _decimal_places(precision: Precision) -> Column:
    from_catalog = isinstance(precision.digits, str)
    scale = (
        F.col(f"{precision.digits}_digits") if from_catalog else F.lit(precision.digits)
    )
    for code, digits in precision.by_variable.items():
        scale = F.when(F.col("variable_code") == code, digits).otherwise(scale)
    return scale
