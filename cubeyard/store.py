"""Access to cube cells and the catalog and territory tables that describe them."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.model import (
    LEADING_CATEGORIES,
    MORE_CATEGORIES,
    STANDARD_LEVELS,
    UNIT_KEY,
    Level,
)
from cubeyard.operators.classifications import get_category_positions
from cubeyard.operators.territory import containment, is_inside, units_within
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.sizing import (
    fits_broadcast,
    has_parquet_column,
    materialize_if_small,
)
from cubeyard.sources.editions import path_exists
from cubeyard.sources.published import PublishedTable, Snapshot
from cubeyard.sources.schemas import SCHEMAS

Table = DataFrame | PublishedTable

MEMBER_TABLES = ("cube_catalog", "cube_periods", "cube_variables", "cube_categories")
TERRITORY_TABLES = ("geo_units", "geo_levels", "geo_containment")


class Store:
    """A collection of tables, each loaded lazily on first use.

    ``geo_levels`` and ``geo_containment`` are optional: without them the standard levels
    apply, and containment is derived from the units' parents. The cells' ``more_cats``
    column is also optional if no cube has more than three classifications.
    """

    def __init__(
        self,
        spark: SparkSession,
        find_table: Callable[[str], Table | None],
        write_snapshot: Snapshot | None = None,
    ) -> None:
        self.spark = spark
        self._find = cache(find_table)
        self._front = write_snapshot
        self._containments: dict[frozenset[str], DataFrame] = {}
        self._walk_down = cache(
            lambda level, codes: units_within(self.units, level, codes)
        )

    @classmethod
    def open(cls, spark: SparkSession, *folders: str | Snapshot) -> "Store":
        """Open a store over directories of ``<name>.parquet`` tables and published tables.

        Each table is read from the first directory that has a full copy, with deltas from earlier
        directories applied on top. This lets a job's output, or newly built cubes, overlay their
        source directory. Commits that finish after this call are not visible.
        """
        snapshots = [
            f if isinstance(f, Snapshot) else Snapshot.take(spark, f) for f in folders
        ]
        return cls(spark, partial(_find_table, snapshots), snapshots[0])

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Store":
        """Create a store from arbitrary DataFrames, keyed by table name."""
        return cls(spark, tables.get)

    def has(self, name: str) -> bool:
        """Return whether the store has the named table."""
        return self._find(name) is not None

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        source = self._require(name)
        df = source.read() if isinstance(source, PublishedTable) else source
        return ensure_more_cats_column(df) if name == "cube_cells" else df

    def writable(self, name: str) -> PublishedTable:
        """Return a table that writes to the first directory, wherever its existing rows are stored."""
        if self._front is None:
            raise ValueError(
                "Only a store that was opened from folders can be changed."
            )
        target = self._front.table(name)
        source = self._find(name)
        is_same_table = (
            isinstance(source, PublishedTable) and source.path == target.path
        )
        return (
            source if is_same_table else target.over(_conform_to_schema(name, source))
        )

    @cached_property
    def cells(self) -> DataFrame:
        """One row per stored cell of every cube, regardless of its number of classifications."""
        return self.table("cube_cells")

    @cached_property
    def has_more_categories(self) -> bool:
        """Whether the stored cells have a ``more_cats`` column."""
        source = self._require("cube_cells")
        return isinstance(source, PublishedTable) or MORE_CATEGORIES in source.columns

    @cached_property
    def positions(self) -> range:
        """The category positions that cells of cubes in the catalog can use."""
        leading_positions = range(1, len(LEADING_CATEGORIES) + 1)
        return (
            get_category_positions(self.catalog)
            if self.has_more_categories
            else leading_positions
        )

    @property
    def width(self) -> int:
        """The number of category ``positions``, or three if the store has no cells table yet."""
        return len(self.positions if self.has("cube_cells") else LEADING_CATEGORIES)

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per cube."""
        return self.table("cube_catalog")

    @cached_property
    def periods(self) -> DataFrame:
        """One row per cube and listed period."""
        return self.table("cube_periods")

    @cached_property
    def variables(self) -> DataFrame:
        """One row per cube and variable."""
        return self.table("cube_variables")

    @cached_property
    def categories(self) -> DataFrame:
        """One row per cube, classification and category."""
        return self.table("cube_categories")

    @cached_property
    def units(self) -> DataFrame:
        """One row per territorial unit."""
        return self.table("geo_units")

    @cached_property
    def levels(self) -> tuple[Level, ...]:
        """The territorial levels. Safe to collect, as the list does not grow with the data."""
        if not self.has("geo_levels"):
            return STANDARD_LEVELS
        rows = self.table("geo_levels").collect()
        return tuple(
            Level(row.geo_level, row.level_name, row.level_rank) for row in rows
        )

    def cube(self, table_id: int) -> DataFrame:
        """Return the cells of one cube. A bucketed store scans only that cube's bucket."""
        source = self._require("cube_cells")
        if isinstance(source, PublishedTable):
            return source.read_key(table_id=table_id)
        return self.cells.filter(F.col("table_id") == table_id)

    def rows_of(self, name: str, table_ids_df: DataFrame) -> DataFrame:
        """Filter a table to the ``table_id`` values in ``table_ids_df``, pruning any buckets."""
        source = self._require(name)
        if isinstance(source, PublishedTable):
            return source.read_keys(table_ids_df)
        return lookup_join(self.table(name), table_ids_df, ["table_id"], "semi")

    def only(self, *table_ids: int) -> "Store":
        """Return a store filtered to the given cubes, so lookups skip other cubes' members.

        Member tables are sized after filtering, so a small cube is planned as small even in a
        large catalog.
        """
        cube_filter = F.col("table_id").isin(list(table_ids))

        def find_table(name: str) -> Table | None:
            if name == "cube_cells":
                return (
                    self.cube(*table_ids)
                    if len(table_ids) == 1
                    else self.cells.filter(cube_filter)
                )
            if name not in MEMBER_TABLES:
                return self._find(name)
            members_df = self.table(name).filter(cube_filter)
            return (
                members_df
                if fits_broadcast(members_df)
                else materialize_if_small(members_df) or members_df
            )

        filtered_store = Store(self.spark, find_table)
        filtered_store.levels = self.levels
        return filtered_store

    def with_tables(self, **tables: DataFrame) -> "Store":
        """Return a copy of the store with the given tables overridden."""
        return Store(
            self.spark,
            lambda name: tables[name] if name in tables else self._find(name),
        )

    def with_cells(self, cells_df: DataFrame) -> "Store":
        """Return a copy of the store with ``cube_cells`` overridden."""
        return self.with_tables(cube_cells=cells_df)

    def containment(self, *levels: str) -> DataFrame:
        """Return (unit, ancestor) pairs for units at ``levels``, or at all levels by default."""
        cache_key = frozenset(levels)
        if cache_key not in self._containments:
            if not self.has("geo_containment"):
                pairs_df = containment(self.units, levels)
            else:
                pairs_df = self.table("geo_containment")
                pairs_df = (
                    pairs_df.filter(F.col("geo_level").isin(*levels))
                    if levels
                    else pairs_df
                )
            self._containments[cache_key] = pairs_df
        return self._containments[cache_key]

    def units_within(self, level: str, codes: Sequence[str]) -> DataFrame:
        """Return the units within any of the ``codes`` at ``level``. May contain duplicates."""
        if self.has("geo_containment"):
            return (
                self.table("geo_containment")
                .filter(is_inside(level, codes))
                .select(*UNIT_KEY)
            )
        return self._walk_down(level, tuple(codes))

    def _require(self, name: str) -> Table:
        table = self._find(name)
        if table is None:
            raise LookupError(f"The store has no table {name}.")
        return table


def ensure_more_cats_column(cells_df: DataFrame) -> DataFrame:
    """Add a null ``more_cats`` column after the leading categories if it is missing."""
    if MORE_CATEGORIES in (columns := cells_df.columns):
        return cells_df
    insert_index = columns.index(LEADING_CATEGORIES[-1]) + 1
    null_expr = f"CAST(NULL AS array<string>) AS {MORE_CATEGORIES}"
    return cells_df.select(
        *columns[:insert_index], F.expr(null_expr), *columns[insert_index:]
    )


def _find_table(folders: Sequence[Snapshot], name: str) -> Table | None:
    if not folders:
        return None
    spark = folders[0].spark
    published = folders[0].table(name)
    is_published = published.exists()
    parquet_path = f"{folders[0].folder}/{name}.parquet"
    if is_published and not published.is_layer():
        return published
    if path_exists(spark, parquet_path):
        base = spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
        if name == "cube_cells" and not has_parquet_column(base, MORE_CATEGORIES):
            base = base.drop(MORE_CATEGORIES)
    else:
        base = _find_table(folders[1:], name)
    return published.over(_conform_to_schema(name, base)) if is_published else base


def _conform_to_schema(name: str, table: Table | None) -> Table | None:
    is_cells_df = name == "cube_cells" and isinstance(table, DataFrame)
    return ensure_more_cats_column(table) if is_cells_df else table
