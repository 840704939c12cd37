"""Output tables with atomic writes, for a single table or several in one commit.

A table is a sequence of immutable versions (``editions``). An interrupted job therefore leaves it
unchanged, a rerun never duplicates rows, and nothing is ever deleted. Concurrent writes to one
table are not supported.

An incremental write stores only the changed rows, as a *delta* that is merged on read. Deltas are
compacted into the base table once they reach its size, which bounds write amplification.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubeyard.plans import bundles
from cubeyard.plans.joins import (
    count_by_key,
    lookup_join,
    can_bundle_join,
    salt,
    anti_join_keys,
)
from cubeyard.plans.sizing import fits_broadcast, get_input_bytes
from cubeyard.plans.staging import run_concurrently
from cubeyard.sources import editions
from cubeyard.sources.editions import (
    BUCKET_COLUMN,
    COMMITS_DIR,
    DELTA_KINDS,
    TableVersion,
    WriteSpec,
    PartitionSpec,
)
from cubeyard.sources.schemas import SCHEMAS, create_literal_df

MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 16
BUCKET_BYTES = 1 << 30
FILES_PER_PARTITION = 4
# Above this count, deltas with the same write spec are merged to limit directory listing on read.
MAX_DELTAS = 16
# Up to this many keys are pushed down as a filter, so the scan can skip other Parquet pages.
MAX_FILTER_KEYS = 200
# Sort order for tables partitioned or bucketed by cube, so that slice queries can skip pages.
_CUBE_SORT_COLUMNS = ("table_id", "period_code", "geo_level")
_EDITION_NO_COLUMN = "edition_no"

# Filters a scan, given the partition spec of its files.
_RowFilter = Callable[[DataFrame, PartitionSpec], DataFrame]


class Snapshot(NamedTuple):
    """A directory's tables as of ``commits``. Writes belong to the open commit, ``open_one``."""

    spark: SparkSession
    folder: str
    commits: frozenset[str]
    open_one: str | None = None

    @classmethod
    def take(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Return the current snapshot. Commits that finish later are not visible through it."""
        return cls(
            spark,
            folder,
            frozenset(editions.list_directory(spark, f"{folder}/{COMMITS_DIR}")),
        )

    @property
    def version(self) -> int:
        """The version of the latest commit, or zero if there are no commits."""
        return max(map(_parse_commit_version, self.commits), default=0)

    def as_of(self, version: int) -> "Snapshot":
        """Time travel to a commit version, provided its obsolete editions have been retained.

        Editions written outside a commit are visible in every version.
        """
        if not 0 <= version <= self.version:
            raise ValueError(
                f"{self.folder} has the versions 0 to {self.version}, not {version}."
            )
        visible_commits = frozenset(
            c for c in self.commits if _parse_commit_version(c) <= version
        )
        return Snapshot(self.spark, self.folder, visible_commits)

    def table(self, name: str) -> "PublishedTable":
        """Return the named table, with its declared schema if it has one."""
        return PublishedTable(
            self.spark, f"{self.folder}/{name}", SCHEMAS.get(name), self
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several unpartitioned tables concurrently and read them back."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))


@contextmanager
def commit(spark: SparkSession, folder: str) -> Iterator[Snapshot]:
    """Write to several tables in ``folder`` in one atomic commit.

    The block reads its own writes. Other readers see all of them once it exits, or none if it fails.
    """
    snapshot = Snapshot.take(spark, folder)
    # A failed commit's version is reused, so the random suffix keeps its editions invisible.
    commit_id = f"{snapshot.version + 1}_{uuid.uuid4().hex}"
    yield snapshot._replace(commits=snapshot.commits | {commit_id}, open_one=commit_id)
    editions.create_marker_file(spark, f"{folder}/{COMMITS_DIR}/{commit_id}")


@dataclass(frozen=True)
class PublishedTable:
    """A versioned Parquet table, read with ``schema`` if one is declared.

    A table that has only deltas is an overlay, and can be applied to a base table with ``over``.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    snapshot: Snapshot | None = None
    beneath: "DataFrame | PublishedTable | None" = None

    def exists(self) -> bool:
        """Return whether the table has a committed edition."""
        return any(self._finished())

    def is_layer(self) -> bool:
        """Return whether the table is an overlay, with no base edition of its own."""
        return not any(self._bases())

    def over(self, base: "DataFrame | PublishedTable | None") -> "PublishedTable":
        """Return this overlay with its deltas applied on top of ``base``."""
        return replace(self, beneath=base)

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._rows(_select_all)

    def read_key(self, **key: int | str | None) -> DataFrame:
        """Read the rows matching ``key``, pruning partitions or buckets where possible."""
        return self._rows(partial(_filter_by_key, key))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the single-column ``keys_df``, pruning other partitions."""
        (key_column,), key_rows = keys_df.columns, keys_df.distinct().head(
            MAX_FILTER_KEYS + 1
        )
        if len(key_rows) > MAX_FILTER_KEYS:
            return lookup_join(self.near(keys_df), keys_df, [key_column], "semi")
        literal_keys_df = create_literal_df(
            self.spark, list(map(tuple, key_rows)), keys_df.schema.simpleString()
        )
        return self.near(literal_keys_df).filter(
            F.col(key_column).isin([value for (value,) in key_rows])
        )

    def near(self, changes: DataFrame) -> DataFrame:
        """Read the current rows, pruning partitions that ``changes`` does not touch."""
        return self._rows(partial(_filter_changed_partitions, changes))

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
        count_first: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back.

        Writes one directory per value of ``partition_by`` or, for high-cardinality keys, one per
        hash bucket of ``bucket_by``. The default is one bucket per gigabyte of input.
        Use ``count_first`` when ``rows`` is cheap to rescan: large inputs are then shuffled in
        bundles, to tasks small enough to sort in memory. It has no effect with ``partition_by``.
        """
        if bucket_by:
            default_buckets = min(
                max(get_input_bytes(rows) // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
            )
            layout = PartitionSpec(tuple(bucket_by), buckets or default_buckets)
            return self._write(rows, "whole", layout, count_first)
        return self._write(
            rows, "whole", PartitionSpec((partition_by,) if partition_by else ())
        )

    def replace_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and read the written rows back."""
        if self._deltas():
            self.compact()
        layout = self._layout()
        return self._write(rows, "patch" if layout.columns else "whole", layout)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``keys``, and read the written rows back."""
        return self._change(rows, None, WriteSpec(keys=tuple(keys)))

    def replace_groups(
        self,
        groups: DataFrame,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        count_first: bool = False,
    ) -> DataFrame:
        """Replace all existing rows that match a key in ``groups`` with ``rows``.

        Each new row must belong to one of the groups, and a group with no new rows is deleted.
        Returns the written rows, read back from storage. See ``replace`` for ``count_first``.
        """
        layout = PartitionSpec((partition_by,) if partition_by else ())
        spec = WriteSpec(layout, tuple(groups.columns), in_groups=True)
        return self._change(rows, groups, spec, count_first and not partition_by)

    def compact(self) -> None:
        """Merge all deltas into a new base edition, adding buckets if they have grown too large."""
        df, layout = self.read(), self._layout()
        if layout.buckets and get_input_bytes(df) > layout.buckets * BUCKET_BYTES:
            self.replace(df, bucket_by=layout.columns)
        else:
            self._write(df, "whole", layout)

    def obsolete_editions(self) -> list[str]:
        """Return the paths of older editions with no current rows, for a retention job."""
        live_paths = [
            *self._live_folders(),
            *(e.folder for deltas in self._deltas().values() for e in deltas),
        ]
        latest_number = max((edition.number for edition in self._finished()), default=0)
        older_paths = (
            e.folder
            for e in editions.list_editions(self.spark, self.path)
            if e.number < latest_number
        )
        return [
            folder
            for folder in older_paths
            if not any(f.startswith(folder) for f in live_paths)
        ]

    def _finished(self) -> Iterator[TableVersion]:
        commits = self.snapshot.commits if self.snapshot else None
        return editions.iter_committed_editions(self.spark, self.path, commits)

    def _bases(self) -> Iterator[TableVersion]:
        return (
            edition for edition in self._finished() if edition.kind not in DELTA_KINDS
        )

    def _layout(self) -> PartitionSpec:
        return next((edition.form.layout for edition in self._bases()), PartitionSpec())

    def _deltas(self) -> dict[WriteSpec, list[TableVersion]]:
        """Return the uncompacted deltas, grouped by write spec and ordered newest first."""
        deltas: dict[WriteSpec, list[TableVersion]] = {}
        for edition in takewhile(
            lambda edition: edition.kind in DELTA_KINDS, self._finished()
        ):
            spec_deltas = deltas.setdefault(edition.form, [])
            if not spec_deltas or spec_deltas[-1].kind != "gathered":
                spec_deltas.append(edition)
        return deltas

    def _live_folders(self) -> list[str]:
        latest_base = next(self._bases(), None)
        if latest_base is None or latest_base.kind == "whole":
            return [latest_base.folder] if latest_base else []
        partitions: dict[str, str] = {}
        for edition in self._bases():
            for name in editions.list_directory(self.spark, edition.folder):
                if "=" in name:
                    partitions.setdefault(name, f"{edition.folder}/{name}")
            if edition.kind == "whole" or 0 < edition.form.layout.buckets == len(
                partitions
            ):
                break
        return list(partitions.values()) or [latest_base.folder]

    def _rows(self, row_filter: _RowFilter) -> DataFrame:
        base_df = self._base_rows(row_filter)
        deltas = self._deltas()
        if base_df is None and not deltas:
            raise FileNotFoundError(f"Nothing has been published at {self.path}.")
        return self._with_deltas(base_df, deltas, row_filter) if deltas else base_df

    def _base_rows(self, row_filter: _RowFilter) -> DataFrame | None:
        if folders := self._live_folders():
            return _drop_internal_columns(
                row_filter(self._scan(self.schema, folders), self._layout())
            )
        if isinstance(self.beneath, PublishedTable):
            return self.beneath._rows(row_filter)
        return (
            None if self.beneath is None else row_filter(self.beneath, PartitionSpec())
        )

    def _with_deltas(
        self,
        base_df: DataFrame | None,
        deltas: Mapping[WriteSpec, Sequence[TableVersion]],
        row_filter: _RowFilter,
    ) -> DataFrame:
        """Merge ``deltas`` into ``base_df``, dropping rows superseded by a later delta."""
        delta_dfs = [
            row_filter(self._added(spec_deltas), spec.layout).drop(BUCKET_COLUMN)
            for spec, spec_deltas in deltas.items()
        ]
        is_single_delta = sum(map(len, deltas.values())) == 1
        if base_df is None:
            return (
                _drop_internal_columns(delta_dfs[0])
                if is_single_delta
                else self._current(delta_dfs, deltas)
            )
        (spec, spec_deltas), *other_specs = deltas.items()
        if not other_specs and not spec.in_groups:
            keys_df = self._replaced(spec_deltas).drop(_EDITION_NO_COLUMN)
            if can_bundle_join(base_df, keys_df, spec.keys) and not fits_broadcast(
                keys_df
            ):
                upserts_df = self._with_deltas(None, deltas, row_filter)
                return anti_join_keys(base_df, keys_df).unionByName(
                    upserts_df, allowMissingColumns=True
                )
        return self._current(
            [base_df.withColumn(_EDITION_NO_COLUMN, F.lit(0)), *delta_dfs], deltas
        )

    def _current(
        self,
        dfs: Sequence[DataFrame],
        deltas: Mapping[WriteSpec, Sequence[TableVersion]],
    ) -> DataFrame:
        """Union ``dfs`` and drop rows whose key is in a delta with a higher edition number."""
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        is_superseded = F.col("replaced_in") > F.col(_EDITION_NO_COLUMN)
        for spec, spec_deltas in deltas.items():
            # Wrapping the keys in a struct makes the join null-safe.
            join_key = F.struct(*spec.keys).alias("delta_key")
            replaced_df = self._replaced(spec_deltas).select(
                join_key, F.col(_EDITION_NO_COLUMN).alias("replaced_in")
            )
            df = lookup_join(
                df.select("*", join_key),
                replaced_df,
                ["delta_key"],
                "anti",
                where=is_superseded,
            )
            df = df.drop("delta_key")
        return _drop_internal_columns(df)

    def _added(self, deltas: Sequence[TableVersion]) -> DataFrame:
        return self._scan(
            self.schema, [_get_part_path(e.folder, e.form, "rows") for e in deltas]
        )

    def _replaced(self, deltas: Sequence[TableVersion]) -> DataFrame:
        groups_df = self._scan(
            self.schema, [_get_part_path(e.folder, e.form, "groups") for e in deltas]
        )
        return groups_df.select(*deltas[0].form.keys, _EDITION_NO_COLUMN)

    def _change(
        self,
        rows: DataFrame,
        groups: DataFrame | None,
        spec: WriteSpec,
        count_first: bool = False,
    ) -> DataFrame:
        written_df = self._write_delta(rows, groups, "delta", spec, count_first)
        deltas = self._deltas()
        delta_sizes = (
            get_input_bytes(self._added(spec_deltas)) for spec_deltas in deltas.values()
        )
        if not self.is_layer() and sum(delta_sizes) >= get_input_bytes(
            self._base_rows(_select_all)
        ):
            self.compact()
        elif len(deltas[spec]) > MAX_DELTAS:
            groups = self._replaced(deltas[spec]).drop(_EDITION_NO_COLUMN).distinct()
            join_key = F.struct(*spec.keys).alias("delta_key")
            merged_df = self._with_deltas(None, deltas, _select_all).select(
                "*", join_key
            )
            merged_df = lookup_join(
                merged_df, groups.select(join_key), ["delta_key"], "semi"
            ).drop("delta_key")
            self._write_delta(merged_df, groups, "gathered", spec)
        return written_df

    def _write_delta(
        self,
        rows: DataFrame,
        groups: DataFrame | None,
        kind: str,
        spec: WriteSpec,
        count_first: bool = False,
    ) -> DataFrame:
        folder = self._next_folder(kind, spec)
        sort_columns = _get_sort_columns(rows, self._layout().columns or spec.keys)
        rows_path = _get_part_path(folder, spec, "rows")
        writes = [
            partial(
                _write_parquet, rows, rows_path, spec.layout, sort_columns, count_first
            )
        ]
        if spec.in_groups:
            writes.append(
                partial(groups.write.parquet, _get_part_path(folder, spec, "groups"))
            )
        run_concurrently(self.spark, *writes)
        if spec.in_groups:
            editions.create_marker_file(self.spark, f"{folder}/_SUCCESS")
        return _drop_internal_columns(
            self._scan(rows.schema, [_get_part_path(folder, spec, "rows")])
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        layout: PartitionSpec,
        count_first: bool = False,
    ) -> DataFrame:
        folder = self._next_folder(kind, WriteSpec(layout))
        _write_parquet(
            rows, folder, layout, _get_sort_columns(rows, layout.columns), count_first
        )
        return _drop_internal_columns(self._scan(rows.schema, [folder]))

    def _next_folder(self, kind: str, spec: WriteSpec) -> str:
        commit_suffix = (
            f"-of-{self.snapshot.open_one}"
            if self.snapshot and self.snapshot.open_one
            else ""
        )
        return editions.get_next_edition_path(
            self.spark, self.path, kind + spec.suffix + commit_suffix
        )

    def _scan(
        self, schema: StructType | str | None, folders: Sequence[str]
    ) -> DataFrame:
        """Read ``folders``, adding each row's edition number and bucket (null if unbucketed)."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        reader = self.spark.read.option("basePath", self.path)
        df = (reader.schema(schema) if schema else reader).parquet(*folders)
        data_columns = (
            schema.names
            if schema
            else df.drop("edition", "edition_part", BUCKET_COLUMN).columns
        )
        bucket_expr = (
            BUCKET_COLUMN
            if BUCKET_COLUMN in df.columns
            else f"CAST(NULL AS int) AS {BUCKET_COLUMN}"
        )
        edition_expr = (
            "int(substring_index(edition, '-', 1))" if "edition" in df.columns else "0"
        )
        return df.selectExpr(
            *(f"`{name}`" for name in data_columns),
            bucket_expr,
            f"{edition_expr} AS {_EDITION_NO_COLUMN}",
        )


def publish(
    rows: DataFrame,
    path: str,
    *,
    partition_by: str | None = None,
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = PublishedTable(rows.sparkSession, path)
    return table.replace(rows, partition_by=partition_by, bucket_by=bucket_by)


def publish_all(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish several unpartitioned tables in one commit, each under its name in ``folder``."""
    with commit(next(iter(tables.values())).sparkSession, folder) as transaction:
        return transaction.replace_all(tables)


def _parse_commit_version(commit_id: str) -> int:
    return int(commit_id.rpartition("_")[0] or 0)


def _select_all(rows: DataFrame, _layout: PartitionSpec) -> DataFrame:
    return rows


def _filter_by_key(
    key: Mapping[str, int | str | None], rows: DataFrame, layout: PartitionSpec
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    literals = {name: F.lit(value).cast(dtypes[name]) for name, value in key.items()}
    for name, value in literals.items():
        rows = rows.filter(F.col(name).eqNullSafe(value))
    if layout.buckets and set(layout.columns) <= set(key):
        rows = rows.filter(
            F.col(BUCKET_COLUMN) == layout.bucket([literals[c] for c in layout.columns])
        )
    return rows


def _filter_changed_partitions(
    changes: DataFrame, rows: DataFrame, layout: PartitionSpec
) -> DataFrame:
    if not layout.columns or not set(layout.columns) <= set(changes.columns):
        return rows
    partitions = layout.apply(changes).select(*layout.folders).distinct().collect()
    return rows.filter(F.col(*layout.folders).isin([value for (value,) in partitions]))


def _drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(BUCKET_COLUMN, _EDITION_NO_COLUMN)


def _get_part_path(folder: str, spec: WriteSpec, part: str) -> str:
    return f"{folder}/edition_part={part}" if spec.in_groups else folder


def _get_sort_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    sort_columns = (
        _CUBE_SORT_COLUMNS if _CUBE_SORT_COLUMNS[0] in columns[:1] else columns[:1]
    )
    return [name for name in sort_columns if name in rows.columns]


def _repartition_for_bundling(
    rows: DataFrame, layout: PartitionSpec
) -> DataFrame | None:
    """Bucket ``rows`` with one partition per output file, or return None if bundling won't help.

    Each bucket's file count is proportional to its row count, which avoids task skew.
    """
    bucketed_df = layout.apply(rows)
    if not (
        bundles.can_bundle(bucketed_df)
        and bundles.should_bundle(get_input_bytes(bucketed_df))
    ):
        return None
    bucket_sizes = dict(bucketed_df.groupBy(BUCKET_COLUMN).count().collect())
    if not bucket_sizes or not bundles.should_bundle(
        n_rows := sum(bucket_sizes.values())
    ):
        return None
    rows_per_file = n_rows / bundles.estimate_task_count(rows, n_rows)
    file_counts = [
        max(round(bucket_sizes.get(bucket, 0) / rows_per_file), 1)
        for bucket in range(layout.buckets)
    ]
    file_ranges_df = create_literal_df(
        rows.sparkSession,
        list(
            zip(range(layout.buckets), accumulate(file_counts, initial=0), file_counts)
        ),
        f"{BUCKET_COLUMN} bigint, first_file int, n_files int",
    )
    salt_col = salt(bucketed_df, layout.columns, file_ranges_df.n_files)
    hash_col = bundles.skew_aware_hash(count_by_key(rows, layout.columns), salt_col)
    file_index = file_ranges_df.first_file + F.pmod(hash_col, file_ranges_df.n_files)
    input_cols = (bucketed_df[f"`{name}`"] for name in bucketed_df.columns)
    assigned_df = bucketed_df.join(F.broadcast(file_ranges_df), BUCKET_COLUMN).select(
        *input_cols, file_index.alias(bundles.TASK_COLUMN)
    )
    return bundles.repartition_by_task(assigned_df, sum(file_counts))


def _write_parquet(
    rows: DataFrame,
    folder: str,
    layout: PartitionSpec,
    order: Sequence[str],
    count_first: bool = False,
) -> None:
    output_df = layout.apply(rows)
    bucket_spec = layout if layout.buckets else PartitionSpec(tuple(order), 1)
    if (
        count_first
        and (repartitioned_df := _repartition_for_bundling(rows, bucket_spec))
        is not None
    ):
        output_df = (
            repartitioned_df if layout.buckets else repartitioned_df.drop(BUCKET_COLUMN)
        )
    elif layout.columns:
        # Salt each partition into a few files; AQE splits skewed partitions further.
        output_df = (
            output_df.withColumn(
                "file_no", salt(output_df, layout.columns, FILES_PER_PARTITION)
            )
            .hint("rebalance", *layout.folders, "file_no")
            .drop("file_no")
        )
    elif order:
        output_df = output_df.hint("rebalance", *order)
    if order:
        output_df = output_df.sortWithinPartitions(*layout.folders, *order)
    editions.writer_with_success_marker(output_df).partitionBy(*layout.folders).parquet(
        folder
    )
