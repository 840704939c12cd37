"""Versioned directory layout and commit protocol for published tables.

Overwriting a directory in place deletes the old rows before the new ones are durable. Instead,
each write goes to a new numbered *edition* (table version) directory, which becomes visible once
it has a ``_SUCCESS`` marker. Editions of several tables can also belong to a *commit*. They then
become visible together, atomically, once the commit's own marker is written next to the tables.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "hash_bucket"
COMMITS_DIR = "_commits"
DELTA_KINDS = ("delta", "gathered")
_VERSION_NAME_PATTERN = re.compile(
    r"edition[=-](\d+)-(whole|patch|delta|gathered)"
    r"(?:-on-([\w.]+))?(?:-by-([\w.]+))?(?:-in-(\d+))?(?:-of-(\w+))?"
)


class PartitionSpec(NamedTuple):
    """How rows are partitioned on disk: by one column's value, or by hash into ``buckets``."""

    columns: tuple[str, ...] = ()
    buckets: int = 0

    def bucket(self, values: Sequence[Column] = ()) -> Column:
        """Return the hash bucket of the partition columns, or of ``values`` if given."""
        return F.pmod(F.xxhash64(*(values or self.columns)), self.buckets)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the bucket column to ``df`` if this spec uses hash buckets."""
        return df.withColumn(BUCKET_COLUMN, self.bucket()) if self.buckets else df

    @property
    def folders(self) -> Sequence[str]:
        """The columns that name the partition directories."""
        return [BUCKET_COLUMN] if self.buckets else self.columns


class WriteSpec(NamedTuple):
    """An edition's partition layout and, for a delta, its upsert ``keys``.

    A delta has one row per key unless ``in_groups`` is set, in which case it stores its keys
    separately and may have any number of rows per key.
    """

    layout: PartitionSpec = PartitionSpec()
    keys: tuple[str, ...] = ()
    in_groups: bool = False

    @property
    def suffix(self) -> str:
        """The spec encoded as a directory name suffix, which readers parse to recover it."""
        group_keys = self.keys if self.in_groups else ()
        columns = (
            self.layout.columns if self.in_groups else self.keys or self.layout.columns
        )
        parts = {
            "on": ".".join(group_keys),
            "by": ".".join(columns),
            "in": self.layout.buckets,
        }
        return "".join(f"-{tag}-{value}" for tag, value in parts.items() if value)


class TableVersion(NamedTuple):
    """One write: a full snapshot ('whole'), a partition overwrite ('patch'), or a delta.

    A 'delta' upserts rows by key. A 'gathered' delta is compacted: it includes all earlier deltas
    with the same write spec.
    """

    number: int
    kind: str
    folder: str
    form: WriteSpec
    commit_id: str | None


def path_exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists on any Hadoop file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def resolve_qualified_uri(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return a location's file system URI, such as 'hdfs://host', and its absolute path."""
    file_system, path = _get_fs_and_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file. Unlike a rename, this is atomic on object stores too."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def list_editions(spark: SparkSession, path: str) -> list[TableVersion]:
    """List all editions under ``path``, including uncommitted ones, newest first."""
    editions = []
    for name_match in filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, list_directory(spark, path))
    ):
        number, kind, group_keys, columns, buckets, commit_id = name_match.groups()
        layout = PartitionSpec(
            tuple(columns.split(".")) if columns else (), int(buckets or 0)
        )
        if group_keys:
            write_spec = WriteSpec(layout, tuple(group_keys.split(".")), in_groups=True)
        else:
            write_spec = (
                WriteSpec(keys=layout.columns)
                if kind in DELTA_KINDS
                else WriteSpec(layout)
            )
        editions.append(
            TableVersion(
                int(number), kind, f"{path}/{name_match[0]}", write_spec, commit_id
            )
        )
    return sorted(editions, reverse=True)


def iter_committed_editions(
    spark: SparkSession, path: str, commit_ids: Collection[str] | None = None
) -> Iterator[TableVersion]:
    """Yield visible editions, newest first, as of ``commit_ids`` (default: all completed commits)."""

    def is_committed(commit_id: str) -> bool:
        if commit_ids is not None:
            return commit_id in commit_ids
        parent_dir = _get_fs_and_path(spark, path)[1].getParent().toString() or "."
        return path_exists(spark, f"{parent_dir}/{COMMITS_DIR}/{commit_id}")

    for edition in list_editions(spark, path):
        if edition.commit_id is None or is_committed(edition.commit_id):
            if path_exists(spark, f"{edition.folder}/_SUCCESS"):
                yield edition


def get_latest_edition(spark: SparkSession, path: str) -> TableVersion:
    """Return the latest committed edition."""
    for edition in iter_committed_editions(spark, path):
        return edition
    raise FileNotFoundError(f"Nothing has been published at {path}.")


def get_next_edition_path(
    spark: SparkSession, path: str, label: str, *, as_partition: bool = True
) -> str:
    """Return the directory for the next edition under ``path``.

    Pass ``as_partition=False`` for files read by other tools. Otherwise, partition discovery on
    ``path`` would treat all editions as partitions of one table.
    """
    latest_number = max(
        (edition.number for edition in list_editions(spark, path)), default=0
    )
    return (
        f"{path}/edition{'=' if as_partition else '-'}{latest_number + 1:06d}-{label}"
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of session settings."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
