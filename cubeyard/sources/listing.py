"""Distributed listing and reading of directories with many small files.

Spark's readers hold the full file list on the driver and skip empty files. Here the listing is a
DataFrame. One job lists each directory level, and the files are then spread evenly across tasks.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cubeyard.plans.staging import stage_to_disk
from cubeyard.sources.editions import resolve_qualified_uri
from cubeyard.sources.schemas import create_literal_df

# Pickle this module by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_FILES_PER_BATCH = 10_000
MAX_BYTES_PER_BATCH = 16 << 20
# Target input size per task, and the estimated cost of opening a file, in bytes.
TASK_BYTES, OPENING_BYTES = 128 << 20, 64 << 10


class Folder(NamedTuple):
    """A directory on a file system that PyArrow can open."""

    system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder | None":
        """Resolve ``location`` as Spark would; return None if PyArrow finds no directory there."""
        fs_uri, path = resolve_qualified_uri(spark, location)
        try:
            folder = cls(*fs.FileSystem.from_uri(fs_uri + quote(path)))
            root_info = folder.system.get_file_info(folder.root)
        except (pa.ArrowException, OSError):
            return None
        return folder if root_info.type == fs.FileType.Directory else None

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return the staged ``file_name``, ``saved_at`` and ``n_bytes`` of all non-hidden files."""
        schema = "file_name string, saved_at timestamp_ntz, n_bytes bigint"
        pending_dirs = create_literal_df(spark, [("",)], "file_name string")
        level_dfs = []
        while not level_dfs or not pending_dirs.isEmpty():
            if level_dfs:
                pending_dirs = pending_dirs.repartition(
                    spark.sparkContext.defaultParallelism, "file_name"
                )
            level_dfs.append(
                stage_to_disk(pending_dirs.mapInArrow(self._entries, schema), "listing")
            )
            pending_dirs = level_dfs[-1].filter("n_bytes IS NULL")
        return reduce(DataFrame.union, level_dfs).filter("n_bytes IS NOT NULL")

    def contents(self, listing: DataFrame) -> DataFrame:
        """Read each listed file into ``file_name``, ``saved_at`` and binary ``content``."""
        (cost_bytes,) = listing.selectExpr(
            f"coalesce(sum(n_bytes + {OPENING_BYTES}), 0)"
        ).first()
        num_partitions = max(
            cost_bytes // TASK_BYTES + 1,
            listing.sparkSession.sparkContext.defaultParallelism,
        )
        return listing.repartition(num_partitions, "file_name").mapInArrow(
            self._read, "file_name string, saved_at timestamp_ntz, content binary"
        )

    def _entries(
        self, dir_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the entries of each directory; subdirectories have a null ``n_bytes``."""
        for name in (
            name for batch in dir_batches for name in batch["file_name"].to_pylist()
        ):
            prefix = name and f"{name}/"
            for entries in self._inside(f"{self.root}/{prefix}"):
                visible_entries = [entry for entry in entries if _is_visible(entry)]
                mtimes = pa.array(
                    [entry.mtime for entry in visible_entries],
                    pa.timestamp("us", "UTC"),
                )
                sizes = [
                    entry.size if entry.is_file else None for entry in visible_entries
                ]
                yield pa.record_batch(
                    {
                        "file_name": pa.array(
                            [prefix + e.base_name for e in visible_entries], pa.string()
                        ),
                        "saved_at": mtimes.cast(pa.timestamp("us")),
                        "n_bytes": pa.array(sizes, pa.int64()),
                    }
                )

    def _inside(self, path: str) -> Iterator[list[fs.FileInfo]]:
        """Yield a directory's entries: in batches on a local file system, otherwise all at once."""
        if not isinstance(self.system, fs.LocalFileSystem):
            yield self.system.get_file_info(fs.FileSelector(path))
            return
        with os.scandir(path) as entries:
            while paths := [
                entry.path for entry in islice(entries, MAX_FILES_PER_BATCH)
            ]:
                yield self.system.get_file_info(paths)

    def _read(
        self, listing_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in listing_batches:
            contents, buffered_bytes = [], 0
            for row_number, name in enumerate(batch["file_name"].to_pylist(), 1):
                with self.system.open_input_stream(f"{self.root}/{name}", None) as file:
                    contents.append(file.readall())
                buffered_bytes += len(contents[-1])
                if (
                    buffered_bytes >= MAX_BYTES_PER_BATCH
                    or row_number == batch.num_rows
                ):
                    metadata = batch.select(["file_name", "saved_at"])[
                        row_number - len(contents) : row_number
                    ]
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0


def _is_visible(entry: fs.FileInfo) -> bool:
    """Exclude hidden names and files that Hadoop is still copying, as Spark does."""
    is_hidden = entry.base_name.startswith((".", "_")) or entry.base_name.endswith(
        "._COPYING_"
    )
    return entry.type in (fs.FileType.File, fs.FileType.Directory) and not is_hidden
