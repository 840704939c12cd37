"""Streaming sinks for append-only tables and tables upserted by key."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cubeyard.plans.joins import lookup_join
from cubeyard.plans.staging import is_local_session, stage_to_disk
from cubeyard.sources.published import PublishedTable

# Deduplication state would outgrow the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that maintain it. It can be read at any time."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for the queries to process all available data, then return the table.

        Queries started with a trigger interval keep running until ``stop`` is called.
        """
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. A restart resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def append_stream(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append a stream to a Parquet table exactly once, using the file sink's commit log."""
    path = f"{output_dir}/{name}"
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    query = _start_query(stream_df, writer, path, interval)
    return LiveTable(
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        [query],
    )


def upsert_stream(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    interval: str | None,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> LiveTable:
    """Upsert a stream into a published table, writing only the keys in each micro-batch.

    The table is bucketed by the first key only, so a batch touching few cubes reads few buckets.
    By default, incoming rows replace stored ones. With ``reduce_fn``, stored and incoming rows are
    instead reduced to one per key; its result must not be affected by duplicates. Either way,
    replaying a batch is idempotent.
    """
    path = f"{output_dir}/{name}"

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = PublishedTable(batch_df.sparkSession, path, stream_df.schema)
        updates_df = reduce_fn(batch_df) if reduce_fn else batch_df
        if not table.exists():
            table.replace(updates_df, bucket_by=keys[:1])
            return
        if reduce_fn:
            updates_df = stage_to_disk(updates_df, "batch")
            existing_df = lookup_join(
                table.near(updates_df), updates_df.select(*keys), keys, "semi"
            )
            updates_df = reduce_fn(existing_df.unionByName(updates_df))
        table.upsert(updates_df, keys)

    def read_table() -> DataFrame:
        table = PublishedTable(stream_df.sparkSession, path, stream_df.schema)
        return (
            table.read()
            if table.exists()
            else table.spark.createDataFrame([], stream_df.schema)
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(read_table, [_start_query(stream_df, writer, path, interval)])


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _streaming_defaults(stream_df.sparkSession):
        return (
            writer.option("checkpointLocation", f"{path}_checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local_session(spark):
        # Each shuffle partition opens its own state store, and Spark never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
