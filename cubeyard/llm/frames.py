"""DataFrame helpers shared by the corpus operators."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.plans.staging import stage_to_disk

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of keys to salt. A key beyond this limit has less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 1000
MAX_SALTS = 4096

# Per session: the number of threads currently materializing, and the config value to restore.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name("result")
    struct_df = rows.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    The staged table survives executor loss, so those files are never read again. Without shuffle
    cleanup enabled, they would fill local disks until the next garbage collection.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return stage_to_disk(rows, label)


def salted_join(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``summary_df``, salting hot join keys to mitigate skew.

    ``summary_df`` must have one row per key, with the key's row count in ``n_rows``. Hot keys are
    salted by a hash of ``row_id``, with the number of salts proportional to their row counts.
    Only their summary rows are replicated, and only the bounded list of hot keys is broadcast.
    """
    n_salts_col = temp_column_name("salts")
    salt_col = temp_column_name("salt")
    hot_keys_df = F.broadcast(
        summary_df.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.expr(f"least(ceil(n_rows / {ROWS_PER_SALT}), {MAX_SALTS})").alias(
                n_salts_col
            ),
        )
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = rows.join(hot_keys_df, list(keys), "left").withColumn(
        salt_col, F.pmod(F.xxhash64(row_id), n_salts)
    )
    replicated_df = summary_df.join(hot_keys_df, list(keys), "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop(n_salts_col)
        .join(replicated_df.drop(n_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if ref_count := _shuffle_cleanup_state.pop(spark)[0] - 1:
                _shuffle_cleanup_state[spark] = ref_count, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, original_value)
