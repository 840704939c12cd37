"""Shuffles that serialize rows into compressed bundles.

A cell takes about 4 bytes on disk, but 20 to 70 as a shuffled row, and as much again when a sort
spills. To reduce shuffle size, rows for the same task are serialized into small Parquet files
(bundles), which Spark shuffles instead. Task IDs depend only on row values, so retries are
deterministic.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeyard.model import is_category_column

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_COLUMN = "task_no"
# Below this row count, Python worker startup costs more than bundling saves.
WORTH_BUNDLING_ROWS = 100_000
ROWS_PER_TASK = 1_000_000
# Keys with more than LARGE_KEY_ROWS rows are split across tasks. If there are more than
# MAX_LARGE_KEYS such keys, every key is split.
LARGE_KEY_ROWS = ROWS_PER_TASK // 16
MAX_LARGE_KEYS = 4096
# In-memory size of the chunks in which rows are serialized and later joined.
PORTION_BYTES = 48 << 20
_ROWS_PER_BATCH = 1 << 16
_SUPPORTED_TYPE_PATTERN = re.compile(
    r"string|int|bigint|boolean|double|date|timestamp_ntz|decimal\(\d+,\d+\)|array<string>"
)


class BuildSide(NamedTuple):
    """The build side of a hash join. Each task holds its partition of it in memory.

    ``how`` is 'inner', 'left', 'anti' or, if this is the only build side, 'full'. Category and
    array keys always use null-safe equality; ``nulls_match`` enables it for every key.
    """

    rows: DataFrame
    keys: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def can_bundle(*tables: DataFrame) -> bool:
    """Return whether every column round-trips through a bundle unchanged."""
    columns = (column for df in tables for column in df.dtypes)
    return all(
        name != TASK_COLUMN and _SUPPORTED_TYPE_PATTERN.fullmatch(dtype)
        for name, dtype in columns
    )


def should_bundle(n_rows: int) -> bool:
    """Return whether ``n_rows`` is large enough to benefit from a bundled shuffle."""
    return n_rows >= WORTH_BUNDLING_ROWS


def estimate_task_count(rows: DataFrame, n_rows: int) -> int:
    """Return enough tasks to use every core and fit each task's share of ``n_rows`` in memory."""
    return max(
        -(-n_rows // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )


def with_task_id(
    rows: DataFrame, partition_cols: Sequence[Column | str], n_tasks: int
) -> DataFrame:
    """Add ``task_no`` by hashing ``partition_cols``. Equal values of the same type share a task."""
    return rows.withColumn(
        TASK_COLUMN, F.pmod(F.xxhash64(*partition_cols), n_tasks).cast("int")
    )


def skew_aware_hash(key_counts: DataFrame, fallback_hash: Column) -> Column:
    """Hash each row's key, or use ``fallback_hash`` if its ``n_rows`` in ``key_counts`` is too high.

    Co-located rows compress as well as in their source files, regardless of the task count.
    """
    keys = (f"`{key}`" for key in key_counts.drop("n_rows").columns)
    hash_expr = f"hash({', '.join(keys)})"
    skewed_df = key_counts.where(F.col("n_rows") > LARGE_KEY_ROWS).selectExpr(hash_expr)
    skewed_hashes = [str(value) for (value,) in skewed_df.head(MAX_LARGE_KEYS + 1)]
    if len(skewed_hashes) > MAX_LARGE_KEYS:
        return fallback_hash
    is_skewed = F.expr(
        f"{hash_expr} IN ({', '.join(skewed_hashes)})" if skewed_hashes else "false"
    )
    return F.when(is_skewed, fallback_hash).otherwise(F.expr(hash_expr))


def repartition_by_task(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Shuffle each row to the partition given by its ``task_no``, then drop that column."""
    shuffled_df = _to_bundles(rows, 0).repartitionById(n_tasks, TASK_COLUMN)
    return _from_bundles(
        shuffled_df,
        partial(_deserialize_bundles, PORTION_BYTES),
        rows.drop(TASK_COLUMN).schema,
    )


def hash_join_by_task(
    rows: DataFrame, build_sides: Sequence[BuildSide], n_tasks: int
) -> DataFrame:
    """Hash join ``rows`` to each of ``build_sides`` in order, with one shuffle and no row sort.

    Every input must have a ``task_no``, and only rows with the same one can match. The probe side,
    ``rows``, is streamed in chunks, so it does not have to fit in memory.
    """
    tables = [*(side.rows for side in build_sides), rows]
    bundles = reduce(DataFrame.union, map(_to_bundles, tables, range(len(tables))))
    fields = list(rows.drop(TASK_COLUMN).schema)
    joins = []
    for side in build_sides:
        schema = side.rows.drop(TASK_COLUMN).schema.toNullable()
        keys = {key: side.nulls_match or is_category_column(key) for key in side.keys}
        joins.append((to_arrow_schema(schema), keys, side.how))
        fields += [
            field for field in schema if field.name not in keys and side.how != "anti"
        ]
    shuffled_df = bundles.repartitionById(n_tasks, TASK_COLUMN).sortWithinPartitions(
        TASK_COLUMN, "side"
    )
    output_schema = StructType(fields).toNullable()
    return _from_bundles(
        shuffled_df,
        partial(_join_partition, joins, to_arrow_schema(output_schema), PORTION_BYTES),
        output_schema,
    )


def _to_bundles(rows: DataFrame, side: int) -> DataFrame:
    """Serialize ``rows`` into bundles tagged with their join ``side``.

    Null arrays are very slow to convert to Arrow, so they are encoded as empty arrays, and
    non-null arrays get a leading sentinel element.
    """
    encoded_df = _transform_arrays(
        rows, "IF({0} IS NULL, array(), concat(array(''), {0}))"
    )
    bundles = encoded_df.mapInArrow(
        partial(_serialize_bundles, PORTION_BYTES), f"{TASK_COLUMN} int, bundle binary"
    )
    return bundles.withColumn("side", F.lit(side))


def _from_bundles(
    bundles: DataFrame, read_fn: Callable, schema: StructType
) -> DataFrame:
    encoded_df = bundles.mapInArrow(read_fn, schema.toNullable())
    return _transform_arrays(
        encoded_df, "IF(array_size({0}) > 0, slice({0}, 2, array_size({0})), NULL)"
    )


def _transform_arrays(rows: DataFrame, expr_template: str) -> DataFrame:
    array_cols = (name for name, dtype in rows.dtypes if dtype.startswith("array"))
    return rows.withColumns(
        {name: F.expr(expr_template.format(f"`{name}`")) for name in array_cols}
    )


def _serialize_bundles(
    portion_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_tables(map(pa.table, batches), portion_bytes):
        task_ids, rows = chunk[TASK_COLUMN].to_numpy(), chunk.drop_columns(TASK_COLUMN)
        order = np.argsort(task_ids, kind="stable")
        unique_ids, starts = np.unique(task_ids[order], return_index=True)
        bundles = [
            _to_parquet_bytes(rows.take(indices))
            for indices in np.split(order, starts[1:])
        ]
        yield pa.record_batch(
            {TASK_COLUMN: pa.array(unique_ids, pa.int32()), "bundle": bundles}
        )


def _to_parquet_bytes(rows: pa.Table) -> bytes:
    """Serialize ``rows`` to Parquet, compressing the whole file so that the footer shrinks too."""
    sink = pa.BufferOutputStream()
    string_cols = [
        field.name for field in rows.schema if pa.types.is_string(field.type)
    ]
    string_cols += [
        f"{field.name}.list.element"
        for field in rows.schema
        if pa.types.is_list(field.type)
    ]
    write_options = {
        "compression": "none",
        "write_statistics": False,
        "store_schema": False,
    }
    with pa.CompressedOutputStream(sink, "zstd") as compressed:
        pq.write_table(rows, compressed, use_dictionary=string_cols, **write_options)
    return sink.getvalue().to_pybytes()


def _read_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield the task ID, join side and rows of each bundle."""
    for batch in batches:
        for task_id, side, bundle in zip(
            batch[TASK_COLUMN], batch["side"], batch["bundle"], strict=True
        ):
            parquet_bytes = pa.CompressedInputStream(
                pa.BufferReader(bundle.as_buffer()), "zstd"
            ).read()
            rows = pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(
                use_threads=False
            )
            yield task_id.as_py(), side.as_py(), rows


def _deserialize_bundles(
    portion_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _coalesce_tables(
        map(itemgetter(2), _read_bundles(batches)), portion_bytes
    ):
        yield from rows.to_batches(_ROWS_PER_BATCH)


def _coalesce_tables(
    tables: Iterable[pa.Table], portion_bytes: int
) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for table in tables:
        buffered.append(table)
        n_bytes += table.get_total_buffer_size()
        if n_bytes >= portion_bytes:
            chunk = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield chunk
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def _join_partition(
    joins: Sequence[tuple[pa.Schema, dict[str, bool], str]],
    output: pa.Schema,
    portion_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, bundles in groupby(_read_bundles(batches), itemgetter(0)):
        build_tables = [schema.empty_table() for schema, _, _ in joins]
        matched_indices = []
        for side, side_bundles in groupby(bundles, itemgetter(1)):
            tables = map(itemgetter(2), side_bundles)
            if side < len(build_tables):
                build_tables[side] = pa.concat_tables(tables).combine_chunks()
                continue
            for rows in _coalesce_tables(tables, portion_bytes):
                for build_table, (_, keys, how) in zip(
                    build_tables, joins, strict=True
                ):
                    pairs = _pairs(rows, build_table, keys, how)
                    rows = rows.take(pairs["left"])
                    for name in (
                        ()
                        if how == "anti"
                        else build_table.drop_columns([*keys]).column_names
                    ):
                        rows = rows.append_column(
                            name, build_table[name].take(pairs["right"])
                        )
                    if how == "full":
                        matched_indices.append(
                            pairs["right"].drop_null().unique().to_numpy()
                        )
                yield from rows.cast(output).to_batches(_ROWS_PER_BATCH)
        if joins[0][2] == "full":
            yield from _get_unmatched_rows(
                build_tables[0], matched_indices, output
            ).to_batches(_ROWS_PER_BATCH)


def _pairs(
    rows: pa.Table, build_table: pa.Table, keys: dict[str, bool], how: str
) -> pa.Table:
    """Return the ``left`` and ``right`` row indices of a join.

    Arrow cannot join on lists or match nulls, so the keys are first encoded as integers.
    """
    key_codes = [
        codes
        for key, nulls_match in keys.items()
        for codes in _factorize(
            pa.concat_arrays(rows[key].chunks + build_table[key].chunks), nulls_match
        )
    ]
    encoded_keys = pa.table(
        {str(index): codes for index, codes in enumerate(key_codes)}
    )
    left = encoded_keys[: len(rows)].append_column(
        "left", pa.array(np.arange(len(rows)))
    )
    right = encoded_keys[len(rows) :].append_column(
        "right", pa.array(np.arange(len(build_table)))
    )
    join_type = {
        "inner": "inner",
        "left": "left outer",
        "full": "left outer",
        "anti": "left anti",
    }[how]
    return left.join(
        right, encoded_keys.column_names, join_type=join_type, use_threads=False
    )


def _get_unmatched_rows(
    build_table: pa.Table, matched_indices: Sequence[np.ndarray], output: pa.Schema
) -> pa.Table:
    """Return the build-side rows not in ``matched_indices``, with nulls for missing columns."""
    is_unmatched = np.ones(len(build_table), bool)
    for indices in matched_indices:
        is_unmatched[indices] = False
    unmatched = build_table.filter(is_unmatched)
    return pa.concat_tables(
        [output.empty_table(), unmatched], promote_options="default"
    ).cast(output)


def _factorize(values: pa.Array, nulls_match: bool) -> list[pa.Array]:
    """Encode ``values`` as integer columns that are equal if and only if the values are."""
    if not pa.types.is_list(values.type):
        return [values.dictionary_encode("encode" if nulls_match else "mask").indices]
    (element_codes,) = _factorize(values.values, True)
    starts = values.offsets.to_numpy()[:-1]
    lengths = values.value_lengths().to_numpy()
    element_indices = (
        pa.array(starts + k, mask=lengths <= k) for k in range(lengths.max(initial=0))
    )
    return [
        pa.array(lengths),
        *(element_codes.take(indices).fill_null(-1) for indices in element_indices),
    ]
