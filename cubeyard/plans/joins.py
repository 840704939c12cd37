"""Joins on cell keys, and lookup joins that handle key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from cubeyard.model import is_category_column
from cubeyard.plans import bundles
from cubeyard.plans.sizing import fits_broadcast, get_input_bytes, is_auto_broadcastable
from cubeyard.plans.staging import stage_to_disk

MAX_SALTS = 16
# A replicated dimension is limited to 1/REPLICATION_DIVISOR of the size of the other side.
REPLICATION_DIVISOR = 8
# Every table in this project starts with the columns that identify its rows.
MAX_IDENTITY_COLUMNS = 4
# Maximum number of keys salted by row count. Any other key has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
# A hot key gets one salt per ROWS_PER_SALT rows, up to MAX_COUNTED_SALTS.
ROWS_PER_SALT, MAX_COUNTED_SALTS = 1000, 4096
# Maximum Bloom filter size, in rows of two longs. The false positive rate is 8% at 10 million keys.
SIEVE_WORDS = 1 << 20


def salt(rows: DataFrame, keys: Sequence[str], count: int | Column) -> Column:
    """Return a salt in ``[0, count)`` that distributes the rows of each key evenly.

    The salt is a hash of the identifying columns rather than a random number, so task retries are
    deterministic.
    """
    atomic_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    id_cols = [f"`{name}`" for name in atomic_cols if name not in keys][
        :MAX_IDENTITY_COLUMNS
    ]
    return F.pmod(F.xxhash64(*keys, *id_cols), count).cast("int")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``keys``, keeping one copy of each. Category columns use null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(
            f"{key} {'<=>' if is_category_column(key) else '='} {right_keys[key]}"
            for key in keys
        )
    )
    condition = keys_match if where is None else keys_match & where
    joined_df = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined_df.drop(*right_keys.values())


def sort_merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Sort-merge join two inputs that both scale with the cell count, on keys with few rows each.

    Cells compress so well that Spark would otherwise broadcast millions of them.
    """
    return join_on(left, right.hint("merge"), keys, how, where)


def join_cells(
    rows: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    n_cells: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join (inner, left or full) in bundles if ``cells`` is large, else use ``sort_merge_join``.

    ``cells`` must have few rows per key, while ``rows`` may have any number. Pass ``n_cells`` if
    ``cells`` is expensive to compute, otherwise it is counted first. ``sizes`` gives the ``n_rows``
    of both sides by a subset of the keys; with it, small groups stay in one task, which reduces
    the shuffle size.
    """
    if can_bundle_join(rows, cells, keys):
        n_cells = cells.count() if n_cells is None else n_cells
        if bundles.should_bundle(n_cells):
            return _join_bundled(
                rows, bundles.BuildSide(cells, keys, how), n_cells, sizes
            )
    return sort_merge_join(rows, cells, keys, how)


def can_bundle_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether bundling preserves Spark's key equality and the inputs may be large enough."""
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    return (
        all(left_types.get(key) == right_types[key] != "double" for key in keys)
        and bundles.can_bundle(rows, other)
        and bundles.should_bundle(min(get_input_bytes(rows), get_input_bytes(other)))
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe anti join ``rows`` to a very large set of ``keys``. Requires ``can_bundle_join``.

    Only the rows that pass a Bloom filter of the keys are shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys)
    build_side = bundles.BuildSide(keys, keys.columns, "anti", nulls_match=True)
    return unmatched_df.union(_join_bundled(candidates_df, build_side, keys.count()))


def _join_bundled(
    rows: DataFrame,
    build_side: bundles.BuildSide,
    n_build_rows: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Hash join in bundles, co-locating all periods of a series so that its codes compress well."""
    n_tasks = bundles.estimate_task_count(rows, n_build_rows)
    series_keys = [
        key for key in build_side.keys if key != "period_code"
    ] or build_side.keys
    partition_cols = (
        series_keys
        if sizes is None
        else [bundles.skew_aware_hash(sizes, F.hash(*series_keys))]
    )
    rows, build_df = (
        bundles.with_task_id(side, partition_cols, n_tasks)
        for side in (rows, build_side.rows)
    )
    return bundles.hash_join_by_task(
        rows, [build_side._replace(rows=build_df)], n_tasks
    )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a much smaller ``dimension`` (inner, left, semi or anti).

    The dimension is broadcast only if its row count allows. Otherwise the join is salted to spread
    a hot cube or city across tasks, as long as the replicated dimension stays small relative to
    ``rows``. A dimension too large to replicate uses a regular join, leaving skew to adaptive query
    execution. If the dimension is itself the result of a join, pass a table that bounds its size
    as ``sized_by``.
    """
    if fits_broadcast(dimension if sized_by is None else sized_by):
        return join_on(rows, F.broadcast(dimension), keys, how, where)
    if is_auto_broadcastable(dimension):
        return sort_merge_join(rows, dimension, keys, how, where)
    n_salts = min(
        get_input_bytes(rows) // (REPLICATION_DIVISOR * get_input_bytes(dimension) + 1),
        MAX_SALTS,
    )
    if n_salts < 2:
        return join_on(rows, dimension, keys, how, where)
    salted_df = rows.withColumn("join_salt", salt(rows, keys, n_salts))
    replicated_df = dimension.withColumn(
        "join_salt", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    return join_on(salted_df, replicated_df, [*keys, "join_salt"], how, where).drop(
        "join_salt"
    )


def count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``n_rows``. Partial aggregation reduces hot keys before the shuffle."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    how: str = "inner",
    join_fn: Callable[..., DataFrame] = join_on,
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per key, including the key's ``n_rows``.

    Hot keys are salted by ``row_id`` in proportion to their row counts, so tasks are balanced
    without adaptive query execution. Only the summary rows of hot keys are replicated, and only
    the bounded list of hot keys is broadcast.
    """
    n_salts_expr = (
        f"int(least(ceil(n_rows / {ROWS_PER_SALT}), {MAX_COUNTED_SALTS})) AS join_salts"
    )
    frequent_keys = summary.filter(F.col("n_rows") > ROWS_PER_SALT).orderBy(
        F.desc("n_rows"), *keys
    )
    hot_keys = F.broadcast(
        frequent_keys.limit(MAX_HOT_KEYS).selectExpr(*keys, n_salts_expr)
    )
    n_salts = F.coalesce("join_salts", F.lit(1))
    salted_df, replicated_df = (
        join_on(side, hot_keys, keys, "left")
        .withColumn("join_salt", salt_col)
        .drop("join_salts")
        for side, salt_col in (
            (rows, F.pmod(F.xxhash64(row_id), n_salts).cast("int")),
            (summary, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return join_fn(salted_df, replicated_df, [*keys, "join_salt"], how).drop(
        "join_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and non-matches, without shuffling them.

    Each key sets two bits in one word of a Bloom filter. The filter's size is bounded, so it can
    always be broadcast; more keys only raise the false positive rate. Rows with equal keys always
    end up in the same output, and the comparison is null-safe.
    """
    cast_exprs = (
        f"CAST(`{key}` AS {rows.schema[key].dataType.simpleString()})"
        for key in keys.columns
    )
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    word_index = F.expr(f"pmod({hash_expr}, {SIEVE_WORDS})")
    first_bit, second_bit = (
        F.expr(f"shiftleft(1L, int({hash_expr} >> {shift} & 63))") for shift in (52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    words_df = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    bloom_filter = F.broadcast(stage_to_disk(words_df, "sieve"))
    might_contain = (F.col("sieve_word") == word_index) & (
        F.col("sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def prefilter_by_keys(rows: DataFrame, wanted_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``wanted_keys`` ahead of a shuffle join, without shuffling them.

    If the keys are too large to broadcast, a Bloom filter is used instead, and the subsequent join
    must remove the false positives.
    """
    if not fits_broadcast(wanted_keys):
        return split_by_bloom_filter(rows, wanted_keys)[0]
    return join_on(rows, F.broadcast(wanted_keys), wanted_keys.columns, "semi")
