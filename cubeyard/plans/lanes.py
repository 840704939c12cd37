"""Left joins that minimize shuffling when a dimension is too large to broadcast in full.

The most frequently matched dimension entries are broadcast, up to the session's threshold. Only
the remaining rows are shuffled, once per dimension and before any broadcast join widens them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.plans.joins import sort_merge_join, join_on
from cubeyard.plans.parts import SALT_COLUMN, SaltedPartitioner
from cubeyard.plans.sizing import get_broadcast_threshold, get_input_bytes, is_scan
from cubeyard.plans.staging import stage_to_disk

# Below this size, shuffling all rows is cheaper than scanning them once per route.
WORTH_PARTING_BYTES = 2 << 20

Step = Callable[[DataFrame], DataFrame]


class Lane(NamedTuple):
    """A join route: ``pick`` selects a subset of rows and ``join`` joins it to a dimension."""

    pick: Step
    join: Step
    shuffles: bool


def build_single_route(join_fn: Step) -> list[Lane]:
    """Build a single route that sends all rows through a shuffle-free ``join_fn``."""
    return [Lane(_identity, join_fn, False)]


def build_join_routes(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    post_join: Step | None = None,
) -> list[Lane]:
    """Build the join routes for a ``dimension`` with one row per key and its size in ``n_bytes``.

    Hot keys are salted by ``id_cols``. ``post_join`` is applied immediately after each join.
    """
    partitioner, post_join = SaltedPartitioner(rows, keys), post_join or _identity

    def shuffle_join(df: DataFrame) -> DataFrame:
        return post_join(
            partitioner.join(
                partitioner.deal(df, id_cols), dimension.drop("n_bytes")
            ).drop(SALT_COLUMN)
        )

    if (
        get_input_bytes(rows) < WORTH_PARTING_BYTES
        or get_broadcast_threshold(rows) <= 0
        or not is_scan(rows)
    ):
        return [Lane(_identity, shuffle_join, True)]
    used_entries = stage_to_disk(
        sort_merge_join(partitioner.counts, dimension, keys), "used-entries"
    )
    dimension, hot_entries = used_entries.drop("n_rows"), stage_to_disk(
        _select_broadcast_entries(used_entries), "busiest-entries"
    )
    broadcast_entries = F.broadcast(hot_entries)
    broadcast_keys = F.broadcast(hot_entries.select(*keys))
    return [
        Lane(
            lambda df: join_on(df, broadcast_keys, keys, "semi"),
            lambda df: post_join(join_on(df, broadcast_entries, keys, "left")),
            False,
        ),
        Lane(lambda df: join_on(df, broadcast_keys, keys, "anti"), shuffle_join, True),
    ]


def apply_join_routes(rows: DataFrame, *dimension_routes: Sequence[Lane]) -> DataFrame:
    """Join each row to every dimension using the one route that selects it."""
    joined_dfs = []
    for routes in product(*dimension_routes):
        joins = (
            route.join for route in sorted(routes, key=lambda route: not route.shuffles)
        )
        steps = [*(route.pick for route in routes), *joins]
        joined_dfs.append(reduce(lambda df, step: step(df), steps, rows))
    return reduce(DataFrame.unionByName, joined_dfs)


def _select_broadcast_entries(used_entries: DataFrame) -> DataFrame:
    """Select the entries with the most matching rows per byte that fit in a single broadcast.

    The ratio is bucketed on a log scale, with eight buckets per doubling, so the unpartitioned
    window only processes on the order of a hundred rows.
    """
    ranked_df = used_entries.withColumn(
        "use_rank", F.expr("floor(8 * log2(n_rows / n_bytes))")
    )
    rank_sizes = ranked_df.groupBy("use_rank").agg(F.sum("n_bytes").alias("n_bytes"))
    cumulative_bytes = F.sum("n_bytes").over(Window.orderBy(F.desc("use_rank")))
    flagged_ranks = rank_sizes.select(
        "use_rank",
        (cumulative_bytes <= get_broadcast_threshold(used_entries)).alias("fits"),
    )
    selected_df = ranked_df.join(
        F.broadcast(flagged_ranks.filter("fits")), "use_rank", "semi"
    )
    return selected_df.drop("use_rank", "n_rows", "n_bytes")


def _identity(rows: DataFrame) -> DataFrame:
    return rows
