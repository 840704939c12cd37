"""Order-dependent operations on groups that are too large for one task.

A window function sends an entire group to one task. These functions split each group into
contiguous blocks, process the blocks in parallel, and exchange only their boundary rows or sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.plans.joins import join_on
from cubeyard.plans.staging import stage_to_disk


def get_latest_records(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row of each group by ``order``, along with any extra group aggregates.

    This uses an aggregation, so skewed groups are partially reduced before the shuffle.
    """
    value_cols = [
        column for column in df.columns if column not in (*group_cols, *order)
    ]
    aggregated_df = df.groupBy(*group_cols).agg(
        F.max(F.struct(*order, *value_cols)).alias("winner"), *extra_aggs
    )
    return aggregated_df.select("*", "winner.*").drop("winner")


def with_range_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``block``, the row's range partition, and ``serial``, its sequential ID in that block.

    Range partitioning by ``order`` keeps the blocks balanced regardless of the value distribution.
    The result is staged so that all downstream reads see the same boundaries. ``ties`` are
    tiebreaker columns within a block, for values that are too large to sample.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order, *ties
    )
    block_cols = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return stage_to_disk(sorted_df.withColumns(block_cols), "blocks")


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    numbered_df = with_range_blocks(df, group_cols, order, ties)
    block_stats = numbered_df.groupBy(*group_cols, "block").agg(
        F.count("*").alias("block_size"), F.max("serial").alias("last_serial")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = block_stats.select(
        *group_cols,
        "block",
        (
            F.sum("block_size").over(group_window.orderBy("block"))
            - F.col("last_serial")
        ).alias("shift"),
        F.sum("block_size").over(group_window).alias("group_size"),
    )
    return (
        join_on(numbered_df, offsets, [*group_cols, "block"], "left")
        .withColumn("position", F.expr("serial + shift"))
        .drop("block", "serial", "shift")
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``lag_cols``, or null for a group's first row.

    ``df`` must have a ``block`` column that is non-decreasing in ``order``, such as the one added
    by ``with_range_blocks``. Only the first and last row of each block enter the group-wide window.
    """
    block_window = Window.partitionBy(*group_cols, "block").orderBy(*order)
    group_window = Window.partitionBy(*group_cols).orderBy(*order)
    previous = F.lag(F.struct(*lag_cols))
    lagged_df = df.withColumns(
        {
            "previous": previous.over(block_window),
            "ends_block": F.lead("block").over(block_window).isNull(),
        }
    )
    block_starts = (
        lagged_df.filter("previous IS NULL OR ends_block")
        .withColumns(
            {
                "starts_block": F.isnull("previous"),
                "previous": previous.over(group_window),
            }
        )
        .filter("starts_block")
        .drop("starts_block")
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .unionByName(block_starts)
        .drop("ends_block")
    )
