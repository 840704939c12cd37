"""Find all pairs of 64-bit fingerprints within a Hamming distance using covering-code anchors.

The bits are split into blocks, so two fingerprints within the distance differ by at most
``threshold = distance // blocks`` bits in some block. A block's anchors are the codewords of a
Hamming code, extended by free bits, so every value has a home anchor within covering radius 1.
Each fingerprint is replicated to every anchor within that radius plus the threshold, which
includes the home anchor of each close fingerprint. Each anchor then compares its *residents*
(fingerprints whose home it is) with its *visitors* (all fingerprints replicated to it)
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce").

Fingerprints that only share a block can skew an anchor. A skewed anchor is split recursively on
the other bits while that reduces comparisons, and any remaining skew is spread across tiles.
"""

import json
import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.arrays import (
    segment_ids,
    slices_by_weight,
    ranges,
    run_offsets,
    rebatch_by_group,
)
from cubeyard.llm.components import EDGE_SCHEMA, Edges, contract_edges
from cubeyard.llm.frames import salted_join, materialize

COVERING_RADIUS = 1
# Anchors with more than TILE fingerprints are compared in tiles of TILE residents by TILE visitors.
TILE = 1000
PAIR_BATCH_SIZE = 1 << 19
# From this many fingerprints, the comparisons saved by wider blocks outweigh the extra replicas.
WIDE_BLOCKS_THRESHOLD = 1 << 25


def choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheaper block count for the input size. Every block count finds the same pairs.

    At distance 4, three blocks produce 45 replicas over half a million anchors, and two blocks
    produce 343 replicas over 268 million anchors.
    """
    threshold = 1 if n_fingerprints < WIDE_BLOCKS_THRESHOLD else 2
    return max(max_distance // (threshold + 1) + 1, 2)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges with the same connected components as the close pairs.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs. Every close pair is
    found, but each task emits only a spanning forest of its pairs.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = rebatch_by_group(batches, ["anchor", "tile"])
        pairs = (
            pair for tiles in tables for pair in _find_close_pairs(tiles, max_distance)
        )
        return contract_edges(pairs)

    return (
        _assign_tiles(assign_anchors(fingerprints, max_distance, blocks))
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(compare_partition, EDGE_SCHEMA)
    )


def assign_anchors(
    fingerprints: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Return a row per ``fingerprint`` and nearby ``anchor``; ``resides`` marks home anchors.

    Any two close fingerprints share an anchor that is the home anchor of one of them. ``n_rows``
    and ``n_residents`` are set for anchors larger than a tile and null otherwise.
    """
    block_bounds = [64 * block // blocks for block in range(blocks + 1)]
    block_replicas = (
        _replicate_to_anchors(fingerprints, low, high - low, max_distance // blocks)
        for low, high in pairwise(block_bounds)
    )
    return _split_skewed_anchors(
        reduce(DataFrame.unionByName, block_replicas), max_distance + 1, level=0
    )


def build_band_masks(n_bands: int, level: int) -> list[int]:
    """Partition the 64 bits into ``n_bands`` signed-long masks, regrouping them at each level."""
    bits = np.arange(64)
    band_ids = (bits + level * (bits // n_bands)) % n_bands
    return [
        int(np.bitwise_or.reduce(1 << bits[band_ids == band]))
        for band in range(n_bands)
    ]


def build_syndrome_table(width: int, radius: int) -> list[list[int]]:
    """List, per syndrome, the XOR masks that map a value to an anchor, lowest weight first."""
    n_parity_bits = (width + 1).bit_length() - 1
    syndromes = [bit + 1 if bit + 1 < 1 << n_parity_bits else 0 for bit in range(width)]
    error_patterns = [[] for _ in range(1 << n_parity_bits)]
    for weight in range(radius + 1):
        for bits in combinations(range(width), weight):
            syndrome = reduce(operator.xor, (syndromes[bit] for bit in bits), 0)
            error_patterns[syndrome].append(sum(1 << bit for bit in bits))
    return error_patterns


def _replicate_to_anchors(
    fingerprints: DataFrame, start_bit: int, width: int, threshold: int
) -> DataFrame:
    error_patterns = build_syndrome_table(width, COVERING_RADIUS + threshold)
    block_value = F.shiftrightunsigned("fingerprint", start_bit).bitwiseAND(
        (1 << width) - 1
    )
    syndrome = F.lit(0)
    for parity_bit in range(len(error_patterns).bit_length() - 1):
        mask = sum(
            1 << bit
            for bit in range(len(error_patterns) - 1)
            if bit + 1 >> parity_bit & 1
        )
        syndrome += F.shiftleft(
            F.bit_count(block_value.bitwiseAND(mask)) % 2, parity_bit
        )
    syndrome_table = F.from_json(
        F.lit(json.dumps(error_patterns)), "array<array<long>>"
    )
    return fingerprints.select(
        "fingerprint",
        F.posexplode(F.get(syndrome_table, syndrome)).alias("place", "step"),
    ).select(
        (block_value.bitwiseXOR(F.col("step")) + (start_bit << 32)).alias("anchor"),
        "fingerprint",
        (F.col("place") == 0).alias("resides"),
    )


def _split_skewed_anchors(replicas: DataFrame, n_bands: int, level: int) -> DataFrame:
    """Add row counts to skewed anchors, and split large ones if that halves their comparisons.

    True near-duplicates agree on most bands, so splitting doesn't help and they keep their anchor.
    """
    skewed = materialize(
        _count_replicas(replicas, "anchor").filter(F.col("n_rows") > TILE),
        "crowded-anchors",
    )
    with_counts = salted_join(
        replicas, skewed, ["anchor"], F.col("fingerprint"), "left"
    )
    # Above this size, tiling would replicate each row more times than splitting does.
    is_large = 2 * F.coalesce("n_residents", F.lit(0)) > n_bands * TILE
    if skewed.filter(is_large).isEmpty():
        return with_counts
    large = materialize(
        with_counts.filter(is_large).select(*replicas.columns), "large-anchors"
    )
    sub_anchor = _explode_bands(n_bands, level)
    n_pairs = F.expr("double(n_rows) * n_residents")
    sub_anchor_counts = _count_replicas(
        large.withColumn("part", sub_anchor), "anchor", "part"
    ).groupBy("anchor")
    costs = skewed.join(
        sub_anchor_counts.agg(F.sum(n_pairs).alias("split_pairs")), "anchor"
    )
    with_costs = salted_join(
        large, materialize(costs, "split-costs"), ["anchor"], F.col("fingerprint")
    )
    should_split = 2 * F.col("split_pairs") <= n_pairs
    split_df = with_costs.filter(should_split).select(
        sub_anchor.alias("anchor"), "fingerprint", "resides"
    )
    unsplit_df = with_counts.filter(~is_large).unionByName(
        with_costs.filter(~should_split).drop("split_pairs")
    )
    return unsplit_df.unionByName(
        _split_skewed_anchors(materialize(split_df, "anchor-parts"), n_bands, level + 1)
    )


def _count_replicas(replicas: DataFrame, *keys: str) -> DataFrame:
    return replicas.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count_if("resides").alias("n_residents")
    )


def _explode_bands(n_bands: int, level: int) -> Column:
    """Emit a sub-anchor ID per band, hashed from the anchor and the fingerprint's bits in the band.

    Fingerprints that differ in fewer than ``n_bands`` bits agree on a whole band, so they share a
    sub-anchor. Hash collisions only merge sub-anchors, so no pairs are missed.
    """
    sub_anchor_ids = (
        F.xxhash64("anchor", F.lit(band), F.col("fingerprint").bitwiseAND(mask))
        for band, mask in enumerate(build_band_masks(n_bands, level))
    )
    return F.explode(F.array(*sub_anchor_ids))


def _assign_tiles(replicas: DataFrame) -> DataFrame:
    """Tile each anchor as a grid, replicating residents across a row and visitors down a column."""
    grid = replicas.withColumns(
        {
            "height": F.expr(f"greatest(ceil(n_residents / {TILE}), 1)"),
            "width": F.expr(f"greatest(ceil(n_rows / {TILE}), 1)"),
        }
    ).withColumns(
        {
            "y": F.expr("pmod(xxhash64(fingerprint), height)"),
            "x": F.expr("pmod(xxhash64(fingerprint), width)"),
        }
    )
    tiles = """array_union(sequence(x, x + (height - 1) * width, width),
                           if(resides, sequence(y * width, y * width + width - 1), array()))"""
    return grid.withColumn("tile", F.explode(F.expr(tiles))).selectExpr(
        "anchor",
        "tile",
        "fingerprint",
        "resides AND tile div width = y AS resides",
        "tile % width = x AS visits",
    )


def _find_close_pairs(tiles: pa.Table, max_distance: int) -> Iterator[Edges]:
    anchor, tile, fingerprint, is_resident, is_visitor = (
        column.to_numpy() for column in tiles.columns
    )
    group_ids = segment_ids(run_offsets(anchor, tile))
    residents = fingerprint[is_resident]
    visitors = fingerprint[is_visitor]
    starts = np.searchsorted(group_ids[is_visitor], group_ids[is_resident], "left")
    counts = (
        np.searchsorted(group_ids[is_visitor], group_ids[is_resident], "right") - starts
    )
    for batch in slices_by_weight(counts, PAIR_BATCH_SIZE):
        left = np.repeat(residents[batch], counts[batch])
        right = visitors[ranges(starts[batch], counts[batch])]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield left[is_close], right[is_close]
