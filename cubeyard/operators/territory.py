"""Containment relationships between territorial units.

Units list only their direct parents. A unit can have several, and codes do not encode the
hierarchy, so the transitive closure is computed by graph traversal. Traversal is top-down to
avoid skew: bottom-up, all paths would converge on the same few states and the nation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.model import CONTAINER_KEY, UNIT_KEY
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.sizing import materialize_if_small
from cubeyard.plans.staging import stage_to_disk

# Number of hops traversed per job. Converging paths are deduplicated after each job, before they
# can fan out further.
LINKS_PER_STAGE = 7


def containment(units: DataFrame, levels: Sequence[str] = ()) -> DataFrame:
    """Pair each unit of ``levels`` (all levels by default) with each of its ancestors.

    Returns ``geo_level, geo_code, outer_level, outer_code`` and ``n_links``, the shortest path
    length. Handles any depth and terminates on cycles. The closure is computed over containers
    only; the far more numerous leaf units are then attached with a single join.
    """
    edges = get_direct_containment(units)
    containers = edges.select(*CONTAINER_KEY).distinct().toDF(*UNIT_KEY)
    container_edges = edges.join(containers, list(UNIT_KEY), "semi")
    closure = _compute_transitive_closure(container_edges, container_edges)
    direct_pairs = edges.filter(F.col("geo_level").isin(*levels)) if levels else edges
    ancestors = closure.toDF(*CONTAINER_KEY, "far_level", "far_code", "further")
    indirect_pairs = lookup_join(
        direct_pairs, ancestors, CONTAINER_KEY, "inner"
    ).selectExpr(*UNIT_KEY, "far_level", "far_code", "further + 1")
    return stage_to_disk(
        _keep_shortest_paths(direct_pairs.union(indirect_pairs)), "containment"
    )


def units_within(units: DataFrame, level: str, codes: Sequence[str]) -> DataFrame:
    """Return the descendants of the given ``codes`` of ``level``, traversing only from those."""
    edges = get_direct_containment(units)
    return _compute_transitive_closure(
        edges.filter(is_inside(level, codes)), edges
    ).select(*UNIT_KEY)


def is_inside(level: str, codes: Sequence[str]) -> Column:
    """Return whether a pair's container is one of the ``codes`` of ``level``."""
    return (F.col("outer_level") == level) & F.col("outer_code").isin(list(codes))


def get_direct_containment(units: DataFrame) -> DataFrame:
    """Return unit-parent edges with no null keys, using the same schema as ``containment``."""
    parents_expr = "inline(parents) AS (outer_level, outer_code)"
    return units.selectExpr(*UNIT_KEY, parents_expr, "1 AS n_links").dropna()


def with_self_pairs(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Extend containment ``pairs`` with each of ``units`` as its own container."""
    self_pairs = units.select(*UNIT_KEY, *UNIT_KEY).toDF(*UNIT_KEY, *CONTAINER_KEY)
    return pairs.select(*UNIT_KEY, *CONTAINER_KEY).unionByName(self_pairs)


def get_containers_at_level(pairs: DataFrame, level: str, output_col: str) -> DataFrame:
    """Select each unit and its container codes at ``level`` from containment ``pairs``."""
    return pairs.filter(F.col("outer_level") == level).selectExpr(
        *UNIT_KEY, f"outer_code AS {output_col}"
    )


def _compute_transitive_closure(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend direct ``pairs`` with all descendants reachable through ``edges``."""
    edges, depth = edges.drop("n_links"), 1
    while True:
        pairs = _extend_closure(pairs, edges, depth)
        pairs = materialize_if_small(pairs) or stage_to_disk(pairs, "chains")
        depth += LINKS_PER_STAGE
        if pairs.filter(f"n_links = {depth}").isEmpty():
            return pairs


def _extend_closure(pairs: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Add descendants up to ``LINKS_PER_STAGE`` hops below the frontier at ``depth``."""
    paths = (
        pairs.filter(f"n_links = {depth}")
        .drop("n_links")
        .toDF("level_0", "code_0", *CONTAINER_KEY)
    )
    for hop in range(LINKS_PER_STAGE):
        next_edges = edges.toDF(
            f"level_{hop + 1}", f"code_{hop + 1}", f"in_level_{hop}", f"in_{hop}"
        )
        # Key finished paths by their last unit; null join keys would skew them into one task.
        last_code = f"coalesce({', '.join(f'code_{prev_hop}' for prev_hop in range(hop, -1, -1))})"
        join_condition = f"level_{hop} = in_level_{hop} AND {last_code} = in_{hop}"
        paths = paths.join(next_edges, F.expr(join_condition), "left")
    hop_exprs = [
        f"level_{hop}, code_{hop}, {depth + hop}" for hop in range(LINKS_PER_STAGE + 1)
    ]
    descendants = paths.selectExpr(
        *CONTAINER_KEY,
        f"stack({len(hop_exprs)}, {', '.join(hop_exprs)}) AS (geo_level, geo_code, n_links)",
    )
    return _keep_shortest_paths(
        descendants.unionByName(pairs.filter(f"n_links < {depth}"))
    )


def _keep_shortest_paths(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.filter("outer_level != geo_level OR outer_code != geo_code")
    return non_self_pairs.groupBy(*UNIT_KEY, *CONTAINER_KEY).agg(
        F.min("n_links").alias("n_links")
    )
