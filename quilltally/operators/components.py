"""Connected components, for grouping transitively linked records.

Implements the alternating large-star and small-star algorithm of Kiveris et al., *Connected
Components in MapReduce and Beyond* (2014). The edge count never grows, and the number of steps is
logarithmic in the path length. After each step, every task also merges the components within its
partition, which saves steps whenever connected edges are co-located.

Broadcast joins are disabled here. Both sides grow with the graph, and Spark estimates materialised
data by its compressed size, so every step would send many times the broadcast threshold through
the driver.
"""

import logging
from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quilltally.functions.expressions import aliased_columns, total
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise, replace_materialised

logger = logging.getLogger(__name__)

# Arrow batches of edges buffered per task: two million edges at Spark's default batch size.
BATCHES_IN_MEMORY = 200


def group_by_shared_tokens(links: DataFrame) -> DataFrame:
    """Group members that share a token, directly or transitively.

    ``links`` has ``member`` (never null), ``token`` (null creates no link) and ``weight``. The
    result has one row per member: ``member``, ``leader`` (the minimum member of its group) and the
    group's number of ``members``, number of distinct ``tokens`` and total ``weight``.
    """
    member_tokens = materialise(
        links.groupBy("member", "token").agg(*aliased_columns(weight="sum(weight)"))
    )
    # A token's hub is its minimum member. Single-member tokens are counted but create no edges.
    hubs = materialise(
        member_tokens.filter("token IS NOT NULL")
        .groupBy("token")
        .agg(*aliased_columns(hub="min(member)", shared="count(*) > 1"))
        .selectExpr("hub", "IF(shared, token, NULL) AS token")
        .groupBy("hub", "token")
        .agg(*aliased_columns(tokens="count(*)"))
    )
    # Connect each token's members to its hub instead of pairwise.
    edges = (
        lookup_join(
            member_tokens, hubs, "token", spread_by="member", may_broadcast=False
        )
        .filter("member != hub")
        .selectExpr("member AS node", "hub")
        .distinct()
    )
    members = materialise(
        union_all(
            member_tokens.select("member", "weight"),
            hubs.selectExpr("hub AS member", "tokens"),
            connected_components(edges).selectExpr("node AS member", "hub AS leader"),
        )
        .groupBy("member")
        .agg(
            *aliased_columns(
                leader="coalesce(min(leader), member)",
                tokens=total("tokens"),
                weight="sum(weight)",
            )
        )
    )
    group_stats = members.groupBy("leader").agg(
        *aliased_columns(members="count(*)", tokens="sum(tokens)", weight="sum(weight)")
    )
    leaders = members.select("member", "leader")
    return lookup_join(
        leaders, group_stats, "leader", spread_by="member", may_broadcast=False
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the minimum node of its component.

    Input and output edges point from a ``node`` to a smaller ``hub``. The minimum node of a
    component appears only as a hub.
    """
    edges = materialise(_connect_within_partitions(edges))
    for iteration, step in enumerate(cycle((_large_star, _small_star))):
        if _has_converged(edges):
            logger.info("Components settled after %d steps", iteration)
            break
        edges = replace_materialised(edges, _connect_within_partitions(step(edges)))
    return _min_hub_per_node(edges).withColumnRenamed("lowest", "hub")


def _min_hub_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(lowest="min(hub)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's hub with that hub's own minimum hub, if it has one."""
    parent_hubs = _min_hub_per_node(edges).withColumnRenamed("node", "hub")
    joined = lookup_join(
        edges, parent_hubs, "hub", "left", spread_by="node", may_broadcast=False
    )
    return joined.selectExpr("node", "coalesce(lowest, hub) AS hub")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum hub, and connect its other hubs to that hub."""
    joined = lookup_join(
        edges, _min_hub_per_node(edges), "node", spread_by="hub", may_broadcast=False
    )
    return joined.selectExpr("IF(hub = lowest, node, hub) AS node", "lowest AS hub")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a hub has that hub as its only neighbour."""
    return (
        edges.selectExpr("stack(2, node, hub, hub, node) AS (node, neighbour)")
        .groupBy("node")
        .agg(*aliased_columns(lowest="min(neighbour)", highest="max(neighbour)"))
        .filter("lowest < node AND lowest != highest")
        .isEmpty()
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given the edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _connect_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_IN_MEMORY):
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = (
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
                .unique()
                .sort()
            )
            src, dst = (pc.index_in(column, nodes).to_numpy() for column in endpoints)
            roots = find_component_roots(len(nodes), src, dst)
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(non_roots), nodes.take(roots[non_roots])], ["node", "hub"]
            )

    endpoints = edges.select("node", "hub")
    node_type = endpoints.schema["node"].dataType.simpleString()
    return endpoints.hint("rebalance", "node").mapInArrow(
        to_stars, f"node {node_type}, hub {node_type}"
    )
