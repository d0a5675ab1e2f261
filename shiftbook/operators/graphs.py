"""Iterative graph algorithms: connected components and root resolution.

The operators iterate until convergence, with no depth limit. Each iteration is materialized to
scratch storage, so query plans stay short and losing an executor costs at most part of one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.operators.joins import hint_sort_merge
from shiftbook.sources.scratch import materialize, materialize_with_count

LAST_PASS_LINKS = 200_000


def describe_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `degree` and component, given distinct undirected edges.

    A `component` is identified by its smallest node; `nodes` and `links` are its node and edge
    counts. A self-loop adds its node to the result but does not count towards degree or edges.
    """
    links = materialize(links, "links")
    degrees = (
        links.select(
            F.explode(F.array("a", "b")).alias("node"), F.expr("a != b").alias("real")
        )
        .groupBy("node")
        .agg(F.count_if("real").alias("degree"))
    )
    members = connected_components(links).join(hint_sort_merge(degrees), "node")
    component_stats = members.groupBy("leader").agg(
        F.min("node").alias("component"),
        F.count("*").alias("nodes"),
        F.shiftright(F.sum("degree"), 1).alias("links"),
    )
    # Materializing makes the stats a plain join input, so Spark can split a skewed component.
    return members.join(materialize(component_stats, "components"), "leader").drop(
        "leader"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its component's representative, `leader`.

    The representative is arbitrary. In each iteration, every partition merges its edges into local
    components. Components that share a node form the edges of the next iteration, which shrinks the
    graph by a constant factor even for long paths. A high-degree node's edges are split across
    partitions like any others. Once the graph shrinks to `LAST_PASS_LINKS`, one task finishes it.
    """
    levels = []
    remaining = links
    fits_one_task = False
    while not levels or not (fits_one_task or remaining.isEmpty()):
        merged = _merge_within_partitions(
            _partition_edges_by_node(remaining), seed=len(levels)
        )
        local_components, member_count = materialize_with_count(
            merged, "groups", F.lit(True)
        )
        levels.append(
            local_components.groupBy("node").agg(F.min("leader").alias("leader"))
        )
        min_leader = F.min("leader").over(Window.partitionBy("node"))
        leader_edges = local_components.select(
            F.col("leader").alias("a"), min_leader.alias("b")
        )
        remaining = leader_edges.filter("a != b").distinct()
        fits_one_task = member_count <= LAST_PASS_LINKS
    leaders = materialize(
        _merge_within_partitions(remaining.repartition(1), seed=0), "groups"
    )
    for level in reversed(levels):
        parent_leaders = leaders.selectExpr("node AS leader", "leader AS top")
        joined = level.join(parent_leaders, "leader", "left")
        leaders = joined.select("node", F.coalesce("top", "leader").alias("leader"))
    return leaders


def follow_to_root(nodes: DataFrame, root_columns: Sequence[str]) -> DataFrame:
    """Return each node of a forest with its root's `root_columns` and its depth as `hops`.

    A node's `parent` references another node's `key`; a node with no matching parent is a root.
    Keys are unique or null. Pointer jumping resolves depth d in log2(d) iterations, and each
    iteration rewrites only the unresolved nodes.
    """
    initial = nodes.withColumns({"hops": F.lit(0), "arrived": F.lit(False)})
    pending, pending_count = materialize_with_count(initial, "paths", F.lit(True))
    resolved = pending.limit(0)
    while pending_count:
        ancestors = (
            resolved.unionByName(pending)
            .filter(F.col("key").isNotNull())
            .select(
                F.col("key").alias("parent"),
                F.struct("parent", "hops", "arrived", *root_columns).alias("ahead"),
            )
        )
        has_ancestor = F.col("ahead").isNotNull()
        updates = {
            name: F.when(has_ancestor, F.col("ahead")[name]).otherwise(F.col(name))
            for name in ("parent", *root_columns)
        }
        updates["hops"] = F.col("hops") + F.coalesce(F.col("ahead.hops") + 1, F.lit(0))
        updates["arrived"] = F.coalesce("ahead.arrived", F.lit(True))
        paths = (
            pending.join(hint_sort_merge(ancestors), "parent", "left")
            .withColumns(updates)
            .drop("ahead")
        )
        paths, pending_count = materialize_with_count(paths, "paths", ~F.col("arrived"))
        resolved = resolved.unionByName(paths.filter("arrived"))
        pending = paths.filter("NOT arrived")
    return resolved.drop("arrived", "key", "parent")


def _partition_edges_by_node(links: DataFrame) -> DataFrame:
    bidirectional = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return links.select(F.inline(bidirectional)).hint("rebalance", "a")


def _merge_within_partitions(links: DataFrame, seed: int) -> DataFrame:
    # A nested function is serialized by value, so executors don't need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered)
        endpoints = pa.concat_arrays(table["a"].chunks + table["b"].chunks)
        ranks = np.concatenate([table["a_rank"].to_numpy(), table["b_rank"].to_numpy()])
        nodes = pc.unique(endpoints.take(np.argsort(ranks)))
        edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        leader = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(leader, edges.max(axis=0), edges.min(axis=0))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            edges = leader[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch([nodes, nodes.take(leader)], ["node", "leader"])

    # The lowest-ranked node is the leader. Reseeding each iteration avoids worst-case ID orderings.
    ranked = links.withColumns(
        {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = links.schema["a"].dataType.simpleString()
    return ranked.mapInArrow(union_find, f"node {node_type}, leader {node_type}")
