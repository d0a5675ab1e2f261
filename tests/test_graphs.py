"""Tests for connected components and root lookup on worst cases: long paths, hubs and deep trees."""

from collections import Counter
from random import Random
from unittest.mock import Mock

from shiftbook.operators import graphs
from shiftbook.schemas import LONG, columns
from shiftbook.sources.metadata import create_local_df
from tests.comparing import assert_rows, spark_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_components_span_partitions(spark, monkeypatch):
    rng = Random(0)
    path_edges = [(node, node + 1) for node in range(600)]
    hub_edges = [(1000 + node, 2000) for node in range(300)]
    random_edges = [sorted(rng.sample(range(3000, 3400), 2)) for _ in range(220)]
    edges = {
        tuple(edge)
        for edge in [*path_edges, *hub_edges, *random_edges, (5000, 5000), (7, 7)]
    }

    members = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))
    degree = Counter(node for a, b in edges if a != b for node in (a, b))
    expected = [
        (
            node,
            degree[node],
            min(component),
            len(component),
            sum(degree[member] for member in component) // 2,
        )
        for node, component in members.items()
    ]

    merge_spy = Mock(wraps=graphs._merge_within_partitions)
    monkeypatch.setattr(graphs, "_merge_within_partitions", merge_spy)
    monkeypatch.setattr(graphs, "LAST_PASS_LINKS", 50)
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        components_df = graphs.describe_components(
            create_local_df(spark, edges, columns(a=LONG, b=LONG))
        )
        assert_rows(
            components_df.select("node", "degree", "component", "nodes", "links"),
            expected,
        )
    assert 2 < merge_spy.call_count < 14


def test_follow_to_root_resolves_nodes_at_any_depth(spark):
    rng = Random(0)
    parents = {node: node - 1 for node in range(70)}
    parents |= {node: rng.randrange(node - 60, node) for node in range(100, 300)}

    def find_root(node, hops=0):
        return (
            find_root(parents[node], hops + 1)
            if parents[node] in parents
            else (node, hops)
        )

    rows = [(node, node, parent, node) for node, parent in parents.items()]
    nodes_df = create_local_df(
        spark, rows, columns(node=LONG, key=LONG, parent=LONG, root=LONG)
    )
    expected = [(node, *find_root(node)) for node in parents]
    assert_rows(
        graphs.follow_to_root(nodes_df, ["root"]).select("node", "root", "hops"),
        expected,
    )
