from collections import defaultdict

from oddsift.operators.graph import connected_components
from tests.support import table


def collect_components(spark, edges) -> list[list[int]]:
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(spark, edges, "one long, other long"), "one", "other"
    ).collect():
        nodes_by_component[component].append(node)
    return sorted(map(sorted, nodes_by_component.values()))


def test_finds_components_of_long_chain_star_cycle_and_self_loop(spark):
    chain_edges = [(i, i + 1) for i in range(500)]
    star_edges = [(1000, 1001 + i) for i in range(500)]
    edges = [
        *chain_edges,
        *star_edges,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
    ]
    assert collect_components(spark, edges) == [
        list(range(501)),
        list(range(1000, 1501)),
        [2000, 2001, 2002],
        [3000],
    ]


def test_empty_graph_has_no_components(spark):
    assert collect_components(spark, []) == []
