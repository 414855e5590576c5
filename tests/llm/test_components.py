from random import Random

from oddsift.llm.components import find_connected_components
from tests.llm import brute_force
from tests.support import NO_BROADCAST_CONF, settings, table


def assert_components_match_brute_force(spark, edges):
    actual = dict(
        find_connected_components(
            table(spark, [*edges, (None, 1)], "a long, b long")
        ).collect()
    )
    assert actual == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_sorted_chain_self_loop_and_random_graph(spark):
    rng = Random(1)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    assert_components_match_brute_force(
        spark, [*((node, node + 1) for node in range(60)), (-5, -5), *random_edges]
    )


def test_handles_star_graph_with_broadcast_disabled(spark):
    with settings(spark, NO_BROADCAST_CONF):
        assert_components_match_brute_force(
            spark, [(5000, node) for node in range(2000)] * 2
        )
