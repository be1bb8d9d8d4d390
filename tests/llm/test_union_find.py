"""Tests for connected components on chain, star and random graphs."""

import random

import pytest

from ordertide.llm import union_find
from ordertide.llm.frames import stored_steps
from tests.llm.corpora import reference_connected_components
from tests.rows import make_df, values


@pytest.mark.parametrize("broadcast_limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_components_match_reference_implementation(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(union_find, "MAX_BROADCAST_SETS", broadcast_limit)
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(60)]
    star_edges = [(4000, node) for node in range(1000, 3500)]
    random_edges = [
        (rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:9],
        (-5, 2**62),
        (7000, 7000),
    ]
    nodes = {node for edge in edges for node in edge}
    nodes_df = make_df(
        spark,
        "node long, first_id long, copies long",
        [(node, node, 2) for node in nodes],
    )
    with stored_steps(spark) as materialize:
        components_df = union_find.assign_component_ids(
            nodes_df, make_df(spark, "node long, other long", edges), materialize
        )
        assert dict(
            values(components_df, "node", "component_id")
        ) == reference_connected_components(nodes, edges)
