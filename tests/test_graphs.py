"""Tests for connected components and outcome probabilities against brute-force references."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from ordertide.analytics.outcomes import compute_outcome_probabilities
from ordertide.functions.orders import OPEN_STATUSES, STATUSES
from ordertide.operators.components import connected_components
from ordertide.queries import common_sql
from ordertide.queries.lifecycle import status_outcome_odds
from tests.comparing import run_sql
from tests.rows import make_change_feed, day, make_df, order, values


def reference_connected_components(edges):
    components = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            merged = components[src] | components[dst] | {src, dst}
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def reference_absorption_probabilities(transition_counts):
    """Approximate absorption probabilities from (product, from, to) counts by matrix power."""
    probabilities = {}
    for product in {product for product, _, _ in transition_counts}:
        transition_matrix, observed_rows = np.eye(len(STATUSES)), []
        for row, source in enumerate(OPEN_STATUSES):
            counts = np.array(
                [transition_counts[product, source, target] for target in STATUSES]
            )
            if counts.any():
                transition_matrix[row] = counts / counts.sum()
                observed_rows.append(row)
        limit_matrix = np.linalg.matrix_power(transition_matrix, 2**16)
        probabilities |= {
            (product, STATUSES[row]): pytest.approx(tuple(limit_matrix[row, 3:]))
            for row in observed_rows
        }
    return probabilities


def collect_by_product_and_status(df):
    return {(product, status): tuple(probs) for product, status, *probs in df.collect()}


def test_connected_components_match_reference_for_chain_star_and_random_edges(spark):
    rng = Random(3)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(-(2**63), leaf) for leaf in range(10_000, 12_500)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(150)
    ]
    edges = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:20],
        (5000, 5000),
        (5001, None),
    ]
    components_df = connected_components(make_df(spark, "node long, other long", edges))
    assert values(
        components_df, "node", "component", "size"
    ) == reference_connected_components(edges)


def test_outcome_probabilities_handle_cycles_dead_ends_and_reopened_orders(spark):
    histories = [
        (1, "pending processing pending cancelled"),
        (1, "pending processing shipped delivered pending"),
        (2, "pending processing pending"),
        (3, "pending shipped"),
        (3, "pending pending cancelled"),
        (4, "cancelled pending"),
        (None, "pending delivered"),
    ]
    rows, transition_counts = [], Counter()
    for order_id, (product, history) in enumerate(histories):
        for day_num, status in enumerate(history.split(), start=1):
            rows.append(
                order(
                    order_id, product_id=product, status=status, updated_at=day(day_num)
                )
            )
        transition_counts.update(
            (product, a, b) for a, b in pairwise(history.split()) if product and a != b
        )

    actual = collect_by_product_and_status(
        compute_outcome_probabilities(make_change_feed(spark, *rows, *rows[::2]))
    )
    assert actual == reference_absorption_probabilities(transition_counts)
    assert (actual[2, "pending"], actual[3, "pending"]) == ((0, 0), (0, 0.5))


def test_outcome_probabilities_match_reference_on_skewed_feed(spark, awkward_dir):
    _, transitions = run_sql(
        awkward_dir,
        f"""WITH {common_sql.VERSIONS}
        SELECT product_id, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) AS origin,
            status
        FROM versions QUALIFY origin <> status AND product_id IS NOT NULL""",
    )
    actual = collect_by_product_and_status(status_outcome_odds(spark, str(awkward_dir)))
    assert actual == reference_absorption_probabilities(Counter(transitions))
