"""Tests comparing the iterative graph operators with plain Python reference implementations."""

import random

from sheetfold.operators.graphs import connected_components, resolve_terminal_nodes
from tests.support import row_multiset, rows


def test_terminal_nodes_resolve_at_any_depth_and_exclude_cycles(spark):
    rng = random.Random(1)
    targets = {node: node + 1 for node in range(70)}
    targets |= {node: rng.randrange(100, 205) for node in range(100, 200)}
    targets |= {300: 300, 301: 302, 302: 301, 303: 301}

    expected = []
    for start in targets:
        node, hops = start, 0
        while node in targets and hops <= len(targets):
            node, hops = targets[node], hops + 1
        if node not in targets:
            expected.append((start, node, hops))

    edges_df = spark.createDataFrame(list(targets.items()), "node long, target long")
    assert rows(resolve_terminal_nodes(edges_df)) == row_multiset(*expected)


def test_connected_components_handle_long_paths_hubs_and_cycles(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    pairs = [*zip(path, path[1:]), *((999, leaf) for leaf in range(200, 400))]
    pairs += [rng.sample(range(400, 600), 2) for _ in range(150)]

    components = {node: {node} for pair in pairs for node in pair}
    for a, b in pairs:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    expected = ((node, min(members)) for node, members in components.items())
    assert rows(connected_components(edges_df)) == row_multiset(*expected)
