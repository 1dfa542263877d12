"""Tests that compare connected components with a plain Python reference implementation."""

import random
from collections import defaultdict

from runrate.operators.linking import connected_components
from runrate.plans.customers import linked_account_groups
from tests.support import collect_sorted_rows, subscription, write_tables


def make_sample_graph():
    """Return a long chain, a star, a cycle, random edges, a duplicate edge and a self-loop."""
    rng = random.Random(3)
    edges = [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(300)]
    edges += [("hub", f"spoke{i}") for i in range(100)]
    edges += [(f"ring{i}", f"ring{(i + 1) % 7}") for i in range(7)]
    edges += [
        (f"any{rng.randrange(150)}", f"any{rng.randrange(150)}") for _ in range(80)
    ]
    return [*edges, ("", "é"), ("é", ""), ("alone", "alone")]


def reference_components(edges):
    groups = []
    for nodes in map(set, edges):
        if len(nodes) == 2:
            overlapping = [group for group in groups if group & nodes]
            groups = [group for group in groups if not group & nodes] + [
                nodes.union(*overlapping)
            ]
    return sorted(map(sorted, groups))


def test_connected_components_match_reference(spark):
    edges = make_sample_graph()
    labels = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == reference_components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_long_chain_of_shared_users_forms_one_account_group(spark, tmp_path):
    users = [
        (f"U{n}", f"A{n + offset:04d}", None, None)
        for n in range(2000)
        for offset in (0, 1)
    ]
    subscriptions = [
        subscription(account, "2024-01-01") for account in ("A0000", "A2000")
    ]
    data_dir = write_tables(tmp_path, dim_user=users, subscriptions=subscriptions)
    groups = linked_account_groups(spark, data_dir)
    assert (
        collect_sorted_rows(groups.drop("account_id")) == [("A0000", 2001, 200)] * 2001
    )
