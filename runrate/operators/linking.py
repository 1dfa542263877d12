"""Entity resolution: group accounts that share users, directly or transitively, into customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from runrate.functions.columns import total
from runrate.functions.money import cents_to_dollars
from runrate.operators.frames import join_skewed, union_by_name
from runrate.operators.ledger import account_mrr
from runrate.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` linked to another by undirected edges ``(a, b)``.

    The label is one of the component's nodes. Each iteration contracts every node into its
    lowest-hash neighbour and keeps only the edges between different contracted nodes (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The hash is reseeded each
    time, so the node count shrinks by a constant factor for any graph shape, and even a long chain
    needs only a logarithmic number of iterations. The loop ends when no edges remain. Every
    iteration is staged, which also lets adaptive query execution split joins skewed by a
    high-degree node.
    """
    mappings = []
    remaining_edges = stage(edges.filter(col("a") != col("b")).distinct())
    while not remaining_edges.isEmpty():
        mappings.append(
            stage(_find_min_hash_neighbours(remaining_edges, seed=len(mappings)))
        )
        remaining_edges = stage(_contract_edges(remaining_edges, mappings[-1]))

    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node of itself and its neighbours."""
    nodes = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            least(*nodes).alias("lower"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("lower")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel edge endpoints using ``mapping``, dropping self-loops and duplicate edges."""
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def customer_groups(
    users: DataFrame, events: DataFrame, subscriptions: DataFrame, day: date
) -> DataFrame:
    """Map each account that has a user to its customer group, with the group's MRR on ``day``.

    Each of a user's accounts is linked to that user's smallest account ID rather than to all the
    others, so the edge count is linear in the number of memberships instead of quadratic.
    """
    memberships = stage(
        union_by_name(*(df.select("user_id", "account_id") for df in (users, events)))
        .filter(col("user_id").isNotNull() & col("account_id").isNotNull())
        .distinct()
    )
    shared_users = (
        memberships.groupBy("user_id")
        .agg(F.min("account_id").alias("a"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = join_skewed(memberships, shared_users, ["user_id"], "inner")
    labels = connected_components(edges.select("a", col("account_id").alias("b")))
    members = stage(
        memberships.select("account_id")
        .distinct()
        .join(labels.withColumnRenamed("node", "account_id"), "account_id", "left")
        .join(account_mrr(subscriptions, day), "account_id", "left")
        .withColumn("component", coalesce("component", "account_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_accounts"),
        cents_to_dollars(total("cents")).alias("group_mrr"),
    )
    return join_skewed(members, groups, ["component"], "inner").drop(
        "component", "cents"
    )
