"""Connected components of owners linked by shared keys.

The algorithm follows the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the longest chain, and the number of edges never grows. Edges are also contracted within each
partition, which saves most iterations. Every iteration is checkpointed to truncate its lineage.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lotcheck.functions.sql import quote
from lotcheck.operators import contraction
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.scratch import IterationCheckpointer, materialize

cloudpickle.register_pickle_by_value(contraction)


def find_linked_groups(pairs: DataFrame, key: str, owner: str) -> DataFrame:
    """Given distinct (key, owner) pairs, return one row per owner that shares a key with another.

    ``group_id`` is the smallest owner reachable through any chain of shared keys, ``group_size``
    counts the owners in the group, and ``shared_keys`` counts this owner's shared keys. A key's
    owners are linked only to its smallest owner, never pairwise.
    """
    hubs = aggregate(pairs, [key], hub=f"min({quote(owner)})", owners="count(*)")
    shared_pairs = lookup_join(pairs, hubs.filter("owners > 1"), [key], "inner")
    edges = materialize(
        shared_pairs.selectExpr(f"{quote(owner)} AS node", "hub AS parent")
    )
    roots = connected_components(edges)
    key_counts = aggregate(edges, ["node"], shared_keys="count(*)")
    members = lookup_join(key_counts, roots, ["node"], "left")
    grouped = members.selectExpr(
        "node", "coalesce(parent, node) AS parent", "shared_keys"
    )
    group_sizes = aggregate(roots, ["parent"], group_size="count(*) + 1")
    return lookup_join(grouped, group_sizes, ["parent"], "inner").selectExpr(
        f"node AS {quote(owner)}", "parent AS group_id", "group_size", "shared_keys"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (``node``, ``parent``) edges so that each points to its component's minimum node.

    Every node with an edge to another node is returned once, except the minimum itself. Input that
    is already in this form needs no iterations.
    """
    oriented_exprs = alias_exprs(
        node="greatest(node, parent)", parent="least(node, parent)"
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(
        edges.filter("node <> parent").selectExpr(*oriented_exprs)
    )
    while not _is_forest_of_stars(edges):
        edges = checkpointer.store(
            _contract_edges(_small_star(checkpointer.store(_large_star(edges))))
        )
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and contract them within each partition, preserving the components.

    The number of edges never grows, and each edge points from a larger to a smaller node.
    """
    return edges.distinct().mapInArrow(contraction.contract, edges.schema)


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], smallest="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its other parents to its smallest parent."""
    joined = lookup_join(edges, _get_min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = union_by_name(
        [
            edges.selectExpr("node", "1 AS up"),
            edges.selectExpr("parent AS node", "1 AS down"),
        ]
    )
    degrees = aggregate(
        endpoints, ["node"], parents="count(up)", children="count(down)"
    )
    return degrees.filter("parents > 1 OR (parents = 1 AND children > 0)").isEmpty()
