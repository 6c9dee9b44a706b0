"""Connected components of a graph, computed by randomised contraction.

In each iteration, every node is labelled with the node that has the smallest hash within two hops, and nodes with the
same label are merged. A star collapses in one iteration and a path shrinks to about a third, so the iteration count is
logarithmic in the longest path, and each iteration processes a smaller graph. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.operators.joins import lookup_join, lookup_join_all
from ordersift.operators.scratch import Stored, materialize


def star_edges(memberships: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connect all nodes that share a key, with one edge (``a``, ``b``) from each node to the key's smallest node."""
    hubs = memberships.groupBy(key_col).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("largest")
    )
    shared_hubs = hubs.filter(F.col("b") != F.col("largest")).drop("largest")
    return lookup_join(
        memberships.select(key_col, F.col(node_col).alias("a")),
        shared_hubs,
        key_col,
        "inner",
    ).select("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for every node that has an edge (``a``, ``b``) to another node.

    ``group`` is a representative node of the component: deterministic for a graph, but not necessarily the smallest.
    """
    remaining_edges = _materialize_symmetric_edges(edges)
    label_mappings: list[Stored] = []
    while remaining_edges.count:
        labels = _compute_merged_labels(remaining_edges.rows, seed=len(label_mappings))
        label_mappings.append(labels)
        contracted_edges = _materialize_symmetric_edges(
            _relabel_nodes(remaining_edges.rows, labels, "a", "b")
        )
        remaining_edges.discard()
        remaining_edges = contracted_edges
    if not label_mappings:
        return remaining_edges.rows.toDF("node", "group")
    # Compose the mappings in reverse, smallest first, so that the largest is read only once.
    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        components = materialize(_relabel_nodes(labels.rows, components, "name"))
    return components.rows.toDF("node", "group")


def _materialize_symmetric_edges(edges: DataFrame) -> Stored:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.inline(F.array(F.struct("a", "b"), reversed_edge))
        ).distinct()
    )


def _compute_merged_labels(edges: DataFrame, seed: int) -> Stored:
    """Map each ``node`` to its new label (``name``) for this iteration."""

    def select_min_hash_neighbor(candidates: DataFrame) -> Stored:
        min_hash_node = F.min(F.struct(F.xxhash64(F.lit(seed), "b"), "b"))["b"]
        return materialize(
            candidates.groupBy(F.col("a").alias("node")).agg(
                min_hash_node.alias("name")
            )
        )

    with_self_loops = edges.select("a", F.explode(F.array("a", "b")).alias("b"))
    return select_min_hash_neighbor(
        _relabel_nodes(with_self_loops, select_min_hash_neighbor(with_self_loops), "b")
    )


def _relabel_nodes(df: DataFrame, labels: Stored, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their new labels, leaving unmapped nodes unchanged."""
    joined_df = lookup_join_all(
        df, ((labels.renamed(column, f"new_{column}"), column) for column in columns)
    )
    return joined_df.withColumns(
        {column: F.coalesce(f"new_{column}", column) for column in columns}
    ).select(df.columns)
