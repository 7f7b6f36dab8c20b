"""Connected components of a graph whose edges do not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keepline.llm.arrays import rebatch_by_key
from keepline.sources.scratch import materialize, materialize_and_count

EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    Every edge must point from a ``node`` to a smaller ``root``. Two steps alternate until the graph converges to a
    set of stars, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each task
    contracts the edges in its partition, and then every edge is redirected to its root's smallest neighbour.
    To avoid skew, edges into a high-degree root are never grouped; they only go through a join that Spark can split.
    """
    while True:
        stars = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        by_node = stars.groupBy("node").agg(
            F.min("root").alias("root"), count("*").alias("links")
        )
        parents, n_extra_edges = materialize_and_count(by_node, "links - 1")
        grandparents = parents.selectExpr("node AS root", "root AS further")
        joined, n_updated = materialize_and_count(
            stars.join(grandparents, "root", "left"), "int(further IS NOT NULL)"
        )
        if not n_extra_edges and not n_updated:
            return stars
        edges = joined.selectExpr("node", "coalesce(further, root) AS root")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same components, linking each node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", EDGE_BATCH_SIZE):
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
