"""Connected components of the near-duplicate graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardscore.operators.graph import connected_components
from wardscore.operators.joins import lookup, aggregate_by_key, hint_shuffle_join
from wardscore.sources.scratch import Scratch, materialize

EDGE_SCHEMA = "node long, root long"


class Forest:
    """A union-find forest that reduces any number of edges to at most one per node, preserving connectivity."""

    def __init__(self) -> None:
        self.nodes = self.roots = np.empty(0, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> "Forest":
        node_ids, edges = np.unique(
            np.concatenate([self.nodes, left, self.roots, right]), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = parent != np.arange(len(node_ids))
        self.nodes, self.roots = node_ids[is_child], node_ids[parent[is_child]]
        return self

    def to_arrow(self) -> pa.RecordBatch:
        """Return each non-root node with its root, the smallest node in its tree."""
        return pa.record_batch({"node": self.nodes, "root": self.roots})


def with_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum ``node`` and ``first_id`` of each row's connected component.

    Each task first contracts the edges in its own partition, so the distributed algorithm needs few iterations.
    """

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            if len(forest.nodes) >= links_per_task:
                yield forest.to_arrow()
                forest = Forest()
            forest.add(batch["node"].to_numpy(), batch["root"].to_numpy())
        yield forest.to_arrow()

    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.materialize(edges.select("node", "root"))
        coalesced_edges = edges.coalesce(edges.count() // links_per_task + 1)
        roots = connected_components(
            coalesced_edges.mapInArrow(contract_edges, EDGE_SCHEMA), "node", "root"
        )
    joined = lookup(nodes, hint_shuffle_join(roots), ["node"], "left")
    with_roots = materialize(joined.withColumn("root", coalesce("root", "node")))
    return lookup(
        hint_shuffle_join(with_roots),
        aggregate_by_key(with_roots, ["root"], F.min("first_id").alias("component_id")),
        ["root"],
    )
