"""Connected components by randomised contraction.

Each iteration orders the nodes randomly, relabels every node with the first node it is known to be connected
to, and drops edges between nodes with the same label. This shrinks any graph, including long chains, by a constant
fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, xxhash64

from nextshelf.sources.scratch import materialize

# This many edges fit comfortably in one task. At or below it, a single task solves the remaining graph.
MAX_TASK_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` (two columns of non-null long ids) with its `component` and component `size`.

    A component is identified by its lowest node id.
    """
    edges = materialize(edges.toDF("a", "b"))
    label_mappings = []
    while edges.count() > MAX_TASK_LINKS:
        labels, edges = _contract_graph(edges, seed=len(label_mappings))
        label_mappings.append(labels)
    local_components = materialize(
        edges.coalesce(1).mapInArrow(
            _solve_components_locally, "node long, component long, size long"
        )
    )
    if not label_mappings:
        return local_components

    node_labels = local_components.selectExpr("node", "component AS name")
    for mapping in reversed(label_mappings):
        node_labels = mapping.join(
            node_labels.toDF("name", "later_name"), "name", "left"
        )
        node_labels = node_labels.selectExpr(
            "node", "coalesce(later_name, name) AS name"
        )
    node_labels = materialize(node_labels)
    components = node_labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return materialize(node_labels.join(materialize(components), "name").drop("name"))


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning each `node` with its new label (`name`) and the edges between labels."""
    node_hashes = (
        xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_draw")
        for endpoint in ("a", "b")
    )
    star_edges = materialize(
        edges.select("a", "b", *node_hashes).mapInArrow(
            _to_star_edges, "node long, hub long"
        )
    )
    representative = min_by("hub", xxhash64("hub", lit(seed)))
    labels = materialize(star_edges.groupBy("node").agg(representative.alias("name")))
    contracted_edges = (
        star_edges.join(labels.toDF("node", "a"), "node")
        .join(labels.toDF("hub", "b"), "hub")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return labels, materialize(contracted_edges)


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        a, b = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
        labels = _label_components(*np.split(endpoint_indices, 2), len(nodes))
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[labels],
                "size": np.bincount(labels)[labels],
            }
        )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to the root (`hub`) of its component within the batch, to save iterations."""
    for batch in batches:
        a, b, a_hash, b_hash = (column.to_numpy() for column in batch.columns)
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([a_hash, b_hash])[first_indices])
        src, dst = np.split(np.argsort(hash_order)[endpoint_indices], 2)
        nodes = nodes[hash_order]
        yield pa.record_batch(
            {"node": nodes, "hub": nodes[_label_components(src, dst, len(nodes))]}
        )


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component, given edges from `src` to `dst`."""
    parent = np.arange(num_nodes)
    while not np.array_equal(parent[src], parent[dst]):
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
