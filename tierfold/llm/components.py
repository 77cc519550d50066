"""Connected components of a document graph, using the large-star/small-star algorithm of Kiveris et al. (2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierfold.frames import aggregate
from tierfold.llm.tasks import Batches, map_batches
from tierfold.operators.joins import salted_join
from tierfold.workspace import materialise_with_metrics

# Number of edges that one task contracts at a time.
LINKS_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the smallest id in the component, for every non-root node.

    ``edges`` has two id columns. The algorithm takes a logarithmic number of rounds, between which each
    task contracts its local edges into stars. A node's edges never have to be collected in one task.
    """

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= task_links:
                yield _local_components(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield _local_components(pa.concat_batches(buffer))

    def materialise_edges(df: DataFrame) -> DataFrame:
        materialised_df, metrics = materialise_with_metrics(df, links="count(*)")
        return materialised_df.coalesce(metrics["links"] // task_links + 1)

    while True:
        stars = materialise_edges(
            map_batches(
                materialise_edges(edges), contract_partition, "child long, parent long"
            )
        )
        if _is_star_forest(stars):
            return stars.toDF("doc_id", "component_id")
        edges = _small_star(materialise_edges(_large_star(stars)))


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component within ``edges``."""
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"child": nodes[children], "parent": nodes[root[children]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    roles = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    return (
        aggregate(roles, ["node"], tangled="bool_or(is_child) AND count(*) > 1")
        .filter("tangled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parent = aggregate(edges, ["child"], lowest="min(parent)").toDF(
        "parent", "lowest"
    )
    return salted_join(edges, min_parent, ["parent"], "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = salted_join(
        edges, aggregate(edges, ["child"], lowest="min(parent)"), ["child"]
    )
    return joined.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    ).distinct()
