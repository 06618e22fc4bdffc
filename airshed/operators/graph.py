"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import checkpoint_dataframe

LINKS_PER_TASK = 200_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each node to its component's root, given edges between integer node ids `a` and `b`.

    Each task contracts the edges in its partition. A node that spans partitions connects its local
    roots, forming a smaller graph that is solved recursively. Edges are range-partitioned by node
    id, so assigning ids by location and time reduces the number of iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            yield pa.record_batch(
                list(_find_component_roots(np.hstack(edge_arrays), seed)),
                ["node", "root"],
            )

    links = checkpoint_dataframe(links.select("a", "b"))
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    partitioned = (
        links.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else links.coalesce(1)
    )
    local_roots = checkpoint_dataframe(
        partitioned.mapInArrow(contract_partition, "node bigint, root bigint")
    )
    if num_partitions == 1:
        return local_roots.withColumnRenamed("root", "component")
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    root_links = (
        local_roots.join(min_roots, "node")
        .where(F.col("root") != F.col("component"))
        .select(F.col("root").alias("a"), F.col("component").alias("b"))
        .distinct()
    )
    root_components = connected_components(root_links, links_per_task, seed + 1)
    return checkpoint_dataframe(relabel(min_roots, "component", root_components))


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in `column` with component ids. Isolated nodes keep their own id."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = df.join(labels, column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_component_roots(
    edges: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x N edge array and the lowest-hash node reachable from each.

    The hash is reseeded every iteration, so even a chain whose edges are all in different
    partitions shrinks by about a third each time. Using the lowest id might remove only one node.
    """
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    hash_order = np.argsort(pd.util.hash_array(nodes + (seed << 48)))
    nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[node_indices].reshape(
        2, -1
    )
    root = np.arange(len(nodes))
    # Union-find: attach each root to its lowest neighbour and compress paths until convergence.
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]
