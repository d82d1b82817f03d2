"""Connected components by recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from rankdrift.runtime import checkpoint

# Approximate number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000


def with_connected_component(
    nodes: DataFrame, key: str, links: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` column that labels each node's connected component.

    ``links`` is an edge list with node keys in columns ``a`` and ``b``. The label is the key of
    an arbitrary node in the component.
    """
    labels = component_labels(links, chunk_links).withColumnRenamed("node", key)
    return nodes.join(labels, key, "left").withColumn(
        "component", coalesce("component", key)
    )


def component_labels(
    links: DataFrame, chunk_links: int = EDGES_PER_CHUNK, depth: int = 0
) -> DataFrame:
    """Return the ``component`` label of each ``node`` that has an edge to another node.

    Each task runs union-find on its own edges. A node that appears in several tasks gets several
    roots, and the edges between those roots form a smaller graph that is solved recursively.
    Roots are chosen by a different hash at each depth, so long chains shrink geometrically. The
    edges of a high-degree node stay distributed across tasks, and each task emits that node once.
    """

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_find_local_components, _iter_chunks(batches, chunk_links))

    links = checkpoint(links.where(col("a") != col("b")).select("a", "b").distinct())
    num_edges = links.count()
    key_type = links.schema["a"].dataType.simpleString()
    # Larger partitions contract the graph more, so coalesce to about one chunk per task.
    roots = checkpoint(
        links.coalesce(num_edges // chunk_links + 1)
        .withColumns(
            {
                f"{endpoint}_priority": xxhash64(endpoint, lit(depth))
                for endpoint in "ab"
            }
        )
        .mapInPandas(find_roots, f"node {key_type}, component {key_type}")
    )
    if num_edges < chunk_links:
        return roots
    min_roots = checkpoint(
        roots.groupBy("node").agg(F.min("component").alias("component"))
    )
    contracted_edges = roots.toDF("node", "a").join(min_roots.toDF("node", "b"), "node")
    root_labels = component_labels(contracted_edges, chunk_links, depth + 1).toDF(
        "component", "merged"
    )
    label = coalesce("merged", "component").alias("component")
    return checkpoint(
        min_roots.join(root_labels, "component", "left").select("node", label)
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_local_components(links: pd.DataFrame) -> pd.DataFrame:
    endpoints = np.concatenate([links["a"], links["b"]])
    priorities = np.concatenate([links["a_priority"], links["b_priority"]])
    nodes = pd.Index(endpoints[np.argsort(priorities)]).unique()
    src = nodes.get_indexer(links["a"])
    dst = nodes.get_indexer(links["b"])
    return pd.DataFrame(
        {"node": nodes, "component": nodes[label_components(len(nodes), src, dst)]}
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node index in their component.

    ``src`` and ``dst`` hold the endpoints of each undirected edge.
    """
    parents = np.arange(num_nodes)
    while not np.array_equal(src_roots := parents[src], dst_roots := parents[dst]):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
