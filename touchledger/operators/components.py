"""Connected components by randomized contraction, distributed regardless of graph size.

Each iteration sorts the edges by node, splits them into blocks, and contracts each component within
a block to its node of lowest random priority. A node that spans several blocks links their roots,
and those links form the next iteration's graph. Nearly every node has all its neighbours in one
block, so an iteration removes a constant fraction of the nodes for any topology (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). The edges of a high-degree node simply
span several blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import Batches, Columns, rebatch, map_batches

BLOCK_EDGES = 250_000


def label_local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with their component's lowest node. ``edges`` is 2 x n."""
    parent = np.arange(num_nodes)
    while (
        unmerged_roots := parent[edges][:, parent[edges[0]] != parent[edges[1]]]
    ).size:
        # Union-find: attach each edge's higher root to its lower root, then compress paths.
        np.minimum.at(parent, unmerged_roots.max(axis=0), unmerged_roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_blocks(batches: Batches, block_edges: int) -> Iterator[Columns]:
    for block in rebatch(batches, block_edges):
        nodes, priorities = np.stack(block.columns).reshape(2, -1)
        _, first_indices, endpoints = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = nodes[first_indices]
        yield {
            "node": nodes,
            "root": nodes[label_local_components(len(nodes), endpoints.reshape(2, -1))],
        }


def _block_roots(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Return each ``node`` with its ``roots``, at most one per block that contains the node."""
    directed_edges = edges.union(edges.select("b", "a")).repartitionByRange("a", "b")
    # Hashing a single bigint is one-to-one, so no two nodes share a priority.
    priorities = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in "ab"
    )
    sorted_edges = directed_edges.sortWithinPartitions("a", "b").select(
        "a", "b", *priorities
    )
    contract = partial(_contract_blocks, block_edges=block_edges)
    node_roots = map_batches(sorted_edges, contract, "node bigint, root bigint")
    return node_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))


def connected_components(links: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each linked ``node`` with the ``root`` that identifies its connected component.

    ``links`` has two bigint columns. Self-loops and links with a null endpoint are ignored.
    """
    edges = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    min_root = F.array_min("roots")
    with ScratchDirectory(links.sparkSession, "components") as scratch:
        levels = []
        while True:
            node_roots = scratch.store(_block_roots(edges, len(levels), block_edges))
            levels.append(node_roots.select("node", min_root.alias("root")))
            multi_root_nodes = node_roots.where(F.size("roots") > 1)
            if multi_root_nodes.isEmpty():
                break
            edges = multi_root_nodes.select(
                min_root.alias("a"), F.explode("roots").alias("b")
            )
            edges = edges.where(F.col("a") != F.col("b")).distinct()

        roots = levels.pop()
        for level in reversed(levels):
            joined = lookup_join(level, roots.toDF("root", "next_root"), "root", "left")
            roots = joined.select("node", F.coalesce("next_root", "root").alias("root"))
        return scratch.keep(roots)
