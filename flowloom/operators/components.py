"""Connected components of a graph given as an edge list.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which flatten chains of any length in a logarithmic number of iterations. Before each iteration, edges
are contracted locally within each partition, which reduces shuffle volume and often solves a sparse graph outright.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowloom.functions.columns import alias_columns
from flowloom.operators.skew import HeavyKeys, get_heavy_row_threshold
from flowloom.scratch import ScratchDirectory, checkpoint_eagerly


def _contract_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Contract a chunk of edges into one star per component, rooted at its smallest node."""
    codes, nodes = pd.factorize(pd.concat([edges["node"], edges["parent"]]), sort=True)
    src, dst = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    chunk_size = get_heavy_row_threshold(edges.sparkSession)

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= chunk_size:
                combined = pd.concat(buffer)
                yield _contract_edges(combined.iloc[:chunk_size])
                buffer = [combined.iloc[chunk_size:]]
        if buffer:
            yield _contract_edges(pd.concat(buffer))

    return edges.mapInPandas(contract_chunks, edges.schema)


def _edge_struct(node: str, parent: str) -> Column:
    return F.struct(*alias_columns(node=F.col(node), parent=F.col(parent)))


def _with_min_neighbour(edges: DataFrame, heavy_nodes: HeavyKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("parent")).alias("least")
    )
    return heavy_nodes.salted_join(
        edges, min_neighbours, ["node"], "inner", spread=["parent"]
    )


def _large_star(symmetric_edges: DataFrame, heavy_nodes: HeavyKeys) -> DataFrame:
    larger_neighbours = _with_min_neighbour(symmetric_edges, heavy_nodes).where(
        F.col("parent") > F.col("node")
    )
    return larger_neighbours.select(
        *alias_columns(node=F.col("parent"), parent=F.col("least"))
    ).distinct()


def _small_star(edges: DataFrame, heavy_nodes: HeavyKeys) -> DataFrame:
    relinked_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_min_neighbour(edges, heavy_nodes).select(
        *alias_columns(node=relinked_node, parent=F.col("least"))
    )


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.select(
        F.inline(
            F.array(_edge_struct("node", "parent"), _edge_struct("parent", "node"))
        )
    )
    # Large-star never increases a node's number of smaller neighbours, so both steps can use the same heavy keys.
    heavy_nodes = HeavyKeys.find(symmetric_edges, "node")
    return _small_star(_large_star(symmetric_edges, heavy_nodes), heavy_nodes)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return true if no node has multiple parents and every parent is a root."""
    parent_edges = F.explode(
        F.array(_edge_struct("node", "parent"), _edge_struct("parent", "parent"))
    ).alias("edge")
    conflict_flags = (
        edges.select(parent_edges)
        .groupBy("edge.node")
        .agg((F.min("edge.parent") < F.max("edge.parent")).alias("torn"))
    )
    return conflict_flags.where("torn").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``parent``.

    The smallest node of each component has no row of its own in the result.
    """
    with ScratchDirectory(edges.sparkSession, "components") as scratch:
        for iteration in itertools.count():
            saved_edges = scratch.keep(
                edges.select("node", "parent"), f"edges-{iteration}"
            )
            if iteration:
                scratch.remove(scratch.path(f"flat-{iteration - 1}"))
            contracted = scratch.keep(
                _contract_partitions(saved_edges), f"flat-{iteration}"
            )
            scratch.remove(scratch.path(f"edges-{iteration}"))
            if _is_star_forest(contracted):
                return checkpoint_eagerly(contracted.distinct())
            edges = _run_star_iteration(contracted)
