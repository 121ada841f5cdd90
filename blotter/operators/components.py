"""Connected components by iterative graph contraction.

Each task first reduces its edges to a spanning forest. Each node is then merged into the neighbour with the
smallest hash, which shrinks the graph by a constant factor per iteration regardless of its diameter, until the
remaining rows fit in one task (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from blotter import limits
from blotter.operators.batches import iter_bounded_tables
from blotter.operators.joins import LookupTable, lookup_join
from blotter.workspace import materialize, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the undirected ``edges`` (bigint columns ``a`` and ``b``).

    Returns one row per ``node`` that appears in an edge; ``component`` is the smallest node id in its component.
    """
    task_rows = limits.get_rows_per_task(edges.sparkSession)
    mappings: list[DataFrame] = []
    while True:
        forest = store(_build_local_forest(edges, task_rows), "forest")
        if forest.count() <= task_rows:
            break
        representatives = LookupTable.of(
            _select_representatives(forest, seed=len(mappings))
        )
        mappings.append(representatives.table)
        edges = _contract_edges(forest, representatives)

    labels = _build_local_forest(forest.repartition(1), task_rows).toDF(
        "node", "component"
    )
    if not mappings:
        return materialize(labels)
    for mapping in reversed(mappings):
        labelled = lookup_join(
            mapping, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return materialize(
        lookup_join(labels, min_nodes, ["component"]).selectExpr(
            "node", "least AS component"
        )
    )


def connected_components_with_size(edges: DataFrame) -> DataFrame:
    """Run :func:`connected_components` and add each component's node count as ``size``."""
    labels = connected_components(edges)
    return lookup_join(
        labels, labels.groupBy("component").agg(count("*").alias("size")), ["component"]
    )


def _build_local_forest(edges: DataFrame, task_rows: int) -> DataFrame:
    """Within each bounded chunk of edges, link every node ``a`` directly to its smallest reachable node ``b``."""
    return edges.select("a", "b").mapInArrow(
        functools.partial(_link_to_roots, task_rows), "a long, b long"
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    node_rank, neighbour_rank = (
        f"struct(xxhash64({col}, {seed}) AS draw, {col} AS id)"
        for col in ("node", "other")
    )
    return adjacency.groupBy("node").agg(
        expr(f"min(least({node_rank}, {neighbour_rank})).id AS leader")
    )


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace both endpoints with their representatives, dropping self-loops and duplicate edges."""
    a_mapped = representatives.join(
        edges.where("a != b").toDF("node", "b"), ["node"]
    ).selectExpr("leader AS a", "b AS node")
    both_mapped = representatives.join(a_mapped, ["node"]).where("a != leader")
    return both_mapped.selectExpr(
        "greatest(a, leader) AS a", "least(a, leader) AS b"
    ).distinct()


def _link_to_roots(
    task_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in iter_bounded_tables(batches, task_rows):
        nodes, indices = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "a": nodes,
                "b": nodes[find_component_roots(*indices.reshape(2, -1), len(nodes))],
            }
        )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(a[i], b[i])`` and nodes numbered from 0."""
    root = np.arange(num_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root
