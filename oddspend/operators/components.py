"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from oddspend import limits
from oddspend.functions.matrices import chunks
from oddspend.functions.memory import release_memory
from oddspend.operators.relational import join_lookup
from oddspend.sources.scratch import materialize, materialize_with_count

_NODE_BATCH_SIZE = 16_384


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(graph, source, target)``, label each ``node`` with the smallest node in its ``component``.

    Multiple graphs are processed at once. Nodes with no edge to another node are omitted. While the edge count
    exceeds the per-task row limit, each node is contracted into the minimum-hash node in its neighbourhood. Each
    round shrinks the graph by a constant factor, so even a long chain needs few iterations.
    """
    return _compute_components(edges, step=0)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets linked by each pair. In both input and output, a label is the smallest index in its set."""
    while True:
        left_labels = labels[left]
        right_labels = labels[right]
        needs_merge = left_labels != right_labels
        if not needs_merge.any():
            return labels
        left = np.minimum(left_labels, right_labels)[needs_merge]
        right = np.maximum(left_labels, right_labels)[needs_merge]
        labels = labels.copy()
        np.minimum.at(labels, right, left)
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _compute_components(edges: DataFrame, step: int) -> DataFrame:
    endpoints = [
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ]
    edges, edge_count = materialize_with_count(
        edges.filter("source != target").select("graph", *endpoints).distinct()
    )
    if edge_count <= limits.TASK_ROWS.of(edges.sparkSession):
        schema = edges.toDF("graph", "node", "component").schema
        return materialize(
            edges.groupBy("graph").applyInArrow(_compute_components_locally, schema)
        )

    pairs = [
        ("source", "target"),
        ("target", "source"),
        ("source", "source"),
        ("target", "target"),
    ]
    candidate_pairs = array(
        *(
            struct(col(node).alias("node"), col(candidate).alias("offer"))
            for node, candidate in pairs
        )
    )
    ranked_candidate = struct(xxhash64(lit(step), "offer"), "offer")
    candidates = edges.select("graph", inline(candidate_pairs))
    leaders = materialize(
        candidates.groupBy("graph", "node").agg(
            F.min(ranked_candidate)["offer"].alias("leader")
        )
    )

    contracted = edges
    for endpoint in ("source", "target"):
        contracted = join_lookup(
            contracted, leaders.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components = _compute_components(contracted, step + 1).toDF(
        "graph", "leader", "group"
    )

    grouped = join_lookup(leaders, leader_components, ["graph", "leader"]).withColumn(
        "group", coalesce("group", "leader")
    )
    component_ids = grouped.groupBy("graph", "group").agg(
        F.min("node").alias("component")
    )
    return materialize(
        join_lookup(grouped, component_ids, ["graph", "group"]).select(
            "graph", "node", "component"
        )
    )


def _compute_components_locally(
    edges: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from _label_nodes(edges)
    release_memory()


def _label_nodes(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with its component.

    Node ids are encoded as dense ranks and decoded in batches, so long ids are held in memory only once.
    """
    graph, endpoints = _edge_endpoints(pa.Table.from_batches(edges))
    release_memory()
    ranks = pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    positions = np.empty(ranks.max() + 1, np.int32)
    positions[ranks] = np.arange(len(endpoints), dtype=np.int32)
    labels = merge_labels(
        np.arange(len(positions), dtype=np.int32), *np.split(ranks, 2)
    )
    for chunk in chunks(len(positions), _NODE_BATCH_SIZE):
        nodes = endpoints.take(positions[chunk])
        components = endpoints.take(positions[labels[chunk]])
        yield pa.record_batch(
            {
                "graph": pa.repeat(graph, len(nodes)),
                "node": nodes,
                "component": components,
            }
        )


def _edge_endpoints(edges: pa.Table) -> tuple[pa.Scalar, pa.Array]:
    """Return the graph id and an array of all source nodes followed by all target nodes."""
    return edges["graph"][0], pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    )
