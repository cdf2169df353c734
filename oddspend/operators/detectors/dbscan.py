"""Density-based clustering (DBSCAN, Ester et al., 1996) using cosine distance.

A point is a core point if at least ``min_size`` points, including itself, lie within the radius. Connected core
points form a cluster. Any other point joins the first cluster with a core point within the radius, or is noise.

Neighbour pairs are never fully materialized, since their number is quadratic in the size of a dense cluster.
Each tile emits its neighbour counts and only the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from oddspend.operators.components import connected_components, merge_labels
from oddspend.operators.ordering import with_row_number
from oddspend.operators.relational import join_lookup
from oddspend.operators.search.distances import TileDistances
from oddspend.operators.search.points import VECTOR_KEY, Points
from oddspend.operators.search.routing import compare_with_each_other
from oddspend.operators.search.selection import first_ids
from oddspend.operators.search.tiles import BIDIRECTIONAL
from oddspend.sources.scratch import materialize_and_clean_up, materialize, wide_rows

NOISE = -1
RADIUS = 0.3
MIN_CLUSTER_SIZE = 5

_NODE_KEYS = ["graph", "node"]


def dbscan(
    points: Points,
    radius: float = RADIUS,
    min_size: int = MIN_CLUSTER_SIZE,
    probes: int | None = None,
) -> DataFrame:
    """Return each point's ``neighbor_count``, ``point_kind`` (core, border or noise) and ``cluster_no``.

    Clusters are numbered from 0 in order of their smallest core id, and noise is -1. With ``probes``, points
    partitioned into cells search only their nearest cells. This can add noise or split a cluster, never the reverse.
    """
    return points.spread(
        cluster_vectors(points, radius, min_size, probes).drop("weight")
    )


def cluster_vectors(
    points: Points, radius: float, min_size: int, probes: int | None = None
) -> DataFrame:
    """Return the :func:`dbscan` result and the weight for each ``vector_key``."""
    assigned = materialize_and_clean_up(
        points.vectors.sparkSession,
        lambda: _assign_clusters(points, [radius], min_size, probes),
    )
    roots = assigned.filter(col("root") == col("node")).select("root")
    numbered_roots = with_row_number(
        roots, [], ["root"], "_number", at_most=points.distinct
    )
    cluster_no = coalesce(col("_number") - 1, lit(NOISE)).alias("cluster_no")
    return join_lookup(assigned, numbered_roots, ["root"]).select(
        VECTOR_KEY, "weight", "neighbor_count", "point_kind", cluster_no
    )


def radius_sweep(
    points: Points, radii: Sequence[float], min_size: int = MIN_CLUSTER_SIZE
) -> DataFrame:
    """Count the clusters and the core, border and noise points for each ``radius``, using a single search."""
    radii = sorted({float(radius) for radius in radii})
    point_counts = [
        F.sum(when(col("point_kind") == kind, col("weight"))).alias(f"{kind}_count")
        for kind in ("core", "border", "noise")
    ]
    cluster_count = count_if(col("root") == col("node")).alias("cluster_count")
    counts = (
        _assign_clusters(points, radii, min_size, None)
        .groupBy("graph")
        .agg(cluster_count, *point_counts)
    )
    radii_df = points.vectors.sparkSession.range(1).select(
        posexplode(lit(radii)).alias("graph", "radius")
    )
    return radii_df.join(counts, "graph", "left").drop("graph").fillna(0)


def _assign_clusters(
    points: Points, radii: Sequence[float], min_size: int, probes: int | None
) -> DataFrame:
    """Return one row per radius (``graph``) and distinct vector (``node``), with its cluster's smallest core id."""
    if not radii:
        raise ValueError("Give at least one radius")
    schema = (
        StructType()
        .add("graph", "integer")
        .add("node", points.id_type)
        .add("other", points.id_type)
    )
    schema.add("both_core", "boolean").add("found", "long")
    summarise = partial(_summarise_tile, radii=radii, min_size=min_size)
    search = partial(
        compare_with_each_other, points, radii[-1], "cosine", summarise, schema, probes
    )
    with wide_rows(points.vectors.sparkSession):
        tile_summaries = materialize_and_clean_up(points.vectors.sparkSession, search)

    counts = (
        tile_summaries.filter("other is null")
        .groupBy(*_NODE_KEYS)
        .agg(F.sum("found").alias("neighbor_count"))
    )
    is_core = col("neighbor_count") >= min_size
    roots = _find_cluster_roots(
        tile_summaries.filter("other != node"),
        counts.filter(is_core).select(*_NODE_KEYS),
    )

    graph_id = explode(lit(list(range(len(radii))))).alias("graph")
    nodes = points.vectors.select(
        VECTOR_KEY, "weight", col("ids")[0].alias("node"), graph_id
    )
    joined = (
        nodes.join(counts, _NODE_KEYS, "left")
        .fillna(0, ["neighbor_count"])
        .join(roots, _NODE_KEYS, "left")
    )
    kind = when(is_core, "core").when(isnotnull("root"), "border").otherwise("noise")
    return joined.withColumns(
        {"point_kind": kind, "root": coalesce("root", when(is_core, col("node")))}
    )


def _find_cluster_roots(edges: DataFrame, core_nodes: DataFrame) -> DataFrame:
    """For each node adjacent to a core point, return the smallest core id among its adjacent clusters."""
    neighbor_keys = ["graph", "other"]
    edges_to_core = join_lookup(
        edges.filter("not both_core"),
        core_nodes.toDF(*neighbor_keys),
        neighbor_keys,
        "inner",
    )
    edges_to_core = materialize(
        join_lookup(
            edges_to_core, core_nodes.withColumn("is_core", lit(True)), _NODE_KEYS
        )
    )

    core_edges = edges.filter("both_core").unionByName(
        edges_to_core.filter("is_core").drop("is_core")
    )
    components = connected_components(
        core_edges.withColumnsRenamed({"node": "source", "other": "target"})
    )
    border_edges = join_lookup(
        edges_to_core.filter("is_core is null"),
        components.withColumnRenamed("node", "other"),
        neighbor_keys,
    )
    candidate_roots = components.union(
        border_edges.select(*_NODE_KEYS, coalesce("component", "other"))
    )
    return candidate_roots.groupBy(*_NODE_KEYS).agg(F.min("component").alias("root"))


def _summarise_tile(
    left: pa.Table, right: pa.Table, radii: Sequence[float], min_size: int
) -> Iterator[pa.Table]:
    """Return one table per radius with the tile's edges and neighbour counts. Count rows have a null ``other``."""
    node_ids = pa.concat_arrays([first_ids(left), first_ids(right)])
    weights = np.concatenate(
        [left["weight"].to_numpy(), right["weight"].to_numpy()]
    ).astype(np.float64)
    bidirectional = left[BIDIRECTIONAL].to_numpy()
    graphs = [_TileGraph(weights, min_size) for _ in radii]
    for rows, columns, min_radius_index in TileDistances(left, right, "cosine").within(
        radii
    ):
        for graph_id, graph in enumerate(graphs):
            in_radius = min_radius_index <= graph_id
            graph.add_pairs(
                rows[in_radius],
                columns[in_radius] + len(left),
                bidirectional[rows[in_radius]],
            )
    return (graph.findings(graph_id, node_ids) for graph_id, graph in enumerate(graphs))


class _TileGraph:
    """Neighbour counts and edges for one tile at one radius. Left nodes are indexed first, then right nodes.

    A node with enough observed neighbours is a confirmed core point, and its edges to other confirmed core points
    collapse into one edge to the component's root. Until then it has fewer than ``min_size`` pairs, all retained.
    """

    def __init__(self, weights: np.ndarray, min_size: int):
        self.weights, self.min_size = weights, min_size
        self.met = np.zeros(len(weights))
        self.counts = np.zeros(len(weights))
        self.leaders = np.arange(len(weights))
        self.open_pairs = []

    def add_pairs(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, bidirectional: np.ndarray
    ) -> None:
        """Add neighbour pairs. A pair counts for its right node only if the reversed pair is not also processed."""
        left_weights = self.weights[left_nodes]
        right_weights = self.weights[right_nodes]
        for totals, right_increments in (
            (self.met, left_weights),
            (self.counts, left_weights * bidirectional),
        ):
            np.add.at(totals, left_nodes, right_weights)
            np.add.at(totals, right_nodes, right_increments)
        self.open_pairs.append(self._join_cores(left_nodes, right_nodes))

    def findings(self, graph_id: int, node_ids: pa.Array) -> pa.Table:
        left_nodes, right_nodes = self._join_cores(
            *map(np.concatenate, zip(*self.open_pairs))
        )
        non_roots = np.flatnonzero(self.leaders != np.arange(len(node_ids)))
        counted = np.flatnonzero(self.counts)
        nodes = np.concatenate([left_nodes, right_nodes, non_roots, counted])
        target_ids = node_ids.take(
            np.concatenate([right_nodes, left_nodes, self.leaders[non_roots]])
        )
        columns = {
            "graph": np.full(len(nodes), graph_id),
            "node": node_ids.take(nodes),
            "other": pa.concat_arrays(
                [target_ids, pa.nulls(len(counted), node_ids.type)]
            ),
            "both_core": np.arange(len(nodes)) >= 2 * len(left_nodes),
            "found": np.concatenate([np.zeros(len(target_ids)), self.counts[counted]]),
        }
        return pa.table(columns)

    def _join_cores(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge components connected by pairs of confirmed core points, and return the remaining pairs."""
        both_core = (self.met[left_nodes] >= self.min_size) & (
            self.met[right_nodes] >= self.min_size
        )
        self.leaders = merge_labels(
            self.leaders, left_nodes[both_core], right_nodes[both_core]
        )
        return left_nodes[~both_core], right_nodes[~both_core]
