"""Find links between items in the same block, keeping task size bounded regardless of block size.

``members`` contains ``(block, node)`` rows. ``items`` contains one row per ``node`` with its ``bytes`` and any columns
the :data:`LinkFinder` needs. Blocks that are too large for one task are split into tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from oddspend.limits import Limit, shuffle_partitions
from oddspend.llm.corpus import settle
from oddspend.operators.components import connected_components
from oddspend.operators.relational import join_lookup, mode_per_group

# Target number of items per tile. Tiles hold fewer when items are larger than _ITEM_BYTES.
TILE_ITEMS = Limit("spark.oddspend.tileItems", 128)
_ITEM_BYTES = 16_384


class UnionFind:
    """Disjoint-set structure that tracks which of a task's items are known to be connected."""

    def __init__(self, parents: Sequence[int]):
        self._parents = list(parents)

    def copy(self) -> UnionFind:
        return UnionFind(self._parents)

    def same(self, first: int, second: int) -> bool:
        return self._root(first) == self._root(second)

    def join(self, first: int, second: int) -> None:
        self._parents[self._root(second)] = self._root(first)

    def _root(self, item: int) -> int:
        parents = self._parents
        while parents[item] != item:
            parents[item] = item = parents[parents[item]]
        return item


# Yields pairs of linked row indices. It may skip pairs that are already connected in the union-find.
LinkFinder = Callable[[pa.Table, UnionFind], Iterable[tuple[int, int]]]


def linked_components(
    members: DataFrame, items: DataFrame, find_links: LinkFinder
) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    The first pass assigns every item of a large block to two random tiles, which connects a cluster of near-duplicates
    in linear time. The second pass compares only the items outside the block's largest component against the whole
    block, so no link is missed.
    """
    members = _with_tile_counts(members, items)
    tile = explode(array_distinct(array(*(_tile("tiles", seed) for seed in range(2)))))
    assignments = members.select(
        "block", "node", col("node").alias("component"), tile.alias("tile")
    )
    components = _components_from_links(
        _find_tile_links(assignments, items, find_links, spanning=True)
    )

    large_block_members = members.filter("tiles > 1").join(components, "node", "left")
    large_block_members = settle(
        large_block_members.withColumn("component", coalesce("component", "node"))
    )
    largest = mode_per_group(large_block_members, "component", ["block"]).toDF(
        "block", "largest"
    )
    remaining = settle(
        join_lookup(large_block_members, largest, ["block"])
        .filter("component != largest")
        .drop("largest")
    )
    if remaining.isEmpty():
        return components
    extra_links = _find_tile_links(
        _build_tile_pairs(remaining, large_block_members),
        items,
        find_links,
        spanning=True,
    )
    return _components_from_links(
        extra_links.unionByName(components.toDF("source", "target"))
    )


def find_all_links(
    members: DataFrame, items: DataFrame, find_links: LinkFinder
) -> DataFrame:
    """Return the distinct ``(source, target)`` links. A cluster of ``n`` near-duplicates has ``n * (n - 1) / 2``."""
    members = _with_tile_counts(members, items).withColumn("component", col("node"))
    links = _find_tile_links(
        _build_tile_pairs(members, members), items, find_links, spanning=False
    )
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return links.select(*endpoints).distinct()


def with_component_stats(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Add each component's smallest key (``first``) and row count (``class_rows``) to ``(key, node)`` rows.

    Rows belong to the same component if their nodes are equal or connected. A row with a null node is a singleton.
    """
    labeled = join_lookup(docs, components, ["node"])
    singleton_key = when(isnull("node"), col("key"))
    label = struct(
        coalesce("component", "node").alias("shared"), singleton_key.alias("alone")
    )
    labeled = settle(labeled.withColumn("label", label).drop("component"))
    component_stats = labeled.groupBy("label").agg(
        F.min("key").alias("first"), count("*").alias("class_rows")
    )
    return join_lookup(labeled, component_stats, ["label"]).drop("label")


def _with_tile_counts(members: DataFrame, items: DataFrame) -> DataFrame:
    """Add each member's fraction of a tile (``load``) and its block's tile count, dropping single-member blocks."""
    load = greatest(col("bytes") / _ITEM_BYTES, lit(1.0)) / TILE_ITEMS.of(
        items.sparkSession
    )
    weighted = settle(members.join(items.select("node", load.alias("load")), "node"))
    blocks = weighted.groupBy("block").agg(
        count("*").alias("members"), ceil(F.sum("load")).alias("tiles")
    )
    blocks = blocks.filter("members > 1").select(
        "block", least("tiles", "members").alias("tiles")
    )
    return settle(join_lookup(weighted, blocks, ["block"], "inner"))


def _build_tile_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Replicate rows to form one task for each pair of a ``left`` tile and a ``right`` tile within a block."""
    tile_counts = settle(
        left.groupBy("block").agg(
            least(ceil(F.sum("load")), count("*")).alias("guest_tiles")
        )
    )

    def replicate(df: DataFrame, count_col: str, tile_id: Column) -> DataFrame:
        replicas = df.join(tile_counts, "block").withColumn(
            "other", explode(sequence(lit(0), col(count_col) - 1))
        )
        return replicas.select("block", "node", "component", tile_id.alias("tile"))

    left_replicas = replicate(
        left, "tiles", _tile("guest_tiles") * col("tiles") + col("other")
    )
    return left_replicas.unionByName(
        replicate(right, "guest_tiles", col("other") * col("tiles") + _tile("tiles"))
    )


def _tile(count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "block", "node"), col(count_col))


def _find_tile_links(
    assignments: DataFrame, items: DataFrame, find_links: LinkFinder, spanning: bool
) -> DataFrame:
    """Find the links within each tile. If ``spanning`` is set, find only enough to preserve connectivity."""

    def link_tile(tile: pa.Table) -> pa.Table:
        union_find = UnionFind(
            pc.index_in(
                tile["component"], tile["component"].combine_chunks()
            ).to_pylist()
        )
        pairs = []
        for pair in find_links(tile, union_find):
            pairs += pair
            if spanning:
                union_find.join(*pair)
        endpoints = {"source": pairs[::2], "target": pairs[1::2]}
        return pa.table(
            {
                name: tile["node"].take(pa.array(indices, pa.int64()))
                for name, indices in endpoints.items()
            }
        )

    # Tiles are compute-heavy for their size, so use a fixed partition count instead of size-based adaptive coalescing.
    tiles = assignments.join(items, "node").repartition(
        shuffle_partitions(items.sparkSession), "block", "tile"
    )
    return tiles.groupBy("block", "tile").applyInArrow(
        link_tile, "source binary, target binary"
    )


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(settle(links).withColumn("graph", lit(0))).drop("graph")
