"""An exact Jaccard self-join of one tile of sets, by dual traversal of a signature tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from oddspend.llm import arrays
from oddspend.llm.linking import UnionFind


@dataclass(slots=True)
class Node:
    """Summary of a subtree's sets: the OR of their token bitmaps, their size range and a representative ``member``."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    sets: int = 1
    children: tuple[Node, ...] = ()
    # Whether all sets in the subtree are known to be in the same connected component.
    united: bool = True


def similar_sets(
    sets: pa.ListArray, threshold: Fraction, components: UnionFind
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of non-empty sets with Jaccard similarity >= ``threshold``, skipping already connected pairs."""
    root = _build_tree(
        sorted(_build_leaves(sets), key=lambda leaf: (leaf.bitmap, leaf.smallest))
    )
    numerator, denominator = threshold.as_integer_ratio()
    stack = [(root, root)]
    while stack:
        first, second = stack.pop()
        if first is second:
            if first.children:
                left, right = first.children
                stack += [(left, right), (right, right), (left, left)]
            continue
        # Prune using an upper bound on the intersection and the corresponding minimum union. Exact for two leaves.
        max_overlap = min(
            (first.bitmap & second.bitmap).bit_count(), first.largest, second.largest
        )
        min_union = (
            max(first.smallest, max_overlap)
            + max(second.smallest, max_overlap)
            - max_overlap
        )
        if max_overlap * denominator < min_union * numerator:
            continue
        if (
            _is_single_component(first, components)
            and _is_single_component(second, components)
            and components.same(first.member, second.member)
        ):
            continue
        larger, smaller = (
            (first, second) if first.sets >= second.sets else (second, first)
        )
        if larger.children:
            stack += [(child, smaller) for child in larger.children]
        else:
            yield first.member, second.member


def _build_leaves(sets: pa.ListArray) -> Iterator[Node]:
    """Yield one leaf per set. Each token shared by multiple sets gets a bit; other tokens only count towards size."""
    tokens = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(tokens) > 1
    bit_indices = (np.cumsum(is_shared) * is_shared)[tokens]
    width = is_shared.sum() + 1
    for set_idx, (start, stop) in enumerate(
        pairwise(arrays.lengths_to_offsets(arrays.list_lengths(sets)).tolist())
    ):
        mask = np.zeros(width, bool)
        mask[bit_indices[start:stop]] = True
        yield Node(
            int.from_bytes(np.packbits(mask[1:]).tobytes(), "big"),
            stop - start,
            stop - start,
            set_idx,
        )


def _build_tree(leaves: Sequence[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        *size_range,
        left.member,
        len(leaves),
        (left, right),
        united=False,
    )


def _is_single_component(node: Node, components: UnionFind) -> bool:
    if not node.united:
        left, right = node.children
        node.united = components.same(left.member, right.member) and all(
            _is_single_component(n, components) for n in node.children
        )
    return node.united
