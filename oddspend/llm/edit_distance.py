"""Bounded edit distance checks for pairs of texts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

_COLUMN_BATCH_SIZE = 128
_CHUNK_CHARS = 10
_DRIFT_CHARS = 32


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``limit``.

    Uses Hyyrö's (2003) banded variant of Myers' bit-parallel algorithm. Integer bit vectors hold the deltas between
    adjacent cells on the ``2 * limit + 1`` central diagonals, and shift down one row per column.
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    longer, shorter = _strip_common_affixes(longer, shorter)

    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    last_diagonal = 1 << limit + distance
    # Standard notation: vp/vn and hp/hn mark vertical and horizontal deltas of +1/-1; d0 marks zero diagonal deltas.
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character to the column where it last entered the band and its match mask at that column.
    match_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(shorter)):
        if next_char := longer[column + limit : column + limit + 1]:
            last_column, mask = match_masks.get(next_char, (column, 0))
            match_masks[next_char] = (
                column,
                mask >> column - last_column | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, mask = match_masks.get(shorter[column], (column, 0))
        matches = mask >> column - last_column
        d0 = (((matches & vp) + vp) ^ vp | matches | vn) & band_mask
        distance += not d0 & last_diagonal
        if distance > limit:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def each_within_edits(pairs: Sequence[tuple[str, str, int]]) -> list[bool]:
    """Return the result of :func:`within_edit_distance` for each ``(first, second, limit)`` tuple.

    Much faster for long texts or many pairs: all bands are packed into one integer, so each step advances them all.
    """
    bands = active_bands = [_Band(*pair) for pair in pairs]
    while active_bands := [
        band for band in active_bands if band.spare >= 0 and len(band.columns)
    ]:
        _advance_bands(active_bands)
    return [band.spare >= 0 for band in bands]


class _Band:
    """The diagonals an alignment can reach within the limit, and its remaining edit budget (``spare``)."""

    def __init__(self, first: str, second: str, limit: int):
        shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
        self.spare = limit - (len(longer) - len(shorter))
        if self.spare < 0:
            return
        margin = min(self.spare // 2, len(shorter))
        self.last_diagonal = margin + len(longer) - len(shorter)
        self.cells = (2 << self.last_diagonal + margin) - 1
        self.falls = (1 << margin) - 1
        self.rises = self.cells ^ self.falls
        # A padding byte after the cells absorbs carries, including those from the counter on the last diagonal.
        self.bits = 8 * (self.cells.bit_length() // 8 + 2)
        # Pad both texts with the same suffix to fill the last column batch without changing their distance.
        num_columns = -(-len(shorter) // _COLUMN_BATCH_SIZE) * _COLUMN_BATCH_SIZE
        padded = shorter.ljust(num_columns + margin, "\0") + longer.ljust(
            num_columns + self.bits, "\0"
        )
        code_points = (
            np.frombuffer(padded.encode(), "u1")
            if padded.isascii()
            else np.frombuffer(padded.encode("utf-32-le"), "u4")
        )
        self.columns = code_points[:num_columns, None]
        self.rows = np.ndarray(
            (num_columns, self.bits),
            code_points.dtype,
            code_points[num_columns:],
            strides=2 * code_points.strides,
        )

    def next_matches(self) -> np.ndarray:
        """Consume the next column batch and return, per column, a bitmask of the cells whose characters match."""
        matches = self.rows[:_COLUMN_BATCH_SIZE] == self.columns[:_COLUMN_BATCH_SIZE]
        self.rows, self.columns = (
            self.rows[_COLUMN_BATCH_SIZE:],
            self.columns[_COLUMN_BATCH_SIZE:],
        )
        return np.packbits(matches, bitorder="little").reshape(_COLUMN_BATCH_SIZE, -1)


def _advance_bands(bands: Sequence[_Band]) -> None:
    """Advance all bands by one column batch."""
    offsets = list(accumulate((band.bits for band in bands), initial=0))
    band_mask = vp = vn = last_diagonals = zero_cost_steps = 0
    for band, offset in zip(bands, offsets):
        band_mask = band_mask | band.cells << offset
        vp = vp | band.rises << offset
        vn = vn | band.falls << offset
        last_diagonals |= 1 << offset + band.last_diagonal
    for column in (
        np.hstack([band.next_matches() for band in bands])
        .view(f"V{offsets[-1] // 8}")
        .ravel()
        .tolist()
    ):
        matches = int.from_bytes(column, "little")
        d0 = (((matches & vp) + vp) ^ vp | matches | vn) & band_mask
        zero_cost_steps += d0 & last_diagonals
        hp = vn | band_mask ^ (d0 | vp)
        hn = d0 & vp
        d0_shifted = d0 >> 1 & band_mask
        vp = hn | band_mask ^ (d0_shifted | hp)
        vn = d0_shifted & hp
    for band, offset in zip(bands, offsets):
        band.rises, band.falls = vp >> offset & band.cells, vn >> offset & band.cells
        band.spare -= _COLUMN_BATCH_SIZE - (
            zero_cost_steps >> offset + band.last_diagonal & 255
        )


def greedy_edit_distance(first: str, second: str) -> int:
    """Return a fast upper bound on the edit distance, which is close to exact for near duplicates.

    Chunks of the first text are matched in order near their expected positions in the second. The gaps between matches
    count as replacements.
    """
    edits = first_pos = second_pos = 0
    for start in range(0, len(first) - _CHUNK_CHARS + 1, _CHUNK_CHARS):
        search_end = second_pos + 2 * (start - first_pos) + _DRIFT_CHARS
        match_pos = second.find(
            first[start : start + _CHUNK_CHARS], second_pos, search_end
        )
        if match_pos >= 0:
            if start > first_pos or match_pos > second_pos:
                edits += _replacement_cost(
                    first[first_pos:start], second[second_pos:match_pos]
                )
            first_pos = start + _CHUNK_CHARS
            second_pos = match_pos + _CHUNK_CHARS
    return edits + _replacement_cost(first[first_pos:], second[second_pos:])


def _replacement_cost(first: str, second: str) -> int:
    """Count the edits needed to replace everything except the common prefix and suffix."""
    prefix_len = _common_prefix_length(first, second)
    return (
        max(len(first), len(second))
        - prefix_len
        - _common_prefix_length(first[prefix_len:][::-1], second[prefix_len:][::-1])
    )


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in ("start", "end"):
        prefix_len = _common_prefix_length(first, second)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    return first, second


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low
