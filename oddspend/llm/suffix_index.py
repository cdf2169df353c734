"""Sparse suffix arrays stored as range-sorted tables and merged with the logarithmic method (Bentley and Saxe 1980).

Only suffixes that start at a minimiser are indexed (Grabowski and Raniszewski 2015). The minimiser of a window of
``min_bytes`` bytes depends only on its content, so identical windows select suffixes with the same *head* (fixed-length
prefix). For 200-byte windows this samples about one suffix in 85 without missing any match of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddspend.llm import arrays
from oddspend.llm.arrays import Batches
from oddspend.llm.corpus import KEY_TYPE, keyed_texts, settle
from oddspend.sources.scratch import release

# The arrays are sorted by this many leading bytes of each suffix.
HEAD_BYTES = 32

_SUFFIXES_SCHEMA = (
    f"head binary, key {KEY_TYPE}, offset int, before int, after int, echo int"
)


@dataclass(frozen=True)
class Level:
    batches: int
    suffixes: DataFrame


class SuffixIndex:
    """Incremental suffix index over a corpus. After ``n`` batches it has one level for each set bit of ``n``.

    A suffix is identified by its document ``key`` and ``offset``. The windows that selected it span from
    ``offset - before`` to ``offset + after``. In periodic text, consecutive repeats of that span are not indexed;
    ``echo`` holds the number of additional bytes they cover.
    """

    def __init__(self, min_bytes: int = 200):
        if min_bytes < HEAD_BYTES:
            raise ValueError(f"Matches must have at least {HEAD_BYTES} bytes")
        self.min_bytes = min_bytes
        self.levels: list[Level] = []
        self._shared_heads: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Sort a batch's suffixes, match them against the existing levels, and merge levels with equal batch counts.

        This invalidates any DataFrames previously obtained from the index.
        """
        sampled = settle(
            keyed_texts(docs).mapInArrow(
                partial(_sample_suffixes, min_bytes=self.min_bytes), _SUFFIXES_SCHEMA
            )
        )
        new_level = _merge_into_level(1, sampled)
        self._shared_heads.append(settle(self._merge_scan(new_level.suffixes)))
        while self.levels and self.levels[-1].batches == new_level.batches:
            new_level = _merge_into_level(
                2 * new_level.batches, self.levels.pop().suffixes, new_level.suffixes
            )
        self.levels.append(new_level)

    def suffixes(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [level.suffixes for level in self.levels])

    def matches(self) -> DataFrame:
        """Return the suffixes that share their head with another suffix."""
        return self.suffixes().join(
            reduce(DataFrame.unionByName, self._shared_heads), "head", "left_semi"
        )

    def _merge_scan(self, new_suffixes: DataFrame) -> DataFrame:
        """Return the batch's heads that are duplicated or already indexed. Both join sides are deduplicated first."""
        head_counts = new_suffixes.groupBy("head").count()
        if not self.levels:
            return head_counts.filter("count > 1").select("head")
        stored_heads = (
            self.suffixes().select("head").distinct().withColumn("stored", lit(True))
        )
        return (
            head_counts.join(stored_heads.hint("merge"), "head", "left")
            .filter("count > 1 or stored")
            .select("head")
        )


def _merge_into_level(batches: int, *tables: DataFrame) -> Level:
    """Merge the tables into one sorted level and release them.

    Ties are broken by document and offset so that a frequent head is spread across partitions.
    """
    level = Level(
        batches,
        settle(
            reduce(DataFrame.unionByName, tables).orderBy(
                "head", "key.doc_id", "offset"
            )
        ),
    )
    release(*tables)
    return level


def _sample_suffixes(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_blocks(batches, "text", 1 << 17):
        data, bounds = arrays.to_byte_array(block["text"])
        if len(data) < min_bytes:
            continue
        minimisers = _minimisers(data, min_bytes)
        is_run_start = np.concatenate([[True], minimisers[1:] != minimisers[:-1]])
        is_run_start[bounds[bounds < len(minimisers)]] = True
        start = np.flatnonzero(is_run_start)
        doc_idx = np.searchsorted(bounds, start, side="right") - 1
        stop = np.minimum(
            np.append(start[1:], len(minimisers)) - 1 + min_bytes, bounds[doc_idx + 1]
        )
        start, stop, doc_idx = (
            values[stop - start >= min_bytes] for values in (start, stop, doc_idx)
        )
        if not len(start):
            continue

        first_idx = np.flatnonzero(
            ~_equals_previous_span(data.tobytes(), start, stop, doc_idx)
        )
        repeat_bytes = stop[np.append(first_idx[1:], len(start)) - 1] - stop[first_idx]
        start, stop, doc_idx = start[first_idx], stop[first_idx], doc_idx[first_idx]
        pos = minimisers[start].astype(np.uint32).astype(np.int64)
        heads = arrays.to_binary_array(
            np.full(len(pos), HEAD_BYTES), sliding_window_view(data, HEAD_BYTES)[pos]
        )
        int_columns = {
            "offset": pos - bounds[doc_idx],
            "before": pos - start,
            "after": stop - pos,
            "echo": repeat_bytes,
        }
        int_columns = {
            name: values.astype(np.int32) for name, values in int_columns.items()
        }
        yield pa.record_batch(
            {"head": heads, "key": block["key"].take(doc_idx), **int_columns}
        )


def _minimisers(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum head hash, with that head's leftmost position packed into the low 32 bits."""
    num_heads = len(data) - HEAD_BYTES + 1
    heads_per_window = min_bytes - HEAD_BYTES + 1
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = uint64_view[:num_heads] * np.uint64(0xBF58476D1CE4E5B9) + uint64_view[
        HEAD_BYTES - 8 :
    ] * np.uint64(0x94D049BB133111EB)
    hashes = hashes >> 32 << 32 | np.arange(num_heads, dtype=np.uint64)
    width = 1
    while width < heads_per_window:
        step = min(width, heads_per_window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _equals_previous_span(
    data: bytes, start: np.ndarray, stop: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of the spans that equal the previous span in the same document."""
    is_repeat = np.concatenate(
        [[False], (np.diff(doc_idx) == 0) & (np.diff(stop - start) == 0)]
    )
    candidates = np.flatnonzero(is_repeat)
    offsets = zip(
        start[candidates].tolist(),
        stop[candidates].tolist(),
        start[candidates - 1].tolist(),
    )
    is_repeat[candidates] = [
        data.startswith(data[begin:end], prev_begin)
        for begin, end, prev_begin in offsets
    ]
    return is_repeat
