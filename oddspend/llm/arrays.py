"""NumPy views of Arrow columns, for vectorized text processing inside tasks.

Variable-length values are stored as contiguous segments of one array; segment ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddspend.functions.memory import release_memory

Batches = Iterable[pa.RecordBatch]


def iter_blocks(
    batches: Batches, column: str, block_size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``block_size`` bytes or list elements of ``column``, to bound memory usage.

    Unused memory is released at the end, as an idle worker would otherwise retain it through later stages.
    """
    for batch in batches:
        values = batch[column]
        end_offsets = np.cumsum(
            list_lengths(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        block_starts = np.flatnonzero(np.diff(end_offsets // block_size, prepend=-1))
        for start, stop in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, stop - start)
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string column. The column must not contain nulls."""
    utf32_bytes = to_byte_array(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 step (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
