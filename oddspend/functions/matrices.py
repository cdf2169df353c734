"""Conversions between Arrow vector columns and NumPy matrices, for use inside tasks.

Spark reads, writes and converts arrays element by element, but handles a binary value as a single buffer. Vectors
used in several steps are therefore *packed* once: their values are serialized to bytes and tagged with a layout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_VECTOR = "struct<size: int, layout: string, bytes: binary>"
SPARSE_LAYOUT = "sparse"
# Sparse vectors use far more memory once unpacked, so limit how many are unpacked at a time.
UNPACK_BATCH_SIZE = 2_048

_SPARSE_ELEMENT = np.dtype([("index", np.int32), ("value", np.float64)])


def pack(vectors: pa.Array) -> pa.StructArray:
    """Pack dense or sparse vectors. Negative zeros are normalized so that equal vectors have identical bytes."""
    if pa.types.is_struct(vectors.type):
        lists = vectors.field("values")
        sizes = vectors.field("size")
        layout = SPARSE_LAYOUT
        elements = np.rec.fromarrays(
            [
                _flatten_to_numpy(vectors.field("indices")),
                _flatten_to_numpy(lists) + 0.0,
            ],
            _SPARSE_ELEMENT,
        )
    else:
        lists = vectors
        sizes = vectors.value_lengths()
        elements = _flatten_to_numpy(vectors) + 0.0
        layout = elements.dtype.name
    offsets = _offsets(lists.value_lengths().to_numpy() * elements.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(elements.tobytes())]
    binary_array = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
    return to_struct_array(
        size=sizes, layout=pa.repeat(layout, len(vectors)), bytes=binary_array
    )


def is_packed_sparse(vectors: pa.Array | pa.ChunkedArray) -> bool:
    is_packed = pa.types.is_struct(vectors.type) and "layout" in vectors.type.names
    return is_packed and pc.unique(pc.struct_field(vectors, "layout")).to_pylist() == [
        SPARSE_LAYOUT
    ]


def sparse_elements(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(row_indices, elements)`` for all stored elements of the packed sparse vectors."""
    counts = (
        pc.binary_length(packed.field("bytes")).to_numpy() // _SPARSE_ELEMENT.itemsize
    )
    return np.repeat(np.arange(len(packed)), counts), np.frombuffer(
        _data_buffer(packed), _SPARSE_ELEMENT
    )


def nonzero_indices(packed: pa.StructArray) -> pa.ListArray:
    """Return the indices of each packed vector's non-zero elements, without densifying sparse vectors."""
    if is_packed_sparse(packed):
        rows, elements = sparse_elements(packed)
        rows = rows[elements["value"] != 0]
        indices = elements["index"][elements["value"] != 0]
    else:
        rows, indices = np.nonzero(to_native_matrix(packed))
    return to_list_array(
        indices.astype(np.int32), np.bincount(rows, minlength=len(packed))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert dense, sparse or packed vectors to rows of a float64 matrix. They must be non-null and equal in size."""
    return to_native_matrix(vectors).astype(np.float64, copy=False)


def to_native_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like :func:`to_matrix`, but keep the stored dtype to avoid a copy."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if not len(vectors):
        return np.zeros((0, 0))
    if not pa.types.is_struct(vectors.type):
        return _flatten_to_numpy(vectors).reshape(len(vectors), -1)
    packed = vectors if "layout" in vectors.type.names else pack(vectors)
    layouts = pc.unique(packed.field("layout")).to_pylist()
    if len(layouts) == 1:
        return _unpack(packed, layouts[0])
    matrix = np.empty((len(packed), packed.field("size")[0].as_py()))
    for layout in layouts:
        layout_mask = pc.equal(packed.field("layout"), layout)
        matrix[np.asarray(layout_mask)] = _unpack(packed.filter(layout_mask), layout)
    return matrix


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(_offsets(lengths), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def sparse_vectors(
    shape: tuple[int, int], rows: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """Build one sparse vector per row from coordinate (COO) entries, which must be sorted by row and index."""
    num_rows, dimension = shape
    sizes = np.full(num_rows, dimension, np.int32)
    lengths = np.bincount(rows, minlength=num_rows)
    return to_struct_array(
        size=sizes,
        indices=to_list_array(indices.astype(np.int32), lengths),
        values=to_list_array(values, lengths),
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def vector_norms(vectors: pa.Array) -> np.ndarray:
    """Return the L2 norm of each dense, sparse or packed vector."""
    squared = np.empty(len(vectors))
    for row_slice in chunks(len(vectors), UNPACK_BATCH_SIZE):
        squared[row_slice] = squared_norms(to_native_matrix(vectors[row_slice]))
    return np.sqrt(squared)


def safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, substituting 1 for zero rows so they stay zero when normalized."""
    norms = np.sqrt(squared_norms(matrix))
    return np.where(norms > 0, norms, 1.0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / safe_row_norms(matrix)[:, None]


def weighted_sums(
    matrix: np.ndarray, weights: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct group ids and the weighted sum of each group's rows."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    weights = weights.astype(np.float64)
    return unique_ids, np.array(
        [weights[rows] @ matrix[rows] for rows in np.split(order, starts[1:])]
    )


def chunks(count: int, chunk_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    )


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _unpack(packed: pa.StructArray, layout: str) -> np.ndarray:
    shape = (len(packed), packed.field("size")[0].as_py())
    if layout != SPARSE_LAYOUT:
        return np.frombuffer(_data_buffer(packed), layout).reshape(shape)
    (rows, elements), matrix = sparse_elements(packed), np.zeros(shape)
    matrix[rows, elements["index"]] = elements["value"]
    return matrix


def _data_buffer(packed: pa.StructArray) -> pa.Buffer | bytes:
    binary_array = packed.field("bytes").cast(pa.large_binary())
    offsets = np.frombuffer(
        binary_array.buffers()[1],
        np.int64,
        len(binary_array) + 1,
        8 * binary_array.offset,
    )
    return (binary_array.buffers()[2] or b"")[offsets[0] : offsets[-1]]
