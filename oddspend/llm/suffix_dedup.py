"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al. 2022).

The suffix index finds candidate suffixes with matching heads (fixed-length prefixes). Only those are extended to full
windows and re-sorted. Common prefixes of adjacent suffixes in that order then identify the duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from oddspend import limits
from oddspend.llm import arrays
from oddspend.llm.arrays import Batches
from oddspend.llm.corpus import KEY_TYPE, keyed_texts, let, settle
from oddspend.llm.suffix_index import HEAD_BYTES, SuffixIndex
from oddspend.sources.scratch import release

_BLOCK_SUFFIXES = 2048
_REPEATED = -1
_SPANS_SCHEMA = f"key {KEY_TYPE}, start bigint, stop bigint"
_SHARD_SPANS_SCHEMA = f"shard bigint, spans array<struct<key: {KEY_TYPE}, start: bigint, stop: bigint, digest: binary>>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs at another
    position in any document. Every occurrence is removed, and duplicate rows count as separate occurrences. Null, empty
    and short texts are kept in full. ``kept`` is binary because a range boundary may split a multi-byte character.
    The corpus is indexed in ``batches`` batches; the batch count does not affect the result.
    """
    if batches < 1:
        raise ValueError("At least one batch is needed")
    index = SuffixIndex(min_bytes)
    for batch in range(batches):
        index.add(docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch))
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like :func:`remove_repeats`, but use an existing index, which must contain exactly these documents."""
    texts = keyed_texts(docs)
    candidates = settle(_with_context_bytes(index.matches(), texts))
    find_repeats = partial(
        _find_repeated_windows,
        min_bytes=index.min_bytes,
        shards=limits.shuffle_partitions(docs.sparkSession),
    )
    shard_spans = settle(
        candidates.orderBy("ahead", "key.doc_id", "offset").mapInArrow(
            find_repeats, _SHARD_SPANS_SCHEMA
        )
    )
    release(candidates)

    in_block_spans = (
        shard_spans.filter(col("shard") == _REPEATED)
        .select(inline("spans"))
        .drop("digest")
    )
    cross_block_spans = (
        shard_spans.filter(col("shard") != _REPEATED)
        .groupBy("shard")
        .applyInArrow(_filter_duplicate_digests, _SPANS_SCHEMA)
    )
    periodic_suffixes = index.suffixes().filter("echo > 0")
    periodic_spans = periodic_suffixes.selectExpr(
        "key", "offset - before as start", "offset + after + echo as stop"
    )
    spans = (
        in_block_spans.unionByName(cross_block_spans)
        .unionByName(periodic_spans)
        .repartition("key")
    )
    spans = settle(
        spans.groupBy("key").agg(collect_set(struct("start", "stop")).alias("spans"))
    )
    return texts.join(spans, "key", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _with_context_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each matched suffix with its windows' bytes, split at its offset into ``behind`` and ``ahead``."""
    suffix_list = collect_list(struct("offset", "before", "after")).alias("suffixes")
    suffixes_by_key = (
        matches.select("key", "offset", "before", "after")
        .repartition("key")
        .distinct()
        .groupBy("key")
        .agg(suffix_list)
    )

    def extract_contexts(data: Column) -> Column:
        def extract_context(suffix: Column) -> Column:
            behind = substring(
                data, suffix["offset"] - suffix["before"] + 1, suffix["before"]
            )
            ahead = substring(data, suffix["offset"] + 1, suffix["after"])
            return struct(
                suffix["offset"].alias("offset"),
                behind.alias("behind"),
                ahead.alias("ahead"),
            )

        return transform("suffixes", extract_context)

    return texts.join(suffixes_by_key, "key").select(
        "key", inline_outer(let(col("text").cast("binary"), extract_contexts))
    )


def _find_repeated_windows(
    batches: Batches, min_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in blocks of sorted suffixes.

    Suffixes with a common prefix may span several blocks, because a frequent passage has too many for one task.
    Windows that could have duplicates in another block are emitted as digests, once per distinct window.
    """
    # Row r of each matrix below corresponds to the windows that start r bytes before their suffix.
    lookback = np.arange(min_bytes - HEAD_BYTES + 1)[:, None]
    for batch in batches:
        for block_start in range(0, len(batch), _BLOCK_SUFFIXES):
            block = batch.slice(block_start, _BLOCK_SUFFIXES)
            reversed_behind = pc.binary_reverse(block["behind"])
            order = pc.sort_indices(reversed_behind).to_numpy()
            behind_group_ids = _prefix_group_ids(reversed_behind.take(order), lookback)[
                :, np.argsort(order)
            ]
            ahead_group_ids = _prefix_group_ids(block["ahead"], min_bytes - lookback)
            is_first, is_repeated = _first_and_duplicate_masks(
                ahead_group_ids * len(block) + behind_group_ids
            )
            yield _repeated_spans(block, is_repeated, min_bytes)

            behind_lengths, ahead_lengths = (
                pc.binary_length(block[side]).to_numpy() for side in ("behind", "ahead")
            )
            in_bounds = (lookback <= behind_lengths) & (
                min_bytes - lookback <= ahead_lengths
            )
            at_block_boundary = (ahead_group_ids == 0) | (
                ahead_group_ids == ahead_group_ids[:, -1:]
            )
            yield _unresolved_windows(
                block, in_bounds & at_block_boundary & is_first, min_bytes, shards
            )


def _prefix_group_ids(
    sorted_strings: pa.Array, prefix_lengths: np.ndarray
) -> np.ndarray:
    """For each prefix length, group the sorted strings by prefix and return their zero-based group ids."""
    data, bounds = arrays.to_byte_array(sorted_strings)
    lengths = np.diff(bounds)
    width = prefix_lengths.max() + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[bounds[:-1]]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    common_lengths = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return np.cumsum(np.concatenate([[width], common_lengths]) < prefix_lengths, axis=1)


def _first_and_duplicate_masks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise masks for the first occurrence of each code and for codes that occur more than once."""
    order = np.argsort(codes, axis=1, kind="stable")
    is_boundary = (
        np.diff(np.take_along_axis(codes, order, axis=1), axis=1, prepend=-1, append=-1)
        != 0
    )
    is_first, is_repeated = np.empty((2, *codes.shape), bool)
    np.put_along_axis(is_first, order, is_boundary[:, :-1], axis=1)
    np.put_along_axis(
        is_repeated, order, ~(is_boundary[:, :-1] & is_boundary[:, 1:]), axis=1
    )
    return is_first, is_repeated


def _repeated_spans(
    block: pa.RecordBatch, is_repeated: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Merge each suffix's repeated windows into one span. They always overlap because they all contain its head."""
    rows = np.flatnonzero(is_repeated.any(axis=0))
    offset = block["offset"].to_numpy()[rows]
    repeat_mask = is_repeated[:, rows]
    spans = arrays.to_struct_array(
        key=block["key"].take(rows),
        start=offset - (len(repeat_mask) - 1 - repeat_mask[::-1].argmax(axis=0)),
        stop=offset - repeat_mask.argmax(axis=0) + min_bytes,
        digest=pa.nulls(len(rows), pa.binary()),
    )
    return pa.record_batch(
        {"shard": [_REPEATED], "spans": arrays.to_list_array([len(rows)], spans)}
    )


def _unresolved_windows(
    block: pa.RecordBatch, is_unresolved: np.ndarray, min_bytes: int, shards: int
) -> pa.RecordBatch:
    lookback, rows = np.nonzero(is_unresolved)
    separator = pa.scalar(b"", block["ahead"].type)
    data, bounds = arrays.to_byte_array(
        pc.binary_join_element_wise(block["behind"], block["ahead"], separator)
    )
    positions, data = (
        bounds[rows] + pc.binary_length(block["behind"]).to_numpy()[rows] - lookback,
        data.tobytes(),
    )
    digests = [
        xxhash.xxh3_128_digest(data[pos : pos + min_bytes])
        for pos in positions.tolist()
    ]
    shard = np.frombuffer(b"".join(digests), np.int64)[::2] % shards
    start = block["offset"].to_numpy()[rows] - lookback
    windows = arrays.to_struct_array(
        key=block["key"].take(rows),
        start=start,
        stop=start + min_bytes,
        digest=pa.array(digests, pa.binary()),
    )
    unique_shards, counts = np.unique(shard, return_counts=True)
    return pa.record_batch(
        {
            "shard": unique_shards,
            "spans": arrays.to_list_array(counts, windows.take(np.argsort(shard))),
        }
    )


def _filter_duplicate_digests(shard: pa.Table) -> pa.Table:
    windows = pa.Table.from_struct_array(shard["spans"].combine_chunks().flatten())
    codes = windows["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    return windows.filter(np.bincount(codes)[codes] > 1).drop_columns("digest")


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_blocks(batches, "text"):
        data, bounds = arrays.to_byte_array(block["text"])
        doc_idx = arrays.parent_indices(arrays.list_lengths(block["spans"]))
        start, stop = (
            endpoint.to_numpy() + bounds[doc_idx]
            for endpoint in block["spans"].flatten().flatten()
        )
        order = np.argsort(start)
        start = start[order]
        stop = np.maximum.accumulate(stop[order])
        is_new_span = np.ones(len(start), bool)
        is_new_span[1:] = (start[1:] > stop[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        start, stop, doc_idx = (
            start[is_new_span],
            stop[np.roll(is_new_span, -1)],
            doc_idx[is_new_span],
        )

        segment_lengths = np.diff(
            np.column_stack([start, stop]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        sizes = np.diff(bounds)
        counts = np.bincount(doc_idx, minlength=len(block))
        removed = arrays.to_list_array(
            counts,
            arrays.to_struct_array(
                start=start - bounds[doc_idx], stop=stop - bounds[doc_idx]
            ),
        )
        kept = arrays.to_binary_array(
            sizes - arrays.segment_sums(stop - start, counts), data[keep_mask]
        )
        doc_ids = pc.struct_field(block["key"], "doc_id")
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_bytes": sizes, "removed": removed, "kept": kept}
        )
