"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Pairs are found by dual traversal of signature trees. A single tree over the whole corpus would prune nothing, because
the bitmaps of unrelated texts saturate within a few levels. Documents are therefore first assigned to blocks by prefix
filtering (Chaudhuri, Ganti and Kaushik 2006), which never separates a matching pair, and trees are built per block.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from oddspend.llm import arrays
from oddspend.llm.arrays import Batches
from oddspend.llm.corpus import (
    KEY_TYPE,
    fetch_texts,
    keyed_documents,
    keyed_texts,
    settle,
    unpack_documents,
)
from oddspend.llm.linking import (
    UnionFind,
    find_all_links,
    linked_components,
    with_component_stats,
)
from oddspend.llm.signature_tree import similar_sets
from oddspend.sources.scratch import materialize_and_clean_up, release

_PASSES = 2


@dataclass(frozen=True)
class JaccardSettings:
    """Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than ``width`` words produces a
    single shingle of all its words. A null text or one without words has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs to match, which is also the minimum size of a matching set."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    def links(self, tile: pa.Table, union_find: UnionFind) -> Iterator[tuple[int, int]]:
        return similar_sets(tile["shingles"].combine_chunks(), self.ratio, union_find)


def jaccard_components(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row, including duplicates.

    The component id is the smallest document id in the connected component, which may be the document's own.
    """
    component_cols = col("first.doc_id").alias("component_id"), col("class_rows").alias(
        "component_size"
    )
    return _assign_components(docs, similarity).select(
        "key.doc_id", "n_shingles", *component_cols
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row per component: the document with the smallest id, with its columns unchanged."""
    representative_keys = (
        _assign_components(docs, similarity).filter("key = first").select("key")
    )
    return unpack_documents(
        keyed_documents(docs).join(representative_keys, "key", "left_semi")
    )


def similar_pairs(
    docs: DataFrame, similarity: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all ``(doc_id, other_id)`` matches between distinct sets and a ``(doc_id, representative_id)`` mapping.

    Documents with identical shingle sets are represented by their smallest id. Documents without words are excluded.
    """
    profiles, sets = _build_profiles_and_sets(docs, similarity)
    node_ids = settle(
        profiles.dropna(subset="node")
        .groupBy("node")
        .agg(F.min("key")["doc_id"].alias("name"))
    )
    links = find_all_links(_prefix_filter_blocks(sets), sets, similarity.links)
    links = links.join(node_ids.toDF("source", "one"), "source").join(
        node_ids.toDF("target", "other"), "target"
    )
    pairs = links.select(
        least("one", "other").alias("doc_id"),
        greatest("one", "other").alias("other_id"),
    )
    return pairs, profiles.join(node_ids, "node").select(
        "key.doc_id", col("name").alias("representative_id")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = arrays.segment_sums(is_word, arrays.list_lengths(token_lists))
    words = tokens.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that its shingles cannot extend into the next one.
    starts = arrays.lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.repeat(starts[:-1], counts) + arrays.element_positions(counts)] = hashes[
        words.indices.to_numpy()[is_word]
    ]
    factors = arrays.splitmix64(np.arange(width)) | 1
    window_hashes = sum(
        padded[shift : shift + starts[-1]] * factor
        for shift, factor in enumerate(factors)
    )
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = window_hashes[
        np.repeat(starts[:-1], counts) + arrays.element_positions(counts)
    ].view(np.int64)

    offsets = arrays.lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], arrays.segment_sums(
        is_first_occurrence, counts
    )


def _assign_components(docs: DataFrame, similarity: JaccardSettings) -> DataFrame:
    def build_components() -> DataFrame:
        profiles, sets = _build_profiles_and_sets(docs, similarity)
        return with_component_stats(
            profiles,
            linked_components(_prefix_filter_blocks(sets), sets, similarity.links),
        )

    return materialize_and_clean_up(docs.sparkSession, build_components)


def _build_profiles_and_sets(
    docs: DataFrame, similarity: JaccardSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` (a digest of its shingle set) and the distinct sets that may have a match.

    Matching sets differ in few shingles, so their first shared shingles in hash order fall in a short prefix of both.
    A document whose prefix shares too few shingles with other prefixes therefore cannot match and is pruned.
    """

    def compute_profiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches, "text"):
            shingles, sizes = shingle_sets(block["text"], similarity.width)
            spans = pairwise(arrays.lengths_to_offsets(sizes).tolist())
            nodes = [
                xxhash.xxh3_128_digest(shingles[start:stop]) if stop > start else None
                for start, stop in spans
            ]
            min_overlap = similarity.least_overlap(sizes)
            # A prefix covers the first eighth of the minimum overlap; a smaller set's may cover only that of its own.
            lengths = sizes - min_overlap + -(-min_overlap // 8)
            max_unique = lengths - -(-similarity.least_overlap(min_overlap) // 8)
            prefix = arrays.to_list_array(
                lengths,
                shingles[arrays.element_positions(sizes) < np.repeat(lengths, sizes)],
            )
            columns = {
                "node": pa.array(nodes, pa.binary()),
                "n_shingles": sizes,
                "spare": max_unique,
                "prefix": prefix,
            }
            yield pa.record_batch({"key": block["key"], **columns})

    def compute_shingle_sets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_blocks(batches, "text"):
            shingles, sizes = shingle_sets(block["text"], similarity.width)
            columns = {
                "overlap": similarity.least_overlap(sizes),
                "shingles": arrays.to_list_array(sizes, shingles),
            }
            yield pa.record_batch(
                {"node": block["node"], "bytes": shingles.itemsize * sizes, **columns}
            )

    texts = keyed_texts(docs)
    schema = f"key {KEY_TYPE}, node binary, n_shingles bigint, spare bigint, prefix array<bigint>"
    prefixes = _assign_set_numbers(texts.mapInArrow(compute_profiles, schema))
    profiles = prefixes.join(
        _count_unique_shingles(_build_postings(prefixes, "prefix")), "number", "left"
    )
    is_candidate = isnotnull("node") & (coalesce("unique", lit(0)) <= col("spare"))
    profiles = settle(
        profiles.select("key", "node", "n_shingles", is_candidate.alias("may_link"))
    )
    release(prefixes)

    candidates = (
        profiles.filter("may_link").groupBy("node").agg(F.min("key").alias("key"))
    )
    candidates = fetch_texts(texts, settle(candidates))
    sets = candidates.mapInArrow(
        compute_shingle_sets,
        "node binary, bytes bigint, overlap bigint, shingles array<bigint>",
    )
    return profiles.drop("may_link"), _assign_set_numbers(sets)


def _assign_set_numbers(df: DataFrame) -> DataFrame:
    """Materialize rows with a surrogate key, ``number``, which takes far fewer bytes per posting than a digest."""
    return settle(df.withColumn("number", monotonically_increasing_id()))


def _build_postings(numbered: DataFrame, shingles: str) -> DataFrame:
    return numbered.select("number", explode(shingles).alias("shingle"))


def _shingle_frequencies(postings: DataFrame) -> DataFrame:
    """Count the sets containing each shingle (``holders``) and use the smallest set number as its ``block``."""
    return postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("number").alias("block")
    )


def _count_unique_shingles(postings: DataFrame) -> DataFrame:
    """Count the shingles ``unique`` to each set ``number``, shuffling only one hash bucket of shingles at a time."""
    buckets = (
        postings.filter(pmod(xxhash64("shingle"), lit(_PASSES)) == bucket)
        for bucket in range(_PASSES)
    )
    counts = [
        settle(
            _shingle_frequencies(bucket).filter("holders = 1").groupBy("block").count()
        )
        for bucket in buckets
    ]
    return (
        reduce(DataFrame.union, counts)
        .groupBy(col("block").alias("number"))
        .agg(F.sum("count").alias("unique"))
    )


def _prefix_filter_blocks(sets: DataFrame) -> DataFrame:
    """Return ``(block, node)`` rows such that any two matching sets share a block.

    With shingles sorted by ascending frequency, the first one shared by two matching sets is followed in both by the
    rest of their overlap. Each shingle in that prefix assigns its set to a block keyed by one set containing it.
    Near-duplicates thus share a few blocks rather than one per shingle, and common passages create no blocks.
    """
    postings = _build_postings(sets, "shingles")
    shared_shingles = settle(_shingle_frequencies(postings).filter("holders > 1"))
    counts = settle(
        postings.join(shared_shingles, "shingle")
        .groupBy("number", "holders", "block")
        .count()
    )
    release(shared_shingles)
    counts = counts.join(sets.select("number", "node", "overlap"), "number")
    suffix_window = Window.partitionBy("number").orderBy(desc("holders"), desc("block"))
    prefixes = counts.withColumn(
        "following", F.sum("count").over(suffix_window)
    ).filter("following >= overlap")
    return prefixes.select("block", "node").distinct()
