"""Edit-tolerant text fingerprints, based on the CGK embedding of Chakraborty, Goldenberg and Koucký (2016).

A random walk scans a text from the start. At each step it emits the current character, and a random bit determined by
the step and that character decides whether it advances. All texts share the random bits, so two walks misaligned by an
edit soon realign, which maps edit distance to Hamming distance. A fingerprint stores a four-bit hash of the character
at each sampled step, for several independent walks.

With many edits, few walks stay aligned throughout, so the fingerprint's own LSH bands miss near duplicates of long
texts. The search therefore adds MinHash bands over character n-grams. Whether those match depends on the fraction of
the text that was edited, not on its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    lit,
    md5,
    octet_length,
    substring,
    unhex,
    xxhash64,
)

from oddspend.llm import arrays
from oddspend.llm.corpus import fetch_texts, keyed_texts, settle
from oddspend.llm.edit_distance import each_within_edits, greedy_edit_distance
from oddspend.llm.linking import (
    UnionFind,
    LinkFinder,
    linked_components,
    with_component_stats,
)
from oddspend.sources.scratch import materialize_and_clean_up, release

_END = 255
_GRAM_BANDS = 24
_GRAMS_PER_BAND = 3
_BAND_GRAM_CHARS = 10
_SCREEN_GRAM_CHARS = 6
_SLOTS_PER_GRAM = 32
_MAX_SLOT_BITS = 24
_PAIR_SLOTS = 1_024
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEPS_AT_ONCE = 128
_PAIRS_AT_ONCE = 64
# A pair missing at most this many n-grams per allowed edit is a likely match. This only affects processing order.
_LIKELY_LOSS = 1.5
_GRAM_BLOCK_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 25
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
# (missing n-grams per allowed edit, first row index, second row index, edit limit)
_Candidate = tuple[float, int, int, int]


@dataclass(frozen=True)
class EditEmbedding:
    """Builds fingerprints of ``walks`` bands, each with ``samples`` hex digits, one per sampled step."""

    walks: int = 8
    samples: int = 16
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a whole text, independently of other rows. Null is treated as an empty string."""

        def embed(texts: pa.Array) -> pa.Array:
            blocks = arrays.iter_blocks(
                [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
            )
            return pa.concat_arrays([self._embed(block) for block in blocks])

        return arrow_udf(embed, "string")(coalesce(text, lit("")))

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the fraction of matching fingerprint digits: 1 for identical texts, about 0.1 for unrelated ones."""
        num_digits = self.walks * self.samples

        def count_mismatches(start: int) -> Column:
            left, right = (
                conv(substring(side, start + 1, 8), 16, 10).cast("long")
                for side in (first, second)
            )
            diff = left.bitwiseXOR(right)
            # Adding 7 to a digit's low three bits sets its top bit unless they are all 0.
            return bit_count(
                (diff.bitwiseAND(0x77777777) + 0x77777777)
                .bitwiseOR(diff)
                .bitwiseAND(0x88888888)
            )

        return 1 - sum(map(count_mismatches, range(0, num_digits, 8))) / num_digits

    def bands(self, fingerprint: Column) -> Column:
        """Hash each walk's digits into an LSH band."""
        starts = range(1, self.walks * self.samples + 1, self.samples)
        return array(
            *(
                xxhash64(lit(start), substring(fingerprint, start, self.samples))
                for start in starts
            )
        )

    def _embed(self, block: pa.RecordBatch) -> pa.Array:
        """Embed all texts in a block together, sorted longest first so finished texts can be sliced off the end."""
        symbols, lengths = _encode_symbols(block)
        order = np.argsort(-lengths)
        positions = np.repeat(
            arrays.lengths_to_offsets(lengths + 1)[order, None], self.walks, axis=1
        )
        walk_offsets = np.broadcast_to(
            256 * np.arange(self.walks), positions.shape
        ).copy()
        digits = np.zeros((len(block), self.walks, self.samples), np.uint8)
        sampler = _ReservoirSampler(self.walks * self.samples, self.seed)
        step = 0
        while (active_walks := np.flatnonzero(symbols[positions] != _END)).size:
            num_active = active_walks[-1] // self.walks + 1
            positions = positions[:num_active]
            walk_offsets = walk_offsets[:num_active]
            for advance_bits in self._coins(step):
                current = symbols.take(positions)
                for slot, digit_lookup in sampler.due(step):
                    walk, sample = divmod(slot, self.samples)
                    np.copyto(
                        digits[:num_active, walk, sample],
                        digit_lookup[current[:, walk]],
                        where=current[:, walk] != _END,
                    )
                positions += advance_bits.take(walk_offsets + current)
                step += 1
        hex_chars = _HEX_DIGITS[digits[np.argsort(order)]]
        return arrays.to_binary_array(
            np.full(len(block), self.walks * self.samples), hex_chars
        ).cast(pa.string())

    def _coins(self, first_step: int) -> np.ndarray:
        """Generate the advance bit for each walk and symbol over a batch of steps. No walk passes the end marker."""
        num_words = self.walks * 256 // 64
        counters = np.arange(
            first_step * num_words,
            (first_step + _STEPS_AT_ONCE) * num_words,
            dtype=np.uint64,
        )
        advance_bits = np.unpackbits(
            arrays.splitmix64(counters + arrays.splitmix64(np.array([self.seed]))).view(
                np.uint8
            )
        )
        advance_bits[_END::256] = 0
        return advance_bits.reshape(_STEPS_AT_ONCE, -1)


class _ReservoirSampler:
    """A reservoir sampler shared by all texts: step ``n`` overwrites a slot with probability ``1 / (n + 1)``.

    Every step of a walk is therefore equally likely to appear in the fingerprint, regardless of text length, and walks
    of similar length are sampled at the same steps.
    """

    def __init__(self, slots: int, seed: int):
        self._salts = arrays.splitmix64(
            arrays.splitmix64(np.arange(slots)) + np.uint64(seed)
        )
        self._waiting = defaultdict(list, {0: list(range(slots))})

    def due(self, step: int) -> list[tuple[int, np.ndarray]]:
        """Return the slots to overwrite at ``step``, each with its symbol-to-digit lookup table."""
        return [
            (slot, self._take_over(slot, step)) for slot in self._waiting.pop(step, ())
        ]

    def _take_over(self, slot: int, step: int) -> np.ndarray:
        draws = arrays.splitmix64(
            np.arange(257 * step, 257 * (step + 1), dtype=np.uint64) + self._salts[slot]
        )
        self._waiting[(step + 1 << 64) // (int(draws[-1]) + 1)].append(slot)
        return draws.astype(np.uint8) & 15


def find_near_duplicates(
    docs_df: DataFrame,
    max_edits: int = 8,
    embedding: EditEmbedding = EditEmbedding(),
    edit_percent: int = 10,
) -> DataFrame:
    """Assign every input row, including duplicates, to a near-duplicate class.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``class_id`` and ``class_size``.

    Two texts are linked if they share a band and their edit distance is at most ``max_edits`` or ``edit_percent`` of
    the longer text's length, whichever is greater. Each class is a connected component, identified by its smallest id.
    Identical texts, including null and empty ones, always share a class, and links have no false positives. False
    negatives are possible, and become more likely as edits get denser and more evenly distributed.
    """
    if max_edits < 0 or not 0 <= edit_percent <= 100:
        raise ValueError("max_edits must be at least 0, and edit_percent from 0 to 100")
    texts_df = keyed_texts(docs_df)
    node = unhex(md5("text")).alias("node")
    fingerprint = embedding.fingerprint(col("text")).alias("fingerprint")
    ngram_bands = arrow_udf(_minhash_bands, "array<bigint>")("text").alias("gram_bands")
    fingerprints_df = settle(texts_df.select("key", node, fingerprint, ngram_bands))
    find_links = partial(
        _find_verified_links, max_edits=max_edits, edit_percent=edit_percent
    )
    components_df = materialize_and_clean_up(
        docs_df.sparkSession,
        lambda: _find_components(fingerprints_df, texts_df, embedding, find_links),
    )
    classes_df = with_component_stats(fingerprints_df.drop("gram_bands"), components_df)
    class_cols = col("first.doc_id").alias("class_id"), col("class_rows").alias(
        "class_size"
    )
    return classes_df.select(
        "key.doc_id", col("key.version").alias("text_hash"), "fingerprint", *class_cols
    )


def _find_components(
    fingerprints_df: DataFrame,
    texts: DataFrame,
    embedding: EditEmbedding,
    find_links: LinkFinder,
) -> DataFrame:
    """Bucket distinct texts by LSH band, fetch those that share a bucket, and group near duplicates into components."""
    bands = concat(embedding.bands(col("fingerprint")), "gram_bands").alias("bands")
    distinct_df = settle(
        fingerprints_df.groupBy("node", bands).agg(F.min("key").alias("key"))
    )
    bands_df = distinct_df.select("node", explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        count("*").alias("texts"), F.min(xxhash64("node")).alias("block")
    )
    members_df = settle(
        bands_df.join(settle(buckets_df.filter("texts > 1")), "band")
        .select("block", "node")
        .distinct()
    )
    candidate_keys_df = settle(distinct_df.join(members_df, "node", "left_semi"))
    release(distinct_df)

    candidates_df = fetch_texts(texts, candidate_keys_df)
    candidates_df = settle(
        candidates_df.select(
            "node", "text", "bands", octet_length("text").alias("bytes")
        )
    )
    return linked_components(members_df, candidates_df, find_links)


def _find_verified_links(
    tile: pa.Table, classes: UnionFind, max_edits: int, edit_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield verified links. A greedy alignment confirms most likely matches; the rest get a batched exact check."""
    texts, unverified = tile["text"].to_pylist(), []
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    for ngram_loss, other_row, row, limit in _find_candidate_pairs(
        texts, bands, classes, max_edits, edit_percent
    ):
        if (
            ngram_loss <= _LIKELY_LOSS
            and greedy_edit_distance(texts[row], texts[other_row]) <= limit
        ):
            yield other_row, row
        else:
            unverified.append((ngram_loss, other_row, row, limit))
    unverified.sort(reverse=True)
    while pairs := _pop_next_pairs(unverified, classes):
        within_limit = each_within_edits(
            [(texts[row], texts[other_row], limit) for other_row, row, limit in pairs]
        )
        for other_row, row, _ in compress(pairs, within_limit):
            if not classes.same(row, other_row):
                yield other_row, row


def _pop_next_pairs(
    unverified: list[_Candidate], classes: UnionFind
) -> list[tuple[int, int, int]]:
    """Pop the next batch of unconnected pairs, deferring any that the batch's likely matches would connect."""
    tentative_classes = classes.copy()
    pairs = []
    deferred = []
    while unverified and len(pairs) < _PAIRS_AT_ONCE:
        ngram_loss, other_row, row, limit = candidate = unverified.pop()
        if not tentative_classes.same(row, other_row):
            pairs.append((other_row, row, limit))
            if ngram_loss <= _LIKELY_LOSS:
                tentative_classes.join(other_row, row)
        elif not classes.same(row, other_row):
            deferred.append(candidate)
    unverified += reversed(deferred)
    return pairs


def _find_candidate_pairs(
    texts: list[str],
    bands: np.ndarray,
    classes: UnionFind,
    max_edits: int,
    edit_percent: int,
) -> Iterator[_Candidate]:
    """Yield the row pairs that share a band and may be within the edit limit.

    An edit changes only the n-grams that overlap it, so counting shared n-grams filters out most false positives. Each
    text's n-grams are set in a bitmap that all its candidates probe. Hash collisions can only increase the count.
    """
    num_bits = min(
        (_SLOTS_PER_GRAM * max(1, *map(len, texts))).bit_length(), _MAX_SLOT_BITS
    )
    get_hashes = cache(lambda row: _ngram_occurrence_hashes(texts[row], num_bits))
    bitmap = np.zeros(1 << num_bits, bool)
    bitmap_row = 0
    get_bigrams = cache(lambda row: _bigram_counts(texts[row]))
    for row, text in enumerate(texts):
        for other_row in np.flatnonzero(
            (bands[:row] == bands[row]).any(axis=1)
        ).tolist():
            min_len, max_len = sorted((len(text), len(texts[other_row])))
            limit = max(max_edits, max_len * edit_percent // 100)
            if max_len - min_len > limit or classes.same(row, other_row):
                continue
            if bitmap_row != row:
                bitmap[get_hashes(bitmap_row)], bitmap[get_hashes(row)], bitmap_row = (
                    False,
                    True,
                    row,
                )
            num_shared = int(np.count_nonzero(bitmap.take(get_hashes(other_row))))
            if (
                max_len - num_shared <= _SCREEN_GRAM_CHARS * limit
                and _passes_bigram_filter(
                    get_bigrams(row), get_bigrams(other_row), limit
                )
            ):
                yield (max_len - num_shared) / max(limit, 1), other_row, row, limit


def _bigram_counts(text: str) -> np.ndarray:
    """Count a text's character bigrams by hash bucket."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.bincount(
        (code_points[:-1] * 33 + code_points[1:]) % _PAIR_SLOTS, minlength=_PAIR_SLOTS
    ).astype(np.int32)


def _passes_bigram_filter(
    counts: np.ndarray, other_counts: np.ndarray, limit: int
) -> bool:
    """Return whether the bigram counts are consistent with at most ``limit`` edits.

    An edit removes at most two bigrams and adds at most two. This filters out pairs with a rewritten passage.
    """
    return np.abs(counts - other_counts).sum() <= 4 * limit


def _minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute each text's LSH bands, each of which combines several MinHash values of its character n-grams."""
    multipliers = (
        arrays.splitmix64(np.arange(_GRAM_BANDS * _GRAMS_PER_BAND)).astype(np.uint32)
        | 1
    )
    chunks = [np.zeros(0, np.uint64)]
    for block in arrays.iter_blocks(
        [pa.record_batch({"text": pc.utf8_rpad(texts, 1)})], "text", _GRAM_BLOCK_BYTES
    ):
        code_points, offsets = arrays.to_code_points(block["text"])
        hashes = _ngram_hashes(code_points, offsets, _BAND_GRAM_CHARS).astype(np.uint32)
        bands = np.zeros((_GRAM_BANDS, len(block)), np.uint64)
        for band_multipliers in multipliers.reshape(_GRAM_BANDS, -1).T:
            bands = arrays.splitmix64(bands) + np.stack(
                [
                    np.minimum.reduceat(hashes * m, offsets[:-1])
                    for m in band_multipliers
                ]
            )
        chunks.append(bands.T.ravel())
    return arrays.to_list_array(
        np.full(len(texts), _GRAM_BANDS), np.concatenate(chunks).view(np.int64)
    )


def _ngram_occurrence_hashes(text: str, num_bits: int) -> np.ndarray:
    """Hash each n-gram of a text to ``num_bits`` bits, including its occurrence number to distinguish repeats."""
    code_points = np.frombuffer(
        (text + "\0" * _SCREEN_GRAM_CHARS).encode("utf-32-le"), "<u4"
    )
    multiplier = np.uint32(_HASH_BASE >> 32)
    hashes = np.zeros(len(text), np.uint32)
    for offset in range(_SCREEN_GRAM_CHARS):
        hashes += code_points[offset : offset + len(text)]
        hashes *= multiplier
    hashes.sort()
    positions = np.arange(len(text), dtype=np.uint32)
    run_starts = positions.copy()
    run_starts[1:] *= hashes[1:] != hashes[:-1]
    return (
        (hashes + positions - np.maximum.accumulate(run_starts)) * multiplier
        >> 32 - num_bits
    ).astype(np.intp)


def _ngram_hashes(
    code_points: np.ndarray, text_offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each character, truncated at the end of its text."""
    pad_positions = np.repeat(text_offsets[1:], ngram_size)
    padded = np.insert(code_points.astype(np.uint64), pad_positions, 0)
    hashes = np.zeros(len(padded), np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_BASE
        hashes[: len(padded) - offset] += padded[offset:]
    return arrays.splitmix64(
        np.delete(hashes, pad_positions + np.arange(len(pad_positions)))
    )


def _encode_symbols(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts encoded as one byte per character, with an end marker after each text, and their lengths."""
    symbols, lengths = [], []
    for chunk in arrays.iter_blocks([block], "text"):
        code_points, offsets = arrays.to_code_points(chunk["text"])
        symbols.append(
            np.insert((code_points % _END).astype(np.uint8), offsets[1:], _END)
        )
        lengths.append(np.diff(offsets))
    return np.concatenate(symbols), np.concatenate(lengths)
