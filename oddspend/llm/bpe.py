"""Byte-pair encoding via a lookup table of distinct words, and decoding via a lookup table of token pieces.

Spark splits the texts into words, and each distinct word is tokenized once. The most frequent words are broadcast and
replaced in place by their frequency ranks, so a common word is never a shuffle key. The remaining words are joined to
the word table and reinserted by position. Both broadcast joins (word to rank, token id to piece) run on whole Arrow
arrays, which preserves element order within each text without having to explode and regroup.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    split,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from oddspend.llm import arrays
from oddspend.llm.arrays import Batches
from oddspend.llm.corpus import KEY_TYPE, keyed_texts, settle, unpack_documents
from oddspend.sources.scratch import release

# Limits on the broadcast: the number of words, and the size of each word in bytes.
FREQUENT_WORDS = 1 << 19
_FREQUENT_WORD_BYTES = 32

# Split points that no token can span: whitespace, and before a period or comma that follows a Latin letter.
_BEFORE_STOP = r"(?=[.,])(?<=[a-zA-Z\xDF-\xF6\xF8-\xFF])"
_CUTS_DROPPING_SPACE = rf"[\x20\x09-\x0D]+|{_BEFORE_STOP}"
_CUTS_KEEPING_SPACE = rf"(?=[\x20\x0A])(?<=[!-~\p{{L}}])|{_BEFORE_STOP}"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_WORDS = 1 << 20
_RARE_WORDS = f"key {KEY_TYPE}, place int, word string"
_PROBE = ("It's", ",", " say", " 12", " o'clock", ".", "\nYes", "...", "  no")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer's JSON ``definition``, its word-splitting regex (``cuts``) and the data needed to decode ids."""

    definition: str
    cuts: str
    pieces: dict[int, bytes]
    separator: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` if the tokenizer cannot be applied word by word."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())

        def tokenize(*texts: str) -> list[int]:
            return tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            ).ids

        spans_words = any(
            re.search(r"[\s.,]", added["content"]) or added["rstrip"]
            for added in config["added_tokens"]
        )
        if (
            config["model"]["type"] != "BPE"
            or spans_words
            or tokenize(*_PROBE) != tokenize("".join(_PROBE))
        ):
            raise ValueError(
                f"{path} is not a BPE tokenizer that encodes each word on its own"
            )
        split_pattern = (
            _CUTS_KEEPING_SPACE if tokenize(" \t\n\v\f\r") else _CUTS_DROPPING_SPACE
        )
        tokens = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
        if config["decoder"] is None:
            return cls(
                tokenizer.to_str(),
                split_pattern,
                {token_id: token.encode() for token_id, token in tokens.items()},
                b" ",
            )
        if config["decoder"]["type"] == "ByteLevel":
            return cls(
                tokenizer.to_str(),
                split_pattern,
                _decode_byte_level_tokens(tokens),
                b"",
            )
        raise ValueError(
            f"The decoder {config['decoder']['type']} of {path} is not supported"
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize every input row, including duplicates, returning ``doc_id``, the ``carry`` columns and ``token_ids``.

    The ids match the tokenizer's output for the whole text without added special tokens; a null or empty text yields
    no ids. ``frequent_words`` caps the broadcast size and never affects the result.

    Word arrays use several times their size in memory during transfer from the JVM to Python, so this lowers the
    session's Arrow batch size from 64 MB to 8 MB unless it has been set explicitly.
    """
    conf = docs_df.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, "8m"))
    texts_df = keyed_texts(docs_df, struct("doc_id", *carry).alias("document"))
    words = split("text", vocabulary.cuts)
    lookup_df = settle(
        _build_word_table(texts_df.select(explode(words).alias("word")), vocabulary)
    )
    is_frequent = _frequent_word_condition(lookup_df, frequent_words)
    frequent_table = (
        lookup_df.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    sc = docs_df.sparkSession.sparkContext
    words_bc, ids_bc = (
        sc.broadcast(frequent_table[name].combine_chunks()) for name in ("word", "ids")
    )

    split_df = texts_df.select("key", "document", words.alias("words"))
    rare_df = split_df.drop("document").mapInArrow(
        lambda batches: _extract_rare_words(batches, words_bc.value), _RARE_WORDS
    )
    rare_df = settle(
        rare_df.join(lookup_df.filter(~is_frequent), "word").select(
            "key", "place", "ids"
        )
    )
    release(lookup_df)
    rare_df = (
        rare_df.repartition("key")
        .groupBy("key")
        .agg(collect_set(struct("place", "ids")).alias("rare"))
    )

    ranks_df = split_df.mapInArrow(
        lambda batches: _encode_word_ranks(batches, words_bc.value),
        _extend_schema(split_df.drop("words"), "numbers binary"),
    )
    # Force a sort-merge join. Broadcasting a small rare-word table would put rank encoding, token id lookup and
    # decoding in one task, each with its own Python worker.
    encoded_df = ranks_df.join(rare_df.hint("merge"), "key", "left").mapInArrow(
        lambda batches: _ranks_to_token_ids(batches, ids_bc.value),
        _extend_schema(texts_df.select("document"), "token_ids array<int>"),
    )
    return unpack_documents(encoded_df, {"token_ids": col("token_ids")})


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``token_ids``, keeping special tokens.

    Unknown and null ids are skipped, and a null or empty array decodes to an empty string. The token pieces are
    broadcast, since their count is fixed by the tokenizer.
    """
    pieces = pa.table(
        {
            "id": pa.array(vocabulary.pieces, pa.int32()),
            "piece": list(vocabulary.pieces.values()),
        }
    )
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(pieces)
    separator = vocabulary.separator

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        with_ids = (
            batch.append_column("ids", pc.struct_field(batch["document"], "token_ids"))
            for batch in batches
        )
        for block in arrays.iter_blocks(with_ids, "ids"):
            indices = _lookup_indices(
                block["ids"], pieces_bc.value["id"].combine_chunks()
            )
            counts = arrays.segment_sums(
                indices >= 0, arrays.list_lengths(block["ids"])
            )
            matched_pieces = (
                pieces_bc.value["piece"].take(indices[indices >= 0]).combine_chunks()
            )
            texts = pc.binary_join(
                arrays.to_list_array(counts, matched_pieces), separator
            )
            yield pa.record_batch({"document": block["document"], "decoded": texts})

    packed_df = encoded_df.select(struct("*").alias("document"))
    decoded_df = packed_df.mapInArrow(
        decode_batches, _extend_schema(packed_df, "decoded binary")
    )
    return unpack_documents(
        decoded_df, {"decoded": make_valid_utf8(col("decoded").cast("string"))}
    )


def _build_word_table(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct word with its count and token ids."""
    definition_bc = words_df.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def encode_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = _get_tokenizer(definition_bc.value)
        for block in arrays.iter_blocks(batches, "word", 1 << 16):
            encoding = tokenizer.encode(
                block["word"].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(block)
            )
            yield block.append_column(
                "ids", arrays.to_list_array(counts, np.array(encoding.ids, np.int32))
            )

    return (
        words_df.groupBy("word")
        .count()
        .mapInArrow(encode_words, "word string, count bigint, ids array<int>")
    )


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> Tokenizer:
    """Return a tokenizer cached across a worker's tasks, since each discarded instance leaks a few megabytes."""
    return Tokenizer.from_str(definition)


def _frequent_word_condition(lookup_df: DataFrame, at_most: int) -> Column:
    """Build a predicate that selects up to ``at_most`` of the most frequent short words."""
    is_short = octet_length("word") <= _FREQUENT_WORD_BYTES
    # Log-scale histogram with eight buckets per doubling of the count, so there are at most 512 buckets.
    bucket = floor(8 * log2("count"))
    histogram = sorted(
        lookup_df.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(word_count for _, word_count in histogram)
    cutoff_bucket = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > at_most), -1
    )
    return is_short & (bucket > cutoff_bucket)


def _lookup_indices(lists: pa.ListArray, keys: pa.Array) -> np.ndarray:
    """Return the index of each list element in the unique ``keys``, or -1 if it is missing (a left hash join)."""
    return pc.index_in(lists.flatten(), keys).fill_null(-1).to_numpy()


def _extract_rare_words(
    batches: Batches, frequent_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_blocks(batches, "words", _BLOCK_WORDS):
        rare_idx = np.flatnonzero(_lookup_indices(block["words"], frequent_words) < 0)
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(block["words"]))
        row_idx = np.searchsorted(offsets, rare_idx, side="right") - 1
        positions = (rare_idx - offsets[row_idx]).astype(np.int32)
        words = block["words"].flatten().take(rare_idx)
        yield pa.record_batch(
            {"key": block["key"].take(row_idx), "place": positions, "word": words}
        )


def _encode_word_ranks(
    batches: Batches, frequent_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each text as varint word ranks, with 0 for a rare word. The result is about a third of the text's size."""
    for block in arrays.iter_blocks(batches, "words", _BLOCK_WORDS):
        shifted = (_lookup_indices(block["words"], frequent_words) + 1)[
            :, None
        ] >> np.arange(0, 28, 7, dtype=np.int32)
        byte_mask = shifted > 0
        byte_mask[:, 0] = True
        data = (shifted.astype(np.uint8) & 127 | (shifted > 127).view(np.uint8) << 7)[
            byte_mask
        ]
        sizes = arrays.segment_sums(
            byte_mask.sum(axis=1), arrays.list_lengths(block["words"])
        )
        yield block.drop_columns("words").append_column(
            "numbers", arrays.to_binary_array(sizes, data)
        )


def _decode_word_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_array(packed)
    ends = np.flatnonzero(data < 128) + 1
    widths = np.diff(ends, prepend=0)
    ranks = np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * arrays.element_positions(widths),
        ends - widths,
    )
    return ranks, np.searchsorted(ends, offsets, side="right")


def _ranks_to_token_ids(
    batches: Batches, frequent_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    """Map word ranks to token ids, inserting the token ids of rare words at their original positions."""
    for block in arrays.iter_blocks(batches, "numbers", 1 << 17):
        ranks, offsets = _decode_word_ranks(block["numbers"])
        matched_ids = frequent_ids.take(ranks[ranks > 0] - 1)
        positions, rare_ids = block["rare"].flatten().flatten()
        take_idx = np.cumsum(ranks > 0) - 1
        rare_idx = (
            np.repeat(offsets[:-1], arrays.list_lengths(block["rare"]))
            + positions.to_numpy()
        )
        take_idx[rare_idx] = len(matched_ids) + np.arange(len(rare_idx))
        ids_by_word = pa.concat_arrays(
            [matched_ids, rare_ids.cast(matched_ids.type)]
        ).take(take_idx)
        counts = arrays.segment_sums(arrays.list_lengths(ids_by_word), np.diff(offsets))
        yield pa.record_batch(
            {
                "document": block["document"],
                "token_ids": arrays.to_list_array(counts, ids_by_word.flatten()),
            }
        )


def _decode_byte_level_tokens(tokens: dict[int, str]) -> dict[int, bytes]:
    """Convert byte-level tokens to raw bytes. Printable bytes map to themselves; the rest use code points above 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    return {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token_id, token in tokens.items()
    }


def _extend_schema(rows: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(fields_ddl)]).toNullable()
