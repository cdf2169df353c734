"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

The join follows Pass-Join (Li, Deng, Wang and Feng 2011). Each line is indexed by ``max_edits + 1`` segments, so any
line within ``max_edits`` edits contains one of them unchanged, near its original position. Lines in the same length
band share segment boundaries, which avoids a probe for every possible length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from oddspend.limits import Limit
from oddspend.llm import arrays
from oddspend.llm.arrays import Batches
from oddspend.llm.corpus import (
    KEY_TYPE,
    WORD_PATTERN,
    keyed_documents,
    keyed_texts,
    let,
    indices_where,
    settle,
    unpack_documents,
)
from oddspend.llm.edit_distance import within_edit_distance
from oddspend.operators.relational import top_n_per_group
from oddspend.sources.scratch import materialize_and_clean_up, release

MAX_EDITS = 2
MIN_CHARS = 20
# Lines that share a segment are split across tasks in groups of roughly this size.
SEGMENT_LINES = Limit("spark.oddspend.segmentLines", 2048)

_BAND_CHARS = 16
_HASH_BASE = 0x9E3779B97F4A7C15
_LINES_SCHEMA = f"place struct<key: {KEY_TYPE}, line_no: int>, line bigint, check bigint, probes array<bigint>"


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from each document's ``text``, keeping all columns and adding two line counts.

    Lines are split on ``\\n`` and ordered by document id, then position. A line is removed if it equals any earlier
    line, retained or not, or if both have at least ``min_chars`` code points and are within ``max_edits`` edits.
    Lines without words are always kept and are not counted in ``n_lines`` or ``n_removed_lines``. Null text stays
    null, and duplicate rows are returned once.
    """
    output_cols = {name: col(name) for name in ("text", "n_lines", "n_removed_lines")}
    return unpack_documents(
        _remove_duplicate_lines(docs, max_edits, min_chars), output_cols
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like :func:`dedup_lines`, but omit the counts and drop documents that have no words left."""
    non_empty_docs = _remove_duplicate_lines(docs, max_edits, min_chars).filter(
        size("staying") > 0
    )
    return unpack_documents(non_empty_docs, {"text": col("text")})


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("The number of edits must be at least 0 and below min_chars")
    retained = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _retained_line_numbers(
            keyed_texts(docs), _SegmentScheme(max_edits, min_chars)
        ),
    )
    df = (
        keyed_documents(docs)
        .join(retained, "key", "left")
        .withColumn("staying", coalesce("staying", array()))
    )
    df = df.withColumn("lines", split(col("document.text").cast("string"), "\n"))
    df = df.withColumn(
        "blanks", indices_where(col("lines"), lambda line, _: ~line.rlike(WORD_PATTERN))
    )
    output_lines = transform(
        sort_array(concat("staying", "blanks")), lambda line_no: col("lines")[line_no]
    )
    n_lines = coalesce(array_size("lines") - array_size("blanks"), lit(0)).cast("long")
    counts = {"n_lines": n_lines, "n_removed_lines": n_lines - size("staying")}
    return df.withColumns({"text": array_join(output_lines, "\n"), **counts})


def _retained_line_numbers(texts: DataFrame, scheme: _SegmentScheme) -> DataFrame:
    """Return, per document, the numbers of the lines that do not duplicate an earlier line."""
    lines_by_hash = texts.mapInArrow(scheme.lines, _LINES_SCHEMA).groupBy(
        "line", "check"
    )
    line_probes = settle(
        lines_by_hash.agg(
            F.min("place").alias("place"), first("probes").alias("probes")
        )
    )
    distinct_lines = settle(line_probes.select("line", "place"))
    matches = settle(_find_segment_matches(line_probes, scheme.max_edits))
    release(line_probes)
    retained = distinct_lines.join(
        _find_near_duplicate_lines(distinct_lines, matches, texts, scheme.max_edits),
        "place",
        "left_anti",
    )
    return retained.groupBy("place.key").agg(
        collect_list("place.line_no").alias("staying")
    )


def _find_segment_matches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the probes of indexed segments that are probed more than once, with the probe count as ``crowd``."""
    probes = lines.select("line", posexplode("probes").alias("number", "segment"))
    probes = probes.select(
        "line", "segment", (col("number") <= max_edits).alias("indexed")
    )
    segment_stats = probes.groupBy("segment").agg(
        count("*").alias("crowd"), F.max("indexed").alias("in_index")
    )
    return probes.join(
        settle(segment_stats.filter("crowd > 1 and in_index").drop("in_index")),
        "segment",
    )


def _find_near_duplicate_lines(
    distinct_lines: DataFrame, matches: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of the distinct lines that are within ``max_edits`` of an earlier line."""
    contents = settle(
        _fetch_line_contents(distinct_lines.join(matches, "line", "left_semi"), texts)
    )
    candidates = settle(matches.join(contents.drop("content"), "line").drop("line"))
    index = candidates.filter("indexed")

    # Most lines in a large near-duplicate cluster match its earliest line and need no further comparisons.
    earliest = top_n_per_group(index, ["segment"], ["place"])
    duplicates = settle(
        _verify_candidates(candidates, earliest, ["segment"], contents, max_edits)
    )
    unmatched = candidates.join(duplicates, "place", "left_anti")
    tiled = _assign_tiles(unmatched, own="row", every="column"), _assign_tiles(
        index, own="column", every="row"
    )
    return duplicates.unionByName(
        _verify_candidates(*tiled, ["segment", "row", "column"], contents, max_edits)
    )


def _fetch_line_contents(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each candidate's text, length and sketch. Only lines that share a segment are shuffled individually."""
    requests = candidates.groupBy("place.key").agg(
        collect_list(struct("line", "place")).alias("wanted")
    )

    def attach_content(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda request: request.withField(
                "content", lines[request["place"]["line_no"]]
            ),
        )

    requested_texts = texts.join(requests, "key").dropDuplicates(["key"])
    contents = requested_texts.select(
        inline_outer(let(split("text", "\n"), attach_content))
    )
    return contents.withColumns(
        {
            "length": F.length("content"),
            "sketch": arrow_udf(_bigram_sketch, "bigint")("content"),
        }
    )


def _assign_tiles(candidates: DataFrame, own: str, every: str) -> DataFrame:
    """Salt each line on the ``own`` axis of its segment's task grid and replicate it along the ``every`` axis.

    Most segments have a 1x1 grid.
    """
    grid_size = ceil(col("crowd") / SEGMENT_LINES.of(candidates.sparkSession))
    salted = candidates.withColumn(own, pmod(xxhash64("place"), grid_size))
    return salted.withColumn(every, explode(sequence(lit(0), grid_size - 1)))


def _verify_candidates(
    probes: DataFrame,
    index: DataFrame,
    join_keys: list[str],
    contents: DataFrame,
    max_edits: int,
) -> DataFrame:
    """Return the positions of the probe lines that join to an earlier indexed line within ``max_edits``."""

    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return pa.array(
            [within_edit_distance(line, other, max_edits) for line, other in pairs],
            pa.bool_(),
        )

    other = col("other")
    candidates = probes.join(
        index.select(*join_keys, struct("place", "length", "sketch").alias("other")),
        join_keys,
    ).filter(
        (bit_count(col("sketch").bitwiseXOR(other["sketch"])) <= 4 * max_edits)
        & (F.abs(col("length") - other["length"]) <= max_edits)
        & (other["place"] < col("place"))
    )
    line_texts = contents.select("place", "content")
    pairs = candidates.select("place", other["place"].alias("earlier")).distinct()
    pairs = pairs.join(line_texts.toDF("earlier", "earlier_content"), "earlier").join(
        line_texts, "place"
    )
    return pairs.filter(
        arrow_udf(is_near_duplicate, "boolean")("content", "earlier_content")
    ).select("place")


def _bigram_sketch(lines: pa.Array) -> pa.Array:
    """Compute a 64-bit sketch per line. Each character bigram flips one bit, so an edit changes at most four."""
    code_points, offsets = arrays.to_code_points(lines)
    bit_masks = np.uint64(1) << (
        arrays.splitmix64(code_points[:-1].astype(np.uint64) << 32 | code_points[1:])
        & 63
    )
    prefix_xor = np.bitwise_xor.accumulate(
        np.concatenate([np.zeros(1, np.uint64), bit_masks])
    )
    return pa.array(
        (prefix_xor[offsets[1:] - 1] ^ prefix_xor[offsets[:-1]]).view(np.int64)
    )


@dataclass(frozen=True)
class _SegmentScheme:
    """Defines how lines are split into Pass-Join segments."""

    max_edits: int
    min_chars: int

    def lines(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the position, two 64-bit digest halves and probes of each line that contains a word."""
        for block in arrays.iter_blocks(batches, "text"):
            line_lists = pc.split_pattern(block["text"], "\n")
            counts = arrays.list_lengths(line_lists)
            lines = line_lists.flatten()
            non_blank_indices = np.flatnonzero(
                pc.match_substring_regex(lines, WORD_PATTERN[:-1]).to_numpy(
                    zero_copy_only=False
                )
            )
            lines = lines.take(non_blank_indices)
            digests = b"".join(
                map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist())
            )
            halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
            positions = arrays.to_struct_array(
                key=block["key"].take(arrays.parent_indices(counts)[non_blank_indices]),
                line_no=arrays.element_positions(counts)[non_blank_indices].astype(
                    np.int32
                ),
            )
            probes = self._probes(*arrays.to_code_points(lines))
            yield pa.record_batch(
                {
                    "place": positions,
                    "line": halves[:, 0],
                    "check": halves[:, 1],
                    "probes": probes,
                }
            )

    def _probes(self, code_points: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Hash each line's own segments, followed by its substrings that could be a segment of a near-duplicate.

        Some segment ``i`` is unchanged and preceded by at most ``i`` edits, so it is shifted by at most ``i``.
        """
        n_segments = self.max_edits + 1
        band_radius = -(-self.max_edits // _BAND_CHARS)
        probe_specs = [
            (band_offset, segment, shift)
            for band_offset in range(-band_radius, band_radius + 1)
            for segment in range(n_segments)
            for shift in range(-segment, segment + 1)
        ]
        band_offset, segment, shift = np.array(
            sorted(probe_specs, key=lambda spec: spec[::2] != (0, 0))
        ).T
        length = np.diff(offsets)[:, None]
        band_start = (
            length - (length - self.min_chars) % _BAND_CHARS + band_offset * _BAND_CHARS
        )
        start, stop = (
            band_start * segment // n_segments + shift,
            band_start * (segment + 1) // n_segments + shift,
        )
        band_in_range = (band_start <= length + self.max_edits) & (
            band_start + _BAND_CHARS > length - self.max_edits
        )
        is_valid = (
            band_in_range
            & (np.minimum(band_start, length) >= self.min_chars)
            & (stop <= length)
        )

        start, stop = (
            (offsets[:-1, None] + boundary)[is_valid] for boundary in (start, stop)
        )
        hashes = _substring_hashes(code_points, start, stop) + arrays.splitmix64(
            (band_start * n_segments + segment)[is_valid]
        )
        return arrays.to_list_array(is_valid.sum(axis=1), hashes.view(np.int64))


def _substring_hashes(
    code_points: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes from prefix sums. A collision only adds a candidate that verification rejects."""
    powers, inverses = (
        np.cumprod(np.full(len(code_points), factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(code_points * powers)]
    )
    return (prefix_sums[stop] - prefix_sums[start]) * inverses[start]
