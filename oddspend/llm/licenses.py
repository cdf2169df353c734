"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors over word unigrams and
bigrams. IDF is computed from the templates, so a file's own match does not depend on the other files.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from oddspend.llm.corpus import keyed_texts, let, indices_where, settle
from oddspend.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from oddspend.operators.relational import (
    join_lookup,
    top_n_per_group,
    literal_table,
    require_columns,
)

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"

_BLANK_LINE_PATTERN = r"\n[\s#/*;-]*\n"
_TERM_PATTERN = r"\d+(?:\.\d+)?|[\p{L}\d]+"
_SHORT_WORD_CHARS = 5
_STOP_WORDS = frozenset(
    "a and any are as at be by for if in is it not of or that the this to was with".split()
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
    cues: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``origin`` per input row, including duplicates.

    Every sentence, line and paragraph in a file, plus the full text of each license file, is compared with the
    ``(license, wording)`` templates. The best match at or above ``threshold`` is selected, with ties broken by name,
    but any license ranks above a bare "All rights reserved". The origin is then ``notice`` or ``license_file``. An
    unmatched file has origin ``inherited`` if its directory or an ancestor contains a recognized license file, and
    ``inherited_from`` is the nearest one's path; otherwise its origin is ``none``. Paths use forward slashes. A file
    with a null path neither inherits nor propagates a license.

    By default, only passages that provably cannot reach the threshold are skipped. Pass a regex as ``cues`` to use a
    custom prefilter instead.
    """
    require_columns(files, ["path"])
    texts = keyed_texts(files, col("path").cast("string"))
    texts = texts.select(struct("key", "path").alias("file"), "text")
    if cues is None:
        postings = (
            _build_inverted_index(files.sparkSession, templates)
            .select("term", inline("postings"))
            .collect()
        )
        pattern = _build_prefilter_pattern(postings, threshold)
        passages = _extract_passages(
            texts, lambda passage: lower(passage).rlike(pattern)
        )
        passages = passages.filter(
            _can_reach_threshold(col("wording"), postings, threshold)
        )
    else:
        passages = _extract_passages(texts, lambda passage: passage.rlike(cues))
    direct_matches = settle(
        _find_best_matches(passages.distinct(), templates, threshold)
    )
    file_dirs = settle(
        texts.select("file", _parent_directories(col("file.path")).alias("directory"))
    )

    is_license_file = col("file.path").rlike(LICENSE_FILE_PATTERN)
    inherited = struct("license", "similarity", col("file.path").alias("path")).alias(
        "inherited"
    )
    dir_licenses = direct_matches.filter(is_license_file).withColumn(
        "ancestor", _parent_directories(col("file.path"))
    )
    dir_licenses = top_n_per_group(
        dir_licenses, ["ancestor"], [*_match_sort_order(), "file.path"]
    ).select("ancestor", inherited)
    # Expand ancestors per directory rather than per file, so the cost does not grow with a directory's file count.
    directories = file_dirs.select("directory").dropna().distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    ancestor_licenses = join_lookup(ancestors, dir_licenses, ["ancestor"], "inner")
    nearest_licenses = ancestor_licenses.groupBy("directory").agg(
        max_by("inherited", "depth").alias("inherited")
    )

    has_direct_match = isnotnull("license")
    origin = when(has_direct_match & is_license_file, "license_file").when(
        has_direct_match, "notice"
    )
    return (
        join_lookup(file_dirs, nearest_licenses, ["directory"])
        .join(direct_matches, "file", "left")
        .select(
            "file.key.doc_id",
            "file.path",
            coalesce("license", "inherited.license").alias("license"),
            coalesce("similarity", "inherited.similarity").alias("similarity"),
            origin.when(isnotnull("inherited"), "inherited")
            .otherwise("none")
            .alias("origin"),
            when(~has_direct_match, col("inherited.path")).alias("inherited_from"),
        )
    )


def _can_reach_threshold(
    text: Column, postings: Sequence[Row], threshold: float
) -> Column:
    """Check whether an upper bound on the passage's cosine similarity reaches ``threshold``.

    Out-of-vocabulary terms have the highest IDF, so the squared cosine is at most the in-vocabulary fraction of the
    sum of squared term frequencies.
    """
    vocabulary = sorted({posting.term for posting in postings})
    min_fraction = max(threshold - 1e-6, 0.0) ** 2

    def add_term(acc: Column, entry: Column) -> Column:
        return acc + entry["frequency"] * entry["frequency"] * (
            entry["term"].isin(vocabulary).cast("int") - min_fraction
        )

    return aggregate(_term_frequencies(text), lit(0.0), add_term) >= 0


def _build_prefilter_pattern(postings: Sequence[Row], threshold: float) -> str:
    """Build a regex that matches the lowercased text of every passage that reaches ``threshold``.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to shared terms. Keywords are
    therefore picked from each template until its remaining terms cannot reach the threshold. Terms common in ordinary
    text are picked last.
    """
    vectors, keywords = defaultdict(dict), set()
    for posting in postings:
        vectors[posting.template][posting.term] = posting.share**2
    for _, squares in sorted(vectors.items()):
        while uncovered := {
            term: square
            for term, square in squares.items()
            if keywords.isdisjoint([term, *term.split()])
        }:
            # Similarities are rounded to six decimal places before being compared with the threshold.
            if math.sqrt(sum(uncovered.values())) < threshold - 1e-6:
                break
            coverage = Counter()
            for term, square in sorted(uncovered.items()):
                coverage.update(dict.fromkeys([term, *term.split()], square))
            keywords.add(
                min(
                    coverage,
                    key=lambda keyword: (
                        _estimate_keyword_frequency(keyword),
                        -coverage[keyword],
                    ),
                )
            )

    def to_regex(keyword: str) -> str:
        words = keyword.split()
        return r"[^\p{L}\d]*".join(map(re.escape, words)) + (
            r"(?!\d)" if words[-1][0].isdigit() else r"(?!\p{L})"
        )

    # Group keywords by first character so that only a few alternatives are tried at each word.
    groups = groupby(sorted(map(to_regex, keywords)), key=lambda regex: regex[0])
    branches = (
        f"{first_char}(?:{'|'.join(regex[1:] for regex in group)})"
        for first_char, group in groups
    )
    return r"(?<!\p{L})(?:" + "|".join(branches) + ")"


def _estimate_keyword_frequency(keyword: str) -> int:
    """Estimate how common a keyword is in ordinary text. This heuristic only affects performance."""
    if _STOP_WORDS.issuperset(keyword.split()):
        return 3
    return 1 if " " in keyword else 2 if len(keyword) <= _SHORT_WORD_CHARS else 0


def _extract_passages(
    texts: DataFrame, has_keyword: Callable[[Column], Column]
) -> DataFrame:
    text = col("text")
    is_license_file = col("file.path").rlike(LICENSE_FILE_PATTERN)
    parts = concat(
        *(
            split(text, delimiter)
            for delimiter in (r"\n|\. ", r"\n", _BLANK_LINE_PATTERN)
        )
    )
    full_text = when(is_license_file, array(text)).otherwise(array())
    passages = array_distinct(concat(F.filter(parts, has_keyword), full_text))
    candidates = texts.filter(is_license_file | has_keyword(text))
    return candidates.select(
        "file", posexplode_outer(passages).alias("passage", "wording")
    )


def _find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Find each file's best-matching license by joining its passage terms to the templates' inverted index."""
    terms = passages.select(
        "file", "passage", inline_outer(_term_frequencies(col("wording")))
    )
    index = broadcast(_build_inverted_index(passages.sparkSession, templates))
    weight = col("frequency") * coalesce(
        "rarity", lit(1 + math.log(1 + len(templates)))
    )
    # Add a posting for the passage itself to each term, so the same aggregation also yields its squared norm.
    self_posting = struct(
        lit(-1).alias("template"),
        lit(None).cast("string").alias("license"),
        weight.alias("share"),
    )
    postings = array_append(coalesce("postings", array()), self_posting)
    products = terms.join(index, "term", "left").select(
        "file", "passage", weight.alias("weight"), inline(postings)
    )
    dot_products = products.groupBy("file", "passage", "template", "license").agg(
        expr("sum(weight * share) as product")
    )

    norm = sqrt(
        F.max(when(col("template") < 0, col("product"))).over(
            Window.partitionBy("file", "passage")
        )
    )
    scored = dot_products.withColumn("similarity", F.round(col("product") / norm, 6))
    matches = scored.filter((col("template") >= 0) & (col("similarity") >= threshold))
    return top_n_per_group(matches, ["file"], _match_sort_order()).select(
        "file", "license", "similarity"
    )


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each term's IDF (``rarity``) and its L2-normalized weight (``share``) in every template containing it."""
    rows = [
        {"template": i, "license": name, "wording": text}
        for i, (name, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        spark, rows, "template int, license string, wording string"
    ).coalesce(1)
    terms = templates_df.select(
        "template", "license", inline(_term_frequencies(col("wording")))
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    weighted = terms.withColumn("rarity", idf).withColumn(
        "weight", col("frequency") * col("rarity")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    postings = collect_list(struct("template", "license", "share")).alias("postings")
    return (
        weighted.withColumn("share", col("weight") / norm)
        .groupBy("term", "rarity")
        .agg(postings)
    )


def _term_frequencies(text: Column) -> Column:
    """Return a passage's distinct unigrams and bigrams with their sublinear term frequency, ``1 + log(count)``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_terms(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                count = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    terms[end].alias("term"), (1 + log(count)).alias("frequency")
                )

            return transform(run_ends, encode_run)

        return let(
            indices_where(terms, lambda term, i: ~term.eqNullSafe(get(terms, i + 1))),
            encode_runs,
        )

    return let(
        let(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0), add_bigrams),
        count_terms,
    )


def _match_sort_order() -> list[Column]:
    return [col("license") == ALL_RIGHTS_RESERVED, desc("similarity"), col("license")]


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path."""
    return F.filter(
        split(regexp_extract(path, "(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )
