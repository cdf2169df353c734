from __future__ import annotations

import random
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from oddspend.llm import fingerprints
from oddspend.llm.edit_distance import each_within_edits, greedy_edit_distance
from oddspend.llm.fingerprints import EditEmbedding, find_near_duplicates
from oddspend.llm.linking import UnionFind
from oddspend.session import clone_session
from tests.comparing import collect_as_dict
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    edit_distance,
    add_typos,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_shuffle_write_bytes

EMBEDDING = EditEmbedding()


def compute_similarities(spark, pairs) -> list[float]:
    df = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "other"
    )
    hashed_df = df.select(
        "doc_id",
        *(EMBEDDING.fingerprint(col(name)).alias(name) for name in ("text", "other")),
    )
    rows = sorted(
        hashed_df.withColumn(
            "likeness", EMBEDDING.likeness(col("text"), col("other"))
        ).collect()
    )
    assert all(
        row.likeness == mean(a == b for a, b in zip(row.text, row.other, strict=True))
        for row in rows
    )
    return [row.likeness for row in rows]


def test_fingerprint_is_independent_of_other_rows(spark, divided_spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 1 + 9 * seed) for seed in range(90))]
    results = [
        collect_as_dict(
            docs_df.withColumn("print", EMBEDDING.fingerprint(col("text"))),
            "text",
            "print",
        )
        for docs_df in (
            corpus(spark, texts).coalesce(1),
            corpus(divided_spark, texts[::-1]),
        )
    ]
    assert results[0] == results[1]
    assert results[0][None] == results[0][""]
    assert len(set(results[0].values())) == len(texts) - 1


def test_similarity_tolerates_shift_and_decreases_with_fraction_changed(spark):
    texts = [prose(seed, 300) for seed in range(40)]
    others = [prose(seed, 300) for seed in range(40, 80)]
    assert (
        mean(compute_similarities(spark, [(text, f"x{text}") for text in texts])) > 0.9
    )
    half_changed = [
        (text, text[: len(text) // 2] + other[: len(text) // 2])
        for text, other in zip(texts, others)
    ]
    assert all(
        0.35 < similarity < 0.75
        for similarity in compute_similarities(spark, half_changed)
    )
    assert max(compute_similarities(spark, zip(texts, others))) < 0.3


def test_suffix_of_very_long_text_affects_similarity(spark):
    prefix = prose(1, 24_000)
    (similarity,) = compute_similarities(
        spark, [(prefix + prose(2, 6_000), prefix + prose(3, 6_000))]
    )
    assert 0.65 < similarity < 0.95


@pytest.mark.parametrize("percent", [0, 10])
def test_finds_near_duplicates_with_high_recall_and_no_false_positives(
    either_spark, percent
):
    rng = random.Random(2)
    originals = [prose(seed, 400) for seed in range(60)]
    near_duplicates = [add_typos(text, rng.randint(1, 8), rng) for text in originals]
    over_threshold = [
        text + "#" * (20 + len(text) * percent // (100 - percent)) for text in originals
    ]
    first_doc_variants = [add_typos(originals[0], 1, rng) for _ in range(20)]
    docs_df = corpus(
        either_spark, originals + near_duplicates + over_threshold + first_doc_variants
    )
    class_ids = collect_as_dict(
        find_near_duplicates(docs_df, edit_percent=percent), "doc_id", "class_id"
    )
    assert mean(class_ids[60 + doc_id] == doc_id for doc_id in range(60)) >= 0.9
    assert all(class_ids[doc_id] == doc_id for doc_id in [*range(60), *range(120, 180)])
    assert {class_ids[doc_id] for doc_id in range(180, 200)} == {0}


def test_edit_threshold_scales_with_text_length(spark):
    # Synthetic data: every 40th word of each copy is deliberately replaced.
    originals = [prose(seed, 100 + 150 * seed) for seed in range(20)]
    copies = [
        " ".join(
            "typo" if i % 40 == 9 else word for i, word in enumerate(text.split(" "))
        )
        for text in originals
    ]
    first, second = (prose(seed, 300)[:900] for seed in (20, 21))
    boundary_cases = [first, first + "#" * 100, second, second + "#" * 101]
    class_ids = collect_as_dict(
        find_near_duplicates(corpus(spark, originals + copies + boundary_cases)),
        "doc_id",
        "class_id",
    )
    assert class_ids == dict(enumerate([*range(20), *range(20), 40, 40, 42, 43]))


def test_greedy_edit_distance_is_upper_bound():
    rng = random.Random(4)
    for seed in range(300):
        text = prose(seed, seed % 12) * rng.randint(1, 2)
        copy = add_typos(text[rng.randrange(9) :], rng.randrange(9), rng)
        assert min(
            greedy_edit_distance(text, copy), greedy_edit_distance(copy, text)
        ) >= edit_distance(text, copy)


def test_groups_exact_duplicates_despite_nulls_duplicate_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(1)),
        (4, prose(2)),
        (None, prose(3)),
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", "class_id", "class_size")
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 3),
        (3, 3, 3),
        (4, 3, 3),
        (4, 4, 1),
        (None, None, 1),
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []


def test_shuffles_only_texts_sharing_an_lsh_band(spark):
    # Use synthetic texts of random letters so that shuffle compression cannot shrink them.
    texts = [
        "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=12_000))
        for seed in range(120)
    ]
    docs_df = corpus(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        [*texts, f"x{texts[0]}"],
    )
    bytes_before = get_shuffle_write_bytes(spark)
    class_sizes = collect_as_dict(find_near_duplicates(docs_df), "doc_id", "class_size")
    assert get_shuffle_write_bytes(spark) - bytes_before < 0.6 * sum(map(len, texts))
    assert sorted(class_sizes.values()) == [1] * 119 + [2, 2]


def test_batched_edit_distance_check_uses_per_pair_threshold():
    # Synthetic texts with injected typos. The tiny alphabets allow many possible alignments.
    rng, pairs, expected = random.Random(5), [], []
    for length in (0, 1, 7, 127, 128, 129, 260) * 3:
        text = "".join(rng.choices(rng.choice(["ab", "a\0", "aé𝄞"]), k=length))
        copy = add_typos(f"{text}b", rng.randrange(1 + length // 4), rng)
        distance = edit_distance(text, copy)
        for threshold in (0, max(distance - 1, 0), distance, distance + 1, 300):
            pairs.append((text, copy, threshold))
            expected.append(distance <= threshold)
    assert each_within_edits(pairs) == expected


def test_non_matching_candidate_pairs_are_verified_in_batches(monkeypatch):
    def spy_each_within_edits(pairs):
        batch_sizes.append(len(pairs))
        return each_within_edits(pairs)

    monkeypatch.setattr(fingerprints, "each_within_edits", spy_each_within_edits)
    text, batch_sizes = prose(1, 600)[:1_800], []
    tile = pa.table(
        {
            "text": [text[offset:] + text[:offset] for offset in range(0, 1_800, 150)],
            "bands": [[1]] * 12,
        }
    )
    assert (
        list(
            fingerprints._find_verified_links(
                tile, UnionFind(range(12)), max_edits=8, edit_percent=10
            )
        )
        == []
    )
    assert sum(batch_sizes) == 66 and len(batch_sizes) < 12
