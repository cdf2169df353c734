from __future__ import annotations

import re
import sys
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col, lit, struct

from oddspend.functions import draws, matrices, times, vectors
from oddspend.functions.privacy import mask
from oddspend.functions.text import clean_text, english_stop_words
from tests.building import make_df


def evaluate(spark, data_type: str, values: list, column_fn) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_clean_text_removes_stop_words_and_preserves_order_and_duplicates(spark):
    cases = {
        "Refund to #42 CAFÉ-Nord": "refund caf nord",
        "pay  PAY\npay": "pay pay pay",
        "I'm gonna; we'll wannabe": "gon na wannabe",
        "支付 123": "",
        None: "",
    }
    actual = evaluate(
        spark,
        "string",
        list(cases),
        lambda text: clean_text(text, english_stop_words()),
    )
    assert actual == list(cases.values())


def test_clean_text_can_keep_digits_and_does_not_truncate(spark):
    texts = ["Gate 7b, cannot2 cannot", "word " * 50_000 + "END"]
    actual = evaluate(
        spark, "string", texts, lambda text: clean_text(text, keep_digits=True)
    )
    assert actual == ["gate 7b cannot2 can not", "word " * 50_000 + "end"]


def test_clean_text_follows_unicode_lowercasing(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"a{character}b" for character in characters)
    assert evaluate(spark, "string", [text], clean_text)[0].split() == re.findall(
        "[a-z]+", text.lower()
    )


def test_masking_counts_code_points(spark):
    cases = {
        "123456789": "*****6789",
        "1234": "****",
        "": "",
        None: None,
        "a😀b😀c😀": "**b😀c😀",
    }
    assert evaluate(spark, "string", list(cases), mask) == list(cases.values())


def test_parses_only_valid_timestamps(any_spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-3-10 2:30:0": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:00\n",
                None,
            ]
        ),
    }
    assert evaluate(any_spark, "string", list(cases), times.parse_moment) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("form", "good", "bad"),
    [
        ("%d/%m/%Y", "3/1/2025", "3/1/2025 and more"),
        ("%Y%m%d", "20250103", "20250230"),
        ("%d %b %Y, %I:%M %p", "3 Jan 2025, 9:05 PM", "3 Jan 2025, 13:05 PM"),
        ("%Y-%m-%dT%H:%M:%S.%f", "2025-01-03T09:05:00.25", "2025-01-03 09:05:00.25"),
    ],
)
def test_timestamp_validation_supports_custom_formats(spark, form, good, bad):
    actual = evaluate(
        spark,
        "string",
        [good, bad, None],
        lambda text: times.is_valid_timestamp(text, form),
    )
    assert actual == [True, False, False]


def test_timestamp_arithmetic_ignores_session_time_zone(tight_spark):
    start = datetime(2024, 3, 10, 1, 30)
    end = datetime(2024, 3, 10, 3, 30, 0, 36)

    def build_time_fields(timestamp):
        hours = times.hours_between(times.moment(start), timestamp)
        return struct(
            hours, times.epoch_seconds(timestamp), times.hour_start(timestamp)
        )

    (actual,) = evaluate(tight_spark, "timestamp_ntz", [end], build_time_fields)
    assert tuple(actual) == (2.00000001, 1_710_041_400, datetime(2024, 3, 10, 3))


def test_zero_vector_normalizes_to_zero_and_has_cosine_distance_one(spark):
    input_vectors = [[3.0, 4.0], [0.0, 0.0], None]
    other = lit([4.0, 3.0])
    assert evaluate(spark, "array<float>", input_vectors, vectors.unit_length) == [
        [0.6, 0.8],
        [0.0, 0.0],
        None,
    ]
    actual = evaluate(
        spark,
        "array<float>",
        input_vectors,
        lambda vector: vectors.cosine_distance(vector, other),
    )
    assert actual == [pytest.approx(0.04), 1.0, None]


def test_random_samples_match_distributions_and_are_uncorrelated(spark):
    columns = [
        draws.uniform(1, "a", "id"),
        draws.uniform(1, "b", "id"),
        draws.normal(1, "c", "id"),
    ]
    uniform_a, uniform_b, normal = np.array(
        spark.range(20_000).select(*columns).collect()
    ).T
    assert np.histogram(uniform_a, 10, (0, 1))[0] == pytest.approx(
        [2_000] * 10, rel=0.1
    )
    assert abs(np.corrcoef(uniform_a, uniform_b)[0, 1]) < 0.03
    assert (normal.mean(), normal.std()) == pytest.approx((0, 1), abs=0.03)


@given(
    arrays(
        st.sampled_from([np.float32, np.float64]),
        array_shapes(min_dims=2, max_dims=2),
        elements=st.one_of(st.just(0.0), st.floats(-1e6, 1e6, width=32)),
    )
)
def test_pack_round_trip_is_lossless(matrix):
    rows, cols = np.nonzero(matrix)
    sparse = matrices.sparse_vectors(
        matrix.shape, rows, cols, matrix[rows, cols].astype(float)
    )
    packed_arrays = [matrices.pack(matrices.from_matrix(matrix)), matrices.pack(sparse)]
    for packed in packed_arrays:
        assert np.array_equal(matrices.to_matrix(packed), matrix)
        assert np.array_equal(matrices.to_matrix(packed[-1:]), matrix[-1:])
    assert np.array_equal(
        matrices.to_matrix(pa.chunked_array(packed_arrays)), np.vstack([matrix, matrix])
    )
