from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from oddspend import limits
from oddspend.operators.search.routing import compare_with_each_other
from oddspend.session import clone_session
from tests.building import make_points


def test_prunes_outlier_to_cluster_pairs_even_when_outliers_are_majority(spark):
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.normal(size=(2, 64)), 500, axis=0) + rng.normal(
        0, 0.05, (1_000, 64)
    )
    matrix = np.vstack([clustered, rng.normal(size=(1_200, 64))])
    points = make_points(
        clone_session(spark, {limits.UNPRUNED_PAIRS.setting: 0}), matrix
    )

    def count_pairs(left, right):
        yield pa.table({"pairs": [len(left) * len(right)]})

    pair_counts_df = compare_with_each_other(
        points, 0.3, "cosine", count_pairs, StructType().add("pairs", "long")
    )
    assert pair_counts_df.groupBy().sum().first()[0] < 0.55 * len(matrix) ** 2 / 2
