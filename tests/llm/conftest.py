from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from oddspend.llm.line_dedup import SEGMENT_LINES
from oddspend.llm.linking import TILE_ITEMS
from oddspend.session import clone_session
from tests.sessions import TIGHT_LIMITS


@pytest.fixture(scope="session")
def divided_spark(spark) -> SparkSession:
    """Return a session with limits low enough that a group of a dozen rows is partitioned as billions would be."""
    overrides = {
        SEGMENT_LINES.setting: 8,
        TILE_ITEMS.setting: 4,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
    }
    return clone_session(spark, TIGHT_LIMITS | overrides)


@pytest.fixture(params=["spark", "divided_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder with the tokenizer files"
    )
