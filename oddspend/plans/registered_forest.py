"""Train and register an isolation forest, and score with its latest version."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddspend.operators.detectors.forest import (
    ForestSettings,
    fit_on_points,
    load_forest,
    save_forest,
    score_with_forest,
)
from oddspend.operators.search.points import as_points, filter_valid_vectors
from oddspend.sources.model_registry import ModelRegistry


def train_and_register(
    vectors: DataFrame,
    dimension: int,
    registry: ModelRegistry,
    model_id: str,
    settings: ForestSettings = ForestSettings(),
) -> str:
    """Fit an isolation forest on embeddings, register it with its threshold, and return the new model version."""
    forest, _ = fit_on_points(
        as_points(vectors, dimension=dimension, listed=1), settings
    )
    artifact_dir = registry.new_artifact_folder()
    save_forest(registry.spark, forest, artifact_dir)
    parameters = {
        **asdict(settings),
        "dimension": dimension,
        "threshold": forest.threshold,
    }
    return registry.register(
        model_id, "anomaly_detection", artifact_dir, {}, parameters, "Isolation forest"
    )


def score_with_latest(
    vectors: DataFrame, registry: ModelRegistry, model_id: str
) -> DataFrame:
    """Score rows with a valid embedding using the latest model, adding its ``model_version`` and ``threshold``."""
    latest_version = registry.latest(model_id)
    if latest_version is None:
        raise LookupError(f"No version of {model_id!r} is registered")
    forest = load_forest(registry.spark, latest_version.artifacts_path)
    scored = score_with_forest(
        filter_valid_vectors(vectors, int(latest_version.parameters["dimension"])),
        forest,
    )
    model_columns = {
        "model_version": lit(latest_version.model_version),
        "threshold": lit(forest.threshold).cast("double"),
    }
    return scored.withColumns(model_columns)
