"""A persistent registry of model versions, with their metrics, parameters and artifact paths."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from oddspend.functions.times import utc_now
from oddspend.operators.relational import literal_table
from oddspend.operators.versions import best_versions, with_latest_flag, with_versions
from oddspend.sources import schemas
from oddspend.sources.table import Table


class ModelRegistry:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Table(spark, f"{path}/versions", schema=schemas.MODEL_VERSIONS)

    def start_from(self, registrations: DataFrame) -> ModelRegistry:
        """Overwrite the registry with ``registrations``, assigning a version number to each."""
        self._versions.replace(
            with_versions(registrations).select(
                *StructType.fromDDL(schemas.MODEL_VERSIONS).names
            )
        )
        return self

    def new_artifact_folder(self) -> str:
        """Return a unique path to save a model to before registering it, so no version references incomplete files."""
        return f"{self.path}/artifacts/{uuid.uuid4().hex}"

    def register(
        self,
        model_id: str,
        model_type: str,
        artifacts_path: str,
        metrics: Mapping[str, float] | None = None,
        parameters: Mapping[str, Any] | None = None,
        description: str | None = None,
        created_at: datetime | None = None,
    ) -> str:
        """Register the model's next version and return its label, such as ``v2``."""
        version_col = when(col("model_id") == model_id, col("version_no"))
        max_registration, max_version = (
            self._versions.read()
            .agg(F.max("registration_no"), F.max(version_col))
            .first()
        )
        version_no = (max_version or 0) + 1
        row = {
            "registration_no": (max_registration or 0) + 1,
            "model_id": model_id,
            "model_type": model_type,
            "created_at": created_at or utc_now(),
            "metrics": dict(metrics or {}),
            "parameters": {
                name: str(value) for name, value in (parameters or {}).items()
            },
            "artifacts_path": artifacts_path,
            "description": description,
            "version_no": version_no,
            "model_version": f"v{version_no}",
        }
        self._versions.add(literal_table(self.spark, [row], schemas.MODEL_VERSIONS))
        return row["model_version"]

    def versions(self, model_id: str | None = None) -> DataFrame:
        """Return all versions with an ``is_latest`` flag, optionally filtered by ``model_id``."""
        return with_latest_flag(
            self._versions.read() if model_id is None else self._of(model_id)
        )

    def models(self) -> DataFrame:
        return self._versions.read().select("model_id").distinct()

    def version(self, model_id: str, model_version: str) -> Row | None:
        return self._of(model_id).filter(col("model_version") == model_version).first()

    def latest(self, model_id: str) -> Row | None:
        return self._of(model_id).orderBy(desc("version_no")).first()

    def best(
        self, model_id: str, metric: str, higher_is_better: bool = True
    ) -> Row | None:
        return best_versions(self._of(model_id), {metric: higher_is_better}).first()

    def _of(self, model_id: str) -> DataFrame:
        return self._versions.read().filter(col("model_id") == model_id)
