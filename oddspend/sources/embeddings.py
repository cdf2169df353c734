"""Store rows and their embeddings in separate tables so that each can be read independently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from oddspend.functions.vectors import EMBEDDING
from oddspend.operators.relational import require_columns
from oddspend.sources.table import Table

log = logging.getLogger(__name__)


class EmbeddingStore:
    """A ``rows`` table and a ``vectors`` side table, joined on ``id_column`` rather than by position."""

    def __init__(
        self, spark: SparkSession, path: str, id_column: str = "transaction_id"
    ):
        self.id_column = id_column
        self.rows = Table(spark, f"{path}/rows")
        self.vectors = Table(spark, f"{path}/vectors")

    def save_rows(self, df: DataFrame) -> None:
        require_columns(df, [self.id_column])
        self.rows.replace(df.drop(EMBEDDING))

    def save_vectors(self, df: DataFrame) -> None:
        require_columns(df, [self.id_column, EMBEDDING])
        self.vectors.replace(df.select(self.id_column, EMBEDDING))

    def load(self) -> DataFrame:
        """Return the rows left-joined to their embeddings, or just the rows if no vectors were saved."""
        if not self.vectors.exists():
            log.warning(
                "No vectors are saved in %s; giving the rows alone", self.vectors.path
            )
            return self.rows.read()
        return self.rows.read().join(self.vectors.read(), self.id_column, "left")

    def reconcile(self) -> DataFrame:
        """Full outer join the tables, adding a ``link`` status of ``attached``, ``no_vector`` or ``no_transaction``."""
        if not self.vectors.exists():
            return self.load().withColumn("link", lit("no_vector"))
        rows = self.rows.read().withColumn("_has_row", lit(True))
        joined = rows.join(
            self.vectors.read().withColumn("_has_vector", lit(True)),
            self.id_column,
            "full",
        )
        link_status = when(isnull("_has_row"), "no_transaction").when(
            isnull("_has_vector"), "no_vector"
        )
        return joined.withColumn("link", link_status.otherwise("attached")).drop(
            "_has_row", "_has_vector"
        )
