"""A persistent vector index: flat, inverted file (``ivf``), or compressed by product quantisation (``pq``).

An index consists of an entries table, which maps each id to a vector key, and a table of deduplicated vectors.
Each build has its own directory and replaces the previous build only once its manifest is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from fnmatch import fnmatch

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, length

from oddspend import limits
from oddspend.functions.matrices import from_matrix, to_matrix, vector_norms
from oddspend.functions.vectors import EMBEDDING, unpack_vector, vector_validation_error
from oddspend.operators.ordering import with_row_number
from oddspend.operators.relational import literal_table, require_columns
from oddspend.operators.search.distances import validate_metric, distance_to
from oddspend.operators.search.joins import knn_join, similarity_of, top_k_by_similarity
from oddspend.operators.search.kmeans import train_centres, with_cell, with_pq_code
from oddspend.operators.search.points import (
    DEFAULT_LISTED_IDS,
    VECTOR_KEY,
    Points,
    Queries,
    as_points,
    as_queries,
    build_points,
    infer_dimension,
    with_weight_and_ids,
)
from oddspend.session import run_concurrently
from oddspend.sources import files
from oddspend.sources.scratch import materialize, scratch_scope, wide_rows
from oddspend.sources.table import Table

INDEX_TYPES = ("flat", "ivf", "pq")

_CODES_PER_SUBVECTOR = 256


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building a vector index.

    ``dimension`` defaults to the most frequent one in the input. A cosine index stores each unit vector as its
    original components and their norm, which is lossless and, for floats, half the size of the normalised values.
    ``cells`` is the number of ``ivf`` cells; None scales it with the table size. ``pieces`` is the number of ``pq``
    subvectors, encoded as one byte each. A ``numbered`` index assigns each entry a consecutive zero-based
    ``slot``, which is also the fallback for a null id.
    """

    index_type: str = "flat"
    metric: str = "cosine"
    dimension: int | None = None
    id_column: str = "transaction_id"
    cells: int | None = 100
    pieces: int = 8
    numbered: bool = False
    listed_ids: int = DEFAULT_LISTED_IDS
    seed: int = 42

    def __post_init__(self):
        validate_metric(self.metric)
        if self.index_type not in INDEX_TYPES:
            raise ValueError(
                f"Unknown index type {self.index_type!r}; use 'flat', or 'ivf' or 'pq' to approximate"
            )
        if self.index_type == "pq" and (self.dimension or 0) % self.pieces:
            raise ValueError(
                f"A dimension of {self.dimension} cannot be cut into {self.pieces} equal pieces"
            )


class VectorIndex:
    """A nearest-neighbour index. Create one with :meth:`build`, or open an existing one with :meth:`load`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        build: str,
        settings: IndexSettings,
        is_trained: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.settings = settings
        self.is_trained = is_trained
        self._build, folder = build, f"{path}/{build}"
        self._saved_centres = Table(spark, f"{folder}/centres")
        self._entries = Table(spark, f"{folder}/entries")
        self._vectors = Table(
            spark,
            f"{folder}/vectors",
            partition_by=["cell"] * (settings.index_type == "ivf"),
        )
        self._rejected = Table(spark, f"{folder}/rejected")
        self._centres = None if settings.index_type == "flat" else self._load_centres()
        self._resident: Points | None = None

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index on the ``embedding`` column. Entries keep the other columns and are deduplicated."""
        settings = replace(
            settings, dimension=settings.dimension or infer_dimension(vectors)
        )
        index = cls(vectors.sparkSession, path, f"build-{uuid.uuid4().hex}", settings)
        index.append(vectors, batch="build")
        return index

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        manifests = _list_manifests(spark, path)
        if not manifests:
            raise FileNotFoundError(
                f"No vector index is saved in {path}; build it first"
            )
        manifest = files.read_json(spark, manifests[-1])
        return cls(
            spark,
            path,
            manifest["build"],
            IndexSettings(**manifest["settings"]),
            manifest["is_trained"],
        )

    def append(
        self, vectors: DataFrame, batch: str, order_by: str | None = None
    ) -> None:
        """Append valid vectors and quarantine invalid ones. Idempotent per ``batch``.

        Centroids are trained once, on the first batch with valid vectors. In a numbered index, new slots are
        ordered by ``order_by``, which must be a column of unique values and defaults to the id column.
        """
        settings = self.settings
        self._free_memory()
        require_columns(vectors, [settings.id_column, EMBEDDING])
        if not self._vectors.has(batch):
            with wide_rows(self.spark), scratch_scope(self.spark):
                valid_rows = self._take_in(vectors, batch)
                if settings.index_type != "flat" and not self._saved_centres.exists():
                    self._train(build_points(valid_rows, settings.id_column, listed=1))
                self._store(valid_rows, batch, order_by)
        if not self.is_trained:
            self._publish()

    def has_grown(self) -> bool:
        """Return whether any batch has been appended since the index was built."""
        return len(self._vectors.folders()) > 1

    def search(
        self, queries: DataFrame | Sequence[float], k: int = 10, probes: int = 10
    ) -> DataFrame:
        """Return the ``k`` nearest entries per valid query row, or for a single vector. ``probes`` applies to ``ivf``."""
        if not isinstance(queries, DataFrame):
            queries = literal_table(
                self.spark,
                [{EMBEDDING: self._fitting(queries)}],
                f"{EMBEDDING} array<double>",
            )
        corpus = (
            self._resident
            if self._resident and k <= self._resident.listed
            else self.points()
        )
        valid_queries = as_queries(queries, self.settings.dimension)
        return knn_join(
            valid_queries,
            corpus,
            k,
            self.settings.metric,
            None if corpus.centres is None else probes,
        )

    def keep_in_memory(self, max_k: int = DEFAULT_LISTED_IDS) -> bool:
        """Cache the index so that repeated searches for up to ``max_k`` neighbours avoid rereading it.

        Caching does not affect results. Returns whether the index was cached: one that exceeds
        ``spark.oddspend.residentBytes``, if set, is still searched from storage. Appending invalidates the cache.
        """
        self._free_memory()
        corpus = self.points().listing(max_k)
        vector_bytes = (
            col(EMBEDDING)["bytes"] if corpus.codebook is None else col(VECTOR_KEY)
        )
        (size_bytes,) = corpus.vectors.agg(
            F.sum(length(vector_bytes) + length(col("ids").cast("string")))
        ).first()
        if (
            should_cache := 0
            < (size_bytes or 0)
            <= limits.RESIDENT_BYTES.of(self.spark)
        ):
            self._resident = replace(corpus, vectors=corpus.vectors.persist())
        return should_cache

    def most_similar(
        self, vector: Sequence[float], k: int = 10, decimals: int = 6
    ) -> DataFrame:
        """Return the top ``k`` entries by cosine ``similarity`` to ``vector``, rounded to ``decimals``, in one scan."""
        corpus = self.points().listing(k)
        if corpus.codebook is not None:
            raise ValueError(
                "A compressed index has no exact similarities; use search instead"
            )
        similarity = F.round(
            similarity_of(distance_to(EMBEDDING, self._fitting(vector), "cosine")),
            decimals,
        )
        scored_vectors = corpus.vectors.select("ids", similarity.alias("similarity"))
        scored_ids = scored_vectors.select(
            explode("ids").alias(corpus.id_column), "similarity"
        )
        return top_k_by_similarity(scored_ids, k, corpus.id_column)

    def points(self) -> Points:
        """Return the index as a search corpus. A vector appended in several batches has one row per batch."""
        settings = self.settings
        return Points(
            members=self._entries.read(),
            vectors=self._vectors.read(),
            distinct=self._vectors.count(),
            id_column=settings.id_column,
            count=self._entries.count(),
            listed=settings.listed_ids,
            centres=self._centres[0] if settings.index_type == "ivf" else None,
            codebook=self._centres if settings.index_type == "pq" else None,
        )

    def align(self, vectors: DataFrame) -> Points:
        """Convert ``vectors`` to points of this index's dimension and, for ``ivf``, assign them to its cells."""
        points = as_points(vectors, self.settings.id_column, self.settings.dimension)
        if self.settings.index_type != "ivf":
            return points
        assigned_vectors = materialize(
            with_cell(points.vectors, self._centres[0], self.settings.metric)
        )
        return replace(points, vectors=assigned_vectors, centres=self._centres[0])

    def entries(self, *vector_columns: Column | str) -> DataFrame:
        """Return the entries joined with the given columns or expressions from their stored vectors."""
        points = self.points()
        vectors = points.vectors
        if self.settings.index_type != "pq":
            vectors = vectors.withColumn(
                EMBEDDING,
                unpack_vector(EMBEDDING, unit=self.settings.metric == "cosine"),
            )
        vector_attributes = vectors.select(VECTOR_KEY, *vector_columns).dropDuplicates(
            [VECTOR_KEY]
        )
        return points.spread(vector_attributes)

    def rejected(self) -> DataFrame:
        """Return the rows that were not indexed, with their rejection ``reason``."""
        return self._rejected.read()

    def _free_memory(self) -> None:
        if self._resident:
            self._resident.vectors.unpersist()
        self._resident = None

    def _fitting(self, vector: Sequence[float]) -> list[float]:
        values = np.array(vector, np.float64)
        if values.shape != (self.settings.dimension,) or not np.isfinite(values).all():
            raise ValueError(
                f"This index can be searched only with {self.settings.dimension} finite numbers"
            )
        return values.tolist()

    def _take_in(self, vectors: DataFrame, batch: str) -> Queries:
        """Write invalid rows to the rejected table and return the valid ones."""
        dimension = self.settings.dimension
        invalid_rows = vectors.withColumn(
            "reason", vector_validation_error(vectors, dimension)
        ).filter("reason is not null")
        valid_rows, _ = run_concurrently(
            self.spark,
            lambda: as_queries(vectors, dimension),
            lambda: self._rejected.add(invalid_rows, batch),
        )
        return valid_rows

    def _publish(self) -> None:
        self.is_trained = (
            self.settings.index_type == "flat" or self._saved_centres.exists()
        )
        manifests = _list_manifests(self.spark, self.path)
        manifest = {
            "version": (
                files.read_json(self.spark, manifests[-1])["version"] + 1
                if manifests
                else 1
            ),
            "build": self._build,
            "is_trained": self.is_trained,
            "settings": asdict(self.settings),
        }
        files.write_json(
            self.spark, f"{self.path}/manifest-{manifest['version']:06d}.json", manifest
        )

    def _train(self, points: Points) -> None:
        if not points.distinct:
            return
        settings, (num_subvectors, _, sub_dim) = self.settings, self._centres.shape
        num_centroids = (
            settings.cells if settings.index_type == "ivf" else _CODES_PER_SUBVECTOR
        )
        self._centres = train_centres(
            points,
            num_centroids,
            settings.seed,
            num_subvectors,
            unit=settings.metric == "cosine",
        )
        subvector_ids, centroid_ids = np.indices(self._centres.shape[:2]).reshape(2, -1)
        rows = pa.table(
            {
                "piece": subvector_ids,
                "number": centroid_ids,
                "centre": from_matrix(self._centres.reshape(-1, sub_dim)),
            }
        )
        self._saved_centres.replace(self.spark.createDataFrame(rows).coalesce(1))

    def _load_centres(self) -> np.ndarray:
        """Load the centroids for each subvector. An untrained index is empty and has one centroid at the origin."""
        num_subvectors = self.settings.pieces if self.settings.index_type == "pq" else 1
        sub_dim = self.settings.dimension // num_subvectors
        if not self._saved_centres.exists():
            return np.zeros((num_subvectors, 1, sub_dim))
        rows = (
            self._saved_centres.read()
            .toArrow()
            .sort_by([("piece", "ascending"), ("number", "ascending")])
        )
        return to_matrix(rows["centre"]).reshape(num_subvectors, -1, sub_dim)

    def _store(self, valid_rows: Queries, batch: str, order_by: str | None) -> None:
        settings = self.settings
        entries = valid_rows.members
        vectors = valid_rows.vectors
        is_compressed = settings.index_type == "pq"
        if is_compressed:
            codes = materialize(
                with_pq_code(vectors, self._centres, settings.metric, "code").drop(
                    EMBEDDING
                )
            )
            entries = valid_rows.spread(codes).withColumnRenamed("code", VECTOR_KEY)
            vectors = codes.select(col("code").alias(VECTOR_KEY)).distinct()

        entries = entries.distinct()
        if settings.numbered:
            entries = with_row_number(
                entries, [], [order_by or settings.id_column], "slot"
            )
            slot = col("slot") - 1 + self._entries.count()
            entry_id = coalesce(
                settings.id_column,
                slot.cast(entries.schema[settings.id_column].dataType),
            )
            entries = entries.withColumns({"slot": slot, settings.id_column: entry_id})
        entries = self._entries.add(entries, batch).read_batch(batch)

        vector_rows = with_weight_and_ids(
            vectors, entries, settings.id_column, settings.listed_ids
        )
        if settings.metric == "cosine" and not is_compressed:
            vector_rows = vector_rows.withColumn("input_norm", _vector_norm(EMBEDDING))
        if settings.index_type == "ivf":
            vector_rows = with_cell(vector_rows, self._centres[0], settings.metric)
        # Write the vectors last: this makes the batch searchable and marks it as committed.
        self._vectors.add(vector_rows, batch)


def _list_manifests(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/{name}"
        for name in files.list_names(spark, path)
        if fnmatch(name, "manifest-*.json")
    ]


def _vector_norm(packed_column: str) -> Column:
    @arrow_udf("double")
    def compute_norms(vectors: pa.Array) -> pa.Array:
        return pa.array(vector_norms(vectors))

    return compute_norms(packed_column)
