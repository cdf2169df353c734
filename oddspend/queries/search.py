"""Queries for embeddings, vector indexes and nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    inline_outer,
    lit,
    when,
)

from oddspend.functions.text import clean_text
from oddspend.functions.vectors import (
    DEFAULT_DIMENSION,
    EMBEDDING,
    all_finite,
    all_zero,
    nonzero_elements,
    norm,
    pack_vector,
    unpack_vector,
)
from oddspend.operators import embedding
from oddspend.operators.relational import join_lookup, filter_by_batch_keys
from oddspend.operators.search.distances import distance_between
from oddspend.operators.search.joins import (
    knn_join,
    most_similar,
    radius_join,
    similarity_of,
)
from oddspend.operators.search.kmeans import partition_into_cells
from oddspend.operators.search.points import (
    as_points,
    infer_dimension,
    filter_valid_vectors,
)
from oddspend.operators.search.recall import recall_by_probes
from oddspend.queries.inputs import (
    COSINE_INDEX,
    history,
    load_history,
    load_new_and_stored_vectors,
    resolve_output_dir,
    save_embeddings,
    save_numbered_index,
    save_text_index,
    stop_words,
    load_stored_points,
    table,
)
from oddspend.sources.embeddings import EmbeddingStore
from oddspend.sources.sentence_models import load_configured_model
from oddspend.sources.vector_index import IndexSettings, VectorIndex

CELLS = 100
PROBES = 10
PROBE_COUNTS = (1, 2, 5, 10, 20, 100)


def embed_descriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: embedding.Encoder = embedding.HashingEncoder(),
) -> DataFrame:
    """Save description embeddings and return one row per non-zero element. Zero vectors get ``element_no`` -1."""
    vectors_df = save_embeddings(spark, data_dir, encoder, output_dir)
    elements = inline_outer(nonzero_elements(vectors_df)).alias("element_no", "weight")
    return vectors_df.select("transaction_id", elements).fillna(
        {"element_no": -1, "weight": 0.0}
    )


def embed_with_sentence_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_model: Callable[[], embedding.SentenceModel] | None = None,
) -> DataFrame:
    """Save and return embeddings from the given model, defaulting to the ONNX model in the session config."""
    return save_embeddings(
        spark,
        data_dir,
        embedding.ModelEncoder(load_model or load_configured_model(spark)),
        output_dir,
    )


def reattach_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save transactions and embeddings separately, then join them and flag unmatched rows on either side."""
    store = EmbeddingStore(spark, resolve_output_dir(spark, output_dir))
    store.save_rows(history(spark, data_dir))
    store.save_vectors(
        table(spark, data_dir, "txn_vectors").dropDuplicates(["transaction_id"])
    )
    vector = col(EMBEDDING)
    dimension = array_size(EMBEDDING)
    vector_norm = when((dimension > 0) & all_finite(vector), norm(vector)).alias(
        "vector_norm"
    )
    return store.reconcile().select(
        "transaction_id",
        "link",
        "description",
        dimension.alias("dimension"),
        vector_norm,
    )


def embedding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored embeddings before indexing: shape, invalid values, summary statistics and duplicates."""
    return embedding.embedding_profile(table(spark, data_dir, "txn_vectors"))


def build_vector_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cosine index and return statistics for indexed vectors and rejection reasons for the rest."""
    path = f"{resolve_output_dir(spark, output_dir)}/index"
    VectorIndex.build(table(spark, data_dir, "txn_vectors"), path, COSINE_INDEX)
    index = VectorIndex.load(spark, path)
    stored_vector = col(EMBEDDING)
    indexed_df = index.entries(
        lit("indexed").alias("outcome"),
        "input_norm",
        norm(stored_vector).alias("stored_norm"),
        array_min(stored_vector).alias("min_element"),
        array_max(stored_vector).alias("max_element"),
    )
    rejected_df = (
        index.rejected()
        .select("transaction_id", col("reason").alias("outcome"))
        .distinct()
    )
    return indexed_df.unionByName(rejected_df, allowMissingColumns=True)


def append_to_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the inbox vectors to a saved cosine index in arrival order and return all index entries."""
    path = save_numbered_index(
        spark, data_dir, f"{resolve_output_dir(spark, output_dir)}/index"
    )
    VectorIndex.load(spark, path).append(
        table(spark, data_dir, "inbox_vectors"), "inbox", order_by="arrival_no"
    )
    stat_columns = [
        norm(col(EMBEDDING)).alias("stored_norm"),
        array_max(EMBEDDING).alias("max_element"),
    ]
    entries_df = (
        VectorIndex.load(spark, path)
        .entries(*stat_columns)
        .withColumnRenamed("transaction_id", "vector_id")
    )
    return entries_df.select(
        "slot", "vector_id", "arrival_no", "stored_norm", "max_element"
    )


def train_cell_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an IVF index on the stored vectors, append the inbox vectors and return the cell assignments."""

    def load_with_origin(table_name: str, origin: str, id_column: str) -> DataFrame:
        vector_id = col(id_column).cast("string").alias("vector_id")
        return table(spark, data_dir, table_name).select(
            lit(origin).alias("origin"), vector_id, EMBEDDING
        )

    path = f"{resolve_output_dir(spark, output_dir)}/index"
    settings = IndexSettings(
        "ivf", "squared_l2", DEFAULT_DIMENSION, id_column="vector_id", cells=CELLS
    )
    VectorIndex.build(
        load_with_origin("txn_vectors", "stored", "transaction_id"), path, settings
    )
    index = VectorIndex.load(spark, path)
    index.append(load_with_origin("inbox_vectors", "added", "arrival_no"), "inbox")
    return index.entries("cell", col("centre_distance").alias("squared_distance"))


def knn_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored transaction's ten exact nearest neighbours by cosine similarity, including itself."""
    points = load_stored_points(spark, data_dir)
    return _distance_to_similarity(knn_join(points, points))


def knn_excluding_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's ten nearest neighbours, excluding itself. The dimension is inferred from the data."""
    vectors_df = table(spark, data_dir, "embeddings")
    points = as_points(vectors_df, "vec_id", infer_dimension(vectors_df))
    return _distance_to_similarity(knn_join(points, points, exclude_self=True))


def knn_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inbox vector's ten nearest stored vectors using exact Euclidean search."""
    neighbors_df = knn_join(
        *load_new_and_stored_vectors(spark, data_dir), metric="squared_l2"
    )
    return neighbors_df.drop("transaction_id").withColumnRenamed(
        "distance", "squared_distance"
    )


def knn_ivf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`knn_l2` by probing only the 10 nearest of 100 IVF cells."""
    queries, corpus = load_new_and_stored_vectors(spark, data_dir)
    neighbors_df = knn_join(
        queries,
        partition_into_cells(corpus, CELLS, "squared_l2"),
        metric="squared_l2",
        probes=PROBES,
    )
    return neighbors_df.drop("transaction_id").withColumnRenamed(
        "distance", "squared_distance"
    )


def knn_pq(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate :func:`knn_l2` with a PQ index (8 bytes per vector), adding exact distances for comparison."""
    corpus_df = table(spark, data_dir, "txn_vectors")
    queries_df = table(spark, data_dir, "inbox_vectors").select("arrival_no", EMBEDDING)
    path = f"{resolve_output_dir(spark, output_dir)}/index"
    VectorIndex.build(
        corpus_df, path, IndexSettings("pq", "squared_l2", DEFAULT_DIMENSION)
    )
    neighbors_df = (
        VectorIndex.load(spark, path)
        .search(queries_df)
        .withColumnRenamed("distance", "approx_distance")
    )

    packed_queries_df = filter_valid_vectors(queries_df).withColumn(
        EMBEDDING, pack_vector(EMBEDDING)
    )
    originals_df = (
        filter_valid_vectors(corpus_df)
        .select("transaction_id", pack_vector(EMBEDDING))
        .toDF("neighbor_id", "original")
    )
    pairs = join_lookup(
        neighbors_df, originals_df.dropDuplicates(["neighbor_id"]), ["neighbor_id"]
    ).join(packed_queries_df, "arrival_no")
    return pairs.select(
        *neighbors_df.columns,
        distance_between(EMBEDDING, "original", "squared_l2").alias("squared_distance"),
    )


def ann_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost at each IVF probe count, to help tune the number of probes."""
    queries, corpus = load_new_and_stored_vectors(spark, data_dir)
    return recall_by_probes(
        queries, partition_into_cells(corpus, CELLS, "squared_l2"), PROBE_COUNTS
    )


def search_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details of the ten stored transactions most similar to the first valid, non-zero inbox vector."""
    candidates_df = filter_valid_vectors(
        table(spark, data_dir, "inbox_vectors")
    ).filter(~all_zero(col(EMBEDDING)))
    query_row = candidates_df.orderBy("arrival_no").first()
    vector, k = (query_row[EMBEDDING], 10) if query_row else ([], 0)
    return _join_transaction_details(
        most_similar(table(spark, data_dir, "txn_vectors"), vector, k), data_dir
    )


def search_index_by_text(
    spark: SparkSession,
    data_dir: str,
    wanted: str | Sequence[float] = "Weekly basket from the market, CARD ABSENT",
    index_path: str | None = None,
) -> DataFrame:
    """Return details of the ten historical transactions most similar to the query text or vector ``wanted``.

    Searches the saved index of historical descriptions, which is built first unless ``index_path`` is given.
    """
    index = VectorIndex.load(
        spark,
        index_path or save_text_index(spark, data_dir, resolve_output_dir(spark, None)),
    )
    if isinstance(wanted, str):
        cleaned_query = clean_text(lit(wanted), stop_words(spark, data_dir)).alias(
            "cleaned_description"
        )
        (wanted,) = (
            embedding.embed_text(spark.range(0, 1, 1, 1).select(cleaned_query))
            .select(unpack_vector(EMBEDDING))
            .first()
        )
    return _join_transaction_details(index.most_similar(wanted), data_dir)


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction similarity graph: all pairs of deduplicated vectors within cosine distance 0.3."""
    return _distance_to_similarity(
        radius_join(load_stored_points(spark, data_dir, listed=1), 0.3)
    )


def _distance_to_similarity(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("similarity", similarity_of(col("distance"))).drop(
        "distance"
    )


def _join_transaction_details(found: DataFrame, data_dir: str) -> DataFrame:
    history_df = load_history(
        found.sparkSession, data_dir, "customer_id", "description", "is_fraud"
    )
    details_df = filter_by_batch_keys(history_df, found, ["transaction_id"]).distinct()
    return found.join(details_df, "transaction_id", "left").select(
        *found.columns, *details_df.columns[1:]
    )
