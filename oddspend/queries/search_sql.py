"""DuckDB SQL equivalents of the queries in :mod:`oddspend.queries.search`."""

from oddspend.queries.inputs_sql import (
    HISTORY_CTE,
    NEW_VECTORS_CTE,
    POINTS_CTE,
    IS_VALID_EMBEDDING,
    cosine_distance_sql,
    hashed_texts,
    neighbor_scores_cte,
)

_NORM = "sqrt(list_dot_product(vector, vector))"

EMBED_DESCRIPTIONS = f"""
WITH {HISTORY_CTE}, {hashed_texts("hashed", "history")}
SELECT id AS transaction_id, coalesce(element_no, -1) AS element_no, coalesce(weight, 0) AS weight
FROM hashed_texts LEFT JOIN hashed_elements USING (words)"""

REATTACH_EMBEDDINGS = f"""
WITH {HISTORY_CTE}, stored AS (SELECT DISTINCT transaction_id, embedding::DOUBLE[] AS vector FROM txn_vectors)
SELECT transaction_id,
       CASE WHEN s.transaction_id IS NULL THEN 'no_vector' WHEN h.transaction_id IS NULL THEN 'no_transaction'
            ELSE 'attached' END AS link,
       description, len(vector)::INTEGER AS dimension,
       CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            THEN sqrt(list_sum(list_transform(vector, lambda x: x * x))) END AS vector_norm
FROM history h FULL JOIN stored s USING (transaction_id)"""

EMBEDDING_PROFILE = """
WITH shaped AS (
    SELECT list_transform(embedding, lambda x: coalesce(x::DOUBLE + 0, 'NaN')) AS vector
    FROM txn_vectors WHERE len(embedding) = 384),
shape AS (
    SELECT count(*) AS vector_count, (SELECT count(*) FROM txn_vectors) - count(*) AS misshapen_count,
           count(*) FILTER (list_min(vector) = 0 AND list_max(vector) = 0) AS zero_vectors_count,
           count(DISTINCT vector) AS unique_vectors_count
    FROM shaped),
elements AS (SELECT unnest(vector) AS x FROM shaped),
spread AS (
    SELECT min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_pop(x) AS std
    FROM elements WHERE isfinite(x))
SELECT vector_count, misshapen_count, EXISTS (FROM elements WHERE isnan(x)) AS has_nan,
       EXISTS (FROM elements WHERE isinf(x)) AS has_inf, spread.*, zero_vectors_count, unique_vectors_count,
       vector_count - unique_vectors_count AS duplicate_vectors_count
FROM shape, spread"""

BUILD_VECTOR_INDEX = f"""
WITH {POINTS_CTE},
outcomes AS (
    SELECT DISTINCT transaction_id,
           CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 384 THEN 'wrong_dimension'
                WHEN {IS_VALID_EMBEDDING} THEN 'indexed' ELSE 'not_finite' END AS outcome
    FROM txn_vectors),
stored AS (
    SELECT id AS transaction_id, {_NORM} AS input_norm, (input_norm > 0)::DOUBLE AS stored_norm,
           coalesce(list_min(vector) / nullif(input_norm, 0), 0) AS min_element,
           coalesce(list_max(vector) / nullif(input_norm, 0), 0) AS max_element
    FROM points)
SELECT * FROM outcomes LEFT JOIN stored USING (transaction_id)"""

APPEND_TO_INDEX = f"""
WITH {POINTS_CTE}, {NEW_VECTORS_CTE},
entries AS (
    SELECT id AS given_id, NULL AS arrival_no, vector FROM points
    UNION ALL SELECT transaction_id, id, vector FROM new_vectors)
SELECT row_number() OVER (ORDER BY arrival_no NULLS FIRST, given_id) - 1 AS slot,
       coalesce(given_id, slot::VARCHAR) AS vector_id, arrival_no, ({_NORM} > 0)::DOUBLE AS stored_norm,
       coalesce(list_max(vector) / nullif({_NORM}, 0), 0) AS max_element
FROM entries"""

KNN_COSINE = f"""
WITH {POINTS_CTE}, {neighbor_scores_cte()}
SELECT id AS transaction_id, neighbor_rank, neighbor_id, 1 - distance AS similarity FROM neighbors"""

KNN_EXCLUDING_SELF = f"""
WITH usual AS (
    SELECT len(embedding) AS size FROM embeddings WHERE size > 0 GROUP BY size ORDER BY count(*) DESC, size LIMIT 1),
points AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings, usual
    WHERE len(embedding) = size AND len(list_filter(embedding, lambda x: isfinite(x))) = size)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbor_id)::INTEGER AS neighbor_rank,
       neighbor_id, 1 - distance AS similarity
FROM (SELECT a.vec_id, b.vec_id AS neighbor_id, {cosine_distance_sql("a.vector", "b.vector")} AS distance
      FROM points a JOIN points b ON a.vec_id <> b.vec_id)
QUALIFY neighbor_rank <= 10"""

KNN_L2 = f"""
WITH {POINTS_CTE}, {NEW_VECTORS_CTE}
SELECT arrival_no,
       row_number() OVER (PARTITION BY arrival_no ORDER BY round(squared_distance, 9), neighbor_id)::INTEGER
           AS neighbor_rank,
       neighbor_id, squared_distance
FROM (SELECT q.id AS arrival_no, p.id AS neighbor_id, list_distance(q.vector, p.vector) ** 2 AS squared_distance
      FROM new_vectors q, points p)
QUALIFY neighbor_rank <= 10"""

SEARCH_ONE = f"""
WITH {HISTORY_CTE}, {POINTS_CTE}, {NEW_VECTORS_CTE},
one AS (FROM new_vectors WHERE {_NORM} > 0 ORDER BY id LIMIT 1), {neighbor_scores_cte("one")}
SELECT neighbor_rank, neighbor_id AS transaction_id, 1 - distance AS similarity, customer_id, description, is_fraud
FROM neighbors LEFT JOIN history ON history.transaction_id = neighbor_id"""

RADIUS_PAIRS = f"""
WITH {POINTS_CTE}, piles AS (SELECT vector, min(id) AS name, count(*) AS size FROM points GROUP BY vector)
SELECT * EXCLUDE (distance), 1 - distance AS similarity
FROM (SELECT a.name AS left_id, b.name AS right_id, a.size AS left_count, b.size AS right_count,
             {cosine_distance_sql("a.vector", "b.vector")} AS distance
      FROM piles a JOIN piles b ON a.name <= b.name)
WHERE distance <= 0.3"""

SEARCH_INDEX_BY_TEXT = f"""
WITH {HISTORY_CTE}, typed AS (SELECT '' AS transaction_id, 'Weekly basket from the market, CARD ABSENT' AS description),
{hashed_texts("indexed", "history")}, {hashed_texts("wanted", "typed")}
SELECT row_number() OVER (ORDER BY similarity DESC, transaction_id)::INTEGER AS neighbor_rank, transaction_id,
       similarity, customer_id, description, is_fraud
FROM (SELECT i.id AS transaction_id, round(1 - {cosine_distance_sql("i.vector", "w.vector")}, 6) AS similarity
      FROM indexed i, wanted w) JOIN history USING (transaction_id)
QUALIFY neighbor_rank <= 10"""
