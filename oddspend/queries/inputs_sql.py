"""DuckDB common table expressions shared by the SQL query modules.

They favour clarity and correctness over performance: neighbour search is a brute-force comparison of all pairs.
"""

HISTORY_CTE = """
booked AS (SELECT DISTINCT * FROM txn_history),
history AS (SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM booked)"""

NEW_TRANSACTIONS_CTE = """
new_transactions AS (
    SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM txn_inbox
    WHERE transaction_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY transaction_id))"""

PARSED_TXN_DATE = r"""CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
    THEN try_strptime(txn_date, '%Y-%m-%d %H:%M:%S') END"""

RULE_CHECKS_CTE = f"""
rule_checks AS (
    SELECT *, unnest([
        {{'place': 1, 'rule': 'id_not_null', 'fails': transaction_id IS NULL, 'checked': transaction_id}},
        {{'place': 2, 'rule': 'id_unique', 'fails': arrival_no > first_no, 'checked': transaction_id}},
        {{'place': 3, 'rule': 'amount_range', 'checked': NULL,
          'fails': NOT isnan(amount) AND amount NOT BETWEEN 0 AND 1000000}},
        {{'place': 4, 'rule': 'description_not_null', 'fails': description IS NULL, 'checked': description}},
        {{'place': 5, 'rule': 'description_length', 'checked': description,
          'fails': length(description) NOT BETWEEN 5 AND 1000}},
        {{'place': 6, 'rule': 'date_format', 'fails': {PARSED_TXN_DATE} IS NULL, 'checked': txn_date}}
    ], recursive := true)
    FROM (SELECT *, min(arrival_no) OVER (PARTITION BY transaction_id) AS first_no FROM txn_inbox))"""

IS_VALID_EMBEDDING = (
    "len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384"
)

POINTS_CTE = f"""
points AS (SELECT DISTINCT transaction_id AS id, embedding::DOUBLE[] AS vector FROM txn_vectors WHERE {IS_VALID_EMBEDDING})"""

NEW_VECTORS_CTE = f"""
new_vectors AS (
    SELECT arrival_no AS id, transaction_id, embedding::DOUBLE[] AS vector FROM inbox_vectors WHERE {IS_VALID_EMBEDDING})"""

ZSCORE = "round((amount - mean) / CASE WHEN deviation = 0 THEN 1 ELSE deviation END, 6)"

MEAN_DISTANCE = "round(avg(round(distance * 1e9)) / 1000) / 1e6"


def profiles_cte(source_table: str) -> str:
    return f"""
profiles AS (
    SELECT customer_id, avg(amount) AS mean,
           CASE WHEN count(amount) < 2 THEN NULL WHEN min(amount) = max(amount) THEN 0
                ELSE stddev_samp(amount) END AS deviation
    FROM {source_table} GROUP BY customer_id)"""


def tokenize_sql(text_expr: str, token_chars: str = "a-z") -> str:
    return f"""list_filter(
        flatten(list_transform(
            regexp_extract_all(lower(replace(coalesce({text_expr}, ''), 'İ', 'i ')), '[{token_chars}]+'),
            lambda w: CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
                           THEN [w[:3], w[4:]] ELSE [w] END)),
        lambda w: NOT list_contains(dropped, w))"""


STOP_WORDS_SUBQUERY = "(SELECT coalesce(list(word), []) AS dropped FROM stop_words)"


def hashed_texts(name: str, source_table: str) -> str:
    """Build feature-hashing CTEs: ``<name>_elements`` (non-zero weights) and ``<name>`` (unit vectors by ID)."""
    return f"""
{name}_texts AS (SELECT transaction_id AS id, {tokenize_sql("description")} AS words FROM {source_table}, {STOP_WORDS_SUBQUERY}),
{name}_elements AS (
    SELECT words, element_no, total / sqrt(sum(total * total) OVER (PARTITION BY words)) AS weight
    FROM (SELECT words, (('0x' || md5(word)[:8])::BIGINT % 384)::INTEGER AS element_no,
                 sum(CASE WHEN md5(word)[9] > '7' THEN -1 ELSE 1 END)::DOUBLE AS total
          FROM (SELECT words, unnest(words) AS word FROM (SELECT DISTINCT words FROM {name}_texts))
          GROUP BY ALL HAVING total <> 0)),
{name}_vectors AS (
    SELECT words, list(coalesce(weight, 0) ORDER BY element_no) AS vector
    FROM (SELECT DISTINCT words FROM {name}_texts) CROSS JOIN range(384) AS slots(element_no)
    LEFT JOIN {name}_elements USING (words, element_no) GROUP BY words),
{name} AS (SELECT id, vector FROM {name}_texts JOIN {name}_vectors USING (words))"""


def cosine_distance_sql(left: str, right: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"abs(round(1 - coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0), 9))"


def neighbor_scores_cte(
    queries: str = "points", corpus: str = "points", k: int = 10
) -> str:
    """Build the ``neighbors`` (``k`` nearest by cosine distance) and ``scores`` (anomaly score per query) CTEs."""
    return f"""
asked AS (SELECT vector, list(id) AS ids, min(id) AS name FROM {queries} GROUP BY vector),
offered AS (SELECT vector, list(id ORDER BY id)[:{k}] AS ids FROM {corpus} GROUP BY vector),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY distance, neighbor_id)::INTEGER AS neighbor_rank
    FROM (SELECT name, distance, unnest(ids) AS neighbor_id
          FROM (SELECT name, o.ids, {cosine_distance_sql("a.vector", "o.vector")} AS distance FROM asked a, offered o))
    QUALIFY neighbor_rank <= {k}),
neighbors AS (SELECT unnest(ids) AS id, neighbor_rank, neighbor_id, distance FROM ranked JOIN asked USING (name)),
scores AS (
    SELECT id, coalesce(string_agg(neighbor_id::VARCHAR, ',' ORDER BY neighbor_rank), '') AS nearest_neighbors,
           min(distance) AS nearest_distance, coalesce({MEAN_DISTANCE}, 1) AS avg_distance,
           least(1, avg_distance / 0.05) AS anomaly_score, avg_distance > 0.05 AS is_anomalous
    FROM {queries} LEFT JOIN neighbors USING (id) GROUP BY id)"""


def density_clusters_cte(points: str = "points", radii: str = "[0.3]") -> str:
    """Build the DBSCAN ``clusters`` CTE, with one row per radius and point. Requires ``WITH RECURSIVE``."""
    return f"""
piles AS (SELECT vector, min(id) AS name, list(id) AS ids, count(*) AS size FROM {points} GROUP BY vector),
radii AS (SELECT unnest({radii})::DOUBLE AS radius),
close_pairs AS (
    SELECT radius, name, other, size
    FROM (SELECT a.name, b.name AS other, b.size, {cosine_distance_sql("a.vector", "b.vector")} AS distance
          FROM piles a, piles b), radii
    WHERE distance <= radius),
crowds AS (SELECT radius, name, sum(size)::BIGINT AS neighbor_count FROM close_pairs GROUP BY ALL),
cores AS (SELECT radius, name FROM crowds WHERE neighbor_count >= 5),
reached(radius, name, root) AS (
    SELECT radius, name, name FROM cores
    UNION
    SELECT radius, other, root FROM reached JOIN cores USING (radius, name) JOIN close_pairs USING (radius, name)),
roots AS (
    SELECT radius, name, dense_rank() OVER (PARTITION BY radius ORDER BY min(root)) - 1 AS cluster_no
    FROM reached GROUP BY radius, name),
clusters AS (
    SELECT radius, unnest(ids) AS id, coalesce(neighbor_count, 0) AS neighbor_count,
           CASE WHEN crowds.neighbor_count >= 5 THEN 'core' WHEN roots.cluster_no >= 0 THEN 'border'
                ELSE 'noise' END AS point_kind,
           coalesce(roots.cluster_no, -1) AS cluster_no
    FROM piles CROSS JOIN radii LEFT JOIN crowds USING (radius, name) LEFT JOIN roots USING (radius, name))"""


def cluster_verdicts(points: str = "points") -> str:
    """Build the ``cluster_verdicts`` CTE, which scores points by centroid distance. Requires ``WITH RECURSIVE``."""
    return f"""{density_clusters_cte(points)},
centroids AS (
    SELECT cluster_no, list(mean ORDER BY place) AS centroid
    FROM (SELECT cluster_no, place, avg(element) AS mean
          FROM (SELECT cluster_no, unnest(vector) AS element, generate_subscripts(vector, 1) AS place
                FROM clusters JOIN {points} USING (id))
          GROUP BY ALL)
    GROUP BY cluster_no),
cluster_verdicts AS (
    SELECT id, cluster_no, count(*) OVER (PARTITION BY cluster_no) AS cluster_size,
           CASE WHEN cluster_no = -1 THEN 1 ELSE {cosine_distance_sql("vector", "centroid")} END AS distance_to_centroid,
           cluster_no = -1 AS is_anomalous_cluster, least(1, distance_to_centroid / 0.95) AS anomaly_score_cluster
    FROM clusters JOIN {points} USING (id) JOIN centroids USING (cluster_no))"""


ENSEMBLE = """
ensemble AS (
    SELECT id AS transaction_id, avg_distance, anomaly_score, is_anomalous, anomaly_score_cluster,
           is_anomalous_cluster, (anomaly_score + anomaly_score_cluster) / 2 AS combined_anomaly_score,
           is_anomalous OR is_anomalous_cluster AS combined_is_anomalous
    FROM scores JOIN cluster_verdicts USING (id))"""


def admissions_cte(source_table: str) -> str:
    """Build the ``admissions`` CTE, a sliding-window rate limit per customer. Requires ``WITH RECURSIVE``."""
    return f"""
turns AS (
    SELECT transaction_id, customer_id, txn_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, transaction_id) AS turn
    FROM {source_table} WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL),
walk(customer_id, turn, admitted, in_use) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, false, []::TIMESTAMP[] FROM turns
    UNION ALL
    SELECT customer_id, turn, len(recent) < 100,
           CASE WHEN len(recent) < 100 THEN list_append(recent, txn_date) ELSE recent END
    FROM (SELECT t.*, list_filter(in_use, lambda paid: paid >= t.txn_date - INTERVAL 1 HOUR) AS recent
          FROM walk w JOIN turns t ON t.customer_id = w.customer_id AND t.turn = w.turn + 1)),
admissions AS (
    SELECT transaction_id, customer_id, txn_date, admitted, (100 - len(in_use))::INTEGER AS remaining
    FROM turns JOIN walk USING (customer_id, turn))"""
