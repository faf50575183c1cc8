"""Reference SQL (DuckDB) for the similarity jobs over given item vectors."""

from __future__ import annotations

from itemkin.plans.sql_parts import dictionary_lines_cte, dot_sql, query_status_cte, unique_reviews_cte

_SCORED = f"""
WITH {dictionary_lines_cte()}, {query_status_cte()},
scored AS (
  SELECT q.query_id, f.item_key, {dot_sql('q.qvec', 'f.features')} AS similarity
  FROM qstatus q JOIN item_factors f ON f.item_key <> q.item_key
  WHERE q.status = 'ok'
)"""

SCORE_ALL_CANDIDATES_SQL = f"{_SCORED} SELECT query_id, item_key, similarity FROM scored"

SIMILAR_ITEMS_SQL = f"""{_SCORED},
ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, item_key)
         AS INTEGER) AS rank, item_key, similarity
  FROM scored WHERE similarity > 0
)
SELECT r.query_id, r.rank, r.item_key, d.product_id, r.similarity
FROM ranked r LEFT JOIN decoder d ON d.item_key = r.item_key WHERE r.rank <= 10
"""

COSINE_SIMILAR_ITEMS_SQL = f"""
WITH {dictionary_lines_cte()}, {query_status_cte()},
nz AS (SELECT item_key, features, sqrt({dot_sql('features', 'features')}) AS n FROM item_factors
       WHERE {dot_sql('features', 'features')} > 0),
scored AS (
  SELECT q.query_id, f.item_key,
         {dot_sql('q.qvec', 'f.features')} / (sqrt({dot_sql('q.qvec', 'q.qvec')}) * f.n) AS similarity
  FROM qstatus q JOIN nz f ON f.item_key <> q.item_key
  WHERE q.status = 'ok' AND {dot_sql('q.qvec', 'q.qvec')} > 0
), ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, item_key)
         AS INTEGER) AS rank, item_key, similarity
  FROM scored WHERE similarity > 0
)
SELECT r.query_id, r.rank, r.item_key, d.product_id, r.similarity
FROM ranked r LEFT JOIN decoder d ON d.item_key = r.item_key WHERE r.rank <= 10
"""

ALL_ITEMS_TOP_K_SQL = f"""
WITH scored AS (
  SELECT a.item_key, b.item_key AS neighbour_key, {dot_sql('a.features', 'b.features')} AS similarity
  FROM item_factors a JOIN item_factors b ON a.item_key <> b.item_key
), ranked AS (
  SELECT item_key, CAST(row_number() OVER (PARTITION BY item_key ORDER BY similarity DESC, neighbour_key)
         AS INTEGER) AS rank, neighbour_key, similarity
  FROM scored WHERE similarity > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""

NEIGHBOURS_WITH_TITLES_SQL = f"""
WITH {unique_reviews_cte()}, {dictionary_lines_cte()}, {query_status_cte()},
scored AS (
  SELECT q.query_id, f.item_key, {dot_sql('q.qvec', 'f.features')} AS similarity
  FROM qstatus q JOIN item_factors f ON f.item_key <> q.item_key
  WHERE q.status = 'ok'
), ranked AS (
  SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, item_key)
         AS INTEGER) AS rank, item_key, similarity
  FROM scored WHERE similarity > 0
), catalog AS (
  SELECT product_id, arg_max(struct_pack(t := title, p := price), (review_time, review_id)).t AS title,
         arg_max(struct_pack(t := title, p := price), (review_time, review_id)).p AS price
  FROM ureviews WHERE product_id IS NOT NULL AND title IS NOT NULL GROUP BY product_id
)
SELECT r.query_id, r.rank, r.item_key, d.product_id, r.similarity, c.title, c.price
FROM ranked r LEFT JOIN decoder d ON d.item_key = r.item_key
LEFT JOIN catalog c ON c.product_id = d.product_id
WHERE r.rank <= 10
"""
