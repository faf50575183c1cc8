"""Reference SQL (DuckDB) for the lookup jobs, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import (
    dictionary_lines_cte,
    int32_sql,
    key_sql,
    query_status_cte,
    rating_lines_cte,
    valid_score_sql,
)

RATING_LINES_SQL = f"WITH {rating_lines_cte()} SELECT * FROM valid_ratings"

RATING_QUARANTINE_SQL = f"""
WITH rparts AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM rating_lines)
SELECT * FROM (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
              WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN {int32_sql('f[1]')} IS NULL THEN 'bad_item_key'
              WHEN {int32_sql('f[2]')} IS NULL THEN 'bad_user_key'
              WHEN NOT {valid_score_sql('f[3]')} THEN 'bad_score' END AS reason
  FROM rparts) WHERE reason IS NOT NULL
"""

DICTIONARY_LINES_SQL = f"WITH {dictionary_lines_cte()} SELECT * FROM valid_dict"

DECODE_TABLE_SQL = f"WITH {dictionary_lines_cte()} SELECT * FROM decoder"

QUERY_LINES_SQL = """
SELECT line AS query_id, min(line_no) AS first_line_no, count(*) AS n_lines
FROM query_lines WHERE length(line) > 0 GROUP BY line
"""

QUERY_STATUS_SQL = f"WITH {dictionary_lines_cte()}, {query_status_cte()} SELECT query_id, item_key, status FROM qstatus"

QUERY_COVERAGE_SQL = f"""
WITH {dictionary_lines_cte()}, {query_status_cte()}
SELECT status, count(DISTINCT q.query_id) AS n_queries, count(*) AS n_lines
FROM qstatus q JOIN query_lines l ON l.line = q.query_id GROUP BY status
"""

DICTIONARY_HASH_CHECK_SQL = f"""
WITH {dictionary_lines_cte()},
rep AS (SELECT product_id FROM valid_dict GROUP BY product_id HAVING count(*) >= 2)
SELECT * FROM (
  SELECT file_name, line_no, item_key, product_id,
         CASE WHEN item_key <> {key_sql('product_id')} THEN 'wrong_key'
              WHEN product_id IN (SELECT product_id FROM rep) THEN 'repeated_product' END AS problem
  FROM valid_dict) WHERE problem IS NOT NULL
"""

RATING_DUPLICATES_SQL = f"""
WITH {rating_lines_cte()}
SELECT item_key, user_key, score, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM valid_ratings GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

ITEM_RATING_STATS_SQL = f"""
WITH {rating_lines_cte()}
SELECT item_key, count(*) AS n_ratings, count(DISTINCT user_key) AS n_users, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM valid_ratings GROUP BY item_key
"""

USER_RATING_STATS_SQL = f"""
WITH {rating_lines_cte()}
SELECT user_key, count(*) AS n_ratings, count(DISTINCT item_key) AS n_items, avg(score) AS mean_score
FROM valid_ratings GROUP BY user_key
"""

RATING_MATRIX_SUMMARY_SQL = f"""
WITH {rating_lines_cte()},
per_item AS (SELECT item_key, count(*) AS c FROM valid_ratings GROUP BY item_key)
SELECT (SELECT count(*) FROM rating_lines) AS n_lines,
       (SELECT count(*) FROM valid_ratings) AS n_valid,
       (SELECT count(*) FROM (SELECT DISTINCT item_key, user_key, score FROM valid_ratings)) AS n_distinct,
       (SELECT count(DISTINCT item_key) FROM valid_ratings) AS n_items,
       (SELECT count(DISTINCT user_key) FROM valid_ratings) AS n_users,
       (SELECT count(*) FROM (SELECT DISTINCT item_key, user_key FROM valid_ratings))::DOUBLE
         / ((SELECT count(DISTINCT item_key) FROM valid_ratings) * (SELECT count(DISTINCT user_key) FROM valid_ratings))
         AS density,
       (SELECT max(c) FROM per_item)::DOUBLE / (SELECT count(*) FROM valid_ratings) AS top_item_share
"""
