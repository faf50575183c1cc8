"""Reference SQL (DuckDB) for the dump jobs, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import (
    DUMP_FIELDS,
    anonymous_sql,
    dump_records_cte,
    key_sql,
    unique_reviews_cte,
    valid_score_sql,
)

DUMP_RECORDS_SQL = f"""
WITH {dump_records_cte()}
SELECT file_name, first_line_no, product_id, title, price, user_id, profile_name, helpfulness,
       score_text,
       CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+') THEN TRY_CAST(time_text AS BIGINT) END
         AS review_time,
       summary, text
FROM records
"""

DUMP_RATINGS_SQL = f"""
WITH {dump_records_cte()},
usable AS (
  SELECT DISTINCT {key_sql('product_id')} AS item_key, {key_sql('user_id')} AS user_key, score_text
  FROM records
  WHERE NOT {anonymous_sql('user_id')} AND product_id IS NOT NULL AND user_id IS NOT NULL
    AND {valid_score_sql('score_text')}
)
SELECT item_key, user_key, score_text FROM usable
WHERE item_key IN (SELECT item_key FROM usable GROUP BY item_key HAVING count(*) >= 2)
"""

DUMP_DICTIONARY_SQL = f"""
WITH {dump_records_cte()}
SELECT {key_sql('product_id')} AS item_key, product_id
FROM records
WHERE NOT {anonymous_sql('user_id')} AND product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 2
"""

DUMP_USER_DICTIONARY_SQL = f"""
WITH {dump_records_cte()}
SELECT {key_sql('user_id')} AS user_key, user_id
FROM records
WHERE NOT {anonymous_sql('user_id')} AND user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2
"""

DUMP_QUARANTINE_SQL = f"""
WITH {dump_records_cte()}
SELECT * FROM (
  SELECT file_name, first_line_no,
         CASE WHEN {anonymous_sql('user_id')} THEN 'anonymous'
              WHEN product_id IS NULL THEN 'missing_product'
              WHEN user_id IS NULL THEN 'missing_user'
              WHEN NOT {valid_score_sql('score_text')} THEN 'invalid_score' END AS reason
  FROM records) WHERE reason IS NOT NULL
"""

DUMP_VALIDATION_SQL = f"""
WITH {dump_records_cte()},
per_line AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_crlf_lines
  FROM dump_lines GROUP BY file_name
), per_record AS (
  SELECT file_name, count(*) AS n_records,
         count(*) FILTER (WHERE {anonymous_sql('user_id')}) AS n_anonymous,
         count(*) FILTER (WHERE product_id IS NULL) AS n_missing_product,
         count(*) FILTER (WHERE user_id IS NULL) AS n_missing_user,
         count(*) FILTER (WHERE NOT {valid_score_sql('score_text')}) AS n_invalid_score,
         count(*) FILTER (WHERE product_id IS NULL OR title IS NULL OR price IS NULL OR user_id IS NULL
                          OR profile_name IS NULL OR helpfulness IS NULL OR score_text IS NULL
                          OR time_text IS NULL OR summary IS NULL OR text IS NULL) AS n_short_records
  FROM records GROUP BY file_name
)
SELECT l.file_name, l.n_lines, l.n_crlf_lines,
       coalesce(n_records, 0) AS n_records, coalesce(n_anonymous, 0) AS n_anonymous,
       coalesce(n_missing_product, 0) AS n_missing_product, coalesce(n_missing_user, 0) AS n_missing_user,
       coalesce(n_invalid_score, 0) AS n_invalid_score, coalesce(n_short_records, 0) AS n_short_records
FROM per_line l LEFT JOIN per_record r USING (file_name)
"""

DUMP_FEED_OVERLAP_SQL = f"""
WITH {dump_records_cte()},
d AS (SELECT product_id, count(*) AS dump_records FROM records WHERE product_id IS NOT NULL GROUP BY 1),
f AS (SELECT product_id, count(DISTINCT review_id) AS feed_reviews FROM reviews
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(d.product_id, f.product_id) AS product_id, coalesce(dump_records, 0) AS dump_records,
       coalesce(feed_reviews, 0) AS feed_reviews
FROM d FULL OUTER JOIN f ON d.product_id = f.product_id
"""


def _dump_value(column: str) -> str:
    text = {"score_text": "score", "time_text": "CAST(CAST(floor(epoch(review_time)) AS BIGINT) AS VARCHAR)"}.get(column, column)
    return f"regexp_replace(coalesce({text}, ''), '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]', ' ', 'g')"


FEED_AS_DUMP_SQL = f"""
WITH {unique_reviews_cte()}
SELECT review_id, {" || chr(10) || ".join(f"'{label}: ' || {_dump_value(column)}" for label, column in DUMP_FIELDS)} AS record
FROM ureviews
"""
