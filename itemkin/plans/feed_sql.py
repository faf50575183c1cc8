"""Reference SQL (DuckDB) for the feed jobs, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import (
    anonymous_sql,
    dump_records_cte,
    key_sql,
    unique_reviews_cte,
    valid_score_sql,
)

_TRIPLES = f"""
triples AS (
  SELECT DISTINCT {key_sql('product_id')} AS item_key, {key_sql('user_id')} AS user_key, score AS score_text
  FROM reviews
  WHERE NOT {anonymous_sql('user_id')} AND product_id IS NOT NULL AND user_id IS NOT NULL
    AND {valid_score_sql('score')}
)"""

FEED_RATINGS_SQL = f"""
WITH {_TRIPLES}
SELECT item_key, user_key, score_text FROM triples
WHERE item_key IN (SELECT item_key FROM triples GROUP BY item_key HAVING count(*) >= 2)
"""

FEED_DICTIONARY_SQL = f"""
SELECT {key_sql('product_id')} AS item_key, product_id FROM reviews
WHERE NOT {anonymous_sql('user_id')} AND product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT review_id) >= 2
"""

PRODUCT_KEYS_SQL = f"""
SELECT product_id, {key_sql('product_id')} AS item_key
FROM (SELECT DISTINCT product_id FROM reviews WHERE product_id IS NOT NULL)
"""

USER_KEYS_SQL = f"""
SELECT user_id, {key_sql('user_id')} AS user_key
FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)
"""

PRODUCT_COLLISIONS_SQL = f"""
WITH {dump_records_cte()},
ids AS (SELECT product_id FROM reviews WHERE product_id IS NOT NULL
        UNION SELECT product_id FROM records WHERE product_id IS NOT NULL)
SELECT {key_sql('product_id')} AS item_key, count(*) AS n_products, list_sort(list(product_id)) AS product_ids
FROM ids GROUP BY 1 HAVING count(*) >= 2
"""

USER_COLLISIONS_SQL = f"""
WITH ids AS (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)
SELECT {key_sql('user_id')} AS user_key, count(*) AS n_users, list_sort(list(user_id)) AS user_ids
FROM ids GROUP BY 1 HAVING count(*) >= 2
"""

REVIEWS_PER_PRODUCT_SQL = f"""
WITH {unique_reviews_cte()}
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (WHERE NOT {anonymous_sql('user_id')}) AS n_named
FROM ureviews WHERE product_id IS NOT NULL GROUP BY product_id
"""

RATINGS_DICTIONARY_GAP_SQL = f"""
WITH {_TRIPLES},
r AS (SELECT item_key FROM triples GROUP BY item_key HAVING count(*) >= 2),
d AS (SELECT DISTINCT {key_sql('product_id')} AS item_key FROM reviews
      WHERE NOT {anonymous_sql('user_id')} AND product_id IS NOT NULL
      GROUP BY product_id HAVING count(DISTINCT review_id) >= 2)
SELECT item_key, 'ratings_only' AS side FROM r WHERE item_key NOT IN (SELECT item_key FROM d)
UNION ALL
SELECT item_key, 'dictionary_only' AS side FROM d WHERE item_key NOT IN (SELECT item_key FROM r)
"""

MIN_SUPPORT_SWEEP_SQL = f"""
WITH {_TRIPLES},
per_item AS (SELECT item_key, count(*) AS c FROM triples GROUP BY item_key),
t AS (SELECT CAST(range AS INTEGER) AS min_reviews FROM range(1, 11))
SELECT t.min_reviews,
       (SELECT count(*) FROM per_item WHERE c >= t.min_reviews) AS n_items,
       (SELECT coalesce(sum(c), 0) FROM per_item WHERE c >= t.min_reviews)::BIGINT AS n_ratings,
       (SELECT count(DISTINCT user_key) FROM triples JOIN per_item USING (item_key)
        WHERE c >= t.min_reviews) AS n_users
FROM t
"""
