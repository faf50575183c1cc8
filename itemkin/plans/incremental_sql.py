"""Reference SQL (DuckDB) for the dictionary upsert, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import anonymous_sql, dictionary_lines_cte, key_sql

DICTIONARY_UPSERT_SQL = f"""
WITH {dictionary_lines_cte()},
qualified AS (SELECT product_id FROM reviews WHERE product_id IS NOT NULL AND NOT {anonymous_sql('user_id')}
              GROUP BY product_id HAVING count(DISTINCT review_id) >= 2)
SELECT item_key, product_id, 'existing' AS origin FROM winning
UNION ALL
SELECT {key_sql('product_id')} AS item_key, product_id, 'new' AS origin FROM qualified
WHERE product_id NOT IN (SELECT product_id FROM winning)
"""
