"""Reference SQL (DuckDB) for the co-review jobs, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import anonymous_sql

_EDGES = f"""edges AS (
  SELECT DISTINCT product_id, user_id FROM reviews
  WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND NOT {anonymous_sql('user_id')}
)"""

CO_REVIEWED_PAIRS_SQL = f"""
WITH {_EDGES}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_shared_users
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

CO_REVIEW_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
linked AS (SELECT DISTINCT a.product_id AS p, b.product_id AS q FROM edges a JOIN edges b USING (user_id)),
reach(p, q) AS (
  SELECT p, q FROM linked
  UNION
  SELECT r.p, l.q FROM reach r JOIN linked l ON r.q = l.p
),
labels AS (SELECT p AS product_id, min(q) AS component FROM reach GROUP BY p)
SELECT product_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""
