"""Reference SQL (DuckDB) for what a retrained model would change."""

from __future__ import annotations

from itemkin.plans.sql_parts import dictionary_lines_cte, dot_sql


def _lists(name: str, model: str) -> str:
    return f"""{name} AS (
  SELECT query_id, list(item_key ORDER BY similarity DESC, item_key)[:10] AS keys
  FROM (SELECT a.query_id, i.item_key, {dot_sql('q.features', 'i.features')} AS similarity
        FROM asked a JOIN {model} q ON q.item_key = a.item_key JOIN {model} i ON i.item_key <> a.item_key)
  WHERE similarity > 0 GROUP BY query_id
)"""


NEIGHBOUR_CHANGES_SQL = f"""
WITH {dictionary_lines_cte()}, asked AS (
  SELECT DISTINCT line AS query_id, item_key FROM query_lines JOIN winning ON product_id = line WHERE length(line) > 0
), {_lists('before', 'item_factors')}, {_lists('after', 'retrained_factors')}
SELECT a.query_id, a.item_key, coalesce(len(b.keys), 0) AS n_current, coalesce(len(r.keys), 0) AS n_retrained,
       coalesce(len(list_intersect(b.keys, r.keys)), 0) AS n_shared, coalesce(b.keys[1] = r.keys[1], false) AS same_first
FROM asked a LEFT JOIN before b USING (query_id) LEFT JOIN after r USING (query_id)
"""
