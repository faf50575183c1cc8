"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

Each job that can be stated in SQL has a reference query next to its code;
the tests run it in DuckDB over the same tables and compare the rows.
"""

from __future__ import annotations


def key_sql(x: str) -> str:
    """The signed 32-bit string key of ``x`` (code points; right for BMP text)."""
    return (
        "CAST((list_reduce(list_prepend(0::BIGINT, "
        f"[unicode(({x})[i])::BIGINT FOR i IN range(1, length({x}) + 1)]), "
        "lambda h, u: (h * 31 + u) % 4294967296) + 2147483648) % 4294967296 - 2147483648 AS INTEGER)"
    )


def valid_score_sql(x: str) -> str:
    return (
        f"coalesce(regexp_full_match(regexp_replace({x}, '^ +| +$', '', 'g'), "
        r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)"
    )


def score_value_sql(x: str) -> str:
    return f"CASE WHEN {valid_score_sql(x)} THEN CAST(trim({x}, ' ') AS DOUBLE) END"


def anonymous_sql(x: str) -> str:
    return f"coalesce(starts_with({x}, 'unknown'), false)"


def int32_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^ +| +$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


DUMP_FIELDS = [
    ("product/productId", "product_id"),
    ("product/title", "title"),
    ("product/price", "price"),
    ("review/userId", "user_id"),
    ("review/profileName", "profile_name"),
    ("review/helpfulness", "helpfulness"),
    ("review/score", "score_text"),
    ("review/time", "time_text"),
    ("review/summary", "summary"),
    ("review/text", "text"),
]


def dump_records_cte() -> str:
    """CTEs ending in ``records``: one row per dump record with all fields."""
    fields = []
    for label, column in DUMP_FIELDS:
        prefix = label + ": "
        fields.append(
            f"nullif(arg_min(substr(text, {len(prefix) + 1}), line_no) "
            f"FILTER (WHERE starts_with(text, '{prefix}')), '') AS {column}"
        )
    return f"""
dump_text AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM dump_lines
), dump_tagged AS (
  SELECT file_name, line_no, text,
         coalesce(max(CASE WHEN text = '' THEN line_no END) OVER (
           PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS prev_blank
  FROM dump_text
), records AS (
  SELECT file_name, min(line_no) AS first_line_no, {", ".join(fields)}
  FROM dump_tagged WHERE text <> '' GROUP BY file_name, prev_blank
)"""


def unique_reviews_cte() -> str:
    return "ureviews AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1)"


def rating_lines_cte() -> str:
    """CTE ``valid_ratings``: typed rows of valid ratings lines."""
    return f"""
rparts AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM rating_lines
), valid_ratings AS (
  SELECT file_name, line_no, {int32_sql('f[1]')} AS item_key, {int32_sql('f[2]')} AS user_key,
         CAST(trim(f[3], ' ') AS DOUBLE) AS score
  FROM rparts
  WHERE len(f) >= 3 AND {int32_sql('f[1]')} IS NOT NULL AND {int32_sql('f[2]')} IS NOT NULL
    AND {valid_score_sql('f[3]')}
)"""


def dictionary_lines_cte() -> str:
    """CTEs ``valid_dict``, ``winning`` (product → key) and ``decoder`` (key → product)."""
    return f"""
dparts AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM dictionary_lines
), valid_dict AS (
  SELECT file_name, line_no, {int32_sql('f[1]')} AS item_key, f[2] AS product_id FROM dparts
  WHERE {int32_sql('f[1]')} IS NOT NULL AND len(f) >= 2 AND length(f[2]) > 0
), winning AS (
  SELECT product_id, arg_max(item_key, (file_name, line_no)) AS item_key FROM valid_dict GROUP BY product_id
), decoder AS (
  SELECT item_key, arg_max(product_id, (file_name, line_no)) AS product_id,
         count(DISTINCT product_id) AS n_products
  FROM valid_dict GROUP BY item_key
)"""


def query_status_cte() -> str:
    """CTEs ending in ``qstatus``: query_id, item_key, qvec, status (needs dictionary CTEs)."""
    return """
queries AS (SELECT DISTINCT line AS query_id FROM query_lines WHERE length(line) > 0),
qstatus AS (
  SELECT q.query_id, w.item_key, f.features AS qvec,
         CASE WHEN w.item_key IS NULL THEN 'unknown_id' WHEN f.features IS NULL THEN 'no_factors'
              ELSE 'ok' END AS status
  FROM queries q LEFT JOIN winning w ON w.product_id = q.query_id
  LEFT JOIN item_factors f ON f.item_key = w.item_key
)"""


def dot_sql(a: str, b: str) -> str:
    return (f"list_reduce(list_prepend(0::DOUBLE, list_transform(list_zip({a}, {b}), "
            "lambda p: p[1]::DOUBLE * p[2]::DOUBLE)), lambda acc, v: acc + v)")
