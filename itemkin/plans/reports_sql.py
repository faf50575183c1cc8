"""Reference SQL (DuckDB) for the feed reports, used by the tests."""

from __future__ import annotations

from itemkin.plans.sql_parts import anonymous_sql, score_value_sql, unique_reviews_cte, valid_score_sql

_U = f"WITH {unique_reviews_cte()}"
_NAMED = f"CASE WHEN user_id IS NOT NULL AND NOT {anonymous_sql('user_id')} THEN user_id END"
_DAY = "CAST(to_timestamp(floor(epoch(review_time) / 86400) * 86400) AS DATE)"

PRODUCT_SUMMARY_SQL = f"""{_U}
SELECT product_id, count(*) AS n_reviews, count(DISTINCT {_NAMED}) AS n_users,
       count(*) FILTER (WHERE {valid_score_sql('score')}) AS n_scored,
       avg({score_value_sql('score')}) AS mean_score,
       min(review_time) AS first_review, max(review_time) AS last_review
FROM ureviews WHERE product_id IS NOT NULL GROUP BY product_id
"""

SCORE_HISTOGRAM_SQL = f"""{_U}
SELECT product_id, {score_value_sql('score')} AS score, count(*) AS n_reviews
FROM ureviews WHERE product_id IS NOT NULL AND {valid_score_sql('score')} GROUP BY 1, 2
"""

DAILY_COUNTS_SQL = f"""{_U}
SELECT {_DAY} AS day, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       count(DISTINCT {_NAMED}) AS n_users, avg({score_value_sql('score')}) AS mean_score
FROM ureviews GROUP BY 1
"""

MONTHLY_TREND_SQL = f"""{_U},
m AS (SELECT product_id, date_trunc('month', {_DAY}) AS month, count(*) AS n_reviews,
             avg({score_value_sql('score')}) AS mean_score
      FROM ureviews WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, CAST(month AS DATE) AS month, n_reviews, mean_score,
       CAST(sum(n_reviews) OVER (PARTITION BY product_id ORDER BY month) AS BIGINT) AS cumulative_reviews
FROM m
"""

TOP_PRODUCTS_SQL = f"""{_U},
c AS (SELECT product_id, count(*) AS n_reviews FROM ureviews WHERE product_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id) AS INTEGER) AS rank, product_id, n_reviews,
         n_reviews / (SELECT sum(n_reviews) FROM c) AS share FROM c) WHERE rank <= 100
"""

TOP_REVIEWERS_SQL = f"""{_U},
c AS (SELECT user_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products FROM ureviews
      WHERE user_id IS NOT NULL AND NOT {anonymous_sql('user_id')} GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank, user_id, n_reviews,
         n_products FROM c) WHERE rank <= 100
"""

CONFLICTING_SCORES_SQL = f"""{_U}
SELECT product_id, user_id, count(*) AS n_reviews, count(DISTINCT {score_value_sql('score')}) AS n_values,
       min({score_value_sql('score')}) AS min_score, max({score_value_sql('score')}) AS max_score
FROM ureviews
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND NOT {anonymous_sql('user_id')}
  AND {valid_score_sql('score')}
GROUP BY 1, 2 HAVING count(DISTINCT {score_value_sql('score')}) >= 2
"""

REPOST_SQL = f"""{_U}
SELECT product_id, user_id, count(*) AS n_review_ids, min(review_id) AS first_review_id,
       min(review_time) AS first_posted, max(review_time) AS last_posted
FROM ureviews
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND score IS NOT NULL AND text IS NOT NULL
GROUP BY product_id, user_id, score, text HAVING count(*) >= 2
"""

REDELIVERY_SQL = """
SELECT review_id, count(*) AS n_copies, min(ingested_at) AS first_ingested
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_SQL = f"""{_U},
l AS (SELECT CAST(to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AS DATE) AS day,
             CAST(floor(epoch(ingested_at)) AS BIGINT) - CAST(floor(epoch(review_time)) AS BIGINT) AS lateness
      FROM ureviews)
SELECT day, count(*) AS n_reviews, count(*) FILTER (WHERE lateness > 86400) AS n_late_1d,
       count(*) FILTER (WHERE lateness > 604800) AS n_late_7d, max(lateness) AS max_lateness_s
FROM l GROUP BY day
"""

SCORE_VARIANTS_SQL = f"""{_U}
SELECT score AS score_text, count(*) AS n_reviews, {valid_score_sql('score')} AS valid,
       {score_value_sql('score')} AS value
FROM ureviews GROUP BY score
"""

MALFORMED_SQL = f"""{_U},
d AS (
  SELECT 'null_product' AS defect FROM ureviews WHERE product_id IS NULL
  UNION ALL SELECT 'null_user' FROM ureviews WHERE user_id IS NULL
  UNION ALL SELECT 'anonymous' FROM ureviews WHERE {anonymous_sql('user_id')}
  UNION ALL SELECT 'invalid_score' FROM ureviews WHERE NOT {valid_score_sql('score')}
  UNION ALL SELECT 'padded_id' FROM ureviews
    WHERE coalesce(regexp_matches(product_id, '^\\s|\\s$') OR regexp_matches(user_id, '^\\s|\\s$'), false)
  UNION ALL SELECT 'null_title' FROM ureviews WHERE title IS NULL
  UNION ALL SELECT 'redelivered' FROM (SELECT review_id FROM reviews GROUP BY 1 HAVING count(*) > 1)
)
SELECT defect, count(*) AS n_reviews FROM d GROUP BY defect
"""

MOST_HELPFUL_SQL = f"""{_U},
h AS (
  SELECT product_id, review_id, summary,
         TRY_CAST(regexp_extract(helpfulness, '^([0-9]+)/([0-9]+)$', 1) AS BIGINT) AS helpful_votes,
         TRY_CAST(regexp_extract(helpfulness, '^([0-9]+)/([0-9]+)$', 2) AS BIGINT) AS total_votes
  FROM ureviews WHERE product_id IS NOT NULL AND regexp_full_match(helpfulness, '[0-9]+/[0-9]+')
)
SELECT product_id, rank, review_id, helpful_votes, total_votes, summary FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id
              ORDER BY helpful_votes DESC, total_votes, review_id) AS INTEGER) AS rank
  FROM h WHERE helpful_votes <= total_votes AND total_votes > 0) WHERE rank <= 3
"""

CATALOG_SQL = f"""{_U},
p AS (SELECT DISTINCT product_id FROM ureviews WHERE product_id IS NOT NULL),
titled AS (
  SELECT product_id, arg_max(struct_pack(t := title, p := price), (review_time, review_id)) AS latest,
         count(DISTINCT title) AS n_titles
  FROM ureviews WHERE product_id IS NOT NULL AND title IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, latest.t AS title, latest.p AS price,
       CASE WHEN regexp_full_match(latest.p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(latest.p AS DOUBLE) END
         AS price_value,
       coalesce(n_titles, 0) AS n_titles
FROM p LEFT JOIN titled USING (product_id)
"""
