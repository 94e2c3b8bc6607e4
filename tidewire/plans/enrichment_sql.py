"""DuckDB statements stating what some enrichment jobs return, used to test them."""

from tidewire.operators.enrich import PROMPT_TEMPLATE
from tidewire.plans.serving_sql import _SILVER_CTE

BUDGET_LEFT_SQL = """
WITH used AS (
  SELECT CAST(coalesce(sum(coalesce(ai_calls, 0)), 0) AS BIGINT) AS used FROM pipeline_runs
  WHERE run_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00' AND run_at <= TIMESTAMPTZ '2026-03-18 01:00:00+00'
)
SELECT used, CAST(greatest(0, 200 - used) AS BIGINT) AS remaining,
       CAST(least(10, greatest(0, 200 - used)) AS BIGINT) AS cycle_limit
FROM used
"""

PENDING_ARTICLES_SQL = _SILVER_CTE + """,
used AS (
  SELECT CAST(coalesce(sum(coalesce(ai_calls, 0)), 0) AS BIGINT) AS used FROM pipeline_runs
  WHERE run_at >= TIMESTAMPTZ '2026-03-18 00:00:00+00' AND run_at <= TIMESTAMPTZ '2026-03-18 01:00:00+00'
),
queue AS (
  SELECT s.*, row_number() OVER (ORDER BY published DESC NULLS LAST, article_id) AS n FROM silver s
  WHERE NOT EXISTS (SELECT 1 FROM gold_ai_news e WHERE e.article_id = s.article_id)
)
SELECT article_id, title, source, url, content_clean FROM queue
WHERE n <= (SELECT least(10, greatest(0, 200 - used)) FROM used)
ORDER BY n
"""

QUOTA_ERRORS_SQL = """
SELECT run_at, article_id, attempt, model,
       coalesce(lower(error) LIKE '%resource_exhausted%' OR lower(error) LIKE '%quota%', false) AS is_quota
FROM model_attempts WHERE error IS NOT NULL
"""

_TEMPLATE = PROMPT_TEMPLATE.replace("'", "''")

BUILD_PROMPTS_SQL = _SILVER_CTE + f"""
SELECT article_id, source, title, left(coalesce(content_clean, ''), 1500) AS excerpt,
       printf('{_TEMPLATE}', coalesce(source, ''), coalesce(title, ''), left(coalesce(content_clean, ''), 1500)) AS prompt
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM gold_ai_news e WHERE e.article_id = s.article_id)
"""

READ_TABLE_OR_EMPTY_SQL = "SELECT * FROM gold_ai_news"

FEED_SOURCES_SQL = r"""
SELECT feed_url,
       regexp_replace(regexp_replace(regexp_extract(feed_url, '//([^/?#]*)', 1), '^www\.', ''), '^feeds\.', '') AS source,
       count(*) AS downloads
FROM feed_fetches GROUP BY feed_url
"""

_CHECKED_RESPONSES = """
responses AS (
  SELECT *, CASE WHEN json_valid(response) AND json_type(response) = 'OBJECT' THEN response END AS j
  FROM model_attempts
),
typed AS (
  SELECT *, json_type(j, '$.importance') AS t_imp, j->>'$.importance' AS s_imp,
         json_type(j, '$.keywords') AS t_kw
  FROM responses
),
scored AS (
  SELECT *, CASE
      WHEN t_imp IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(s_imp AS DOUBLE)
      WHEN t_imp = 'DOUBLE' AND TRY_CAST(s_imp AS DOUBLE) = floor(TRY_CAST(s_imp AS DOUBLE)) THEN TRY_CAST(s_imp AS DOUBLE)
      WHEN t_imp = 'VARCHAR' AND regexp_full_match(s_imp, '[0-9]+') THEN TRY_CAST(s_imp AS DOUBLE)
    END AS imp
  FROM typed
),
checked AS (
  SELECT *, (j IS NOT NULL
      AND imp BETWEEN 1 AND 10
      AND coalesce(json_type(j, '$.summary') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.reason') = 'VARCHAR', false)
      AND coalesce(json_type(j, '$.category') = 'VARCHAR' AND j->>'$.category' IN
          ('world', 'politics', 'business', 'tech', 'science', 'health', 'sports', 'entertainment', 'other'), false)
      AND coalesce(json_type(j, '$.sentiment') = 'VARCHAR' AND j->>'$.sentiment' IN ('positive', 'neutral', 'negative'), false)
      AND coalesce(t_kw = 'ARRAY' AND json_array_length(j, '$.keywords') BETWEEN 1 AND 8
          AND list_bool_and(list_transform(json_extract(j, '$.keywords[*]'), lambda x: json_type(x) = 'VARCHAR')), false)
    ) AS valid
  FROM scored
)
"""

VALIDATE_ENRICHMENTS_SQL = "WITH " + _CHECKED_RESPONSES + """
SELECT run_at, article_id, attempt, valid,
       CASE WHEN valid THEN j->>'$.summary' END AS summary,
       CASE WHEN valid THEN CAST(imp AS INTEGER) END AS importance,
       CASE WHEN valid THEN j->>'$.category' END AS category,
       CASE WHEN valid THEN json_extract_string(j, '$.keywords[*]') END AS keywords,
       CASE WHEN valid THEN j->>'$.sentiment' END AS sentiment,
       CASE WHEN valid THEN j->>'$.reason' END AS reason
FROM checked WHERE response IS NOT NULL
"""

RESOLVE_ATTEMPTS_SQL = "WITH " + _CHECKED_RESPONSES + """,
latest AS (
  SELECT c.* FROM checked c
  WHERE run_at = (SELECT max(run_at) FROM model_attempts m WHERE m.article_id = c.article_id)
),
per_article AS (
  SELECT article_id,
         bool_or(error IS NULL AND valid) AS any_ok,
         min(attempt) FILTER (WHERE error IS NULL AND valid) AS win_attempt,
         count(DISTINCT model) FILTER (WHERE (lower(error) LIKE '%resource_exhausted%' OR lower(error) LIKE '%quota%')
           AND model IN ('atlas/flash-lite-x', 'boreal/instant-8b-x')) AS quota_models,
         max(attempt) AS last_attempt,
         CAST(count(*) AS INTEGER) AS attempts
  FROM latest GROUP BY article_id
)
SELECT p.article_id,
       CASE WHEN p.any_ok THEN 'ok' WHEN p.quota_models = 2 THEN 'quota_exhausted' ELSE 'failed' END AS status,
       CASE WHEN p.any_ok THEN (SELECT model FROM latest l WHERE l.article_id = p.article_id AND l.attempt = p.win_attempt) END AS model,
       p.attempts,
       CASE WHEN NOT p.any_ok THEN (SELECT error FROM latest l WHERE l.article_id = p.article_id AND l.attempt = p.last_attempt) END AS error
FROM per_article p
"""

ENRICH_BATCH_SQL = "WITH " + _CHECKED_RESPONSES + """,
per_run AS (
  SELECT run_at, article_id,
         bool_or(error IS NULL AND valid) AS any_ok,
         count(DISTINCT model) FILTER (WHERE (lower(error) LIKE '%resource_exhausted%' OR lower(error) LIKE '%quota%')
           AND model IN ('atlas/flash-lite-x', 'boreal/instant-8b-x')) AS quota_models,
         min(attempted_at) AS first_at
  FROM checked GROUP BY run_at, article_id
),
outcomes AS (
  SELECT run_at, article_id,
         CAST(row_number() OVER (PARTITION BY run_at ORDER BY first_at, article_id) - 1 AS INTEGER) AS position,
         CASE WHEN any_ok THEN 'ok' WHEN quota_models = 2 THEN 'quota_exhausted' ELSE 'failed' END AS status
  FROM per_run
),
stops AS (
  SELECT run_at, min(position) AS stop_at FROM outcomes WHERE status = 'quota_exhausted' GROUP BY run_at
)
SELECT o.run_at, o.article_id, o.position,
       CASE WHEN o.position > coalesce(s.stop_at, 1 << 30) THEN 'abandoned' ELSE o.status END AS status,
       (CASE WHEN o.position > coalesce(s.stop_at, 1 << 30) THEN 'abandoned' ELSE o.status END) = 'ok' AS stored
FROM outcomes o LEFT JOIN stops s USING (run_at)
"""

UPSERT_ENRICHMENTS_SQL = "WITH " + _CHECKED_RESPONSES + """,
latest AS (
  SELECT c.* FROM checked c
  WHERE run_at = (SELECT max(run_at) FROM model_attempts m WHERE m.article_id = c.article_id)
),
winners AS (
  SELECT * FROM latest WHERE error IS NULL AND valid
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY attempt) = 1
),
results AS (
  SELECT article_id, j->>'$.summary' AS summary, CAST(imp AS INTEGER) AS importance, j->>'$.category' AS category,
         json_extract_string(j, '$.keywords[*]') AS keywords, j->>'$.sentiment' AS sentiment,
         j->>'$.reason' AS reason, model, TIMESTAMPTZ '2026-03-20 00:00:00+00' AS processed_at
  FROM winners
)
SELECT * FROM gold_ai_news WHERE article_id NOT IN (SELECT article_id FROM results)
UNION ALL SELECT * FROM results
"""

INFER_WITH_FAILOVER_SQL = "WITH " + _CHECKED_RESPONSES + """,
latest AS (
  SELECT c.* FROM checked c
  WHERE run_at = (SELECT max(run_at) FROM model_attempts m WHERE m.article_id = c.article_id)
),
calls AS (
  SELECT a.article_id, CAST(k.k AS INTEGER) AS attempt,
         CASE WHEN k.k % 2 = 0 THEN 'atlas/flash-lite-x' ELSE 'boreal/instant-8b-x' END AS model,
         CASE WHEN l.article_id IS NULL THEN NULL WHEN l.error IS NULL THEN l.response END AS response,
         CASE WHEN l.article_id IS NULL THEN 'no response'
              WHEN l.error IS NOT NULL THEN l.error
              WHEN NOT l.valid THEN 'invalid response: does not match the enrichment schema' END AS error
  FROM (SELECT DISTINCT article_id FROM model_attempts) a
  CROSS JOIN range(3) k(k)
  LEFT JOIN latest l ON l.article_id = a.article_id AND l.attempt = k.k
),
flagged AS (
  SELECT *, error IS NULL AS accepted,
         response IS NULL AND (lower(error) LIKE '%resource_exhausted%' OR lower(error) LIKE '%quota%') AS quota
  FROM calls
),
running AS (
  SELECT *,
    coalesce(bool_or(accepted) OVER w, false) AS accepted_before,
    coalesce(count(DISTINCT CASE WHEN quota THEN model END) OVER w, 0) AS quota_models_before
  FROM flagged
  WINDOW w AS (PARTITION BY article_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT article_id, attempt, model, response, error FROM running
WHERE NOT accepted_before AND quota_models_before < 2
"""
