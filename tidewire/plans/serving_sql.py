"""DuckDB statements stating what the serving jobs return, used to test them.

Each constant is a complete query over the stored tables registered as
views under their own names, with the session time zone set to UTC.
"""

# Characters trimmed from titles and cleaned content: U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F, U+3000.
_SPACES = (
    "chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)"
    "||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)"
)

_ISO = r"'\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\s*'"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN payload->>'$.{field}' END"


def _instant(field: str) -> str:
    return f"CASE WHEN regexp_full_match({_text(field)}, {_ISO}) THEN TRY_CAST(trim({_text(field)}) AS TIMESTAMPTZ) END"


PARSE_BRONZE_SQL = f"""
SELECT article_id, kafka_partition, kafka_offset, ingested_at,
       trim({_text('title')}, {_SPACES}) AS title,
       {_text('url')} AS url,
       {_text('source')} AS source,
       {_instant('published')} AS published,
       {_instant('fetched_at')} AS fetched_at,
       trim(regexp_replace(coalesce({_text('content')}, ''), '<[^>]*>', ' ', 'g'), {_SPACES}) AS content_clean
FROM bronze_news
"""

_SILVER_CTE = f"""
WITH parsed AS ({PARSE_BRONZE_SQL}),
silver AS (
  SELECT article_id, title, url, source, published, fetched_at, content_clean, ingested_at
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
),
gold AS (
  SELECT article_id, title, url, source AS source_domain, published, fetched_at, content_clean,
         CAST(length(content_clean) AS BIGINT) AS article_length,
         CAST(len(string_split(content_clean, ' ')) AS BIGINT) AS word_count,
         CAST(greatest(1, ceil(len(string_split(content_clean, ' ')) / 200.0)) AS INTEGER) AS reading_time_min,
         CAST(hour(published) AS BIGINT) AS publish_hour
  FROM silver
)
"""

SILVER_NEWS_SQL = _SILVER_CTE + "SELECT * FROM silver"

GOLD_NEWS_SQL = _SILVER_CTE + "SELECT * FROM gold"

LATEST_NEWS_PAGE_SQL = _SILVER_CTE + """
SELECT article_id, published, title, source_domain AS source, reading_time_min AS min_read, url
FROM gold ORDER BY published DESC NULLS LAST, article_id LIMIT 100
"""

BRONZE_COUNTS_SQL = "SELECT count(*) AS total, count(DISTINCT article_id) AS distinct_articles FROM bronze_news"

CHECK_UNIQUE_SQL = _SILVER_CTE + """
SELECT 'silver_news' AS table_name, 'article_id' AS column_name, article_id AS value, count(*) AS occurrences
FROM silver WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL
SELECT 'gold_news', 'article_id', article_id, count(*) FROM gold WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
UNION ALL
SELECT 'gold_ai_news', 'article_id', article_id, count(*) FROM gold_ai_news WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = _SILVER_CTE + """
SELECT table_name, column_name, nulls, nulls = 0 AS passed FROM (
  SELECT 'silver_news' AS table_name, 'article_id' AS column_name, count(*) FILTER (WHERE article_id IS NULL) AS nulls FROM silver
  UNION ALL SELECT 'silver_news', 'title', count(*) FILTER (WHERE title IS NULL) FROM silver
  UNION ALL SELECT 'silver_news', 'url', count(*) FILTER (WHERE url IS NULL) FROM silver
  UNION ALL SELECT 'silver_news', 'source', count(*) FILTER (WHERE source IS NULL) FROM silver
  UNION ALL SELECT 'gold_news', 'article_id', count(*) FILTER (WHERE article_id IS NULL) FROM gold
  UNION ALL SELECT 'gold_news', 'reading_time_min', count(*) FILTER (WHERE reading_time_min IS NULL) FROM gold
)
"""

FILTER_IMPORTANT_SQL = "SELECT * FROM gold_ai_news WHERE importance >= 7"

UNENRICHED_SQL = _SILVER_CTE + """
SELECT article_id, title, source, url, published, content_clean FROM silver
WHERE article_id NOT IN (SELECT article_id FROM gold_ai_news WHERE article_id IS NOT NULL)
"""

ENRICHED_ARTICLES_SQL = _SILVER_CTE + """
SELECT e.article_id, e.importance, e.category, e.sentiment, e.processed_at, e.model, s.title, s.source, s.published
FROM gold_ai_news e JOIN silver s USING (article_id)
"""

ARTICLES_WITH_SCORES_SQL = _SILVER_CTE + """
SELECT s.article_id, s.title, s.source, s.published, e.importance, e.category
FROM silver s LEFT JOIN gold_ai_news e USING (article_id)
"""

MATCH_TERM_SQL = _SILVER_CTE + """
SELECT article_id, coalesce(lower(title) LIKE '%sol_ke%', false) AS in_title,
       coalesce(lower(content_clean) LIKE '%sol_ke%', false) AS in_content
FROM silver WHERE lower(title) LIKE '%sol_ke%' OR lower(content_clean) LIKE '%sol_ke%'
"""

HEADLINE_COUNTS_SQL = _SILVER_CTE + """
SELECT (SELECT count(*) FROM silver) AS articles, (SELECT count(*) FROM gold_ai_news) AS enriched,
       (SELECT count(*) FROM gold_ai_news WHERE importance >= 7) AS alerts
"""

ARTICLES_BY_SOURCE_SQL = _SILVER_CTE + "SELECT source, count(*) AS articles FROM silver GROUP BY source"

ARTICLES_BY_HOUR_SQL = _SILVER_CTE + """
SELECT publish_hour AS hour, count(*) AS articles FROM gold WHERE publish_hour IS NOT NULL
GROUP BY publish_hour ORDER BY hour
"""

ARTICLES_BY_CATEGORY_SQL = "SELECT category, count(*) AS articles FROM gold_ai_news GROUP BY category"

IMPORTANCE_DISTRIBUTION_SQL = (
    "SELECT importance, count(*) AS articles FROM gold_ai_news GROUP BY importance ORDER BY importance"
)

ENRICHMENT_BACKLOG_SQL = _SILVER_CTE + """
SELECT count(*) AS n FROM silver s WHERE NOT EXISTS (SELECT 1 FROM gold_ai_news e WHERE e.article_id = s.article_id)
"""

_RUN_ORDER = "run_at DESC, fetched DESC NULLS LAST, published DESC NULLS LAST, new_articles DESC NULLS LAST, " \
    "ai_calls DESC NULLS LAST, failures DESC NULLS LAST, duration_s DESC NULLS LAST"
_RUN_ORDER_UP = "run_at, fetched NULLS FIRST, published NULLS FIRST, new_articles NULLS FIRST, " \
    "ai_calls NULLS FIRST, failures NULLS FIRST, duration_s NULLS FIRST"

RECENT_RUNS_SQL = f"SELECT * FROM pipeline_runs ORDER BY {_RUN_ORDER} LIMIT 288"

RUN_SERIES_SQL = f"""
SELECT run_at, duration_s, published, new_articles, ai_calls FROM (
  SELECT * FROM pipeline_runs ORDER BY {_RUN_ORDER} LIMIT 288
) ORDER BY {_RUN_ORDER_UP}
"""

LAST_RUN_SQL = "SELECT max(run_at) AS t FROM pipeline_runs"


def _health(as_of: str) -> str:
    return f"""
    latest AS (SELECT * FROM pipeline_runs WHERE run_at <= TIMESTAMPTZ '{as_of}' ORDER BY {_RUN_ORDER} LIMIT 288),
    health AS (
      SELECT count(*) AS cycles, CAST(coalesce(sum(failures), 0) AS BIGINT) AS failures, max(run_at) AS last_run,
             (epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(max(run_at))) / 60000000.0 AS age_min
      FROM latest
    )"""


OPS_SUMMARY_SQL = "WITH " + _health("2026-03-10 09:00:00+00") + """
SELECT cycles, failures, CAST(age_min AS DOUBLE) AS age_min,
       CASE WHEN age_min IS NULL THEN NULL WHEN age_min < 15 THEN 'healthy' ELSE 'stale' END AS status
FROM health
"""

OPS_PAGE_SQL = _SILVER_CTE + "," + _health("2026-03-18 12:00:00+00") + """
SELECT cycles, failures, last_run, CAST(age_min AS DOUBLE) AS age_min,
       CASE WHEN age_min IS NULL THEN NULL WHEN age_min < 15 THEN 'healthy' ELSE 'stale' END AS status,
       (SELECT count(*) FROM silver s WHERE NOT EXISTS (SELECT 1 FROM gold_ai_news e WHERE e.article_id = s.article_id)) AS backlog
FROM health
"""

ALERTS_PAGE_SQL = _SILVER_CTE + """
SELECT e.article_id, e.importance, e.category, e.sentiment, e.summary, e.reason, e.keywords, e.processed_at,
       s.title, s.url, s.source, s.published
FROM gold_ai_news e JOIN silver s USING (article_id)
WHERE e.importance >= 7
ORDER BY e.processed_at DESC, e.importance DESC, e.article_id LIMIT 50
"""

ALERT_DISPLAY_ROWS_SQL = _SILVER_CTE + """
SELECT article_id, left(article_id, 12) AS short_id, coalesce(array_to_string(keywords, ', '), '') AS keywords_text,
       CASE sentiment WHEN 'positive' THEN chr(128994) WHEN 'negative' THEN chr(128308) ELSE chr(9898) END AS sentiment_icon,
       coalesce(strftime(published, '%Y-%m-%d %H:%M'), '-') AS published_text
FROM (
  SELECT e.article_id, e.keywords, e.sentiment, s.published, e.processed_at, e.importance
  FROM gold_ai_news e JOIN silver s USING (article_id)
  WHERE e.importance >= 7
  ORDER BY e.processed_at DESC, e.importance DESC, e.article_id LIMIT 50
)
"""

SEARCH_PAGE_SQL = _SILVER_CTE + """
SELECT s.article_id, s.published, s.title, s.source, s.url, e.importance, e.category
FROM silver s LEFT JOIN gold_ai_news e USING (article_id)
WHERE lower(s.title) LIKE '%kazu%' OR lower(s.content_clean) LIKE '%kazu%'
ORDER BY s.published DESC NULLS LAST, s.article_id LIMIT 100
"""

STATISTICS_PAGE_SQL = _SILVER_CTE + """
SELECT 'headline' AS panel, 'articles' AS label, (SELECT count(*) FROM silver) AS articles
UNION ALL SELECT 'headline', 'enriched', (SELECT count(*) FROM gold_ai_news)
UNION ALL SELECT 'headline', 'alerts', (SELECT count(*) FROM gold_ai_news WHERE importance >= 7)
UNION ALL SELECT 'source', source, count(*) FROM silver GROUP BY source
UNION ALL SELECT 'hour', CAST(publish_hour AS VARCHAR), count(*) FROM gold WHERE publish_hour IS NOT NULL GROUP BY publish_hour
UNION ALL SELECT 'category', category, count(*) FROM gold_ai_news GROUP BY category
UNION ALL SELECT 'importance', CAST(importance AS VARCHAR), count(*) FROM gold_ai_news GROUP BY importance
"""
