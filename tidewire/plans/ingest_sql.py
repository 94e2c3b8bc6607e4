"""DuckDB statements stating what some topic jobs return, used to test them."""

from tidewire.plans.serving_sql import _ISO, _SILVER_CTE

_RECORDS = """
records AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", value, TRY(decode(value)) AS raw_txt
  FROM topic_records
),
json_records AS (
  SELECT *, CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt FROM records
),
typed AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_object,
         json_type(txt, '$.article_id') AS t_article_id, json_type(txt, '$.title') AS t_title,
         json_type(txt, '$.url') AS t_url, json_type(txt, '$.source') AS t_source,
         json_type(txt, '$.published') AS t_published, json_type(txt, '$.content') AS t_content,
         json_type(txt, '$.fetched_at') AS t_fetched_at
  FROM json_records
),
timed AS (
  SELECT *,
    CASE WHEN t_published = 'VARCHAR' AND regexp_full_match(txt->>'$.published', {iso})
         THEN TRY_CAST(trim(txt->>'$.published') AS TIMESTAMPTZ) END AS i_published,
    CASE WHEN t_fetched_at = 'VARCHAR' AND regexp_full_match(txt->>'$.fetched_at', {iso})
         THEN TRY_CAST(trim(txt->>'$.fetched_at') AS TIMESTAMPTZ) END AS i_fetched_at
  FROM typed
),
checked AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'value is null'
    WHEN raw_txt IS NULL THEN 'value is not valid UTF-8'
    WHEN NOT is_object THEN 'value is not exactly one JSON object'
    WHEN coalesce(t_article_id, '') <> 'VARCHAR' THEN 'article_id is missing or not a string'
    WHEN coalesce(t_title, '') <> 'VARCHAR' THEN 'title is missing or not a string'
    WHEN coalesce(t_url, '') <> 'VARCHAR' THEN 'url is missing or not a string'
    WHEN coalesce(t_source, '') <> 'VARCHAR' THEN 'source is missing or not a string'
    WHEN NOT (t_published IS NULL OR t_published = 'NULL' OR i_published IS NOT NULL)
      THEN 'published is not an ISO-8601 date-time'
    WHEN NOT (t_content IS NULL OR t_content = 'VARCHAR') THEN 'content is not a string'
    WHEN NOT (t_fetched_at IS NULL OR i_fetched_at IS NOT NULL) THEN 'fetched_at is not an ISO-8601 date-time'
  END AS error
  FROM timed
)
""".format(iso=_ISO)

VALIDATE_MESSAGES_SQL = "WITH " + _RECORDS + """
SELECT partition, "offset", error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN txt->>'$.article_id' END AS article_id,
       CASE WHEN error IS NULL THEN txt->>'$.title' END AS title,
       CASE WHEN error IS NULL THEN txt->>'$.url' END AS url,
       CASE WHEN error IS NULL THEN txt->>'$.source' END AS source,
       CASE WHEN error IS NULL THEN i_published END AS published,
       CASE WHEN error IS NULL THEN coalesce(txt->>'$.content', '') END AS content,
       CASE WHEN error IS NULL THEN i_fetched_at END AS fetched_at
FROM checked
"""

INGEST_COUNTS_SQL = "WITH " + _RECORDS + """
SELECT count(*) AS records, count(*) FILTER (WHERE error IS NULL) AS consumed,
       count(*) FILTER (WHERE error IS NOT NULL) AS dead,
       count(DISTINCT CASE WHEN error IS NULL THEN txt->>'$.article_id' END) AS distinct_articles
FROM checked
"""

NEW_ARTICLE_COUNT_SQL = _SILVER_CTE + ", " + _RECORDS + """,
ids AS (
  SELECT article_id FROM bronze_news
  UNION SELECT txt->>'$.article_id' FROM checked WHERE error IS NULL
)
SELECT (SELECT count(*) FROM silver) AS "before", (SELECT count(*) FROM ids) AS "after",
       (SELECT count(*) FROM ids) - (SELECT count(*) FROM silver) AS new_articles
"""

RECORD_RUN_SQL = _SILVER_CTE + ", " + _RECORDS + """,
ids AS (
  SELECT article_id FROM bronze_news
  UNION SELECT txt->>'$.article_id' FROM checked WHERE error IS NULL
),
consumed AS (SELECT CAST(count(*) AS INTEGER) AS n FROM checked WHERE error IS NULL)
SELECT TIMESTAMPTZ '2026-03-20 00:00:00+00' AS run_at, (SELECT n FROM consumed) AS fetched,
       (SELECT n FROM consumed) AS published,
       CAST((SELECT count(*) FROM ids) - (SELECT count(*) FROM silver) AS INTEGER) AS new_articles,
       0 AS ai_calls, 0 AS failures, 12.35 AS duration_s
"""

RESUME_INGEST_AFTER_STOP_SQL = "WITH " + _RECORDS + """
SELECT partition AS kafka_partition, "offset" AS kafka_offset, txt->>'$.article_id' AS article_id, 1 AS landings
FROM checked WHERE error IS NULL
"""
