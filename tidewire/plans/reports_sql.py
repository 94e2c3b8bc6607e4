"""DuckDB statements stating what the report jobs return, used to test them."""

from tidewire.plans.ingest_sql import _RECORDS
from tidewire.plans.serving_sql import PARSE_BRONZE_SQL, _SILVER_CTE, _instant, _text

SILVER_NEWS_BY_SOURCE_DAY_SQL = _SILVER_CTE + """
SELECT source, CAST(published AS DATE) AS day, count(*) AS articles
FROM silver WHERE published IS NOT NULL GROUP BY ALL
"""

# The trimmed characters are those of Unicode's White_Space property.
TRENDING_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT DISTINCT article_id, CAST(processed_at AS DATE) AS day,
         regexp_replace(lower(word), '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS keyword
  FROM gold_ai_news, unnest(keywords) AS k(word)
),
daily AS (SELECT day, keyword, count(*) AS articles FROM words WHERE keyword <> '' GROUP BY ALL)
SELECT day, keyword, articles,
       CAST(coalesce((SELECT sum(b.articles) FROM daily b
                      WHERE b.keyword = a.keyword AND b.day >= a.day - 7 AND b.day < a.day), 0) AS BIGINT) AS week_before
FROM daily a
"""

ALERT_LATENCY_SQL = _SILVER_CTE + """
, delays AS (
  SELECT CAST(processed_at AS DATE) AS day, published,
         (epoch_us(processed_at) - epoch_us(published)) / 60e6 AS total,
         (epoch_us(s.ingested_at) - epoch_us(published)) / 60e6 AS landing
  FROM gold_ai_news JOIN silver s USING (article_id) WHERE importance >= 7
)
SELECT day, count(*) AS alerts, count(*) - count(published) AS undated,
       count(*) FILTER (WHERE total <= 5) AS within_5_min,
       list_sort(list(total) FILTER (WHERE total IS NOT NULL))[CAST(ceil(count(total) * 50 / 100) AS INT)] AS total_p50,
       list_sort(list(total) FILTER (WHERE total IS NOT NULL))[CAST(ceil(count(total) * 95 / 100) AS INT)] AS total_p95,
       list_sort(list(landing) FILTER (WHERE landing IS NOT NULL))[CAST(ceil(count(landing) * 50 / 100) AS INT)] AS landing_p50
FROM delays GROUP BY day
"""

ARTICLE_REVISIONS_SQL = f"""
WITH parsed AS ({PARSE_BRONZE_SQL}),
deliveries AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY article_id, kafka_partition, kafka_offset ORDER BY ingested_at) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(title) OVER w IS DISTINCT FROM title
            OR lag(content_clean) OVER w IS DISTINCT FROM content_clean AS starts
  FROM deliveries WINDOW w AS (PARTITION BY article_id ORDER BY ingested_at, kafka_partition, kafka_offset)
),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER
                 (PARTITION BY article_id ORDER BY ingested_at, kafka_partition, kafka_offset) AS BIGINT) AS revision
  FROM marked
)
SELECT article_id, revision, any_value(title) AS title, any_value(content_clean) AS content_clean,
       min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY article_id ORDER BY revision) AS valid_to,
       count(*) AS deliveries
FROM numbered GROUP BY article_id, revision
"""

LANDING_AUDIT_SQL = "WITH " + _RECORDS + f"""
, messages AS (
  SELECT partition, "offset", error IS NULL AS valid, txt->>'$.article_id' AS article_id, txt->>'$.title' AS title,
         txt->>'$.url' AS url, txt->>'$.source' AS source, i_published AS published,
         coalesce(txt->>'$.content', '') AS content
  FROM checked
),
landed AS (
  SELECT kafka_partition, kafka_offset, article_id, {_text('title')} AS title, {_text('url')} AS url,
         {_text('source')} AS source, {_instant('published')} AS published, coalesce({_text('content')}, '') AS content
  FROM bronze_news
),
compared AS (
  SELECT coalesce(partition, kafka_partition) AS part, coalesce("offset", kafka_offset) AS pos, valid,
         m.partition IS NOT NULL AS sent, count(l.kafka_partition) AS copies,
         bool_or((m.article_id, m.title, m.url, m.source, m.published, m.content) IS DISTINCT FROM
                 (l.article_id, l.title, l.url, l.source, l.published, l.content)) AS differs
  FROM messages m FULL JOIN landed l ON partition = kafka_partition AND "offset" = kafka_offset
  GROUP BY ALL
),
reached AS (SELECT *, max(pos) FILTER (WHERE copies > 0) OVER (PARTITION BY part) AS last FROM compared)
SELECT part AS kafka_partition, any_value(last) AS committed_offset,
       count(*) FILTER (WHERE valid AND copies = 0 AND pos <= last) AS missing,
       count(*) FILTER (WHERE copies > 1) AS repeated,
       count(*) FILTER (WHERE valid AND copies > 0 AND differs) AS changed,
       count(*) FILTER (WHERE NOT valid AND copies > 0) AS unexpected,
       count(*) FILTER (WHERE NOT sent) AS expired,
       count(*) FILTER (WHERE sent AND (last IS NULL OR pos > last)) AS waiting
FROM reached GROUP BY part
"""
