"""Reports over days and histories: sources, keywords, alert delays, edits, landing and the backlog's order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import history
from tidewire.operators import models as M
from tidewire.operators import stories
from tidewire.operators.analytics import filter_important, unenriched
from tidewire.operators.importance import predict_importance
from tidewire.operators.validate import distinct_records, validate_messages
from tidewire.session import use_utc
from tidewire.sources.topic import read_topic_batch
from tidewire.tables import read_table, stored, table_path

# Unicode's white space: U+0009 to U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000 to
# U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
PROMISED_MINUTES = 5
TREND_DAYS = 7


def silver_news_by_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Articles per source and UTC publish day; articles without a publish time are left out."""
    use_utc(spark)
    dated = M.silver_news(read_table(spark, root, "bronze_news")).where(F.col("published").isNotNull())
    return dated.groupBy("source", F.to_date("published").alias("day")).agg(F.count(F.lit(1)).alias("articles"))


def story_groups(spark: SparkSession, root: str) -> DataFrame:
    """The story that each article belongs to, its size and its sources; see ``tidewire.operators.stories``."""
    use_utc(spark)
    articles = M.silver_news(read_table(spark, root, "bronze_news")).select("article_id", "title", "published", "source")
    return stories.story_groups(stored(articles, "articles"))


def trending_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Articles per keyword and day beside those of the week before that day.

    Keywords are compared in lower case without outer white space.  The window runs
    over daily counts, so a keyword has at most one row per day in it.
    """
    use_utc(spark)
    compared = F.array_distinct(F.transform("keywords", lambda k: F.btrim(F.lower(k), F.lit(WHITE_SPACE))))
    words = read_table(spark, root, "gold_ai_news").select(
        F.to_date("processed_at").alias("day"), F.explode(compared).alias("keyword")).where("keyword <> ''")
    daily = words.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("articles"))
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-TREND_DAYS, -1)
    return daily.withColumn("week_before", F.coalesce(F.sum("articles").over(week), F.lit(0)))


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60e6)


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how long alerts took from publication to landing and to enrichment, in minutes.

    Only bronze rows of alerts are deduplicated and parsed.  The percentiles are
    exact; a day's alerts are bounded by the daily budget of model calls.
    """
    use_utc(spark)
    alerts = filter_important(read_table(spark, root, "gold_ai_news")).select("article_id", "processed_at")
    landed = read_table(spark, root, "bronze_news").join(alerts.select("article_id"), "article_id", "left_semi")
    articles = M.silver_news(landed).select("article_id", "published", "ingested_at")
    delays = alerts.join(articles, "article_id").select(
        F.to_date("processed_at").alias("day"), "published",
        _minutes("published", "processed_at").alias("total"), _minutes("published", "ingested_at").alias("landing"))

    def smallest_covering(share: float, delay: str) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {delay})")

    return delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("published").isNull()).alias("undated"),
        F.count_if(F.col("total") <= PROMISED_MINUTES).alias("within_5_min"),
        smallest_covering(0.5, "total").alias("total_p50"),
        smallest_covering(0.95, "total").alias("total_p95"),
        smallest_covering(0.5, "landing").alias("landing_p50"),
    )


def article_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each wording every article was delivered with, and from when to when it was current."""
    use_utc(spark)
    return history.article_revisions(read_table(spark, root, "bronze_news"))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records lost, landed twice, altered, wrongly accepted or still waiting."""
    use_utc(spark)
    records = distinct_records(read_topic_batch(spark, table_path(root, "topic_records")))
    return history.landing_audit(validate_messages(records), read_table(spark, root, "bronze_news"))


def rank_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Predicted importance of every article not yet enriched, so likely alerts can go first.

    Enriched articles whose id starts with 0 or 1 are never learned from.  They are
    returned too, marked ``enriched``, to measure the predictions by.
    """
    use_utc(spark)
    silver = M.silver_news(read_table(spark, root, "bronze_news")).select("article_id", "title", "content_clean")
    enrichments = read_table(spark, root, "gold_ai_news").select("article_id", "importance")
    held_out = F.substring("article_id", 1, 1).isin("0", "1")
    scored = silver.join(enrichments, "article_id").where(~held_out)
    tested = silver.where(held_out).join(enrichments, "article_id", "left_semi").withColumn("enriched", F.lit(True))
    waiting = unenriched(silver, enrichments).withColumn("enriched", F.lit(False))
    return predict_importance(scored, tested.unionByName(waiting)).select("article_id", "enriched", "predicted")
