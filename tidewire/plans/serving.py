"""Derived tables and the five dashboard pages, read straight from the stored tables.

Silver and gold are derived from bronze on the fly here; the processing
cycle writes them as tables (``tidewire.plans.cycle``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.display import keywords_text, minute_text, sentiment_icon, short_id
from tidewire.functions.text import contains_term
from tidewire.operators import analytics as A
from tidewire.operators import models as M
from tidewire.operators import quality as Q
from tidewire.operators.article_tables import ArticleTables
from tidewire.session import fresh_dir, use_utc
from tidewire.tables import read_table

UTC = dt.timezone.utc


def newest_first() -> list[Column]:
    """By publish time, articles without one last."""
    return [F.col("published").desc_nulls_last(), F.col("article_id").asc()]


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bronze_news")


def _enrichments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gold_ai_news")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "pipeline_runs")


def silver(spark: SparkSession, root: str) -> DataFrame:
    return M.silver_news(_bronze(spark, root))


def gold(spark: SparkSession, root: str) -> DataFrame:
    return M.gold_news(silver(spark, root))


# --- derived tables -------------------------------------------------------

def parse_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze payload as typed, cleaned fields, before deduplication."""
    return M.parse_bronze(_bronze(spark, root))


def silver_news(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per article, the earliest-landed delivery winning."""
    return silver(spark, root)


def gold_news(spark: SparkSession, root: str) -> DataFrame:
    """Silver plus length, word count, reading time and publish hour."""
    return gold(spark, root)


def bronze_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed bronze rows and exact distinct article ids."""
    b = _bronze(spark, root)
    return b.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("article_id").alias("distinct_articles"))


def bronze_counts_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Landed bronze rows and a HyperLogLog++ estimate of distinct article ids.

    The sketch is merged from per-partition partial sketches, so no shuffle
    of ids is needed; with ``rsd`` 1% a 5% error is five standard deviations
    away, and the estimate depends only on the set of ids.
    """
    b = _bronze(spark, root)
    return b.agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("article_id", rsd).cast("bigint").alias("distinct_articles"),
    )


def read_table_or_empty(spark: SparkSession, root: str, name: str = "gold_ai_news") -> DataFrame:
    """A named table with its declared schema; zero rows when not built yet."""
    use_utc(spark)
    return read_table(spark, root, name)


# --- quality checks ---------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated article ids of silver, gold and the enrichment table."""
    s = silver(spark, root)
    return Q.union_all([
        Q.check_unique(s, "silver_news", "article_id"),
        Q.check_unique(M.gold_news(s), "gold_news", "article_id"),
        Q.check_unique(_enrichments(spark, root), "gold_ai_news", "article_id"),
    ])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the required silver and gold columns."""
    s = silver(spark, root)
    return Q.union_all([
        Q.check_not_null(s, "silver_news", Q.SILVER_REQUIRED),
        Q.check_not_null(M.gold_news(s), "gold_news", Q.GOLD_REQUIRED),
    ])


# --- joins and filters ------------------------------------------------------

def filter_important(spark: SparkSession, root: str, threshold: int = A.ALERT_LEVEL) -> DataFrame:
    return A.filter_important(_enrichments(spark, root), threshold)


def unenriched(spark: SparkSession, root: str) -> DataFrame:
    """Silver articles with no enrichment yet."""
    s = silver(spark, root).select("article_id", "title", "source", "url", "published", "content_clean")
    return A.unenriched(s, _enrichments(spark, root))


def enriched_articles(spark: SparkSession, root: str) -> DataFrame:
    e = _enrichments(spark, root).select("article_id", "importance", "category", "sentiment", "processed_at", "model")
    return A.enriched_articles(e, silver(spark, root)).select(
        "article_id", "importance", "category", "sentiment", "processed_at", "model", "title", "source", "published"
    )


def articles_with_scores(spark: SparkSession, root: str) -> DataFrame:
    s = silver(spark, root).select("article_id", "title", "source", "published")
    return A.articles_with_scores(s, _enrichments(spark, root))


def match_term(spark: SparkSession, root: str, term: str = "SOL_KE") -> DataFrame:
    return A.match_term(silver(spark, root), term)


# --- counts -------------------------------------------------------------------

def headline_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.headline_counts(silver(spark, root).select("article_id"), _enrichments(spark, root))


def articles_by_source(spark: SparkSession, root: str) -> DataFrame:
    return A.articles_by_source(silver(spark, root))


def articles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.articles_by_hour(gold(spark, root))


def articles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return A.articles_by_category(_enrichments(spark, root))


def importance_distribution(spark: SparkSession, root: str) -> DataFrame:
    return A.importance_distribution(_enrichments(spark, root))


def enrichment_backlog(spark: SparkSession, root: str) -> DataFrame:
    return A.enrichment_backlog(silver(spark, root), _enrichments(spark, root))


# --- runs ---------------------------------------------------------------------

def recent_runs(spark: SparkSession, root: str, limit: int = A.OPS_WINDOW) -> DataFrame:
    return A.recent_runs(_runs(spark, root), limit)


def run_series(spark: SparkSession, root: str, limit: int = A.OPS_WINDOW) -> DataFrame:
    return A.run_series(_runs(spark, root), limit)


def last_run(spark: SparkSession, root: str) -> DataFrame:
    return A.last_run(_runs(spark, root))


def ops_summary(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 3, 10, 9, 0, tzinfo=UTC)) -> DataFrame:
    return A.ops_summary(_runs(spark, root), as_of)


# --- pages ----------------------------------------------------------------------

def alerts(silver: DataFrame, enrichments: DataFrame, threshold: int = A.ALERT_LEVEL, limit: int = 50) -> DataFrame:
    e = A.filter_important(enrichments, threshold).select(
        "article_id", "importance", "category", "sentiment", "summary", "reason", "keywords", "processed_at"
    )
    order = [F.col("processed_at").desc(), F.col("importance").desc(), F.col("article_id").asc()]
    return A.enriched_articles(e, silver).orderBy(*order).limit(limit)


def latest(gold: DataFrame, limit: int = 100) -> DataFrame:
    return (
        gold.orderBy(*newest_first())
        .limit(limit)
        .select(
            "article_id", "published", "title", F.col("source_domain").alias("source"),
            F.col("reading_time_min").alias("min_read"), "url",
        )
    )


def found(silver: DataFrame, enrichments: DataFrame, term: str = "KAZU", limit: int = 100) -> DataFrame:
    hits = silver.where(contains_term(F.col("title"), term) | contains_term(F.col("content_clean"), term))
    scored = A.articles_with_scores(hits.select("article_id", "published", "title", "source", "url"), enrichments)
    return scored.orderBy(*newest_first()).limit(limit)


def alerts_page(spark: SparkSession, root: str, threshold: int = A.ALERT_LEVEL, limit: int = 50) -> DataFrame:
    """Newest important enriched articles with their scores and article fields."""
    return alerts(silver(spark, root), _enrichments(spark, root), threshold, limit)


def alert_display_rows(spark: SparkSession, root: str, threshold: int = A.ALERT_LEVEL, limit: int = 50) -> DataFrame:
    """Alert rows with keyword text, sentiment icon, minute-precision time and short id."""
    a = alerts_page(spark, root, threshold, limit)
    return a.select(
        "article_id",
        short_id(F.col("article_id")).alias("short_id"),
        keywords_text(F.col("keywords")).alias("keywords_text"),
        sentiment_icon(F.col("sentiment")).alias("sentiment_icon"),
        minute_text(F.col("published")).alias("published_text"),
    )


def latest_news_page(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The most recently published distinct articles with their reading time."""
    return latest(gold(spark, root), limit)


def search_page(spark: SparkSession, root: str, term: str = "KAZU", limit: int = 100) -> DataFrame:
    """Articles containing ``term``, newest first, with importance and category when enriched."""
    return found(silver(spark, root), _enrichments(spark, root), term, limit)


def stored_pages(tables: ArticleTables, enrichments: DataFrame) -> DataFrame:
    """The lines of the alerts, latest-news and search pages (``page, pos, article_id, title, published``).

    They are read from the stored article tables alone, so they change with a refresh only.
    """
    articles = tables.read("silver_news")
    pages = {
        "alerts": (alerts(articles, enrichments), [F.col("processed_at").desc(), F.col("importance").desc(), F.col("article_id")]),
        "latest": (latest(tables.read("gold_news")), newest_first()),
        "search": (found(articles, enrichments), newest_first()),
    }
    # A page has a hundred lines at most, so numbering them in one task is no burden.
    lines = [
        page.select(
            F.lit(name).alias("page"), F.row_number().over(Window.orderBy(*order)).alias("pos"), "article_id", "title", "published")
        for name, (page, order) in pages.items()
    ]
    return reduce(DataFrame.unionByName, lines)


def pages_from_store(spark: SparkSession, root: str, store: str | None = None,
                     first_until: dt.datetime = dt.datetime(2026, 3, 12, tzinfo=UTC)) -> DataFrame:
    """The pages before and after a refresh of the stored tables; ``refresh`` tells whose tables were read.

    The first refresh knows bronze landed before ``first_until``, the second all of it.
    """
    work = store or fresh_dir(spark, "pages")
    tables, bronze = ArticleTables(spark, f"{work}/articles"), _bronze(spark, root)
    for number, rows in enumerate([bronze.where(F.col("ingested_at") < A.ts_lit(first_until)), bronze], 1):
        tables.refresh(M.silver_news(rows))
        lines = stored_pages(tables, _enrichments(spark, root))
        lines.select(F.lit(number).alias("refresh"), "*").write.mode("append").parquet(f"{work}/pages")
    return spark.read.parquet(f"{work}/pages")


def statistics_page(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts and the source, hour, category and importance charts as (panel, label, articles).

    Each source table is aggregated once with grouping sets: one pass over
    gold gives the article total, the per-source and the per-hour counts;
    one pass over the enrichments gives their total, the alert count and
    the per-category and per-importance counts.
    """
    g = gold(spark, root).select(F.col("source_domain").alias("source"), "publish_hour")
    articles = g.groupingSets([[], ["source"], ["publish_hour"]], "source", "publish_hour").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("articles"))
    gid = F.col("gid")
    article_rows = articles.where((gid != 2) | F.col("publish_hour").isNotNull()).select(
        F.when(gid == 3, F.lit("headline")).when(gid == 1, F.lit("source")).otherwise(F.lit("hour")).alias("panel"),
        F.when(gid == 3, F.lit("articles")).when(gid == 1, F.col("source"))
        .otherwise(F.col("publish_hour").cast("string")).alias("label"),
        "articles",
    )
    e = _enrichments(spark, root).select("category", "importance")
    scored = e.groupingSets([[], ["category"], ["importance"]], "category", "importance").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("importance") >= A.ALERT_LEVEL).cast("bigint").alias("alerts"))
    totals = scored.where(gid == 3).select(
        F.explode(F.array(
            F.struct(F.lit("enriched").alias("label"), F.col("articles").alias("articles")),
            F.struct(F.lit("alerts").alias("label"), F.col("alerts").alias("articles")),
        )).alias("r")).select(F.lit("headline").alias("panel"), "r.label", "r.articles")
    charts = scored.where(gid != 3).select(
        F.when(gid == 1, F.lit("category")).otherwise(F.lit("importance")).alias("panel"),
        F.when(gid == 1, F.col("category")).otherwise(F.col("importance").cast("string")).alias("label"),
        "articles",
    )
    # Headlines stay when a table is empty and its grouping sets have no rows.
    zeros = spark.range(1).select(F.explode(F.array(*map(F.lit, ("articles", "enriched", "alerts")))).alias("label")).select(
        F.lit("headline").alias("panel"), "label", F.lit(0).cast("bigint").alias("articles"))
    return Q.union_all([article_rows, totals, charts, zeros]).groupBy("panel", "label").agg(F.sum("articles").alias("articles"))


def ops_page(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 3, 18, 12, 0, tzinfo=UTC)) -> DataFrame:
    """Cycles, failures, last run, age, status and enrichment backlog at ``as_of``."""
    health = A.runs_health(_runs(spark, root), as_of)
    backlog = A.enrichment_backlog(silver(spark, root), _enrichments(spark, root)).withColumnRenamed("n", "backlog")
    return health.crossJoin(backlog).select("cycles", "failures", "last_run", "age_min", "status", "backlog")
