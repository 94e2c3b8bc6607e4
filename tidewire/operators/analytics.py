"""Dashboard operators: joins of scores to articles, filters, counts, top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import contains_term

ALERT_LEVEL = 7
HEALTHY_MINUTES = 15.0
OPS_WINDOW = 288


def ts_lit(instant: dt.datetime) -> Column:
    """A timestamp literal for a UTC instant (naive values are taken as UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return F.lit(instant.astimezone(dt.timezone.utc)).cast("timestamp")


def filter_important(enrichments: DataFrame, threshold: int = ALERT_LEVEL) -> DataFrame:
    """Enrichments with importance at or above ``threshold`` (1 to 10)."""
    if not 1 <= threshold <= 10:
        raise ValueError("threshold must be between 1 and 10")
    return enrichments.where(F.col("importance") >= F.lit(threshold))


def unenriched(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Silver articles without an enrichment: the work queue before ordering."""
    return silver.join(enrichments.select("article_id"), "article_id", "left_anti")


def enriched_articles(enrichments: DataFrame, silver: DataFrame) -> DataFrame:
    """Enrichment scores joined to the fields of their silver article."""
    return enrichments.join(silver.select("article_id", "title", "url", "source", "published"), "article_id", "inner")


def articles_with_scores(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Every silver article with importance and category, null when unscored."""
    return silver.join(enrichments.select("article_id", "importance", "category"), "article_id", "left")


def match_term(silver: DataFrame, term: str) -> DataFrame:
    """Articles whose title or cleaned content contains ``term`` (LIKE wildcards, any case)."""
    in_title = F.coalesce(contains_term(F.col("title"), term), F.lit(False))
    in_content = F.coalesce(contains_term(F.col("content_clean"), term), F.lit(False))
    return (
        silver.select("article_id", in_title.alias("in_title"), in_content.alias("in_content"))
        .where(F.col("in_title") | F.col("in_content"))
    )


def count_by(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Rows per distinct value of ``key`` (partial counts combine before the shuffle)."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("articles"))
    return out.withColumnRenamed(key, alias) if alias else out


def articles_by_source(silver: DataFrame) -> DataFrame:
    return count_by(silver, "source")


def articles_by_hour(gold: DataFrame) -> DataFrame:
    return (
        count_by(gold.where(F.col("publish_hour").isNotNull()), "publish_hour", "hour")
        .orderBy("hour")
    )


def articles_by_category(enrichments: DataFrame) -> DataFrame:
    return count_by(enrichments, "category")


def importance_distribution(enrichments: DataFrame) -> DataFrame:
    return count_by(enrichments, "importance").orderBy("importance")


def headline_counts(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    """Articles, enriched articles and alerts at the fixed level 7, as one row."""
    articles = silver.agg(F.count(F.lit(1)).alias("articles"))
    scored = enrichments.agg(
        F.count(F.lit(1)).alias("enriched"),
        F.count_if(F.col("importance") >= ALERT_LEVEL).cast("bigint").alias("alerts"),
    )
    return articles.crossJoin(scored)


def enrichment_backlog(silver: DataFrame, enrichments: DataFrame) -> DataFrame:
    return unenriched(silver.select("article_id"), enrichments).agg(F.count(F.lit(1)).alias("n"))


RUN_COLUMNS = ["run_at", "fetched", "published", "new_articles", "ai_calls", "failures", "duration_s"]


def recent_runs(runs: DataFrame, limit: int = OPS_WINDOW) -> DataFrame:
    """Latest ``limit`` cycles, newest first; ties by the other columns, descending."""
    return runs.orderBy(*[F.col(c).desc_nulls_last() for c in RUN_COLUMNS]).limit(limit)


def run_series(runs: DataFrame, limit: int = OPS_WINDOW) -> DataFrame:
    """The latest cycles' duration, consumed, new articles and calls, oldest first."""
    return (
        recent_runs(runs, limit)
        .orderBy(*[F.col(c).asc_nulls_first() for c in RUN_COLUMNS])
        .select("run_at", "duration_s", "published", "new_articles", "ai_calls")
    )


def last_run(runs: DataFrame) -> DataFrame:
    return runs.agg(F.max("run_at").alias("t"))


def runs_health(runs: DataFrame, as_of: dt.datetime, limit: int = OPS_WINDOW) -> DataFrame:
    """Cycles and failures over the latest runs up to ``as_of``, last run, age and status."""
    now = ts_lit(as_of)
    latest = recent_runs(runs.where(F.col("run_at") <= now), limit)
    age = (F.unix_micros(now) - F.unix_micros(F.max("run_at"))) / F.lit(60_000_000.0)
    return latest.agg(
        F.count(F.lit(1)).alias("cycles"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
        F.max("run_at").alias("last_run"),
        age.alias("age_min"),
    ).withColumn(
        "status",
        F.when(F.col("age_min").isNull(), F.lit(None).cast("string"))
        .when(F.col("age_min") < HEALTHY_MINUTES, F.lit("healthy"))
        .otherwise(F.lit("stale")),
    )


def ops_summary(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    return runs_health(runs, as_of).select("cycles", "failures", "age_min", "status")
