"""Enrichment work selection, prompts, response checks and outcome resolution.

The queue is the anti join of silver and the enrichment table, cut to the
cycle's share of a daily budget.  Model calls are logged one row per
attempt; everything after the calls (outcomes, batch stops, upserts) is
derived from that log, so no call is ever repeated to recompute a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.analytics import ts_lit, unenriched

from tidewire.operators.enrichment_rules import OUTPUT_FIELDS, quota_error, with_enrichment_fields

DAILY_BUDGET = 200
PER_CYCLE = 10
MAX_ATTEMPTS = 3
EXCERPT_CHARS = 1500
PROVIDERS = ["atlas/flash-lite-x", "boreal/instant-8b-x"]

PROMPT_TEMPLATE = (
    "You are an editor triaging a news wire. Read the article below and answer with one JSON object "
    "and nothing else.\n\n"
    "Keys:\n"
    '- "summary": a summary of 2 to 3 sentences.\n'
    '- "importance": an integer from 1 to 10; 8 and above is major news, 5 to 7 notable, 1 to 4 routine.\n'
    '- "category": one of world, politics, business, tech, science, health, sports, entertainment, other.\n'
    '- "keywords": a list of 3 to 6 short lower-case keywords.\n'
    '- "sentiment": one of positive, neutral, negative.\n'
    '- "reason": one sentence explaining the importance score.\n\n'
    "Source: %s\nTitle: %s\n\nArticle:\n%s\n"
)


def budget_left(runs: DataFrame, as_of: dt.datetime, daily: int = DAILY_BUDGET,
                per_cycle: int = PER_CYCLE) -> DataFrame:
    """Calls used since the start of ``as_of``'s UTC day, calls remaining, this cycle's limit."""
    now = ts_lit(as_of)
    today = runs.where((F.col("run_at") >= F.date_trunc("day", now)) & (F.col("run_at") <= now))
    used = F.coalesce(F.sum(F.coalesce(F.col("ai_calls"), F.lit(0))), F.lit(0)).cast("bigint")
    return (
        today.agg(used.alias("used"))
        .withColumn("remaining", F.greatest(F.lit(0), F.lit(daily) - F.col("used")).cast("bigint"))
        .withColumn("cycle_limit", F.least(F.lit(per_cycle), F.col("remaining")).cast("bigint"))
    )


def queue_order() -> list[Column]:
    """Newest first by publish time (unknown times last), then by article id."""
    return [F.col("published").desc_nulls_last(), F.col("article_id").asc()]


def queue(silver: DataFrame, enrichments: DataFrame, limit: int) -> DataFrame:
    """The newest ``limit`` unenriched articles with their publish time (a top-k, never a full sort)."""
    backlog = unenriched(silver.select("article_id", "title", "source", "url", "published", "content_clean"),
                         enrichments)
    return backlog.orderBy(*queue_order()).limit(max(0, int(limit)))


def pending_articles(silver: DataFrame, enrichments: DataFrame, limit: int) -> DataFrame:
    """The enrichment queue of one cycle, newest first."""
    return queue(silver, enrichments, limit).select("article_id", "title", "source", "url", "content_clean")


def excerpt(content: Column) -> Column:
    return F.substring(F.coalesce(content, F.lit("")), 1, EXCERPT_CHARS)


def build_prompts(articles: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """The model prompt of each article from its source, title and content excerpt.

    The article id is never part of the prompt.
    """
    ex = excerpt(F.col("content_clean"))
    return articles.select(
        "article_id", "source", "title", ex.alias("excerpt"),
        F.format_string(template, F.coalesce("source", F.lit("")), F.coalesce("title", F.lit("")), ex).alias("prompt"),
    )


def validate_enrichments(attempts: DataFrame) -> DataFrame:
    """Each logged response with ``valid`` and the six output fields when valid."""
    checked = with_enrichment_fields(attempts.where(F.col("response").isNotNull()).select(
        "run_at", "article_id", "attempt", "response"))
    return checked.select(
        "run_at", "article_id", "attempt", F.col("fields").isNotNull().alias("valid"),
        *[F.col(f"fields.{f}").alias(f) for f in OUTPUT_FIELDS],
    )


def quota_errors(attempts: DataFrame) -> DataFrame:
    """Each failed call with whether its error reports an exhausted quota."""
    return attempts.where(F.col("error").isNotNull()).select(
        "run_at", "article_id", "attempt", "model", quota_error(F.col("error")).alias("is_quota"))


def latest_run_rows(attempts: DataFrame) -> DataFrame:
    """For each article, only the attempt rows of its latest run.

    The latest run per article is a partial-aggregated ``max`` joined back
    on (article, run), so an article with very many attempts is combined
    before the shuffle and a skewed join can be split by adaptive execution.
    """
    latest = attempts.groupBy("article_id").agg(F.max("run_at").alias("run_at"))
    return attempts.join(latest, ["article_id", "run_at"], "left_semi")


def resolve_attempts(attempts: DataFrame, providers: list[str] = PROVIDERS,
                     keys: tuple[str, ...] = ("article_id",)) -> DataFrame:
    """One outcome per group of attempt rows (by default per article).

    ``ok`` with the model of the lowest accepted attempt and its fields;
    otherwise ``quota_exhausted`` when every provider reported a quota error;
    otherwise ``failed`` with the error of the highest attempt.
    """
    checked = with_enrichment_fields(attempts.select(*keys, "attempt", "model", "error", "response"), name="_fields")
    accepted = F.col("error").isNull() & F.col("_fields").isNotNull()
    quota_model = F.when(quota_error(F.col("error")), F.col("model"))
    grouped = checked.select(*keys, "attempt", "model", "error", accepted.alias("_ok"),
                             "_fields", quota_model.alias("_quota_model"))
    agg = grouped.groupBy(*keys).agg(
        F.min_by(F.struct("model", "_fields"), F.when(F.col("_ok"), F.col("attempt"))).alias("_win"),
        F.max(F.col("_ok")).alias("_any_ok"),
        F.max_by(F.col("error"), F.col("attempt")).alias("_last_error"),
        F.collect_set("_quota_model").alias("_quota_models"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
    )
    all_quota = F.size(F.array_except(F.array(*[F.lit(p) for p in providers]), F.col("_quota_models"))) == 0
    status = (
        F.when(F.col("_any_ok"), F.lit("ok"))
        .when(all_quota, F.lit("quota_exhausted"))
        .otherwise(F.lit("failed"))
    )
    return agg.select(
        *keys, status.alias("status"),
        F.when(F.col("_any_ok"), F.col("_win.model")).alias("model"),
        "attempts",
        F.when(~F.col("_any_ok"), F.col("_last_error")).alias("error"),
        F.when(F.col("_any_ok"), F.col("_win._fields")).alias("fields"),
    )


def enrich_batch(attempts: DataFrame, providers: list[str] = PROVIDERS) -> DataFrame:
    """Replay each run's batch in queue order; a quota-exhausted article stops the rest.

    Articles of a run are positioned by their earliest attempt; results
    before the stop are kept, failed articles do not stop the batch.
    """
    outcomes = resolve_attempts(attempts, providers, keys=("run_at", "article_id"))
    first_seen = attempts.groupBy("run_at", "article_id").agg(F.min("attempted_at").alias("_first"))
    run = Window.partitionBy("run_at")
    positioned = outcomes.join(first_seen, ["run_at", "article_id"]).withColumn(
        "position", (F.row_number().over(run.orderBy("_first", "article_id")) - 1).cast("int"))
    stop_at = F.min(F.when(F.col("status") == "quota_exhausted", F.col("position"))).over(run)
    status = F.when(stop_at.isNotNull() & (F.col("position") > stop_at), F.lit("abandoned")).otherwise(F.col("status"))
    return positioned.select(
        "run_at", "article_id", "position", status.alias("status"), (status == "ok").alias("stored"))


def results_from_attempts(attempts: DataFrame, now: dt.datetime, providers: list[str] = PROVIDERS) -> DataFrame:
    """Successful outcomes of each article's latest run as enrichment rows stamped ``now``."""
    ok = resolve_attempts(latest_run_rows(attempts), providers).where(F.col("status") == "ok")
    return ok.select(
        "article_id",
        *[F.col(f"fields.{f}").alias(f) for f in OUTPUT_FIELDS],
        "model", ts_lit(now).alias("processed_at"),
    )


def upsert(existing: DataFrame, results: DataFrame) -> DataFrame:
    """Rows of ``existing`` without a result, plus every result: one row per article id."""
    return existing.join(results.select("article_id"), "article_id", "left_anti").unionByName(results)
