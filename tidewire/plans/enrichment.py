"""Enrichment jobs: budget, queue, prompts, model calls with failover, outcomes, upserts.

The recorded model calls (``model_attempts``) stand in for live providers:
a replay provider answers each call with the recorded response or error
for that article and attempt, so the whole cycle runs, and is checked,
without network access.  Live providers plug into the same ``Provider`` list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import enrich as E
from tidewire.operators.budget import replayed
from tidewire.operators.enrichment_store import EnrichmentLog
from tidewire.operators.failover import Provider, infer_with_failover as call_models, replay_provider
from tidewire.plans.serving import silver
from tidewire.schemas import TABLES
from tidewire.session import fresh_dir, ship_package, use_utc
from tidewire.sources.chat import RecordedReplies, chat_provider
from tidewire.sources.topic import table_stream
from tidewire.streaming.alerts import SHOWN, AlertSender
from tidewire.tables import read_table, stored, table_path

UTC = dt.timezone.utc
CYCLE_AS_OF = dt.datetime(2026, 3, 18, 1, 0, tzinfo=UTC)
UPSERT_NOW = dt.datetime(2026, 3, 20, 0, 0, tzinfo=UTC)


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    ship_package(spark)
    return read_table(spark, root, "model_attempts")


def replay_providers(labels: list[str] = E.PROVIDERS) -> list[Provider]:
    return [replay_provider(label) for label in labels]


def budget_left(spark: SparkSession, root: str, as_of: dt.datetime = CYCLE_AS_OF,
                daily: int = E.DAILY_BUDGET, per_cycle: int = E.PER_CYCLE) -> DataFrame:
    """Calls used today, calls remaining and this cycle's limit at ``as_of``."""
    use_utc(spark)
    return E.budget_left(read_table(spark, root, "pipeline_runs"), as_of, daily, per_cycle)


def cycle_limit(spark: SparkSession, root: str, as_of: dt.datetime, daily: int = E.DAILY_BUDGET,
                per_cycle: int = E.PER_CYCLE) -> int:
    """The cycle's limit as a number: a one-row control value for the queue's top-k."""
    return int(budget_left(spark, root, as_of, daily, per_cycle).first().cycle_limit)


def pending_articles(spark: SparkSession, root: str, as_of: dt.datetime = CYCLE_AS_OF) -> DataFrame:
    """The newest unenriched articles, cut to the cycle's budget-derived limit."""
    limit = cycle_limit(spark, root, as_of)
    return E.pending_articles(silver(spark, root), read_table(spark, root, "gold_ai_news"), limit)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The model prompt of every unenriched article."""
    s = silver(spark, root).select("article_id", "title", "source", "url", "published", "content_clean")
    return E.build_prompts(E.unenriched(s, read_table(spark, root, "gold_ai_news")))


def validate_enrichments(spark: SparkSession, root: str) -> DataFrame:
    return E.validate_enrichments(_attempts(spark, root))


def quota_errors(spark: SparkSession, root: str) -> DataFrame:
    return E.quota_errors(_attempts(spark, root))


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Each article's outcome from the rows of its latest run."""
    return E.resolve_attempts(E.latest_run_rows(_attempts(spark, root))).drop("fields")


def enrich_batch(spark: SparkSession, root: str) -> DataFrame:
    return E.enrich_batch(_attempts(spark, root))


def upsert_enrichments(spark: SparkSession, root: str, now: dt.datetime = UPSERT_NOW) -> DataFrame:
    """Apply the successful results of the attempt log to the enrichment table."""
    results = E.results_from_attempts(_attempts(spark, root), now)
    log = EnrichmentLog(spark, fresh_dir(spark, "enrichments"), base=read_table(spark, root, "gold_ai_news"))
    log.append(results)
    return log.current()


def replay_context(attempts: DataFrame) -> DataFrame:
    """Per article, the recorded (attempt, response, error) of its latest run.

    At most a few attempts per article, so the collected list stays small.
    """
    latest = E.latest_run_rows(attempts)
    return latest.groupBy("article_id").agg(
        F.collect_list(F.struct("attempt", "response", "error")).alias("replay"))


def infer_with_failover(spark: SparkSession, root: str, providers: list[Provider] | None = None,
                        interval_s: float = 0.0, store: str | None = None) -> DataFrame:
    """Call the providers with failover for every article of the attempt log.

    The calls run once: their log is written to ``store`` and the result is
    read back from there, so later actions never call a model again.
    """
    attempts = _attempts(spark, root)
    articles = attempts.select("article_id").distinct()
    prompts = E.build_prompts(silver(spark, root).select("article_id", "title", "source", "content_clean"))
    queue = (
        articles.join(prompts.select("article_id", "prompt"), "article_id", "left")
        .join(replay_context(attempts), "article_id", "left")
        .select(F.lit(0).cast("bigint").alias("queue_pos"), "article_id",
                F.coalesce("prompt", F.lit("")).alias("prompt"), "replay")
    )
    target = f"{store or fresh_dir(spark, 'model-calls')}/attempt_log"
    call_models(queue, providers or replay_providers(), E.MAX_ATTEMPTS, interval_s).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("article_id", "attempt", "model", "response", "error")


def reply_context(replies: DataFrame) -> DataFrame:
    """Per article, its recorded HTTP replies; a few per article."""
    return replies.groupBy("article_id").agg(F.collect_list(F.struct("attempt", "status", "body")).alias("replay"))


def recorded_chat_providers(labels: list[str] = E.PROVIDERS) -> list[Provider]:
    """Chat providers whose servers are the recorded replies."""
    return [chat_provider(label, "https://models.invalid/v1/chat/completions", "", RecordedReplies) for label in labels]


def enrich(silver: DataFrame, log: EnrichmentLog, limit: int, providers: list[Provider], as_of: dt.datetime,
           replay: DataFrame | None = None, interval_s: float = 0.0) -> DataFrame:
    """Ask the models about the newest ``limit`` articles of ``silver`` that ``log`` lacks, and store the answers.

    Returns ``queue_pos, article_id, status, model`` and the answer's ``fields`` for every
    article picked; those after a quota stop are ``skipped``.  ``replay`` has recorded
    answers per article for providers that replay them.  The attempt log is written once
    and every result is derived from it.
    """
    spark = silver.sparkSession
    queue_path = fresh_dir(spark, "queue")
    E.queue(silver, log.current(), limit).withColumn(
        "queue_pos", F.row_number().over(Window.orderBy(*E.queue_order())).cast("bigint")).write.parquet(queue_path)
    ordered = spark.read.parquet(queue_path)
    prompts = E.build_prompts(ordered.select("article_id", "title", "source", "content_clean"))
    calls_in = ordered.select("queue_pos", "article_id").join(prompts.select("article_id", "prompt"), "article_id")
    if replay is not None:
        # Only the queue's recorded answers are gathered, not those of every article.
        calls_in = calls_in.join(replay.join(ordered.select("article_id"), "article_id", "left_semi"), "article_id", "left")
    calls_in = calls_in.repartition(1).sortWithinPartitions("queue_pos")
    log_path = fresh_dir(spark, "attempt-log")
    call_models(calls_in, providers, E.MAX_ATTEMPTS, interval_s, stop_on_quota=True).write.parquet(log_path)
    outcomes = E.resolve_attempts(spark.read.parquet(log_path), [p.label for p in providers])
    log.append(outcomes.where(F.col("status") == "ok").select(
        "article_id",
        *[F.col(f"fields.{f}").alias(f) for f in E.OUTPUT_FIELDS],
        "model", E.ts_lit(as_of).alias("processed_at"),
    ))
    return ordered.select("article_id", "queue_pos").join(outcomes, "article_id", "left").select(
        "queue_pos", "article_id", F.coalesce(F.col("status"), F.lit("skipped")).alias("status"), "model", "fields")


def enrich_backlog_cycle(spark: SparkSession, root: str, as_of: dt.datetime = CYCLE_AS_OF,
                         providers: list[Provider] | None = None, interval_s: float = 0.0,
                         daily: int = E.DAILY_BUDGET, per_cycle: int = E.PER_CYCLE,
                         store: str | None = None) -> DataFrame:
    """Select the cycle's queue within budget, call the models, upsert the successes.

    Returns one row per queued article with its status (ok, failed,
    quota_exhausted or skipped after a quota stop) and, for successes, model,
    importance and category.  A ``store`` keeps its enrichments: a later call with the
    same one doesn't ask about them again.
    """
    work = store or fresh_dir(spark, "enrich-cycle")
    log = EnrichmentLog(spark, f"{work}/gold_ai_news", base=read_table(spark, root, "gold_ai_news"))
    report = enrich(silver(spark, root), log, cycle_limit(spark, root, as_of, daily, per_cycle), providers or replay_providers(), as_of,
                    None if providers else replay_context(_attempts(spark, root)), interval_s)
    return report.orderBy("queue_pos").select(
        "article_id", "status", "model", F.col("fields.importance").alias("importance"), F.col("fields.category").alias("category"))


def enrich_live_providers(spark: SparkSession, root: str, as_of: dt.datetime = CYCLE_AS_OF, providers: list[Provider] | None = None,
                          interval_s: float = 0.0, store: str | None = None) -> DataFrame:
    """Enrich the cycle's queue through chat models behind HTTP; returns every article picked with its status and answer.

    ``providers`` are made by ``tidewire.sources.chat.chat_provider``.  Without them the
    recorded replies of ``provider_replies`` stand in for the servers.
    """
    work = store or fresh_dir(spark, "enrich-live")
    ship_package(spark)
    log = EnrichmentLog(spark, f"{work}/gold_ai_news", base=read_table(spark, root, "gold_ai_news"))
    replay = None if providers else reply_context(read_table(spark, root, "provider_replies"))
    report = enrich(silver(spark, root), log, cycle_limit(spark, root, as_of), providers or recorded_chat_providers(), as_of, replay, interval_s)
    return report.orderBy("queue_pos").select("article_id", "status", "model", "fields.*")


def send_alerts(spark: SparkSession, root: str, store: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored enrichments as a stream, send an alert for each event once, and return all alerts.

    Alerts that repeat an earlier one are kept but not sent.  A ``store`` that was used
    before goes on from its saved position.
    """
    use_utc(spark)
    work = store or fresh_dir(spark, "send-alerts")
    sender = AlertSender(spark, work, read_table(spark, root, "bronze_news"))
    stream = table_stream(spark, table_path(root, "gold_ai_news"), TABLES["gold_ai_news"], max_files_per_trigger)
    stream.writeStream.foreachBatch(sender).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(sender.path).select(*SHOWN, "repeats", "sent")


def replay_budget(spark: SparkSession, root: str, daily: int = E.DAILY_BUDGET, per_cycle: int = E.PER_CYCLE) -> DataFrame:
    """When each article would be enriched if the recorded cycles ran again with this budget; see ``tidewire.operators.budget``."""
    use_utc(spark)
    ship_package(spark)
    cycles = read_table(spark, root, "pipeline_runs").where("coalesce(failures, 0) = 0")
    articles = stored(silver(spark, root).select("article_id", "published", "ingested_at"), "articles")
    scores = read_table(spark, root, "gold_ai_news").select("article_id", "importance")
    return replayed(articles, cycles, daily, per_cycle).join(scores, "article_id", "left")
