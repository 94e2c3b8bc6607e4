"""The processing cycle: land the topic, rebuild and check silver and gold,
enrich the backlog within budget, and append the cycle's metrics row.

Stored tables are read from ``root``; everything the cycle writes goes to
``store`` (by default a fresh folder under the shared folder), with the
stored tables as the base it extends.  Cycles that share a ``store`` go on from
each other: what earlier ones landed, enriched and spent counts.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.operators import analytics as A
from tidewire.operators import enrich as E
from tidewire.operators import models as M
from tidewire.operators.article_tables import ArticleTables, write_tables
from tidewire.operators.enrichment_store import EnrichmentLog
from tidewire.operators.failover import Provider
from tidewire.plans import enrichment
from tidewire.plans.feeds import download_records, feed_to_topic, publish_records
from tidewire.plans.ingest import append_run, dead_letters, land_topic, run_row
from tidewire.schemas import BRONZE_NEWS
from tidewire.session import fresh_dir, ship_package, use_utc
from tidewire.sources.topic import DEAD_TOPIC, read_topic_batch
from tidewire.sources.topic_log import TopicLog
from tidewire.streaming.ingest import BATCH_COLUMN, TopicLanding, landed_bronze
from tidewire.streaming.redrive import redrive
from tidewire.streaming.silver import SilverUpdater, current_silver, write_initial_silver
from tidewire.tables import CODEC, read_parquet_if_present, read_table, stored, table_path

UTC = dt.timezone.utc
CYCLE_AS_OF = dt.datetime(2026, 3, 18, 1, 0, tzinfo=UTC)
RUN_TIMES = (
    dt.datetime(2026, 3, 31, 1, tzinfo=UTC), dt.datetime(2026, 3, 31, 2, tzinfo=UTC),
    dt.datetime(2026, 3, 31, 3, tzinfo=UTC), dt.datetime(2026, 4, 1, 0, 5, tzinfo=UTC),
)


def rebuild_silver_gold(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Full rebuild of silver and gold from all of bronze, checked; returns gold."""
    use_utc(spark)
    return write_tables(M.silver_news(read_table(spark, root, "bronze_news")), store or fresh_dir(spark, "rebuild"))


@dataclass
class CycleReport:
    """What one cycle did; counts of stages not reached are 0."""

    run_at: dt.datetime
    fetched: int = 0
    new_articles: int = 0
    ai_calls: int = 0
    enriched: int = 0
    backlog: int = 0
    failures: int = 0


class CycleStore:
    """Everything that cycles keep: bronze landed on top of the stored tables of ``root``, articles, enrichments and runs.

    Rejected records go to the folder ``news.dead``, a topic of its own.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root, self.folder = spark, root, folder
        self.articles = ArticleTables(spark, f"{folder}/articles")
        self.enrichments = EnrichmentLog(spark, f"{folder}/enrichment/gold_ai_news", base=read_table(spark, root, "gold_ai_news"))

    def stored_bronze(self) -> DataFrame:
        return read_table(self.spark, self.root, "bronze_news")

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.folder if read_parquet_if_present(
            self.spark, table_path(self.folder, "pipeline_runs")) is not None else self.root, "pipeline_runs")

    def land(self, topic: str, as_of: dt.datetime, incremental: bool) -> int:
        """Land what the topic holds beyond the saved position; returns the number of valid messages."""
        if incremental and read_parquet_if_present(self.spark, table_path(self.folder, "silver_news")) is None:
            write_initial_silver(self.stored_bronze(), self.folder)
        landing = TopicLanding(
            self.spark, self.folder, on_valid=SilverUpdater(self.spark, self.folder) if incremental else None, clock=lambda: as_of,
            stored=self.stored_bronze(), dead_topic=TopicLog(self.spark, f"{self.folder}/{DEAD_TOPIC}", DEAD_TOPIC))
        land_topic(self.spark, topic, self.folder, f"{self.folder}/_checkpoint", handler=landing)
        return landing.consumed

    def refresh(self, incremental: bool) -> int:
        """Bring the article tables up to date; returns how many articles they gained."""
        if self.articles.refreshes():
            before = self.articles.read("silver_news").count()
        else:
            before = self.stored_bronze().select("article_id").distinct().count()
        bronze = self.stored_bronze().unionByName(landed_bronze(self.spark, self.folder))
        self.articles.refresh(current_silver(self.spark, self.folder) if incremental else M.silver_news(bronze))
        return self.articles.read("silver_news").count() - before


def run_cycle(store: CycleStore, topic: str | None, as_of: dt.datetime, providers: list[Provider], replay: DataFrame | None = None,
              interval_s: float = 0.0, incremental: bool = False) -> CycleReport:
    """Land the topic, refresh and check the articles, enrich the backlog within budget, and append the cycle's run.

    A failing stage stops the later ones and is counted in the report; the next cycle catches up.
    """
    started, report = time.time(), CycleReport(as_of)
    try:
        if topic:
            report.fetched = store.land(topic, as_of, incremental)
        report.new_articles = store.refresh(incremental)
        limit = E.budget_left(store.runs(), as_of).first().cycle_limit
        outcomes = enrichment.enrich(store.articles.read("silver_news"), store.enrichments, limit, providers, as_of, replay, interval_s)
        report.ai_calls, report.enriched = outcomes.agg(F.count("*"), F.count_if(F.col("status") == "ok")).first()
    except Exception:
        logging.getLogger(__name__).exception("processing cycle at %s failed", as_of)
        report.failures = 1
    report.backlog = A.unenriched(store.articles.read("silver_news"), store.enrichments.current()).count()
    append_run(store.spark, store.root, store.folder, _run(store.spark, report, time.time() - started))
    return report


def _run(spark: SparkSession, report: CycleReport, duration_s: float) -> DataFrame:
    return run_row(spark, report.run_at, report.fetched, report.new_articles, report.ai_calls, bool(report.failures), duration_s)


def processing_cycle(spark: SparkSession, root: str, as_of: dt.datetime = CYCLE_AS_OF,
                     store: str | None = None, providers: list[Provider] | None = None, interval_s: float = 0.0,
                     incremental: bool = False) -> DataFrame:
    """Run one whole cycle at ``as_of`` and return its metrics row.

    By default silver and gold are rebuilt from all of bronze after landing;
    with ``incremental`` the landing stream appends only new winners to
    silver (the result is the same) and gold is derived from that.  Cycles that
    share a ``store`` go on from each other.  Without providers the recorded
    attempts are replayed.
    """
    use_utc(spark)
    ship_package(spark)
    kept = CycleStore(spark, root, store or fresh_dir(spark, "cycle"))
    topic = table_path(root, "topic_records")
    run_cycle(kept, topic if read_parquet_if_present(spark, topic) is not None else None, as_of,
              providers or enrichment.replay_providers(),
              None if providers else enrichment.replay_context(read_table(spark, root, "model_attempts")), interval_s, incremental)
    return kept.runs().where(F.col("run_at") == E.ts_lit(as_of)).orderBy(F.desc("duration_s")).limit(1)


def consecutive_cycles(spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = RUN_TIMES,
                       store: str | None = None, providers: list[Provider] | None = None) -> DataFrame:
    """Run a cycle at each of ``run_times`` on one store and return a row for each.

    Every cycle sees the topic as it stood then: records stamped since the cycle before
    arrive in the store's own copy, and the landing stream goes on from its saved position.
    Records that stored bronze already holds never land again.  The first landed wording of
    an article stays, so silver takes only new articles from each landing before both tables
    are stored anew and checked.  Without providers the
    recorded HTTP replies stand in for the model servers.
    """
    use_utc(spark)
    ship_package(spark)
    kept = CycleStore(spark, root, store or fresh_dir(spark, "cycles"))
    arrived = f"{kept.folder}/arrived"
    replay = None if providers else enrichment.reply_context(read_table(spark, root, "provider_replies"))
    reports, since = [], None
    for run_at in run_times:
        stamped = F.col("timestamp") < E.ts_lit(run_at)
        if since is not None:
            stamped &= F.col("timestamp") >= E.ts_lit(since)
        read_topic_batch(spark, table_path(root, "topic_records")).where(stamped).write.mode("append").parquet(arrived, compression=CODEC)
        reports.append(run_cycle(kept, arrived, run_at, providers or enrichment.recorded_chat_providers(), replay, incremental=True))
        since = run_at
    rows = [(r.run_at, r.fetched, r.fetched, r.new_articles, r.ai_calls, r.enriched, r.backlog, r.failures) for r in reports]
    return spark.createDataFrame(
        rows, "run_at timestamp, fetched int, published int, new_articles int, ai_calls int, enriched int, backlog bigint, failures int")


def redrive_dead_letters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land the topic, then those of its dead letters that the article tables can hold after all.

    One row per dead letter: ``new`` when it brings an article that was missing, ``known``
    when its article had landed before, or ``rejected``.  On a ``store`` that was used
    before, letters that landed then are known and don't land again.
    """
    use_utc(spark)
    kept = CycleStore(spark, root, store or fresh_dir(spark, "redrive"))
    kept.land(table_path(root, "topic_records"), dt.datetime.now(UTC), incremental=True)
    bronze = kept.stored_bronze().unionByName(landed_bronze(spark, kept.folder))
    return redrive(dead_letters(spark, root), bronze, kept.folder, dt.datetime.now(UTC))


def feeds_to_articles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take saved downloads to finished articles through a new topic, bronze, silver and gold in ``store``.

    The first published record of an article wins.  Each article comes with the
    download and entry it was taken from and the number of its bronze rows.  On a store
    that was used before, only new downloads are published.
    """
    use_utc(spark)
    target = store or fresh_dir(spark, "feeds-to-articles")
    topic = table_path(target, "topic_records")
    feed_to_topic(spark, root, sink=topic)
    land_topic(spark, topic, target, f"{target}/checkpoint")
    bronze = landed_bronze(spark, target)
    gold = write_tables(M.silver_news(bronze), target)
    deliveries = bronze.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(F.struct(*M.LANDING_ORDER)).alias("first"))
    entries = spark.read.parquet(topic).select("partition", "offset", "fetch_id", "pos")
    won = deliveries.join(entries, (F.col("first.kafka_partition") == F.col("partition"))
                          & (F.col("first.kafka_offset") == F.col("offset")))
    return gold.join(won, "article_id").select(
        "article_id", "title", "url", "source_domain", "published", "content_clean", "word_count", "reading_time_min",
        "fetch_id", "pos", "deliveries")


def daily_feed_rounds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish each day's downloads into one topic and land them after each day; a row for every day with downloads.

    ``published`` records are written after all earlier ones, ``landed`` bronze rows come
    from the saved position on, and silver keeps an article's first wording.  Feed documents
    are parsed once, in parallel over all days; a round takes its day's records from there.
    """
    use_utc(spark)
    ship_package(spark)
    work = store or fresh_dir(spark, "feed-rounds")
    log, kept = TopicLog(spark, table_path(work, "topic_records")), f"{work}/store"
    write_initial_silver(spark.createDataFrame([], BRONZE_NEWS), kept)
    day = F.to_date("fetched_at")
    fetches = read_table(spark, root, "feed_fetches")
    days = fetches.groupBy(day.alias("day")).agg(F.count("*").alias("downloads")).orderBy("day").collect()
    waiting = stored(download_records(fetches).withColumn("day", day), "feed-records", "day")
    batches = []
    for number, row in enumerate(days):
        publish_records(log, waiting.where(F.col("day") == F.lit(row.day)).orderBy("fetched_at", "fetch_id", "pos"), part=number)
        handler = TopicLanding(spark, kept, on_valid=SilverUpdater(spark, kept))
        land_topic(spark, log.folder, kept, f"{work}/checkpoint", handler=handler)
        batches += [(number, batch) for batch in handler.counts]
    rounds = spark.createDataFrame([(i, r.day, r.downloads) for i, r in enumerate(days)], "round int, day date, downloads bigint")
    landed = spark.createDataFrame(batches, f"round int, {BATCH_COLUMN} int")
    for name, rows in {
        "published": log.records().withColumnRenamed("part", "round"),
        "landed": spark.read.parquet(table_path(kept, "bronze_news")).join(F.broadcast(landed), BATCH_COLUMN),
        "new_articles": spark.read.parquet(table_path(kept, "silver_news")).join(F.broadcast(landed), BATCH_COLUMN),
    }.items():
        rounds = rounds.join(rows.groupBy("round").agg(F.count("*").alias(name)), "round", "left").fillna(0, [name])
    # One row per day: adding them up in one task is no burden.
    so_far = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return rounds.withColumn("articles", F.sum("new_articles").over(so_far)).drop("round")
