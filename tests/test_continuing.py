"""Jobs that go on from what a store holds: topic logs, cycles, feed rounds and stored pages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.plans import cycle, serving
from tidewire.schemas import TOPIC_RECORD
from tidewire.session import fresh_dir
from tidewire.sources.topic_log import TopicLog
from tidewire.tables import read_table, table_path

UTC = dt.timezone.utc


def test_log_offsets_go_on_and_a_part_can_be_replaced(spark):
    log = TopicLog(spark, fresh_dir(spark, "log"))
    rows = lambda *values: spark.createDataFrame([(v, v, 1) for v in values], "key string, value string, extra int")
    log.publish(rows("a", "b"))
    log.publish(rows("c"))
    log.publish(rows("x", "y"), part=5)
    log.publish(rows("d", "e"), part=5)
    found = [bytes(r.key).decode() for r in log.records().orderBy("offset").collect()]
    assert found == ["a", "b", "c", "d", "e"]
    assert log.records().select("offset").distinct().count() == 5
    assert log.records().columns[: len(TOPIC_RECORD)] == TOPIC_RECORD.names


def test_daily_rounds_end_with_all_articles(spark):
    root, store = data_dir("sf0.001"), fresh_dir(spark, "rounds")
    rounds = cycle.daily_feed_rounds(spark, root, store=store).orderBy("day").collect()
    whole = {(r.article_id, r.title) for r in cycle.feeds_to_articles(spark, root).collect()}
    assert all(r.published == r.landed for r in rounds)
    assert rounds[-1].articles == sum(r.new_articles for r in rounds) == len(whole)
    silver = spark.read.parquet(table_path(f"{store}/store", "silver_news"))
    assert {(r.article_id, r.title) for r in silver.collect()} == whole
    assert sum(r.downloads for r in rounds) == read_table(spark, root, "feed_fetches").count()


@pytest.fixture(scope="module")
def cycles(spark):
    store = fresh_dir(spark, "cycles")
    return store, cycle.consecutive_cycles(spark, data_dir("sf0.01"), store=store).orderBy("run_at").collect()


def test_cycles_never_ask_twice_and_keep_to_the_budget(spark, cycles):
    store, reports = cycles
    root = data_dir("sf0.01")
    assert [r.failures for r in reports] == [0] * 4 and all(r.enriched <= r.ai_calls <= 10 for r in reports)
    answered = spark.read.parquet(f"{store}/enrichment/gold_ai_news/updates")
    assert answered.count() == answered.select("article_id").distinct().count() == sum(r.enriched for r in reports)
    assert answered.join(read_table(spark, root, "gold_ai_news"), "article_id").count() == 0
    runs = read_table(spark, store, "pipeline_runs")
    assert runs.count() == read_table(spark, root, "pipeline_runs").count() + 4
    for report in reports:
        day = runs.where((F.to_date("run_at") == F.lit(report.run_at.date())) & (F.col("run_at") <= F.lit(report.run_at)))
        assert day.agg(F.sum("ai_calls")).first()[0] <= 200 or report.ai_calls == 0


def test_pages_change_with_a_refresh_only(spark):
    root = data_dir("sf0.01")
    lines = serving.pages_from_store(spark, root)
    shown = {key: [r.article_id for r in lines.where(F.struct("refresh", "page") == F.struct(*map(F.lit, key))).orderBy("pos").collect()]
             for key in [(2, "alerts"), (2, "latest"), (2, "search"), (1, "latest")]}
    assert shown[2, "alerts"] == [r.article_id for r in serving.alerts_page(spark, root).collect()]
    assert shown[2, "latest"] == [r.article_id for r in serving.latest_news_page(spark, root).collect()]
    assert shown[2, "search"] == [r.article_id for r in serving.search_page(spark, root).collect()]
    assert shown[1, "latest"] != shown[2, "latest"]
