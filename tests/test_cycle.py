"""Rebuild with checks, the enrichment log, run rows and the whole cycle."""

import datetime as dt
import json
import uuid

import pytest

from tests.conftest import data_dir
from tidewire.operators.enrichment_store import EnrichmentLog
from tidewire.operators.models import silver_news
from tidewire.plans import cycle
from tidewire.schemas import GOLD_AI_NEWS
from tidewire.session import shared_dir

UTC = dt.timezone.utc


def _fresh(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def _payload(aid, title):
    return json.dumps({"article_id": aid, "title": title, "url": "u", "source": "s", "published": None,
                       "content": "<p>x</p>", "fetched_at": "2026-03-01T00:00:00Z"})


def test_rebuild_twice_gives_the_same_tables(spark):
    root = data_dir("sf0.01")
    first = cycle.rebuild_silver_gold(spark, root)
    second = cycle.rebuild_silver_gold(spark, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_enrichment_log_is_latest_wins_and_compacts(spark):
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    base = spark.createDataFrame([("a", "s", 5, "tech", ["k"], "neutral", "r", "m1", t0),
                                  ("b", "s", 6, "tech", ["k"], "neutral", "r", "m1", t0)], GOLD_AI_NEWS)
    folder = _fresh(spark, "log")
    log = EnrichmentLog(spark, folder, base=base)
    update = spark.createDataFrame([("a", "s2", 9, "world", ["k1", "K2 "], "positive", "r", "m2", t1)], GOLD_AI_NEWS)
    log.append(update)
    log.append(update)
    rows = {r.article_id: r for r in log.current().collect()}
    assert rows["a"].model == "m2" and rows["a"].keywords == ["k1", "K2 "] and rows["b"].model == "m1"
    assert len(rows) == 2
    log.compact(f"{folder}/compacted")
    assert spark.read.parquet(f"{folder}/compacted").count() == 2


def test_incremental_cycle_matches_the_rebuilding_cycle(spark):
    root = data_dir("sf0.001")
    full = cycle.processing_cycle(spark, root, store=_fresh(spark, "full")).first()
    incremental = cycle.processing_cycle(spark, root, store=_fresh(spark, "inc"), incremental=True).first()
    assert (full.fetched, full.new_articles, full.ai_calls, full.failures) == (
        incremental.fetched, incremental.new_articles, incremental.ai_calls, incremental.failures)
