"""Sent alerts and replayed budgets against plain Python."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_stories import TWO_DAYS, words_of
from tidewire.operators.budget import replayed
from tidewire.operators.models import silver_news
from tidewire.plans import enrichment, serving
from tidewire.schemas import BRONZE_NEWS, GOLD_AI_NEWS
from tidewire.session import fresh_dir
from tidewire.streaming.alerts import AlertSender
from tidewire.tables import table_path


def repeated(alerts):
    """For each alert in order of arrival, the first earlier one on the same event."""
    found = {}
    for i, a in enumerate(alerts):
        wa = words_of(a.title)
        found[a.article_id] = next((
            b.article_id for b in alerts[:i]
            if a.published and b.published and abs(a.published - b.published) <= TWO_DAYS and wa and words_of(b.title)
            and 2 * len(wa & words_of(b.title)) >= len(wa | words_of(b.title))), None)
    return found


def made_up_news(spark):
    """Stored articles with titles from few words, and their enrichments."""
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc)
    landed, scored = [], []
    for i in range(150):
        title = " ".join(draw.choices(["storm", "coast", "hits", "the", *(f"w{j}" for j in range(30))], k=draw.randrange(0, 6)))
        published = None if i % 17 == 0 else (start + dt.timedelta(hours=draw.choice([0, 48, 96, draw.randrange(400)]))).isoformat()
        payload = json.dumps({"title": title, "url": "u", "source": "s", "published": published, "content": ""})
        landed.append((f"a{i * 7 % 150:03}", payload, i, start, 0))
        scored.append((landed[-1][0], "told", draw.randrange(5, 10), "tech", ["k"], "neutral", "r", "m", start + dt.timedelta(minutes=i // 3)))
    return spark.createDataFrame(landed, BRONZE_NEWS), spark.createDataFrame(scored + [("gone", *scored[0][1:2], 9, *scored[0][3:])], GOLD_AI_NEWS)


def test_each_event_is_sent_once_however_the_stream_is_cut(spark):
    bronze, enrichments = made_up_news(spark)
    whole, cut, store = (fresh_dir(spark, name) for name in ("whole", "cut", "alerts"))
    for root in (whole, cut):
        bronze.write.parquet(table_path(root, "bronze_news"))
    enrichments.coalesce(1).write.parquet(table_path(whole, "gold_ai_news"))
    silver = silver_news(bronze).select("article_id", "title", "published")
    alerts = enrichments.where("importance >= 7").join(silver, "article_id").orderBy("processed_at", "article_id").collect()
    expected = repeated(alerts)
    assert {r.article_id: r.repeats for r in enrichment.send_alerts(spark, whole).collect()} == expected
    assert 5 < sum(r is not None for r in expected.values()) < len(expected) - 5

    middle = alerts[len(alerts) // 2].processed_at
    for part in (enrichments.where(F.col("processed_at") < middle), enrichments.where(F.col("processed_at") >= middle)):
        part.coalesce(1).write.mode("append").parquet(table_path(cut, "gold_ai_news"))
        found = enrichment.send_alerts(spark, cut, store=store).collect()
    assert {r.article_id: r.repeats for r in found} == expected and all(r.sent == (r.repeats is None) for r in found)
    assert enrichment.send_alerts(spark, cut, store=store).count() == len(found)
    sent = [bytes(r.key).decode() for r in spark.read.parquet(f"{store}/news.alerts").collect()]
    assert sorted(sent) == sorted(a for a, r in expected.items() if r is None)


def test_a_batch_that_runs_again_sends_nothing_twice(spark):
    bronze, enrichments = made_up_news(spark)
    store = fresh_dir(spark, "alerts")
    sender = AlertSender(spark, store, bronze)
    sender(enrichments, 0)
    before = {r.value: r.offset for r in sender.sent.records().collect()}
    sender(enrichments, 0)
    assert {r.value: r.offset for r in sender.sent.records().collect()} == before
    sender(enrichments, 1)
    assert sender.sent.records().count() == len(before)


def enriched_in_turn(articles, runs, daily, per_cycle):
    """Runs the cycles one after another over a sorted list."""
    when, spent = {}, {}
    for run in sorted(runs):
        waiting = [a for a in articles if a[2] <= run and a[0] not in when]
        waiting.sort(key=lambda a: (a[1] is None, -a[1].timestamp() if a[1] else 0, a[0]))
        picked = waiting[: min(per_cycle, daily - spent.get(run.date(), 0))]
        spent[run.date()] = spent.get(run.date(), 0) + len(picked)
        when |= {a[0]: run for a in picked}
    return when


def test_budget_replay_equals_cycles_in_turn(spark):
    # Made-up articles: bursts, equal and missing publish times, and some that land after the last cycle.
    start = dt.datetime(2026, 3, 1, 20)
    articles = [(f"a{i * 37 % 200:03}", None if i % 11 == 0 else start + dt.timedelta(minutes=i * 53 % 400), start + dt.timedelta(minutes=i // 40 * 170))
                for i in range(200)]
    runs = [start + dt.timedelta(minutes=45 * i) for i in range(14)]
    made = spark.createDataFrame(articles, "article_id string, published timestamp, ingested_at timestamp")
    cycles = spark.createDataFrame([(r,) for r in runs * 2], "run_at timestamp")
    for daily, per_cycle in ((7, 3), (30, 10), (500, 100), (0, 5)):
        found = replayed(made, cycles, daily, per_cycle).collect()
        assert {r.article_id: r.enriched_at for r in found if r.enriched_at} == enriched_in_turn(articles, runs, daily, per_cycle)
        assert len(found) == len(articles)
    assert replayed(made, cycles.limit(0), 5, 5).where("enriched_at is null").count() == len(articles)


def test_budget_replay_of_the_recorded_cycles(spark):
    found = enrichment.replay_budget(spark, data_dir("sf0.01"))
    assert found.columns == ["article_id", "enriched_at", "wait_min", "importance"]
    rows = found.collect()
    assert len(rows) == serving.silver_news(spark, data_dir("sf0.01")).count()
    assert all(r.wait_min >= 0 for r in rows if r.enriched_at) and any(r.enriched_at for r in rows)
