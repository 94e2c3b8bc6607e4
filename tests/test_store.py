"""Cycles that share a store, feeds taken to bronze, and strict reading of messages and answers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.functions.jsonfields import single_object
from tidewire.operators.enrichment_rules import parse_enrichment, with_enrichment_fields
from tidewire.operators.failover import Provider
from tidewire.plans import cycle, serving
from tidewire.session import fresh_dir, use_utc
from tidewire.tables import read_table

# A made-up model answer.
ANSWER = {"summary": "s", "importance": 7, "category": "tech", "keywords": ["k"], "sentiment": "neutral", "reason": "r"}


def answering():
    return lambda prompt, context: json.dumps(ANSWER)


@pytest.mark.parametrize("incremental", [False, True])
def test_cycles_on_one_store_go_on_from_each_other(spark, incremental):
    root, store = data_dir("sf0.001"), fresh_dir(spark, "cycles")
    before = read_table(spark, root, "pipeline_runs").count()
    rows = []
    for i in range(3):
        as_of = dt.datetime(2026, 3, 25, 1, 5 * i, tzinfo=dt.timezone.utc)
        rows.append(cycle.processing_cycle(spark, root, as_of=as_of, store=store, incremental=incremental,
                                           providers=[Provider("m", answering)]).first())
    assert [r.failures for r in rows] == [0, 0, 0]
    assert rows[0].fetched > 0 and [(r.fetched, r.new_articles) for r in rows[1:]] == [(0, 0), (0, 0)]
    called = spark.read.parquet(f"{store}/enrichment/gold_ai_news/updates")
    assert called.count() == called.select("article_id").distinct().count() == sum(r.ai_calls for r in rows) > 0
    assert read_table(spark, store, "pipeline_runs").count() == before + 3


def test_one_object_and_nothing_else(spark):
    use_utc(spark)
    cases = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1, "a": 2}': True, '{"a": 1}] and more': False, '{"a": 1}],[1': False,
             '{"a": 1},{"a": 1}': False, '{"a": 1}, 5': False, "[1]": False, '{"a": 1': False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select(single_object(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == list(cases.values())


def test_table_and_worker_judge_answers_alike(spark):
    use_utc(spark)
    text = json.dumps(ANSWER)
    cases = {text: True, f" {text}\n": True, text + "] that is all": False, text.replace("7", "7.0"): True,
             text.replace("7", "7.0000000001"): False, text.replace("7", "11"): False}
    found = with_enrichment_fields(spark.createDataFrame([(t,) for t in cases], "response string"))
    assert [r[0] for r in found.select(F.col("fields").isNotNull()).collect()] == list(cases.values())
    assert [parse_enrichment(t) is not None for t in cases] == list(cases.values())


def test_statistics_of_empty_tables(spark):
    rows = {(r.panel, r.label, r.articles) for r in serving.statistics_page(spark, fresh_dir(spark, "nothing")).collect()}
    assert rows == {("headline", "articles", 0), ("headline", "enriched", 0), ("headline", "alerts", 0)}
