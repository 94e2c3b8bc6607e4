"""Report jobs against DuckDB statements, and on small made-up tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidewire.operators.history import article_revisions
from tidewire.operators.importance import predict_importance
from tidewire.plans import reports
from tidewire.plans import reports_sql as sql
from tidewire.schemas import BRONZE_NEWS

CASES = [
    ("silver_news_by_source_day", sql.SILVER_NEWS_BY_SOURCE_DAY_SQL),
    ("trending_keywords", sql.TRENDING_KEYWORDS_SQL),
    ("alert_latency", sql.ALERT_LATENCY_SQL),
    ("article_revisions", sql.ARTICLE_REVISIONS_SQL),
    ("landing_audit", sql.LANDING_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, statement):
    root = data_dir(scale)
    assert_same(getattr(reports, name)(spark, root), root, statement)


def test_revisions_join_across_hours_and_ignore_repeated_landings(spark):
    # Made-up deliveries: title, offset and minute of landing.
    start = dt.datetime(2026, 3, 1, 10, 50, tzinfo=dt.timezone.utc)
    deliveries = [("a", 0, 0), ("a", 1, 20), ("a", 1, 25), ("b", 2, 30), ("a", 3, 90), ("a", 4, 90)]
    rows = [("x", json.dumps({"title": title, "content": ""}), offset, start + dt.timedelta(minutes=minute), 0)
            for title, offset, minute in deliveries]
    found = article_revisions(spark.createDataFrame(rows, BRONZE_NEWS)).orderBy("revision").collect()
    assert [(r.revision, r.title, r.deliveries) for r in found] == [(1, "a", 2), (2, "b", 1), (3, "a", 2)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_a_deciding_title_word_is_learned(spark):
    # Made-up articles: the word "flood" decides the score, all others are noise.
    articles = spark.range(600).select(
        "id", F.concat(F.when(F.col("id") % 5 == 0, F.lit("Flood ")).otherwise(F.lit("")),
                       F.lit("word"), (F.xxhash64("id") % 50).cast("string")).alias("title"),
        F.concat(F.lit("text"), (F.hash("id") % 70).cast("string")).alias("content_clean"),
        F.when(F.col("id") % 5 == 0, 9).otherwise(3).alias("importance"))
    predicted = predict_importance(articles.where("id < 400"), articles.where("id >= 400"))
    result = predicted.agg(F.avg((F.col("predicted") - F.col("importance")) ** 2).alias("error"),
                           F.var_pop("importance").alias("variance")).first()
    assert result.error < 0.5 * result.variance


def test_prediction_without_scores_or_with_one_value(spark):
    articles = spark.createDataFrame([("x", None, "")], "article_id string, title string, content_clean string")
    none = articles.withColumn("importance", F.lit(None).cast("int"))
    assert predict_importance(none, articles).first().predicted == 5.5
    assert predict_importance(none.withColumn("importance", F.lit(4)), articles).first().predicted == 4.0
