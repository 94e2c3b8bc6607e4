"""Alerts sent as enrichments are stored, once per event.

An alert repeats an earlier one when both articles tell one story: their titles share
half of their words and they were published within two days.  Every alert is kept with
the first one it repeats; those that repeat none are sent, as records of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import models as M
from tidewire.operators.analytics import filter_important
from tidewire.operators.stories import BAND_US, link_rule, title_words
from tidewire.sources.topic_log import PART, TopicLog
from tidewire.streaming.ingest import BATCH_COLUMN
from tidewire.tables import read_parquet_if_present, stored, table_path

ALERT_TOPIC = "news.alerts"
SHOWN = ["article_id", "processed_at", "importance", "summary", "title", "url", "source"]


def _filed_under(words: Column) -> Column:
    """More than half of the words, longest first.

    Two sets that share half of their words share one of these, whatever the order, as long
    as it is one for all; long words are rare ones, so few alerts meet under each.
    """
    ordered = F.array_sort(F.transform(words, lambda w: F.struct((-F.length(w)).alias("size"), w.alias("word"))))
    return F.transform(F.slice(ordered, F.lit(1), F.floor(F.size(words) / 2).cast("int") + 1), lambda w: w.word)


def first_repeated(alerts: DataFrame, others: DataFrame) -> DataFrame:
    """``article_id, repeats``: for alerts that repeat any of ``others`` that arrived before them, the first of those.

    Both have ``article_id, processed_at, title, published``; alerts arrive by processing time, then id.
    """
    def filed(rows: DataFrame, name: str) -> DataFrame:
        words = rows.where("published is not null").select(
            F.struct("processed_at", "article_id").alias(name), F.unix_micros("published").alias(f"{name}_time"), title_words(F.col("title")).alias(f"{name}_words"))
        return words.where(F.size(f"{name}_words") > 0).withColumn("word", F.explode(_filed_under(F.col(f"{name}_words"))))

    band = F.floor(F.col("alert_time") / BAND_US)
    left = filed(alerts, "alert").withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    right = filed(others, "other").withColumn("band", F.floor(F.col("other_time") / BAND_US))
    near = F.abs(F.col("alert_time") - F.col("other_time")) <= BAND_US
    found = left.join(right, ["word", "band"]).where((F.col("other") < F.col("alert")) & near & link_rule("alert_words", "other_words"))
    return found.groupBy(F.col("alert.article_id").alias("article_id")).agg(F.min("other").alias("first")).select(
        "article_id", F.col("first.article_id").alias("repeats"))


class AlertSender:
    """The ``foreachBatch`` handler that turns newly stored enrichments into alerts.

    Alerts are kept in ``store`` in a folder per batch, which a replay writes again from the
    same earlier batches.  Sent ones go to the topic ``news.alerts`` there; a batch
    that was sent before a restart isn't sent again.  An article is alerted once.
    """

    def __init__(self, spark: SparkSession, store: str, bronze: DataFrame):
        self.spark, self.bronze = spark, bronze
        self.path = table_path(store, "alerts")
        self.sent = TopicLog(spark, f"{store}/{ALERT_TOPIC}", ALERT_TOPIC)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("processed_at", "importance", "summary")).alias("first")
        important = filter_important(batch).groupBy("article_id").agg(first).select("article_id", "first.*")
        earlier = read_parquet_if_present(self.spark, self.path)
        if earlier is not None:
            earlier = earlier.where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)
            important = important.join(earlier.select("article_id"), "article_id", "left_anti")
        # Only bronze rows of alerts are deduplicated and parsed.
        articles = M.silver_news(self.bronze.join(important.select("article_id"), "article_id", "left_semi"))
        new = stored(important.join(articles, "article_id").select(*SHOWN, "published"), "alerts")
        others = new if earlier is None else new.unionByName(earlier.select(new.columns))
        alerts = new.join(first_repeated(new, others), "article_id", "left").withColumn("sent", F.col("repeats").isNull())
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        alerts.write.mode("overwrite").parquet(folder)
        self._send(self.spark.read.parquet(folder).where("sent"), batch_id)

    def _send(self, alerts: DataFrame, batch_id: int) -> None:
        before = self.sent.records()
        if before is None or before.where(F.col(PART) == batch_id).isEmpty():
            self.sent.publish(alerts.select(F.col("article_id").alias("key"), F.to_json(F.struct(*SHOWN)).alias("value")), part=batch_id)
