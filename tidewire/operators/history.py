"""What happened to articles over time: their wordings, and how the landed history compares with the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.jsonfields import string_field
from tidewire.functions.times import iso_instant
from tidewire.operators.models import LANDING_ORDER, parse_bronze
from tidewire.tables import stored

WORDING = ["title", "content_clean"]
DELIVERY = ["article_id", "kafka_partition", "kafka_offset"]


def article_revisions(bronze: DataFrame) -> DataFrame:
    """Every wording of every article and from when to when it was current.

    Deliveries landed again after a crash count once.  Wordings are compared by their
    hashes within each hour of landing; across hours only the first and last hash of an
    hour are, so an article that is re-sent all month takes one small row per hour in
    one task.  The texts are fetched for the first delivery of each revision.
    """
    once = bronze.groupBy(*DELIVERY).agg(F.min(F.struct("ingested_at", "payload")).alias("_first")).select(*DELIVERY, "_first.*")
    rows = stored(parse_bronze(once).select(*DELIVERY, "ingested_at", *WORDING), "wordings")

    hour = Window.partitionBy("article_id", "hour").orderBy(*LANDING_ORDER)
    marks = rows.select(*DELIVERY, "ingested_at", F.date_trunc("hour", "ingested_at").alias("hour"),
                        F.sha2(F.to_json(F.struct(*WORDING)), 256).alias("mark"))
    starts = (F.row_number().over(hour) == 1) | (F.col("mark") != F.lag("mark").over(hour))
    runs = marks.withColumn("starts", starts.cast("bigint")).withColumn("run", F.sum("starts").over(hour))

    # An hour that begins with the wording the hour before ended with goes on with its last revision.
    hours = runs.groupBy("article_id", "hour").agg(
        F.min_by("mark", F.struct(*LANDING_ORDER)).alias("first"), F.max_by("mark", F.struct(*LANDING_ORDER)).alias("last"),
        F.max("run").alias("runs"))
    article = Window.partitionBy("article_id").orderBy("hour")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(article), F.lit(False)).cast("bigint")
    before = hours.withColumn("goes_on", goes_on).select(
        "article_id", "hour", (F.sum(F.col("runs") - F.col("goes_on")).over(article) - F.col("runs")).alias("before"))

    revisions = stored(
        runs.join(before, ["article_id", "hour"])
        .groupBy("article_id", (F.col("before") + F.col("run")).alias("revision"))
        .agg(F.min(F.struct(*LANDING_ORDER)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select("article_id", "revision", "first.*", "deliveries"),
        "revisions",
    )
    following = revisions.select("article_id", (F.col("revision") - 1).alias("revision"), F.col("ingested_at").alias("valid_to"))
    return revisions.join(following, ["article_id", "revision"], "left").join(rows.drop("ingested_at"), DELIVERY).select(
        "article_id", "revision", *WORDING, F.col("ingested_at").alias("valid_from"), "valid_to", "deliveries")


def _fingerprint(content: Column) -> Column:
    """One hash of an article message; an absent field differs from an empty one, but for the content."""
    fields = F.struct("article_id", "title", "url", "source", F.unix_micros("published").alias("published"),
                      F.coalesce(content, F.lit("")).alias("content"))
    return F.sha2(F.to_json(fields), 256)


def landing_audit(checked: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per topic partition, how landed rows compare with the validated records ``checked``.

    Only hashes of the messages are shuffled to compare them, not their text.
    """
    records = checked.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "valid",
        _fingerprint(F.col("content")).alias("sent"))
    parsed = bronze.select("article_id", "kafka_partition", "kafka_offset", F.try_parse_json("payload").alias("_obj"))
    texts = parsed.select(
        "article_id", "kafka_partition", "kafka_offset",
        *[string_field(F.col("_obj"), key).alias(key) for key in ("title", "url", "source", "content")],
        iso_instant(string_field(F.col("_obj"), "published")).alias("published"))
    landed = (
        texts.select("kafka_partition", "kafka_offset", _fingerprint(F.col("content")).alias("found"))
        .groupBy("kafka_partition", "kafka_offset")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("found").alias("low"), F.max("found").alias("high"))
    )
    committed = bronze.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("committed_offset"))
    both = records.join(landed, ["kafka_partition", "kafka_offset"], "full").join(committed, "kafka_partition", "left")

    sent, stored = F.col("valid").isNotNull(), F.col("rows").isNotNull()
    reached = F.coalesce(F.col("kafka_offset") <= F.col("committed_offset"), F.lit(False))
    differs = (F.col("low") != F.col("sent")) | (F.col("high") != F.col("sent"))
    return both.groupBy("kafka_partition").agg(
        F.max("committed_offset").alias("committed_offset"),
        F.count_if(F.col("valid") & ~stored & reached).alias("missing"),
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.count_if(F.col("valid") & stored & differs).alias("changed"),
        F.count_if(~F.col("valid") & stored).alias("unexpected"),
        F.count_if(~sent & stored).alias("expired"),
        F.count_if(sent & ~reached).alias("waiting"),
    )
