"""Bronze to silver to gold: typed projection, first-wins dedup, reading metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.jsonfields import string_field
from tidewire.functions.text import article_length, reading_time, strip_html, trim_spaces, word_count
from tidewire.functions.times import iso_instant

# The order that decides which delivery of an article wins: first landed,
# then lowest topic partition and offset (rows of one landing batch share
# their landing time).
LANDING_ORDER = ["ingested_at", "kafka_partition", "kafka_offset"]


PAYLOAD_TEXT = ["title", "url", "source", "published", "fetched_at", "content"]


def _with_payload_fields(df: DataFrame) -> DataFrame:
    """``df`` plus the typed, cleaned fields of its ``payload`` column.

    The payload is parsed once and each field read once, in projections of
    their own, so no expression re-parses the JSON.
    """
    parsed = df.select("*", F.try_parse_json("payload").alias("_obj"))
    texts = parsed.select("*", *[string_field(F.col("_obj"), k).alias(f"_{k}") for k in PAYLOAD_TEXT])
    return texts.select(
        *[c for c in df.columns],
        trim_spaces(F.col("_title")).alias("title"),
        F.col("_url").alias("url"),
        F.col("_source").alias("source"),
        iso_instant(F.col("_published")).alias("published"),
        iso_instant(F.col("_fetched_at")).alias("fetched_at"),
        strip_html(F.col("_content")).alias("content_clean"),
    )


def parse_bronze(bronze: DataFrame) -> DataFrame:
    """Every bronze row projected into typed, cleaned article fields.

    ``title`` is trimmed of spaces, ``published`` and ``fetched_at`` are read
    as ISO-8601 instants (null when unreadable), ``content_clean`` has its
    tags replaced by spaces.  A field that is not a JSON string is null.
    """
    rows = bronze.select("article_id", "kafka_partition", "kafka_offset", "ingested_at", "payload")
    return _with_payload_fields(rows).drop("payload")


def first_landed(bronze: DataFrame) -> DataFrame:
    """The earliest-landed bronze row of each article.

    ``row_number() == 1`` lets Spark insert a per-partition group limit
    before the shuffle, so a heavily re-sent article reaches the exchange as
    one row per input partition rather than as all of its re-sends.
    """
    w = Window.partitionBy("article_id").orderBy(*LANDING_ORDER)
    return bronze.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def silver_news(bronze: DataFrame) -> DataFrame:
    """One clean row per article; the earliest-landed delivery wins.

    The winner is chosen on the stored landing columns before the payload
    is parsed, so the JSON of re-sends and edits is never read.
    """
    winners = first_landed(bronze.select("article_id", "payload", *LANDING_ORDER))
    return _with_payload_fields(winners.select("article_id", "payload", "ingested_at")).select(
        "article_id", "title", "url", "source", "published", "fetched_at", "content_clean", "ingested_at")


def gold_news(silver: DataFrame) -> DataFrame:
    """Silver plus article length, word count, reading time and publish hour."""
    words = word_count(F.col("content_clean"))
    return silver.select(
        "article_id", "title", "url", F.col("source").alias("source_domain"),
        "published", "fetched_at", "content_clean",
        article_length(F.col("content_clean")).alias("article_length"),
        words.alias("word_count"),
        reading_time(words).alias("reading_time_min"),
        F.hour("published").cast("bigint").alias("publish_hour"),
    )
