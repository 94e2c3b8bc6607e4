"""Fixed schemas of the records and tables; nothing is ever inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Enumerations of the model output.
CATEGORIES = ["world", "politics", "business", "tech", "science", "health", "sports", "entertainment", "other"]
SENTIMENTS = ["positive", "neutral", "negative"]

# Names of the article message fields, in message order.
MESSAGE_FIELDS = ["article_id", "title", "url", "source", "published", "content", "fetched_at"]

MESSAGE = _s(
    ("article_id", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("source", StringType()),
    ("published", TimestampType()),
    ("content", StringType()),
    ("fetched_at", TimestampType()),
)

# Kafka's record layout, as the topic is read.
TOPIC_RECORD = _s(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

FEED_FETCH = _s(
    ("fetch_id", LongType()),
    ("feed_url", StringType()),
    ("fetched_at", TimestampType()),
    ("attempts", IntegerType()),
    ("status", IntegerType()),
    ("error", StringType()),
    ("body", BinaryType()),
)

BRONZE_NEWS = _s(
    ("article_id", StringType()),
    ("payload", StringType()),
    ("kafka_offset", LongType()),
    ("ingested_at", TimestampType()),
    ("kafka_partition", IntegerType()),
)

SILVER_NEWS = _s(
    ("article_id", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("source", StringType()),
    ("published", TimestampType()),
    ("fetched_at", TimestampType()),
    ("content_clean", StringType()),
    ("ingested_at", TimestampType()),
)

GOLD_NEWS = _s(
    ("article_id", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("source_domain", StringType()),
    ("published", TimestampType()),
    ("fetched_at", TimestampType()),
    ("content_clean", StringType()),
    ("article_length", LongType()),
    ("word_count", LongType()),
    ("reading_time_min", IntegerType()),
    ("publish_hour", LongType()),
)

ENRICHMENT_FIELDS = ["summary", "importance", "category", "keywords", "sentiment", "reason"]

GOLD_AI_NEWS = _s(
    ("article_id", StringType()),
    ("summary", StringType()),
    ("importance", IntegerType()),
    ("category", StringType()),
    ("keywords", ArrayType(StringType())),
    ("sentiment", StringType()),
    ("reason", StringType()),
    ("model", StringType()),
    ("processed_at", TimestampType()),
)

MODEL_ATTEMPTS = _s(
    ("run_at", TimestampType()),
    ("article_id", StringType()),
    ("attempt", IntegerType()),
    ("model", StringType()),
    ("response", StringType()),
    ("error", StringType()),
    ("attempted_at", TimestampType()),
)

PROVIDER_REPLIES = _s(
    ("article_id", StringType()),
    ("attempt", IntegerType()),
    ("model", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

PIPELINE_RUNS = _s(
    ("run_at", TimestampType()),
    ("fetched", IntegerType()),
    ("published", IntegerType()),
    ("new_articles", IntegerType()),
    ("ai_calls", IntegerType()),
    ("failures", IntegerType()),
    ("duration_s", DoubleType()),
)

DEAD_LETTER = _s(
    ("key", StringType()),
    ("source_topic", StringType()),
    ("source_partition", IntegerType()),
    ("source_offset", LongType()),
    ("original_value", StringType()),
    ("error", StringType()),
    ("dead_lettered_at", TimestampType()),
)

TABLES = {
    "feed_fetches": FEED_FETCH,
    "topic_records": TOPIC_RECORD,
    "bronze_news": BRONZE_NEWS,
    "silver_news": SILVER_NEWS,
    "gold_news": GOLD_NEWS,
    "gold_ai_news": GOLD_AI_NEWS,
    "model_attempts": MODEL_ATTEMPTS,
    "provider_replies": PROVIDER_REPLIES,
    "pipeline_runs": PIPELINE_RUNS,
    "dead_letters": DEAD_LETTER,
}

BOOLEAN = BooleanType()
