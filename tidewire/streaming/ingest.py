"""Resumable landing of the raw topic into bronze and dead letters.

Each micro-batch is handled in ``foreachBatch``:

1. copies of a record (same topic, partition and offset) collapse, within
   the batch and against records landed by earlier batches;
2. every record is validated; valid messages are re-serialised and written
   to bronze with one landing time for the batch, rejected ones to the dead
   letters;
3. both writes go to a folder named after the batch id, overwritten on
   replay, so a batch re-run after a crash replaces its own output;
4. Spark commits the batch's offsets only after the handler returns.

Poison records never stop progress: a batch made only of them still writes
its dead letters and commits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewire.functions.messages import message_json
from tidewire.functions.times import iso_instant
from tidewire.operators.validate import RECORD_KEY, dead_letter_json, dead_letters, validate_messages
from tidewire.schemas import BRONZE_NEWS, DEAD_LETTER
from tidewire.sources.topic import TOPIC
from tidewire.sources.topic_log import TopicLog
from tidewire.tables import CODEC, read_parquet_if_present, table_path

BATCH_COLUMN = "batch_id"

# A batch is validated in tasks of about this many bytes of messages, each of which writes a file.
TASK_BYTES = 6 << 20
RECORD_BYTES = 100  # what a record takes beside its value


def batch_dir(root: str, name: str, batch_id: int) -> str:
    """The folder that one batch writes of a table."""
    return f"{table_path(root, name)}/{BATCH_COLUMN}={batch_id}"


def landed_keys(spark: SparkSession, store: str, before_batch: int, partitions: tuple[int, int], offsets: tuple[int, int],
                topic: str = TOPIC, stored: DataFrame | None = None) -> DataFrame | None:
    """(topic, partition, offset) of records landed by earlier batches within ranges of partitions and offsets.

    Bronze rows don't say their topic: a store takes one, named by ``topic``.
    ``stored`` is bronze that was landed before the store began.

    The range filters reach the Parquet scan, so row groups of other
    partitions and offsets are skipped by their statistics.
    """
    def in_range(part: str, off: str) -> Column:
        return F.col(part).between(*partitions) & F.col(off).between(*offsets)

    frames = []
    if stored is not None:
        frames.append(stored.where(in_range("kafka_partition", "kafka_offset")).select(
            F.lit(topic).alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")).distinct())
    for name, part, off in (("bronze_news", "kafka_partition", "kafka_offset"),
                            ("dead_letters", "source_partition", "source_offset")):
        key = StructType([StructField(part, IntegerType()), StructField(off, LongType())])
        if name == "dead_letters":
            key = key.add("source_topic", StringType())
        landed = read_parquet_if_present(spark, table_path(store, name), key)
        if landed is None:
            continue
        df = landed.where((F.col(BATCH_COLUMN) < before_batch) & in_range(part, off))
        topic_col = F.lit(topic) if name == "bronze_news" else F.col("source_topic")
        frames.append(df.select(topic_col.alias("topic"), F.col(part).alias("partition"), F.col(off).alias("offset")))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_rows(valid: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """Valid messages as bronze rows; a missing fetch time becomes the landing time."""
    stamp = F.lit(landed_at).cast("timestamp")
    fetched = F.coalesce(F.col("fetched_at"), stamp)
    return valid.select(
        "article_id",
        message_json(F.col("article_id"), F.col("title"), F.col("url"), F.col("source"),
                     F.col("published"), F.col("content"), fetched).alias("payload"),
        F.col("offset").alias("kafka_offset"),
        stamp.alias("ingested_at"),
        F.col("partition").alias("kafka_partition"),
    )


class TopicLanding:
    """The ``foreachBatch`` handler that lands one micro-batch of topic records.

    ``after_write(batch_id)`` runs once both writes of a batch are done and
    before its offsets are committed; it is the place for per-batch metrics
    (or, in tests, for stopping a run between a write and its commit).
    ``on_valid(valid, batch_id, landed_at)`` receives the batch's validated
    messages, for downstream steps such as keeping silver current.
    ``stored`` is bronze landed before this store began; its records never land again.
    ``dead_topic`` also gets the rejected records, as the dead-letter topic carries them.
    """

    def __init__(self, spark: SparkSession, store: str,
                 after_write: Callable[[int], None] | None = None,
                 on_valid: Callable[[DataFrame, int, dt.datetime], None] | None = None,
                 clock: Callable[[], dt.datetime] | None = None,
                 stored: DataFrame | None = None, dead_topic: TopicLog | None = None):
        self.spark = spark
        self.store = store
        self.after_write = after_write
        self.on_valid = on_valid
        self.stored = stored
        self.dead_topic = dead_topic
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
        # batch id -> (records, valid) as observed while writing the batch
        self.counts: dict[int, tuple[int, int]] = {}

    @property
    def consumed(self) -> int:
        """Valid messages landed by this handler (each batch counted once, replays included)."""
        return sum(valid for _, valid in self.counts.values())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed_at = self.clock()
        records = batch
        # Copies don't move the bounds, so the batch is read for them as it comes, without a shuffle.
        bounds = batch.agg(
            F.min("partition").alias("first_partition"), F.max("partition").alias("last_partition"),
            F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.min("topic").alias("topic"),
            F.sum(F.coalesce(F.length("value"), F.lit(0)) + RECORD_BYTES).alias("size")).first()
        # Small batches are not spread over all shuffle partitions: each would write a tiny file that every later batch opens.
        tasks = min((bounds.size or 0) // TASK_BYTES + 1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        records = records.repartition(tasks, *RECORD_KEY)
        if bounds.lo is not None:
            earlier = landed_keys(self.spark, self.store, batch_id, (bounds.first_partition, bounds.last_partition),
                                  (bounds.lo, bounds.hi), bounds.topic, self.stored)
            if earlier is not None:
                # Not an anti join, which Spark would move before the repartitioning: values would be shuffled twice.
                landed = earlier.repartition(tasks, *RECORD_KEY).withColumn("landed", F.lit(True))
                records = records.join(landed, RECORD_KEY, "left").where("landed is null").drop("landed")
        # Copies collapse after the join, where the records lie by their key already: values move once.
        records = records.dropDuplicates(RECORD_KEY)
        seen = Observation(f"landing-{batch_id}")
        checked = validate_messages(records).observe(
            seen, F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid")).persist()
        try:
            bronze_rows(checked.where("valid"), landed_at).write.mode("overwrite").parquet(
                batch_dir(self.store, "bronze_news", batch_id), compression=CODEC)
            metrics = seen.get
            self.counts[batch_id] = (int(metrics["records"]), int(metrics["valid"]))
            letters = batch_dir(self.store, "dead_letters", batch_id)
            # Most batches have no letters; a replay still replaces what the run before it wrote.
            if metrics["records"] > metrics["valid"] or read_parquet_if_present(self.spark, letters, DEAD_LETTER) is not None:
                dead_letters(checked, F.lit(landed_at)).write.mode("overwrite").parquet(letters, compression=CODEC)
                if self.dead_topic:
                    self.dead_topic.publish(dead_letter_json(dead_letters(checked, F.lit(landed_at))), part=batch_id)
            if self.on_valid:
                self.on_valid(checked.where("valid"), batch_id, landed_at)
        finally:
            checked.unpersist()
        if self.after_write:
            self.after_write(batch_id)


def start_landing(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str,
                  handler: TopicLanding | None = None, available_now: bool = True) -> StreamingQuery:
    """Start landing ``stream`` into ``store`` with progress kept in ``checkpoint``."""
    handler = handler or TopicLanding(spark, store)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def landed_bronze(spark: SparkSession, store: str) -> DataFrame:
    """The bronze rows landed into ``store`` (with the batch id column dropped)."""
    df = read_parquet_if_present(spark, table_path(store, "bronze_news"))
    if df is None:
        return spark.createDataFrame([], BRONZE_NEWS)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_NEWS.fields])


def landed_dead_letters(spark: SparkSession, store: str) -> DataFrame:
    df = read_parquet_if_present(spark, table_path(store, "dead_letters"))
    if df is None:
        return spark.createDataFrame([], DEAD_LETTER)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in DEAD_LETTER.fields])


def message_fields(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the message fields read back from the payload, text kept exactly."""
    obj = F.try_parse_json(F.col("payload"))

    def text(key: str):
        return F.try_variant_get(obj, f"$.{key}", "string")

    return bronze.select(
        "article_id", "kafka_partition", "kafka_offset",
        text("title").alias("title"), text("url").alias("url"), text("source").alias("source"),
        iso_instant(text("published")).alias("published"),
        F.coalesce(text("content"), F.lit("")).alias("content"),
        iso_instant(text("fetched_at")).alias("fetched_at"),
        "ingested_at",
    )

