"""The raw article topic, read in Kafka's column layout.

In production the topic is read with Spark's Kafka source; a folder of
Parquet files with the same columns (an export or a test copy) is read with
the file source.  Both give a stream that can run with
``trigger(availableNow=True)`` to drain everything available and stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.functions.text import lossy_utf8
from tidewire.schemas import TOPIC_RECORD

TOPIC = "news.raw"
DEAD_TOPIC = "news.dead"


def _file_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A file-stream path and options for a folder, a file or a glob."""
    folder, name = os.path.split(path)
    # Only Spark may be able to reach the path, so Spark tells whether it is a file.
    if name.endswith(".parquet") and any(f.endswith(f"/{name}") for f in spark.read.schema("_ int").parquet(path).inputFiles()[:1]):
        return f"{folder}/{name}*", {"basePath": folder}
    return path, {}


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the Parquet rows at ``path``, from the first file on."""
    target, options = _file_source(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the topic's records from the earliest position."""
    return table_stream(spark, path, TOPIC_RECORD, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same stream from a Kafka broker (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in TOPIC_RECORD.fields])


def read_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Every stored record of the topic as a bounded (batch) DataFrame."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (bad bytes become U+FFFD), the rest as stored."""
    return records.select(
        lossy_utf8(F.col("key")).alias("key"),
        lossy_utf8(F.col("value")).alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def publish_topic(records: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Write records (``key``, ``value`` as text) to a Kafka topic (needs the Kafka connector).

    The write fails when any record is undelivered, so a failed publish can
    be retried as a whole.
    """
    (records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
