"""A topic kept as files in Kafka's record layout, for stores without a broker.

Every publish is a folder of its own, and its offsets go on after those before it, so
a stream over the log reads new records only.  Publishing the same part again replaces
it, which makes a retried publish safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.schemas import TOPIC_RECORD
from tidewire.sources.topic import TOPIC
from tidewire.tables import CODEC, read_parquet_if_present

PART = "part"


class TopicLog:
    """The records of ``topic`` under ``folder``; one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, topic: str = TOPIC):
        self.spark, self.folder, self.topic = spark, folder.rstrip("/"), topic

    def records(self) -> DataFrame | None:
        """Everything published so far, with the number of its ``part``; None before the first publish."""
        return read_parquet_if_present(self.spark, self.folder)

    def publish(self, records: DataFrame, part: int | None = None, timestamp: Column | None = None) -> DataFrame:
        """Write ``records`` (``key``, ``value`` and any further columns) after all others; returns what was written.

        Offsets rise in the order of ``records``, with gaps, all in partition 0.  A ``part``
        that was published before is replaced; by default the next one is written.
        """
        stored = read_parquet_if_present(self.spark, self.folder, StructType([TOPIC_RECORD["offset"]]))
        offset = 0
        if stored is not None:
            others = stored if part is None else stored.where(F.col(PART) != part)
            last = others.agg(F.max(PART).alias("part"), F.max("offset").alias("offset")).first()
            offset = 0 if last["offset"] is None else last["offset"] + 1
            if part is None:
                part = 0 if last["part"] is None else last["part"] + 1
        layout = {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "topic": F.lit(self.topic),
            "partition": F.lit(0),
            "offset": F.lit(offset) + F.monotonically_increasing_id(),
            "timestamp": F.current_timestamp() if timestamp is None else timestamp,
            "timestampType": F.lit(0),
        }
        extra = [name for name in records.columns if name not in layout]
        written = records.select(*(layout[f.name].cast(f.dataType).alias(f.name) for f in TOPIC_RECORD.fields), *extra)
        path = f"{self.folder}/{PART}={part or 0}"
        written.write.mode("overwrite").parquet(path, compression=CODEC)
        return self.spark.read.schema(written.schema).parquet(path)
