"""Keeping silver current while the topic streams in.

Silver is an append-only set of per-batch folders: the initial rebuild from
bronze, then one folder per micro-batch holding only articles never seen
before.  Within a batch every delivery shares one landing time, so the
batch's winner of an article is its lowest (partition, offset); an article
already in silver keeps its winner, so re-sends and edits never replace it.
A replayed batch overwrites its own folder and is excluded from the
"already seen" side, so replays and restarts change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import models as M
from tidewire.schemas import BRONZE_NEWS, SILVER_NEWS
from tidewire.streaming.ingest import BATCH_COLUMN, batch_dir
from tidewire.tables import CODEC, table_path

INITIAL_BATCH = -1


def write_initial_silver(bronze: DataFrame, store: str) -> None:
    """Full rebuild of silver from bronze, as the folder before any stream batch."""
    M.silver_news(bronze).write.mode("overwrite").parquet(
        f"{table_path(store, 'silver_news')}/{BATCH_COLUMN}={INITIAL_BATCH}", compression=CODEC)


class SilverUpdater:
    """``on_valid`` callback of a landing handler with the same ``store``: append the batch's new winners.

    They are taken from the bronze that the batch has just written, so messages aren't
    written as JSON a second time, and Spark can use the compiled plan of the batch before.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    def __call__(self, valid: DataFrame, batch_id: int, landed_at: dt.datetime) -> None:
        self.add(self.spark.read.schema(BRONZE_NEWS).parquet(batch_dir(self.store, "bronze_news", batch_id)), batch_id)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append the articles of the bronze ``rows`` that silver lacks, as the folder of ``batch_id``."""
        path = table_path(self.store, "silver_news")
        # Silver's ids are filtered by the small batch where they are read, and only the hits move.
        known = (
            self.spark.read.schema(SILVER_NEWS).parquet(path)
            .where(F.col(BATCH_COLUMN) != batch_id)
            .select("article_id")
            .join(rows.select("article_id").distinct(), "article_id", "left_semi")
        )
        fresh = M.silver_news(rows).join(known, "article_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}", compression=CODEC)


def current_silver(spark: SparkSession, store: str) -> DataFrame:
    df = spark.read.parquet(table_path(store, "silver_news"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_NEWS.fields])
