"""The enrichment table on plain Parquet: an append-only log read latest-wins.

Parquet has no MERGE, and overwriting a table while it is read is unsafe.
So the stored state is a base table plus one folder per upsert batch, and
readers take, per article, the row of the latest batch; batches are numbered
as they are written, and the base comes before all of them.  One writer at a
time appends.  An upsert only ever adds files, so a reader never sees
an article missing, and re-applying the same results changes nothing.
A periodic compaction (``compact``) folds the log into a new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.schemas import GOLD_AI_NEWS
from tidewire.tables import read_parquet_if_present

COLUMNS = [f.name for f in GOLD_AI_NEWS.fields]


class EnrichmentLog:
    def __init__(self, spark: SparkSession, folder: str, base: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.base = base

    def _updates(self) -> DataFrame | None:
        df = read_parquet_if_present(self.spark, f"{self.folder}/updates")
        if df is None:
            return None
        return df.select(*[F.col(f.name).cast(f.dataType) for f in GOLD_AI_NEWS.fields], F.col("batch").cast("long"))

    def append(self, results: DataFrame) -> int:
        """Add one batch of results; returns its number."""
        updates = self._updates()
        batch = 1 + ((updates.agg(F.max("batch")).first()[0] if updates is not None else None) or 0)
        results.select(*COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/updates/batch={batch}")
        return batch

    def current(self) -> DataFrame:
        """One row per article: the latest stored version."""
        frames = []
        if self.base is not None:
            frames.append(self.base.select(*COLUMNS, F.lit(0).cast("long").alias("batch")))
        updates = self._updates()
        if updates is not None:
            frames.append(updates.select(*COLUMNS, "batch"))
        if not frames:
            return self.spark.createDataFrame([], GOLD_AI_NEWS)
        log = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
        w = Window.partitionBy("article_id").orderBy(F.col("batch").desc(), F.col("processed_at").desc())
        return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*COLUMNS)

    def compact(self, target: str) -> None:
        """Write the current state as a new base table at ``target``."""
        self.current().write.mode("overwrite").parquet(target)
