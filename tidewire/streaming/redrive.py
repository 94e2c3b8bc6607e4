"""A second chance for dead letters that the article tables can hold after all.

A letter passes when only its content or its publish time is unfit: both can be left
out of an article.  Accepted letters land in bronze behind everything landed before, so
they never replace the wording of an article that is known already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.validate import validate_messages
from tidewire.schemas import BRONZE_NEWS
from tidewire.streaming.ingest import BATCH_COLUMN, bronze_rows
from tidewire.streaming.silver import INITIAL_BATCH, SilverUpdater
from tidewire.tables import read_parquet_if_present, stored, table_path

REPLACED = "\ufffd"


def judged_letters(letters: DataFrame) -> DataFrame:
    """Each dead letter's origin, ``valid`` by the lenient rules, and the message fields.

    Bytes of a text with U+FFFD may be lost, so it stays rejected.
    """
    text = F.when(~F.contains(F.col("original_value"), F.lit(REPLACED)), F.col("original_value"))
    records = letters.select(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        text.cast("binary").alias("value"))
    return validate_messages(records, lenient=True).drop("value", "error")


def with_outcomes(judged: DataFrame, known: DataFrame) -> DataFrame:
    """One row per letter: ``rejected``, ``known`` or, for the first letter of an article not in ``known``, ``new``.

    The first letter of each article is found with partial minima, and only accepted
    letters are joined, so neither rejected letters nor a much repeated article gather in one task.
    """
    place = F.struct("partition", "offset", "topic")
    accepted = judged.where("valid")
    first = accepted.groupBy("article_id").agg(F.min(place).alias("first")).join(known.select("article_id").distinct(), "article_id", "left_anti")
    new = first.select("first.*", F.lit(True).alias("is_new"))
    outcome = F.when(~F.col("valid"), "rejected").when(F.col("is_new"), "new").otherwise("known")
    return judged.join(new, ["topic", "partition", "offset"], "left").select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        outcome.alias("outcome"), "article_id")


def redrive(letters: DataFrame, bronze: DataFrame, store: str, landed_at: dt.datetime) -> DataFrame:
    """Land the accepted ``letters`` that ``bronze`` lacks in the bronze and silver of ``store``; returns every letter's outcome.

    ``bronze`` is all that landed so far, from one topic.  Landed letters are batches numbered
    downwards from below the initial one, apart from those of the topic's stream.  Silver is
    brought up to date from all of them, so a run that stopped between the two writes is
    completed by the next.  One run at a time.
    """
    spark, path = letters.sparkSession, table_path(store, "bronze_news")
    judged = stored(judged_letters(letters), "judged-letters")
    outcomes = stored(with_outcomes(judged, bronze), "letter-outcomes")

    batch = INITIAL_BATCH - 1
    earlier = read_parquet_if_present(spark, path)
    if earlier is not None:
        least = earlier.agg(F.min(BATCH_COLUMN)).first()[0]
        batch = batch if least is None else min(batch, least - 1)
    rows = bronze_rows(judged.where("valid"), landed_at)
    place = ["kafka_partition", "kafka_offset"]
    rows.join(bronze.select(*place), place, "left_anti").select(*BRONZE_NEWS.names).write.parquet(f"{path}/{BATCH_COLUMN}={batch}")
    redriven = spark.read.parquet(path).where(F.col(BATCH_COLUMN) < INITIAL_BATCH)
    SilverUpdater(spark, store).add(redriven.select(*BRONZE_NEWS.names), batch)
    return outcomes
