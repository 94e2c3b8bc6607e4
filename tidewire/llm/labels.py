"""Choosing the labelled rows that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one part of a class gives to a sample.
_PART_ROWS = 25


def some_of_each(rows: DataFrame, label: str, order: list[str], most: int) -> DataFrame:
    """At most ``most`` rows of each ``label``, the same in every run.

    A class is cut into parts by a hash of the ``order`` columns, and each part gives
    its first rows in that order.  The few rows of a part are picked before the
    shuffle, and the parts of a common class go to different tasks.  A class that
    is hardly smaller than ``most`` may lose rows of its larger parts.
    """
    parts = max(1, most // _PART_ROWS)
    within = Window.partitionBy(label, "part").orderBy(*order)
    return (
        rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
        .withColumn("place", F.row_number().over(within))
        .where(F.col("place") <= most // parts)
        .drop("part", "place")
    )


def training_rows(texts: DataFrame, labels: DataFrame, label: Column, per_class: int) -> DataFrame:
    """``text, label`` of at most ``per_class`` labelled texts of each class.

    ``texts`` has ``id, text``; ``labels`` has ``id`` and what ``label`` reads.  Ids are
    taken in the order of their hash, so every run takes the same ones.  Only ids
    are ranked; their number is bounded, so they are broadcast to fetch the texts.
    """
    known = labels.select("id", label.cast("int").alias("label"), F.xxhash64("id").alias("mark")).where("label is not null")
    picked = some_of_each(known, "label", ["mark", "id"], per_class).select("id", "label")
    return texts.select("id", "text").join(F.broadcast(picked), "id").select("text", "label")
