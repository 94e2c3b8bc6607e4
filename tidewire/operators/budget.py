"""When articles would be enriched if past cycles ran again with another budget.

How many articles a cycle takes depends only on how many wait, so numbers per cycle
settle that first.  Then only articles that can still be reached are put in order: an
article behind as many better ones as later cycles take is never enriched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.enrich import queue_order

#: Parts of a group that are ranked apart first, so that no task sorts a whole group.
PARTS = 64


def taken_by_cycle(days: list[dt.date], arrived: list[int], daily: int, per_cycle: int) -> list[int]:
    """How many articles each cycle enriches, given its day and how many articles arrived for it."""
    taken, waiting, left, today = [], 0, daily, None
    for day, new in zip(days, arrived, strict=True):
        left, today = (left if day == today else daily), day
        taken.append(min(per_cycle, left, waiting + new))
        waiting += new - taken[-1]
        left -= taken[-1]
    return taken


def _first_cycle(run_times: np.ndarray) -> Column:
    """The number of the first cycle at or after the landing time; the number of cycles when there is none."""

    @F.pandas_udf("int")
    def place(landed: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(run_times, landed.to_numpy()).astype(np.int32))

    return place(F.unix_micros("ingested_at"))


def _newest(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """The first ``limit`` rows of every group in the order of the queue."""
    part = F.pmod(F.xxhash64("article_id"), F.lit(PARTS))
    for keys in ([group, part], [group]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*queue_order()))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")
    return rows


def _picker(taken: list[int]):
    """Runs the cycles over articles that come sorted by their first cycle."""

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, cycle = [], 0

        def run(until: int) -> pd.DataFrame:
            found = [(heappop(waiting)[1], c) for c in range(cycle, until) for _ in range(taken[c])]
            return pd.DataFrame(found, columns=["article_id", "cycle"])

        for frame in frames:
            for first, article, published in zip(frame["cycle"], frame["article_id"], frame["time"], strict=True):
                if first > cycle:
                    yield run(first)
                    cycle = first
                heappush(waiting, (np.inf if pd.isna(published) else -int(published), article))
        if waiting:
            yield run(len(taken))

    return pick


def replayed(articles: DataFrame, cycles: DataFrame, daily: int, per_cycle: int) -> DataFrame:
    """``article_id, enriched_at, wait_min`` for every row of ``articles`` (``article_id, published, ingested_at``).

    Each distinct ``run_at`` of ``cycles`` enriches the newest waiting articles, at most
    ``per_cycle`` and ``daily`` on one UTC day.  The driver holds one number per cycle.  One
    task puts the articles in order that can be reached at all: at most ``daily`` for each
    cycle and, for each day, as many as all cycles take; this depends on the time
    covered and the budget, not on the number of articles.
    """
    spark = articles.sparkSession
    runs = [r.run_at for r in cycles.where("run_at is not null").select(F.unix_micros("run_at").alias("run_at")).distinct().orderBy("run_at").collect()]
    days = [run // 86_400_000_000 for run in runs]
    placed = articles.withColumn("cycle", _first_cycle(np.array(runs, np.int64)))
    arrived = dict(placed.groupBy("cycle").count().collect())
    taken = taken_by_cycle(days, [arrived.get(c, 0) for c in range(len(runs))], daily, per_cycle)

    numbers = spark.createDataFrame([(c, *row) for c, row in enumerate(zip(runs, days, strict=True))], "cycle int, run_us bigint, day bigint")
    waiting = placed.join(F.broadcast(numbers), "cycle").select("article_id", "published", "cycle", "day")
    reachable = _newest(waiting, "cycle", daily).unionByName(_newest(waiting, "day", sum(taken))).distinct()
    queue = reachable.select("cycle", "article_id", F.unix_micros("published").alias("time")).repartition(1).sortWithinPartitions("cycle")
    picked = queue.mapInPandas(_picker(taken), "article_id string, cycle int").join(F.broadcast(numbers), "cycle")
    return articles.join(picked, "article_id", "left").select(
        "article_id", F.timestamp_micros("run_us").alias("enriched_at"), ((F.col("run_us") - F.unix_micros("ingested_at")) / F.lit(60e6)).alias("wait_min"))
