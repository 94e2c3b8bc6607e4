"""Landing the topic as a stream: batch-size independence, restarts, replays, silver upkeep."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.schemas import DEAD_LETTER, TOPIC_RECORD
from tidewire.session import shared_dir
from tidewire.streaming.ingest import TopicLanding, landed_bronze, landed_dead_letters
from tidewire.tables import read_parquet_if_present

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def split_topic(spark):
    """The sf0.01 topic cut into four files by offset, plus copies of some records in a later file."""
    folder = f"{shared_dir(spark)}/topic-{uuid.uuid4().hex[:8]}"
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/topic_records.parquet")
    bounds = raw.approxQuantile("offset", [0.25, 0.5, 0.75], 0.0)
    edges = [-1] + bounds + [1 << 62]
    for i in range(4):
        part = raw.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1]))
        if i == 3:
            part = part.unionByName(raw.where(F.col("offset") <= edges[1]).limit(20))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder + "/part*", raw


def _fresh(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def test_batches_without_letters_write_none(spark):
    """Letters are written when there are some, and a replay replaces those of the run before it."""
    store = _fresh(spark, "letters")
    good = '{"article_id": "a", "title": "t", "url": "u", "source": "s"}'  # made up for the test

    def land(*values):
        rows = [(None, v.encode(), "news.raw", 0, i, dt.datetime(2026, 3, 1, tzinfo=UTC), 0) for i, v in enumerate(values)]
        TopicLanding(spark, store)(spark.createDataFrame(rows, TOPIC_RECORD), 0)
        return landed_bronze(spark, store).count(), landed_dead_letters(spark, store).count()

    assert land(good) == (1, 0)
    assert read_parquet_if_present(spark, f"{store}/dead_letters.parquet", DEAD_LETTER) is None
    assert land(good, "broken") == (1, 1)
    assert land(good, good) == (2, 0)
