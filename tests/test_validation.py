"""Topic validation and dead letters against the plain-Python rules."""

import pytest
from pyspark.sql import functions as F

from tests.brute import validate_message
from tests.conftest import data_dir
from tidewire.operators.validate import dead_letters, distinct_records, validate_messages
from tidewire.schemas import TOPIC_RECORD


def _records(spark, values):
    rows = [(None if v is None else bytearray(v), None if v is None else bytearray(v), "news.raw", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


# Made-up message values, valid and poison, for the test.
ODD_VALUES = [
    None,
    b'{"article_id":"47ae\xff\xfe\xc3(","title":"t","url":"u","source":"s"}',
    b'[{"article_id":"a","title":"t","url":"u","source":"s"}]',
    b'{"article_id":"a","title":5,"url":"u","source":"s"}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","content":null}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","extra":[1,2]}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","published":null}',
    b'{"article_id":"a","title":"","url":"u","source":"s"}',
    b'{"article_id":"a","title":"t","url":"u","source":"s"} trailing',
    b'{"article_id":"a","title":"t","url":"u","source":"s","published":"yesterday"}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","published":"2026"}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","published":"2026-03-01T10:00:00+02:00"}',
    b'{"article_id":"a","title":"t","url":"u","source":"s","fetched_at":null}',
    b'{"article_id":"a","title":"t","url":"u"',
    b"heartbeat 1",
    b"",
    b'  {"article_id":"a","title":" \\u00a0t\\n","url":"u","source":"s","content":"<p>x</p>"}  ',
    b'{"article_id":"a","title":"t","url":"u","source":"s"}, {"b":1}',
]


def _compare(checked, values_by_key):
    for r in checked.collect():
        valid, fields = validate_message(values_by_key[(r.partition, r.offset)])
        assert r.valid == valid, (r.partition, r.offset, r.error)
        assert (r.error is None) == valid
        if valid:
            assert (r.article_id, r.title, r.url, r.source, r.published, r.content, r.fetched_at) == fields


def test_odd_values(spark):
    df = _records(spark, ODD_VALUES)
    _compare(validate_messages(df), {(0, i): v for i, v in enumerate(ODD_VALUES)})


def test_dead_letter_keeps_key_and_decodes_lossily(spark):
    df = _records(spark, [None, b"\xff\xfeab"])
    dead = dead_letters(validate_messages(distinct_records(df))).orderBy("source_offset").collect()
    assert [d.original_value for d in dead] == ["", "��ab"]
    assert dead[0].key is None and dead[1].key == "��ab"


def test_valid_messages_are_the_valid_rows(spark):
    from tidewire.operators.validate import valid_messages

    raw = spark.read.parquet(f"{data_dir('odd')}/topic_records.parquet")
    records = distinct_records(raw)
    cols = ["partition", "offset", "article_id", "title", "url", "source", "published", "content", "fetched_at"]
    expected = validate_messages(records).where("valid").select(cols).collect()
    got = valid_messages(records).select(cols).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_picking_dead_letters_validates_once(spark):
    """The plan checks each value once, not again for every condition of a filter."""
    records = spark.range(1).select(
        F.lit(None).cast("binary").alias("key"), F.lit("news").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.col("id").cast("string").cast("binary").alias("value"))
    plan = dead_letters(validate_messages(records))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("Filter") == 0
    assert [(r.source_offset, r.original_value) for r in plan.collect()] == [(0, "0")]
