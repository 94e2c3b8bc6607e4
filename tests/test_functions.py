"""Scalar column functions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F
from tidewire.functions.text import contains_term, reading_time, strip_html, trim_spaces, word_count
from tidewire.functions.times import entry_time, iso_instant
from tidewire.operators.enrichment_rules import is_quota_error, quota_error


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_entry_times(spark):
    got = one(spark, entry_time(F.col("p"), F.col("u")), "p string, u string", [
        ("Sat, 4 Jul 2026 10:00:00 +0200", None),
        ("junk", None),
        ("junk", "2026-03-01T10:00:00.75+01:00"),
        ("26 Mar 2026 12:34 Z", None),
        ("Mon, 02 Mar 26 06:17:49 EST", None),
        ("  2026-03-02T23:08:28Z\n", None),
        ("2026-03-02 23:08:28", None),
        ("Tuesday", "soon"),
        ("", None),
    ])
    assert got == [
        dt.datetime(2026, 7, 4, 8), None, dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 26, 12, 34),
        dt.datetime(2026, 3, 2, 11, 17, 49), dt.datetime(2026, 3, 2, 23, 8, 28), dt.datetime(2026, 3, 2, 23, 8, 28),
        None, None,
    ]


def test_iso_instant_rejects_bare_years(spark):
    got = one(spark, iso_instant(F.col("s")), "s string", [("2026",), ("2026-03-01",), ("n/a",), ("2026-03-01T00:00:00+02:00",)])
    assert got == [None, None, None, dt.datetime(2026, 2, 28, 22)]


def test_strip_html_and_word_counts(spark):
    df = spark.createDataFrame([("<p>a</p><p>b</p>",), ("a < b and c > d",), (None,), ("  x\t",)], "t string")
    rows = df.select(strip_html(F.col("t")).alias("c")).select(
        "c", word_count(F.col("c")).alias("w"), reading_time(word_count(F.col("c"))).alias("m")).collect()
    assert [r.c for r in rows] == ["a  b", "a   d", "", "x\t"]
    assert [r.w for r in rows] == [3, 4, 1, 1]
    assert [r.m for r in rows] == [1, 1, 1, 1]


def test_reading_time_boundaries(spark):
    got = one(spark, reading_time(F.col("w")), "w long", [(200,), (201,), (1,)])
    assert got == [1, 2, 1]


def test_trim_spaces_keeps_tabs_and_newlines(spark):
    got = one(spark, trim_spaces(F.col("t")), "t string", [("　 title ",), ("\ttitle\n",)])
    assert got == ["title", "\ttitle\n"]


def test_like_term_wildcards_and_backslash(spark):
    rows = [("axb",), ("a\\b",), ("AXB",), ("ab",)]
    assert one(spark, contains_term(F.col("t"), "a_b"), "t string", rows) == [True, True, True, False]
    assert one(spark, contains_term(F.col("t"), "a\\b"), "t string", rows) == [False, True, False, False]
    assert one(spark, contains_term(F.col("t"), ""), "t string", rows) == [False] * 4
    assert one(spark, contains_term(F.col("t"), "A%B"), "t string", rows) == [True, True, True, True]


def test_quota_classification(spark):
    cases = {"Daily QUOTA used up": True, "code=resource_exhausted": True, "read timed out": False, "": False, None: False}
    assert [is_quota_error(text) for text in cases] == list(cases.values())
    assert one(spark, quota_error(F.col("e")), "e string", [(text,) for text in cases]) == list(cases.values())


def test_greek_capitals_match_either_small_sigma(spark):
    rows = [("ΟΔΟΣΑΚΙ",), ("οδος",), ("οδό",)]
    for term in ("ΟΔΟΣ", "οδος", "οδοσ"):
        assert one(spark, contains_term(F.col("t"), term), "t string", rows) == [True, True, False]
