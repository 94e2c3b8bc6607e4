"""Column functions against plain-Python versions over many generated inputs (one Spark job each)."""

import datetime as dt
import email.utils
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewire.functions.text import contains_term, strip_html, word_count
from tidewire.functions.times import entry_time

TEXT = st.text(alphabet=st.sampled_from(list("ab xyAB%_\\<>\tÉé ")), max_size=12)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def like_contains(text: str, term: str) -> bool:
    if term == "":
        return False
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.lower())
    return re.search(pattern, text.lower(), re.S) is not None


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT.filter(lambda t: len(t) <= 4)), min_size=20, max_size=60))
def test_term_matching_is_like_containment(spark, pairs):
    df = spark.createDataFrame(pairs, "text string, term string")
    for term in {t for _, t in pairs}:
        got = [r[0] for r in df.select(contains_term(F.col("text"), term)).collect()]
        assert got == [like_contains(text, term) for text, _ in pairs]
        upper = [r[0] for r in df.select(contains_term(F.col("text"), term.upper())).collect()]
        assert upper == got


@SETTINGS
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_cleaning_and_word_counts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strip_html(F.col("t")).alias("c")).select("c", word_count(F.col("c")).alias("w")).collect()
    spaces = "  "
    for text, row in zip(texts, rows):
        expected = re.sub(r"<[^>]*>", " ", text).strip(spaces)
        assert row.c == expected
        assert row.w == len(expected.split(" "))


@SETTINGS
@given(st.lists(st.tuples(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)),
    st.sampled_from(["GMT", "UT", "Z", "EST", "PDT", "+0200", "-0530", "+0000"]),
    st.booleans()), min_size=20, max_size=60))
def test_rfc822_times_match_the_mail_parser(spark, cases):
    texts = []
    for when, zone, weekday in cases:
        text = when.strftime("%d %b %Y %H:%M:%S ") + zone
        texts.append(when.strftime("%a, ") + text if weekday else text)
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "p string").select(
        entry_time(F.col("p"), F.lit(None).cast("string"))).collect()]
    for text, value in zip(texts, got):
        expected = email.utils.parsedate_to_datetime(text.replace(" Z", " +0000"))
        assert value == expected.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0), text
