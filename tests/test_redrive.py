"""Dead letters that get a second chance, judged in plain Python."""

import json

from pyspark.sql import functions as F

from tests.brute import iso, validate_message
from tidewire.streaming.redrive import judged_letters, with_outcomes


def accepted_id(text):
    """The article id of a letter that passes once content and publish time are repaired."""
    if "\ufffd" in text:
        return None
    try:
        message = json.loads(text)
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    if not isinstance(message.get("content"), str):
        message["content"] = ""
    if iso(message.get("published")) is None:
        message["published"] = None
    valid, fields = validate_message(json.dumps(message).encode())
    return fields[0] if valid else None


def test_unfit_parts_are_left_out(spark):
    # Made-up letters of one article and of others.
    fine = {"article_id": "a", "title": "t", "url": "u", "source": "s"}
    texts = [{**fine, "content": 5}, {**fine, "published": "soon", "content": "c"}, {**fine, "published": 7, "article_id": "b"},
             {**fine, "title": None}, {**fine, "title": "lost \ufffd"}, [fine]]
    rows = [("news", 0, 9 - i, json.dumps(text, ensure_ascii=False)) for i, text in enumerate(texts)] + [("news", 0, 20, "")]
    judged = judged_letters(spark.createDataFrame(rows, "source_topic string, source_partition int, source_offset bigint, original_value string"))
    found = {r.offset: (r.valid, r.content, r.published) for r in judged.collect()}
    assert found == {9: (True, "", None), 8: (True, "c", None), 7: (True, "", None), **{o: (False, None, None) for o in (6, 5, 4, 20)}}
    told = with_outcomes(judged, spark.createDataFrame([("b",)], "article_id string")).where(F.col("outcome") != "rejected").collect()
    assert {r.source_offset: r.outcome for r in told} == {9: "known", 8: "new", 7: "known"}
