"""Chat providers: what each kind of HTTP reply leads to, and how calls are paced."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.operators import failover
from tidewire.operators.enrichment_rules import is_quota_error, parse_enrichment
from tidewire.operators.failover import Provider, ProviderError, failover_calls
from tidewire.plans import enrichment
from tidewire.sources.chat import ChatClient, RecordedReplies, answer_text, chat_provider
from tidewire.tables import read_table

# A made-up model answer.
ANSWER = json.dumps({"summary": "s", "importance": 7, "category": "tech", "keywords": ["k"], "sentiment": "neutral", "reason": "r"})


def reply(content):
    return json.dumps({"id": "r", "choices": [{"index": 0, "message": {"role": "assistant", "content": content}}]})


@pytest.mark.parametrize(("status", "body", "said"), [
    (None, None, "no reply"),
    (500, '{"error":{"code":500,"message":"Internal server error"}}', "HTTP 500: Internal server error"),
    (503, "<html><body>503 Service Unavailable</body></html>", "HTTP 503: <html>"),
    (200, "<html>sign in</html>", "not a chat reply"),
    (200, '{"choices":[]}', "no answer"),
    (200, reply(None), "no answer"),
    (200, '{"error":"model is loading"}', "model is loading"),
    (200, "[]", "not a chat reply"),
    (429, None, "no details"),
])
def test_replies_without_an_answer(status, body, said):
    with pytest.raises(ProviderError, match=said.replace("[", r"\[")):
        answer_text(status, body)


def test_quota_errors_keep_the_words_of_the_server():
    with pytest.raises(ProviderError) as raised:
        answer_text(429, '{"error":{"code":429,"message":"resource_exhausted: daily token quota"}}')
    assert is_quota_error(str(raised.value))


def test_a_request_names_the_model_and_holds_the_prompt():
    sent = []

    class Transport:
        def exchange(self, url, headers, body, timeout, context):
            sent.append((url, headers["Authorization"], json.loads(body)))
            return 200, reply("hello")

    assert chat_provider("atlas/large", "https://models.example/v1", "key", Transport).factory()("Say hello", {}) == "hello"
    ((url, key, request),) = sent
    assert (url, key, request["model"], request["messages"][0]["content"]) == ("https://models.example/v1", "Bearer key", "large", "Say hello")


def test_every_recorded_reply_has_an_outcome(spark):
    """Each reply of the recorded table is an answer, or an error that tells a used-up quota from other failures."""
    client = ChatClient("https://models.example", "m", "", RecordedReplies())
    kinds = {}
    for r in read_table(spark, data_dir("sf0.01"), "provider_replies").collect():
        context = {"attempt": r.attempt, "replay": {r.attempt: (r.status, r.body)}}
        try:
            kind = "answer" if parse_enrichment(client("p", context)) else "invalid answer"
        except ProviderError as error:
            kind = "quota" if is_quota_error(str(error)) else "failure"
        kinds.setdefault((r.status, kind), 0)
        kinds[r.status, kind] += 1
    assert {kind for status, kind in kinds if status == 429} == {"quota"}
    assert {kind for status, kind in kinds if status in (None, 500, 503)} == {"failure"}
    assert {"answer", "invalid answer"} <= {kind for status, kind in kinds if status == 200}


def test_live_enrichment_stores_what_it_returns(spark):
    root, when = data_dir("sf0.01"), dt.datetime(2026, 3, 18, 1, tzinfo=dt.timezone.utc)
    asked = enrichment.enrich_live_providers(spark, root, as_of=when).collect()
    assert [r.article_id for r in asked] == [r.article_id for r in enrichment.pending_articles(spark, root, when).collect()]
    assert all((r.status == "ok") == (r.summary is not None) for r in asked)
    replies = read_table(spark, root, "provider_replies").where(F.col("article_id").isin([r.article_id for r in asked if r.status == "ok"]))
    summaries = {(r.article_id, json.loads(json.loads(r.body)["choices"][0]["message"]["content"])["summary"])
                 for r in replies.where("status = 200").collect() if parse_enrichment(answer(r.body))}
    assert {(r.article_id, r.summary) for r in asked if r.status == "ok"} <= summaries


def answer(body):
    try:
        return answer_text(200, body)
    except ProviderError:
        return None


def test_calls_are_paced_also_within_an_article(monkeypatch):
    waits = []
    monkeypatch.setattr(failover.time, "sleep", waits.append)
    answers = iter(["junk", ANSWER, ANSWER])
    calls = failover_calls([Provider("m", lambda: lambda prompt, context: next(answers))], interval_s=2.0)
    articles = pd.DataFrame({"queue_pos": [1, 2], "article_id": ["a", "b"], "prompt": ["p", "p"]})
    (log,) = calls(iter([articles]))
    assert len(log) == 3 and waits == [2.0, 2.0]
