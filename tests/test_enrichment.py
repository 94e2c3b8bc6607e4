"""Enrichment: response checks, outcomes, batch stops, failover and upserts."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewire.operators import enrich as E
from tidewire.operators.enrichment_rules import is_quota_error, parse_enrichment
from tidewire.operators.failover import ATTEMPT_LOG, Provider, ProviderError, infer_with_failover
from tidewire.plans import enrichment
from tidewire.schemas import MODEL_ATTEMPTS, PIPELINE_RUNS

UTC = dt.timezone.utc
A, B = E.PROVIDERS


def good(importance=5, **extra):
    body = {"summary": "s", "importance": importance, "category": "tech", "keywords": ["k1", "k2"],
            "sentiment": "neutral", "reason": "r"}
    body.update(extra)
    return json.dumps(body)


# Made-up model responses for the test, valid and invalid.
RESPONSES = [
    good(), good(importance=7.0), good(importance="8"), good(importance=0), good(importance=11),
    good(importance=5.5), good(importance=True), good(category="weather"), good(keywords=[]),
    good(keywords=[str(i) for i in range(9)]), good(keywords=["a", None]), good(sentiment="Positive"),
    "```json\n" + good() + "\n```", good()[:30], "The article is about tech.", "  " + good() + "\n",
    json.dumps({"summary": "s", "importance": 5, "category": "tech", "keywords": ["k"], "sentiment": "neutral"}),
    good(extra_key=1), good(importance=" 5"), good(importance="5\n"),
]


def test_spark_and_worker_checks_agree(spark):
    rows = [(dt.datetime(2026, 3, 17), f"a{i}", 0, A, r, None, dt.datetime(2026, 3, 17)) for i, r in enumerate(RESPONSES)]
    got = E.validate_enrichments(spark.createDataFrame(rows, MODEL_ATTEMPTS)).orderBy("article_id").collect()
    by_id = {r.article_id: r for r in got}
    for i, text in enumerate(RESPONSES):
        expected = parse_enrichment(text)
        row = by_id[f"a{i}"]
        assert row.valid == (expected is not None), text
        if expected:
            assert row.importance == expected["importance"] and row.keywords == expected["keywords"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_logged_responses_agree(spark, scale):
    got = enrichment.validate_enrichments(spark, data_dir(scale)).collect()
    raw = {(r.run_at, r.article_id, r.attempt): r.response
           for r in spark.read.parquet(f"{data_dir(scale)}/model_attempts.parquet").collect()}
    for r in got:
        expected = parse_enrichment(raw[(r.run_at.replace(tzinfo=None), r.article_id, r.attempt)]
                                    if (r.run_at, r.article_id, r.attempt) not in raw else raw[(r.run_at, r.article_id, r.attempt)])
        assert r.valid == (expected is not None)
        if expected:
            assert (r.summary, r.importance, r.category, list(r.keywords), r.sentiment, r.reason) == tuple(expected.values())


def brute_resolve(rows, providers=(A, B)):
    """Outcome of one article's attempt rows."""
    rows = sorted(rows, key=lambda r: r["attempt"])
    ok = [r for r in rows if r["error"] is None and parse_enrichment(r["response"]) is not None]
    if ok:
        return "ok", ok[0]["model"], None
    quota = {r["model"] for r in rows if r["error"] is not None and is_quota_error(r["error"])}
    status = "quota_exhausted" if set(providers) <= quota else "failed"
    return status, None, rows[-1]["error"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolve_attempts_matches_brute_force(spark, scale):
    root = data_dir(scale)
    raw = [r.asDict() for r in spark.read.parquet(f"{root}/model_attempts.parquet").collect()]
    latest = defaultdict(lambda: None)
    for r in raw:
        if latest[r["article_id"]] is None or r["run_at"] > latest[r["article_id"]]:
            latest[r["article_id"]] = r["run_at"]
    groups = defaultdict(list)
    seen = set()
    for r in raw:
        key = (r["article_id"], r["attempt"], r["run_at"])
        if r["run_at"] == latest[r["article_id"]] and key not in seen:
            seen.add(key)
            groups[r["article_id"]].append(r)
    got = {r.article_id: r for r in enrichment.resolve_attempts(spark, root).collect()}
    assert set(got) == set(groups)
    for aid, rows in groups.items():
        status, model, error = brute_resolve(rows)
        assert (got[aid].status, got[aid].model, got[aid].error) == (status, model, error), aid
        assert got[aid].attempts == len(rows)


def test_enrich_batch_stops_at_quota(spark):
    t0 = dt.datetime(2026, 3, 17)
    q = "429 RESOURCE_EXHAUSTED quota"
    rows = [
        (t0, "a", 0, A, good(), None, t0 + dt.timedelta(seconds=1)),
        (t0, "b", 0, A, None, "timeout", t0 + dt.timedelta(seconds=2)),
        (t0, "b", 1, B, None, "reset", t0 + dt.timedelta(seconds=3)),
        (t0, "b", 2, A, None, "timeout", t0 + dt.timedelta(seconds=4)),
        (t0, "c", 0, A, None, q, t0 + dt.timedelta(seconds=5)),
        (t0, "c", 1, B, None, q, t0 + dt.timedelta(seconds=6)),
        (t0, "d", 0, A, good(), None, t0 + dt.timedelta(seconds=7)),
    ]
    got = {r.article_id: r for r in E.enrich_batch(spark.createDataFrame(rows, MODEL_ATTEMPTS)).collect()}
    assert [(got[k].position, got[k].status, got[k].stored) for k in "abcd"] == [
        (0, "ok", True), (1, "failed", False), (2, "quota_exhausted", False), (3, "abandoned", False)]


class ScriptClient:
    """Answers from a script of (kind, text) steps carried in the row context; made up for the test."""

    def __call__(self, prompt, context):
        kind, text = context["replay"][context["attempt"]]
        if kind == "error":
            raise ProviderError(text)
        return text


def run_scripts(spark, scripts, stop_on_quota=True):
    providers = [Provider(A, ScriptClient), Provider(B, ScriptClient)]
    rows = [(i, f"art{i}", "prompt", [{"attempt": k, "response": t if kind == "ok" else None,
                                        "error": t if kind == "error" else None} for k, (kind, t) in enumerate(s)])
            for i, s in enumerate(scripts)]
    df = spark.createDataFrame(rows, "queue_pos long, article_id string, prompt string, "
                                     "replay array<struct<attempt:int, response:string, error:string>>")

    class FromReplay(ScriptClient):
        def __call__(self, prompt, context):
            rec = context["replay"].get(context["attempt"])
            if rec is None:
                raise ProviderError("no response")
            response, error = rec
            if error is not None:
                raise ProviderError(error)
            return response

    providers = [Provider(A, FromReplay), Provider(B, FromReplay)]
    log = infer_with_failover(df.repartition(1).sortWithinPartitions("queue_pos"), providers, stop_on_quota=stop_on_quota)
    return log.collect()


QUOTA = "429 RESOURCE_EXHAUSTED"


def test_provider_scripts(spark):
    scripts = [
        [("ok", good())],
        [("error", QUOTA), ("ok", good())],
        [("ok", "not json"), ("error", "reset"), ("ok", good())],
        [("error", QUOTA), ("error", "reset"), ("error", QUOTA)],
        [("error", QUOTA), ("error", QUOTA)],
        [("ok", good())],
    ]
    log = run_scripts(spark, scripts)
    by = defaultdict(list)
    for r in log:
        by[r.article_id].append(r)
    assert [len(by[f"art{i}"]) for i in range(6)] == [1, 2, 3, 3, 2, 0]
    assert [r.model for r in by["art1"]] == [A, B]
    assert [r.model for r in by["art2"]] == [A, B, A]
    outcomes = {r.article_id: r for r in E.resolve_attempts(spark.createDataFrame(log, ATTEMPT_LOG)).collect()}
    assert [(outcomes[f"art{i}"].status, outcomes[f"art{i}"].model) for i in range(5)] == [
        ("ok", A), ("ok", B), ("ok", A), ("failed", None), ("quota_exhausted", None)]


def test_replay_of_logged_attempts_reproduces_the_log(spark):
    root = data_dir("sf0.01")
    log = enrichment.infer_with_failover(spark, root)
    outcomes = {r.article_id: r.status for r in E.resolve_attempts(
        log.withColumn("run_at", F.lit(None).cast("timestamp"))).collect()}
    expected = {r.article_id: r.status for r in enrichment.resolve_attempts(spark, root).collect()}
    assert outcomes == expected


def test_budget_examples(spark):
    as_of = dt.datetime(2026, 3, 18, 1, tzinfo=UTC)
    day = dt.datetime(2026, 3, 18, 0, 30)

    def limit(calls):
        rows = [(day, 0, 0, 0, c, 0, 1.0) for c in calls] + [(dt.datetime(2026, 3, 17, 23), 0, 0, 0, 500, 0, 1.0)]
        return E.budget_left(spark.createDataFrame(rows, PIPELINE_RUNS), as_of).first()

    assert tuple(limit([])) == (0, 200, 10)
    assert tuple(limit([195])) == (195, 5, 5)
    assert tuple(limit([200, 5])) == (205, 0, 0)
    assert tuple(limit([None, 3])) == (3, 197, 10)


def test_upsert_is_idempotent_and_keeps_other_rows(spark):
    root = data_dir("sf0.01")
    old = spark.read.parquet(f"{root}/gold_ai_news.parquet")
    once = enrichment.upsert_enrichments(spark, root)
    results = E.results_from_attempts(spark.read.parquet(f"{root}/model_attempts.parquet"), enrichment.UPSERT_NOW)
    twice = E.upsert(once, results)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    new_ids = results.join(old, "article_id", "left_anti").count()
    assert once.count() == old.count() + new_ids
    assert once.groupBy("article_id").count().where("count > 1").count() == 0


def test_backlog_cycle_selects_within_budget(spark):
    root = data_dir("sf0.01")
    report = enrichment.enrich_backlog_cycle(spark, root)
    queue = enrichment.pending_articles(spark, root)
    assert [r.article_id for r in report.collect()] and set(r.article_id for r in report.collect()) == set(
        r.article_id for r in queue.collect())
    statuses = [r.status for r in report.collect()]
    assert set(statuses) <= {"ok", "failed", "quota_exhausted", "skipped"}
    assert len(statuses) <= enrichment.cycle_limit(spark, root, enrichment.CYCLE_AS_OF)


def _recorded(spark, root):
    """article -> {attempt: (response, error)} of its latest run, read straight from the table."""
    rows = spark.read.parquet(f"{root}/model_attempts.parquet").collect()
    latest = {}
    for r in rows:
        if r.article_id not in latest or r.run_at > latest[r.article_id]:
            latest[r.article_id] = r.run_at
    out = defaultdict(dict)
    for r in rows:
        if r.run_at == latest[r.article_id]:
            out[r.article_id][r.attempt] = (r.response, r.error)
    return out


def simulate(recorded, article, providers=(A, B), max_attempts=3):
    """The failover loop in plain Python: a list of (attempt, model, response, error)."""
    log, quota = [], set()
    for k in range(max_attempts):
        model = providers[k % len(providers)]
        response, error = recorded.get(article, {}).get(k, (None, "no response"))
        if error is not None:
            response = None
        elif parse_enrichment(response) is None:
            error = "invalid"
        log.append((k, model, response, error))
        if error is None:
            break
        if response is None and is_quota_error(error):
            quota.add(model)
            if quota >= set(providers):
                break
    return log


def test_failover_log_matches_simulation(spark):
    root = data_dir("sf0.01")
    recorded = _recorded(spark, root)
    got = defaultdict(list)
    for r in enrichment.infer_with_failover(spark, root).collect():
        got[r.article_id].append((r.attempt, r.model, r.response, r.error is None))
    assert set(got) == set(recorded)
    for article in recorded:
        expected = [(k, m, resp, err is None) for k, m, resp, err in simulate(recorded, article)]
        assert sorted(got[article]) == expected, article


def test_backlog_cycle_matches_simulation(spark):
    root = data_dir("sf0.01")
    recorded = _recorded(spark, root)
    queue = [r.article_id for r in enrichment.pending_articles(spark, root).collect()]
    expected, stopped = {}, False
    for article in queue:
        if stopped:
            expected[article] = "skipped"
            continue
        log = simulate(recorded, article)
        status, _, _ = brute_resolve([{"attempt": k, "model": m, "response": r, "error": e} for k, m, r, e in log])
        expected[article] = status
        stopped = status == "quota_exhausted"
    got = {r.article_id: r.status for r in enrichment.enrich_backlog_cycle(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_batch_matches_brute_force(spark, scale):
    root = data_dir(scale)
    runs = defaultdict(lambda: defaultdict(dict))
    for r in spark.read.parquet(f"{root}/model_attempts.parquet").collect():
        runs[r.run_at][r.article_id][r.attempt] = r.asDict()
    expected = {}
    for run_at, articles in runs.items():
        order = sorted(articles, key=lambda a: (min(x["attempted_at"] for x in articles[a].values()), a))
        stopped = False
        for pos, article in enumerate(order):
            status = "abandoned" if stopped else brute_resolve(list(articles[article].values()))[0]
            stopped = stopped or status == "quota_exhausted"
            expected[(run_at, article)] = (pos, status, status == "ok")
    got = {(r.run_at, r.article_id): (r.position, r.status, r.stored) for r in enrichment.enrich_batch(spark, root).collect()}
    assert got == expected
