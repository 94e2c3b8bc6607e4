"""Model calls with provider failover, run on executors with ``mapInPandas``.

Providers are an ordered list of ``Provider(label, factory)``; the factory
builds a client once per task (connections, keys), and the client maps a
prompt to response text or raises ``ProviderError``.  Attempt ``k`` (from 0)
of an article goes to provider ``k mod n``; a failure or an invalid answer
uses up the attempt; an article stops at its first valid answer, after
``max_attempts`` attempts, or once every provider has reported an exhausted
quota for it.  With ``stop_on_quota`` the rest of the task's articles are
then skipped, as a cycle does when the day's quota is gone.

Every attempt is emitted as one row, so the caller can write the log once
and derive outcomes from it without calling a model again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidewire.operators.enrichment_rules import is_quota_error, parse_enrichment

#: Tasks that call models at once when calls are paced.
PACED_TASKS = 4

ATTEMPT_LOG = StructType([
    StructField("queue_pos", LongType()),
    StructField("article_id", StringType()),
    StructField("attempt", IntegerType()),
    StructField("model", StringType()),
    StructField("response", StringType()),
    StructField("error", StringType()),
    StructField("attempted_at", TimestampType()),
])


class ProviderError(Exception):
    """A model call failed; the message is the logged error text."""


Client = Callable[[str, dict], str]


@dataclass(frozen=True)
class Provider:
    """A model provider: a label and a picklable factory of clients."""

    label: str
    factory: Callable[[], Client]


class ReplayClient:
    """Answers from a recorded attempt log carried with the article row.

    The row's ``replay`` context maps attempt numbers to what was recorded, here
    ``(response, error)``; a missing attempt fails with ``no response``.
    """

    def __call__(self, prompt: str, context: dict) -> str:
        recorded = context.get("replay") or {}
        hit = recorded.get(context["attempt"])
        if hit is None:
            raise ProviderError("no response")
        response, error = hit
        if error is not None:
            raise ProviderError(error)
        return response


def replay_provider(label: str) -> Provider:
    return Provider(label, ReplayClient)


def _replay_context(value) -> dict:
    if value is None:
        return {}
    return {int(r["attempt"]): tuple(r[field] for field in r if field != "attempt") for r in value}


def failover_calls(providers: list[Provider], max_attempts: int = 3, interval_s: float = 0.0,
                   stop_on_quota: bool = False, clock: Callable[[], dt.datetime] | None = None):
    """The ``mapInPandas`` function making the calls for a stream of article batches.

    Input columns: ``queue_pos``, ``article_id``, ``prompt`` and optionally
    ``replay``.  Articles are handled in input order, and calls are ``interval_s`` apart.
    """
    if not providers:
        raise ValueError("at least one provider is needed")
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients = [p.factory() for p in providers]
        labels = [p.label for p in providers]
        stopped = False
        first = True
        for batch in batches:
            out = []
            has_replay = "replay" in batch.columns
            for row in batch.itertuples(index=False):
                if stopped:
                    break
                context = {"replay": _replay_context(row.replay) if has_replay else {}}
                quota_hit: set[str] = set()
                for k in range(max_attempts):
                    i = k % len(clients)
                    context["attempt"] = k
                    if not first and interval_s > 0:
                        time.sleep(interval_s)
                    first = False
                    response, error = None, None
                    try:
                        response = clients[i](row.prompt, context)
                        if parse_enrichment(response) is None:
                            error = "invalid response: does not match the enrichment schema"
                    except ProviderError as err:
                        error = str(err) or "provider error"
                    except Exception as err:  # a client bug or a network failure counts as a failed call
                        error = f"{type(err).__name__}: {err}"
                    out.append((row.queue_pos, row.article_id, k, labels[i], response, error, now()))
                    if error is None:
                        break
                    if response is None and is_quota_error(error):
                        quota_hit.add(labels[i])
                        if quota_hit >= set(labels):
                            stopped = stop_on_quota
                            break
            yield pd.DataFrame(out, columns=[f.name for f in ATTEMPT_LOG.fields])

    return run


def infer_with_failover(articles: DataFrame, providers: list[Provider], max_attempts: int = 3,
                        interval_s: float = 0.0, stop_on_quota: bool = False) -> DataFrame:
    """One row per model call made for ``articles`` (see the module notes).

    ``interval_s`` is the time between calls overall.  Articles are dealt to
    ``PACED_TASKS`` tasks, and each waits that many intervals.  With
    ``stop_on_quota`` the articles come in order in one partition, which waits one.
    """
    if interval_s > 0 and not stop_on_quota:
        articles, interval_s = articles.repartition(PACED_TASKS), interval_s * PACED_TASKS
    fn = failover_calls(providers, max_attempts, interval_s, stop_on_quota)
    return articles.mapInPandas(fn, ATTEMPT_LOG)
