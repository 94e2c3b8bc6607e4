"""HTTP edges: downloading feeds and posting topic envelopes, run on executors.

The transport is injected: a picklable factory of ``get(url, timeout)`` /
``post(url, headers, body, timeout)`` callables.  A failed feed becomes a
result row with its error; it never stops the other feeds.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType, TimestampType

FETCH_RESULT = StructType([
    StructField("feed_url", StringType()),
    StructField("status", IntegerType()),
    StructField("error", StringType()),
    StructField("body", BinaryType()),
    StructField("attempts", IntegerType()),
    StructField("fetched_at", TimestampType()),
])

CONTENT_TYPE = "application/vnd.kafka.json.v2+json"


@dataclass(frozen=True)
class RetryPolicy:
    """Time-out per try, number of tries, and exponential wait between tries."""

    timeout_s: float = 10.0
    attempts: int = 4
    min_wait_s: float = 1.0
    max_wait_s: float = 30.0

    def wait(self, tried: int) -> float:
        return min(self.max_wait_s, self.min_wait_s * (2 ** (tried - 1)))


class HttpStatusError(Exception):
    def __init__(self, status: int):
        super().__init__(f"HTTP {status}")
        self.status = status


class UrllibTransport:
    """Plain HTTP with the standard library (no connection pooling)."""

    def get(self, url: str, timeout: float, context: dict | None = None) -> tuple[int, bytes]:
        req = urllib.request.Request(url, headers={"User-Agent": "tidewire-feed-fetcher"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            raise HttpStatusError(err.code) from err

    def post(self, url: str, headers: dict, body: bytes, timeout: float) -> int:
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status
        except urllib.error.HTTPError as err:
            raise HttpStatusError(err.code) from err

    def exchange(self, url: str, headers: dict, body: bytes, timeout: float, context: dict | None = None) -> tuple[int, str]:
        """Status and text of the reply to a POST, also for statuses that report an error."""
        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def fetch_with_retries(get: Callable[[str, float], tuple[int, bytes]], url: str, policy: RetryPolicy,
                       sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str | None, bytes | None, int]:
    """(status, error, body, attempts) for one feed; network and HTTP-status errors are retried."""
    status, error = None, None
    for tried in range(1, policy.attempts + 1):
        try:
            status, body = get(url, policy.timeout_s)
            if status >= 400:
                raise HttpStatusError(status)
            return status, None, body, tried
        except HttpStatusError as err:
            status, error = err.status, str(err)
        except Exception as err:  # timeouts, resets and DNS failures are retried like status errors
            status, error = None, f"{type(err).__name__}: {err}"
        if tried < policy.attempts:
            sleep(policy.wait(tried))
    return status, error, None, policy.attempts


def fetch_feeds(feeds: DataFrame, transport_factory: Callable[[], object] = UrllibTransport,
                policy: RetryPolicy = RetryPolicy(), partitions: int | None = None) -> DataFrame:
    """Download every feed of ``feeds`` (column ``feed_url``) on the executors.

    Feeds are spread by host so one slow site holds up one task only.
    Extra input columns are handed to the transport as row context.
    """
    host = F.regexp_extract("feed_url", r"//([^/?#]*)", 1)
    spread = feeds.repartition(partitions, host) if partitions else feeds.repartition(host)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            rows = []
            for rec in batch.to_dict("records"):
                def get(url: str, timeout: float, rec=rec) -> tuple[int, bytes]:
                    return transport.get(url, timeout, rec)

                status, error, body, attempts = fetch_with_retries(get, rec["feed_url"], policy,
                                                                   getattr(transport, "sleep", time.sleep))
                rows.append((rec["feed_url"], status, error, body, attempts, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCH_RESULT.fields])

    return spread.mapInPandas(run, FETCH_RESULT)


class SavedDownloads:
    """A transport answering from saved downloads carried in the row context.

    The row's ``saved_status``, ``saved_error`` and ``saved_body`` replay the
    last recorded response of the feed; it never waits between tries.
    """

    def sleep(self, seconds: float) -> None:
        return None

    def get(self, url: str, timeout: float, context: dict | None = None) -> tuple[int, bytes]:
        rec = context or {}
        body = rec.get("saved_body")
        status = rec.get("saved_status")
        status = None if status is None or pd.isna(status) else int(status)
        if body is None:
            if status is not None:
                raise HttpStatusError(status)
            raise ConnectionError(rec.get("saved_error") or "no response")
        return status or 200, bytes(body)


def post_envelopes(envelopes: DataFrame, bearer_key: str, transport_factory: Callable[[], object] = UrllibTransport,
                   policy: RetryPolicy = RetryPolicy()) -> None:
    """POST each envelope (columns ``url``, ``content_type``, ``body``); fail if any is undelivered."""

    def send(rows) -> None:
        transport = transport_factory()
        for row in rows:
            headers = {"Content-Type": row.content_type, "Authorization": f"Bearer {bearer_key}"}

            def call(url: str, timeout: float, row=row, headers=headers) -> tuple[int, bytes]:
                return transport.post(url, headers, row.body.encode("utf-8"), timeout), b""

            status, error, _, _ = fetch_with_retries(call, row.url, policy)
            if error is not None:
                raise RuntimeError(f"envelope of download {row.fetch_id} undelivered: {error}")

    envelopes.foreachPartition(send)
