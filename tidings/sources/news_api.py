"""Fetching result pages from the news search API into bronze rows.

Requests are a DataFrame (``feed, topic, date, url``). They are spread over
``concurrency`` partitions, which caps the number of simultaneous callers,
and each partition sends its requests through a *transport* created once
per task on the executor:

    transport.get(url, timeout) -> (status, headers, body)

The transport is where the API key is added, so the key never appears in
a column, a plan or a file. Pages are followed through ``rel="next"``
links on the same scheme and host, up to ``max_pages`` per request; a
link back to a page already fetched ends the walk. Every reply, good or
not, becomes one bronze row with its body verbatim; validation happens
later, when bronze is read.

Retries and recomputation can repeat a GET, so the result should be
written to bronze once and every later step should read bronze.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tidings.schemas import KEYS
from tidings.session import ship_by_value

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("link_next", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DEFAULT_TIMEOUT_SECONDS = 100.0
DEFAULT_INTERVAL_SECONDS = 0.01
_NEXT_LINK = re.compile(r'<([^>]*)>\s*;[^,]*\brel="?next"?', re.IGNORECASE)


class Transport(Protocol):
    def get(self, url: str, timeout: float) -> tuple[int, dict, str | None]: ...


def next_link(headers: dict | None) -> str | None:
    """The ``rel="next"`` target of an RFC 8288 ``Link`` header, if any."""
    if not headers:
        return None
    value = next((v for k, v in headers.items() if k.lower() == "link"), None)
    if not value:
        return None
    m = _NEXT_LINK.search(value)
    return m.group(1) if m else None


def _origin(url: str) -> tuple[str, str]:
    parts = urlsplit(url)
    return parts.scheme.lower(), (parts.hostname or "").lower()


class RetryingTransport:
    """Retries timeouts, lost connections and 429 and 5xx replies with bounded exponential backoff.

    An error that every attempt meets is raised."""

    def __init__(self, inner: Transport, attempts: int = 3, backoff: float = 1.0):
        self.inner, self.attempts, self.backoff = inner, max(1, attempts), backoff

    def get(self, url: str, timeout: float):
        for attempt in range(self.attempts):
            last = attempt + 1 >= self.attempts
            try:
                status, headers, body = self.inner.get(url, timeout)
            except OSError:
                if last:
                    raise
            else:
                if last or (status != 429 and status < 500):
                    return status, headers, body
            time.sleep(self.backoff * (2**attempt))


def fetch_request_pages(
    transport: Transport, url: str, max_pages: int | None, timeout: float, interval: float
) -> Iterator[tuple[int, str, int, str | None, datetime, str | None]]:
    """The pages of one request as they arrive: ``(page, url, status, next, received, body)``.

    A connection that fails or times out is a reply with status 0 and no body.
    """
    seen = set()
    page, current = 1, url
    while True:
        try:
            status, headers, body = transport.get(current, timeout)
        except OSError:
            status, headers, body = 0, None, None
        link = next_link(headers)
        link = urljoin(current, link) if link else None
        yield page, current, int(status), link, datetime.now(timezone.utc), body
        seen.add(current)
        if status != 200 or link is None or page == max_pages:
            break
        if _origin(link) != _origin(current) or link in seen:
            break
        page, current = page + 1, link
        time.sleep(interval)


def fetch_pages(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    max_pages: int | None = None,
    concurrency: int | None = None,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    interval: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """One bronze row per reply of every request, with a ``reply_id``.

    ``transport_factory`` runs once per task on the executor.
    """
    parts = concurrency or requests.sparkSession.sparkContext.defaultParallelism
    ship_by_value(transport_factory)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            for req in batch.itertuples(index=False):
                for reply in fetch_request_pages(transport, req.url, max_pages, timeout, interval):
                    yield pd.DataFrame([(req.feed, req.topic, req.date, *reply)], columns=FETCH_SCHEMA.fieldNames())

    fetched = requests.select(*KEYS, "url").repartition(parts).mapInPandas(fetch, FETCH_SCHEMA)
    reply_id = F.xxhash64("request_url", "received_at", "feed", "topic", "date", "page")
    return fetched.select(reply_id.alias("reply_id"), *FETCH_SCHEMA.fieldNames())
