"""Fetching through a transport, on rows built here."""

import datetime as dt
import os

import pytest

from tidings.plans.daily_job import run_daily_topic_job
from tidings.sources import lake
from tidings.sources.news_api import RetryingTransport, fetch_pages, next_link

BASE = "https://api.example.test/v2/everything?q=x"
SECRET = "made-up-key-for-this-test-0000"


def envelope(n, title="Harbour opens"):
    arts = ",".join(f'{{"source":{{"id":null,"name":"Wire"}},"title":"{title} {i}","url":"u{i}"}}' for i in range(n))
    return f'{{"status":"ok","totalResults":{n},"articles":[{arts}]}}'


class PagedTransport:
    """Serves made-up pages: p1 -> p2 -> p3 -> end; a cycle; a foreign host."""

    def get(self, url, timeout):
        assert SECRET not in url
        full = url + "&apiKey=" + SECRET  # what a real transport would send
        assert full.endswith(SECRET)
        links = {
            BASE: BASE + "&page=2",
            BASE + "&page=2": BASE + "&page=3",
            BASE + "&page=3": None,
            BASE + "&c=1": BASE + "&c=1&page=2",
            BASE + "&c=1&page=2": BASE + "&c=1",
            BASE + "&h=1": "https://elsewhere.test/v2/everything?page=2",
        }
        if url not in links:
            return 404, {}, '{"status":"error"}'
        headers = {"Link": f'<{links[url]}>; rel="next"'} if links[url] else {}
        return 200, headers, envelope(2)


def make_transport():
    return PagedTransport()


def requests_df(spark, urls):
    rows = [("Feed", f"t{i}", dt.date(2024, 1, 2), u) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "feed string, topic string, date date, url string")


def test_link_header():
    assert next_link({"link": '<https://a/b?page=2>; rel="next", <https://a/b?page=9>; rel="last"'}) == "https://a/b?page=2"
    assert next_link({"Link": '<https://a/b?page=1>; rel="prev"'}) is None
    assert next_link({}) is None


def test_paging_rules(spark):
    got = fetch_pages(requests_df(spark, [BASE, BASE + "&c=1", BASE + "&h=1"]), make_transport, max_pages=10, interval=0)
    pages = {}
    for r in got.collect():
        pages.setdefault(r.topic, []).append((r.page, r.request_url))
    assert sorted(pages["t0"]) == [(1, BASE), (2, BASE + "&page=2"), (3, BASE + "&page=3")]
    assert sorted(pages["t1"]) == [(1, BASE + "&c=1"), (2, BASE + "&c=1&page=2")]
    assert sorted(pages["t2"]) == [(1, BASE + "&h=1")]
    limited = fetch_pages(requests_df(spark, [BASE]), make_transport, max_pages=2, interval=0)
    assert sorted(r.page for r in limited.collect()) == [1, 2]


def test_daily_job_keeps_key_out_of_storage(spark, scratch_dir):
    watches = spark.createDataFrame(
        [(1, "Feed", "harbour", "en", None, None, "2024-01-02", "2024-01-02", True)],
        "watch_id bigint, feed string, topic string, language string, sort_by string, page_size int, "
        "date_from string, date_to string, active boolean",
    )
    weights = spark.createDataFrame([("harbour", 500), ("opens", -100)], "token string, weight int")

    class OneRequest(PagedTransport):
        def get(self, url, timeout):
            return 200, {}, envelope(3)

    def factory():
        return OneRequest()

    audit = run_daily_topic_job(spark, watches, weights, factory, scratch_dir)
    assert [(r.status, r.rows_in, r.rows_scored) for r in audit.collect()] == [("ok", 3, 3)]
    for base, _, files in os.walk(scratch_dir):
        for f in files:
            with open(os.path.join(base, f), "rb") as fh:
                assert SECRET.encode() not in fh.read()
    scored = lake.read_scored_csv(spark, scratch_dir).collect()
    assert len(scored) == 3 and {r.title_sentiment for r in scored} == {"POSITIVE"}


def test_retrying_transport_backs_off_on_rate_limits_and_server_errors():
    class Flaky:
        """Made-up server that answers with the given status codes in turn."""

        def __init__(self, codes):
            self.codes, self.calls = list(codes), 0

        def get(self, url, timeout):
            self.calls += 1
            code = self.codes.pop(0)
            return code, {}, '{"status":"ok","articles":[]}' if code == 200 else '{"status":"error"}'

    flaky = Flaky([429, 503, 200])
    status, _, _ = RetryingTransport(flaky, attempts=3, backoff=0).get("https://a.test/", 1.0)
    assert status == 200 and flaky.calls == 3
    gives_up = Flaky([500, 500, 500, 200])
    assert RetryingTransport(gives_up, attempts=3, backoff=0).get("https://a.test/", 1.0)[0] == 500
    assert gives_up.calls == 3
    not_retried = Flaky([401, 200])
    assert RetryingTransport(not_retried, attempts=3, backoff=0).get("https://a.test/", 1.0)[0] == 401
    assert not_retried.calls == 1


def test_timeouts_are_retried_then_raised():
    class Slow:
        def __init__(self, failures):
            self.failures, self.calls = failures, 0

        def get(self, url, timeout):
            self.calls += 1
            if self.calls <= self.failures:
                raise TimeoutError(url)
            return 200, {}, "{}"

    assert RetryingTransport(Slow(2), attempts=3, backoff=0).get("https://a.test/", 1.0)[0] == 200
    always = Slow(9)
    with pytest.raises(TimeoutError):
        RetryingTransport(always, attempts=3, backoff=0).get("https://a.test/", 1.0)
    assert always.calls == 3
