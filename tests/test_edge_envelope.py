"""The daily job on a hand-written reply with awkward articles, and reruns.

All replies here are made up for the test.
"""

import datetime as dt
from tidings.schemas import REPLY_SCHEMA

EDGE = """{"status": "ok", "totalResults": 10, "articles": [
  {"source": {"id": "wire", "name": "Wire"}, "author": "Desk", "title": "Harbour reopens", "description": "d", "url": "https://example.com/1", "urlToImage": "https://example.com/1.png", "publishedAt": "2024-01-02T00:00:00Z", "content": "c"},
  {"source": {"id": null, "name": "Post"}, "title": null, "url": "https://example.com/2"},
  {"source": {"id": null, "name": "Post"}, "title": "", "url": "https://example.com/3"},
  {"source": null, "title": "   ", "url": "https://example.com/4"},
  {"source": {"name": "Daily", "country": "xx", "id": "daily"}, "title": " Talks \\"stall\\", again ", "content": "one\\r\\ntwo", "url": "https://example.com/5"},
  {"source": {"name": "Daily"}, "title": "Été à Zürich", "publishedAt": "not a date", "url": "https://example.com/6"},
  {"source": {"name": "Wire"}, "title": "Storm closes harbour", "url": "https://example.com/7"},
  {"source": {"name": "Wire"}, "title": "Storm closes harbour", "url": "https://example.com/7"},
  {"source": {"name": "Wire"}, "title": "Harbourmaster retires", "publishedAt": "2024-01-01T23:30:00-07:00", "url": "https://example.com/9"},
  {"source": {"name": "Wire"}, "author": 7, "title": "Ninth row is scored", "url": "https://example.com/10"}
]}"""
EMPTY = '{"status":"ok","totalResults":0,"articles":[]}'
ERROR = '{"status":"error","code":"rateLimited"}'
DAY = dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 3, 7, 0, 0)


def replies(spark, rows):
    full = [(rid, "My Feed", topic, DAY, page, f"https://api.example.test/{topic}/{page}", status, None, T0 + dt.timedelta(hours=rid), body)
            for rid, topic, page, status, body in rows]
    return spark.createDataFrame(full, REPLY_SCHEMA)


def weights(spark):
    return spark.createDataFrame([("harbour", 500), ("storm", -900), ("talks", -100)], "token string, weight int")


def test_the_last_value_of_a_repeated_key_counts(spark):
    from tidings.operators.replies import reply_facts

    body = '{"status":"error","status":"ok","articles":[]}'  # made up for this test
    replies = spark.createDataFrame([("f", "t", 200, body)], "feed string, topic string, http_status int, body string")
    row = reply_facts(replies).first()
    assert row.good and row.status == "ok"
