"""Stores that are replaced at once: published runs, the article index by day, and a taken-over archive."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

import brute_force as B
from tidings.operators import replies as R
from tidings.operators.watch import usable_for_search
from tidings.plans import legacy_archive
from tidings.schemas import ARTICLE_SCHEMA
from tidings.sources.article_store import merge_articles, read_days, read_index
from tidings.sources.tables import read_table

PATH = re.compile(r"(bronze|silver raw)/([^/]*)/(.*)/(\d{4}-\d{2}-\d{2})/Results_\3_\4\.(json|csv)", re.DOTALL)


def keys_of(path, layer):
    m = PATH.fullmatch(path)
    try:
        return (m[2], m[3], dt.date.fromisoformat(m[4])) if m and m[1] == layer else None
    except ValueError:
        return None


def weights_of(folder):
    return {r["token"]: r["weight"] for r in B.rows(folder, "sentiment_weights")}


def blob_titles(body):
    """Titles of all object articles (None if missing), or None for a bad body."""
    obj = B.parse_object(body)
    if obj is None or obj.get("status") != "ok" or not isinstance(obj.get("articles"), list):
        return None
    return [B.article_fields(a)[3] for a in obj["articles"] if isinstance(a, dict)]


def tally(titles, weights):
    labels = Counter(B.linear(t, weights)[1] for t in titles)
    return len(titles), sum(n for label, n in labels.items() if label), labels["POSITIVE"]


@pytest.fixture()
def crawls(spark, scratch_dir):
    """Made-up crawls: urls that change their day, lose it, come back unchanged, and copies of one url."""
    def row(i, url, day, hour, title="t"):
        values = {"article_id": i, "url": url, "title": title, "language": "en", "publishedAt": day and f"2024-01-{day:02}T00:00:00Z", "crawled_at": dt.datetime(2024, 2, 1, hour)}
        return tuple(values.get(f) for f in ARTICLE_SCHEMA.fieldNames())

    rows = [row(1, "a", 1, 1), row(2, "b", 1, 1), row(3, "c", 2, 1), row(4, "d", None, 1), row(5, "a", 3, 2, "harbour"), row(6, "d", 2, 2),
            row(7, "c", None, 3), row(8, "e", 4, 1), row(9, "b", 1, 1), *[row(100 + i, "hot", 1 + i % 5, i % 24) for i in range(60)]]
    spark.createDataFrame(rows, ARTICLE_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/crawls")
    best = {}
    for r in sorted(rows, key=lambda r: (r[12], r[0])):
        best[r[1]] = (r[0], r[1], r[8] and dt.date.fromisoformat(r[8][:10]))
    return spark.read.parquet(f"{scratch_dir}/crawls"), sorted(best.values())


def test_index_reads_and_rewrites_only_its_days(spark, scratch_dir, crawls):
    articles, _ = crawls
    merge_articles(articles.where("url in ('b', 'e')"), scratch_dir)
    old = set(read_index(spark, scratch_dir).inputFiles())
    merge_articles(articles.where("article_id = 3"), scratch_dir)
    files = read_index(spark, scratch_dir).inputFiles()
    assert old < set(files)
    assert {re.search(r"date=([^/]*)", f)[1] for f in read_index(spark, scratch_dir, "2024-01-02", "2024-01-03").inputFiles()} == {"2024-01-02"}
    watches = spark.createDataFrame([(1, "f", "harbour", None, None, None, "2024-01-03", "2024-01-05", True)],
                                    "watch_id long, feed string, topic string, language string, sort_by string, page_size int, date_from string, date_to string, active boolean")
    found = read_days(spark, scratch_dir, usable_for_search(watches))
    assert {re.search(r"date=([^/]*)", f)[1] for f in found.inputFiles()} == {"2024-01-04"} and [r.url for r in found.collect()] == ["e"]


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_headline_tone_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    weights, stores = weights_of(folder), [defaultdict(list) for _ in range(3)]
    for r in B.silver(B.rows(folder, "raw_replies")):
        stores[0][r[:3]].append(B.linear(r[8], weights)[1])
    for b in B.rows(folder, "archive_blobs"):
        key = keys_of(b["blob_path"], "bronze")
        for title in blob_titles(b["body"]) or []:
            if key and title is not None:
                stores[1][key].append(B.linear(title, weights)[1])
    for r, legacy in zip(*(sorted(rows, key=lambda r: (r["csv_path"], r["line_no"])) for rows in (
            B.rows(folder, "legacy_scored"), [x.asDict() for x in legacy_archive.rescore_legacy_gaps(spark, folder).collect()]))):
        key = keys_of(r["csv_path"], "silver raw")
        if key and r["title"] is not None:
            stores[2][key].append(legacy["title_sentiment"])
    expected = {}
    for origin, store in reversed(list(zip(["current", "archive", "csv"], stores))):
        for key, labels in store.items():
            labelled, positive = sum(x is not None for x in labels), labels.count("POSITIVE")
            expected[key] = (origin, len(labels), labelled, positive, positive / labelled if labelled else None)
    got = {tuple(r[:3]): tuple(r[3:]) for r in legacy_archive.headline_tone_history(spark, folder).collect()}
    assert got == expected and len({v[0] for v in got.values()}) > 1


def test_large_unreadable_reply_stops_the_run(spark, monkeypatch):
    monkeypatch.setattr(R, "LARGE_BODY", 10)
    replies = spark.createDataFrame([(77, "f", "t", 200, "[" * 20)], "reply_id long, feed string, topic string, http_status int, body string")
    with pytest.raises(Exception, match="reply 77"):
        R.reply_facts(replies).select("reason").collect()
