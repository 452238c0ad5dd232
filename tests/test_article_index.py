"""Article-index queries, checked against the plain-Python versions."""

from collections import defaultdict

import pytest

import brute_force as B
from tidings.plans import article_index as A


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    arts = B.rows(folder, "news_articles")
    weights = {r["token"]: r["weight"] for r in B.rows(folder, "sentiment_weights")}
    for a in arts:
        a["_t"] = B.parse_instant(a["publishedAt"])
        a["_d"] = a["_t"].date() if a["_t"] else None
    return folder, arts, weights


def naive(t):
    return t.replace(tzinfo=None) if t is not None else None


def test_parse_published_at(spark, case):
    folder, arts, _ = case
    got = {(r[0], naive(r[1]), r[2]) for r in A.parse_published_at(spark, folder).collect()}
    assert got == {(a["article_id"], a["_t"], a["_d"]) for a in arts}


def test_filters(spark, case):
    folder, arts, _ = case
    import datetime as dt

    lo, hi = dt.date(2024, 2, 1), dt.date(2024, 2, 29)
    assert {tuple(r) for r in A.filter_date_range(spark, folder).collect()} == {
        (a["article_id"], a["_d"]) for a in arts if a["_d"] and lo <= a["_d"] <= hi
    }
    assert {r[0] for r in A.filter_language(spark, folder).collect()} == {
        a["article_id"] for a in arts if a["language"] == "en"
    }
    expected = {}
    for a in arts:
        found = sorted({t for t in B.tokens(a["title"] or "") if t in ("harbour", "port")})
        if found:
            expected[a["article_id"]] = tuple(found)
    got = {r[0]: tuple(r[1]) for r in A.filter_title_topic(spark, folder).collect()}
    assert got == expected


def _ranked(arts, group, key):
    groups = defaultdict(list)
    for a in arts:
        groups[group(a)].append(a)
    out = {}
    for g, members in groups.items():
        members.sort(key=key)
        for i, a in enumerate(members, 1):
            out[a["article_id"]] = (g, i)
    return out


def _pop_key(a):
    p = a["popularity"]
    return (p is None, -(p or 0), a["url"].encode("utf-8"), a["article_id"])


def test_rank_and_top(spark, case):
    folder, arts, _ = case
    rankable = [a for a in arts if a["language"] is not None and a["_d"] is not None]
    ranks = _ranked(rankable, lambda a: (a["language"], a["_d"]), _pop_key)
    expected = {(i, g[0], g[1], r) for i, (g, r) in ranks.items()}
    assert {tuple(r) for r in A.rank_articles(spark, folder).collect()} == expected
    assert {tuple(r) for r in A.top_articles(spark, folder).collect()} == {e for e in expected if e[3] <= 100}


def test_latest_per_publisher(spark, case):
    folder, arts, _ = case
    pool = [a for a in arts if a["sourceName"] is not None and a["_t"] is not None]
    ranks = _ranked(pool, lambda a: a["sourceName"],
                    lambda a: (-a["_t"].timestamp(), a["url"].encode("utf-8"), a["article_id"]))
    by_id = {a["article_id"]: a for a in pool}
    expected = {(g, r, i, by_id[i]["_t"]) for i, (g, r) in ranks.items() if r <= 20}
    got = {(r[0], r[1], r[2], naive(r[3])) for r in A.latest_per_publisher(spark, folder).collect()}
    assert got == expected


def test_linear_scores(spark, case):
    folder, arts, weights = case
    expected = {(a["article_id"], *B.linear(a["title"], weights)) for a in arts}
    assert {tuple(r) for r in A.score_titles_linear(spark, folder).collect()} == expected
    expected_d = {(a["article_id"], *B.linear(a["description"], weights)[1:]) for a in arts}
    assert {tuple(r) for r in A.score_descriptions_linear(spark, folder).collect()} == expected_d


def _topic(arts):
    return [a for a in arts if a["language"] == "en" and a["_d"] is not None
            and {"harbour", "port"} & set(B.tokens(a["title"] or ""))]


def test_topic_headline_sentiment(spark, case):
    folder, arts, weights = case
    import datetime as dt

    pool = [a for a in _topic(arts) if dt.date(2024, 1, 1) <= a["_d"] <= dt.date(2024, 3, 31)]
    ranks = _ranked(pool, lambda a: a["_d"], _pop_key)
    by_id = {a["article_id"]: a for a in pool}
    expected = set()
    for i, (d, r) in ranks.items():
        if r <= 10:
            a = by_id[i]
            expected.add((d, r, i, a["sourceName"], a["title"], *B.linear(a["title"], weights)[1:]))
    assert {tuple(r) for r in A.topic_headline_sentiment(spark, folder).collect()} == expected


def test_day_and_publisher_tone(spark, case):
    folder, arts, weights = case
    days = defaultdict(list)
    for a in _topic(arts):
        days[a["_d"]].append(B.linear(a["title"], weights))
    expected = set()
    for d, s in days.items():
        grades = [g for _, _, g in s if g is not None]
        expected.add((d, len(s), sum(1 for _, lab, _ in s if lab == "POSITIVE"),
                      sum(1 for _, lab, _ in s if lab == "NEGATIVE"),
                      round(sum(grades) / len(grades), 9) if grades else None))
    got = {(r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 9))
           for r in A.topic_day_sentiment_counts(spark, folder).collect()}
    assert got == expected

    pubs = defaultdict(lambda: [0, 0])
    for a in arts:
        if a["language"] == "en" and a["sourceName"] is not None and a["_d"] is not None:
            _, lab, _ = B.linear(a["title"], weights)
            if lab is not None:
                pubs[(a["sourceName"], a["_d"])][0] += 1
                pubs[(a["sourceName"], a["_d"])][1] += lab == "POSITIVE"
    expected = {(*k, n, p, p / n) for k, (n, p) in pubs.items()}
    assert {tuple(r) for r in A.publisher_day_sentiment(spark, folder).collect()} == expected


def test_repeated_urls(spark, case):
    folder, arts, _ = case
    groups = defaultdict(list)
    for a in arts:
        groups[a["url"]].append(a)
    expected = set()
    for url, xs in groups.items():
        if len(xs) > 1:
            pops = [x["popularity"] for x in xs if x["popularity"] is not None]
            times = [naive(x["crawled_at"]) for x in xs]
            expected.add((url, len(xs), min(times), max(times), min(pops, default=None), max(pops, default=None)))
    got = {(r[0], r[1], naive(r[2]), naive(r[3]), r[4], r[5]) for r in A.repeated_urls(spark, folder).collect()}
    assert got == expected
