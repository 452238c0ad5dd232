"""Watch-list and legacy-archive jobs, checked against plain-Python versions."""

import datetime as dt
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute_force as B
from tidings.operators import topic_history as H
from tidings.plans import legacy_archive as G
from tidings.plans import watch_list as W

ENDPOINT = "https://api.newsdesk.example/v2/everything"


def blank(s):
    return s is None or s.strip() == ""


def cal(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def searchable(topic):
    if topic is None:
        return False
    return all(re.fullmatch(r"[^\W_]+", p.strip()) for p in topic.split(" OR "))


def form(s):
    out = []
    for b in s.encode("utf-8"):
        c = chr(b)
        if (c.isascii() and c.isalnum()) or c in ".-*_":
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


def url(w, d):
    day = d.isoformat()
    return (f"{ENDPOINT}?from={day}&to={day}&qInTitle={form(w['topic'])}"
            f"&sortBy={form(w['sort_by'] or 'popularity')}&language={form(w['language'] or 'en')}"
            f"&pageSize={w['page_size'] if w['page_size'] is not None else 100}")


def days(a, b):
    return [a + dt.timedelta(n) for n in range((b - a).days + 1)]


def ps_ok(w):
    return w["page_size"] is None or 1 <= w["page_size"] <= 100


@pytest.fixture(scope="module", params=["odd", "sf0.01", "sf0.1"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, B.rows(folder, "watch_topics")


def test_validate_and_terms(spark, case):
    folder, watches = case
    early = {}
    for w in watches:
        a, b = cal(w["date_from"]), cal(w["date_to"])
        if not w["active"]:
            r = "inactive"
        elif blank(w["feed"]):
            r = "no_feed"
        elif blank(w["topic"]):
            r = "no_topic"
        elif a is None or b is None:
            r = "bad_dates"
        elif a > b:
            r = "reversed_dates"
        elif not ps_ok(w):
            r = "bad_page_size"
        else:
            r = None
        early[w["watch_id"]] = r
    expected = set()
    for w in watches:
        r = early[w["watch_id"]]
        if r is None:
            r = "ok"
            for o in watches:
                if o["watch_id"] != w["watch_id"] and early[o["watch_id"]] is None and \
                        (o["feed"], o["topic"]) == (w["feed"], w["topic"]) and \
                        cal(o["date_from"]) <= cal(w["date_to"]) and cal(w["date_from"]) <= cal(o["date_to"]):
                    r = "duplicate_key"
        expected.add((w["watch_id"], r, searchable(w["topic"])))
    assert {tuple(r) for r in W.validate_watch_topics(spark, folder).collect()} == expected
    terms = {(w["watch_id"], p.strip().lower()) for w in watches if searchable(w["topic"])
             for p in w["topic"].split(" OR ")}
    assert {tuple(r) for r in W.parse_topic_terms(spark, folder).collect()} == terms


def _requests(rows):
    c = Counter((f, t, d) for f, t, d, _ in rows)
    return {r for r in rows if c[r[:3]] == 1}


def test_requests(spark, case):
    folder, watches = case
    rows = []
    for w in watches:
        a, b = cal(w["date_from"]), cal(w["date_to"])
        if w["active"] and not blank(w["feed"]) and not blank(w["topic"]) and a and b and a <= b and ps_ok(w):
            rows += [(w["feed"], w["topic"], d, url(w, d)) for d in days(a, b)]
    requests = _requests(rows)
    assert {tuple(r) for r in W.build_fetch_requests(spark, folder).collect()} == requests

    back = []
    for w in watches:
        if w["active"] and not blank(w["feed"]) and not blank(w["topic"]) and ps_ok(w):
            back += [(w["feed"], w["topic"], d, url(w, d)) for d in days(dt.date(2024, 1, 1), dt.date(2024, 1, 31))]
    assert {tuple(r) for r in W.backfill_requests(spark, folder).collect()} == _requests(back)

    replies = B.unique_replies(B.rows(folder, "raw_replies"))
    plan = set()
    for f, t, d, u in requests:
        mine = [r for r in replies if (r["feed"], r["topic"], r["date"]) == (f, t, d)]
        m = max([r["page"] for r in mine], default=1)
        good = {r["page"] for r in mine if r["http_status"] == 200 and (o := B.parse_object(r["body"])) is not None
                and o.get("status") == "ok" and isinstance(o.get("articles"), list)}
        missing = [p for p in range(1, m + 1) if p not in good]
        if missing:
            p = missing[0]
            plan.add((f, t, d, u, p, len({r["reply_id"] for r in mine if r["page"] == p})))
    assert {tuple(r) for r in W.resume_fetch_plan(spark, folder).collect()} == plan


def test_index_answers(spark, case):
    folder, watches = case
    arts = B.rows(folder, "news_articles")
    weights = {r["token"]: r["weight"] for r in B.rows(folder, "sentiment_weights")}
    for a in arts:
        a["_t"] = B.parse_instant(a["publishedAt"])
        a["_toks"] = set(B.tokens(a["title"] or ""))
    pairs, pages = set(), set()
    scored = set()
    for w in watches:
        a, b = cal(w["date_from"]), cal(w["date_to"])
        if not (w["active"] and not blank(w["feed"]) and not blank(w["topic"]) and ps_ok(w)
                and a and b and a <= b and searchable(w["topic"])):
            continue
        terms = {p.strip().lower() for p in w["topic"].split(" OR ")}
        lang = w["language"] or "en"
        by_day = defaultdict(list)
        for x in arts:
            if x["_t"] and x["language"] == lang and a <= x["_t"].date() <= b and terms & x["_toks"]:
                pairs.add((w["watch_id"], x["article_id"], x["_t"].date()))
                by_day[x["_t"].date()].append(x)
        for d, xs in by_day.items():
            if w["sort_by"] == "publishedAt":
                xs.sort(key=lambda x: (-x["_t"].timestamp(), x["url"].encode(), x["article_id"]))
            else:
                xs.sort(key=lambda x: (x["popularity"] is None, -(x["popularity"] or 0), x["url"].encode(), x["article_id"]))
            for i, x in enumerate(xs[: w["page_size"] or 100], 1):
                pages.add((w["watch_id"], d, i, x["article_id"]))
                scored.add((w["watch_id"], d, i, x["article_id"], *B.linear(x["title"], weights)[1:]))
    assert {tuple(r) for r in W.match_watch_topics(spark, folder).collect()} == pairs
    assert {tuple(r) for r in W.multi_topic_top_headlines(spark, folder).collect()} == pages
    assert {tuple(r) for r in W.multi_topic_headline_sentiment(spark, folder).collect()} == scored


PATH = re.compile(r"([^/]*)/([^/]*)/(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/Results_(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.([^.]*)")


def parse_path(p):
    for m in [PATH.fullmatch(p)]:
        if m and m.group(3) == m.group(5) and m.group(4) == m.group(6) and cal(m.group(4)):
            return m.group(1), m.group(2), m.group(3), cal(m.group(4)), m.group(7)
    return None


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def legacy(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder


def test_paths_and_archive(spark, legacy):
    blobs = B.rows(legacy, "archive_blobs")
    expected = set()
    rows = set()
    for b in blobs:
        parts = parse_path(b["blob_path"])
        expected.add((b["blob_path"], *(parts or (None,) * 5), parts is not None))
        if not parts or parts[0] != "bronze" or parts[4] != "json":
            continue
        obj = B.parse_object(b["body"])
        if obj is None or obj.get("status") != "ok" or not isinstance(obj.get("articles"), list):
            continue
        for i, a in enumerate(obj["articles"]):
            if isinstance(a, dict):
                vals = B.article_fields(a)
                if vals[3] is not None:
                    rows.add((parts[1], parts[2], parts[3], 1, i, *vals))
    assert {tuple(r) for r in G.parse_slice_paths(spark, legacy).collect()} == expected
    assert {tuple(r) for r in G.import_legacy_archive(spark, legacy).collect()} == rows


def legacy_label(lab, grade):
    m = re.fullmatch(r"(POSITIVE|NEGATIVE) \(([0-9]+(?:\.[0-9]+)?)\)", lab or "")
    if m:
        word, g = m.group(1), m.group(2)
    elif lab in ("POSITIVE", "NEGATIVE"):
        word, g = lab, grade
    else:
        return None, None
    if g is None or not re.fullmatch(r"[0-9]+(?:\.[0-9]+)?", g) or not 0 <= float(g) <= 1:
        return None, None
    return word, float(g)


def test_legacy_scored(spark, legacy):
    rows = B.rows(legacy, "legacy_scored")
    weights = {r["token"]: r["weight"] for r in B.rows(legacy, "sentiment_weights")}
    migrated, rescored = set(), set()
    for r in rows:
        parts = parse_path(r["csv_path"])
        ok = parts is not None and parts[0] == "silver raw" and parts[4] == "csv"
        keys = (parts[1], parts[2], parts[3]) if ok else (None, None, None)
        lab, g = legacy_label(r["title_sentiment"], r["title_sentiment_grade"])
        migrated.add((r["csv_path"], r["line_no"], *keys, *[r[c] for c in B.FIELDS], lab, g))
        if lab is not None:
            rescored.add((r["csv_path"], r["line_no"], lab, g, "legacy"))
        else:
            _, nl, ng = B.linear(r["title"], weights)
            rescored.add((r["csv_path"], r["line_no"], nl, ng, "linear" if nl else None))
    assert {tuple(r) for r in G.migrate_legacy_scored(spark, legacy).collect()} == migrated
    assert {tuple(r) for r in G.rescore_legacy_gaps(spark, legacy).collect()} == rescored


def test_topic_sentiment_trend(spark, case):
    folder, watches = case
    arts = {a["article_id"]: a for a in B.rows(folder, "news_articles")}
    weights = {r["token"]: r["weight"] for r in B.rows(folder, "sentiment_weights")}
    weekly = defaultdict(lambda: [0, 0, 0])
    for watch_id, article_id, day in (tuple(r) for r in W.match_watch_topics(spark, folder).collect()):
        week = day - dt.timedelta(days=day.weekday())
        _, label, _ = B.linear(arts[article_id]["title"], weights)
        w = weekly[(watch_id, week)]
        w[0] += 1
        w[1] += label is not None
        w[2] += label == "POSITIVE"
    expected = set()
    for (watch_id, week), (n, lab, pos) in weekly.items():
        back = [weekly.get((watch_id, week - dt.timedelta(weeks=k))) for k in range(4)]
        lab4 = sum(b[1] for b in back if b)
        pos4 = sum(b[2] for b in back if b)
        expected.add((watch_id, week, n, lab, pos, pos / lab if lab else None, pos4 / lab4 if lab4 else None))
    got = {tuple(r) for r in W.topic_sentiment_trend(spark, folder).collect()}
    assert got == expected


def test_topic_history_does_not_pair_articles_with_topics(spark):
    """More watch entries on the same made-up words leave the number of stored and summed rows as it was."""
    words = [f"word{i}" for i in range(12)]
    articles = spark.createDataFrame([(str(i), "en", dt.date(2024, 1, 1), w) for i, w in enumerate(words * 5)], "url string, language string, date date, title string")

    def rows(topics):
        watches = spark.createDataFrame([("en", list(t)) for t in topics], "language string, terms array<string>")
        sets = H.topic_sets(watches)
        return H.articles_by_set(sets, H.watched_articles(sets, articles)).count()

    assert rows([[w] for w in words]) == rows(combinations(words, 3)) == 60


def test_topic_history_counts_each_article_once(spark):
    """Made-up headlines that hold several terms of a topic, also of one with more terms than sets are kept for."""
    words = ["port", "storm", "rail", "flood", "heat"]
    topics = [list(c) for n in (1, 2, 3, 5) for c in combinations(words, n)]
    titles = [(" ".join(c), day) for n in range(1, 6) for day, c in enumerate(combinations(words, n))]
    watches = spark.createDataFrame([(i, "en", t[::-1]) for i, t in enumerate(topics)], "watch_id int, language string, terms array<string>")
    articles = spark.createDataFrame([(str(i), "en", dt.date(2024, 1, 1 + day), t) for i, (t, day) in enumerate(titles)], "url string, language string, date date, title string")
    sets = H.topic_sets(watches)
    by_set = H.articles_by_set(sets, H.watched_articles(sets, articles))
    days = H._of_topics(sets, by_set.groupBy("language", "set", "date").agg(F.count("*").alias("n")), ["date"], ["n"])
    want = {(" ".join(sorted(t)), dt.date(2024, 1, 1 + d)): n for t in topics for d, n in Counter(d for x, d in titles if set(t) & set(x.split())).items()}
    assert {(r.topic, r.date): r.n for r in days.collect()} == want
