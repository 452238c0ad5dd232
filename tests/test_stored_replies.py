"""Reports over stored replies, checked against the plain-Python versions."""

from collections import defaultdict

import pytest

import brute_force as B
from tidings.plans import stored_replies as S

FOLDERS = ["odd", "sf0.01"]


def collect(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, B.rows(folder, "raw_replies")


def test_read_bronze_envelopes(spark, case):
    folder, replies = case
    expected = set()
    for r in B.unique_replies(replies):
        obj = B.parse_object(r["body"])
        if obj is None:
            vals = (False, None, None, None)
        else:
            st = obj.get("status") if isinstance(obj.get("status"), str) else None
            tr = obj.get("totalResults") if B.is_int(obj.get("totalResults")) else None
            n = len(obj["articles"]) if isinstance(obj.get("articles"), list) else None
            vals = (True, st, tr, n)
        expected.add((r["reply_id"], r["feed"], r["topic"], r["date"], r["page"], *vals))
    assert collect(S.read_bronze_envelopes(spark, folder)) == expected


def test_classify_replies(spark, case):
    folder, replies = case
    expected = set()
    for r in B.unique_replies(replies):
        why = B.reason(r)
        expected.add((r["reply_id"], r["feed"], r["topic"], r["date"], r["page"],
                      "bad" if why else "good", why))
    assert collect(S.classify_replies(spark, folder)) == expected


def test_current_reply_per_page(spark, case):
    folder, replies = case
    counts = defaultdict(lambda: [set(), set()])
    for r in B.unique_replies(replies):
        if r["feed"] is None or r["topic"] is None:
            continue
        k = (r["feed"], r["topic"], r["date"], r["page"])
        counts[k][0 if B.reason(r) is None else 1].add(r["reply_id"])
    expected = {
        (*k, r["reply_id"], B._naive(r["received_at"]), len(counts[k][0]), len(counts[k][1]))
        for k, r in B.current(replies).items()
    }
    got = {(*r[:5], r[5].replace(tzinfo=None), r[6], r[7]) for r in S.current_reply_per_page(spark, folder).collect()}
    assert got == expected


def test_failed_slices(spark, case):
    folder, replies = case
    expected = {(*s, tuple(p), n) for s, (p, n) in B.failed_slices(replies).items()}
    got = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in S.failed_slices(spark, folder).collect()}
    assert got == expected


def test_empty_slices(spark, case):
    folder, replies = case
    failed = B.failed_slices(replies)
    sizes = defaultdict(int)
    for (f, t, d, p), r in B.current(replies).items():
        sizes[(f, t, d)] += len(B.parse_object(r["body"])["articles"])
    pages = defaultdict(set)
    for r in B.unique_replies(replies):
        if r["feed"] is not None and r["topic"] is not None:
            pages[(r["feed"], r["topic"], r["date"])].add(r["page"])
    expected = {(*s, len(pages[s])) for s, n in sizes.items() if n == 0 and s not in failed}
    assert collect(S.empty_slices(spark, folder)) == expected


def test_result_completeness(spark, case):
    folder, replies = case
    agg = defaultdict(lambda: [None, 0, 0])
    for (f, t, d, p), r in B.current(replies).items():
        obj = B.parse_object(r["body"])
        a = agg[(f, t, d)]
        if p == 1 and B.is_int(obj.get("totalResults")):
            a[0] = obj["totalResults"]
        a[1] += len(obj["articles"])
        a[2] += 1
    expected = {(*s, tr, st, n, None if tr is None else tr - st) for s, (tr, st, n) in agg.items()}
    assert collect(S.result_completeness(spark, folder)) == expected


def test_late_pages(spark, case):
    folder, replies = case
    page_first, slice_first = {}, {}
    for r in B.unique_replies(replies):
        if B.reason(r) is not None:
            continue
        t = B._naive(r["received_at"])
        k = (r["feed"], r["topic"], r["date"], r["page"])
        page_first[k] = min(page_first.get(k, t), t)
        slice_first[k[:3]] = min(slice_first.get(k[:3], t), t)
    expected = set()
    for k, t in page_first.items():
        delay = (t - slice_first[k[:3]]).total_seconds() / 3600
        if delay > 24:
            expected.add((*k, slice_first[k[:3]], t, round(delay, 6)))
    got = {(*r[:4], r[4].replace(tzinfo=None), r[5].replace(tzinfo=None), round(r[6], 6))
           for r in S.late_pages(spark, folder).collect()}
    assert got == expected


def test_fetch_error_summary(spark, case):
    folder, replies = case
    groups = defaultdict(list)
    for r in B.unique_replies(replies):
        groups[(r["feed"], r["date"], r["http_status"])].append(r)
    expected = set()
    for k, rs in groups.items():
        times = [B._naive(r["received_at"]) for r in rs]
        expected.add((*k, len(rs), len({r["topic"] for r in rs}), min(times), max(times)))
    got = {(*r[:5], r[5].replace(tzinfo=None), r[6].replace(tzinfo=None))
           for r in S.fetch_error_summary(spark, folder).collect()}
    assert got == expected


def test_explode_and_flatten(spark, case):
    folder, replies = case
    expected = set()
    for (f, t, d, p), r in B.current(replies).items():
        for i, a in enumerate(B.parse_object(r["body"])["articles"]):
            url = a.get("url") if isinstance(a, dict) and isinstance(a.get("url"), str) else None
            expected.add((r["reply_id"], f, t, d, p, i, isinstance(a, dict), url))
    assert collect(S.explode_articles(spark, folder)) == expected
    assert collect(S.flatten_articles_with_url(spark, folder)) == set(B.silver(replies, keep_url=True))


def test_walk_page_links(spark, case):
    from urllib.parse import urlsplit

    folder, replies = case
    cur = B.current(replies)
    by_slice = defaultdict(dict)
    for (f, t, d, p), r in cur.items():
        by_slice[(f, t, d)].setdefault(r["request_url"], (p, r))
        if by_slice[(f, t, d)][r["request_url"]][0] > p:
            by_slice[(f, t, d)][r["request_url"]] = (p, r)

    def origin(u):
        s = urlsplit(u)
        return (s.scheme.lower(), (s.hostname or "").lower())

    expected = set()
    for (f, t, d, p), r in cur.items():
        if p != 1:
            continue
        pages, urls, at = [1], [r["request_url"]], r
        while True:
            link = at["link_next"]
            if link is None:
                stop = "end"
            elif len(pages) >= 5:
                stop = "limit"
            elif origin(link) != origin(at["request_url"]):
                stop = "other_host"
            elif link in urls:
                stop = "cycle"
            elif link not in by_slice[(f, t, d)]:
                stop = "not_stored"
            else:
                np, at = by_slice[(f, t, d)][link]
                pages.append(np)
                urls.append(link)
                continue
            break
        expected.add((f, t, d, tuple(pages), stop))
    got = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in S.walk_page_links(spark, folder).collect()}
    assert got == expected
