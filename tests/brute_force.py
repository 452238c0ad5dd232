"""Plain-Python versions of the jobs, written for clarity, not speed.

They read the same Parquet tables with pyarrow and use ``json.loads``; the
tests compare them with the Spark jobs row for row.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def parse_object(body):
    """The decoded body when it is exactly one JSON object, else None."""
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def reason(r) -> str | None:
    if r["feed"] is None or r["topic"] is None:
        return "missing_key"
    if r["http_status"] != 200:
        return "http_error"
    if r["body"] is None:
        return "no_body"
    obj = parse_object(r["body"])
    if obj is None:
        return "corrupt"
    if obj.get("status") != "ok" or not isinstance(obj.get("status"), str):
        return "api_error"
    if not isinstance(obj.get("articles"), list):
        return "no_articles"
    return None


def unique_replies(replies: list[dict]) -> list[dict]:
    seen = {}
    for r in replies:
        seen.setdefault(r["reply_id"], r)
    return list(seen.values())


def _naive(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo else t


def current(replies: list[dict]) -> dict:
    """(feed, topic, date, page) -> current good reply."""
    best = {}
    for r in unique_replies(replies):
        if reason(r) is not None:
            continue
        k = (r["feed"], r["topic"], r["date"], r["page"])
        rank = (_naive(r["received_at"]), r["reply_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def failed_slices(replies: list[dict]) -> dict:
    pages = defaultdict(lambda: defaultdict(bool))
    for r in unique_replies(replies):
        if r["feed"] is None or r["topic"] is None:
            continue
        s = (r["feed"], r["topic"], r["date"])
        pages[s][r["page"]] |= reason(r) is None
    out = {}
    for s, pg in pages.items():
        failed = sorted(p for p, ok in pg.items() if not ok)
        if failed:
            out[s] = (failed, len(pg))
    return out


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


FIELDS = ["sourceId", "sourceName", "author", "title", "description", "urlToImage", "publishedAt", "content"]


def article_fields(a: dict, keep_url=False) -> list:
    src = a.get("source")
    src = src if isinstance(src, dict) else {}
    vals = [text_of(src.get("id")), text_of(src.get("name"))]
    vals += [text_of(a.get(f)) for f in FIELDS[2:]]
    if keep_url:
        vals.append(text_of(a.get("url")))
    return vals


def silver(replies: list[dict], keep_url=False) -> list[tuple]:
    failed = failed_slices(replies)
    out = []
    for (f, t, d, p), r in current(replies).items():
        if (f, t, d) in failed:
            continue
        arts = parse_object(r["body"])["articles"]
        for i, a in enumerate(arts):
            if not isinstance(a, dict):
                continue
            vals = article_fields(a, keep_url)
            if vals[3] is None:
                continue
            out.append((f, t, d, p, i, *vals))
    return out


def tokens(text: str) -> list[str]:
    # Letters and digits only: \w minus underscore, then drop marks/connectors.
    return [m for m in TOKEN.findall(text.lower())]


def linear(text, weights: dict):
    if text is None or text.strip() == "":
        return None, None, None
    z = sum(weights.get(tok, 0) for tok in tokens(text))
    label = "POSITIVE" if z >= 0 else "NEGATIVE"
    grade = round(1 / (1 + math.exp(-abs(z) / 1000)), 4)
    return z, label, grade


_INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})")


def parse_instant(text):
    if text is None:
        return None
    m = _INSTANT.fullmatch(text)
    if not m or not m.group(1).isascii():
        return None
    day, clock, frac, off = m.groups()
    frac = (frac or "")[:6].ljust(6, "0")
    off = "+00:00" if off == "Z" else off
    try:
        t = dt.datetime.fromisoformat(f"{day}T{clock}.{frac}{off}")
    except ValueError:
        return None
    if abs(t.utcoffset()) >= dt.timedelta(hours=18, minutes=1):
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)
