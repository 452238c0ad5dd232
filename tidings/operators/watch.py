"""The topic watch list: validation, search terms and API requests.

A watch entry asks for one topic from one feed over a range of days. Before
any request is sent, entries are checked in a fixed order and unusable ones
are kept aside with the first reason that applies. Each usable entry then
becomes one request per day, with the request URL built exactly as the news
API expects it. The API key is never part of any column, plan or file: the
transport adds it when it sends the request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidings.functions.text import form_encode, is_blank, is_searchable_topic, topic_terms
from tidings.functions.times import parse_calendar_date

# The search endpoint, and the request defaults used when a watch entry
# leaves a setting empty: language, sort order, page size (the API accepts
# 1 to 100 results per page).
DEFAULT_ENDPOINT = "https://api.newsdesk.example/v2/everything"
DEFAULT_LANGUAGE = "en"
DEFAULT_SORT = "popularity"
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 100


def with_watch_fields(watches: DataFrame) -> DataFrame:
    """Add parsed dates ``start``/``end`` and the effective request settings."""
    return watches.select(
        "*",
        parse_calendar_date("date_from").alias("start"),
        parse_calendar_date("date_to").alias("end"),
        F.coalesce(F.col("language"), F.lit(DEFAULT_LANGUAGE)).alias("req_language"),
        F.coalesce(F.col("sort_by"), F.lit(DEFAULT_SORT)).alias("req_sort_by"),
        F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE)).alias("req_page_size"),
    )


def page_size_ok() -> Column:
    ps = F.col("page_size")
    return ps.isNull() | ps.between(1, MAX_PAGE_SIZE)


def has_feed_and_topic() -> Column:
    return ~is_blank("feed") & ~is_blank("topic")


def dates_ok() -> Column:
    return F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("start") <= F.col("end"))


def keys_with_overlap(rows: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """``watch_id`` of rows sharing (feed, topic) and at least one day with another row.

    Days are expanded and counted per (feed, topic, day) with a partial
    aggregate, so a popular topic never builds all pairs of its entries.
    """
    days = rows.select(
        "watch_id", "feed", "topic", F.explode(F.sequence(F.col(start), F.col(end))).alias("_day")
    )
    crowded = (
        days.groupBy("feed", "topic", "_day")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return days.join(crowded, ["feed", "topic", "_day"], "left_semi").select("watch_id").distinct()


def validate_watches(watches: DataFrame) -> DataFrame:
    """One row per entry: ``watch_id``, ``reason`` and ``searchable``.

    The first failing check wins: inactive, no_feed, no_topic, bad_dates,
    reversed_dates, bad_page_size, duplicate_key (same feed and topic as
    another entry that passed the earlier checks, with overlapping days),
    else ok.
    """
    w = with_watch_fields(watches)
    early = (
        F.when(~F.col("active"), F.lit("inactive"))
        .when(is_blank("feed"), F.lit("no_feed"))
        .when(is_blank("topic"), F.lit("no_topic"))
        .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("bad_dates"))
        .when(F.col("start") > F.col("end"), F.lit("reversed_dates"))
        .when(~page_size_ok(), F.lit("bad_page_size"))
    )
    w = w.withColumn("_early", early)
    dup = keys_with_overlap(w.where(F.col("_early").isNull())).withColumn("_dup", F.lit(True))
    out = w.join(dup, "watch_id", "left")
    reason = F.coalesce(
        F.col("_early"), F.when(F.col("_dup"), F.lit("duplicate_key")), F.lit("ok")
    )
    return out.select("watch_id", reason.alias("reason"), is_searchable_topic("topic").alias("searchable"))


def watch_terms(watches: DataFrame) -> DataFrame:
    """``watch_id, term``: the distinct lower-cased words of every searchable topic."""
    return watches.select("watch_id", F.explode(topic_terms("topic")).alias("term"))


def usable_for_search(watches: DataFrame) -> DataFrame:
    """Entries that can be answered from the article index, with ``terms``.

    Active, with feed and topic, page size null or 1..100, a valid day range
    and a searchable topic. Repeated entries are all kept.
    """
    w = with_watch_fields(watches)
    ok = F.col("active") & has_feed_and_topic() & page_size_ok() & dates_ok() & is_searchable_topic("topic")
    return w.where(ok).withColumn("terms", topic_terms("topic"))


def request_url(day: Column, endpoint: str = DEFAULT_ENDPOINT) -> Column:
    """The request URL of one day, without any key."""
    d = F.date_format(day, "yyyy-MM-dd")
    return F.concat(
        F.lit(endpoint + "?from="),
        d,
        F.lit("&to="),
        d,
        F.lit("&qInTitle="),
        form_encode("topic"),
        F.lit("&sortBy="),
        form_encode("req_sort_by"),
        F.lit("&language="),
        form_encode("req_language"),
        F.lit("&pageSize="),
        F.col("req_page_size").cast("string"),
    )


def _requests(rows: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
    """Expand rows (with ``start``/``end``) to days; drop keys produced twice."""
    per_day = rows.select(
        "*", F.explode(F.sequence(F.col("start"), F.col("end"))).alias("date")
    ).withColumn("url", request_url(F.col("date"), endpoint))
    counted = per_day.groupBy("feed", "topic", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("url").alias("url")
    )
    accepted = counted.where(F.col("_n") == 1).select("feed", "topic", "date", "url")
    duplicates = counted.where(F.col("_n") > 1).select(
        "feed", "topic", "date", F.lit("duplicate_key").alias("reason")
    )
    return accepted, duplicates


def build_requests(watches: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests of the active watch list, the rejected entries and the rejected keys.

    Returns ``(requests, rejected, duplicates)``: requests are ``feed, topic,
    date, url``, one per day of each valid entry, minus keys that two valid
    entries produce; ``rejected`` holds ``watch_id, reason`` for invalid
    active entries; ``duplicates`` holds the keys dropped for being produced
    twice, with reason ``duplicate_key``.
    """
    w = with_watch_fields(watches).where(F.col("active"))
    reason = (
        F.when(is_blank("feed"), F.lit("no_feed"))
        .when(is_blank("topic"), F.lit("no_topic"))
        .when(F.col("start").isNull() | F.col("end").isNull(), F.lit("bad_dates"))
        .when(F.col("start") > F.col("end"), F.lit("reversed_dates"))
        .when(~page_size_ok(), F.lit("bad_page_size"))
    )
    w = w.withColumn("reason", reason)
    accepted, duplicates = _requests(w.where(F.col("reason").isNull()), endpoint)
    rejected = w.where(F.col("reason").isNotNull()).select("watch_id", "reason")
    return accepted, rejected, duplicates


def backfill_requests(
    watches: DataFrame, start: str, end: str, endpoint: str = DEFAULT_ENDPOINT
) -> tuple[DataFrame, DataFrame]:
    """Requests for every usable entry over ``start``..``end``, ignoring its own
    dates, and the keys rejected for being produced twice."""
    if start > end:
        raise ValueError("backfill range ends before it starts")
    w = with_watch_fields(watches).where(F.col("active") & has_feed_and_topic() & page_size_ok())
    w = w.withColumn("start", F.lit(start).cast("date")).withColumn("end", F.lit(end).cast("date"))
    return _requests(w, endpoint)
