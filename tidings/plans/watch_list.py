"""Queries over the topic watch list: checks, requests, and answers from the index.

The watch list says which topics to follow, from which feed, over which
days. These jobs validate it, turn it into API requests (for the daily run,
a backfill, or the pages still missing after a stop), and answer every
usable entry at once from the article index instead of the remote API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidings.operators import search as Q
from tidings.operators import watch as W
from tidings.operators.paging import resume_plan
from tidings.operators.replies import reply_facts
from tidings.operators.rising import rising_terms
from tidings.operators.sentiment import score_linear
from tidings.operators.topic_history import TOPIC, articles_by_set, coverage_waves, latest_dated, tone_shifts, topic_name, topic_sets, watched_articles
from tidings.session import new_run_folder, new_run_id, shared_folder
from tidings.sources import lake
from tidings.sources.tables import read_replies, read_table

# The largest page size the API accepts; fixed so the first page can be cut
# per group before the shuffle.
_MAX_PAGE = W.MAX_PAGE_SIZE


def _watches(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "watch_topics")


def validate_watch_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Every entry with the first reason it is unusable (or ok) and whether
    its topic can be searched locally; rejected entries are also written to
    a side table."""
    root = new_run_folder(spark, "watch-check")
    run_id = new_run_id()
    path = lake.write_run_table(W.validate_watches(_watches(spark, tables)), root, "watch_validation", run_id)
    checked = spark.read.parquet(path)
    lake.write_run_table(checked.where(F.col("reason") != "ok"), root, "rejected_watches", run_id)
    return checked


def parse_topic_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The lower-cased words of every searchable topic."""
    return W.watch_terms(_watches(spark, tables))


def build_fetch_requests(spark: SparkSession, tables: str) -> DataFrame:
    """One request per feed, topic and day of the valid active entries.

    Invalid entries and keys produced twice are written to side tables with
    their reason; the requests are written and read back.
    """
    root = new_run_folder(spark, "requests")
    run_id = new_run_id()
    requests, rejected, duplicates = W.build_requests(_watches(spark, tables))
    lake.write_run_table(rejected, root, "rejected_watches", run_id)
    lake.write_run_table(duplicates, root, "rejected_keys", run_id)
    return spark.read.parquet(lake.write_run_table(requests, root, "requests", run_id))


def backfill_requests(spark: SparkSession, tables: str, start: str = "2024-01-01", end: str = "2024-01-31") -> DataFrame:
    """Requests over a past range for every usable entry; keys produced twice
    are written to a side table."""
    root = new_run_folder(spark, "backfill")
    run_id = new_run_id()
    requests, duplicates = W.backfill_requests(_watches(spark, tables), start, end)
    lake.write_run_table(duplicates, root, "rejected_keys", run_id)
    return spark.read.parquet(lake.write_run_table(requests, root, "requests", run_id))


def resume_fetch_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Requests that still lack a page after a stop, with the first missing page."""
    requests, _, _ = W.build_requests(_watches(spark, tables))
    shared_folder(spark)
    facts = reply_facts(read_replies(spark, tables)).drop("articles").checkpoint()
    return resume_plan(requests.checkpoint(), facts)


def _candidates(spark: SparkSession, tables: str, carry: tuple = ()) -> DataFrame:
    usable = W.usable_for_search(_watches(spark, tables)).select(
        "watch_id",
        F.col("req_language").alias("language"),
        "terms",
        "start",
        "end",
        F.col("req_sort_by").alias("sort_by"),
        F.col("req_page_size").alias("page_size"),
    )
    arts = Q.with_publication_time(read_table(spark, tables, "news_articles"))
    return Q.watch_day_candidates(usable, arts, carry)


def match_watch_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Every (usable entry, article) pair the entry would return."""
    return _candidates(spark, tables).select("watch_id", "article_id", "date")


def _first_pages(spark: SparkSession, tables: str) -> DataFrame:
    rows = _candidates(spark, tables, carry=("popularity", "published_utc", "url", "title"))
    sort_value = F.when(F.col("sort_by") == "publishedAt", F.unix_micros("published_utc")).otherwise(
        F.col("popularity")
    )
    rows = rows.withColumn("_sort", sort_value)
    top = Q.top_per_group(rows, ["watch_id", "date"], Q.order_columns("_sort"), _MAX_PAGE)
    return top.where(F.col("rank") <= F.col("page_size"))


def multi_topic_top_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable entry and day: its first page of matching articles, ranked."""
    return _first_pages(spark, tables).select("watch_id", "date", F.col("rank").cast("int"), "article_id")


def multi_topic_headline_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """The first pages of every usable entry and day, with headline sentiment."""
    top = _first_pages(spark, tables)
    scored = score_linear(top, "title", read_table(spark, tables, "sentiment_weights"))
    return scored.select(
        "watch_id", "date", F.col("rank").cast("int"), "article_id", "title_sentiment", "title_sentiment_grade"
    )


def topic_sentiment_trend(spark: SparkSession, tables: str, weeks: int = 4) -> DataFrame:
    """Weekly tone of every usable watch entry, with a rolling share.

    For each entry and ISO week (from Monday, UTC) of its matched articles:
    ``articles``, ``labelled`` headlines, ``positive`` ones, their share, and
    ``rolling_share``: positive over labelled across the last ``weeks``
    calendar weeks (weeks with no article count as empty).
    """
    pairs = _candidates(spark, tables, carry=("title",)).select("watch_id", "article_id", "date", "title")
    scored = score_linear(pairs, "title", read_table(spark, tables, "sentiment_weights"))
    weekly = scored.groupBy("watch_id", F.date_trunc("week", "date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count("title_sentiment").alias("labelled"),
        F.count(F.when(F.col("title_sentiment") == "POSITIVE", 1)).alias("positive"),
    )
    week_no = (F.unix_date("week") / 7).cast("long")
    window = (
        Window.partitionBy("watch_id")
        .orderBy(week_no)
        .rangeBetween(-(weeks - 1), 0)
    )
    return weekly.select(
        "watch_id",
        "week",
        "articles",
        "labelled",
        "positive",
        F.when(F.col("labelled") > 0, F.col("positive") / F.col("labelled")).alias("share_positive"),
        (F.sum("positive").over(window) / F.sum("labelled").over(window)).alias("rolling_share"),
    )


def suggest_watch_terms(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per language and week, the words that rose most in headlines and that no active watch entry covers."""
    active = _watches(spark, tables).where("active")
    known = W.watch_terms(active).join(active, "watch_id").select(F.coalesce("language", F.lit(W.DEFAULT_LANGUAGE)).alias("language"), "term").distinct()
    return rising_terms(Q.with_publication_time(read_table(spark, tables, "news_articles")), known, k)


def _watched_topics(spark: SparkSession, tables: str, carry: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The usable entries with their topic, the sets of terms behind the topics, and the articles with a watched term, whatever their day.

    Sets and articles are stored, since the reports below read them more than once.
    """
    usable = W.usable_for_search(_watches(spark, tables)).select("watch_id", F.col("req_language").alias("language"), "terms")
    shared_folder(spark)
    sets = topic_sets(usable).checkpoint()
    watched = watched_articles(sets, latest_dated(read_table(spark, tables, "news_articles"), carry)).checkpoint()
    return usable.select("watch_id", "language", topic_name("terms").alias("topic")), sets, watched


def topic_coverage_waves(spark: SparkSession, tables: str) -> DataFrame:
    """When each watched topic was in the news: runs of busy days with their peak, publishers and positive headlines."""
    entries, sets, watched = _watched_topics(spark, tables, ["sourceName", "title"])
    scored = score_linear(watched, "title", read_table(spark, tables, "sentiment_weights")).drop("title")
    return entries.join(coverage_waves(sets, articles_by_set(sets, scored)), TOPIC).drop(*TOPIC)


def explain_tone_shift(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Why the tone on a watched topic changed: per week, the words that moved its mean headline score most."""
    entries, sets, watched = _watched_topics(spark, tables, ["title"])
    shifts = tone_shifts(sets, articles_by_set(sets, watched), read_table(spark, tables, "sentiment_weights"), k)
    return entries.join(shifts, TOPIC).drop(*TOPIC)
