"""Queries over the flat article index, answered the way the news API would.

The API filters by language, day range and title words, sorts by popularity
or publication time, and returns pages of 100. Here the same questions run
over the whole index at once, for every language, day and publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.functions.times import parse_instant
from tidings.operators import search as Q
from tidings.operators.sentiment import score_linear
from tidings.session import new_run_folder
from tidings.sources.article_store import merge_articles, read_index
from tidings.sources.tables import read_table

FIRST_LOAD_ENDS = "2024-03-01T00:00:00Z"
HEADLINE_TOPIC = ["harbour", "port"]
HEADLINE_LANGUAGE = "en"


def _articles(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "news_articles")


def _weights(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sentiment_weights")


def parse_published_at(spark: SparkSession, tables: str) -> DataFrame:
    """Every article's publication instant and UTC day (null when unparseable)."""
    return Q.with_publication_time(_articles(spark, tables)).select("article_id", "published_utc", "date")


def filter_date_range(spark: SparkSession, tables: str, start: str = "2024-02-01", end: str = "2024-02-29") -> DataFrame:
    """Articles published on a UTC day in the range, both ends included."""
    return Q.filter_date_range(_articles(spark, tables), start, end).select("article_id", "date")


def filter_language(spark: SparkSession, tables: str, language: str = "en") -> DataFrame:
    """Articles in exactly one language code."""
    return Q.filter_language(_articles(spark, tables), language).select("article_id")


def filter_title_topic(spark: SparkSession, tables: str, terms: list[str] | None = None) -> DataFrame:
    """Articles whose headline has a topic word, with the words found."""
    found = Q.title_matches(_articles(spark, tables), terms or HEADLINE_TOPIC)
    return found.select("article_id", "matched")


def _rankable(spark: SparkSession, tables: str) -> DataFrame:
    arts = Q.with_publication_time(_articles(spark, tables))
    return arts.where(F.col("language").isNotNull() & F.col("date").isNotNull())


def rank_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Rank of every article within its language and UTC day, most popular first.

    Uses the skew-safe ranking, since one language-day holds a large share
    of the whole index.
    """
    arts = _rankable(spark, tables).select("article_id", "language", "date", "popularity", "url")
    ranked = Q.rank_within_groups(arts, ["language", "date"], Q.order_columns("popularity"))
    return ranked.select("article_id", "language", "date", "rank")


def top_articles(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The first page (``k`` most popular) of every language and UTC day."""
    arts = _rankable(spark, tables).select("article_id", "language", "date", "popularity", "url")
    top = Q.top_per_group(arts, ["language", "date"], Q.order_columns("popularity"), k)
    return top.select("article_id", "language", "date", F.col("rank").cast("int"))


def latest_per_publisher(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most recently published articles of every publisher."""
    arts = Q.with_publication_time(_articles(spark, tables)).where(
        F.col("sourceName").isNotNull() & F.col("published_utc").isNotNull()
    )
    top = Q.top_per_group(
        arts.select("article_id", "sourceName", "published_utc", "url"),
        ["sourceName"],
        Q.order_columns("published_utc"),
        k,
    )
    return top.select("sourceName", F.col("rank").cast("int"), "article_id", "published_utc")


def score_titles_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Linear sentiment of every headline: margin, label and confidence."""
    arts = _articles(spark, tables).select("article_id", "title")
    scored = score_linear(arts, "title", _weights(spark, tables), keep_margin=True)
    return scored.select("article_id", "z", "title_sentiment", "title_sentiment_grade")


def score_descriptions_linear(spark: SparkSession, tables: str) -> DataFrame:
    """The same scorer on the description column, named after it."""
    arts = _articles(spark, tables).select("article_id", "description")
    scored = score_linear(arts, "description", _weights(spark, tables))
    return scored.select("article_id", "description_sentiment", "description_sentiment_grade")


def _topic_articles(spark: SparkSession, tables: str, terms: list[str], language: str) -> DataFrame:
    arts = Q.with_publication_time(_articles(spark, tables))
    arts = Q.filter_language(arts, language).where(F.col("date").isNotNull())
    return Q.title_matches(arts, terms)


def topic_headline_sentiment(
    spark: SparkSession,
    tables: str,
    terms: list[str] | None = None,
    language: str = HEADLINE_LANGUAGE,
    start: str = "2024-01-01",
    end: str = "2024-03-31",
    k: int = 10,
) -> DataFrame:
    """Per UTC day, the ``k`` most popular headlines on a topic, with sentiment."""
    arts = _topic_articles(spark, tables, terms or HEADLINE_TOPIC, language)
    arts = Q.filter_date_range(arts, start, end)
    top = Q.top_per_group(arts, ["date"], Q.order_columns("popularity"), k)
    scored = score_linear(top, "title", _weights(spark, tables))
    return scored.select(
        "date", F.col("rank").cast("int"), "article_id", "sourceName", "title",
        "title_sentiment", "title_sentiment_grade",
    )


def topic_day_sentiment_counts(
    spark: SparkSession, tables: str, terms: list[str] | None = None, language: str = HEADLINE_LANGUAGE
) -> DataFrame:
    """Daily tone of a topic: positive and negative headlines and mean confidence."""
    arts = _topic_articles(spark, tables, terms or HEADLINE_TOPIC, language).select("article_id", "date", "title")
    scored = score_linear(arts, "title", _weights(spark, tables))
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.col("title_sentiment") == "POSITIVE", 1)).alias("positive"),
        F.count(F.when(F.col("title_sentiment") == "NEGATIVE", 1)).alias("negative"),
        F.avg("title_sentiment_grade").alias("avg_grade"),
    )


def publisher_day_sentiment(spark: SparkSession, tables: str, language: str = HEADLINE_LANGUAGE) -> DataFrame:
    """Share of positive headlines per publisher and UTC day."""
    arts = Q.with_publication_time(_articles(spark, tables))
    arts = Q.filter_language(arts, language).where(
        F.col("sourceName").isNotNull() & F.col("date").isNotNull()
    ).select("article_id", "sourceName", "date", "title")
    scored = score_linear(arts, "title", _weights(spark, tables))
    out = scored.groupBy("sourceName", "date").agg(
        F.count("title_sentiment").alias("labelled"),
        F.count(F.when(F.col("title_sentiment") == "POSITIVE", 1)).alias("positive"),
    )
    return out.where(F.col("labelled") > 0).withColumn(
        "share_positive", F.col("positive") / F.col("labelled")
    )


def repeated_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Urls indexed under more than one article id, with how the copies differ.

    The index re-crawls pages and may store them again under a new id with a
    changed popularity; every such url gets one row with its number of
    copies, the first and last crawl, and the lowest and highest popularity.
    """
    arts = _articles(spark, tables).select("article_id", "url", "popularity", "crawled_at")
    return (
        arts.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("crawled_at").alias("first_crawled"),
            F.max("crawled_at").alias("last_crawled"),
            F.min("popularity").alias("popularity_min"),
            F.max("popularity").alias("popularity_max"),
        )
        .where(F.col("copies") > 1)
    )


def build_article_index(spark: SparkSession, tables: str, first_load_ends: str = FIRST_LOAD_ENDS) -> DataFrame:
    """Store the articles crawled before ``first_load_ends`` by day, merge the later ones, and read the index back."""
    root = new_run_folder(spark, "article-index")
    articles, limit = _articles(spark, tables), parse_instant(F.lit(first_load_ends))
    merge_articles(articles.where(F.col("crawled_at") < limit), root)
    merge_articles(articles.where(F.col("crawled_at") >= limit), root)
    return read_index(spark, root)
