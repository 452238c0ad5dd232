"""Reports over the stored replies (the bronze table).

Each function takes a Spark session and the folder holding the input
tables, and returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.functions.paths import slice_path
from tidings.operators import replies as R
from tidings.operators.articles import element_urls, silver_rows
from tidings.operators.paging import walk_page_links as walk_links
from tidings.operators.refetches import field_types, headline_changes
from tidings.schemas import KEYS, SILVER_WITH_URL_COLUMNS
from tidings.session import new_run_folder, new_run_id, shared_folder
from tidings.sources import lake
from tidings.sources.tables import read_replies


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    return R.reply_facts(read_replies(spark, tables))


def _shared_facts(spark: SparkSession, tables: str, keep_articles: bool = False) -> DataFrame:
    """Reply facts materialized once for a report that reads them several times.

    Bodies are parsed once and the result is checkpointed to the shared
    folder; without ``keep_articles`` only light columns are kept (about a
    hundred bytes per reply), so every branch of the report reads that
    instead of parsing bodies again.
    """
    shared_folder(spark)
    facts = _facts(spark, tables)
    if not keep_articles:
        facts = facts.drop("articles")
    return facts.checkpoint()


def read_bronze_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every reply once: whether its body is one JSON object, and its typed
    ``status``, ``total_results`` and article count."""
    return R.envelope_summary(_facts(spark, tables))


def classify_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Every reply once, good or bad, with the first reason that applies.

    The classification is written once; the bad replies are also written to
    a quarantine table, read from that classification.
    """
    root = new_run_folder(spark, "classify")
    run_id = new_run_id()
    path = lake.write_run_table(R.classify_replies(_facts(spark, tables)), root, "classified", run_id)
    classified = spark.read.parquet(path)
    lake.write_run_table(classified.where(F.col("verdict") == "bad"), root, lake.QUARANTINE, run_id)
    return classified


def current_reply_per_page(spark: SparkSession, tables: str) -> DataFrame:
    """The reply that counts for each page, with its good and bad reply counts."""
    return R.current_reply_per_page(_shared_facts(spark, tables))


def failed_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Slices that must not be written, with their failing pages."""
    return R.failed_slices(_facts(spark, tables))


def empty_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Slices whose current replies hold no articles."""
    return R.empty_slices(_shared_facts(spark, tables))


def result_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Announced result totals against the articles actually stored."""
    return R.result_completeness(_facts(spark, tables))


def late_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages that arrived more than a day after their slice was first stored."""
    return R.late_pages(_facts(spark, tables))


def fetch_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Replies by feed, day and HTTP status."""
    return R.fetch_error_summary(read_replies(spark, tables))


def walk_page_links(spark: SparkSession, tables: str) -> DataFrame:
    """Each slice's chain of next-page links, followed from page 1."""
    return walk_links(_shared_facts(spark, tables))


def explode_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Every element of every current reply, with its position and url."""
    current = R.current_replies(_facts(spark, tables))
    return element_urls(current)


def flatten_articles_with_url(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of slices that did not fail, keeping each article's url."""
    current = R.writable_current_replies(_shared_facts(spark, tables, keep_articles=True))
    return silver_rows(current, keep_url=True).select(*SILVER_WITH_URL_COLUMNS)


def build_slice_paths(spark: SparkSession, tables: str) -> DataFrame:
    """The file path of every stored slice in each of the three layers."""
    keys = (
        read_replies(spark, tables)
        .where(F.col("feed").isNotNull() & F.col("topic").isNotNull())
        .select(*KEYS)
        .distinct()
    )
    return keys.select(
        *KEYS,
        slice_path("bronze", "feed", "topic", "date", "json").alias("bronze_path"),
        slice_path("silver", "feed", "topic", "date", "parquet").alias("silver_path"),
        slice_path("scored", "feed", "topic", "date", "csv").alias("scored_path"),
    )


def refetch_headline_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Articles that appeared, vanished or got another headline when a page was fetched again."""
    return headline_changes(_facts(spark, tables))


def bronze_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Every field and JSON type the API has sent, how often and since when, and whether it is expected."""
    return field_types(read_replies(spark, tables))


__all__ = [
    "bronze_schema_drift",
    "build_slice_paths",
    "classify_replies",
    "current_reply_per_page",
    "empty_slices",
    "explode_articles",
    "failed_slices",
    "fetch_error_summary",
    "flatten_articles_with_url",
    "late_pages",
    "read_bronze_envelopes",
    "refetch_headline_changes",
    "result_completeness",
    "walk_page_links",
]
