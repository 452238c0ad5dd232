"""Migration jobs for the legacy archive and its scored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.functions.paths import parse_slice_path
from tidings.operators import legacy as L
from tidings.operators.articles import silver_rows
from tidings.operators.sentiment import POSITIVE, score_linear
from tidings.plans.layers import build_silver
from tidings.schemas import KEYS, SILVER_COLUMNS
from tidings.session import new_run_folder, new_run_id
from tidings.sources import lake
from tidings.sources.tables import read_replies, read_table

#: Where headlines are kept, the store to trust most first.
STORES = ["current", "archive", "csv"]


def import_legacy_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of every valid legacy envelope, keys taken from its path.

    Rows are written in the silver layout; bad blobs are written to a quarantine table with their
    reason. Returns the silver rows read back.
    """
    root = new_run_folder(spark, "legacy-import")
    checked = L.archive_blobs_checked(read_table(spark, tables, "archive_blobs")).checkpoint()
    good = checked.where(F.col("reason").isNull())
    lake.write_run_table(
        checked.where(F.col("reason").isNotNull()).select("blob_path", "reason"), root, lake.QUARANTINE, new_run_id()
    )
    lake.replace_silver(silver_rows(good), root)
    return lake.read_silver(spark, root).select(*SILVER_COLUMNS)


def parse_slice_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Layer, feed, topic, date and extension of every archive path."""
    blobs = read_table(spark, tables, "archive_blobs").select("blob_path")
    p = parse_slice_path("blob_path")
    return blobs.select(
        "blob_path",
        p["layer"].alias("layer"),
        p["feed"].alias("feed"),
        p["topic"].alias("topic"),
        p["date"].alias("date"),
        p["ext"].alias("ext"),
        p["valid"].alias("valid"),
    )


def migrate_legacy_scored(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy scored rows with slice keys and a typed label and grade."""
    return L.migrate_scored(read_table(spark, tables, "legacy_scored"))


def rescore_legacy_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy labels where valid; the linear scorer for every other row."""
    return L.rescore_gaps(
        read_table(spark, tables, "legacy_scored"), read_table(spark, tables, "sentiment_weights")
    )


def headline_tone_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per slice, its headlines and how many are positive, from the first store that has any:
    current replies, then the archive's, then the legacy scored files.

    Titles of all stores are stored and scored together, then counted per slice
    and store, so that choosing the store compares a few numbers per slice.
    """
    current = build_silver(read_replies(spark, tables)).rows
    checked = L.archive_blobs_checked(read_table(spark, tables, "archive_blobs"))
    scored = L.migrate_scored(read_table(spark, tables, "legacy_scored")).where("feed is not null and title is not null")
    none = F.lit(None).cast("string")
    titles = [
        rows.select(*KEYS, F.lit(i).alias("store"), "title", label.alias("label"))
        for i, (rows, label) in enumerate([(current, none), (silver_rows(checked.where("reason is null")), none), (scored, F.col("title_sentiment"))])
    ]
    folder = new_run_folder(spark, "tone-history")
    titles[0].union(titles[1]).union(titles[2]).write.parquet(folder)
    rows = score_linear(spark.read.parquet(folder), "title", read_table(spark, tables, "sentiment_weights"))
    label = F.coalesce("label", "title_sentiment")
    counts = rows.groupBy(*KEYS, "store").agg(
        F.count("*").alias("headlines"), F.count(label).alias("labelled"), F.count(F.when(label == POSITIVE, 1)).alias("positive")
    )
    first = counts.groupBy(*KEYS).agg(F.min(F.struct("store", "headlines", "labelled", "positive")).alias("c"))
    origin = F.element_at(F.array(*map(F.lit, STORES)), F.col("c.store") + 1)
    share = F.when(F.col("c.labelled") > 0, F.col("c.positive") / F.col("c.labelled"))
    return first.select(*KEYS, origin.alias("origin"), "c.headlines", "c.labelled", "c.positive", share.alias("share_positive"))
