"""The article index on disk: one row per url, stored by UTC day.

Merging later crawls rewrites only the days that they touch, and readers see
all of a merge or nothing of it (see ``tidings.sources.versions``). A search
that names its days reads only their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidings.operators.search import with_publication_time
from tidings.schemas import ARTICLE_SCHEMA
from tidings.session import shared_folder
from tidings.sources.versions import manifest, publish, published_versions

COLUMNS = ARTICLE_SCHEMA.fieldNames()
#: What Spark calls the folder of rows without a partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _files(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """The rows of ``days`` (rows of the manifest, of which there is one per day)."""
    schema = spark.createDataFrame([], ARTICLE_SCHEMA).withColumn("date", F.lit(None).cast("date")).schema
    paths = [f"{root}/days/version={d.held_in}/date={d.date or NO_DAY}" for d in days.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", f"{root}/days").parquet(*paths)
    return stored.select(*COLUMNS, "date")


def read_index(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The index, or its articles from the day ``start`` to the day ``end``, both included."""
    days = manifest(spark, root)
    if days is None:
        return _files(spark, root, spark.createDataFrame([], "date date, held_in int"))
    if start is not None:
        days = days.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("date") <= F.lit(end).cast("date"))
    return _files(spark, root, days)


def read_days(spark: SparkSession, root: str, watches: DataFrame) -> DataFrame:
    """The articles of all days in the ``start`` to ``end`` ranges of ``watches``."""
    days = manifest(spark, root)
    wanted = watches.select(F.explode(F.sequence("start", "end")).alias("date")).distinct()
    return _files(spark, root, days.join(wanted, "date", "left_semi")) if days is not None else read_index(spark, root)


def merge_articles(articles: DataFrame, root: str) -> None:
    """Merge crawled ``articles``, a stored table, into the index under ``root``.

    Each url keeps its latest crawl (ties: the larger ``article_id``). If that
    has another day than before, the url moves there. Articles that the index
    holds already, or holds later crawls of, change nothing.
    """
    spark = articles.sparkSession
    shared_folder(spark)
    latest = Window.partitionBy("url").orderBy(F.desc("crawled_at"), F.desc("article_id"))
    crawls = with_publication_time(articles).select("url", "crawled_at", "article_id", "date")
    new = crawls.withColumn("nth", F.row_number().over(latest)).where("nth = 1").drop("nth")
    held = read_index(spark, root).select("url", F.struct("crawled_at", "article_id").alias("held"), F.col("date").alias("old_date"))
    changes = new.join(held, "url", "left").where(F.col("held").isNull() | (F.struct("crawled_at", "article_id") > F.col("held"))).select(
        "url", "article_id", "date", "old_date", F.col("held").isNotNull().alias("known")
    ).checkpoint()
    touched = changes.select("date").union(changes.where("known").select("old_date")).distinct().checkpoint()
    if touched.isEmpty():
        return

    version = max(published_versions(spark, root), default=0) + 1
    rows = with_publication_time(articles).join(changes.select("url", "article_id"), ["url", "article_id"], "left_semi").select(*COLUMNS, "date")
    days = manifest(spark, root)
    if days is not None:
        rewritten = days.join(touched.withColumnRenamed("date", "day"), F.col("date").eqNullSafe(F.col("day")), "left_semi")
        rows = rows.union(_files(spark, root, rewritten).join(changes.select("url"), "url", "left_anti").select(*COLUMNS, "date"))
    folder = f"{root}/days/version={version}"
    rows.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    publish(stored.groupBy("date").agg(F.count("*").alias("articles")), root, version, ["date"], replaced=touched)
