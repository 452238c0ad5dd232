"""Search, filter and ranking over an article table.

These answer locally what the news API does remotely for one request: keep
one language, keep a range of UTC days, keep headlines that contain a topic
word, and order results by popularity or publication time.

Ranking is exact and deterministic: the order is the sort value (nulls
last), then ``url`` in code-point order, then ``article_id``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidings.session import shared_folder
from tidings.functions.text import tokens
from tidings.functions.times import parse_instant, utc_day


def with_publication_time(articles: DataFrame) -> DataFrame:
    """Add ``published_utc`` and its UTC ``date`` (null when the text does not parse)."""
    return articles.withColumn("published_utc", parse_instant("publishedAt")).withColumn(
        "date", utc_day("published_utc")
    )


def filter_language(articles: DataFrame, language: str = "en") -> DataFrame:
    """Articles whose language code equals ``language`` exactly."""
    return articles.where(F.col("language") == F.lit(language))


def filter_date_range(articles: DataFrame, start: str, end: str) -> DataFrame:
    """Articles published on a UTC day from ``start`` to ``end`` inclusive.

    ``publishedAt`` starts with the local day, at most one off the UTC day, so
    a range of its text, one day wider on each side, is filtered at the scan.
    """
    if "publishedAt" in articles.columns:
        first, after = (date.fromisoformat(d) + timedelta(n) for d, n in ((start, -1), (end, 2)))
        articles = articles.where((F.col("publishedAt") >= str(first)) & (F.col("publishedAt") < str(after)))
    dated = articles if "date" in articles.columns else with_publication_time(articles)
    return dated.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def title_matches(articles: DataFrame, terms: list[str], column: str = "title") -> DataFrame:
    """Articles whose text has a token equal to one of ``terms``.

    Adds ``matched``: the distinct terms found, ascending. Matching is by
    whole token after lower-casing, so ``Harbourmaster`` does not match
    ``harbour``.
    """
    wanted = F.array(*[F.lit(t.lower()) for t in sorted(set(terms))])
    found = F.array_sort(F.array_distinct(F.array_intersect(tokens(column), wanted)))
    return articles.withColumn("matched", found).where(F.size("matched") > 0)


def order_columns(sort_value: str, descending: bool = True) -> list[Column]:
    primary = F.col(sort_value).desc_nulls_last() if descending else F.col(sort_value).asc_nulls_last()
    return [primary, F.col("url").asc_nulls_last(), F.col("article_id").asc_nulls_last()]


def top_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """First ``k`` rows of each group, numbered from 1.

    ``row_number() <= k`` with a literal ``k`` is planned as WindowGroupLimit,
    which keeps only ``k`` rows per group in every map task before the
    shuffle, so a hot group costs ``k`` rows per task, not its full size.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def rank_within_groups(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Exact 1..n rank of every row within its group, safe for huge groups.

    A plain window would sort each whole group in one task. Instead the rows
    are range-partitioned on (group, order), so a hot group is spread over
    many partitions in order; each (group, partition) chunk is numbered
    locally, and the sizes of earlier chunks of the same group (a small
    table) give each chunk its offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order)
    chunked = ranged.withColumn("_chunk", F.spark_partition_id())
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(*order))
    )
    # Both branches below must see the same chunks, so the numbered rows are stored.
    shared_folder(spark)
    local = local.checkpoint()
    sizes = local.groupBy(*group, "_chunk").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    joined = local.join(offsets, [*group, "_chunk"], "inner")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_chunk", "_local", "_offset"
    )


def watch_day_candidates(watches: DataFrame, articles: DataFrame, carry: tuple = ()) -> DataFrame:
    """Every (watch entry, article) where the article is in the watch's
    language, on a day of its range, and its title has one of its terms.

    ``watches`` has ``watch_id, language, terms, start, end`` (dates); its
    other columns, and the article columns named in ``carry``, are kept, so
    callers never join the article table back. The join key is (language,
    day, term), so a hot term is spread across days; a small watch side is
    broadcast at run time and the article side streams through unshuffled,
    and AQE splits any remaining skewed partition of a shuffled join.
    """
    per_day = watches.select(
        "*",
        F.explode(F.sequence(F.col("start"), F.col("end"), F.expr("INTERVAL 1 DAY"))).alias("_day"),
    )
    per_term = per_day.select("*", F.explode("terms").alias("_term"))
    arts = articles.select(
        "article_id",
        *carry,
        F.col("language").alias("_lang"),
        F.col("date").alias("_day"),
        F.explode(F.array_distinct(tokens("title"))).alias("_term"),
    ).where(F.col("_day").isNotNull() & F.col("_lang").isNotNull())
    pairs = per_term.join(
        arts,
        (per_term["_day"] == arts["_day"])
        & (per_term["_term"] == arts["_term"])
        & (per_term["language"] == arts["_lang"]),
        "inner",
    ).select(
        *[per_term[c] for c in watches.columns],
        arts["article_id"],
        *[arts[c] for c in carry],
        per_term["_day"].alias("date"),
    )
    return pairs.dropDuplicates(["watch_id", "article_id"])
