"""Words that rise in headlines from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidings.functions.text import tokens
from tidings.operators.search import top_per_group


def rising_terms(articles: DataFrame, known: DataFrame, k: int = 20) -> DataFrame:
    """Per language and week, the ``k`` words whose share of headlines rose most since the week before.

    ``articles`` has ``language``, ``date``, ``url`` and ``title``; each url
    counts once a week. ``known`` lists the (``language``, ``term``) to leave
    out. Within one language and week all rises have the same denominator, so
    they are ranked by their whole-number numerators and ties are exact.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    dated = articles.where("language is not null and date is not null and title is not null").select("language", week, "url", "title")
    urls = dated.select("language", "week", "url").distinct().groupBy("language", "week").agg(F.count("*").alias("n"))
    words = dated.select("language", "week", "url", F.explode(F.array_distinct(tokens("title"))).alias("term")).distinct()
    counted = words.groupBy("language", "week", "term").agg(F.count("*").alias("headlines"))

    last = F.lag(F.struct("week", "n")).over(Window.partitionBy("language").orderBy("week"))
    weeks = urls.withColumn("last", last).where(F.date_add("last.week", 7) == F.col("week")).select("language", "week", "n", F.col("last.n").alias("n_before"))
    before = counted.select("language", F.date_add("week", 7).alias("week"), "term", F.col("headlines").alias("headlines_before"))
    both = (
        counted.join(known, ["language", "term"], "left_anti").join(weeks, ["language", "week"])
        .join(before, ["language", "week", "term"], "left").withColumn("headlines_before", F.coalesce("headlines_before", F.lit(0)))
    )
    rise = F.col("headlines") * F.col("n_before") - F.col("headlines_before") * F.col("n")
    top = top_per_group(both.withColumn("gain", rise).where("gain > 0"), ["language", "week"], [F.desc("gain"), F.asc("term")], k)
    share = F.col("headlines") / F.col("n")
    return top.select("language", "week", F.col("rank").cast("int").alias("rank"), "term", "headlines", share.alias("share"),
                      (share - F.col("headlines_before") / F.col("n_before")).alias("rise"))
