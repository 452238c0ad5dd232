"""How watched topics develop: days of heavy coverage, and the words behind a change of tone.

An article counts once for a topic, however many of its terms the headline has.
Still, topics and articles are never paired, as their pairs grow with the
product of both. Articles are added up per set of terms that their headlines
hold, and a topic takes its sums from its sets: those of one term, less those of
two, plus those of three. Topics of more terms, which are rare, are a set of
their own, which any of their terms puts an article into.

Entries with the same language and terms share one topic, and what a window
sorts is days or words, never articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidings.functions.text import tokens
from tidings.operators.search import top_per_group, with_publication_time
from tidings.operators.sentiment import POSITIVE

#: Topics of up to so many terms take their sums from sets of terms.
FEW_TERMS = 3
TOPIC = ["language", "topic"]


def latest_dated(articles: DataFrame, carry: list[str]) -> DataFrame:
    """``url``, ``language``, ``date`` and the columns ``carry`` of each url's latest crawl (ties: the larger ``article_id``), if that has a date."""
    latest = articles.groupBy("url").agg(F.max(F.struct("crawled_at", "article_id", "publishedAt", "language", *carry)).alias("a"))
    return with_publication_time(latest.select("url", "a.*")).where("date is not null").select("url", "language", "date", *carry)


def topic_name(terms: str) -> Column:
    """The sorted terms as one text; terms hold no spaces."""
    return F.array_join(F.array_sort(terms), " ")


def _sets(terms: str) -> Column:
    """Every set of one to ``FEW_TERMS`` of the sorted terms."""

    def with_term(sets: Column, term: Column) -> Column:
        return F.concat(sets, F.transform(F.filter(sets, lambda s: F.size(s) < FEW_TERMS), lambda s: F.array_append(s, term)))

    every = F.aggregate(F.array_sort(terms), F.array(F.array().cast("array<string>")), with_term)
    return F.filter(every, lambda s: F.size(s) > 0)


def topic_sets(watches: DataFrame) -> DataFrame:
    """The sets of terms behind each different topic of ``watches`` (``language``, ``terms``).

    ``sign`` says whether a set's sums are added or taken off. The sets marked
    ``covers`` hold all articles of the topic between them.
    """
    topics = watches.select("language", topic_name("terms").alias("topic")).distinct().withColumn("terms", F.split("topic", " "))
    few = topics.where(F.size("terms") <= FEW_TERMS).select(*TOPIC, "terms", F.explode(_sets("terms")).alias("s"))
    few = few.select(*TOPIC, "terms", F.array_join("s", " ").alias("set"), (F.size("s") % 2 * 2 - 1).alias("sign"), (F.size("s") == 1).alias("covers"))
    many = topics.where(F.size("terms") > FEW_TERMS).select(*TOPIC, "terms", F.col("topic").alias("set"), F.lit(1).alias("sign"), F.lit(True).alias("covers"))
    return few.union(many)


def watched_articles(sets: DataFrame, articles: DataFrame) -> DataFrame:
    """The ``articles`` (one per ``url``) with a watched term of their language in the title, and all such terms as ``held``."""
    terms = sets.select("language", F.explode("terms").alias("term")).distinct()
    found = articles.select("*", F.explode(F.array_distinct(tokens("title"))).alias("term")).join(terms, ["language", "term"])
    return found.groupBy("url", *[c for c in articles.columns if c != "url"]).agg(F.array_sort(F.collect_list("term")).alias("held")).drop("url")


def articles_by_set(sets: DataFrame, watched: DataFrame) -> DataFrame:
    """Each of the ``watched`` articles once for every one of the ``sets`` it belongs to."""
    columns = [c for c in watched.columns if c != "held"]
    few, many = (sets.where(F.size("terms") <= FEW_TERMS), sets.where(F.size("terms") > FEW_TERMS))
    by_few = watched.select(*columns, F.explode(_sets("held")).alias("s")).withColumn("set", F.array_join("s", " ")).drop("s")
    by_few = by_few.join(few.select("language", "set").distinct(), ["language", "set"])
    # The two meet once for each term that they share; the first of these keeps the pair.
    wanted = many.select("language", "set", "terms", F.explode("terms").alias("term"))
    by_many = watched.select("*", F.explode("held").alias("term")).join(wanted, ["language", "term"])
    by_many = by_many.where(F.array_intersect("terms", "held")[0] == F.col("term"))
    return by_few.select("set", *columns).union(by_many.select("set", *columns))


def _of_topics(sets: DataFrame, sums: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """The ``values`` that ``sums`` has per language, set and ``by``, added up per topic and ``by``."""
    return sets.join(sums, ["language", "set"]).groupBy(*TOPIC, *by).agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in values])


def coverage_waves(sets: DataFrame, articles: DataFrame) -> DataFrame:
    """The unbroken runs of busy days of each topic.

    ``articles``, by set, have ``date``, ``sourceName`` and ``title_sentiment``.
    A day is busy if it has more articles than the topic's average over the days
    that have any; all counts are whole numbers, so that comparison is exact. A
    topic whose days are all alike has no busy day.
    """
    by_source = articles.groupBy("language", "set", "date", "sourceName").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("title_sentiment") == POSITIVE, 1)).alias("positive")
    )
    by_day = by_source.groupBy("language", "set", "date").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    days = _of_topics(sets, by_day, ["date"], ["n", "positive"])
    topic = Window.partitionBy(*TOPIC)
    busy = days.withColumn("total", F.sum("n").over(topic)).withColumn("days", F.count("*").over(topic)).where("n * days > total")
    # Consecutive days keep the same distance to their number.
    numbered = busy.withColumn("run", F.date_sub("date", F.row_number().over(topic.orderBy("date"))))
    named = by_source.where("sourceName is not null").select("language", "set", "date", "sourceName")
    covering = numbered.select(*TOPIC, "date", "run").join(sets.where("covers").select(*TOPIC, "set"), TOPIC)
    publishers = covering.join(named, ["language", "set", "date"]).groupBy(*TOPIC, "run").agg(F.count_distinct("sourceName").alias("publishers"))
    waves = numbered.groupBy(*TOPIC, "run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.sum("n").alias("articles"),
        F.min_by("date", F.struct(-F.col("n"), "date")).alias("peak_day"),
        F.sum("positive").alias("positive"),
    )
    return waves.join(publishers, [*TOPIC, "run"], "left").select(
        *TOPIC, "first_day", "last_day", "articles", "peak_day", F.coalesce("publishers", F.lit(0)).alias("publishers"), "positive"
    )


def tone_shifts(sets: DataFrame, articles: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """Per topic and week, the ``k`` words that moved the mean headline score most since the week before.

    ``articles``, by set, have ``date`` and ``title``. A word's part in a
    week is its weight times its occurrences over the week's articles. The
    parts of one topic and week share their denominators, so words are ranked
    by whole numbers and ties are exact. Weeks without a week before are left out.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    known = weights.groupBy(F.col("token").alias("term")).agg(F.sum("weight").cast("bigint").alias("weight"))
    counts = _of_topics(sets, articles.groupBy("language", "set", week).agg(F.count("*").alias("n")), ["week"], ["n"])
    by_set = (
        articles.select("language", "set", week, F.explode(tokens("title")).alias("term")).join(known, "term")
        .groupBy("language", "set", "week", "term").agg(F.sum("weight").alias("now"))
    )
    sums = _of_topics(sets, by_set, ["week", "term"], ["now"])
    # Each sum counts for its own week and, as the earlier value, for the next one.
    none = F.lit(0).cast("bigint")
    own = F.struct("week", F.col("now").alias("now"), none.alias("before"))
    following = F.struct(F.date_add("week", 7).alias("week"), none.alias("now"), F.col("now").alias("before"))
    both = sums.select(*TOPIC, "term", F.explode(F.array(own, following)).alias("s")).select(*TOPIC, "term", "s.*")
    both = both.groupBy(*TOPIC, "week", "term").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    earlier = counts.select(*TOPIC, F.date_add("week", 7).alias("week"), F.col("n").alias("n_before"))
    group = [*TOPIC, "week"]
    compared = both.join(counts.join(earlier, group), group)
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("now", "before", "n", "n_before")}
    all_words = Window.partitionBy(*group)
    moved = compared.select(
        "*", F.abs(whole["now"] * whole["n_before"] - whole["before"] * whole["n"]).alias("moved"),
        (F.sum("now").over(all_words) / F.col("n")).alias("avg_score"), (F.sum("before").over(all_words) / F.col("n_before")).alias("avg_before"),
    )
    top = top_per_group(moved.where("moved > 0"), group, [F.desc("moved"), F.asc("term")], k)
    shift = F.col("now") / F.col("n") - F.col("before") / F.col("n_before")
    return top.select(*group, F.col("rank").cast("int").alias("rank"), "term", shift.alias("shift"), "avg_score", "avg_before")
