"""Stored API replies (bronze): validation, current pages and slice status.

A reply is *good* when its slice keys are present, the HTTP status is 200,
and its body is one JSON object with ``status == "ok"`` and an ``articles``
array. Every page of a slice may have been fetched several times; its
*current* reply is the latest good one (ties to the larger ``reply_id``), so
re-fetched and late pages replace earlier ones. A slice *fails* when some
page has replies but none of them is good; a failed slice is never written.

Rows stored twice (same ``reply_id``) are copies; every operator here is
insensitive to them (distinct counts, one winner per page).
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidings.functions.envelope import (
    accept_repeated_keys,
    array_field,
    integer_field,
    is_object,
    json_text,
    parse_single_object,
    string_field,
)
from tidings.functions.text import is_blank
from tidings.schemas import KEYS, PAGE_KEYS

GOOD = "good"

#: Spark's VARIANT holds up to 128 MiB; a body from half of that on that doesn't parse may be whole.
LARGE_BODY = 64 << 20


def _refused(replies: DataFrame) -> Column:
    """Stops the job, naming the reply, rather than take a large reply for a corrupt one and lose its articles."""
    name = F.col("reply_id").cast("string") if "reply_id" in replies.columns else F.lit("without id")
    return F.raise_error(F.concat(F.lit("too large to parse, or corrupt: reply "), name)).cast("boolean")


def _reason() -> Column:
    """First failing check of a reply, in a fixed order; null when good."""
    return (
        F.when(F.col("feed").isNull() | F.col("topic").isNull(), F.lit("missing_key"))
        .when(~F.col("http_status").eqNullSafe(200), F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("parsed"), F.lit("corrupt"))
        .when(F.coalesce(F.col("status") != "ok", F.lit(True)), F.lit("api_error"))
        .when(F.col("articles").isNull(), F.lit("no_articles"))
    )


def reply_facts(replies: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse every reply body once and classify the reply.

    Adds ``parsed`` (body is exactly one JSON object), ``status``,
    ``total_results``, ``articles`` (array of VARIANT elements), ``n_articles``,
    ``reason`` (first failing check, null when good) and ``good``.
    The body column is dropped unless ``keep_body`` is set.
    """
    accept_repeated_keys(replies.sparkSession)
    # An array of one, exploded: later steps can't pull the parse into their own expressions and repeat it.
    v = replies.withColumn("_v", F.explode_outer(F.array(parse_single_object("body"))))
    v = v.withColumn("parsed", F.when(F.col("_v").isNotNull(), True).when(F.octet_length("body") > LARGE_BODY, _refused(v)).otherwise(False))
    obj = F.col("_v")
    v = v.select(
        "*",
        string_field(obj, "$.status").alias("status"),
        integer_field(obj, "$.totalResults").alias("total_results"),
        array_field(obj, "$.articles").alias("articles"),
    )
    v = v.withColumn("n_articles", F.size("articles").cast("int"))
    v = v.withColumn(
        "n_articles", F.when(F.col("articles").isNotNull(), F.col("n_articles"))
    )
    v = v.withColumn("reason", _reason()).withColumn(GOOD, F.col("reason").isNull())
    drop = ["_v"] if keep_body else ["_v", "body"]
    return v.drop(*drop)


def article_counts(facts: DataFrame) -> DataFrame:
    """Per-reply counts computed on the article array without exploding it.

    ``n_objects`` counts object elements, ``n_titled`` those with a non-null
    title, ``n_scorable`` those whose title is also not blank.
    """
    arts = F.col("articles")

    def has_title(a: Column) -> Column:
        return json_text(a, "$.title").isNotNull()

    def scorable(a: Column) -> Column:
        return is_object(a) & has_title(a) & ~is_blank(json_text(a, "$.title"))

    return facts.select(
        "*",
        F.size(F.filter(arts, is_object)).alias("n_objects"),
        F.size(F.filter(arts, lambda a: is_object(a) & has_title(a))).alias("n_titled"),
        F.size(F.filter(arts, scorable)).alias("n_scorable"),
    )


def current_replies(facts: DataFrame) -> DataFrame:
    """The current reply of every page that has a good reply.

    ``row_number() == 1`` is planned as a WindowGroupLimit that keeps one
    candidate per page before the shuffle, so a page fetched many times (or a
    hot slice) never concentrates its rows in one task. Good replies sort
    first and the ``good`` test is applied after the window: a filter on it
    below the window would be pushed under the projection and re-parse the
    body for every reference.
    """
    w = Window.partitionBy(*PAGE_KEYS).orderBy(
        F.col(GOOD).desc(), F.col("received_at").desc(), F.col("reply_id").desc()
    )
    keyed = facts.where(F.col("feed").isNotNull() & F.col("topic").isNotNull())
    return (
        keyed.withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & F.col(GOOD))
        .drop("_rn")
    )


def page_stats(facts: DataFrame) -> DataFrame:
    """Per page of every keyed slice: distinct good and bad replies.

    Light columns only; partial aggregation runs before the shuffle.
    """
    keyed = facts.where(F.col("feed").isNotNull() & F.col("topic").isNotNull())
    per_reply = keyed.groupBy(*PAGE_KEYS, "reply_id").agg(F.max(F.col(GOOD).cast("int")).alias("g"))
    return per_reply.groupBy(*PAGE_KEYS).agg(
        F.sum("g").cast("long").alias("n_good"),
        F.sum(1 - F.col("g")).cast("long").alias("n_bad"),
    )


def slice_status(pages: DataFrame) -> DataFrame:
    """Per keyed slice: ``failed``, ``failed_pages`` (ascending) and ``n_pages``."""
    return pages.groupBy(*KEYS).agg(
        (F.min(F.when(F.col("n_good") > 0, 1).otherwise(0)) == 0).alias("failed"),
        F.sort_array(F.collect_list(F.when(F.col("n_good") == 0, F.col("page")))).alias("failed_pages"),
        F.count(F.lit(1)).alias("n_pages"),
    )


def failed_slices(facts: DataFrame) -> DataFrame:
    """Slices with a page that has replies but no good one, and those pages."""
    status = slice_status(page_stats(facts))
    return status.where("failed").select(*KEYS, "failed_pages", "n_pages")


def current_reply_per_page(facts: DataFrame) -> DataFrame:
    """Current reply of each page with distinct good and bad reply counts."""
    cur = current_replies(facts).select(*PAGE_KEYS, "reply_id", "received_at")
    return cur.join(page_stats(facts), PAGE_KEYS, "inner").select(
        *PAGE_KEYS, "reply_id", "received_at", "n_good", "n_bad"
    )


def writable_current_replies(facts: DataFrame) -> DataFrame:
    """Current replies of slices that did not fail."""
    failed = failed_slices(facts).select(*KEYS)
    return current_replies(facts).join(failed, KEYS, "left_anti")


def empty_slices(facts: DataFrame) -> DataFrame:
    """Slices that did not fail and whose current replies hold no articles."""
    status = slice_status(page_stats(facts)).where(~F.col("failed"))
    sizes = current_replies(facts).groupBy(*KEYS).agg(F.sum("n_articles").alias("_n"))
    return (
        status.join(sizes.where(F.col("_n") == 0), KEYS, "inner")
        .select(*KEYS, F.col("n_pages").cast("long").alias("n_pages"))
    )


def result_completeness(facts: DataFrame) -> DataFrame:
    """Announced total (page 1) against articles stored in the current pages."""
    cur = current_replies(facts)
    out = cur.groupBy(*KEYS).agg(
        F.max(F.when(F.col("page") == 1, F.col("total_results"))).alias("total_results"),
        F.sum("n_articles").cast("long").alias("stored"),
        F.count(F.lit(1)).alias("pages"),
    )
    return out.select(
        *KEYS,
        "total_results",
        "stored",
        "pages",
        (F.col("total_results") - F.col("stored")).alias("missing"),
    )


def late_pages(facts: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Pages whose first good reply came more than ``late_after_hours`` after
    their slice's first good reply."""
    keyed = facts.where(F.col("feed").isNotNull() & F.col("topic").isNotNull())
    pages = (
        keyed.groupBy(*PAGE_KEYS)
        .agg(F.min(F.when(F.col(GOOD), F.col("received_at"))).alias("page_arrival"))
        .where(F.col("page_arrival").isNotNull())
    )
    slices = pages.groupBy(*KEYS).agg(F.min("page_arrival").alias("slice_arrival"))
    delay = (F.unix_micros("page_arrival") - F.unix_micros("slice_arrival")) / F.lit(3_600_000_000.0)
    return (
        pages.join(slices, KEYS, "inner")
        .select(*PAGE_KEYS, "slice_arrival", "page_arrival", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > late_after_hours)
    )


def fetch_error_summary(replies: DataFrame) -> DataFrame:
    """Replies per feed, day and HTTP status, with distinct topics and arrival span."""
    per_reply = replies.groupBy("feed", "date", "http_status", "reply_id").agg(
        F.first("topic", ignorenulls=False).alias("topic"),
        F.min("received_at").alias("received_at"),
    )
    return per_reply.groupBy("feed", "date", "http_status").agg(
        F.count(F.lit(1)).alias("replies"),
        (F.count_distinct("topic") + F.max(F.col("topic").isNull().cast("int"))).cast("long").alias("topics"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def classify_replies(facts: DataFrame) -> DataFrame:
    """One row per reply with ``verdict`` good/bad and the first failing reason."""
    return facts.select(
        "reply_id",
        "feed",
        "topic",
        "date",
        "page",
        F.when(F.col(GOOD), F.lit("good")).otherwise(F.lit("bad")).alias("verdict"),
        "reason",
    ).dropDuplicates(["reply_id"])


def envelope_summary(facts: DataFrame) -> DataFrame:
    """One row per reply: whether the body parsed and its typed envelope fields."""
    return facts.select(
        "reply_id",
        "feed",
        "topic",
        "date",
        "page",
        "parsed",
        "status",
        "total_results",
        "n_articles",
    ).dropDuplicates(["reply_id"])
