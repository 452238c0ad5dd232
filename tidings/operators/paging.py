"""Paging over stored replies: following next links, and resuming a fetch.

The news API chains result pages with ``rel="next"`` links. Following them
is an iterative join: every step joins the open walks (one row per slice)
with the stored pages of their slice on the link text, so the work per step
is one equi-join and the number of steps is bounded by the page limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidings.operators.replies import current_replies
from tidings.schemas import KEYS

DEFAULT_MAX_PAGES = 5


def _origin(url) -> tuple:
    u = F.col(url) if isinstance(url, str) else url
    return F.lower(F.try_parse_url(u, F.lit("PROTOCOL"))), F.lower(F.try_parse_url(u, F.lit("HOST")))


def walk_page_links(facts: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Walk each slice's next links from its current page-1 reply.

    After visiting a reply whose link is ``L`` the first true test stops the
    walk: ``end`` (no link), ``limit`` (``max_pages`` visited), ``other_host``
    (scheme or host differ from the visited request), ``cycle`` (``L`` was
    already visited), ``not_stored`` (no current reply of the slice has
    request URL ``L``). Returns ``feed, topic, date, pages, stop``.
    """
    cur = current_replies(facts).select(*KEYS, "page", "request_url", "link_next")
    # At most one target per (slice, url): the lowest page wins.
    by_url = cur.groupBy(*KEYS, "request_url").agg(
        F.min(F.struct("page", "link_next")).alias("_t")
    ).select(
        *KEYS,
        F.col("request_url").alias("_url"),
        F.col("_t.page").alias("_next_page"),
        F.col("_t.link_next").alias("_next_link"),
    )
    state = cur.where(F.col("page") == 1).select(
        *KEYS,
        F.array(F.col("page")).alias("pages"),
        F.array(F.col("request_url")).alias("urls"),
        F.col("request_url").alias("last_url"),
        F.col("link_next").alias("link"),
        F.lit(None).cast("string").alias("stop"),
    )
    for _ in range(max_pages):
        link_scheme, link_host = _origin("link")
        at_scheme, at_host = _origin("last_url")
        same_origin = link_scheme.eqNullSafe(at_scheme) & link_host.eqNullSafe(at_host)
        verdict = (
            F.when(F.col("stop").isNotNull(), F.col("stop"))
            .when(F.col("link").isNull(), F.lit("end"))
            .when(F.size("pages") >= max_pages, F.lit("limit"))
            .when(~same_origin, F.lit("other_host"))
            .when(F.array_contains("urls", F.col("link")), F.lit("cycle"))
        )
        state = state.withColumn("stop", verdict)
        joined = state.join(
            by_url,
            [state[k].eqNullSafe(by_url[k]) for k in KEYS]
            + [F.col("stop").isNull(), state["link"] == by_url["_url"]],
            "left",
        )
        moving = F.col("stop").isNull() & F.col("_next_page").isNotNull()
        state = joined.select(
            *[state[k] for k in KEYS],
            F.when(moving, F.concat("pages", F.array("_next_page"))).otherwise(F.col("pages")).alias("pages"),
            F.when(moving, F.concat("urls", F.array("link"))).otherwise(F.col("urls")).alias("urls"),
            F.when(moving, F.col("link")).otherwise(F.col("last_url")).alias("last_url"),
            F.when(moving, F.col("_next_link")).otherwise(F.col("link")).alias("link"),
            F.when(F.col("stop").isNull() & ~moving, F.lit("not_stored"))
            .otherwise(F.col("stop"))
            .alias("stop"),
        )
    final_scheme, final_host = _origin("link")
    at_scheme, at_host = _origin("last_url")
    last = (
        F.when(F.col("stop").isNotNull(), F.col("stop"))
        .when(F.col("link").isNull(), F.lit("end"))
        .when(F.size("pages") >= max_pages, F.lit("limit"))
        .when(~(final_scheme.eqNullSafe(at_scheme) & final_host.eqNullSafe(at_host)), F.lit("other_host"))
        .when(F.array_contains("urls", F.col("link")), F.lit("cycle"))
        .otherwise(F.lit("not_stored"))
    )
    return state.select(*KEYS, "pages", last.alias("stop"))


def resume_plan(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Requests that still lack a page, with the first missing page.

    For a request, ``m`` is its highest stored page (1 when nothing is
    stored) and the first missing page is the smallest ``p`` in ``1..m``
    with no good reply. That page is either 1 or ``g + 1`` for a good page
    ``g``, so candidates come from one join and a minimum, with no per-slice
    page lists. ``attempts`` counts distinct replies stored for that page.
    """
    ok = (
        (F.col("http_status") == 200)
        & F.col("parsed")
        & F.coalesce(F.col("status") == "ok", F.lit(False))
        & F.col("n_articles").isNotNull()
    )
    stored = facts.select(*KEYS, "page", "reply_id", ok.alias("_ok"))
    keyed = stored.join(requests.select(*KEYS), KEYS, "left_semi")
    highest = keyed.groupBy(*KEYS).agg(F.max("page").alias("_m"))
    good_pages = (
        keyed.groupBy(*KEYS, "page").agg(F.max(F.col("_ok").cast("int")).alias("_g"))
        .where(F.col("_g") == 1)
        .drop("_g")
    )
    req = requests.join(highest, KEYS, "left").withColumn("_m", F.coalesce(F.col("_m"), F.lit(1)))
    candidates = (
        req.select(*KEYS, F.lit(1).alias("page"))
        .unionByName(good_pages.select(*KEYS, (F.col("page") + 1).alias("page")))
        .join(req.select(*KEYS, "_m"), KEYS, "inner")
        .where(F.col("page") <= F.col("_m"))
        .drop("_m")
    )
    missing = candidates.join(good_pages, KEYS + ["page"], "left_anti")
    first = missing.groupBy(*KEYS).agg(F.min("page").alias("next_page"))
    attempts = keyed.join(
        first.withColumnRenamed("next_page", "page"), KEYS + ["page"], "left_semi"
    ).groupBy(*KEYS, F.col("page").alias("next_page")).agg(F.count_distinct("reply_id").alias("attempts"))
    return (
        requests.join(first, KEYS, "inner")
        .join(attempts, KEYS + ["next_page"], "left")
        .select(
            *KEYS,
            "url",
            F.col("next_page").cast("int").alias("next_page"),
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        )
    )
