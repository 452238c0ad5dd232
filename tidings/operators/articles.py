"""From current replies to article rows (the silver layer).

One article per element of a reply's ``articles`` array. Fields are taken by
name, so extra fields are ignored and missing ones become null; a number or
boolean where text is expected is kept as its JSON text. The order of the
API's results is kept as ``page`` and ``pos`` (0-based).
"""

from pyspark.sql import DataFrame, functions as F

from tidings.functions.envelope import is_object, json_text
from tidings.schemas import KEYS, SILVER_COLUMNS, SILVER_SCHEMA, SILVER_TEXT

# Where each silver column lives inside one article object.
ARTICLE_FIELDS = {
    "sourceId": "$.source.id",
    "sourceName": "$.source.name",
    "author": "$.author",
    "title": "$.title",
    "description": "$.description",
    "urlToImage": "$.urlToImage",
    "publishedAt": "$.publishedAt",
    "content": "$.content",
}


def explode_articles(replies: DataFrame, carry=("reply_id",)) -> DataFrame:
    """One row per array element: slice keys, page, ``pos``, the element as
    ``article`` (VARIANT), and ``is_object``. An empty array gives no rows.

    The explode runs inside the scan stage; no shuffle is involved.
    """
    keep = [c for c in carry if c in replies.columns]
    exploded = replies.select(*keep, *KEYS, "page", F.posexplode("articles").alias("pos", "article"))
    return exploded.withColumn("is_object", is_object("article"))


def flatten_articles(elements: DataFrame, keep_url: bool = False) -> DataFrame:
    """Object elements as silver rows (eight text columns, plus ``url`` on request)."""
    fields = dict(ARTICLE_FIELDS)
    if keep_url:
        fields["url"] = "$.url"
    objects = elements.where(F.col("is_object"))
    return objects.select(
        *KEYS,
        F.col("page").cast("int").alias("page"),
        F.col("pos").cast("int").alias("pos"),
        *[json_text("article", path).alias(name) for name, path in fields.items()],
    )


def drop_null_titles(articles: DataFrame, subset=("title",)) -> DataFrame:
    """Drop rows whose title is null; empty and blank titles stay."""
    return articles.na.drop(subset=list(subset))


def conform_silver(articles: DataFrame) -> DataFrame:
    """Impose the silver layout: keys, page, pos and eight nullable strings."""
    return articles.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields]
    )


def silver_rows(current: DataFrame, keep_url: bool = False) -> DataFrame:
    """Silver articles of a set of current replies: explode, flatten, drop null titles."""
    flat = flatten_articles(explode_articles(current), keep_url=keep_url)
    cols = SILVER_COLUMNS + (["url"] if keep_url else [])
    return drop_null_titles(flat).select(*cols)


def element_urls(current: DataFrame) -> DataFrame:
    """Every element of every current reply, with its url when it has one."""
    exploded = explode_articles(current)
    url = F.when(F.col("is_object"), F.try_variant_get("article", "$.url", "variant"))
    url_text = F.when(F.schema_of_variant(url) == "STRING", F.try_variant_get(url, "$", "string"))
    return exploded.select(
        "reply_id", *KEYS, F.col("page").cast("int").alias("page"), F.col("pos").cast("int").alias("pos"),
        "is_object", url_text.alias("url"),
    )




def audit_shape(before: DataFrame, after: DataFrame, by=tuple(KEYS)) -> DataFrame:
    """Rows before and after a filter, per group, with the column count.

    ``rows_in``, ``rows_out``, ``rows_dropped`` and ``n_columns`` per group
    of ``by``; both sides are partial aggregates on the group keys only.
    """
    keys = list(by)
    rows_in = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_out"))
    joined = rows_in.join(rows_out, [rows_in[k].eqNullSafe(rows_out[k]) for k in keys], "left")
    out = F.coalesce(F.col("rows_out"), F.lit(0)).cast("long")
    return joined.select(
        *[rows_in[k] for k in keys],
        F.col("rows_in").cast("long").alias("rows_in"),
        out.alias("rows_out"),
        (F.col("rows_in") - out).alias("rows_dropped"),
        F.lit(len(after.columns)).alias("n_columns"),
    )


__all__ = [
    "ARTICLE_FIELDS",
    "SILVER_TEXT",
    "audit_shape",
    "conform_silver",
    "drop_null_titles",
    "element_urls",
    "explode_articles",
    "flatten_articles",
    "silver_rows",
]
