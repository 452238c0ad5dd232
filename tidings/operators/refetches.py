"""What fetching a page again changed, and which fields the API has sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidings.functions.envelope import accept_repeated_keys, is_object, json_text, json_type, parse_single_object, string_field
from tidings.operators.replies import GOOD
from tidings.schemas import EXPECTED_FIELDS, PAGE_KEYS


def headline_changes(facts: DataFrame) -> DataFrame:
    """Urls that appeared, vanished or got other titles between successive good replies of a page.

    ``facts`` are classified replies with their articles. Replies are compared
    by (reply, url) groups, each url counting for its own reply and for the
    next one, so neither long replies nor pages fetched very often meet in one task.
    """
    good = facts.where(F.col(GOOD))
    order = Window.partitionBy(*PAGE_KEYS).orderBy("received_at", "reply_id")
    replies = good.select("reply_id", *PAGE_KEYS, "received_at").distinct()
    chain = replies.select(
        "reply_id", *PAGE_KEYS, F.lag("reply_id").over(order).alias("earlier"), F.lead("reply_id").over(order).alias("later")
    )
    articles = good.select("reply_id", F.explode(F.filter("articles", is_object)).alias("article"))
    urls = articles.select("reply_id", string_field("article", "$.url").alias("url"), json_text("article", "$.title").alias("title"))
    titles = urls.where("url is not null").groupBy("reply_id", "url").agg(F.sort_array(F.collect_set("title")).alias("titles"))

    none = F.lit(None).cast("array<string>")
    as_later = F.struct(F.col("earlier").alias("previous_reply_id"), F.col("reply_id").alias("id"), none.alias("before"), F.col("titles").alias("after"))
    as_earlier = F.struct(F.col("reply_id").alias("previous_reply_id"), F.col("later").alias("id"), F.col("titles").alias("before"), none.alias("after"))
    sides = titles.join(chain, "reply_id").select(*PAGE_KEYS, "url", F.explode(F.array(as_later, as_earlier)).alias("side"))
    compared = (
        sides.select(*PAGE_KEYS, "url", "side.*").where("previous_reply_id is not null and id is not null")
        .groupBy(*PAGE_KEYS, "previous_reply_id", F.col("id").alias("reply_id"), "url")
        .agg(F.max("before").alias("titles_before"), F.max("after").alias("titles_after"))
    )
    change = (
        F.when(F.col("titles_before").isNull(), "added").when(F.col("titles_after").isNull(), "removed")
        .when(F.col("titles_before") != F.col("titles_after"), "retitled")
    )
    return compared.withColumn("change", change).where("change is not null").select(
        *PAGE_KEYS, "previous_reply_id", "reply_id", "url", "change", "titles_before", "titles_after"
    )


def _levels(body: Column) -> Column:
    """The objects of a reply whose fields are known by name: the envelope, its articles, and their sources."""
    articles = F.filter(F.coalesce(F.try_variant_get(body, "$.articles", "array<variant>"), F.array().cast("array<variant>")), is_object)
    sources = F.filter(F.transform(articles, lambda a: F.try_variant_get(a, "$.source", "variant")), lambda s: F.coalesce(is_object(s), F.lit(False)))

    def at(level: str):
        return lambda value: F.struct(F.lit(level).alias("level"), value.alias("value"))

    return F.concat(F.array(at("envelope")(body)), F.transform(articles, at("article")), F.transform(sources, at("source")))


def field_types(replies: DataFrame) -> DataFrame:
    """Every field name and JSON type found in the bodies that are one JSON object, by level.

    ``objects`` counts the objects with that field and type, ``first_seen`` and
    ``last_seen`` are when their replies came, and ``expected`` tells whether
    the declared schema has the field with that type (or null). Each stored row
    is counted apart before copies of a reply are merged.
    """
    accept_repeated_keys(replies.sparkSession)
    parsed = replies.select("reply_id", "received_at", F.monotonically_increasing_id().alias("row"), F.explode(F.array(parse_single_object("body"))).alias("body"))
    objects = parsed.where("body is not null").select("reply_id", "received_at", "row", F.explode(_levels(F.col("body"))).alias("o"))
    fields = objects.select("reply_id", "received_at", "row", "o.level", F.explode(F.try_variant_get("o.value", "$", "map<string,variant>")).alias("field", "value"))
    typed = fields.select("reply_id", "received_at", "row", "level", "field", json_type("value").alias("type"))
    per_row = typed.groupBy("reply_id", "received_at", "row", "level", "field", "type").agg(F.count("*").alias("n"))
    per_reply = per_row.groupBy("reply_id", "level", "field", "type").agg(F.max("n").alias("n"), F.min("received_at").alias("received_at"))
    found = per_reply.groupBy("level", "field", "type").agg(
        F.sum("n").alias("objects"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")
    )
    known = F.lit(False)
    for level, types in EXPECTED_FIELDS.items():
        for kind, names in types.items():
            known = known | ((F.col("level") == level) & F.col("field").isin(names) & F.col("type").isin(kind, "null"))
    return found.withColumn("expected", known)
