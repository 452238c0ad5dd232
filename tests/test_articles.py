"""Article-row helpers on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tidings.operators.articles import audit_shape, conform_silver, drop_null_titles
from tidings.schemas import SILVER_SCHEMA

DAY = dt.date(2024, 1, 2)


def test_audit_shape_counts_rows_before_and_after(spark):
    rows = [("A", "t", DAY, "x"), ("A", "t", DAY, None), ("A", "t", DAY, ""), ("B", "u", DAY, None)]
    before = spark.createDataFrame(rows, "feed string, topic string, date date, title string")
    after = drop_null_titles(before)
    got = {(r.feed, r.rows_in, r.rows_out, r.rows_dropped, r.n_columns) for r in audit_shape(before, after).collect()}
    assert got == {("A", 3, 2, 1, 4), ("B", 1, 0, 1, 4)}


def test_conform_silver_orders_and_types_columns(spark):
    df = spark.createDataFrame(
        [(7, "x", 1, "F", "T", DAY, "src", 2)],
        "author long, title string, page long, feed string, topic string, date date, sourceName string, pos long",
    )
    missing = ["sourceId", "description", "urlToImage", "publishedAt", "content"]
    out = conform_silver(df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]))
    assert out.schema == SILVER_SCHEMA
    row = out.collect()[0]
    assert (row.author, row.page, row.pos, row.sourceName) == ("7", 1, 2, "src")
