"""Column names and schemas shared by every layer.

A *slice* is the unit of fetching and of overwriting: one feed, one topic,
one day. Its three key columns are ``KEYS``.
"""

from pyspark.sql import types as T

KEYS = ["feed", "topic", "date"]
PAGE_KEYS = KEYS + ["page"]

# The eight text columns of a silver article, in layout order.
SILVER_TEXT = [
    "sourceId",
    "sourceName",
    "author",
    "title",
    "description",
    "urlToImage",
    "publishedAt",
    "content",
]

SILVER_COLUMNS = KEYS + ["page", "pos"] + SILVER_TEXT
SILVER_WITH_URL_COLUMNS = SILVER_COLUMNS + ["url"]
SCORED_COLUMNS = SILVER_COLUMNS + ["title_sentiment", "title_sentiment_grade"]

KEY_FIELDS = [
    T.StructField("feed", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("date", T.DateType()),
]

SILVER_SCHEMA = T.StructType(
    KEY_FIELDS
    + [T.StructField("page", T.IntegerType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in SILVER_TEXT]
)

SCORED_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [
        T.StructField("title_sentiment", T.StringType()),
        T.StructField("title_sentiment_grade", T.DoubleType()),
    ]
)

# One stored HTTP reply of the news API (the bronze layer).
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("link_next", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The flat article index.
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("sourceId", T.StringType()),
        T.StructField("sourceName", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("urlToImage", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

# The fields of an API reply by level and JSON type; any of them may be null.
EXPECTED_FIELDS = {
    "envelope": {"string": ["status"], "number": ["totalResults"], "array": ["articles"]},
    "article": {
        "object": ["source"],
        "string": ["author", "title", "description", "url", "urlToImage", "publishedAt", "content"],
    },
    "source": {"string": ["id", "name"]},
}
