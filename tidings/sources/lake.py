"""The three storage layers and their slice-wise overwrite.

Layout under one root (one writer per root at a time):

``bronze/``      stored replies, Parquet, partitioned by feed, topic, date
``silver/``      article rows, Parquet, partitioned by feed, topic, date
``scored/``      scored rows, CSV with a header, partitioned the same way
``quarantine/``  rejected replies with their reason, one folder per run
``audit/``       per-slice counts, one folder per run

Slices are replaced with dynamic partition overwrite: a write replaces
exactly the slices present in the written rows and leaves every other
slice untouched. A rebuilt slice that has no articles left has no rows to
write, so its stored files are overwritten with an empty one. Files hold real
rows only, and any Parquet or CSV reader gives the same rows as the readers here.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tidings.schemas import KEYS, REPLY_SCHEMA, SCORED_COLUMNS, SCORED_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

BRONZE = "bronze"
SILVER = "silver"
SCORED = "scored"
QUARANTINE = "quarantine"
AUDIT = "audit"

# CSV settings that make a write/read round trip exact: quotes escaped by
# doubling, spaces kept, an explicit null marker so that empty text stays
# empty, and multi-line records on read.
CSV_NULL = "\\N"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": "", "multiLine": "true"}

# Bronze is written once and read rarely, and is mostly long JSON text.
BRONZE_OPTIONS = {"compression": "zstd"}

BRONZE_COLUMNS = ["reply_id", "page", "request_url", "http_status", "link_next", "received_at", "body"]


def layer_path(root: str, layer: str) -> str:
    return root.rstrip("/") + "/" + layer


def _stale_folders(layer: DataFrame | None, emptied: DataFrame | None) -> list[str]:
    """The folders of the ``emptied`` slices that ``layer``, as it is before a write, still holds rows of.

    Only slices that lost all their articles since the last run come here, which are few.
    """
    if layer is None or emptied is None:
        return []
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    stale = layer.where(days_filter(emptied)).select(*KEYS, folder.alias("_folder")).join(emptied, KEYS, "left_semi")
    return [unquote(row[0]) for row in stale.select("_folder").distinct().toLocalIterator()]


def _replace(df: DataFrame, path: str, fmt: str, options: dict | None = None, whole: bool = False, new: bool = False) -> None:
    """Replace the slices present in ``df`` under ``path``, leave all others unless the ``whole`` layer is replaced.

    The rows are first rebalanced on the slice keys: AQE sizes the files and
    splits skewed slices. A ``new`` layer has nothing to replace, which spares
    moving each slice into its place.
    """
    rows = df.hint("rebalance", *KEYS)
    writer = (
        rows
        .write.mode("append" if new else "overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(*KEYS)
    )
    if options:
        writer = writer.options(**options)
    writer.format(fmt).save(path)


def _replace_and_clear(df: DataFrame, emptied: DataFrame | None, root: str, layer: str, schema: T.StructType, fmt: str,
                       write: dict | None = None, read: dict | None = None, whole: bool = False) -> None:
    """Replace slices of a layer, and overwrite the files of the ``emptied`` ones that it holds; each takes one small write.

    These are looked for before the write, so that a first run doesn't read back all it has written.
    """
    stored = None if emptied is None else _stored(df.sparkSession, root, layer, schema, fmt, read)
    stale = [] if whole else _stale_folders(stored, emptied)
    _replace(df, layer_path(root, layer), fmt, write, whole, new=emptied is not None and stored is None)
    for folder in stale:
        stored.drop(*KEYS).limit(0).write.mode("overwrite").options(**(write or {})).format(fmt).save(folder)


def write_bronze(replies: DataFrame, root: str, dedupe: bool = True) -> None:
    """Store replies as bronze, one directory per slice, bodies verbatim.

    A reply stored twice (same ``reply_id``) is written once. Replies fresh
    from the fetcher (``dedupe=False``) cannot hold copies and are written by
    the task that fetched them, with no shuffle in between: a fetch is not
    repeatable, and a shuffle after it could mix the rows of two attempts if
    an executor were lost, while a task that writes its own rows commits
    all of them or none. They are added to what is stored, so that a later
    fetch that fails leaves earlier good replies in place; otherwise slices in
    the input replace their earlier bronze directories.
    """
    cols = KEYS + [c for c in BRONZE_COLUMNS if c in replies.columns]
    rows = replies.select(*cols)
    if dedupe:
        _replace(rows.dropDuplicates(["reply_id"]), layer_path(root, BRONZE), "parquet", BRONZE_OPTIONS)
    else:
        rows.write.mode("append").partitionBy(*KEYS).options(**BRONZE_OPTIONS).parquet(layer_path(root, BRONZE))


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies with their slice keys recovered from the directories."""
    data_fields = [f for f in REPLY_SCHEMA.fields if f.name not in KEYS]
    schema = T.StructType(data_fields + [f for f in REPLY_SCHEMA.fields if f.name in KEYS])
    df = spark.read.schema(schema).parquet(layer_path(root, BRONZE))
    return df.select(*[f.name for f in REPLY_SCHEMA.fields])


def _layer(spark: SparkSession, root: str, layer: str, schema: T.StructType, fmt: str, options: dict | None = None) -> DataFrame:
    """A layer's files with the slice keys of their directories."""
    data = [f for f in schema.fields if f.name not in KEYS]
    typed = T.StructType(data + [f for f in schema.fields if f.name in KEYS])
    return spark.read.schema(typed).options(**(options or {})).format(fmt).load(layer_path(root, layer))


def _stored(spark: SparkSession, root: str, layer: str, schema: T.StructType, fmt: str, options: dict | None = None) -> DataFrame | None:
    """The layer as it is now, or none if it was never written."""
    try:
        return _layer(spark, root, layer, schema, fmt, options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_silver(rows: DataFrame, root: str, emptied: DataFrame | None = None, whole: bool = False) -> None:
    """Replace the slices that ``rows`` hold, or the ``whole`` layer, and clear those in ``emptied``."""
    _replace_and_clear(rows.select(*SILVER_COLUMNS), emptied, root, SILVER, SILVER_SCHEMA, "parquet", whole=whole)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver article rows."""
    return _layer(spark, root, SILVER, SILVER_SCHEMA, "parquet").select(*SILVER_COLUMNS)


def _texts(rows: DataFrame, change) -> DataFrame:
    """``rows`` with ``change`` applied to every text column but the slice keys."""
    return rows.select(*[change(F.col(c)).alias(c) if t == "string" and c not in KEYS else c for c, t in rows.dtypes])


def _escape_null_marker(text: Column) -> Column:
    """Text that reads as the null marker gets one more backslash."""
    return F.regexp_replace(text, r"\A(\\+N)\z", r"\\$1")


def _unescape_null_marker(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\\(\\+N)\z", "$1")


def replace_scored_csv(rows: DataFrame, root: str, emptied: DataFrame | None = None, whole: bool = False) -> None:
    """Write scored rows as CSV with a header, one directory per slice; clear those in ``emptied``."""
    texts = _texts(rows.select(*SCORED_COLUMNS), _escape_null_marker)
    _replace_and_clear(texts, emptied, root, SCORED, SCORED_SCHEMA, "csv", CSV_WRITE_OPTIONS, CSV_READ_OPTIONS, whole)


def read_scored_csv(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows read back from CSV with exact text, nulls and grades."""
    rows = _layer(spark, root, SCORED, SCORED_SCHEMA, "csv", CSV_READ_OPTIONS)
    return _texts(rows.select(*SCORED_COLUMNS), _unescape_null_marker)


def select_slices(silver: DataFrame, topics: list[str] | None = None, start: str | None = None,
                  end: str | None = None, feeds: list[str] | None = None) -> DataFrame:
    """Rows of the chosen slices. On a layer read from disk, these predicates
    are partition filters, so only matching directories are listed and read."""
    out = silver
    if feeds is not None:
        out = out.where(F.col("feed").isin(feeds))
    if topics is not None:
        out = out.where(F.col("topic").isin(topics))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def days_filter(keys: DataFrame, column: str = "date"):
    """A partition filter on the range of days in ``keys``."""
    first, last = keys.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def write_run_table(df: DataFrame, root: str, layer: str, run_id: str) -> str:
    """Write a per-run side table (quarantine, audit) and return its path."""
    path = f"{layer_path(root, layer)}/run_id={run_id}"
    df.hint("rebalance").write.mode("overwrite").parquet(path)
    return path
