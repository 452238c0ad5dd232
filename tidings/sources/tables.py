"""Reading the input tables of a dataset folder.

Each table is one Parquet dataset named ``{folder}/{name}.parquet``. Only
the columns a job selects are read (Spark prunes the rest at the scan).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidings.schemas import REPLY_SCHEMA

#: Where a row is stored: its file, and its number there.
PLACE = ["stored_file", "stored_row"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored replies with the types the jobs expect."""
    df = read_table(spark, folder, "raw_replies")
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in REPLY_SCHEMA.fields])
    return typed


def stream_path(folder: str, name: str) -> str:
    """A glob naming one table's files, usable as a file-stream source path."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def with_place(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``PLACE`` of each, if they are read from Parquet files; call it before any join."""
    if PLACE[0] in rows.columns:
        return rows
    try:
        return rows.select("*", rows["_metadata.file_path"].alias(PLACE[0]), rows["_metadata.row_index"].alias(PLACE[1]))
    except AnalysisException:
        return rows
