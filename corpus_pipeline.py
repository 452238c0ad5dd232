"""Turns raw documents into packed training sequences.

Each stage works on all that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm.common import table
from tidings.llm.line_dedup import without_repeated_lines
from tidings.llm.passage_dedup import without_repeated_passages
from tidings.llm.sequence_packing import pack_documents, word_tokenizer
from tidings.llm.simhash_groups import drop_near_duplicates
from tidings.llm.toxicity import drop_toxic
from tidings.session import new_run_folder


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't read as toxic."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat, exactly or nearly, an earlier one."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long passages that occur more than once."""
    return without_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", passage_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs, place = table(spark, folder, "documents"), new_run_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
