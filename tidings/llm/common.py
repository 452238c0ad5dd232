"""Helpers shared by the training-data operators.

Operators that look at the same table more than once number its rows with
``numbered``; the table must then be stored (files or a checkpoint), so that
each look numbers the rows alike. Null and repeated ids do no harm there.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.session import shared_folder, ship_by_value

ROW = "_row"
#: Whether Spark removes a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique number for each row in ``_row``."""
    return df.withColumn(ROW, F.monotonically_increasing_id())


def keeps_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a ``stage`` that takes and returns documents: columns other than ``doc_id``
    and ``text`` get plain numbers as names inside it, so none can clash with its own."""

    @wraps(stage)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        inside = [c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)]
        return stage(docs.toDF(*inside), *args, **kwargs).toDF(*docs.columns)

    return run


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's shared checkpoint folder, its lineage cut.

    Nothing reads the shuffle files behind it any more, so they are removed at
    once; otherwise those of all steps would pile up on the executors' disks.
    """
    sc, conf = df.sparkSession.sparkContext, df.sparkSession.conf
    folder = shared_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, True)
    try:
        return df.select("*").checkpoint()  # the setting holds for queries made from now on
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)


def map_frames(df: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` whose function travels with its code."""
    ship_by_value(work)
    return df.mapInPandas(work, schema)


def batch_function(work: Callable, kind: str):
    """A column function that runs ``work`` on Arrow batches of its columns, once per row."""
    ship_by_value(work)
    return F.pandas_udf(work, kind).asNondeterministic()


def per_process(name: str, make: Callable[[], object]) -> object:
    """An object that one Python worker process makes once and keeps for its later tasks."""
    kept = sys.modules.setdefault("_tidings_kept", types.ModuleType("_tidings_kept"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node``, ``component`` (its smallest node).

    ``links`` has two columns of one type; null ends link nothing. This is a
    distributed union-find by alternating large-star and small-star steps:
    each hangs nodes on the smallest neighbour they know of, so a component
    becomes a star after few steps and no step holds a component in one task.
    """
    a, b = links.columns
    edges = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen or state[0] == 0:
            return edges
        seen = state
        both = edges.union(edges.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("node", "low").alias("component"))
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("component").alias("node"), "low"))).alias("e")
        )
        edges = checkpointed(
            small.select(F.col("e.node").alias("node"), F.col("e.low").alias("component"))
            .where(F.col("node") != F.col("component"))
            .distinct()
        )
