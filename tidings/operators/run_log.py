"""The history of slices, from the log of the runs that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidings.schemas import KEYS


def slice_history(audit: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Every run that rewrote a slice, with what had gone wrong since the rewrite before.

    The rewrites of a slice cut its runs into intervals, numbered by the rewrite
    that ends them. A run belongs to the interval after the last rewrite up to
    and including itself: a rewrite's own quarantined replies are a reason for
    the next one. ``failed_runs`` and ``reasons`` are gathered per interval.
    """
    runs = audit.dropDuplicates(["run_id", *KEYS])
    reasons = quarantine.groupBy("run_id", *KEYS).agg(F.collect_set("reason").alias("reasons"))
    order = Window.partitionBy(*KEYS).orderBy("ended_at", "run_id")
    wrote = F.col("status") == "ok"
    numbered = runs.join(reasons, ["run_id", *KEYS], "left").withColumn("written", F.sum(wrote.cast("int")).over(order).cast("int"))
    before = numbered.groupBy(*KEYS, (F.col("written") + 1).alias("write_no")).agg(
        F.count(F.when(~wrote, 1)).alias("failed_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
    )
    rewrites = numbered.where(wrote).select(
        *KEYS, "run_id", "ended_at", F.col("written").alias("write_no"), "rows_out", F.lag("rows_out").over(order).alias("rows_before")
    )
    return rewrites.join(before, [*KEYS, "write_no"], "left").select(
        *KEYS, "run_id", "ended_at", "write_no", "rows_out", "rows_before",
        F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
    )
