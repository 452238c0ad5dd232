"""Reports over the log that the daily runs keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import run_log
from tidings.sources.tables import read_table


def slice_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which days were fetched again, and why."""
    return run_log.slice_history(read_table(spark, tables, "run_audit"), read_table(spark, tables, "run_quarantine"))
