"""The whole daily job: requests, fetch, bronze, silver, scores, CSV.

For every valid active watch entry and day, the news API is asked for its
pages; every reply is stored as bronze; the stored replies of this run's
slices are validated and flattened to silver; headlines are scored; the
scored slices are exported as CSV. Rejected watch entries are kept with
their reason. Returns one audit row per slice of the run.

Only the bronze folders of the run's days are listed and read back (the
distinct request days, a capped list), so the cost of a run does not grow
with the bronze history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.watch import build_requests
from tidings.plans.layers import run_daily
from tidings.schemas import KEYS
from tidings.session import new_run_id, shared_folder
from tidings.sources import lake
from tidings.sources.news_api import Transport, fetch_pages
from tidings.sources.tables import with_place

REJECTED_WATCHES = "rejected_watches"
REJECTED_KEYS = "rejected_keys"


def run_daily_topic_job(
    spark: SparkSession,
    watches: DataFrame,
    weights: DataFrame,
    transport_factory: Callable[[], Transport],
    root: str,
    max_pages: int | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    run_id = new_run_id()
    shared_folder(spark)
    requests, rejected, duplicates = build_requests(watches)
    requests = requests.checkpoint()
    lake.write_run_table(rejected, root, REJECTED_WATCHES, run_id)
    lake.write_run_table(duplicates, root, REJECTED_KEYS, run_id)
    lake.write_bronze(fetch_pages(requests, transport_factory, max_pages, concurrency), root, dedupe=False)
    wanted = requests.select(*KEYS)
    bronze = lake.read_bronze(spark, root)
    replies = with_place(bronze.where(lake.days_filter(wanted))).join(wanted, KEYS, "left_semi")
    return run_daily(spark, replies, weights, root, run_id)
