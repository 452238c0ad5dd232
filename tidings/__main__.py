"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tidings.zip -m tidings daily_news_run \
        --tables s3a://bucket/news --output s3a://bucket/reports/daily

or, on one machine, ``python -m tidings topic_headline_sentiment --tables
/data/news --show 20``. Jobs that write layers keep them under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidings.plans import article_index, headline_model, layer_jobs, legacy_archive, stored_replies, streaming_jobs, watch_list

MODULES = [stored_replies, layer_jobs, article_index, watch_list, legacy_archive, streaming_jobs, headline_model]


def jobs() -> dict:
    """Every public ``(spark, tables)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tidings", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidings-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
