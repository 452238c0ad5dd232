"""Layer writers and readers on awkward rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tidings.schemas import SCORED_SCHEMA, SILVER_SCHEMA
from tidings.sources import lake

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
KEYS_AWKWARD = [("My Feed", 'a OR "b/c"'), ("Desk+1", "C++ OR x"), ("Fëed", "Zürich OR été")]


def silver_rows(spark):
    texts = ["x,y", 'say "hi"', "  lead", "trail  ", "one\r\ntwo", "lf\nonly", "\\N", "\\\\N", "😀 emoji", "", None]
    rows = []
    for feed, topic in KEYS_AWKWARD:
        for i, t in enumerate(texts):
            rows.append((feed, topic, D1, 1, i, t, "Name", None, f"title {i} {t}", t, "", "2024-01-02T00:00:00Z", t))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_silver_and_scored_round_trip(spark, scratch_dir):
    df = silver_rows(spark)
    lake.replace_silver(df, scratch_dir)
    assert sorted(map(tuple, lake.read_silver(spark, scratch_dir).collect()), key=repr) == sorted(
        map(tuple, df.collect()), key=repr)
    scored = df.withColumn("title_sentiment", F.lit("POSITIVE")).withColumn("title_sentiment_grade", F.lit(0.9987))
    scored = spark.createDataFrame(scored.collect(), SCORED_SCHEMA)
    lake.replace_scored_csv(scored, scratch_dir)
    back = lake.read_scored_csv(spark, scratch_dir)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, scored.collect()), key=repr)


def test_rerun_replaces_only_chosen_slices(spark, scratch_dir):
    df = silver_rows(spark)
    other_day = df.withColumn("date", F.lit(D2))
    lake.replace_silver(df.unionByName(other_day), scratch_dir)
    chosen = spark.createDataFrame([("My Feed", 'a OR "b/c"', D1), ("Desk+1", "C++ OR x", D1)], "feed string, topic string, date date")
    new_rows = df.where(F.col("feed") == "My Feed").where(F.col("pos") == 0)
    lake.replace_silver(new_rows, scratch_dir, emptied=chosen.where("feed = 'Desk+1'"))
    assert spark.read.parquet(f"{scratch_dir}/silver").count() == 1 + 11 + 3 * 11
    back = lake.read_silver(spark, scratch_dir)
    per_slice = {(r.feed, r.topic, r.date): r["count"] for r in back.groupBy("feed", "topic", "date").count().collect()}
    assert per_slice[("My Feed", 'a OR "b/c"', D1)] == 1
    assert ("Desk+1", "C++ OR x", D1) not in per_slice
    assert per_slice[("Fëed", "Zürich OR été", D1)] == 11
    assert all(per_slice[(f, t, D2)] == 11 for f, t in KEYS_AWKWARD)


def test_selection_prunes_directories(spark, scratch_dir):
    lake.replace_silver(silver_rows(spark), scratch_dir)
    chosen = lake.select_slices(lake.read_silver(spark, scratch_dir), topics=["C++ OR x"], start="2024-01-01", end="2024-01-31")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan and "C++ OR x" in plan
    assert {r.feed for r in chosen.collect()} == {"Desk+1"}


def _files(folder):
    import os

    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            path = os.path.join(base, f)
            out[os.path.relpath(path, folder)] = os.stat(path).st_mtime_ns
    return out


def test_rerun_leaves_other_slice_files_untouched(spark, scratch_dir):
    import os

    df = silver_rows(spark)
    lake.replace_silver(df.unionByName(df.withColumn("date", F.lit(D2))), scratch_dir)
    silver = os.path.join(scratch_dir, "silver")
    before = {k: v for k, v in _files(silver).items() if "date=2024-01-03" in k}
    lake.replace_silver(df.where(F.col("feed") == "My Feed").limit(2), scratch_dir)
    after = {k: v for k, v in _files(silver).items() if "date=2024-01-03" in k}
    assert before and before == after
