"""The command-line runner writes a job's result as Parquet."""

import os

from tidings.__main__ import main


def test_runs_a_job(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    main(["topic_headline_sentiment", "--tables", f"{data_dir}/sf0.01", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["date", "rank", "article_id", "sourceName", "title", "title_sentiment",
                               "title_sentiment_grade"]
    assert written.count() > 0
