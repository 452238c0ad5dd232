"""Physical plans: the optimizations the jobs rely on are really there."""

from tidings.operators import replies as R
from tidings.plans import article_index
from tidings.sources.tables import read_replies


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_cut_before_the_shuffle(spark, data_dir):
    plan = plan_of(article_index.top_articles(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_current_reply_is_cut_before_the_shuffle(spark, data_dir):
    plan = plan_of(R.current_replies(R.reply_facts(read_replies(spark, f"{data_dir}/sf0.01"))))
    assert "WindowGroupLimit" in plan


def test_flagship_scan_reads_few_columns_and_pushes_the_language(spark, data_dir):
    plan = plan_of(article_index.topic_headline_sentiment(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(language,en)" in scan
    assert "content" not in scan.split("ReadSchema:")[1] and "crawled_at" not in scan.split("ReadSchema:")[1]

