"""The linear scorer's two paths, the legacy label parser, and scorer agreement."""

import pandas as pd

import brute_force as B
from tidings.operators.sentiment import label_agreement, parse_sentiment_label, score_linear
from tidings.sources.tables import read_table


def test_scores_equal_plain_rules(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    arts = read_table(spark, folder, "news_articles").select("article_id", "title")
    weights = read_table(spark, folder, "sentiment_weights")
    a = {tuple(r) for r in score_linear(arts, "title", weights, keep_margin=True).collect()}
    w = {r["token"]: r["weight"] for r in B.rows(folder, "sentiment_weights")}
    assert a == {(x["article_id"], x["title"], *B.linear(x["title"], w)) for x in B.rows(folder, "news_articles")}


def test_blank_and_tokenless_text(spark):
    weights = spark.createDataFrame([("good", 800), ("bad", -900)], "token string, weight int")
    # made-up titles covering blank, empty, punctuation-only and repeated tokens
    titles = [None, "", "   ", "...", "good good", "BAD news", "Good, bad!"]
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(titles)), "title": titles}))
    got = {r.id: (r.z, r.title_sentiment, r.title_sentiment_grade)
           for r in score_linear(df, "title", weights, keep_margin=True).collect()}
    assert got[0] == got[1] == got[2] == (None, None, None)
    assert got[3] == (0, "POSITIVE", 0.5)
    assert got[4] == (1600, "POSITIVE", 0.832)
    assert got[5] == (-900, "NEGATIVE", 0.7109)
    assert got[6] == (-100, "NEGATIVE", 0.525)


def test_label_text(spark):
    rows = [("POSITIVE (0.9987)", None), ("NEGATIVE (1.0)", None), ("POSITIVE", "0.75"), ("NEGATIVE", "nan"),
            ("junk", "0.5"), (None, "0.5"), ("positive", "0.5"), (" POSITIVE", "0.5"), ("POSITIVE (1.5)", None),
            ("NEGATIVE", ""), ("POSITIVE", "1"), ("POSITIVE (.5)", None)]
    df = spark.createDataFrame(rows, "label string, grade string")
    got = [tuple(r.p) for r in df.select(parse_sentiment_label("label", "grade").alias("p")).collect()]
    assert got == [("POSITIVE", 0.9987), ("NEGATIVE", 1.0), ("POSITIVE", 0.75), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (None, None), (None, None), ("POSITIVE", 1.0),
                   (None, None)]


def test_label_agreement(spark):
    rows = [("f", "a", "POSITIVE"), ("f", "a", "NEGATIVE"), ("f", None, "NEGATIVE"), ("g", "b", "b")]
    df = spark.createDataFrame(rows, "feed string, x string, y string")
    got = {r.feed: (r.compared, r.agreed, r.agreement) for r in label_agreement(df, "x", "y", ["feed"]).collect()}
    assert got == {"f": (2, 0, 0.0), "g": (1, 1, 1.0)}
