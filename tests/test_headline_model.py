"""The trained headline model on labels it has not seen, and on made-up edge rows."""

from tidings.operators.headline_model import score_with_model, train
from tidings.plans.headline_model import train_headline_model


def test_predicts_held_out_labels(spark, data_dir):
    rows = train_headline_model(spark, f"{data_dir}/sf0.1").collect()
    assert len(rows) >= 200 and all(0.5 <= r.title_sentiment_grade <= 1 for r in rows)
    assert sum(r.label == r.title_sentiment for r in rows) >= 0.7 * len(rows)


def test_blank_titles_and_missing_labels(spark):
    titles = spark.createDataFrame([(1, "good harbour"), (2, None), (3, " "), (4, "?!")], "id int, title string")
    model = train(spark.createDataFrame([], "title string, label string"))
    got = {r.id: r.title_sentiment for r in score_with_model(titles, "title", model).collect()}
    assert got[1] and got[4] and got[2] is None and got[3] is None
