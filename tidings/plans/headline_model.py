"""Jobs around the trained headline model: train it, score silver with it, compare it with the linear scorer."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.functions.times import parse_instant
from tidings.operators.headline_model import score_with_model, train, usable_labels
from tidings.operators.sentiment import label_agreement, label_reliability, score_linear
from tidings.plans.layers import build_silver
from tidings.schemas import SCORED_COLUMNS
from tidings.session import new_run_folder
from tidings.sources.tables import read_replies, read_table

log = logging.getLogger(__name__)

HELD_OUT_FROM = "2023-12-01T00:00:00Z"


def _saved_model(labelled: DataFrame, folder: str) -> PipelineModel:
    """A model of ``labelled``, saved under ``folder`` and loaded again as other jobs do."""
    train(labelled).save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def train_headline_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on headlines labelled before December 2023; predict the later ones.

    The run's folder holds the model and, in ``accuracy``, how many held-out
    headlines there are and the share predicted as labelled.
    """
    folder = new_run_folder(spark, "headline-model")
    labelled, limit = usable_labels(read_table(spark, tables, "labelled_headlines")), parse_instant(F.lit(HELD_OUT_FROM))
    model = _saved_model(labelled.where(F.col("labelled_at") < limit), folder)
    later = labelled.where(F.col("labelled_at") >= limit).select("headline_id", "title", "label")
    score_with_model(later, "title", model).drop("title").write.parquet(f"{folder}/predictions")
    predictions = spark.read.parquet(f"{folder}/predictions")
    right = F.avg((F.col("label") == F.col("title_sentiment")).cast("double"))
    predictions.agg(F.count("*").alias("held_out"), right.alias("share_right")).write.parquet(f"{folder}/accuracy")
    log.info("headline model in %s: %s", folder, spark.read.parquet(f"{folder}/accuracy").first())
    return predictions


def _model_of_all_labels(spark: SparkSession, tables: str) -> PipelineModel:
    return _saved_model(usable_labels(read_table(spark, tables, "labelled_headlines")), new_run_folder(spark, "headline-model"))


def score_titles_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every silver headline with the trained model's label and confidence."""
    silver = build_silver(read_replies(spark, tables)).rows
    return score_with_model(silver, "title", _model_of_all_labels(spark, tables)).select(*SCORED_COLUMNS)


def compare_scorers(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and day: headlines that both scorers labelled, and how many alike."""
    silver = build_silver(read_replies(spark, tables)).rows
    linear = score_linear(silver, "title", read_table(spark, tables, "sentiment_weights"), prefix="linear")
    both = score_with_model(linear, "title", _model_of_all_labels(spark, tables), prefix="model")
    return label_agreement(both, "linear_sentiment", "model_sentiment", ["feed", "date"])


def check_title_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The linear scorer against labels given by people: how often it is right at each level of confidence."""
    labelled = usable_labels(read_table(spark, tables, "labelled_headlines")).select("title", "label")
    scored = score_linear(labelled, "title", read_table(spark, tables, "sentiment_weights"))
    return label_reliability(scored, "title_sentiment", "title_sentiment_grade", "label")
