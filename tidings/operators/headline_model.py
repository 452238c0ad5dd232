"""A trained two-class headline model, as a Spark ML pipeline.

Hashed tokens feed a logistic regression. Training and scoring run in the JVM
on all executors; the saved pipeline is an ordinary Spark ML folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tidings.functions.text import is_blank, tokens
from tidings.operators.sentiment import NEGATIVE, POSITIVE

FEATURES = 1 << 16


def usable_labels(labelled: DataFrame) -> DataFrame:
    """Rows with a title to learn from and exactly one of the two labels."""
    return labelled.where(F.col("label").isin(POSITIVE, NEGATIVE) & ~is_blank("title"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a model on ``title`` and ``label``.

    One empty headline of each class is added, so that a class without any
    rows, or an empty table, still gives a model.
    """
    rows = labelled.select(tokens("title").alias("_tokens"), (F.col("label") == POSITIVE).cast("double").alias("_class"))
    one_each = labelled.sparkSession.createDataFrame([([], 0.0), ([], 1.0)], "_tokens array<string>, _class double")
    counts = HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=FEATURES)
    classes = LogisticRegression(
        featuresCol="_counts", labelCol="_class", regParam=0.01, maxIter=50,
        predictionCol="_predicted", probabilityCol="_chances", rawPredictionCol="_margins",
    )
    return Pipeline(stages=[counts, classes]).fit(rows.unionByName(one_each))


def score_with_model(df: DataFrame, column: str, model: PipelineModel, prefix: str | None = None) -> DataFrame:
    """Add ``{column}_sentiment`` and ``{column}_sentiment_grade``, the confidence in that label from 0.5 to 1.

    Null, empty or blank text gets nulls.
    """
    name = prefix or column
    scored = model.transform(df.withColumn("_tokens", F.coalesce(tokens(column), F.array().cast("array<string>"))))
    positive = F.when(~is_blank(column), vector_to_array("_chances")[1])
    return scored.withColumn("_positive", positive).select(
        *df.columns,
        F.when(F.col("_positive") >= 0.5, POSITIVE).when(F.col("_positive") < 0.5, NEGATIVE).alias(f"{name}_sentiment"),
        F.greatest("_positive", 1 - F.col("_positive")).alias(f"{name}_sentiment_grade"),
    )
