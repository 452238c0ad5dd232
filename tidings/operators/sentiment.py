"""The linear headline sentiment scorer, and legacy sentiment labels.

Linear scorer
    ``z`` is the sum of integer token weights (thousandths), repeats counted,
    0 for unknown tokens. The label is ``POSITIVE`` when ``z >= 0``, else
    ``NEGATIVE``; the grade is ``round(1 / (1 + exp(-|z| / 1000)), 4)``, the
    confidence of the chosen label. Null, empty or blank text gets nulls;
    other text without tokens gets ``z = 0``.

    Each different text is split into tokens once and joined with the weights,
    whatever the size of the vocabulary; Spark broadcasts a small one.

It gives a label and a DOUBLE confidence, as the trained model in
``headline_model`` does; ``parse_sentiment_label`` reads the older ``"POSITIVE (0.9987)"`` display text into the same pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidings.functions.text import is_blank, tokens

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_of(z) -> Column:
    z = _col(z)
    return F.when(z.isNotNull(), F.when(z >= 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)))


def grade_of(z) -> Column:
    z = _col(z)
    return F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z) / F.lit(1000.0))), 4)


def score_linear(df: DataFrame, column: str, weights: DataFrame, keep_margin: bool = False, prefix: str | None = None) -> DataFrame:
    """Add ``{column}_sentiment`` and ``{column}_sentiment_grade`` (and ``z``)."""
    name = prefix or column
    known = weights.groupBy(F.col("token").alias("_token")).agg(F.sum("weight").cast("bigint").alias("_weight"))
    texts = df.select(F.col(column).alias("_text")).where(~is_blank("_text")).distinct()
    sums = (
        texts.select("_text", F.explode_outer(tokens("_text")).alias("_token")).join(known, "_token", "left")
        .groupBy("_text").agg(F.coalesce(F.sum("_weight"), F.lit(0)).cast("bigint").alias("_z"))
    )
    out = df.join(sums, df[column] == sums["_text"], "left").select(*df.columns, "_z")
    out = out.withColumn(f"{name}_sentiment", label_of("_z")).withColumn(f"{name}_sentiment_grade", grade_of("_z"))
    return out.withColumnRenamed("_z", "z") if keep_margin else out.drop("_z")


# "POSITIVE (0.9987)": a label word, one space, a plain decimal in brackets.
_LABEL_WITH_GRADE = r"^(POSITIVE|NEGATIVE) \(([0-9]+(?:\.[0-9]+)?)\)\z"
_PLAIN_GRADE = r"^[0-9]+(?:\.[0-9]+)?\z"


def parse_sentiment_label(label, grade=None) -> Column:
    """Struct ``label, grade`` from label text, or nulls when malformed.

    ``"POSITIVE (0.9987)"`` carries its own grade; a bare ``POSITIVE`` or
    ``NEGATIVE`` takes ``grade`` (text). A grade must be a plain decimal
    from 0 to 1. Matching is exact: case, padding and ``nan`` are rejected.
    """
    lab = _col(label)
    grd = _col(grade) if grade is not None else F.lit(None).cast("string")
    with_grade = lab.rlike(_LABEL_WITH_GRADE)
    bare = lab.isin(POSITIVE, NEGATIVE)
    word = F.when(with_grade, F.regexp_extract(lab, _LABEL_WITH_GRADE, 1)).when(bare, lab)
    g_text = F.when(with_grade, F.regexp_extract(lab, _LABEL_WITH_GRADE, 2)).when(bare, grd)
    g = F.when(g_text.rlike(_PLAIN_GRADE), g_text.try_cast("double"))
    ok = F.coalesce(word.isNotNull() & g.isNotNull() & (g >= 0) & (g <= 1), F.lit(False))
    return F.struct(F.when(ok, word).alias("label"), F.when(ok, g).alias("grade"))


def label_agreement(df: DataFrame, first: str, second: str, by: list[str]) -> DataFrame:
    """How often two scorers give the same label, per group.

    Counts rows where both labels are present (``compared``), the rows
    where they agree, and the share that agrees.
    """
    both = F.col(first).isNotNull() & F.col(second).isNotNull()
    out = df.groupBy(*by).agg(
        F.count(F.when(both, 1)).alias("compared"),
        F.count(F.when(both & (F.col(first) == F.col(second)), 1)).alias("agreed"),
    )
    return out.withColumn(
        "agreement", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared"))
    )


def label_reliability(df: DataFrame, predicted: str, grade: str, truth: str) -> DataFrame:
    """How often a scorer is right at each level of confidence.

    One row per predicted label and ``band``, the tenth that the grade falls
    in (5 to 9; a grade of 1 counts as 9). Grades have four decimals, so bands
    are cut in whole ten-thousandths.
    """
    band = F.least(F.floor(F.round(F.col(grade) * 10000) / 1000), F.lit(9)).cast("int")
    right = F.count(F.when(F.col(predicted) == F.col(truth), 1))
    return df.groupBy(predicted, band.alias("band")).agg(
        F.count("*").alias("headlines"), right.alias("correct"), (right / F.count("*")).alias("share_correct"), F.avg(grade).alias("avg_grade")
    )
