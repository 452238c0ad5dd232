"""Toxicity by class-conditional Kneser-Ney language models.

Two bigram models, one of toxic and one of ordinary text, give each word a
probability. A word is interpolated through four levels: after the word before
it, on its own (by how many different words it follows), by its first letters
(by how many different words have them), and finally by the backoff counts
that both classes share. Expressions that are rare or new in both classes thus
weigh about nothing, while new forms of a word that only toxic texts use still
count through their first letters. Counts of different neighbours rather than
of uses also keep a text that was copied many times from weighing more.

The log-likelihoods of a text are compared per word, for the whole text and
for its worst passage, and a logistic curve fitted on labelled texts that the
models have not seen turns the two figures into a score from 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import ROW, batch_function, checkpointed, keeps_columns, table

STEM = 4
DISCOUNT = 0.75
PASSAGE = 12
#: Labelled texts of each class that the models learn from, at most about so many.
MAX_TEXTS = 12_000
#: A word counts by itself from so many different words before it, and in pairs from so many on either side.
LEAST, LEAST_IN_PAIRS = 3, 30
#: Words and word pairs kept, the most frequent; all others go through the backoff.
MAX_WORDS, MAX_PAIRS = 400_000, 1_000_000


@dataclass
class Models:
    """Both classes' probabilities. Ids stand for words, then for stems, and the last for anything new."""

    ids: dict[bytes, int]
    lower: np.ndarray  # [class, id]: without the word before
    keep: np.ndarray  # [class, id of the word before]: weight of ``lower`` after it
    pairs: np.ndarray  # sorted: id before * number of ids + id
    seen: np.ndarray  # [class, pair]: what the pair's own count adds
    curve: np.ndarray  # weights of the whole text, of the worst passage, and of 1

    def features(self, text: str | None) -> tuple[float, float]:
        """Log-likelihood per word, toxic less ordinary: of the text, and of its worst passage."""
        words = (text or "").encode().lower().split()
        if not words:
            return 0.0, 0.0
        ids, n = self.ids, self.lower.shape[1]
        if not ids:
            return 0.0, 0.0
        at = np.fromiter([ids[w] if w in ids else ids.get(_stem(w), n - 1) for w in words], np.int64, len(words))
        before = np.concatenate([[n - 1], at[:-1]])
        key = before * n + at
        row = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        p = self.keep[:, before] * self.lower[:, at] + np.where(self.pairs[row] == key, self.seen[:, row], 0)
        odds = np.log(p[1] / p[0])
        total = np.concatenate([[0.0], np.cumsum(odds)])
        k = min(PASSAGE, len(words))
        return float(odds.mean()), float((total[k:] - total[:-k]).max() / k)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve @ [*self.features(text), 1.0], -30, 30))))


def _stem(word: bytes) -> bytes:
    return word[:STEM] + b" "  # no word ends so


def words_of(text: Column) -> Column:
    """Words between ASCII white space, A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[ \x09-\x0D]+"), lambda w: w != "")


def fit_models(examples: DataFrame) -> Models:
    """Kneser-Ney models of ``examples`` (``text``, ``toxic`` 0 or 1), without a fitted curve."""
    words = F.concat(F.array(F.lit("")), words_of(F.coalesce("text", F.lit(""))))
    couples = F.transform(F.sequence(F.lit(2), F.size("ws")), lambda i: F.struct(F.element_at("ws", i - 1).alias("v"), F.element_at("ws", i).alias("w")))
    pairs = examples.select("toxic", words.alias("ws")).where(F.size("ws") > 1).select("toxic", F.explode(couples).alias("p"))
    counted = checkpointed(pairs.groupBy("p.v", "p.w").agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")))
    none = F.lit(0).cast("long")
    one = {c: (F.col(f"n{c}") > 0).cast("long") for c in (0, 1)}
    # k: words before it; f: words after it; n: times that any word comes after it
    after = F.struct(F.col("w").alias("word"), one[0].alias("k0"), one[1].alias("k1"), *[none.alias(x) for x in ("f0", "f1", "n0", "n1")])
    before = F.struct(F.col("v").alias("word"), none.alias("k0"), none.alias("k1"), one[0].alias("f0"), one[1].alias("f1"), "n0", "n1")
    every = checkpointed(
        counted.select(F.explode(F.array(after, before)).alias("r")).groupBy("r.word")
        .agg(*[F.sum(f"r.{x}").alias(x) for x in ("k0", "k1", "f0", "f1", "n0", "n1")])
    )
    known = (
        every.where(F.col("k0") + F.col("k1") >= LEAST).orderBy(F.desc(F.col("k0") + F.col("k1")), "word").limit(MAX_WORDS)
        .select("*", F.xxhash64("word").alias("hash")).toArrow().to_pandas()
    )
    stems = (
        every.where("word <> ''").groupBy(F.substring(F.encode("word", "utf-8"), 1, STEM).alias("stem"))
        .agg(F.count_if(F.col("k0") > 0).alias("k0"), F.count_if(F.col("k1") > 0).alias("k1"))
        .orderBy(F.desc(F.col("k0") + F.col("k1")), "stem").limit(MAX_WORDS).toArrow().to_pandas()
    )
    often = (
        counted.where("n0 + n1 > 1").orderBy(F.desc(F.col("n0") + F.col("n1")), "v", "w").limit(MAX_PAIRS)
        .select(F.xxhash64("v").alias("v"), F.xxhash64("w").alias("w"), "n0", "n1").toArrow().to_pandas()
    )
    return _smoothed(known, stems, often)


def _smoothed(known: pd.DataFrame, stems: pd.DataFrame, often: pd.DataFrame) -> Models:
    words = [w.encode() for w in known["word"]]
    starts = {bytes(x) + b" ": i for i, x in enumerate(stems["stem"])}
    of = np.array([starts.get(_stem(w), len(starts)) for w in words], np.int64)

    def back(counts: np.ndarray) -> np.ndarray:
        """What the discounts leave to the level below, on average of both classes: new words favour neither."""
        return (DISCOUNT * ((counts > 0).sum(axis=1) + 1) / (counts.sum(axis=1) + 1)).mean()

    def own(counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts - DISCOUNT, 0) / (counts.sum(axis=1, keepdims=True) + 1)

    per_stem = np.pad(stems[["k0", "k1"]].to_numpy(float).T, ((0, 0), (0, 1)))  # the last: any other
    both = per_stem.sum(axis=0) + 1
    stem_p = own(per_stem) + back(per_stem) * both / both.sum()
    stem_p[:, -1] = stem_p[:, -1].mean()
    k = known[["k0", "k1"]].to_numpy(float).T
    word_p = own(k) + back(k) * stem_p[:, of] / both[of]
    new = stem_p / both * back(k)
    lower = np.concatenate([word_p, new], axis=1)
    n = known[["n0", "n1"]].to_numpy(float).T
    common = np.minimum(k.sum(axis=0), known[["f0", "f1"]].to_numpy(float).sum(axis=1)) >= LEAST_IN_PAIRS
    keep = np.ones_like(lower)
    keep[:, : len(words)] = np.where((n > 0).all(axis=0) & common, DISCOUNT * known[["f0", "f1"]].to_numpy(float).T / np.maximum(n, 1), 1)

    order = np.argsort(known["hash"].to_numpy(np.int64))
    hashes = known["hash"].to_numpy(np.int64)[order]
    ends = [np.searchsorted(hashes, often[x].to_numpy(np.int64)) for x in "vw"]
    found = np.logical_and(*[(e < len(hashes)) & (hashes[np.minimum(e, len(hashes) - 1)] == often[x]) for e, x in zip(ends, "vw")]) if len(hashes) else np.zeros(len(often), bool)
    v, w = (order[e[found]] for e in ends)
    c = often[["n0", "n1"]].to_numpy(float)[found].T
    both_common = common[v] & common[w]
    v, w, c = v[both_common], w[both_common], c[:, both_common]
    by_key = np.argsort(v * lower.shape[1] + w)
    pairs, seen = (v * lower.shape[1] + w)[by_key], (np.maximum(c - DISCOUNT, 0) / np.maximum(n[:, v], 1))[:, by_key]
    if not len(pairs):
        pairs, seen = np.array([-1]), np.zeros((2, 1))
    ids = {w: i for i, w in enumerate([*words, *starts])}
    return Models(ids, lower, keep, pairs, seen, np.array([1.0, 1.0, 0.0]))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a weak ridge, by Newton steps."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(3), x.T @ (y - p) - 0.01 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> Models:
    """Models of the texts in ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    At most about ``max_texts`` of each class take part, chosen by a hash of
    the id; a fifth of them fits the curve only. Without texts of both classes
    every text scores one half. A document with several labels counts as toxic if any says so.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    found = docs.select("doc_id", "text").join(marked, "doc_id")
    counts = dict(found.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return Models({}, np.ones((2, 1)), np.ones((2, 1)), np.array([-1]), np.zeros((2, 1)), np.zeros(3))
    at = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    sample = found.where(at < F.when(F.col("toxic") == 1, max_texts / counts[1]).otherwise(max_texts / counts[0]))
    apart = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0
    models = fit_models(sample.where(~apart))

    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([models.features(t) for t in texts], columns=["a", "b"], dtype=float)

    seen = sample.where(apart).select("toxic", batch_function(features, "a double, b double")("text").alias("x")).select("toxic", "x.*").toArrow().to_pandas()
    if seen["toxic"].nunique() == 2:
        models.curve = _fit_curve(seen[["a", "b"]].to_numpy(), seen["toxic"].to_numpy(float))
    return models


def with_score(docs: DataFrame, models: Models, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each ``text`` (0 to 1) in ``name``; null and empty texts get the neutral score."""
    kept = docs.sparkSession.sparkContext.broadcast(models)

    def score(texts: pd.Series) -> pd.Series:
        m = kept.value
        return pd.Series([m.score(t) for t in texts], dtype=float)

    return docs.withColumn(name, batch_function(score, "double")("text"))


def remainder(parts: int) -> Column:
    """The crc32 of the id as text modulo ``parts``, by which documents are dealt to training or evaluation."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the third with remainder 1 are never looked at."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), F.coalesce(remainder(3) == 1, F.lit(False))
    models = learn(docs.where(~held_out), table(spark, folder, "labels"))
    scored = with_score(docs, models)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


@keeps_columns
def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    scored = with_score(docs, learn(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")
