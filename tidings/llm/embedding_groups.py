"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Vectors are centred, turned to their principal axes, and rotated so that the
signs of their components lose as little as possible; the signs are a binary
code. The rotation is learned on a bounded sample, the codes cover every row.

A code is cut into chunks with a table each. Codes that differ in fewer than
twice as many bits as there are chunks differ in at most one bit of some
chunk, so looking up a chunk and its one-bit neighbours finds all of them.
Every pair found is compared by the original vectors.

Equal vectors are merged first and count as one, so copies never form pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import batch_function, checkpointed, connected_components, table
from tidings.llm.vectors import cosine, usable

#: Vectors that the rotation is learned on, at most.
SAMPLE = 20_000
CHUNKS = 5


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and the matrix whose products' signs are the code."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    turned = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):  # the best codes for the rotation, then the best rotation for the codes
        u, _, v = np.linalg.svd(np.where(turned @ rotation >= 0, 1.0, -1.0).T @ turned)
        rotation = (u @ v).T
    return mean, axes @ rotation


def with_code(df: DataFrame, vector: str, bits: int) -> DataFrame:
    """``df`` with the binary code of ``vector`` as the low ``bits`` of ``code``."""
    sample = df.orderBy(F.xxhash64(vector)).limit(SAMPLE).select(vector).toArrow().to_pandas()[vector]
    dim = int(sample.map(len).mode()[0]) if len(sample) else 1
    bits = min(bits, dim)

    def stacked(vectors: pd.Series) -> np.ndarray:
        """As unit vectors; other dimensions, which link with none of these, are cut or filled up."""
        x = np.stack([np.resize(v, dim) for v in vectors]).astype(float)
        return x / np.maximum(np.sqrt((x**2).sum(axis=1, keepdims=True)), 1e-300)

    mean, matrix = learn_rotation(stacked(sample), bits) if len(sample) else (np.zeros(1), np.ones((1, 1)))

    def codes(vectors: pd.Series) -> pd.Series:
        signs = (stacked(vectors) - mean) @ matrix >= 0
        packed = np.packbits(np.pad(signs, ((0, 0), (0, 64 - signs.shape[1]))), axis=1, bitorder="little")
        return pd.Series(packed.view(np.int64).ravel())

    return df.withColumn("code", batch_function(codes, "long")(vector))


def _chunks(bits: int, count: int) -> list[list[int]]:
    """The bit positions of each chunk."""
    return [list(range(bits * i // count, bits * (i + 1) // count)) for i in range(count)]


def _long(positions: list[int]) -> int:
    x = sum(1 << i for i in positions)
    return x - (1 << 64) if x >> 63 else x


def similar_pairs(classes: DataFrame, least: float, bits: int = 64) -> DataFrame:
    """``a`` < ``b`` of all rows found (``first``, ``vector``) whose cosine is ``least`` or more."""
    coded = checkpointed(with_code(classes.select("first", "vector"), "vector", bits))
    chunks = [c for c in _chunks(bits, CHUNKS) if c]
    masks = [_long(c) for c in chunks]
    code = F.col("code")

    def keys(flips: list[list[int]]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(t).alias("t"), code.bitwiseAND(F.lit(m)).bitwiseXOR(F.lit(f)).alias("key")) for t, m in enumerate(masks) for f in flips[t]]))

    home = coded.select(F.col("first").alias("a"), code.alias("ca"), keys([[0]] * len(masks)).alias("k")).select("a", "ca", "k.*")
    asks = coded.select(F.col("first").alias("b"), code.alias("cb"), keys([[0, *(_long([i]) for i in c)] for c in chunks]).alias("k")).select("b", "cb", "k.*")
    differ = F.col("ca").bitwiseXOR(F.col("cb"))
    # A pair that meets in several tables counts in the first.
    met_before = F.lit(False)
    for t, m in enumerate(masks[:-1]):
        met_before = met_before | ((F.col("t") > t) & (F.bit_count(differ.bitwiseAND(F.lit(m))) <= 1))
    pairs = home.join(asks, ["t", "key"]).where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= bits // 4) & ~met_before).select("a", "b")
    x, y = (coded.select(F.col("first").alias(n), F.col("vector").alias(f"v{n}")) for n in "ab")
    return pairs.join(x, "a").join(y, "b").where(cosine(F.col("va"), F.col("vb")) >= least).select("a", "b")


def group_similar_vectors(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The id, ``n_links``, ``component_id`` (smallest id reachable) and ``kept`` (is it the smallest) of every row.

    Rows link if the cosine of their vectors is ``least`` or more. Vectors
    without a direction (null, zero, or a component null or not finite) link
    with nothing. Rows without an id link, but never name a group.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.when(usable(F.col(vector_column)), F.col(vector_column)).alias("vector"))
    classes = checkpointed(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("first is not null"))
    pairs = checkpointed(similar_pairs(classes, least))
    both = pairs.union(pairs.select("b", "a"))
    others = both.join(classes.select(F.col("first").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    groups = connected_components(pairs)
    placed = (
        classes.join(others.withColumnRenamed("a", "first"), "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    out = rows.join(placed, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return group_similar_vectors(table(spark, folder, "embeddings"))
