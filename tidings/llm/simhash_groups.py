"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Fingerprints within ``radius`` bits are linked and documents are
grouped by the links' components.

Covering masks: every bit position gets one of the ``radius + 1`` bit codes
in turn, and for each non-zero ``v`` of that many bits there is a table keyed
by the positions whose code has odd overlap with ``v``. Up to ``radius``
differing positions span fewer dimensions than the code has, so some ``v`` is
orthogonal to all of them: in that table the two fingerprints have equal keys.
Any pair within the radius therefore meets in a table, with certainty.

Texts with equal fingerprints are merged first, so copies cost one row each.
Buckets are not expanded into pairs. The fingerprints of a bucket can differ
only at the positions that its table leaves out; each writes down itself and
every point one such position away, and two of them are within two bits
exactly if they write down a common point. So few fingerprints can write down
the same point that a bucket of any size is spread over many small groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.llm.common import ROW, batch_function, checkpointed, connected_components, keeps_columns, numbered, table

SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 without any word.

    A-Z are lower-cased, words are split at ASCII white space, shingles are
    ``words`` words joined by one space (a shorter text is one shingle).
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, n = b" ".join(found), max(1, len(found) - words + 1)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts, stops = (ends - lengths)[:n].tolist(), ends[len(found) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view(np.int64)[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks of which one misses any ``radius`` positions."""
    size = 1 << (radius + 1)
    codes = [1 + i % (size - 1) for i in range(bits)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def link_fingerprints(prints: DataFrame, column: str, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``radius`` (0 to 2) bits."""
    if not 0 <= radius <= 2:
        raise ValueError("radius must be 0 to 2 bits")
    distinct = prints.select(F.col(column).alias("f")).distinct()
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("f").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)])
    keyed = distinct.select("f", F.explode(keys).alias("k")).select("f", "k.t", "k.key")
    shared = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").select("t", "key")
    flips = F.array(*[F.array(*[F.lit(_signed(x)) for x in (0, *(1 << i for i in range(64) if not m >> i & 1))]) for m in masks])
    points = keyed.join(shared, ["t", "key"]).select("t", "f", F.explode(F.get(flips, F.col("t"))).alias("e"))
    near = points.groupBy("t", F.col("f").bitwiseXOR(F.col("e")).alias("point")).agg(F.collect_set("f").alias("fs")).where(F.size("fs") > 1)
    if radius == 1:  # members are one bit from the point, but may be two bits from each other
        near = near.where(F.array_contains("fs", F.col("point")))
    return near.select(("point" if radius == 1 else F.array_min("fs").alias("a")), F.explode("fs").alias("b")).toDF("a", "b").where("a <> b").distinct()


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group.

    A null text has no words, and all texts without words are copies of each
    other. Rows without an id are grouped too, but never name a group unless
    no member has an id (then null). An empty table gives an empty result.
    """

    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    ids = docs.select(F.col(id_column).alias("id"), batch_function(prints_of, "long")(F.col(text_column)).alias("f"))
    prints = checkpointed(ids)
    classes = checkpointed(prints.groupBy("f").agg(F.min("id").alias("first")))
    groups = connected_components(link_fingerprints(classes, "f", radius))
    placed = classes.join(groups.withColumnRenamed("node", "f"), "f", "left").select("f", "first", F.coalesce("component", "f").alias("root"))
    roots = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(roots, "root").select("f", "component_id")
    return prints.join(named, "f").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: shingles of three words, two bits."""
    return group_near_duplicates(table(spark, folder, "documents"))


@keeps_columns
def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; ``docs`` must be a stored table."""
    rows = numbered(docs)
    kept = group_near_duplicates(rows, ROW, "text", words, radius).where(F.col(ROW) == F.col("component_id")).select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
