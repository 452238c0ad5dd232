"""Nearest neighbours by collision counting on single projections.

Each vector is projected on many random directions, and each direction keeps
its values as one sorted array. A query opens a window around its own value
in every array and counts how often each vector falls inside. Vectors with
enough collisions are compared exactly. Windows widen step by step (virtual
rehashing, with no new hash values) until the nearest vectors found are so
near that, at this width, closer ones would have collided often enough.

Vectors are dealt into blocks with sorted arrays of their own, and every
query visits every block. The number of blocks grows as the root of the
number of vectors, so neither the blocks nor the copies of the queries get
out of hand. A task holds one block and one batch of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidings.llm.common import map_frames, table
from tidings.llm.vectors import usable

DIRECTIONS = 128
#: Share of the arrays in which a vector must collide to be compared.
THRESHOLD = 0.5
#: Half a window's width over the distance up to which it is relied upon: such vectors collide in 58 % of the arrays on average.
REACH = 0.8
STEP = 1.25


class Block:
    """Sorted projections of some vectors of one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        dim, random = vectors.shape[1], np.random.default_rng(7)
        bases = [np.linalg.qr(random.normal(size=(dim, dim)))[0] for _ in range(-(-DIRECTIONS // dim))]
        self.directions = np.concatenate(bases, axis=1)[:, :DIRECTIONS] * math.sqrt(dim)
        values = ((self.vectors / self.norms[:, None]) @ self.directions).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` nearest found for each query, without its own id."""
        norms = np.sqrt((queries**2).sum(axis=1))
        at = ((queries / norms[:, None]) @ self.directions).T
        found, open_, half = [], np.arange(len(ids)), 0.2 * REACH
        counts = np.zeros((len(ids), len(self.ids)), np.int16)
        low = high = np.stack([np.searchsorted(v, x) for v, x in zip(self.values, at)])
        while len(open_):
            last = half >= 2 * REACH  # no two directions are further apart
            wider = [
                np.stack([np.searchsorted(v, x + w, side=side) for v, x in zip(self.values, at)]) if not last else np.full_like(low, end)
                for w, side, end in ((-half, "left", 0), (half, "right", len(self.ids)))
            ]
            going_on = []
            for q in open_:
                ring = [o[a:b] for o, a, b in zip(self.order, wider[0][:, q], low[:, q])] + [o[a:b] for o, a, b in zip(self.order, high[:, q], wider[1][:, q])]
                counts[q] += np.bincount(np.concatenate(ring), minlength=len(self.ids)).astype(np.int16)
                near = np.flatnonzero((counts[q] >= THRESHOLD * len(self.order)) & (self.ids != ids[q]))
                score = (self.vectors[near] * queries[q]).sum(axis=1) / (self.norms[near] * norms[q])
                best = np.lexsort((self.ids[near], -score))[:k]
                if last or len(best) == k and 2 - 2 * score[best[-1]] <= (half / REACH) ** 2:
                    found.append(pd.DataFrame({"query_id": ids[q], "vec_id": self.ids[near[best]], "score": score[best]}))
                else:
                    going_on.append(q)
            (low, high), open_, half = wider, going_on, half * STEP
        return pd.concat(found)


def _search_blocks(k: int):
    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        key = block = None
        for frame in frames:
            for at, rows in frame.groupby(["block", "dim"], sort=True):
                if at != key:
                    held, key, block = [], at, None
                data, queries = rows[rows["query"] == 0], rows[rows["query"] == 1]
                if len(data):
                    held.append(data)
                if len(queries) and held:
                    if block is None:
                        all_ = pd.concat(held)
                        block, held = Block(all_["id"].to_numpy(), np.stack(all_["vector"]).astype(float)), [all_[:0]]
                    for i in range(0, len(queries), 64):
                        some = queries[i : i + 64]
                        yield block.search(some["id"].to_numpy(), np.stack(some["vector"]).astype(float), k)

    return work


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` vectors of largest cosine found for each query.

    Queries are the rows of ``vectors`` where ``is_query`` holds; candidates
    all rows but those with the query's id. Ties go to the smaller id. Rows
    without an id or a direction (null, zero, or a component null or not
    finite) take no part, and vectors of different dimensions don't meet.
    """
    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.size(vector_column).alias("dim"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    blocks = math.ceil(math.sqrt(rows.count()) / 32) or 1
    data = rows.select("id", "vector", "dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("query"))
    asked = rows.where("asks").select("id", "vector", "dim", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("query"))
    dealt = data.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "dim", "query")
    found = map_frames(dealt, _search_blocks(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
