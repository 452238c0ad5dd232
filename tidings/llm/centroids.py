"""Centroid clustering of vectors with an incremental distance matrix.

Vectors are turned into integers, so that every sum is exact and the result
doesn't depend on how rows are spread over machines. Next to each vector its
dot products with all centroids are stored. After a round only some
components of each centroid have changed, and a changed component alters a dot
product by its change times the vector's component; nothing else is computed
again. A squared distance is then |v|^2 - 2 v.c + |c|^2, and the smallest wins.

Each round stores the table anew and removes the one before. What passes
through the driver is one number per centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidings.llm.common import table
from tidings.session import new_run_folder, ship_by_value

STATE = "id {id}, vector array<bigint>, dots array<bigint>, cluster int, distance bigint"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _updated(state: DataFrame, before: np.ndarray, after: np.ndarray, schema: str) -> DataFrame:
    """``state`` with the dot products, nearest centroids and distances for the centroids ``after``."""
    changes = after - before
    squares = (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, dots = _matrix(batch["vector"], after.shape[1]), _matrix(batch["dots"], len(after)).copy()
            for k, change in enumerate(changes):
                moved = np.flatnonzero(change)
                if len(moved):
                    dots[:, k] += vectors[:, moved] @ change[moved]
            apart = squares - 2 * dots
            cluster = apart.argmin(axis=1)  # the first of equals
            distance = apart[np.arange(len(apart)), cluster] + (vectors * vectors).sum(axis=1)
            columns = [batch["id"], batch["vector"], _lists(dots), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "dots", "cluster", "distance"])

    ship_by_value(update)
    return state.mapInArrow(update, schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has moved to the floor of its vectors' mean; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            if not len(cluster):
                continue
            order = cluster.argsort(kind="stable")
            there, starts = np.unique(cluster[order], return_index=True)
            sums[there] += np.add.reduceat(_matrix(batch["vector"], centroids.shape[1])[order], starts)
            sizes += np.bincount(cluster, minlength=len(sizes))
        full = np.flatnonzero(sizes)
        rows = [pa.array(full.astype(np.int32)), pa.array(sizes[full]), _lists(sums[full])]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "size", "sums"])

    ship_by_value(add)
    parts = state.select("cluster", "vector").mapInArrow(add, "cluster int, size bigint, sums array<bigint>")
    totals = parts.select("cluster", "size", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(F.sum("size").alias("size"), F.sum("part").alias("total"))
    new = centroids.copy()
    for row in totals.toLocalIterator():  # one row per centroid and component
        new[row.cluster, row.at] = row.total // row["size"]
    return new


def _remove(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 0,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every vector with ``dimensions`` components, all of them finite; other rows are left out.

    Components are floor(``scale`` * x). The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``, fewer if the table holds fewer.
    Returns the id, ``cluster``, ``distance`` (squared), its sums
    ``cluster_inertia`` and ``inertia``, and ``centroid_sha256`` of the final
    centroid's components in decimal, joined by commas. Rows without an id, or
    with the id of another, are clustered like any other. An empty table gives
    an empty result. Components so large that a squared distance could pass 64
    bits are refused with a ``ValueError``.
    """
    spark, vector = vectors.sparkSession, F.col(f"`{vector_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector) == dimensions) & finite).select(
        F.col(f"`{id_column}`").alias("id"), F.transform(vector, lambda x: x.cast("double") * scale).alias("scaled")
    )
    largest = kept.agg(F.max(F.array_max(F.transform("scaled", F.abs)))).first()[0] or 0.0
    if 4 * dimensions * (largest + 1) ** 2 >= 2**63:
        raise ValueError(f"components of up to {largest / scale} are too large for exact 64-bit distances")
    whole = kept.select("id", F.transform("scaled", lambda x: F.floor(x)).alias("vector"))
    chosen = whole.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), "vector").limit(clusters)
    centroids = np.array([row.vector for row in chosen.collect()], np.int64).reshape(-1, dimensions)
    before = np.zeros_like(centroids)

    schema, folder = STATE.format(id=dict(whole.dtypes)["id"]), new_run_folder(spark, "centroids")
    state = whole.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    for i in range(rounds + 1):
        _updated(state, before, centroids, schema).write.parquet(f"{folder}/{i}")
        state = spark.read.parquet(f"{folder}/{i}")
        if i:
            _remove(spark, f"{folder}/{i - 1}")
        if i < rounds:
            before, centroids = centroids, _moved(state, centroids)

    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()]
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.join(F.broadcast(named), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, after five rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"), clusters=40, rounds=5, dimensions=64, seed=2)
