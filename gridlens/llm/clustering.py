"""Cluster embedding vectors around centroids, with exact integer arithmetic.

Every vector keeps its dot products with all centroids in a table. After a round
only the components of a centroid that changed are multiplied again and added to
them, and the nearest centroid follows from the products alone. Centroids are
few and short, so they are held in one place; vectors never leave their table.
Each round writes a new table and deletes the one before, so a lost executor
costs at most the tasks of one round.

Components count in steps of 1/1024, rounded down, so results don't depend on
the order of sums. Defined cases: vectors that are null, of another length, or
have null or non-finite components are left out; with fewer vectors than
clusters there are fewer clusters; equal vectors fall into the same cluster; a
component of 2^17 or more in size is an error, as squared distances would
overflow; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables

CLUSTERS, ROUNDS, COMPONENTS = 8, 10, 64
STEPS = 1024
LIMIT = 1 << 27
STATE = "vec_id bigint, vector array<int>, products array<bigint>, cluster int, distance bigint"


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, vector) of the usable vectors, in whole steps."""
    steps = lambda x: F.floor(x.cast("double") * STEPS)
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return embeddings.where(F.size("embedding") == components).where(F.forall("embedding", usable)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.when(
            F.abs(x.cast("double") * STEPS) < LIMIT, steps(x).cast("int")).otherwise(
            F.raise_error(F.lit("a vector has components too large for exact distances")).cast("int"))).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with ``seed``."""
    rows = vectors.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256), "vector").limit(
        clusters).select("vector").collect()
    return np.array([r["vector"] for r in rows], "i8")


def moved_products(change: np.ndarray, centroids: np.ndarray):
    """A task function that adds to the dot products what the ``change`` of the centroids adds, and assigns anew."""
    changed = [np.flatnonzero(row) for row in change]
    sizes = (centroids * centroids).sum(axis=1)

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1).astype("i8")
            products = batch["products"].flatten().to_numpy().reshape(len(batch), -1).copy()
            for k, parts in enumerate(changed):
                if len(parts):
                    products[:, k] += vectors[:, parts] @ change[k, parts]
            apart = sizes - 2 * products
            cluster = apart.argmin(axis=1)  # the first of equally near ones
            distance = apart[np.arange(len(batch)), cluster] + (vectors * vectors).sum(axis=1)
            width = np.arange(len(batch) + 1, dtype="i4") * len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(pa.array(width), pa.array(products.ravel())),
                 pa.array(cluster.astype("i4")), pa.array(distance)], names=["vec_id", "vector", "products", "cluster", "distance"])

    return updated


def cluster_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    means = centroids.copy()
    sums = [F.sum(F.get("vector", F.lit(k))).alias(f"s{k}") for k in range(centroids.shape[1])]
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        means[cluster] = [total // count for total in totals]
    return means


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector with its ``cluster`` and squared ``distance``, and the final centroids (both in steps)."""
    scratch = tables.Scratch(embeddings.sparkSession, "clusters")
    vectors = scratch.keep(whole_vectors(embeddings, components))
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    before = vectors.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    state = scratch.keep(before.mapInArrow(moved_products(centroids, centroids), STATE))
    scratch.discard(vectors)
    for _ in range(rounds):
        means = cluster_means(state, centroids)
        if (means == centroids).all():
            break  # every further round would end the same
        old, state = state, scratch.keep(state.select("vec_id", "vector", "products").mapInArrow(
            moved_products(means - centroids, means), STATE))
        scratch.discard(old)
        centroids = means
    return state.select("vec_id", "vector", "cluster", "distance"), centroids


def centroid_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every landed vector with the inertia of the cluster and of all, and the hash of its centroid."""
    placed, centroids = cluster_vectors(tables.read(spark, data_dir, "embeddings"))
    sums = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for k in sorted(sums)]
    report = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per cluster, so it is small enough to send to every task.
    return placed.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
