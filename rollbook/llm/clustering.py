"""Clustering of vectors around centroids, in whole numbers and so the same on every run.

Each vector's distances to a few fixed pivots are worked out once. By Ptolemy's inequality
two pivots give a lower bound of its distance to any centroid; only centroids whose bound
does not exceed the best distance found so far are compared with the vector itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import read_documents, saved

#: Share of the compared products by which a bound is lowered; far above the rounding of doubles.
ROUNDING = 1e-12


def squared(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one vector."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Centroids:
    """The centroids of one round, with their distances to the pivots."""

    places: np.ndarray
    pivots: np.ndarray

    def __post_init__(self) -> None:
        self.to_pivots = pivot_distances(self.places, self.pivots)
        between = pivot_distances(self.pivots, self.pivots)
        self.pairs = [(p, q, between[p, q]) for p, q in combinations(range(len(self.pivots)), 2) if between[p, q] > 0]

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each vector and centroid a number that their squared distance surely reaches."""
        least = np.zeros((len(to_pivots), len(self.places)))
        for p, q, apart in self.pairs:
            one = to_pivots[:, p, None] * self.to_pivots[None, :, q]
            other = to_pivots[:, q, None] * self.to_pivots[None, :, p]
            np.maximum(least, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=least)
        return least**2 * (1 - ROUNDING)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of several, and the squared distance."""
        least = self.bounds(to_pivots)
        cluster = least.argmin(axis=1)
        apart = vectors - self.places[cluster]
        distance = np.einsum("ij,ij->i", apart, apart)
        for number, place in enumerate(self.places):
            open_ = np.flatnonzero((least[:, number] <= distance) & (cluster != number))
            found = squared(vectors[open_], place)
            better = (found < distance[open_]) | ((found == distance[open_]) & (number < cluster[open_]))
            cluster[open_[better]], distance[open_[better]] = number, found[better]
        return cluster, distance


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(vectors, pivot) for pivot in pivots], axis=1).astype(float))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dims: int = 64,
    scale: int = 1024,
    seed: int = 3,
    n_pivots: int = 4,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """The cluster of each vector, and the final centroids.

    Components are scaled and rounded down to whole numbers, and so are the means that
    become centroids after each of ``rounds`` rounds; an empty cluster keeps its centroid.
    The first centroids are the ``k`` vectors whose ids, after ``seed`` and a colon, have
    the smallest SHA-256; the first ``n_pivots`` of them are the pivots. Rows are ``id``,
    ``cluster`` and ``distance`` (squared).

    A vector takes part if it has ``dims`` components, none null or without a finite value,
    and small enough that squared distances fit a long (185,000 for 64 components at a scale
    of 1024). Repeated rows each count; rows without an id start no cluster before those with
    one. Fewer than ``k`` vectors make fewer clusters, an empty table gives no rows and no
    centroids. Other columns are not read.
    """
    most = math.isqrt((2**63 - 1) // dims) // (2 * scale) - 1
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= most))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable_rows = vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable_rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    places = [list(row["vector"]) for row in first]
    if not places:
        return usable_rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    pivots = np.array(places[:n_pivots], np.int64)

    def add_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(matrix(batch.column(1), dims), pivots)
            column = pa.FixedSizeListArray.from_arrays(pa.array(distances.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["id", "vector", "to_pivots"])

    id_type = usable_rows.schema["id"].dataType.simpleString()
    points = saved(usable_rows.mapInArrow(add_pivots, f"id {id_type}, vector array<bigint>, to_pivots array<double>"), "cluster_points")
    for _ in range(rounds):
        places = moved(points, places, pivots)
    return points.mapInArrow(assigned(places, pivots), f"id {id_type}, cluster int, distance bigint"), places


def moved(points: DataFrame, places: list[list[int]], pivots: np.ndarray) -> list[list[int]]:
    """The centroids after one round; a task sends one row of sums for each of its clusters."""
    dims = len(places[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(np.array(places, np.int64), pivots)
        counts, totals = np.zeros(len(places), np.int64), np.zeros((len(places), dims), np.int64)
        for batch in batches:
            vectors = matrix(batch.column(0), dims)
            cluster, _ = centroids.nearest(vectors, matrix(batch.column(1), len(pivots)))
            counts += np.bincount(cluster, minlength=len(places))
            for number in range(len(places)):
                totals[number] += vectors[cluster == number].sum(axis=0)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": found, "n": counts[found], "sums": totals[found].tolist()}, pa.schema([("cluster", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = points.select("vector", "to_pivots").mapInArrow(sums, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dims)))
    new = {row[0]: [int(total) // row[1] for total in row[2:]] for row in totals.collect()}
    return [new.get(number, place) for number, place in enumerate(places)]


def assigned(places: list[list[int]], pivots: np.ndarray) -> Callable:
    """A function for batches of points that gives each point's cluster."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(np.array(places, np.int64), pivots)
        for batch in batches:
            cluster, distance = centroids.nearest(matrix(batch.column(1), len(places[0])), matrix(batch.column(2), len(pivots)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


def cluster_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector of ``embeddings`` with its cluster, and what the cluster adds up to."""
    rows, places = cluster_vectors(read_documents(spark, tables, "embeddings"))
    rows = saved(rows, "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    stats = [(number, own, total, ",".join(map(str, places[number]))) for number, own in inertia.items()]
    clusters = spark.createDataFrame(stats, "cluster int, cluster_inertia bigint, inertia bigint, components string")
    # One row per cluster.
    return rows.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
