"""Group vectors around centroids, skipping most comparisons through remembered bounds.

Each vector remembers its nearest centroid with an upper bound of its distance, and
the second nearest with a lower bound for all centroids but the nearest.  When the
centroids have moved, the bounds move with them; while they don't touch, the nearest
centroid is still the same.  Otherwise the search starts from whichever of the two
is closer now, ``c``, and goes through the neighbours of ``c`` by their distance from
it.  A centroid that could still be among the two nearest lies no further from ``c``
than the vector's distances to ``c`` and to the second nearest together, and each
better one that is found makes that ball smaller.  Bounds are floating-point numbers
with a margin for rounding; the distances that decide are exact integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanroom.llm.integer_vectors import as_matrix, integers, is_whole
from cleanroom.session import scratch_dir

#: Relative room for rounding in bounds.
MARGIN = 1e-9
FAR = np.iinfo(np.int64).max

STATE = "vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gap = vectors - centroid
    return np.einsum("ij,ij->i", gap, gap)


class Neighbours:
    """The centroids, and for each of them the others by distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = np.sqrt(np.stack([squared(centroids, c) for c in centroids]).astype(np.float64))
        away = self.apart.copy()
        np.fill_diagonal(away, -1)
        self.ranked = np.argsort(away, axis=1, kind="stable")[:, 1:]
        #: Vectors closer to a centroid than this are closer to it than to any other.
        self.half_gap = np.array([away[i, n[0]] / 2 if len(n) else np.inf for i, n in enumerate(self.ranked)]) * (1 - MARGIN)

    def search(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each vector: its nearest centroid (the smallest number of equal ones), a second nearest, and both squared distances.

        ``nearest`` and ``second`` are two different centroids to start with; with one
        centroid only, the second is -1.
        """
        near, next_ = self._distances(vectors, nearest), self._distances(vectors, second)
        swap = (next_ < near) | (next_ == near) & (second < nearest) & (second >= 0)
        nearest, second = np.where(swap, second, nearest), np.where(swap, nearest, second)
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        start = nearest.copy()
        for centre in np.unique(start):
            rows = np.flatnonzero(start == centre)
            reach = np.sqrt(near[rows].astype(np.float64))
            for other in self.ranked[centre]:
                ball = (reach + np.sqrt(next_[rows].astype(np.float64))) * (1 + MARGIN)
                inside = self.apart[centre, other] <= ball
                rows, reach = rows[inside], reach[inside]
                if not len(rows):
                    break
                new = rows[second[rows] != other]
                found = squared(vectors[new], self.centroids[other])
                first = (found < near[new]) | (found == near[new]) & (other < nearest[new])
                better = new[first]
                second[better], next_[better] = nearest[better], near[better]
                nearest[better], near[better] = other, found[first]
                between = ~first & (found < next_[new])
                second[new[between]], next_[new[between]] = other, found[between]
        return nearest, second, near, next_

    def _distances(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        out = squared(vectors, self.centroids[chosen])
        out[chosen < 0] = FAR
        return out


def _assign(states: DataFrame, centroids: np.ndarray, before: np.ndarray | None, dimensions: int, last: bool) -> DataFrame:
    """The states of all vectors for ``centroids``, from their states for the centroids ``before``.

    Distances that weren't needed are only made up for in the ``last`` round.
    """
    moves = None if before is None else np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(np.float64)) * (1 + MARGIN)
    # All centroids but the nearest have come closer by the greatest of their moves at most.
    most = None if before is None else np.array([np.delete(moves, i).max(initial=0) for i in range(len(moves))])

    def assign(batches):
        known = Neighbours(centroids)
        for batch in batches:
            vectors = as_matrix(batch.column(1), dimensions)
            nearest, second, upper, lower, distance = (c.to_numpy(zero_copy_only=False).copy() for c in batch.columns[2:])
            unsure = np.arange(len(vectors))
            if moves is not None:
                upper, lower = upper + moves[nearest], lower * (1 - MARGIN) - most[nearest]
                enough = np.maximum(lower, known.half_gap[nearest])
                close = upper < enough
                measured = np.arange(len(vectors)) if last else np.flatnonzero(~close)
                distance[measured] = squared(vectors[measured], centroids[nearest[measured]])
                upper[measured] = np.sqrt(distance[measured].astype(np.float64)) * (1 + MARGIN)
                unsure = np.flatnonzero(~close & (upper >= enough))
            if len(unsure):
                nearest[unsure], second[unsure], distance[unsure], next_ = known.search(vectors[unsure], nearest[unsure], second[unsure])
                upper[unsure] = np.sqrt(distance[unsure].astype(np.float64)) * (1 + MARGIN)
                lower[unsure] = np.sqrt(next_.astype(np.float64)) * (1 - MARGIN)
            columns = [pa.array(x, t) for x, t in zip((nearest, second, upper, lower, distance), (pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), *columns], names=["vec_id", "vector", "cluster", "second", "upper", "lower", "distance"])

    return states.mapInArrow(assign, STATE)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every whole vector of ``vectors`` (``vec_id, embedding``), and the centroids.

    A component ``x`` counts as the integer ``floor(scale * x)``, and distances are
    squared.  The centroids start as the vectors whose ids have the smallest digests,
    and become the mean, rounded down, of their vectors ``rounds`` times; one without
    vectors stays.

    Rows without a vector, with null or non-finite components, or with another number
    of them than ``dimensions`` are dropped.  Rows with components too large for exact
    distances keep a null cluster and distance.  Null ids start no cluster while
    others are left; repeated rows count each.  With fewer vectors than ``clusters``
    there are as many centroids as vectors.
    """
    folder = scratch_dir(spark, "clusters")
    whole = vectors.where(is_whole(F.col("embedding")) & (F.size("embedding") == dimensions))
    start = [F.lit(x).cast(t).alias(n) for n, x, t in (("cluster", 0, "int"), ("second", 1, "int"), ("upper", 0, "double"), ("lower", 0, "double"), ("distance", 0, "long"))]
    whole.select(F.col("vec_id").cast("long"), integers(F.col("embedding"), scale, dimensions).alias("vector"), *start).write.parquet(f"{folder}/round-0")
    whole = spark.read.parquet(f"{folder}/round-0")
    states = whole.where("vector IS NOT NULL")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = states.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids, before = np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions), None
    if len(first) == 1:
        states = states.withColumn("second", F.lit(-1))
    for number in range(1, rounds + 2 if first else 1):
        path = f"{folder}/round-{number}"
        _assign(states, centroids, before, dimensions, last=number > rounds).write.parquet(path)
        states, before = spark.read.parquet(path), centroids
        if number <= rounds:
            sums = states.groupBy("cluster").agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(dimensions))).collect()
            centroids = centroids.copy()
            for cluster, members, *total in sums:  # at most one row per centroid
                centroids[cluster] = [x // members for x in total]
    out_of_range = whole.where("vector IS NULL").select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    return states.select("vec_id", "cluster", "distance").unionAll(out_of_range), centroids


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with the summed distances of the cluster and of all, and a digest of the centroid."""
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    sums = {row.cluster: row.total for row in found.where("cluster IS NOT NULL").groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    centres = spark.createDataFrame([(i, sums.get(i, 0), digest) for i, digest in enumerate(digests)], "cluster int, cluster_inertia long, centroid_sha256 string")
    return found.join(F.broadcast(centres), "cluster", "left").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256"
    )
