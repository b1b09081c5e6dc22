"""Exact k-means over many vectors, with bounds that spare most distance computations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostlake.session import discard, stage

#: Components become integers in these units; larger ones than the limit would overflow squared distances.
SCALE, LARGEST = 1024, 1 << 27
#: Relative slack of bounds, which are doubles: more than they can ever be off by.
SLACK = 1e-9


class ShallotSearch:
    """Nearest centroids of vectors that remember where they were.

    For each vector, ``near`` is its centroid and ``second`` the next nearest when last looked at;
    ``upper`` bounds the distance to the first, and ``lower`` that to any other.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(2).astype(float))
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # A centroid may have an equal twin; each is put first in its own row.
        for row, near in enumerate(self.order):
            at = int(np.flatnonzero(near == row)[0])
            near[:at + 1] = np.concatenate([[row], near[:at]])
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def _distance(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """Exact squared distances between vectors and the centroids of these numbers."""
        away = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", away, away)

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the four arrays up to date.  Of equally near centroids, the smaller number is taken."""
        if len(self.centroids) == 1:
            upper[:] = np.sqrt(self._distance(vectors, near))
            return
        # No other centroid is nearer than half the way to the closest one.
        safe = np.maximum(lower, self.gaps[near, 1] / 2) * (1 - SLACK)
        rows = np.flatnonzero(upper >= safe)
        best = self._distance(vectors[rows], near[rows])
        upper[rows] = np.sqrt(best) * (1 + SLACK)
        still = upper[rows] >= safe[rows]
        rows, best = rows[still], best[still]
        if not len(rows):
            return
        # The search starts from the closer of the two remembered centroids.
        first, other, next_best = near[rows], second[rows], self._distance(vectors[rows], second[rows])
        swap = (next_best < best) | ((next_best == best) & (other < first))
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        best, next_best = np.where(swap, next_best, best), np.where(swap, best, next_best)
        start, reach = first.copy(), np.sqrt(best)
        alive = np.arange(len(rows))
        for step in range(1, len(self.centroids)):
            # Only within this ball can a centroid be nearer than the second; it shrinks with every find.
            ball = (reach[alive] + np.sqrt(next_best[alive])) * (1 + SLACK)
            alive = alive[self.gaps[start[alive], step] <= ball]
            if not len(alive):
                break
            found = self.order[start[alive], step]
            away = self._distance(vectors[rows[alive]], found)
            wins = (away < best[alive]) | ((away == best[alive]) & (found < first[alive]))
            follows = ~wins & (found != first[alive]) & ((away < next_best[alive]) | ((away == next_best[alive]) & (found < other[alive])))
            at = alive[wins]
            other[at], next_best[at] = first[at], best[at]
            first[at], best[at] = found[wins], away[wins]
            at = alive[follows]
            other[at], next_best[at] = found[follows], away[follows]
        near[rows], second[rows] = first, other
        upper[rows], lower[rows] = np.sqrt(best) * (1 + SLACK), np.sqrt(next_best) * (1 - SLACK)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


_STATE = [("near", pa.int32(), "int"), ("second", pa.int32(), "int"), ("upper", pa.float64(), "double"), ("lower", pa.float64(), "double")]


def _assigned(table: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The table with its state brought up to date after the centroids moved so far."""
    # The farthest move, and the farthest of all others for the centroid that made it.
    order = np.argsort(-moved, kind="stable")
    others = np.full(len(moved), moved[order[0]])
    others[order[0]] = moved[order[1]] if len(moved) > 1 else 0

    def assign(batches):
        search = ShallotSearch(centroids)
        for batch in batches:
            near, second, upper, lower = (batch.column(name).to_numpy(zero_copy_only=False).copy() for name, *_ in _STATE)
            upper, lower = (upper + moved[near]) * (1 + SLACK), (lower - others[near]) * (1 - SLACK)
            search.assign(_matrix(batch.column("x")), near, second, upper, lower)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), *map(pa.array, (near, second, upper, lower))],
                                             ["vec_id", "x", *[name for name, *_ in _STATE]])

    return table.mapInArrow(assign, "vec_id long, x array<int>, " + ", ".join(f"{name} {kind}" for name, _, kind in _STATE))


def _means(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Exact means of the clusters' vectors, rounded down; an empty cluster keeps its centroid."""
    def add(batches):
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            near, vectors = batch.column("near").to_numpy(), _matrix(batch.column("x"))
            for cluster in np.unique(near):
                members = vectors[near == cluster]
                sums[cluster] += members.sum(0)
                sizes[cluster] += len(members)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "size", "total"])

    parts = table.select("near", "x").mapInArrow(add, "cluster long, size long, total array<long>")
    totals = (parts.select("cluster", "size", F.posexplode("total").alias("place", "value"))
              .groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum("value").alias("value")))
    means = centroids.copy()
    for row in totals.collect():
        means[row["cluster"], row["place"]] = row["value"] // row["size"]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: str = "3",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Lloyd's k-means on integer vectors, without approximation.

    Vectors of exactly ``size`` finite components take part, each component as a whole number of
    1/1024, rounded down.  The vectors whose ids hash lowest with ``seed`` are the first centroids.  Each round
    assigns every vector to its nearest centroid and replaces each centroid by the mean of its
    vectors, rounded down.  Distances that decide are whole numbers, so the result does
    not depend on how the table is split.

    A vector keeps its bounds from round to round in a table that each round writes anew, packed to
    small integers, and the one before is removed.  Sums are added up in the tasks; the driver
    only holds centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 for each vector
    that takes part.  Repeated rows are all kept.  With fewer vectors than clusters, there are as many
    clusters as vectors.  A vector with a null id, or with a component of 131072 or more in size,
    whose distances might not fit a long, takes no part.
    """
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * SCALE))
    good = F.forall(F.col(vector_column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * SCALE) < LARGEST))
    kept = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) == size) & good)
    kept = kept.select(F.col(id_column).cast("long").alias("vec_id"), whole.cast("array<int>").alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order, "vec_id", "x").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = np.array([row["x"] for row in first], np.int64)
    moved = np.zeros(len(centroids))
    table = kept.select("*", F.lit(0).alias("near"), F.lit(min(1, len(first) - 1)).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    written = None
    for _ in range(rounds):
        table = stage(_assigned(table, centroids, moved), "clusters")
        if written is not None:
            discard(written)
        written, before = table, centroids
        centroids = _means(table, centroids)
        moved = np.sqrt(((centroids - before) ** 2).sum(1).astype(float)) * (1 + SLACK)

    @F.arrow_udf("long")
    def distance(x: pa.Array, near: pa.Array) -> pa.Array:
        return pa.array(((_matrix(x) - centroids[near.to_numpy()]) ** 2).sum(1))

    last = _assigned(table, centroids, moved)
    placed = stage(last.select("vec_id", F.col("near").alias("cluster"), distance("x", "near").alias("distance")), "assigned")
    if written is not None:
        discard(written)
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [F.sha2(F.lit(",".join(map(str, c))).cast("binary"), 256) for c in centroids.tolist()]
    return placed.select("vec_id", "cluster", "distance", F.lit([inertia.get(c, 0) for c in range(len(centroids))])[F.col("cluster")].cast("long").alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.array(*digest)[F.col("cluster")].alias("centroid_sha256"))
