"""Approximate nearest neighbours by cross-polytope hashing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.session import stage

#: Vectors, and queries, that meet in one task; larger buckets are split into blocks.
BLOCK = 1024


def _rotate(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Pseudo-rotation of a hash table: three rounds of random signs and a fast Hadamard transform."""
    count, size = vectors.shape
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        vectors = vectors * row
        half = 1
        while half < size:
            pairs = vectors.reshape(count, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, size)
            half *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """For each vector, the ``probes`` signed axes nearest to its rotation, nearest first.

    Axis ``i`` is numbered 2 i, its opposite 2 i + 1.
    """
    turned = _rotate(vectors, table, seed)
    near = np.stack([turned, -turned], 2).reshape(len(vectors), -1)
    return np.argsort(-near, axis=1, kind="stable")[:, :probes]


def _padded_units(column: pd.Series) -> np.ndarray:
    """Unit vectors, padded with zeros to a power of two."""
    rows = np.stack(column.to_numpy()).astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    return np.pad(rows, ((0, 0), (0, size - rows.shape[1])))


def _cells(tables: int, probes: int, seed: int):
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        units = _padded_units(vectors)
        return pd.Series(list(np.concatenate(
            [nearest_axes(units, t, probes, seed) + t * 2 * units.shape[1] for t in range(tables)], 1).astype(np.int32)))

    return cells


def _best(k: int):
    """Exact scores of a block of queries against a block of vectors, the best ``k`` of each query."""

    def best(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            asked, known = np.stack(queries["vector"]).astype(float), np.stack(vectors["vector"]).astype(float)
            ids = vectors["id"].to_numpy()
            rough = asked @ known.T
            for row, (query, vector) in enumerate(zip(queries["id"].to_numpy(), asked)):
                scores = rough[row]
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                # A matrix product may round equal vectors differently: near the limit, all are scored again one by one.
                close = np.flatnonzero((scores >= least - 1e-6 * (1 + abs(least)) if np.isfinite(least) else scores > -np.inf))
                exact = (known[close] * vector).sum(axis=1)
                order = np.lexsort((ids[close], -exact))[:k]
                out["query_id"].append(np.full(len(order), query))
                out["vec_id"].append(ids[close][order])
                out["score"].append(exact[order])
        return pd.DataFrame({name: np.concatenate(parts) if parts else np.empty(0) for name, parts in out.items()})

    return best


def _ranked(known: DataFrame, asked: DataFrame, k: int, tables: int, probes: int, seed: int) -> DataFrame:
    """The best ``k`` of the vectors that each query finds under its ``probes`` nearest axes of each table."""
    cells = known.withColumn("cell", F.explode(_cells(tables, 1, seed)("vector")))
    probed = asked.withColumn("cell", F.explode(_cells(tables, probes, seed)("vector")))

    # One small row for each bucket: tables x twice the padded length of a vector.
    blocks = (cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
              .join(probed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_parts")), "cell"))
    blocks = F.broadcast(blocks)

    def part(of: str):
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    cells = (cells.join(blocks, "cell")
             .select("cell", part("parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"), "id", "vector"))
    probed = (probed.join(blocks, "cell")
              .select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), part("query_parts").alias("query_part"), "id", "vector"))
    keys = ["cell", "part", "query_part"]
    found = (probed.groupBy(*keys).cogroup(cells.groupBy(*keys))
             .applyInPandas(_best(k), "query_id long, vec_id long, score double"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 12, probes: int = 12,
            seed: int = 7, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query vector.

    Both tables hold ids and unit vectors.  Each of ``tables`` hash tables turns the vectors by its
    own pseudo-rotation and files every vector under the nearest signed axis.  A query looks under
    its ``probes`` nearest axes in each table, and what it finds there is ranked by the exact
    inner product of the original vectors in double precision.  A query that finds fewer than ``k``
    vectors, as on small tables, looks under all axes of one table instead, and so at every vector.

    Buckets are joined in blocks of at most about ``BLOCK`` vectors and queries, so a vector that
    fills a third of the table is shared out over many tasks; nothing is capped.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller id.  A query
    is never its own neighbour.  Vectors that are null, zero, of another length than most or hold
    null or non-finite components take no part; an id that occurs twice counts once, with its
    larger score.  Without any candidates the result is empty.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
                .where(F.col("id").isNotNull() & good & F.exists("vector", lambda x: x != 0)))

    known, asked = usable(vectors), usable(queries)
    usual = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    known, asked = (df.where(F.size("vector") == size) for df in (known, asked))
    found = stage(_ranked(known, asked, k, tables, probes, seed), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stage(asked.join(full, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    axes = 2 << max(0, size - 1).bit_length()
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(_ranked(known, short, k, 1, axes, seed))
