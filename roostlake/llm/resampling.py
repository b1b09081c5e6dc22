"""Importance resampling: draw the documents that look most like a target collection."""

from collections.abc import Iterator
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostlake.llm.words import word_blocks
from roostlake.session import discard, stage

#: Keys of which one median is taken at a time (16 MB), and keys that are few enough to sort at once.
BLOCK_KEYS, FEW_KEYS = 1 << 20, 4096


# ---------------------------------------------------------------- weights


def feature_buckets(text: bytes | None, buckets: int, longest: int = 1) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words of a text, repeats included."""
    tail: list[bytes] = []
    for words in word_blocks(text):
        words = tail + words
        for size in range(1, longest + 1):
            # Runs that end within the tail were taken with the block before.
            first = max(0, len(tail) - size + 1)
            runs = words[first:] if size == 1 else map(b" ".join, zip(*(words[first + i:] for i in range(size))))
            yield np.fromiter(map(crc32, runs), np.int64) % buckets
        tail = words[len(words) - longest + 1:] if longest > 1 else []


def _bucket_totals(texts: DataFrame, column: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for found in feature_buckets(text.as_py(), buckets, longest):
                    if len(found) < buckets:
                        np.add.at(totals, found, 1)
                    else:
                        totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = texts.select(F.col(column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down.

    Every bucket counts one feature more than it has, so none has an infinite gain.
    """
    own, other = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * own / ((s + 1) * other))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    @F.arrow_udf("struct<words:long,features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for row, text in enumerate(texts.cast(pa.binary())):
            for turn, found in enumerate(feature_buckets(text.as_py(), len(gains), longest)):
                features[row] += len(found)
                weights[row] += gains[found].sum()
                words[row] += 0 if turn % longest else len(found)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["words", "features", "weight"])

    return weigh


# ---------------------------------------------------------------- selection


def _middle(order: np.ndarray, ids: np.ndarray) -> tuple[int, int]:
    """The median of keys (order, id), without sorting them."""
    half = len(order) // 2
    value = np.partition(order, half)[half]
    tied = ids[order == value]
    half -= int((order < value).sum())
    return int(value), int(np.partition(tied, half)[half])


def _medians(keys: DataFrame, pivot: tuple[int, int] | None) -> list:
    """For each block of keys and each side of the pivot: how many there are, and their median.

    Rows have ``side`` (-1 below the pivot, 0 equal to it, 1 above), ``n``, ``value`` and ``id``.
    """
    def blocks(batches):
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += len(batch)
            if size >= BLOCK_KEYS:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
        if size:
            yield tuple(map(np.concatenate, zip(*held)))

    def summarise(batches):
        for value, ids in blocks(batches):
            side = np.ones(len(value), np.int8)
            if pivot:
                side = np.where(value == pivot[0], np.sign(ids - pivot[1]), np.sign(value - pivot[0])).astype(np.int8)
            rows = [(s, int((side == s).sum()), *_middle(value[side == s], ids[side == s])) for s in np.unique(side).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], ["side", "n", "value", "id"])

    return keys.mapInArrow(summarise, "side long, n long, value long, id long").collect()


def _weighted_median(rows: list) -> tuple[int, int]:
    rows = sorted((r["value"], r["id"], r["n"]) for r in rows)
    reached = np.cumsum([n for *_, n in rows])
    value, key, _ = rows[int(np.searchsorted(reached, (reached[-1] + 1) // 2))]
    return value, key


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest (from 1) of many keys, which are pairs of a value and an id (long, not null).

    Every round takes the median of each block of the remaining keys.  The pivot is the median of
    these medians, each weighted by the size of its block: at least a quarter of the keys lies on
    either side of it, so each round discards at least a quarter.  The driver sees one median for
    each block until a few thousand keys are left, which it sorts.  Whenever three quarters are
    gone, the rest is written anew, so all rounds together read little more than the first few.
    """
    value, key = keys.columns
    pivot = written = total = None
    while True:
        medians = _medians(keys, pivot)
        below, equal, above = (sum(r["n"] for r in medians if r["side"] == side) for side in (-1, 0, 1))
        if below < n <= below + equal:
            break
        side, left = (-1, below) if n <= below else (1, above)
        if pivot:
            wanted = "{0} {2} {3} OR {0} = {3} AND {1} {2} {4}".format(value, key, "<>"[side > 0], *pivot)
            keys, n = keys.where(wanted), n if side < 0 else n - below - equal
        if left <= FEW_KEYS:
            pivot = tuple(sorted(keys.collect())[n - 1])
            break
        total = total or left
        if 4 * left <= total:
            old, written, total = written, stage(keys, "keys"), left
            keys = written
            discard(*filter(None, [old]))
        pivot = _weighted_median([r for r in medians if r["side"] == side])
    if written is not None:
        discard(written)
    return pivot


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (from 1) by sorting in ranges, so that no task holds more than one range."""
    parts = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = sorted((r["part"], r["count"]) for r in parts.groupBy("part").count().collect())
    before = dict(zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0)))
    start = F.lit([before.get(p, 0) for p in range(max(before, default=0) + 1)])[F.col("part")]
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("rank", (start + place).cast("long")).drop("part")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, buckets: int = 10_000,
             seed: str = "2024", doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw the documents that read most like the target collection, with chance in proportion to their weight.

    A feature is a run of 1 to ``longest_run`` words (letters and digits, lower-cased in ASCII), hashed to a
    bucket.  A bucket's gain is the log ratio of its share in all target texts to that in all
    documents, in thousandths, and a document's weight is the sum over its features.  The score adds
    Gumbel noise that depends on ``seed`` and the id only, so the highest scores are a weighted
    sample without replacement.  ``percent`` of the documents with ``least_words`` words or more are drawn.

    Returns doc_id, n_features, weight, score and rank (1 for the highest score; null if not drawn)
    for every row; equal scores go to the smaller id.  Null and empty texts have no features
    and weight 0.  A document with a null id has no score and is not drawn; repeated rows are each
    taken as a document.
    """
    gains = bucket_gains(_bucket_totals(docs, text, buckets, longest_run), _bucket_totals(target, target_text, buckets, longest_run))
    weighed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), _weigh(gains, longest_run)(F.col(text).cast("string")).alias("w"))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
              .cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stage(weighed.select("doc_id", F.col("w.features").alias("n_features"), "w.weight", (F.col("w.weight") + noise).alias("score"),
                                  ((F.col("w.words") >= least_words) & F.col("doc_id").isNotNull()).alias("eligible")), "scored")
    wanted = scored.where("eligible").count() * percent // 100
    if not wanted:
        return scored.drop("eligible").withColumn("rank", F.lit(None).cast("long"))
    last, last_id = nth_key(scored.where("eligible").select((-F.col("score")).alias("order"), "doc_id"), wanted)
    drawn = F.col("eligible") & ((F.col("score") > -last) | ((F.col("score") == -last) & (F.col("doc_id") <= last_id)))
    winners = _ranked(scored.where(drawn).drop("eligible"), [F.desc("score"), F.asc("doc_id")])
    # More rows than wanted have the last key only if rows are repeated.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return winners.unionByName(scored.where(~drawn).drop("eligible"), allowMissingColumns=True)
