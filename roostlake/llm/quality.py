"""Document quality by the vote of the most similar labelled documents."""

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters fall into 64 classes, so a pair of neighbours is one of 4096 terms.
CLASSES = 64


def _classes() -> np.ndarray:
    """Class of each UTF-8 byte: small letters and ASCII signs by themselves, the rest in groups."""
    table = np.full(256, CLASSES - 1, np.uint16)  # bytes of characters beyond ASCII
    single = b" \n\t" + bytes(range(ord("a"), ord("z") + 1)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    for place, byte in enumerate(single):
        table[byte] = place
    table[ord("A"):ord("Z") + 1] = len(single)
    table[ord("0"):ord("9") + 1] = len(single) + 1
    return table


def term_counts(text: str | None, classes: np.ndarray = _classes()) -> np.ndarray:
    """Terms of a whole text: each pair of neighbouring character classes, and at the end words said twice in a row."""
    places = classes[np.frombuffer((text or "").encode(), np.uint8)]
    counts = np.bincount(places[:-1] * CLASSES + places[1:], minlength=CLASSES * CLASSES + 1)
    words = (text or "").split()
    counts[-1] = sum(map(eq, words, words[1:])) ** 2
    return counts


def _packed(counts: np.ndarray) -> bytes:
    """The places of the terms that occur, and how often they do."""
    places = np.flatnonzero(counts)
    return np.stack([places, counts[places]]).astype(np.float32).tobytes()


class NeighbourVote:
    """Labelled documents as latent-semantic vectors, and the vote of the nearest.

    ``weights`` are inverse document frequencies, ``axes`` the strongest singular directions of
    the labelled documents' weighted terms.  ``counts`` has a row of term counts per labelled document.
    """

    def __init__(self, counts: np.ndarray, labels: np.ndarray, size: int = 48, voters: int = 25):
        counts = np.asarray(counts, np.float32)
        self.weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
        terms = self._terms(counts)
        # Orthogonal iteration: the leading directions without a matrix of all pairs of terms.
        axes = np.random.default_rng(7).standard_normal((terms.shape[1], size)).astype(np.float32)
        for _ in range(12):
            axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
        self.axes = np.ascontiguousarray(axes, np.float32)
        self.known = self._units(terms @ self.axes)
        self.labels = labels.astype(np.float32)
        self.prior, self.voters = float(labels.mean()), min(voters, len(counts))

    @staticmethod
    def _counts(texts: list[str | None]) -> np.ndarray:
        counts = np.empty((len(texts), CLASSES * CLASSES + 1), np.float32)
        for row, text in enumerate(texts):
            counts[row] = term_counts(text)
        return counts

    def _terms(self, counts: np.ndarray) -> np.ndarray:
        """Weighted terms as unit vectors, in place of the counts."""
        np.log1p(counts, out=counts)
        counts *= self.weights
        counts /= np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-9)[:, None]
        return counts

    @staticmethod
    def _units(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """Share of the nearest labelled documents' similarity that speaks for label 1."""
        out = []
        for start in range(0, len(texts), block):
            near = self._units(self._terms(self._counts(texts[start:start + block])) @ self.axes) @ self.known.T
            best = np.argpartition(-near, self.voters - 1, axis=1)[:, :self.voters]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8
            total = weight.sum(1)
            vote = (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-9)
            out.append(np.where(total > 1e-9, vote, self.prior))
        return np.concatenate(out).astype(np.float64) if out else np.empty(0)


def fit_vote(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, doc_id: str = "doc_id",
             text: str = "text", label: str = "quality") -> NeighbourVote | None:
    """Take at most ``sample_rows`` labelled documents, spread evenly by a hash of their id, as voters.

    The bound keeps the broadcast vectors near one megabyte whatever the corpus holds.  Terms are counted
    where the texts are, so what reaches the driver does not grow with their length.  Rows with a
    null id, label or text are passed over; without any usable row the result is None.
    """
    @F.arrow_udf("binary")
    def used_terms(texts: pa.Array) -> pa.Array:
        return pa.array([_packed(term_counts(text)) for text in texts.to_pylist()], pa.binary())

    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(doc_id, F.col(label).alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(sample_rows))
    rows = (docs.select(doc_id, F.col(text).alias("_text")).where("_text IS NOT NULL")
            .join(F.broadcast(chosen), doc_id).select(used_terms("_text").alias("_terms"), "_label").collect())
    if not rows:
        return None
    counts = np.zeros((len(rows), CLASSES * CLASSES + 1), np.float32)
    for row, found in zip(counts, rows):
        places, times = np.frombuffer(found["_terms"], np.float32).reshape(2, -1)
        row[places.astype(int)] = times
    return NeighbourVote(counts, np.array([r["_label"] for r in rows], float))


def with_quality(docs: DataFrame, vote: NeighbourVote | None, text: str = "text", out: str = "score") -> DataFrame:
    """Add each whole text's quality between 0 and 1 (a higher one speaks for label 1).

    Every document is compared with all voters, in blocks, by exact cosine.  Null and empty texts
    are like no voter and get the voters' mean label; without voters every score is 0.5.
    """
    if vote is None:
        return docs.withColumn(out, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(vote)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return docs.withColumn(out, score(F.col(text)))
