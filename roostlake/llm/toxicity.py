"""Toxicity as a severity between 0 and 3, by cumulative-link ordinal regression."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Highest severity grade.
GRADES = 3

_WORD = re.compile(r"[^\W\d_]+")


def _terms(text: str | None) -> list[str]:
    """All words, and the beginnings of the longer ones, so that endings and compounds also count together."""
    words = _WORD.findall((text or "").lower())
    return words + [word[:5] + "-" for word in words if len(word) > 5]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, penalty: float = 1e-6, steps: int = 3000,
                rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of P(grade <= k) = sigmoid(threshold[k] - features @ weights).

    All thresholds share the weights.  Returns weights and ascending thresholds.
    """
    levels = GRADES
    # Most texts have no telling term: equal rows are fitted once, with their number as weight.
    cases, times = np.unique(np.column_stack([features, grades]), axis=0, return_counts=True)
    features, grades, times = cases[:, :-1], cases[:, -1].astype(int), times / times.sum()
    share = np.clip(np.cumsum(np.bincount(grades, times, levels + 1))[:levels], 1e-4, 1 - 1e-4)
    value = np.concatenate([np.zeros(features.shape[1]), np.log(share / (1 - share))])
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = value[:-levels], np.maximum.accumulate(value[-levels:] + 1e-3 * np.arange(levels))
        below = np.ones((len(grades), levels + 2))
        below[:, 0] = 0
        below[:, 1:-1] = _sigmoid(thresholds - (features @ weights)[:, None])
        high, low = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(high - low, 1e-9)
        slopes = np.zeros((len(grades), levels + 2))
        slopes[rows, grades + 1] = high * (1 - high) / chance
        slopes[rows, grades] -= low * (1 - low) / chance
        slope = np.concatenate([features.T @ (times * (high + low - 1)) - penalty * weights, times @ slopes[:, 1:-1]])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        value = value + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return value[:-levels], np.maximum.accumulate(value[-levels:] + 1e-3 * np.arange(levels))


def _evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Log-likelihood ratio of terms being as common in toxic as in clean texts; 0 if they are not more common."""
    share = (toxic + clean) / (all_toxic + all_clean)
    bad, good = toxic / all_toxic, clean / all_clean

    def fit(hits, total, chance):
        chance = np.clip(chance, 1e-12, 1 - 1e-12)
        return hits * np.log(chance) + (total - hits) * np.log(1 - chance)

    gain = (fit(toxic, all_toxic, bad) + fit(clean, all_clean, good)
            - fit(toxic, all_toxic, share) - fit(clean, all_clean, share))
    return np.where(bad > 4 * good, 2 * gain, 0)


class SeverityModel:
    """Weights of telling terms and the thresholds between grades.

    Labels only say whether a text is toxic.  The words and word beginnings that toxic texts use far more often than
    chance allows mark its severity: toxic texts are graded 1 to 3 by thirds of how much they use them.
    """

    def __init__(self, texts: list[str], toxic: np.ndarray, most_terms: int = 400):
        distinct = dict(zip(texts, toxic))
        toxic = np.array(list(distinct.values()), bool)
        used = {False: Counter(), True: Counter()}
        for text, label in distinct.items():
            used[bool(label)].update(set(_terms(text)))
        terms = sorted(used[True])
        evidence = _evidence(np.array([used[True][s] for s in terms], float), np.array([used[False][s] for s in terms], float),
                             max(1, int(toxic.sum())), max(1, int((~toxic).sum())))
        order = [i for i in np.argsort(-evidence, kind="stable")[:most_terms] if evidence[i] > 2 * np.log(10 * len(terms))]
        places = {terms[i]: place for place, i in enumerate(order)}
        features = np.zeros((len(distinct), len(places) + 1))
        for row, text in enumerate(distinct):
            for term, times in Counter(filter(places.__contains__, _terms(text))).items():
                features[row, places[term]] = np.log1p(times)
        # Telling terms are rare one by one: what they have in common gets a weight of its own.
        features[:, -1] = features.any(1)
        marks = features[:, :-1].sum(1)
        marked = toxic & (marks > 0)
        cuts = np.quantile(marks[marked], np.arange(1, GRADES) / GRADES) if marked.any() else []
        weights, self.thresholds = fit_ordinal(features, np.where(toxic, 1 + np.searchsorted(cuts, marks), 0))
        self.weights, self.any_term = dict(zip(places, weights.tolist())), float(weights[-1])

    def severity(self, text: str | None) -> tuple[float, float]:
        """Expected grade of a whole text, and the chance that it is not 0."""
        found = Counter(filter(self.weights.__contains__, _terms(text)))
        signal = sum((self.weights[w] * float(np.log1p(n)) for w, n in found.items()), self.any_term if found else 0.0)
        above = 1 - _sigmoid(self.thresholds - signal)
        return float(above.sum()), float(above[0])


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, doc_id: str = "doc_id",
                 text: str = "text", label: str = "toxic") -> SeverityModel | None:
    """Fit on at most ``sample_rows`` labelled documents, spread evenly by a hash of their id.

    Rows with a null id, label or text are passed over; without any usable row the result is None.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(sample_rows))
    rows = (docs.select(doc_id, F.col(text).alias("_text")).where("_text IS NOT NULL")
            .join(F.broadcast(chosen), doc_id).select("_text", "_label").collect())
    rows = sorted((r["_text"], r["_label"]) for r in rows)
    return SeverityModel([t for t, _ in rows], np.array([y for _, y in rows], bool)) if rows else None


def with_severity(docs: DataFrame, model: SeverityModel | None, text: str = "text", out: str = "toxicity",
                  reject_from: float = 0.5) -> DataFrame:
    """Add a struct with ``severity`` (expected grade, 0 to 3) and ``toxic`` (whether to reject).

    A text is rejected when its chance of any grade above 0 is at least ``reject_from``.  Null and
    empty texts have the severity of a text without telling terms; without a model all have 0.
    """
    kind = "severity double, toxic boolean"
    if model is None:
        return docs.withColumn(out, F.struct(F.lit(0.0).alias("severity"), F.lit(False).alias("toxic")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def grade(texts: pa.Array) -> pa.Array:
        severe = [shared.value.severity(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in severe], pa.float64()),
                                           pa.array([chance >= reject_from for _, chance in severe], pa.bool_())], ["severity", "toxic"])

    return docs.withColumn(out, grade(F.col(text)))
