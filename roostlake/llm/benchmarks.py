"""Benchmark decontamination: word n-grams find test items in documents, alignment confirms them."""

import re
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostlake.session import stage

#: Words in a seed, and test items that one broadcast takes (about 20 MB); more items take more passes.
SEED_WORDS, ITEMS_A_PASS = 3, 50_000
#: Items up to which a seed counts as rare.
FEW_ITEMS = 8
#: Scores of the alignment for a matching word, and costs of a changed and of a missing or extra word.
MATCH, CHANGED, GAP = 2, 1, 1
LEAK = "array<struct<item_id:bigint,similarity:double,start:int,end:int>>"

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(words: list[str]):
    """The n-grams of a text; one shorter than a seed is a single n-gram."""
    if len(words) < SEED_WORDS:
        return [tuple(words)] if words else []
    return zip(*(words[i:] for i in range(SEED_WORDS)))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman alignment of two word sequences.

    Returns the best score as a share of a perfect one, and where the aligned part of the passage
    begins and ends.
    """
    places = np.arange(len(passage) + 1)
    score, begin = np.zeros(len(passage) + 1), places.copy()
    best = (0.0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, -CHANGED)
        along, down = score[:-1] + step, score[1:] - GAP
        fresh, start = np.zeros_like(score), places.copy()
        fresh[1:] = np.maximum(np.maximum(along, down), 0)
        start[1:] = np.where(fresh[1:] == 0, places[1:], np.where(along >= down, begin[:-1], begin[1:]))
        # Extra words in the passage: the best earlier cell less a gap for each step.
        raised = fresh + GAP * places
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, places, 0))
        score, begin = top - GAP * places, start[source]
        if (peak := int(score.argmax())) and score[peak] > best[0]:
            best = (float(score[peak]), int(begin[peak]), peak)
    return best[0] / (MATCH * len(item)), best[1], best[2]


class TestItems:
    """Test items with the seeds that lead to them.

    A seed that few items hold leads to all of them.  One that many hold, such as an ordinary phrase, only
    leads to items of which the document also holds a rare word.  That loses nothing: a copy that is good
    enough has ``least`` of the item's words, so it has one of those that come first when the words are
    ordered by how few items hold them and the last ``least`` of them are left out.
    """

    def __init__(self, items: list[tuple[int, str]], least: float):
        self.items = [(i, words) for i, text in items if (words := _words(text))]
        self.least = least
        found: dict[tuple, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for place, (_, words) in enumerate(self.items):
            for offset, gram in enumerate(_grams(words)):
                found[gram][place].append(offset)
        #: For each seed, the items that hold it and where.
        self.seeds = {gram: dict(places) for gram, places in found.items()}
        held = Counter(word for _, words in self.items for word in set(words))
        self.rare_words: dict[str, list[int]] = defaultdict(list)
        for place, (_, words) in enumerate(self.items):
            ordered = sorted(words, key=lambda w: (held[w], w))
            for word in set(ordered[:len(words) - ceil(least * len(words) - 1e-9) + 1]):
                self.rare_words[word].append(place)
        self.rare_words = dict(self.rare_words)

    def leaks(self, text: str | None) -> list[dict]:
        words = _words(text)
        hits: dict[int, list[int]] = defaultdict(list)
        common = []
        for at, gram in enumerate(_grams(words)):
            if gram in self.seeds:
                places = self.seeds[gram]
                if len(places) > FEW_ITEMS:
                    common.append((at, places))
                    continue
                for place, offsets in places.items():
                    hits[place] += [at - offset for offset in offsets]
        if common:
            likely = set().union(*(self.rare_words[word] for word in self.rare_words.keys() & set(words)))
            for at, places in common:
                for place in likely & places.keys():
                    hits[place] += [at - offset for offset in places[place]]
        return [leak for place, starts in sorted(hits.items()) if (leak := self._confirm(words, place, starts))]

    def _confirm(self, words: list[str], place: int, starts: list[int]) -> dict | None:
        """The best alignment of an item around its seeds, if it is good enough.

        A copy can begin before the document does, so the first start may be negative.
        """
        item_id, item = self.items[place]
        size, best, done = len(item), (0.0, 0, 0), -len(item)
        numbers = {w: n for n, w in enumerate(dict.fromkeys(item))}
        own = np.array([numbers[w] for w in item])
        for start in sorted(set(starts)):
            if start >= 0 and words[start:start + size] == item:
                best = (1.0, start, start + size)
                break
            if start <= done:
                continue  # the window before holds this copy too
            low, done = max(0, start - size), start + size // 2
            passage = np.array([numbers.get(w, -1) for w in words[low:done + 2 * size + 1]])
            # No alignment scores more than the words that both have, in any order.
            common = np.minimum(np.bincount(own), np.bincount(passage[passage >= 0], minlength=len(numbers))).sum()
            if common / size < self.least:
                continue
            share, begin, end = align(own, passage)
            if share > best[0]:
                best = (share, low + begin, low + end)
        if best[0] < self.least:
            return None
        return {"item_id": item_id, "similarity": best[0], "start": best[1], "end": best[2]}


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", out: str = "leaks", least: float = 0.6,
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add the test items that each whole text contains, also as edited copies.

    The n-grams of all items are looked up in every document, so any that an edited copy still
    has leads to it, unless it is common and the document lacks the item's rare words.  Around a hit, the item is aligned with the passage word by word; a score of
    ``least`` of a perfect copy's counts as a leak.  The column holds item_id, similarity and the
    place (first word, end exclusive) of the best copy of each item.

    Null and empty texts have no leaks and leak nowhere; items with a null id are passed over.
    Items travel to the tasks in bounded sets; beyond one set, documents are read again for each.
    """
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("body")).where("id IS NOT NULL AND body IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    result = docs.withColumn(out, F.lit([]).cast(LEAK))
    for turn in range(passes):
        if turn:
            result = stage(result, "leaks")
        own = TestItems(sorted((r["id"], r["body"]) for r in items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).collect()), least)
        shared = docs.sparkSession.sparkContext.broadcast(own)
        result = result.withColumn(out, F.concat(out, _leaks(shared)(F.col(text))))
    return result


def _leaks(shared):
    @F.arrow_udf(LEAK)
    def leaks(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([shared.value.leaks(t) for t in texts.to_pylist()], kind)

    return leaks
