"""Exact Jaccard join of texts on word shingles, with signature trees."""

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostlake.llm.components import components
from roostlake.session import stage

#: Words in a shingle, and the least similarity in percent.
WORDS, SIMILAR = 5, 80
#: Sets that one task compares with each other; larger groups are split.
BLOCK = 1024
#: Children of a tree node, and the longest bitmap in bits.
FAN, MOST_BITS = 8, 1 << 16
#: Texts whose keys may be broadcast (16 MB); more are joined by shuffling.
BROADCAST_KEYS = 1_000_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's shingles, as ascending 64-bit hashes.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of fewer words than a
    shingle is one shingle as a whole; one without words has none.
    """
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    if not size:
        return np.empty(0, np.int64)
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        mixed = (mixed ^ codes[place:len(words) - size + 1 + place]) * _MIX[place]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _required(size):
    """Shingles that a set of this size shares with any similar set, at least; for numbers and columns."""
    if isinstance(size, Column):
        return F.ceil(size * SIMILAR / 100)
    return -(-size * SIMILAR // 100)


# ---------------------------------------------------------------- signature tree


class SignatureTree:
    """Sets under nodes that hold a combined bitmap of their shingles and a range of sizes.

    Sets are ordered by size, so every node is a run of them.  ``slack`` is the most shingles of
    one of its sets that share a bit with another shingle of the same set.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        width = min(MOST_BITS, 1 << max(6, int(4 * sizes.max()).bit_length()))
        flags = np.zeros((len(sets), width), bool)
        for row, tokens in enumerate(sets):
            flags[row, tokens & (width - 1)] = True
        slack = sizes - flags.sum(1)
        bits = np.packbits(flags, axis=1).view(np.uint64)
        self.levels = [(bits, sizes, sizes, slack, np.arange(len(sets)), np.arange(len(sets)) + 1)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, slack, start, end = self.levels[-1]
            at = np.arange(0, len(bits), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.maximum.reduceat(slack, at), start[at], np.append(end[at[1:] - 1], end[-1])))

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that connect all that belong together.

        Both sides descend from the root.  A pair of nodes is dropped when no set of one can share
        enough shingles with a set of the other, or when all their sets are connected already.
        ``labels`` says what is connected, and is kept up to date.
        """
        pending = [(len(self.levels) - 1, 0, 0)]
        while pending:
            level, left, right = pending.pop()
            if level == 0:
                if left != right and labels[left] != labels[right] and self._similar(left, right):
                    labels[labels == labels[left]] = labels[right]
                    yield left, right
                continue
            start, end = self.levels[level][4:]
            ours, theirs = labels[start[left]:end[left]], labels[start[right]:end[right]]
            if (ours == ours[0]).all() and (theirs == ours[0]).all():
                continue
            bits, low, high, slack = self.levels[level - 1][:4]
            a = np.arange(left * FAN, min(left * FAN + FAN, len(bits)))
            b = np.arange(right * FAN, min(right * FAN + FAN, len(bits)))
            common = np.bitwise_count(bits[a][:, None] & bits[b][None]).sum(2, dtype=np.int64)
            most = np.minimum(common + np.minimum(slack[a][:, None], slack[b][None]), np.minimum(high[a][:, None], high[b][None]))
            least = low[a][:, None] + low[b][None]
            near = most * (100 + SIMILAR) >= least * SIMILAR
            near &= (high[a][:, None] * 100 >= low[b][None] * SIMILAR) & (high[b][None] * 100 >= low[a][:, None] * SIMILAR)
            pending += [(level - 1, int(a[i]), int(b[j])) for i, j in zip(*np.nonzero(near)) if a[i] <= b[j]][::-1]

    def _similar(self, left: int, right: int) -> bool:
        one, other = self.sets[left], self.sets[right]
        shared = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * shared >= SIMILAR * (len(one) + len(other) - shared)


def _tree_links(group: pd.DataFrame) -> pd.DataFrame:
    group = group.assign(size=group["tokens"].map(len)).sort_values(["size", "set_key"])
    keys = group["set_key"].to_numpy()
    found = list(SignatureTree(group["tokens"].tolist()).links(group["label"].to_numpy().copy())) if len(group) > 1 else []
    return pd.DataFrame({"a": [keys[i] for i, _ in found], "b": [keys[j] for _, j in found]}, dtype=np.int64)


# ---------------------------------------------------------------- candidate groups


def _read_sets(docs: DataFrame) -> DataFrame:
    """Size and key of every text's set, and the set's first shingles once for each task."""
    def read(batches):
        seen = set()
        for batch in batches:
            sizes, keys, leads = [], [], []
            for text in batch.column("text").to_pylist():
                tokens = shingles(text)
                size = len(tokens)
                key = int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True) if size else None
                fresh = size > 0 and key not in seen
                seen.add(key)
                sizes.append(size)
                keys.append(key)
                leads.append(tokens[:size - _required(size) + _support(size)] if fresh else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(leads, pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "set_key", "lead"])

    return docs.mapInArrow(read, "doc_id long, text_key long, n_shingles long, set_key long, lead array<long>")


def _support(size: int) -> int:
    return max(1, size // 10)


def _likely_sets(sets: DataFrame) -> DataFrame:
    """Keys of the sets that can have a similar one.

    Two similar sets share many of their lowest hashes.  How many of a set's lowest hashes occur
    in any other set is counted over the whole corpus; with too few, it has no similar set.
    """
    token = Window.partitionBy("token")
    leads = sets.select("set_key", "n_shingles", F.explode("lead").alias("token"))
    shared = leads.withColumns({"low": F.min("set_key").over(token), "high": F.max("set_key").over(token)}).where("low != high")
    needed = F.greatest(F.lit(1), F.floor(_required(F.col("n_shingles")) / 10))
    return (shared.select("set_key", "n_shingles", "token").distinct()
            .groupBy("set_key", "n_shingles").agg(F.count("*").alias("n")).where(F.col("n") >= needed).select("set_key"))


def _candidate_pairs(sets: DataFrame) -> DataFrame:
    """Links between sets that share one of their rarest shingles.

    Ordered by how many sets hold them, the first ``size - required + 1`` shingles of two similar
    sets have one in common.  Passages that many texts quote come last in this order, and so
    bring together only texts that consist of little else.
    """
    token = Window.partitionBy("token")
    shared = (sets.select("set_key", "n", F.explode("tokens").alias("token"))
              .withColumn("sets", F.count("*").over(token)).where("sets > 1"))
    size, required = F.col("n"), _required(F.col("n"))
    ordered = (shared.groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("common"))
               .where(F.size("common") >= required))
    first = F.slice("common", 1, F.greatest(F.lit(0), F.size("common") - required + 1).cast("int"))
    return (ordered.select("set_key", F.explode(first).alias("x")).select("set_key", "x.token")
            .withColumn("other", F.min("set_key").over(token)).where("other != set_key").select("set_key", "other").distinct())


def _compare(sets: DataFrame, *keys: str) -> DataFrame:
    return sets.select(*keys, "set_key", "label", "tokens").groupBy(*keys).applyInPandas(_tree_links, "a long, b long")


def _links_within(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that connect all similar sets within each group of candidates."""
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    grouped = sets.join(groups.join(parts, "component").withColumnRenamed("node", "set_key"), "set_key")
    grouped = stage(grouped.withColumn("part", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")).withColumn("label", F.col("set_key")), "groups")
    links = stage(_compare(grouped, "component", "part"), "links")
    large = grouped.where("parts > 1")
    if large.isEmpty():
        return links

    def labelled(found: DataFrame) -> DataFrame:
        roots = components(found).select(F.col("node").alias("set_key"), F.col("component").alias("root"))
        return large.drop("label").join(roots, "set_key", "left").withColumn("label", F.coalesce("root", "set_key")).drop("root")

    # One set speaks for each connected part of a block: this joins most blocks of a large group.
    speakers = labelled(links).where("label = set_key")
    count = speakers.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rooms"))
    speakers = speakers.join(count, "component").withColumn("room", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("rooms")).cast("int"))
    links = stage(links.union(_compare(speakers, "component", "room")), "links")

    # What is still apart from its group's largest connected part is compared with all of the group.
    members = stage(labelled(links), "members")
    main = (members.groupBy("component", "label").count().groupBy("component")
            .agg(F.max(F.struct("count", "label")).alias("main")).select("component", F.col("main.label").alias("main")))
    members = members.join(main, "component")
    apart = members.where("label != main")
    rooms = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rooms"))
    guests = (apart.join(rooms, "component").withColumn("room", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("rooms")).cast("int"))
              .withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    hosts = members.join(rooms, "component").withColumn("room", F.explode(F.sequence(F.lit(0), F.col("rooms") - 1)))
    columns = ["component", "part", "room", "set_key", "label", "tokens"]
    return stage(links.union(_compare(hosts.select(columns).union(guests.where("home != part").select(columns)), "component", "part", "room")), "links")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included), text_key (a hash of the text) and group_key, which also tells groups
    apart when different documents have the same doc_id; it is null without words.  The join is exact: filters only
    drop sets that cannot have a similar one, and signature trees compare the rest.

    Equal sets are compared once, however many texts have them.  Groups are compared in blocks,
    and of sets that are connected already no pair is looked at, so thousands of near copies cost
    about as many comparisons as there are copies.  Null, empty and blank texts have no shingles
    and no links.  Repeated rows are all returned; a null doc_id is kept, and is nobody's component_id.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).cast("string").alias("text"))
    read = stage(_read_sets(docs), "sets")
    likely = _likely_sets(read.where(F.size("lead") > 0))
    texts = stage(read.join(likely, "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key")), "likely").select("text_key")
    if texts.count() <= BROADCAST_KEYS:
        texts = F.broadcast(texts)

    @F.pandas_udf("array<long>")
    def tokens(column: pd.Series) -> pd.Series:
        return column.map(shingles)

    full = docs.join(texts, "text_key", "left_semi").select("text_key", tokens("text").alias("tokens"))
    keys = read.select("text_key", "set_key").distinct()
    sets = stage(full.dropDuplicates(["text_key"]).join(keys, "text_key").select("set_key", F.size("tokens").alias("n"), "tokens"), "full")
    links = _links_within(sets, components(_candidate_pairs(sets)))

    linked = components(links).withColumnRenamed("node", "set_key")
    classes = (read.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
               .join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("set_key", "component_id", F.col("component").alias("group_key"))
    return (read.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group_key"))
