"""SentencePiece vocabularies on executors: token counts, encoding and decoding.

The model file is read once by the driver and broadcast (about half a megabyte), so executors need
no copy of it.  Both tokenisers rely on one property of the vocabulary, which is checked when it is
loaded: no piece has a space after another character.  A text can therefore be cut in front of
every run of spaces, and the parts ("pre-tokens") never share a piece.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Entries that each half of a worker's cache may hold, and the longest pre-token it keeps.
CACHE_ENTRIES, CACHE_CHARS = 150_000, 40

#: Characters of text that are encoded together, and ranks over which pieces are about equally frequent.
BLOCK_CHARS, FLAT_RANKS = 1 << 20, 100
#: Words that are encoded side by side; their tables fit a processor's cache.
SIDE_BY_SIDE = 2048

_PRE_TOKEN = re.compile(" +[^ ]*")
_RUN_START = re.compile("[^ ] ")


def _pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens without the one space that the vocabulary puts before each."""
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ")
    return [part[1:] for part in _PRE_TOKEN.findall(" " + text)]


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(SPACE in processor.id_to_piece(i).lstrip(SPACE) for i in range(len(processor))):
        raise ValueError("this vocabulary has pieces that span a word boundary")
    return processor


class _WorkerCache(dict):
    """Results by pre-token: a fixed table, and misses kept up to a bound.

    When the cache is full, it starts anew and takes from the previous one what is asked for
    again.  So frequent pre-tokens stay.
    """

    def __init__(self, fixed: dict, compute):
        super().__init__(fixed)
        self.fixed, self.compute, self.previous = fixed, compute, {}

    def __missing__(self, part: str):
        value = self.previous.get(part)
        if value is None:
            value = self.compute(part)
        if len(part) <= CACHE_CHARS:
            if len(self) >= len(self.fixed) + CACHE_ENTRIES:
                self.previous = dict(self)
                self.clear()
                self.update(self.fixed)
            self[part] = value
        return value


# ---------------------------------------------------------------- token counts


def _frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the whole words of the vocabulary.

    A word is a single piece because it was frequent where the vocabulary was trained, so this
    table answers most look-ups, and its size is bounded by the vocabulary and not by the corpus.
    """
    processor = _processor(model)
    pieces = (processor.id_to_piece(i) for i in range(len(processor)))
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and SPACE not in p[1:]]
    lengths = dict(zip(words, map(len, processor.encode(words, num_threads=1))))
    # A space at the end of a text is a pre-token without characters.
    return lengths | {"": len(processor.encode("a ")) - len(processor.encode("a"))}


@lru_cache(maxsize=2)
def _counter(shared) -> _WorkerCache:
    model, frequent = shared.value
    processor = _processor(model)
    return _WorkerCache(frequent, lambda part: len(processor.encode(part)))


class _Shared:
    """A broadcast value that is equal to itself in later tasks, so that worker caches outlive a task."""

    def __init__(self, df: DataFrame, value):
        self.broadcast = df.sparkSession.sparkContext.broadcast(value)
        self.key = self.broadcast._jbroadcast.id()

    def __getstate__(self):
        return {"broadcast": self.broadcast, "key": self.key}

    def __hash__(self):
        return hash(self.key)

    def __eq__(self, other):
        return self.key == other.key

    @property
    def value(self):
        return self.broadcast.value


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, as the vocabulary's own library counts them.

    No begin, end or other special tokens are added; null and empty texts have 0.  Every row is
    counted where it lies: a broadcast table answers the frequent pre-tokens, a bounded cache in
    each Python worker the rest, and nothing is shuffled.  ``out`` replaces a column of that name.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = _Shared(docs, (model, _frequent_lengths(model)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = _counter(shared).__getitem__
        return pa.array([sum(map(lengths, _pre_tokens(t.replace(SPACE, " ")))) if t else 0
                         for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(out, count(F.col(text)))


# ---------------------------------------------------------------- encoding and decoding


class PieceEncoder:
    """The most probable pieces of a text, found with a bounded window.

    The score of a segmentation is the sum of its pieces' log-probabilities.  The vocabulary only
    gives the order in which pieces were merged, which is about the order of how frequent they are,
    so a piece's probability is taken to fall with its rank (by the law of Zipf and Mandelbrot).  A
    character that no piece starts with or covers is worth ten less than the rarest piece and becomes its
    UTF-8 bytes.  Of equal segmentations, the one whose last differing piece is longer wins.
    """

    def __init__(self, model: bytes):
        processor = _processor(model)
        ids = range(len(processor))
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i)
                                        or processor.is_unknown(i) or processor.is_unused(i))]
        # Pieces of spaces only have no rank; they count like the last one.
        ranks = {i: min(-processor.get_score(i), len(processor)) for i in plain}
        self.pieces = {processor.id_to_piece(i).replace(SPACE, " "): (-log(FLAT_RANKS + rank), i) for i, rank in ranks.items()}
        self.unknown = min(score for score, _ in self.pieces.values()) - 10
        self.longest = max(map(len, self.pieces))
        # Finds all pieces in a text in one pass, for each end the longest first.
        self.found = ahocorasick.Automaton()
        for piece, (score, i) in self.pieces.items():
            self.found.add_word(piece, (len(piece), score, i))
        self.found.make_automaton()
        #: A single character that is not a piece.
        self.lone = (1, self.unknown, None)
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b""] * len(processor)
        for piece, (_, i) in self.pieces.items():
            self.surface[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, read as a stream through a window of a few times the longest piece.

        Only the best ways to the last ``longest`` positions of a window can still be continued.
        When these paths all pass one boundary, everything before it is final: its ids are written,
        its state is dropped and the window moves there.  Otherwise the window grows.
        """
        ids: list[int] = []
        start, window = 0, 8 * self.longest
        while start < len(text):
            part = text[start:start + window]
            back = self._best_paths(part)
            if start + len(part) == len(text):
                self._commit(part, back, len(part), ids)
                break
            common = self._meeting_point(back, len(part))
            self._commit(part, back, common, ids)
            start, window = start + common, 8 * self.longest if common else 2 * window
        return ids

    def _best_paths(self, text: str) -> list[tuple]:
        """For each position, the last piece of the best way to it: its length, score and id."""
        size, unknown, lone = len(text), self.unknown, self.lone
        best, back = [0.0] + [float("-inf")] * (size + 1), [lone] * (size + 2)
        done = 0
        # The last, made-up match completes the positions after the last piece.
        for last, piece in chain(self.found.iter(text), [(size, lone)]):
            while done < last:
                way = best[done] + unknown
                done += 1
                if way > best[done]:
                    best[done], back[done] = way, lone
            way = best[last + 1 - piece[0]] + piece[1]
            if way > best[last + 1]:
                best[last + 1], back[last + 1] = way, piece
        return back

    def _meeting_point(self, back: list[tuple], size: int) -> int:
        """The last boundary that the paths to all open positions share."""
        alive = set(range(size - self.longest + 1, size + 1))
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - back[latest][0])
        return alive.pop()

    def _commit(self, text: str, back: list[tuple], end: int, ids: list[int]) -> None:
        """Add the ids of the best way to ``end``, which is followed backwards."""
        found = []
        while end > 0:
            length, _, i = back[end]
            if i is None:
                found += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
            else:
                found.append(i)
            end -= length
        ids += reversed(found)

    def decode(self, ids) -> str:
        """The text of ``ids``: the exact inverse of encoding a text with a space put before it."""
        return b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")[1:]


class _PieceTable:
    """Pieces as a prefix tree in a hash table, so that many characters can be followed at once."""

    SLOTS = 1 << 19

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        nodes: dict[tuple[int, int], int] = {}
        self.scores, self.ids = [0.0], [-1]
        for piece, (score, i) in pieces.items():
            node = 0
            for code in map(ord, piece):
                node = nodes.setdefault((node, code), len(nodes) + 1)
            self.scores += [0.0] * (len(nodes) + 1 - len(self.scores))
            self.ids += [-1] * (len(nodes) + 1 - len(self.ids))
            self.scores[node], self.ids[node] = score, i
        self.scores, self.ids = np.array(self.scores), np.array(self.ids, np.int32)
        keys = np.array([node << 21 | code for node, code in nodes], np.int64)
        children = np.fromiter(nodes.values(), np.int32)
        self.keys, self.children = np.full(self.SLOTS, -1), np.zeros(self.SLOTS, np.int32)
        self.steps, slots = 0, self._slots(keys)
        while len(keys):
            self.steps += 1
            free = self.keys[slots] < 0
            taken, first = np.unique(slots[free], return_index=True)
            self.keys[taken], self.children[taken] = keys[free][first], children[free][first]
            left = self.keys[slots] != keys
            keys, children, slots = keys[left], children[left], (slots[left] + 1) % self.SLOTS

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)

    def follow(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node for a character; 0 if there is none."""
        keys = nodes.astype(np.int64) << 21 | codes
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.children[slots], 0)
        open_ = np.flatnonzero((found == 0) & (self.keys[slots] >= 0))
        for step in range(1, self.steps):
            if not len(open_):
                break
            at = (slots[open_] + step) % self.SLOTS
            hit = self.keys[at] == keys[open_]
            found[open_[hit]] = self.children[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return found


class WordEncoder:
    """The same segmentation as ``PieceEncoder``, for many short words side by side.

    All words advance together: first every character is followed down the pieces, then every
    boundary takes the best way to it.  Words with other characters than the vocabulary's, and long ones, are encoded one by one.
    """

    def __init__(self, encoder: PieceEncoder):
        self.encoder, self.table = encoder, _PieceTable(encoder.pieces)
        self.byte_ids = np.array(encoder.byte_ids, np.int32)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of an int array."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        order = order[(sizes[order] <= CACHE_CHARS) & (sizes[order] > 0)].tolist()
        found: list[bytes | None] = [None] * len(words)
        for at in range(0, len(order), SIDE_BY_SIDE):
            rows = order[at:at + SIDE_BY_SIDE]
            ids, ends = self._side_by_side([words[row] for row in rows])
            packed, start = ids.tobytes(), 0
            whole = np.minimum.reduceat(ids, np.append(0, ends[:-1])) >= 0
            for row, end, known in zip(rows, (4 * ends).tolist(), whole.tolist()):
                if known:
                    found[row] = packed[start:end]
                start = end
        return [array("i", self.encoder.encode(word)).tobytes() if done is None else done for word, done in zip(words, found)]

    def _side_by_side(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, longest word first, and where each word's end; -1 for a character that takes several ids."""
        sizes = np.fromiter(map(len, words), np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        ends = np.repeat(begins + sizes, sizes)
        # For every length, the piece of that length that begins at each character.
        longest = min(self.encoder.longest, int(sizes[0]))
        scores, pieces = np.full((longest + 1, len(codes)), -np.inf), np.full((longest + 1, len(codes)), -1, np.int32)
        at, nodes = np.arange(len(codes)), np.zeros(len(codes), np.int32)
        for length in range(1, longest + 1):
            inside = at + length <= ends[at]
            at, nodes = at[inside], nodes[inside]
            nodes = self.table.follow(nodes, codes[at + length - 1])
            at, nodes = at[nodes > 0], nodes[nodes > 0]
            if not len(at):
                longest = max(1, length - 1)
                break
            whole = self.table.ids[nodes] >= 0
            scores[length, at[whole]], pieces[length, at[whole]] = self.table.scores[nodes[whole]], self.table.ids[nodes[whole]]
        # A character without a piece becomes bytes: one below 128, more than one elsewhere.
        lone = np.flatnonzero(pieces[1] < 0)
        scores[1, lone] = self.encoder.unknown
        pieces[1, lone] = np.where(codes[lone] < 128, self.byte_ids[np.minimum(codes[lone], 127)], -1)
        # Boundaries are numbered like the characters behind them, with one more for each word's end.
        starts = begins + np.arange(len(words))
        best, back = np.zeros(len(codes) + len(words)), np.zeros(len(codes) + len(words), np.int64)
        for end in range(1, int(sizes[0]) + 1):
            rows = int(np.searchsorted(-sizes, -end, "right"))
            lengths = np.arange(min(end, longest), 0, -1)[:, None]
            ways = best[starts[:rows] + (end - lengths)] + scores[lengths, begins[:rows] + (end - lengths)]
            last = ways.argmax(0)
            best[starts[:rows] + end], back[starts[:rows] + end] = ways[last, np.arange(rows)], lengths[last, 0]
        steps, left, rows = [], sizes.copy(), np.arange(len(words))
        while len(rows):
            length = back[starts[rows] + left[rows]]
            left[rows] -= length
            steps.append((rows, pieces[length, begins[rows] + left[rows]]))
            rows = rows[left[rows] > 0]
        counts = np.bincount(np.concatenate([r for r, _ in steps]), minlength=len(words))
        last = np.cumsum(counts)
        ids = np.empty(int(last[-1]), np.int32)
        for step, (rows, found) in enumerate(steps, 1):
            ids[last[rows] - step] = found
        return ids, last


def _blocks(text: str) -> Iterator[str]:
    """A text cut in front of runs of spaces, into blocks of about ``BLOCK_CHARS``; each lacks its first space."""
    start = 0
    while cut := _RUN_START.search(text, start + BLOCK_CHARS):
        yield text[start:cut.end() - 1]
        start = cut.end()
    yield text[start:]


@lru_cache(maxsize=2)
def _encoder(shared) -> tuple[PieceEncoder, WordEncoder, dict[str, bytes]]:
    """The encoders, and the ids of pre-tokens that this worker has met."""
    encoder = PieceEncoder(shared.value)
    return encoder, WordEncoder(encoder), {}


def _encoded(texts: Iterable[str | None], words: WordEncoder, known: dict[str, bytes]) -> Iterator[bytes | None]:
    """The ids of each text.  Texts are taken together until they fill a block, and its new pre-tokens are encoded at once."""
    def finish() -> Iterator[bytes | None]:
        asked = set().union(*[parts for _, parts in held])
        new = list(asked.difference(known))
        if len(known) + len(new) > CACHE_ENTRIES:
            # Most pre-tokens come only once; those asked for now include all frequent ones.
            kept = {part: known[part] for part in asked.intersection(known)}
            known.clear()
            known.update(kept)
        known.update(zip(new, words.encode([" " + part for part in new])))
        for last, parts in held:
            done.append(b"".join(map(known.__getitem__, parts)))
            if last:
                yield b"".join(done)
                done.clear()
        held.clear()

    held: list[tuple[bool, list[str]]] = []
    done: list[bytes] = []
    size = 0
    for text in texts:
        if not text:
            yield from finish()
            yield None if text is None else b""
            continue
        left = len(text)
        for block in _blocks(text):
            left -= len(block) + 1
            held.append((left < 0, _pre_tokens(block)))
            size += len(block)
            if size >= BLOCK_CHARS:
                yield from finish()
                size = 0
    yield from finish()


class PieceCodec:
    """Column functions that encode texts to piece ids and decode them again."""

    def __init__(self, df: DataFrame, model_path: str):
        with open(model_path, "rb") as file:
            self.shared = _Shared(df, file.read())

    def encode(self, text: Column) -> Column:
        """Ids of every whole text, as array<int>; null for null, empty for an empty text.

        All paths meet in front of a run of spaces, so everything up to there is final and each
        pre-token is encoded by itself; one that is longer than a window goes through
        ``PieceEncoder.encode``.  A bounded cache in the Python worker keeps what it has met.
        """
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            _, words, known = _encoder(shared)
            rows = list(_encoded((t.as_py() for t in texts), words, known))
            ends = np.cumsum([0] + [len(r or b"") // 4 for r in rows], dtype=np.int64)
            missing = pa.array([r is None for r in rows] + [False])
            offsets = pa.array(ends.astype(np.int32), mask=missing.to_numpy(zero_copy_only=False))
            return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(r or b"" for r in rows), np.int32)))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that was encoded; null for null."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            encoder = _encoder(shared)[0]
            ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
            return pa.array([encoder.decode(ids[start:end].tolist()) if there else None
                             for start, end, there in zip(ends, ends[1:], rows.is_valid().to_pylist())], pa.string())

        return decode(ids)
