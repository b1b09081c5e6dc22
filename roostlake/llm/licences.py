"""Licence notices in texts: matching statistics from a suffix automaton, chained to covered spans."""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostlake.llm.words import word_blocks

#: Names of licences, as they stand in running text, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: The usual notices of licences, which often stand in a text without the licence's name.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution.""",
    "apache": """You may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)
        any later version.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
#: Shortest match that counts towards a notice, and words that may be missing or put in between two matches.
LEAST_MATCH, MOST_GAP = 4, 30


class LicenceAutomaton:
    """Generalised suffix automaton over the words of names and notices.

    Each state stands for runs of words with the same places in all texts.  Reading a document
    keeps the longest run that ends at the current word and occurs in any of them.
    """

    def __init__(self, names: dict[str, str], notices: dict[str, str]):
        texts = [(label, True, text) for text, label in names.items()] + [(label, False, text) for label, text in notices.items()]
        self.labels = [label for label, *_ in texts]
        self.sizes = []
        self.next: list[dict] = [{}]
        self.length, self.link = [0], [-1]
        ends: list[list[tuple[int, int]]] = [[]]
        for text, (_, _, body) in enumerate(texts):
            last = 0
            words = [word for block in word_blocks(body.encode()) for word in block]
            for place, word in enumerate(words, 1):
                last = self._extend(last, word, ends)
                ends[last].append((text, place))
            self.sizes.append(len(words))
        #: Names that end wherever a state's longest run ends, and where in the notices it ends.
        self.names: list[tuple] = [()] * len(self.next)
        self.places: list[tuple] = [()] * len(self.next)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            ends[self.link[state]] += ends[state]
        for state in order:
            whole = {t for t, place in ends[state] if texts[t][1] and place == self.sizes[t] and self.length[self.link[state]] < place <= self.length[state]}
            self.names[state] = self.names[self.link[state]] + tuple(sorted(whole))
            if self.length[state] >= LEAST_MATCH:
                self.places[state] = tuple(sorted({(t, place) for t, place in ends[state] if not texts[t][1]}))

    def _new(self, length: int, link: int, following: dict, ends: list) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, ends: list) -> int:
        """The state of exactly ``state``'s longest run and ``word``, parted from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]), ends)
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.next[last]:
            return self._split(last, word, ends)
        new = self._new(self.length[last] + 1, 0, {}, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def statistics(self, text: bytes | None) -> Iterator[tuple[int, int, int]]:
        """End (exclusive, in words), length and state of the longest match at each word that has one."""
        following, length, link = self.next, self.length, self.link
        root = following[0]
        state = size = at = 0
        for words in word_blocks(text):
            for at, word in enumerate(words, at + 1):
                if word not in root:
                    state = size = 0
                    continue
                while word not in following[state]:
                    state = link[state]
                    size = length[state]
                state = following[state][word]
                size += 1
                yield at, size, state

    def scan(self, text: bytes | None) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Names (text, start) and covered notices (text, start, end, share) in a document."""
        names, matches = [], []
        held = (0, 0, 0)
        for at, size, state in self.statistics(text):
            for name in self.names[state]:
                if self.sizes[name] <= size:
                    names.append((name, at - self.sizes[name]))
            # A match is as long as it gets when the next word does not continue it.
            if held[1] >= LEAST_MATCH and (at, size) != (held[0] + 1, held[1] + 1):
                matches.append(held)
            held = (at, size, state)
        if held[1] >= LEAST_MATCH:
            matches.append(held)
        return names, self._chain(matches)

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Join matches that follow each other both in a notice and in the document.

        Each match continues the earlier one, at most ``MOST_GAP`` words back, with which the chain covers
        most.  Of overlapping chains the one with the larger share of its notice is kept.
        """
        open_chains: dict[int, list[tuple[int, int, int, int]]] = {}
        chains = []
        for at, size, state in matches:
            for text, place in self.places[state]:
                near = [c for c in open_chains.get(text, ()) if c[0] >= at - size - MOST_GAP]
                best = (size, at - size)
                for end, stop, covered, start in near:
                    # Matches may overlap by words that both ends share.
                    fresh = min(size, at - end, place - stop)
                    if fresh > 0 and at - start <= 2 * self.sizes[text]:
                        best = max(best, (covered + fresh, start))
                open_chains[text] = near + [(at, place, *best)]
                chains.append((best[0] / self.sizes[text], best[1], at, text))
        kept: list[tuple[int, int, int, float]] = []
        taken: set[int] = set()
        for share, start, end, text in sorted(chains, key=lambda c: (-c[0], c[1:])):
            # Chains are longer than a few words, so two that overlap share an end or a whole stretch of words.
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                kept.append((text, start, end, share))
        return sorted(kept, key=lambda c: c[1:])


@lru_cache(maxsize=2)
def _automaton(names: tuple, notices: tuple) -> LicenceAutomaton:
    return LicenceAutomaton(dict(names), dict(notices))


FOUND = "struct<words:long,names:array<struct<label:string,start:long>>,notices:array<struct<label:string,start:long,end:long,share:double>>>"


def with_licences(docs: DataFrame, names: dict[str, str] = NAMES | MORE_NAMES, notices: dict[str, str] = NOTICES,
                  text: str = "text", out: str = "licences") -> DataFrame:
    """Add what each whole text says about licences.

    ``names`` maps phrases to labels, ``notices`` labels to longer texts.  Words are runs of letters and
    digits, lower-cased in ASCII.  The new column holds the number of ``words``; ``names`` with
    every place where a phrase's words stand in a row; and ``notices`` with the parts of the text that a
    notice covers, also with changed or missing words, and the share of it that is there.

    Texts are read word by word, in blocks; the automaton is built once in each worker.  Null and empty texts have no words.
    A column named like ``out`` is replaced.
    """
    known = tuple(names.items()), tuple(notices.items())

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(*known)
        rows = []
        for value in texts.cast(pa.binary()):
            body = value.as_py()
            found, covered = automaton.scan(body)
            rows.append({"words": sum(map(len, word_blocks(body))),
                         "names": [{"label": automaton.labels[t], "start": at} for t, at in found],
                         "notices": [{"label": automaton.labels[t], "start": a, "end": b, "share": s} for t, a, b, s in covered]})
        label, at = pa.field("label", pa.string()), pa.field("start", pa.int64())
        return pa.array(rows, pa.struct([("words", pa.int64()), ("names", pa.list_(pa.struct([label, at]))),
                                         ("notices", pa.list_(pa.struct([label, at, ("end", pa.int64()), ("share", pa.float64())])))]))

    return docs.withColumn(out, scan(F.col(text).cast("string")))
