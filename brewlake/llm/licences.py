"""Finding licence texts and notices in documents.

One generalised suffix automaton holds the words of all licence texts.  A document streams through it once,
which tells at each word the longest piece of any licence text that ends there.  Short notices count where they
stand whole.  The long pieces of a licence text are chained in order into spans, so that a text is found
although names were filled in, sentences changed or lines lost; a span counts if it covers enough of its text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import words_of

#: Words that a piece of a licence text must have to be chained, and that may lie between two pieces.
PIECE = 4
GAP = 40
#: The share of a licence text that a span must cover.
COVERED = 0.5

#: Usual short notices.
NOTICES = (
    ("apache", "Apache License"), ("bsd", "BSD License"), ("gpl", "General Public License"), ("isc", "ISC License"),
    ("mit", "MIT License"), ("mpl", "Mozilla Public License"), ("epl", "Eclipse Public License"), ("boost", "Boost Software License"),
    ("cc0", "CC0 1.0"),
    *((f"cc-{terms}".lower(), f"CC {terms} {version}") for terms, version in product(
        ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), ("2.0", "2.5", "3.0", "4.0"))),
)
#: The openings of well-known licences, or the notices they ask for in each file.
TEXTS = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
            "with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)


class SuffixAutomaton:
    """The generalised suffix automaton of several sequences, with the places where each state's words end."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.places: list[list[tuple[int, int]]] = [[]]  # of a state: (sequence, end)
        for number, sequence in enumerate(sequences):
            last = 0
            for end, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                self.places[last].append((number, end))
        # What ends with a state's words also ends with those of its suffixes.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.link[state]:
                self.places[self.link[state]].extend(self.places[state])
        self.places = [sorted(p) for p in self.places]

    def _add(self, length: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(0)
        self.places.append([])
        return len(self.length) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The state for the words of ``state`` and ``symbol`` alone, apart from longer ones of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        own = self._add(self.length[state] + 1, dict(self.moves[target]))
        self.link[own], self.link[target] = self.link[target], own
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:  # another sequence has been here
            return self._split(last, symbol, self.moves[last][symbol])
        new = self._add(self.length[last] + 1, {})
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol, self.moves[last][symbol])
        return new

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """At each symbol, the state and length of the longest piece of any sequence that ends there."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.moves[state]:
                state, length = self.moves[state][symbol], length + 1
            yield state, length


class LicenceScanner:
    """Finds ``notices`` that stand whole and ``texts`` that are covered in good part; both are pairs of label and text."""

    def __init__(self, notices: Sequence[tuple[str, str]] = NOTICES, texts: Sequence[tuple[str, str]] = TEXTS) -> None:
        self.labels = [label for label, _ in (*notices, *texts)]
        sequences = [words_of(text.encode()) for _, text in (*notices, *texts)]
        self.sizes = [len(s) for s in sequences]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for s in sequences for w in s), 1)}
        self.automaton = SuffixAutomaton([[self.numbers[w] for w in s] for s in sequences])
        self.first_text = len(notices)
        # The notices that end where a state's words do.
        self.ending: list[tuple[int, ...]] = [()] * len(self.automaton.length)
        for state in sorted(range(1, len(self.ending)), key=self.automaton.length.__getitem__):
            own = tuple(
                n for n, end in self.automaton.places[state]
                if n < self.first_text and end == self.sizes[n] and self.automaton.length[self.automaton.link[state]] < end <= self.automaton.length[state]
            )
            self.ending[state] = own + self.ending[self.automaton.link[state]]

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Notices as (label, start, length), and spans as (label, start, length, covered share), in words."""
        symbols = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        known = np.concatenate([[0], symbols > 0, [0]])
        edges = np.flatnonzero(np.diff(known))
        begins, ends = edges[::2], edges[1::2]
        shortest = min(self.sizes, default=0)
        notices, pieces = [], []
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            if end - begin < min(shortest, PIECE):
                continue
            before = (0, 0)
            for at, (state, length) in enumerate(self.automaton.matches(symbols[begin:end].tolist()), begin):
                for n in self.ending[state]:
                    if self.sizes[n] <= length:
                        notices.append((self.labels[n], at + 1 - self.sizes[n], self.sizes[n]))
                if length <= before[1] >= PIECE:  # the piece could not go on
                    pieces.append((at, *before))
                before = state, length
            if before[1] >= PIECE:
                pieces.append((end, *before))
        return notices, self.spans(pieces) if pieces else []

    def spans(self, pieces: list[tuple[int, int, int]]) -> list[tuple]:
        """Chain pieces, as (end, state, length), into spans; of spans that overlap, the one that covers most stays."""
        chains = defaultdict(list)  # of each text: [start, end, end in the text, words covered]
        for end, state, length in pieces:
            places = defaultdict(list)
            for n, place in self.automaton.places[state]:
                if n >= self.first_text:
                    places[n].append(place)
            for n, ends in places.items():
                last = chains[n][-1] if chains[n] else None
                # The nearest place behind the chain, if the piece adds to it there.
                ahead = next((e for e in ends if last and e > last[2]), None)
                if ahead and end > last[1] and end - length - last[1] <= GAP:
                    last[3] += min(length, end - last[1], ahead - last[2])
                    last[1:3] = end, ahead
                else:
                    chains[n].append([end - length, end, ends[0], length])
        found = [(c[3], self.labels[n], c[0], c[1], c[3] / self.sizes[n]) for n, some in chains.items() for c in some]
        found = sorted((f for f in found if f[4] >= COVERED), key=lambda f: (f[2], -f[0], f[1]))
        kept: list[tuple] = []
        for f in found:
            if kept and f[2] < kept[-1][3]:
                if f[0] <= kept[-1][0]:
                    continue
                kept.pop()
            kept.append(f)
        return [(label, start, end - start, share) for _, label, start, end, share in kept]


PLACE = [("label", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
RESULT = pa.schema([
    ("id", pa.string()), ("n_words", pa.int64()), ("notices", pa.list_(pa.struct(PLACE))),
    ("spans", pa.list_(pa.struct([*PLACE, ("covered", pa.float64())]))),
])


def find_licences(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, texts: Sequence[tuple[str, str]] = TEXTS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The licence notices and texts in each document.

    Words are letters, digits and all that isn't ASCII; case of A-Z doesn't matter.  Returns ``id_col``, ``n_words``,
    ``notices`` (an array of ``label``, ``start`` and ``length`` in words, one for each place) and ``spans``
    (the same with ``covered``, the share of the licence text found).  One row per input row, repeated rows and null
    identifiers included.  A null or empty text has no words and no licences.  Other columns are not read.  An
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenceScanner(notices, texts))  # its size is that of the licence texts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            rows = {name: [] for name in RESULT.names}
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text)
                places, spans = scanner.scan(words)
                rows["id"].append(key)
                rows["n_words"].append(len(words))
                rows["notices"].append([dict(zip(("label", "start", "length"), p, strict=True)) for p in places])
                rows["spans"].append([dict(zip(("label", "start", "length", "covered"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_pydict(rows, schema=RESULT)

    place = "label:string,start:long,length:long"
    schema = f"id string, n_words long, notices array<struct<{place}>>, spans array<struct<{place},covered:double>>"
    documents = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = documents.mapInArrow(scan, schema)
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "notices", "spans")
