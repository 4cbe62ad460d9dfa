"""Finding benchmark items inside documents.

A document is looked at through windows as long as an item.  Each window's SimHash is looked up
in an index of the items' fingerprints: cut into blocks, two fingerprints within the radius
agree on some block but for a few bits, so looking up every block with those bits flipped finds
all items in the radius.  The exact similarity of the weighted shingles then decides.  A window
that has no shingle of any item has similarity 0 and is skipped.  A document shorter than an
item is one window as a whole, compared exactly with all longer items that share enough shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import window_hashes, word_hashes

WORD = re.compile(r"\w+")
BLOCKS = 8
RADIUS = 15
#: Items whose index is sent to the tasks at once; a larger benchmark takes several such blocks.
ITEMS_AT_ONCE = 20_000
LEAK = "array<struct<item_id:long,similarity:double,start_word:int,n_words:int>>"


def _text_hashes(text: str | None) -> np.ndarray:
    return word_hashes(WORD.findall(text.lower())) if text else np.empty(0, np.uint64)


def window_fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """The SimHash of every run of ``width`` shingles."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1, bitorder="little").view("<u8")[:, 0]


def similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each weighing as much as it occurs."""
    return (a & b).total() / max(1, (a | b).total())


class ItemIndex:
    """Benchmark items by fingerprint blocks, for items of each length in shingles."""

    def __init__(self, items: list[tuple[int, str | None]], shingle: int, least: float) -> None:
        self.least, self.items = least, []
        #: By words in a shingle: the sorted shingles of all items, and the item that holds each.
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.blocks: dict[int, dict[int, dict[tuple[int, int], list[int]]]] = defaultdict(dict)
        flips = [sum(1 << b for b in c) for n in range(RADIUS // BLOCKS + 1) for c in combinations(range(64 // BLOCKS), n)]
        found = defaultdict(list)
        for item_id, text in items:
            hashes = _text_hashes(text)
            if item_id is None or not len(hashes):
                continue
            width = min(shingle, len(hashes))  # an item of fewer words is one shingle
            shingles = window_hashes(hashes, width)
            mark = window_fingerprints(shingles, len(shingles))
            own = np.unique(shingles)
            found[width].append((own, np.full(len(own), len(self.items))))
            table = self.blocks[width].setdefault(len(shingles), defaultdict(list))
            for at, value in enumerate(mark.view(np.uint8).tolist()):
                for flip in flips:
                    table[at, value ^ flip].append(len(self.items))
            self.items.append((item_id, int(mark[0]), Counter(shingles.tolist()), len(hashes)))
        for width, parts in found.items():
            known, holders = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(known)
            self.known[width] = known[order], holders[order]

    def search(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """For each item found: its id, similarity, first word and words of the best window."""
        hashes = _text_hashes(text)
        best: dict[int, tuple[float, int]] = {}
        for width, (known, holders) in self.known.items():
            shingles = window_hashes(hashes, width)
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = np.flatnonzero(known[at] == shingles)
            if not len(hits):
                continue
            reach = max(self.blocks[width])
            if len(shingles) < reach:
                self._compare_whole(shingles, known, holders, best)
            for region in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                start = max(0, region[0] - reach + 1)
                part = shingles[start : region[-1] + reach]
                seen = np.zeros(len(part) + 1, np.int64)
                seen[region - start + 1] = 1
                seen = seen.cumsum()
                for length, table in self.blocks[width].items():
                    if len(part) >= length:
                        full = np.flatnonzero(seen[length:] > seen[:-length])
                        self._verify(part, start, length, table, full, best)
        return [(self.items[i][0], score, int(at), min(self.items[i][3], len(hashes))) for i, (score, at) in sorted(best.items())]

    def _compare_whole(self, shingles: np.ndarray, known: np.ndarray, holders: np.ndarray, best: dict) -> None:
        """Compare a whole text with the items that have more shingles than it."""
        own = Counter(shingles.tolist())
        values = np.fromiter(own, np.uint64, len(own))
        first, last = np.searchsorted(known, values), np.searchsorted(known, values, "right")
        held = np.concatenate([holders[a:b] for a, b in zip(first, last, strict=True)])
        # No item shares more than this with the text, so those below the threshold can be left out.
        most = np.bincount(held, np.repeat(np.fromiter(own.values(), np.int64, len(own)), last - first))
        for i in np.flatnonzero(most >= max(1, self.least * len(shingles))).tolist():
            if self.items[i][2].total() > len(shingles):
                score = similarity(own, self.items[i][2])
                if score >= self.least:
                    best[i] = (score, 0)

    def _verify(self, part: np.ndarray, start: int, length: int, table: dict, windows: np.ndarray, best: dict) -> None:
        marks = window_fingerprints(part, length)[windows]
        for window, mark, blocks in zip(windows.tolist(), marks.tolist(), marks.view(np.uint8).reshape(-1, 8).tolist(), strict=True):
            near = {i for at, value in enumerate(blocks) for i in table.get((at, value), ())}
            near = [i for i in near if (self.items[i][1] ^ mark).bit_count() <= RADIUS]
            if near:
                own = Counter(part[window : window + length].tolist())
                for i in near:
                    score = similarity(own, self.items[i][2])
                    if score >= self.least and score > best.get(i, (0.0, 0))[0]:
                        best[i] = (score, start + window)


def _searcher(index: Broadcast) -> Callable[[Column], Column]:
    names = ("item_id", "similarity", "start_word", "n_words")

    @F.pandas_udf(LEAK)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x, strict=True)) for x in index.value.search(t)] for t in texts], dtype=object)

    return search


def leaks_in(
    text: Column, benchmark: DataFrame, shingle: int = 5, least: float = 0.8,
    item_col: str = "item_id", item_text_col: str = "text",
) -> Column:
    """An array column of the benchmark items that each text contains; empty for a clean text."""
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        index = benchmark.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], shingle, least))
        found.append(_searcher(index)(text))
    return F.concat(*found) if found else F.array().cast(LEAK)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The benchmark items that documents contain, in whole texts.

    Returns one row for each document and item it contains: ``id_col``, ``item_id``, ``similarity`` (of the
    best window, ``least`` or more), ``start_word`` and ``n_words``.  Words are compared in lower case and
    without punctuation, in shingles of ``shingle`` words.  Clean, null and empty texts give no row, nor do
    items without a word or an identifier.  Repeated rows are each searched.
    """
    found = docs.select(F.col(id_col), F.explode(leaks_in(F.col(text_col), benchmark, shingle, least)).alias("leak"))
    return found.select(id_col, "leak.*")
