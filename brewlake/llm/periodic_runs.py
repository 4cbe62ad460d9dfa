"""Finding passages in which the same words come round again and again.

A run is a stretch of words with a period, as long as it goes.  Every run has a root that is the
longest Lyndon word at its place, for the words' order or the reversed one.  So the longest Lyndon word at each
place gives a candidate for a period, and the candidate is extended in both directions by the longest
common extensions of a suffix tree of the text and one of its reversal.

Trees are built only where a run can be.  A run of four periods or more repeats nearly all its triples of words
at most one period later, in an unbroken stretch nearly three periods long; few places of ordinary prose do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.llm.suffix_tree import CommonExtensions, SuffixTree

#: A run holds its period at least so often, and so many words.
LEAST_EXPONENT = 4
LEAST_WORDS = 6
#: Passes that shrink the stretches to look at; each is safe, so stopping early only costs time.
PASSES = 8


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last, the next place with a smaller rank; the last has the smallest."""
    found, after = [0] * (len(rank) - 1), rank.tolist()
    waiting: list[int] = []
    for i, r in enumerate(after):
        while waiting and after[waiting[-1]] > r:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """Rows of start, length and period: every run of a sequence of positive integers with two periods or more."""
    size = len(symbols)
    tree = SuffixTree(symbols.tolist())
    leaves, rises = tree.tour()
    forward = CommonExtensions(leaves, rises)
    backward = CommonExtensions(*SuffixTree(symbols[::-1].tolist()).tour())
    reversed_rank = np.empty_like(leaves)
    reversed_rank[tree.tour(descending=True)[0]] = np.arange(len(leaves))
    # The longest Lyndon word at a place ends where the next smaller suffix begins.
    ends = np.concatenate([next_smaller(forward.rank), next_smaller(reversed_rank)])
    places = np.tile(np.arange(size), 2)
    inside = ends < size
    places, ends = places[inside], ends[inside]
    right = forward.of(places, ends)
    left = np.zeros(len(places), np.int64)
    begun = places > 0
    left[begun] = backward.of(size - places[begun], size - ends[begun])
    period = ends - places
    found = np.column_stack([places - left, period + left + right, period])
    return np.unique(found[found[:, 1] >= 2 * period], axis=0)


def _unbroken(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each series of consecutive places begins among the sorted ``at``, and its size."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1])[: len(at)])
    return first, np.diff(np.append(first, len(at)))


def suspects(symbols: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as begin and end, that hold every run of ``LEAST_EXPONENT`` periods and ``LEAST_WORDS`` words whole."""
    if len(symbols) < LEAST_WORDS:
        return []
    span = int(symbols.max()) + 1
    triples = (symbols[:-2] * span + symbols[1:-1]) * span + symbols[2:]  # a clash only adds suspects
    order = triples.argsort(kind="stable")
    again = triples[order[1:]] == triples[order[:-1]]
    at = order[:-1][again]
    gap = (order[1:] - order[:-1])[again]  # to the triple's next place
    by_place = at.argsort()
    at, gap = at[by_place], gap[by_place]
    for _ in range(PASSES):
        first, sizes = _unbroken(at)
        # In a run, the unbroken stretch of repeated triples has three periods less two places or more.
        kept = gap * (LEAST_EXPONENT - 1) - 2 <= np.repeat(sizes, sizes)
        if kept.all():
            break
        at, gap = at[kept], gap[kept]
    first, sizes = _unbroken(at)
    longest = (sizes + 2) // (LEAST_EXPONENT - 1)  # period of a run in the stretch
    whole: list[tuple[int, int]] = []
    for begin, end in zip(at[first].tolist(), (at[first] + sizes + longest + 2).tolist(), strict=True):
        if whole and begin < whole[-1][1]:  # the end of one stretch would cut the next
            begin, end = whole[-1][0], max(end, whole.pop()[1])
        whole.append((begin, end))
    return whole


def periodic_runs(words: Sequence[bytes]) -> np.ndarray:
    """Rows of start, length and period of the runs among ``words``, by start and then period."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words), 1)}
    if len(numbers) == len(words):
        return np.empty((0, 3), np.int64)
    symbols = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    for begin, end in suspects(symbols):
        runs = runs_of(symbols[begin:end])
        runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * runs[:, 2])]
        found.append(runs + [begin, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    if not len(runs):
        return words
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]


RESULT = pa.schema([
    ("id", pa.string()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed_text", pa.string()),
])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The passages of each document that repeat the same words at least four times on end.

    Words are what ASCII white space separates, compared exactly.  Returns ``id_col``, ``n_words``, ``runs`` (an array
    of ``start``, ``length`` and smallest ``period`` in words, by start and then period; six words or more, and
    as long as the period holds) and ``collapsed_text``: the words, joined by one space, without those a run
    contains after its first period.  One row per input row, repeated rows and null identifiers included.  A null
    or empty text has no words and no runs.  Other columns are not read.  An empty table gives an empty result.
    A task holds the trees of one stretch at a time, so its memory grows with the longest run.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in RESULT.names}
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.split()
                runs = periodic_runs(words)
                found = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
                for name, value in zip(rows, (key, len(words), found, b" ".join(collapse(words, runs)).decode()), strict=True):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=RESULT)

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    schema = "id string, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    found = texts.mapInArrow(find, schema)
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "runs", "collapsed_text")
