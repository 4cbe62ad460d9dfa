"""Removing passages that an earlier document already has.

Every window of a fixed number of words is compared with those of all documents with a smaller
identifier, and runs of repeated windows make up the passages to remove.  A task first compares the
documents that it holds, where a run of repeats is settled at once as one factor; the windows that
are left, those around the ends of such factors included, are then looked up across all tasks.

The index holds anchors: of the runs of a few words in a window, the one with the smallest hash.
Equal windows have equal anchors, so only windows whose anchor another document has too need to be
looked up, which is a small part of a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import window_hashes, word_hashes

ANCHOR_WORDS = 4
#: A window is known by 96 bits: a hash of 64 and half of one with this base.
SECOND_BASE = 0xD6E8FEB86659FD93
#: Windows gathered in a task before it sorts them and passes them on.
AT_ONCE = 400_000


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of ``window`` words."""
    width = min(ANCHOR_WORDS, window)
    runs = window_hashes(hashes, width)
    if len(hashes) < window:
        return runs[:0]
    return np.lib.stride_tricks.sliding_window_view(runs, window - width + 1).min(axis=1)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``anchor`` for each anchor that at least two documents have."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, size = [], [], 0

        def flush() -> pa.RecordBatch:
            key, doc = np.concatenate(keys), np.repeat(ids, [len(k) for k in keys])
            order = np.argsort(key, kind="stable")
            key, doc = key[order], doc[order]
            same = np.concatenate([[False], key[1:] == key[:-1]])
            # Two documents here share the anchor: it is settled for both.  The first still tells others.
            settled = same | np.append(same[1:], False)
            return _batch(anchor=key.view(np.int64), id=doc, settled=settled, apart=pa.array(doc, mask=~same))

        for doc, text in _texts(batches):
            found = np.unique(anchors(word_hashes(text.split()), window))
            if len(found):
                ids.append(doc)
                keys.append(found)
                size += len(found)
            if size > AT_ONCE:
                yield flush()
                ids, keys, size = [], [], 0
        if ids:
            yield flush()

    marked = texts.where("id is not null").mapInArrow(mark, "anchor long, id long, settled boolean, apart long")
    # Rows settled in their task go apart by document, so a very common anchor fills no task.
    group = Window.partitionBy("anchor", "apart")
    counted = marked.withColumn("shared", F.max("settled").over(group) | (F.count("*").over(group) > 1))
    return counted.where("shared").select("id", "anchor")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``start``, ``count``: runs of windows whose words also start in a smaller identifier.

    A window that recurs within its document is looked up once.  Its ``count`` is 0, which stands for
    every place in the document that holds the same words.
    """
    candidates = shared_anchors(texts, window).groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    # A left join, so that the texts' exchange equals the one of the last join and is made once.
    both = texts.join(candidates, "id", "left").select("id", "text", "anchors")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            first, second, start = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
            doc = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts])
            order = np.lexsort((doc, second, first))
            same = np.concatenate([[False], (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)])
            again = same & np.concatenate([[False], np.diff(doc[order]) == 0])
            repeat, recurs = np.zeros((2, len(doc)), bool)  # its document has the window before, or after
            repeat[order], recurs[order] = again, np.append(again[1:], False)
            group = np.cumsum(~same) - 1
            smallest = doc[order][~same][group]
            later = np.zeros(len(doc), bool)
            later[order] = doc[order] > smallest  # repeats a smaller identifier of this very batch
            # Runs of such windows are factors; they are settled and need no look-up.
            at = np.flatnonzero(later)
            new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(start[at]) != 1) | (np.diff(doc[at]) != 0)])[: len(at)]
            begin = np.flatnonzero(new)
            yield _batch(
                first=pa.nulls(len(begin), pa.int64()), second=pa.nulls(len(begin), pa.int32()), id=doc[at][begin],
                start=start[at][begin].astype(np.int32), count=np.diff(np.append(begin, len(at))).astype(np.int32),
            )
            ask = np.flatnonzero(~later & ~repeat)
            yield _batch(
                first=first[ask].view(np.int64), second=second[ask].view(np.int32), id=doc[ask],
                start=start[ask].astype(np.int32), count=(~recurs[ask]).astype(np.int32),
            )

        for doc, text, known in _texts(batches):
            if not known:
                continue
            hashes = word_hashes(text.split())
            start = np.flatnonzero(np.isin(anchors(hashes, window), np.array(known, np.int64).view(np.uint64)))
            parts.append((doc, window_hashes(hashes, window)[start], (window_hashes(hashes, window, SECOND_BASE)[start] >> np.uint64(32)).astype(np.uint32), start))
            size += len(start)
            if size > AT_ONCE:
                yield from flush()
                parts, size = [], 0
        if size:
            yield from flush()

    found = both.mapInArrow(look, "first long, second int, id long, start int, count int")
    apart = F.when(F.col("first").isNull(), F.col("id"))
    smallest = F.min("id").over(Window.partitionBy("first", "second", apart))
    return found.withColumn("smallest", smallest).where("first is null or id > smallest").select("id", "start", "count")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``window`` words which an earlier document also has.

    Words are what ASCII white space separates, compared exactly; earlier means a smaller ``id_col``, and
    windows are judged on the input.  Returns ``id_col``, ``n_words``, ``n_removed``, ``spans`` (removed runs of
    words, as start and length) and ``kept_text``, the other words joined by one space.  A null or empty
    text has no words.  A document without an identifier keeps all its words and takes none from others.
    Rows that repeat an identifier count as one document.  An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    repeats = repeated_windows(texts, window).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"id": [], "n_words": [], "n_removed": [], "spans": [], "kept_text": []}
            for doc, text, found in _texts([batch]):
                words, spans = text.split(), []
                if found:
                    start, count = (np.array([r[k] for r in found], np.int64) for k in ("start", "count"))
                    if not count.all():
                        marks = window_hashes(word_hashes(words), window)
                        places = np.flatnonzero(np.isin(marks, marks[start[count == 0]]))
                        start, count = np.append(start, places), np.append(count, np.ones(len(places), np.int64))
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start[count > 0], 1)
                    np.add.at(change, (start + count + window - 1)[count > 0], -1)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], change.cumsum()[:-1] > 0, [0]])))
                    spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept, at = [], 0
                for span in spans:
                    kept += words[at : span["start"]]
                    at = span["start"] + span["length"]
                kept += words[at:]
                for name, value in zip(rows, (doc, len(words), len(words) - len(kept), spans, b" ".join(kept).decode()), strict=True):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=RESULT)

    schema = "id long, n_words long, n_removed long, spans array<struct<start:int,length:int>>, kept_text string"
    done = texts.join(repeats, "id", "left").select("id", "text", "repeats").mapInArrow(cut, schema)
    return done.withColumnRenamed("id", id_col)


RESULT = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), ("kept_text", pa.string()),
])
