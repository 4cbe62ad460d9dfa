"""Exact ranked search: the best documents for each of many queries.

What a term adds to a document's score depends on the document alone, so a document is a vector over terms and
a score the product with the query's term counts.  Each task indexes its documents in chunks.  The posting list of a
term is cut into blocks of similar documents, and each block is summed up by the largest value of every term in
it.  A block can hold no document better than the query's product with that summary, so it is skipped if
the best documents found so far are better.  Lists of the terms that can add most come first; as soon as those left
cannot lift a document among the best, the query is done.

Numbers stay below 2**53, where floating point is exact, so the bounds are exact too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import settled, words_of

#: Queries that are looked for in one pass over the documents, so that a task's memory has a bound.
QUERIES_AT_ONCE = 1000
#: Postings that a task gathers in one index, and documents in one block.
CHUNK = 1_000_000
BLOCK = 96
#: Documents are compared by their products with this many random vectors.
SKETCH = 16
VECTOR = "id long, n long, terms array<int>, counts array<int>"


def term_vectors(docs: DataFrame, vocabulary: dict[str, int], id_col: str, text_col: str) -> DataFrame:
    """Each document with a term: its terms with repeats as ``n``, and how often it holds those of ``vocabulary``."""
    numbers = docs.sparkSession.sparkContext.broadcast({w.encode(): i for w, i in vocabulary.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, span = numbers.value, len(numbers.value) + 1
        for batch in batches:
            sizes, found = [], [np.empty(0, np.int64)]
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = words_of(text)
                sizes.append(len(words))
                terms = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                found.append(terms[terms >= 0] + row * span)
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(sizes) + 1) * span).astype(np.int32))
            whole = pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array((keys % span).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
            ], ["id", "n", "terms", "counts"])
            yield whole.filter(pa.array(np.array(sizes, np.int64) > 0))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return texts.where("id is not null").mapInArrow(count, VECTOR)


class Best:
    """The ``k`` best documents of a query so far, larger scores and then smaller identifiers first."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The least score that may still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.threshold
        scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Chunk:
    """An index of some documents: for each term, its documents in blocks."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int) -> None:
        self.ids, self.offsets, self.terms, self.values = ids, offsets, terms, values.astype(float)
        order = terms.argsort(kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), np.diff(offsets))[order]
        self.lists = np.searchsorted(terms[order], np.arange(size + 1))
        self.most = np.zeros(size)  # what each term can add
        np.maximum.at(self.most, terms, self.values)
        directions = np.random.default_rng(7).standard_normal((SKETCH, size)).astype(np.float32)
        filled = np.flatnonzero(np.diff(offsets))
        self.sketches = np.zeros((len(ids), SKETCH), np.float32)
        for i, direction in enumerate(directions):
            self.sketches[filled, i] = np.add.reduceat(values * direction[terms], offsets[filled]) if len(filled) else 0
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-30

    def postings(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of ``documents`` stand, and how many each has."""
        sizes = self.offsets[documents + 1] - self.offsets[documents]
        before = sizes.cumsum() - sizes
        return np.arange(sizes.sum()) + np.repeat(self.offsets[documents] - before, sizes), sizes

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a term's posting list, block by block, and where the blocks begin."""
        documents = self.holders[self.lists[term] : self.lists[term + 1]]
        centres = self.sketches[documents[::BLOCK]]
        nearest = np.concatenate([
            (self.sketches[documents[i : i + 4096]] @ centres.T).argmax(axis=1) for i in range(0, len(documents), 4096)
        ])
        order = nearest.argsort(kind="stable")
        return documents[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def search(self, queries: list[dict[int, int]], best: list[Best]) -> None:
        """Let the documents of this chunk enter the best of each query."""
        left = np.array([sum(self.most[t] * n for t, n in q.items()) for q in queries])
        asking: dict[int, list[int]] = {}
        for i, query in enumerate(queries):
            for term in query:
                asking.setdefault(term, []).append(i)
        seen = np.zeros((len(queries), len(self.ids)), bool)
        column = np.zeros(len(self.most), np.int64)
        lengths = np.diff(self.lists)
        # Terms that can add much and have few documents first, so that long lists are the ones left out.
        for term in sorted((t for t in asking if self.most[t]), key=lambda t: -self.most[t] / lengths[t]):
            open_queries = [i for i in asking[term] if left[i] >= best[i].threshold]
            for i in asking[term]:  # a document that only later lists hold can't have more than is left
                left[i] -= self.most[term] * queries[i][term]
            if not open_queries:
                continue
            documents, begins = self.blocks(term)
            terms = np.fromiter({t for i in open_queries for t in queries[i]}, np.int64)
            column[terms] = np.arange(1, len(terms) + 1)
            counts = np.zeros((len(terms) + 1, len(open_queries)))
            for j, i in enumerate(open_queries):
                counts[column[list(queries[i])], j] = list(queries[i].values())
            ends = np.append(begins[1:], len(documents))
            if len(begins) == 1:  # a summary would cost as much as looking at the documents
                bounds = np.full((1, len(open_queries)), np.inf)
            else:
                at, sizes = self.postings(documents)
                block = np.repeat(np.repeat(np.arange(len(begins)), ends - begins), sizes)
                summaries = np.zeros((len(begins), len(terms) + 1))
                np.maximum.at(summaries.reshape(-1), block * (len(terms) + 1) + column[self.terms[at]], self.values[at])
                bounds = summaries @ counts
            for j, i in enumerate(open_queries):
                order = (-bounds[:, j]).argsort(kind="stable")
                done, step = 0, 1
                while done < len(order) and bounds[order[done], j] >= best[i].threshold:
                    some = order[done : done + step]
                    some = some[bounds[some, j] >= best[i].threshold]
                    inside = np.concatenate([documents[begins[b] : ends[b]] for b in some])
                    inside = inside[~seen[i, inside]]
                    if len(inside):
                        seen[i, inside] = True
                        at, sizes = self.postings(inside)
                        added = self.values[at] * counts[column[self.terms[at]], j]
                        best[i].add(np.add.reduceat(added, sizes.cumsum() - sizes).astype(np.int64), self.ids[inside])
                    done, step = done + step, 2 * step
            column[terms] = 0


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of vectors put together until they have ``CHUNK`` postings."""
    held, size = [], 0
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            held.append(part)
            size += len(part.column("terms").flatten())
            if size >= CHUNK:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search_once(docs: DataFrame, queries: list[Counter], k: int, id_col: str, text_col: str) -> DataFrame:
    """``query`` (its position in ``queries``), ``doc_id`` and ``score`` of the best documents of every task."""
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    vectors = settled(term_vectors(docs, vocabulary, id_col, text_col))
    rows, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row for each term at most
    holders[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * rows + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    numbered = [{vocabulary[t]: n for t, n in q.items()} for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((numbered, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, weights = shared.value
        best = [Best(k) for _ in numbered]
        for table in _chunks(batches):
            terms, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "counts"))
            offsets = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(table["terms"]).to_numpy())]).astype(np.int64)
            damping = 75 + 25 * table["n"].to_numpy() * rows // length
            times = counts.astype(np.int64)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(damping, np.diff(offsets))))
            Chunk(table["id"].to_numpy(), offsets, terms, values, len(weights)).search(numbered, best)
        yield pa.RecordBatch.from_pydict({
            "query": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]),
            "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best]),
        })

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query, by how often they hold its terms, how rare these are, and their length.

    Terms are letters, digits and all that isn't ASCII, with A-Z made small.  A term that ``df`` of ``N`` documents
    hold weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and ``tf`` occurrences in a document of ``m`` hundredths
    of a length between 75 % and more of the average count ``10**9 * tf div (1000 * tf + 12 * m)`` times that; ``N``
    and the average are those of documents with a term.

    Returns ``query_id_col``, ``rank`` (from 1), ``id_col`` and ``score`` (above 0).  Equal scores are ranked by
    ascending identifier.  Null and empty texts are never found, nor are documents without an identifier; repeated rows
    are ranked each.  Rows of ``queries`` with one identifier are one query, with the terms of their different texts.
    Queries without a term and empty tables give no row.  Other columns are not read.
    """
    parts = -(-queries.count() // QUERIES_AT_ONCE)
    asked = queries.groupBy(F.col(query_id_col).alias("id")).agg(F.array_sort(F.collect_set(query_text_col)).alias("texts"))
    found = docs.sparkSession.createDataFrame([], asked.select("id").schema.add("doc_id", "long").add("score", "long"))
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect()
        terms = [Counter(w.decode() for t in r["texts"] for w in words_of(t.encode())) for r in rows]
        best = _search_once(docs, terms, k, id_col, text_col)
        names = docs.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], asked.select(F.lit(0).cast("long").alias("query"), "id").schema)
        found = found.unionByName(best.join(F.broadcast(names), "query").select("id", "doc_id", "score"))
    first = [F.desc("score"), F.asc("doc_id")]
    # Ranked in parts first, so that no task meets what all tasks found for a query.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    in_part = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("id", "part").orderBy(*first)))
    ranked = in_part.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*first)))
    return ranked.where(F.col("rank") <= k).select(
        F.col("id").alias(query_id_col), F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(id_col), "score",
    )
