"""Ranked full-text search: the documents that fit each query best, by BM25 in whole numbers.

A first pass counts, over all documents, how many hold each word of the queries.
In the second, every task indexes its documents a slice at a time and answers all
queries on it. The postings of a query's rare words are summed first, word by word,
into one list of accumulators. That list then counts as one more posting list with
known maxima when the task goes through the documents in order: blocks of documents
whose maxima, together with those of the frequent words, can't reach the best
scores found so far are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.arrays import prefix_sums, slices, span_hashes, text_bytes, word_spans

#: Everything in ASCII but letters and digits parts words.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes with the letters A to Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: Documents in a block, whose best possible score is known.
BLOCK = 64
#: A word is frequent in a slice from this share of its documents on.
FREQUENT = 1 / 16


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and where each row's words start (plus the end)."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, at = word_spans(data, bounds, GAPS)
    return span_hashes(prefix_sums(data), starts, ends), at


def places(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the sorted vocabulary has, and their places in it."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    return known, at[known]


@dataclass
class Queries:
    """Queries as weighted words: ``terms`` and ``weights`` hold those of query k from ``starts[k]`` on."""

    vocabulary: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Queries:
        """Each query's distinct words, weighing as much as they are repeated."""
        hashes, at = words(column)
        vocabulary, term = np.unique(hashes, return_inverse=True)
        query = np.repeat(np.arange(len(column)), np.diff(at))
        both, repeats = np.unique(query * max(1, len(vocabulary)) + term, return_counts=True)
        query, term = np.divmod(both, max(1, len(vocabulary)))
        return cls(vocabulary, term, repeats.astype(np.int64), np.searchsorted(query, np.arange(len(column) + 1)))


class Segment:
    """The inverted index of some documents, for the words of the queries alone."""

    def __init__(self, column: pa.Array, vocabulary: np.ndarray, n_docs: int, n_words: int):
        hashes, at = words(column)
        length = np.diff(at)
        known, term = places(vocabulary, hashes)
        doc = np.repeat(np.arange(len(column)), length)[known]
        both, count = np.unique(term * len(column) + doc, return_counts=True)
        term, self.doc = np.divmod(both, len(column))
        norm = 25 + 75 * length * n_docs // max(1, n_words)
        self.value = 1_000_000_000 * count // (1000 * count + 8 * norm[self.doc])
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
        self.blocks = -(-len(column) // BLOCK)
        frequent = np.diff(self.starts) > len(column) * FREQUENT
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)  # of each frequent word in the table
        self.table = np.zeros((int(frequent.sum()), self.blocks * BLOCK), np.int64)
        dense = frequent[term]
        self.table[self.row[term[dense]], self.doc[dense]] = self.value[dense]
        self.tops = self.table.reshape(-1, self.blocks, BLOCK).max(axis=2)

    def accumulate(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The summed scores that rare words give each document, taken word by word."""
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        posting = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sums = np.zeros(self.blocks * BLOCK, np.int64)
        np.add.at(sums, self.doc[posting], self.value[posting] * np.repeat(weights, sizes))
        return sums


@dataclass
class Best:
    """The highest scores of one query so far; of equal ones the lowest ids."""

    most: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> int:
        """What a document must score at least to be listed."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = scores >= self.least()
        scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]

    def search(self, segment: Segment, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, together: int = 16) -> int:
        """Go through a segment's documents in order; returns how many blocks were scored."""
        row = segment.row[terms]
        rare = segment.accumulate(terms[row < 0], weights[row < 0])
        row, weights = row[row >= 0], weights[row >= 0]
        bounds = rare.reshape(-1, BLOCK).max(axis=1) + weights @ segment.tops[row]
        least = self.least()
        if len(ids) >= self.most:  # frequent words only add to these scores
            least = max(least, int(np.partition(rare[: len(ids)], -self.most)[-self.most]))
        waiting, scored = np.flatnonzero(bounds >= least), 0
        while len(waiting):
            docs = (waiting[:together, None] * BLOCK + np.arange(BLOCK)).ravel()
            docs = docs[docs < len(ids)]
            self.add(rare[docs] + weights @ segment.table[np.ix_(row, docs)], ids[docs])
            scored += len(waiting[:together])
            waiting = waiting[together:]
            waiting = waiting[bounds[waiting] >= max(least, self.least())]
        return scored


def search(docs: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", together: int = 1000) -> DataFrame:
    """The ``most`` best documents for each row of ``queries``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, with
    A to Z in lower case. Returns query_col, rank (from 1, highest score first,
    equal scores by ascending id), id_col and score, for scores above 0. Null
    texts have no words; a query without any has no result. Repeated rows are
    ranked each by itself. Documents whose id (a whole number) is null count in the
    statistics but are not listed. ``together`` queries are answered at a time,
    which is what goes to every task.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    names = (docs.schema[id_col].dataType, queries.schema[query_col].dataType)
    rows, found = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).toLocalIterator(), None
    first = 0
    while (block := list(islice(rows, together))) or found is None:
        asked = Queries.of(pa.array([r.text for r in block], pa.string()))
        hits = search_block(source, asked, most).select((F.col("query") + first).alias("number"), "id", "score")
        numbers = docs.sparkSession.createDataFrame([(first + k, r.query) for k, r in enumerate(block)], f"number int, query {names[1].simpleString()}")
        hits = hits.join(F.broadcast(numbers), "number")
        found, first = hits if found is None else found.unionByName(hits), first + len(block)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("query").alias(query_col), "rank", F.col("id").cast(names[0]).alias(id_col), "score"))


def search_block(source: DataFrame, asked: Queries, most: int) -> DataFrame:
    """The best documents (id, text) of every task for queries that fit into each task's memory."""
    vocabulary = asked.vocabulary
    if not len(vocabulary):
        return source.sparkSession.createDataFrame([], "query int, id bigint, score bigint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                hashes, at = words(part.column("text"))
                docs, total = docs + int((np.diff(at) > 0).sum()), total + len(hashes)
                known, term = places(vocabulary, hashes)
                doc = np.repeat(np.arange(part.num_rows), np.diff(at))[known]
                holding += np.bincount(np.unique(term * part.num_rows + doc) // part.num_rows, minlength=len(vocabulary))
        yield pa.record_batch({"term": np.arange(-2, len(vocabulary)), "n": np.concatenate([[docs, total], holding])})

    sums = dict(map(tuple, source.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()))
    n_docs, n_words = sums.get(-2, 0), sums.get(-1, 0)
    holding = np.array([sums.get(k, 0) for k in range(len(vocabulary))])
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    weights = asked.weights * rarity[asked.terms]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in asked.starts[1:]]
        for batch in batches:
            for part in slices(batch.filter(batch.column("id").is_valid()), "text", 4 << 20):
                segment, ids = Segment(part.column("text"), vocabulary, n_docs, n_words), part.column("id").to_numpy()
                for one, a, b in zip(best, asked.starts[:-1], asked.starts[1:]):
                    one.search(segment, ids, asked.terms[a:b], weights[a:b])
        yield pa.record_batch({"query": np.repeat(np.arange(len(best), dtype=np.int32), [len(x.ids) for x in best]),
                               "id": np.concatenate([x.ids for x in best]), "score": np.concatenate([x.scores for x in best])})

    return source.mapInArrow(answer, "query int, id bigint, score bigint")
