"""Toxicity of texts by their nearest labelled examples.

Texts become TF-IDF vectors over all their words, with document frequencies from
the whole corpus. Words that labelled examples show to go with toxicity weigh
more, since by frequency alone any rare word would outweigh them. An inverted
index over the examples, with a dense table for common words, finds the exact
nearest ones by cosine. Their votes, weighted by similarity, are the score. Each
task holds the examples, whose number is bounded, and the weights of their words.
All other words only add to a text's length, so they share one weight: the root
mean square of their own weights over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.arrays import prefix_sums, slices, span_hashes, text_bytes, word_spans
from salesframe.llm.ranges import free_name

#: Everything in ASCII but letters parts words; other bytes belong to letters here.
GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: A neighbour this alike has the same say as the usual rate of toxic examples.
FAINT = 0.1


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct word of each text."""
    data, bounds = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts, ends, words = word_spans(data, bounds, GAPS)
    row, term = np.repeat(np.arange(len(column)), np.diff(words)), span_hashes(prefix_sums(data), starts, ends)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    return row[new], term[new], np.diff(np.append(np.flatnonzero(new), len(row)))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Exact nearest neighbours by dot product among sparse rows of length one.

    Terms that more than a sixteenth of the rows have are kept as a dense table,
    the others as postings. Mostly all postings of a query's terms are read at once.
    Where terms keep to few blocks of rows, the highest weight of each term in a
    block bounds what its rows can score: then postings are read for the most
    promising blocks first, and not at all once no other block can matter.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, block: int = 64):
        rows = int(row.max()) + 1 if len(row) else 0
        self.block = block
        common = np.bincount(term, minlength=terms) > rows / 16
        self.place = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)  # column of each common term
        dense = common[term]
        self.dense = np.zeros((-(-rows // block) * block, int(common.sum())), weight.dtype)
        self.dense[row[dense], self.place[term[dense]]] = weight[dense]
        row, term, weight = row[~dense], term[~dense], weight[~dense]
        order = np.lexsort((row, term))
        row, term, weight = row[order], term[order], weight[order]
        entries = 1 + np.count_nonzero((term[1:] != term[:-1]) | (row[1:] // block != row[:-1] // block))
        self.gathered = len(row) > 8 * entries  # bounds save work only if each stands for many postings
        self.row, self.weight = row.astype(np.int32), weight
        self.postings = np.append(0, np.cumsum(np.bincount(term, minlength=terms)))  # where those of each term start

    @cached_property
    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each term in a block: where its postings start, the block, the highest weight; and where each term's entries start.

        Made by each task on first use, so that these aren't sent along with the index.
        """
        block = self.row // self.block
        new = np.ones(len(block), bool)
        new[1:] = block[1:] != block[:-1]
        new[self.postings[self.postings < len(block)]] = True
        first = np.flatnonzero(new)
        highest = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        return np.append(first, len(block)).astype(np.int32), block[first], highest, np.searchsorted(first, self.postings).astype(np.int32)

    def common_parts(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: int) -> np.ndarray:
        """What common terms add to the score of each row, for several queries at once."""
        place = self.place[terms]
        table = np.zeros((queries, self.dense.shape[1]), self.dense.dtype)
        table[query[place >= 0], place[place >= 0]] = weights[place >= 0]
        return table @ self.dense.T

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """The k best rows with any of the terms, their scores, and how many blocks were read; lower rows win ties."""
        if common is None:
            common = self.common_parts(np.zeros(len(terms), int), terms, weights, 1)[0]
        return (self.nearest_by_blocks if self.gathered else self.nearest_of_all)(terms, weights, k, common)

    def nearest_of_all(self, terms: np.ndarray, weights: np.ndarray, k: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """``nearest`` by reading all postings of the terms."""
        starts, ends = self.postings[terms], self.postings[terms + 1]
        postings = ranges(starts, ends)
        found = np.bincount(self.row[postings], self.weight[postings] * np.repeat(weights, ends - starts), minlength=len(self.dense))
        rough = found + common
        tops = rough.reshape(-1, self.block).max(axis=1)
        least = np.partition(tops, -k)[-k] - 1e-5 if len(tops) > k else 0
        rows = np.flatnonzero(rough > max(least, 0))
        place = self.place[terms]
        scores = (found[rows] + self.dense[np.ix_(rows, place[place >= 0])] @ weights[place >= 0]).round(12)
        best = np.lexsort((rows, -scores))[:k]
        return rows[best], scores[best], len(tops)

    def nearest_by_blocks(self, terms: np.ndarray, weights: np.ndarray, k: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """``nearest`` by reading the most promising blocks first."""
        common = common.reshape(-1, self.block)
        first, entry_block, highest, starts = self.entries
        entries = ranges(starts[terms], starts[terms + 1])
        asked = np.repeat(weights, starts[terms + 1] - starts[terms])
        blocks = entry_block[entries]
        bounds = np.bincount(blocks, highest[entries] * asked, minlength=len(common)) + common.max(axis=1)
        order = np.argsort(-bounds)
        place = self.place[terms]
        columns, column_weights = place[place >= 0], weights[place >= 0]
        best, scores, least, read, size = np.zeros(0, int), np.zeros(0), 0.0, 0, 16
        while read < len(order) and bounds[order[read]] > max(least - 1e-5, 0):
            chosen = order[read:read + size]
            slot = np.full(len(common), -1)
            slot[chosen] = np.arange(len(chosen))
            mine = slot[blocks] >= 0
            start, end = first[entries[mine]], first[entries[mine] + 1]
            rows = self.row[postings := ranges(start, end)]
            found = np.bincount(slot[rows // self.block] * self.block + rows % self.block, self.weight[postings] * np.repeat(asked[mine], end - start),
                                minlength=len(chosen) * self.block)
            rough = found + common[chosen].ravel()
            enough = max(least, np.partition(rough, -k)[-k] if len(rough) > k else 0) - 1e-5
            near = np.flatnonzero(rough > max(enough, 0))
            rows = chosen[near // self.block] * self.block + near % self.block
            best = np.append(best, rows)
            scores = np.append(scores, (found[near] + self.dense[np.ix_(rows, columns)] @ column_weights).round(12))
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            least = scores[-1] if len(scores) == k else 0.0
            read, size = read + len(chosen), size * 2
        return best, scores, read


@dataclass
class Words:
    """Sorted hashes of the examples' words and the weight of each; ``other`` is that of all others."""

    terms: np.ndarray
    weights: np.ndarray
    other: float

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, number and weight of the known words of each text, whose length over all words is one."""
        row, term, count = term_counts(column)
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        weight = (1 + np.log(count)) * np.where(known, self.weights[at], self.other)
        weight /= np.sqrt(np.bincount(row, weight**2, minlength=len(column)))[row]
        return row[known], at[known], weight[known]


@dataclass
class Model:
    """The corpus's words, the labelled examples and their index."""

    words: Words
    labels: np.ndarray
    ids: list
    index: BlockMaxIndex
    rate: float  # of toxic examples
    bare_rate: float  # among examples without any word
    neighbours: int

    def scores(self, column: pa.Array, together: int = 64) -> Iterator[tuple[float, list[dict]]]:
        """Toxicity from 0 to 1 and the three nearest examples of each text."""
        row, term, weight = self.words.vectors(column)
        bounds = np.searchsorted(row, np.arange(len(column) + 1))
        for first in range(0, len(column), together):
            last = min(first + together, len(column))
            part = slice(bounds[first], bounds[last])
            common = self.index.common_parts(row[part] - first, term[part], weight[part], last - first)
            for k in range(first, last):
                own = slice(bounds[k], bounds[k + 1])
                yield self.score(term[own], weight[own], common[k - first]) if own.start < own.stop else (self.bare_rate, [])

    def score(self, terms: np.ndarray, weights: np.ndarray, common: np.ndarray) -> tuple[float, list[dict]]:
        rows, likeness, _ = self.index.nearest(terms, weights, self.neighbours, common)
        votes = likeness**2
        score = (votes @ self.labels[rows] + FAINT**2 * self.rate) / (votes.sum() + FAINT**2)
        return float(score), [{"id": str(self.ids[r]), "likeness": float(s), "toxic": int(self.labels[r])} for r, s in zip(rows[:3], likeness[:3])]


def weigh_words(texts: DataFrame, n_docs: int, n_clean: int, n_toxic: int) -> Words:
    """Weights of all words of ``texts`` (text, and label 0, 1 or null).

    The weight is the IDF, times one more for each doubling of how often toxic
    examples surely have the word compared with clean ones. "Surely" takes two
    standard errors off the number of toxic examples. Words that no example has
    come together in one row, so what reaches the driver doesn't grow with the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                row, term, _ = term_counts(part.column("text"))
                label = part.column("label").fill_null(-1).to_numpy(zero_copy_only=False)[row]
                terms, at = np.unique(term, return_inverse=True)
                yield pa.record_batch({"term": terms.view(np.int64), "docs": np.bincount(at, minlength=len(terms)),
                                       "clean": np.bincount(at[label == 0], minlength=len(terms)), "toxic": np.bincount(at[label == 1], minlength=len(terms))})

    surely = (F.col("toxic") - 2 * F.sqrt("toxic")) / max(n_toxic, 1) / ((F.col("clean") + 1) / max(n_clean, 1))
    idf = F.log((n_docs + 1) / (F.col("docs") + 1)) + 0.1
    weight = idf * (1 + F.log2(F.greatest(surely, F.lit(1.0))))
    found = (texts.select("text", "label").mapInArrow(count, "term bigint, docs bigint, clean bigint, toxic bigint")
             .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("docs", "clean", "toxic")))
             .groupBy(F.when(F.col("clean") + F.col("toxic") > 0, F.col("term")).alias("term"))
             .agg(F.sqrt(F.sum(F.col("docs") * weight**2) / F.sum("docs")).cast("float").alias("weight")).toArrow())
    others = found.filter(pc.is_null(found["term"]))["weight"].to_pylist()
    found = found.filter(pc.is_valid(found["term"]))
    terms = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Words(terms[order], found["weight"].to_numpy()[order], others[0] if others else 0.0)


def fit(corpus: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        most_examples: int = 20_000, neighbours: int = 15) -> Model:
    """Learn from rows of ``labels`` (id_col, label_col 0 or 1) whose texts are in ``corpus``.

    At most ``most_examples`` labelled rows are used, chosen by a hash of the id;
    null labels are left out and of repeated ids the larger label counts. IDF
    comes from the whole corpus. Without toxic examples all scores are low.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_examples))
    texts = corpus.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), "id", "left")
    counts = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_clean, n_toxic = counts.get(0, 0), counts.get(1, 0)
    rate = n_toxic / max(1, n_clean + n_toxic)
    words = weigh_words(texts, sum(counts.values()), n_clean, n_toxic)
    if not n_clean + n_toxic or not len(words.terms):
        return Model(words, np.zeros(0), [], BlockMaxIndex(*np.zeros((3, 0), np.int64), 0), rate, rate, neighbours)
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                row, term, weight = shared.value.vectors(part.column("text"))
                bounds = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch({"id": part.column("id"), "label": part.column("label"),
                                       "terms": pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                                       "weights": pa.ListArray.from_arrays(bounds, pa.array(weight, pa.float32()))})

    kind = texts.schema["id"].dataType.simpleString()
    rows = (texts.where("label is not null").select("id", "label", "text")
            .mapInArrow(vectors, f"id {kind}, label int, terms array<int>, weights array<float>").toArrow().sort_by("id"))
    shared.destroy()  # the model, which has the words too, is sent out by itself
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    bare = rows["label"].to_numpy()[sizes == 0]
    rows = rows.filter(pa.array(sizes > 0))
    index = BlockMaxIndex(np.repeat(np.arange(len(rows)), sizes[sizes > 0]), pc.list_flatten(rows["terms"]).to_numpy(),
                          pc.list_flatten(rows["weights"]).to_numpy(), len(words.terms))
    return Model(words, rows["label"].to_numpy(), rows["id"].to_pylist(), index, rate, float((bare.sum() + rate) / (len(bare) + 1)), neighbours)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1) and evidence (nearest examples: id, likeness, toxic) to every row.

    Columns of these names are replaced. Null counts as an empty text; a text
    without any known word gets the share of toxic examples among those without words.
    """
    docs = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for column in texts:
            out = []
            for part in slices(pa.record_batch({"text": pa.array(column, pa.string())}), "text", 1 << 20):
                if not len(model.labels):
                    out += [(model.bare_rate, [])] * part.num_rows
                else:
                    out += model.scores(part.column("text"))
            yield pd.DataFrame({"score": [s for s, _ in out], "evidence": [near for _, near in out]})

    rated = F.pandas_udf(rate, "score double, evidence array<struct<id: string, likeness: double, toxic: int>>")
    name = free_name(docs, "rated")
    return docs.withColumn(name, rated(F.coalesce(text_col, F.lit("")))).select(*docs.columns, f"{name}.score", f"{name}.evidence")
