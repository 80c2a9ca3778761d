"""Documents whose sets of five-word runs are alike, by Jaccard similarity.

Texts with equal sets are folded first. MinHash values then put the rest into
buckets, band by band. Within a bucket pairs are compared a few values at a time
and dropped as soon as the chance that they reach the threshold is negligible.
What survives connects documents to candidate groups, and within these every
pair is checked exactly. Pairs are counted where they are found and never
written out, and large buckets and groups are split into pairs of tiles.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.llm.arrays import mix, prefix_sums, slices, span_hashes, text_bytes, window_hashes, word_spans
from salesframe.llm.components import connected_components
from salesframe.session import reliable_checkpoint

#: Everything in ASCII but letters and digits parts words.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bands of MinHash values, and values (16 bits each) in a band. A pair at 0.8 misses all bands once in 300,000 times.
BANDS, ROWS = 24, 4
_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``words`` lower-case words of each text.

    A shorter text is one run; one without any word is a run of its own characters.
    """
    data, bounds = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    starts, ends, at = word_spans(data, bounds, GAPS)
    sums = prefix_sums(data)
    hashes, whole = span_hashes(sums, starts, ends), span_hashes(sums, bounds[:-1], bounds[1:])
    return [np.unique(window_hashes(hashes[a:b], min(words, b - a))) if b > a else whole[k : k + 1] for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist()))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each set, 16 bits each."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([mix(np.minimum.reduceat(flat * factor, starts)).astype("<u2") for factor in _FACTORS], axis=1)


@lru_cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values of ``compared`` that leave a chance over ``tolerance`` of reaching the threshold.

    Before any comparison every similarity counts as equally likely.
    """
    n, total = compared + 1, 0.0
    for matches in range(n):  # chance that the similarity is at least the threshold, given so many matches
        total += math.comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if total > tolerance:
            return matches
    return compared


def likely_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float, step: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that stay likely to reach the threshold to the end."""
    matches = np.zeros(len(a), np.int64)
    for at in range(0, values.shape[1], step):
        part = values[:, at : at + step]
        matches += (part[a] == part[b]).sum(axis=1)
        stay = matches >= least_matches(min(at + step, values.shape[1]), threshold, tolerance)
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of n rows is connected with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def tiles(count: Column, tile: int) -> Column:
    """Into how many tiles a group of so many members is split."""
    return F.ceil(count / tile).cast("int")


def in_tile_pairs(rows: DataFrame, group: list[str], parts: int) -> DataFrame:
    """Copy rows (node, tiles, …) so that every two members of a group meet in one place.

    Adds own (the row's tile), low and high (the two tiles that meet) and part,
    which gathers about ``parts`` many such places.
    """
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("part", F.pmod(F.xxhash64(*group, "low", "high"), F.lit(parts))).drop("other", "tiles"))


def place_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each place starts in a table sorted by ``keys``, plus the end."""
    new = np.ones(table.num_rows, bool)
    if table.num_rows > 1:
        new[1:] = False
        for key in keys:
            column = table[key].combine_chunks()
            new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return np.append(np.flatnonzero(new), table.num_rows)


def meeting_pairs(own: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of one tile, or all between two."""
    if low == high:
        return np.triu_indices(len(own), 1)
    a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def near_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text",
                 tolerance: float = 1e-4, tile: int = 1000) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked if their sets of runs of ``words`` words, without
    case and punctuation, have a Jaccard similarity of at least ``threshold``.
    Returns for every row id_col, class_id (the least id of its class) and links
    (how many other rows it is linked with). Ids are whole numbers, one for each
    text; rows with a null id are linked with equal texts alone. Null texts are
    empty, and empty texts are alike. A group of n different texts that are all
    candidates costs n²/2 comparisons, spread over tasks of 2 * ``tile`` texts.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def sign(batches):
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                sets = shingle_sets(part.column("text"), words)
                yield pa.record_batch({"id": part.column("id"), "digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                                       "signature": pa.array([x.tobytes() for x in signatures(sets)], pa.binary())})

    def candidates(table: pa.Table) -> pa.Table:
        keys = ["band", "key", "low", "high"]
        table = table.sort_by([(k, "ascending") for k in keys])
        nodes, own, low, high = (table[k].to_numpy() for k in ("node", "own", "low", "high"))
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, BANDS * ROWS)
        found, waiting, size = [], [], 0
        bounds = place_bounds(table, keys).tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            a, b = meeting_pairs(own[start:end], low[start], high[start])
            waiting.append((a + start, b + start))
            size += len(a)
            if size > 500_000 or end == bounds[-1]:
                found.append(likely_pairs(values, *map(np.concatenate, zip(*waiting)), threshold, tolerance))
                waiting, size = [], 0
        label = local_components(len(nodes), *map(np.concatenate, zip(*found)))
        linked = np.unique(np.stack([nodes, nodes[label]], axis=1)[nodes != nodes[label]], axis=0)
        return pa.table({"a": linked[:, 0], "b": linked[:, 1]})

    def verify(table: pa.Table) -> pa.Table:
        keys = ["component", "low", "high"]
        table = table.sort_by([(k, "ascending") for k in keys])
        nodes, own, low, high, copies = (table[k].to_numpy() for k in ("node", "own", "low", "high", "copies"))
        links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start, end in zip(*(place_bounds(table, keys)[k:][: None if k else -1].tolist() for k in (0, 1))):
            text = table["text"].slice(start, end - start).combine_chunks()
            sets = shingle_sets(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, words)
            sizes = np.array([len(x) for x in sets])
            edges = exact_links(sets, sizes, own[start:end], int(low[start]), int(high[start]), threshold)
            a, b = edges[0] + start, edges[1] + start
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            label[start:end] = local_components(end - start, *edges) + start
        return pa.table({"node": nodes, "links": links, "least": nodes[label]})

    signed = reliable_checkpoint(source.mapInArrow(sign, "id bigint, digest binary, signature binary"))
    classes = reliable_checkpoint(signed.groupBy("digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")))
    parts = max(1, math.ceil(classes.count() / 5_000))
    nodes = classes.where("node is not null")
    bands = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature").select(
        "node", "band", F.substring("signature", F.col("band") * 2 * ROWS + 1, F.lit(2 * ROWS)).alias("key"))
    shared = bands.groupBy("band", "key").agg(tiles(F.count("*"), tile).alias("tiles"), F.count("*").alias("n")).where("n > 1").drop("n")
    meetings = in_tile_pairs(bands.join(shared, ["band", "key"]), ["band", "key"], parts).join(nodes.select("node", "signature"), "node")
    groups = connected_components(meetings.groupBy("part").applyInArrow(candidates, "a bigint, b bigint"))

    sizes = groups.groupBy("component").agg(tiles(F.count("*"), tile).alias("tiles"))
    members = groups.join(sizes, "component").join(nodes.select("node", "copies"), "node")
    texts = members.join(source.where("id is not null").withColumnRenamed("id", "node"), "node").dropDuplicates(["node"])
    checked = reliable_checkpoint(in_tile_pairs(texts, ["component"], parts).groupBy("part").applyInArrow(verify, "node bigint, links bigint, least bigint"))
    linked = connected_components(checked.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    found = (classes.join(linked, "node", "left").join(links, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("id", "digest").join(found, "digest").select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("class_id").cast(docs.schema[id_col].dataType).alias("class_id"), "links")


def exact_links(sets: list[np.ndarray], sizes: np.ndarray, own: np.ndarray, low: int, high: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, of one tile or between two, whose Jaccard similarity reaches the threshold."""
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(sizes, kind="stable")  # a partner has at most 1 / threshold as many
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    pieces = [flat[bounds[k] : bounds[k + 1]] for k in order]
    flat, starts = np.concatenate(pieces), np.concatenate([[0], np.cumsum(sizes[order])])
    has, found = np.zeros(len(values), bool), []
    for at, k in enumerate(order.tolist()):
        end = int(np.searchsorted(sizes[order], sizes[k] / threshold + 1e-9, side="right"))
        if end > at + 1:
            has[pieces[at]] = True
            common = np.add.reduceat(has[flat[starts[at + 1] : starts[end]]], starts[at + 1 : end] - starts[at + 1], dtype=np.int64)
            has[pieces[at]] = False
            near = order[at + 1 : end][common >= threshold * (sizes[k] + sizes[order[at + 1 : end]] - common) - 1e-9]
            near = near if low == high else near[own[near] != own[k]]
            found.append(np.stack([np.full(len(near), k), near]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
