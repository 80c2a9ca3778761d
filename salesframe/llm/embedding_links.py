"""Vectors that point nearly the same way, by their cosine.

Random rotations put every vector into a cell, by its largest coordinates, and
name the other cells where near vectors are likely to be. There it appears only as
a binary code: the signs of its coordinates after another random rotation, and how
well they stand for it. Code and whole vector give an unbiased estimate of a
cosine with known error. Only vectors that may reach the threshold by it are
fetched whole, and compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.components import connected_components
from salesframe.llm.ngram_join import local_components
from salesframe.session import reliable_checkpoint

#: Standard errors that an estimate may be off; a pair goes beyond that once in about three million times.
DOUBT = 5
#: Vectors in a cell, on average, at least; beyond its square there are as many cells as vectors in each.
CELL = 500
#: Pairs at exactly the threshold that never meet in a cell, at most (as a share).
MISSED = 0.001
#: A vector in a place: at home with its numbers, as a guest with its code.
PLACE = {"cell": "bigint", "tile": "bigint", "guest": "bigint", "node": "bigint", "copies": "bigint", "size": "bigint", "home": "bigint",
         "vector": "binary", "probes": "binary", "code": "binary", "fit": "double"}
#: Pairs whose vectors or cells are looked up at once.
PAIRS = 20_000


def rotation(rows: int, columns: int, seed: int) -> np.ndarray:
    """A random matrix whose columns are orthonormal, so that it keeps lengths and angles."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((rows, columns)))
    return q * np.sign(np.diag(r))


@dataclass
class Cells:
    """Cells of directions: one number for each rotation, that of its largest coordinate and its sign."""

    rotations: list[np.ndarray]
    probes: int

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The cells of each vector, most likely ones for its near neighbours first; -1 if there are fewer."""
        cells, losses = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for matrix in self.rotations:
            turned = vectors @ matrix
            both = np.concatenate([turned, -turned], axis=1)
            loss = (both.max(axis=1, keepdims=True) - both) ** 2
            order = np.argsort(loss, axis=1, kind="stable")[:, :most]
            losses = (losses[:, :, None] + np.take_along_axis(loss, order, 1)[:, None, :]).reshape(len(vectors), -1)
            cells = (cells[:, :, None] * both.shape[1] + order[:, None, :]).reshape(len(vectors), -1)
            best = np.argsort(losses, axis=1, kind="stable")[:, :most]
            cells, losses = np.take_along_axis(cells, best, 1), np.take_along_axis(losses, best, 1)
        return cells


@lru_cache
def cells_for(size: int, count: int, threshold: float, trials: int = 10_000) -> Cells:
    """Cells for ``count`` vectors of a size, and how many of them each has to look into.

    That number is taken from random pairs at exactly the threshold, so that all but
    the share MISSED of them meet.
    """
    rotations, wanted = [], max(1, count / max(CELL, math.sqrt(count)))
    while wanted > 1 or not rotations:
        kept = min(size, math.ceil(wanted / 2))
        rotations.append(rotation(size, size, 100 + len(rotations))[:, :kept])
        wanted /= 2 * kept
    cells = Cells(rotations, 0)
    rng = np.random.default_rng(5)
    a, b = (rng.standard_normal((trials, size)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = threshold * a + math.sqrt(1 - threshold**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    all_cells = math.prod(2 * r.shape[1] for r in rotations)
    most = 16
    while True:
        most = min(most, all_cells)
        ranked = [np.concatenate([cells.ranked(x[k : k + 1000], most) for k in range(0, trials, 1000)]) for x in (a, b)]
        meet = [np.where((ranked[k] == ranked[1 - k][:, :1]).any(axis=1), (ranked[k] == ranked[1 - k][:, :1]).argmax(axis=1), most) for k in (0, 1)]
        ranks = np.sort(np.minimum(*meet))
        cells.probes = int(ranks[int(trials * (1 - MISSED))]) + 1
        if cells.probes <= most or most == all_cells:
            cells.probes = min(cells.probes, most)
            return cells
        most *= 4


class Codes:
    """Signs of rotated vectors, and from them estimates of cosines."""

    def __init__(self, size: int):
        self.bits = 2 * size
        self.matrix = rotation(self.bits, size, 99).T.astype(np.float32)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed signs of each vector of length one, and the cosine between these signs and the vector."""
        turned = units.astype(np.float32) @ self.matrix
        return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(self.bits)

    def may_reach(self, units: np.ndarray, codes: np.ndarray, fits: np.ndarray, threshold: float) -> np.ndarray:
        """Whether each vector may have that cosine with each coded one; false is wrong once in three million times."""
        signs = np.unpackbits(codes, axis=1, count=self.bits).astype(np.float32) * 2 - 1
        estimates = (units.astype(np.float32) @ self.matrix) @ signs.T / (fits * math.sqrt(self.bits))
        error = np.sqrt(np.maximum(0, 1 - fits**2)) / fits * math.sqrt((1 - threshold**2) / max(1, self.bits - 1))
        return estimates >= threshold - DOUBT * error - 1e-4


@lru_cache
def codes_for(size: int) -> Codes:
    return Codes(size)


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector with length one, in double precision; None for those without a direction."""
    out = []
    for x in column.to_pylist():
        x = None if not x or None in x else np.array(x, np.float64)
        if x is not None and np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
            x = x / top
            out.append(x / np.linalg.norm(x))
        else:
            out.append(None)
    return out


@dataclass
class Place:
    """Vectors at home in one tile of a cell, and what is known of their links so far."""

    rows: pa.Table
    size: int

    def __post_init__(self) -> None:
        self.node, self.copies = (self.rows[c].to_numpy() for c in ("node", "copies"))
        self.whole = np.frombuffer(b"".join(self.rows["vector"].to_pylist())).reshape(-1, self.size)
        self.probes = np.frombuffer(b"".join(self.rows["probes"].to_pylist()), np.int64).reshape(len(self.whole), -1)
        self.label, self.links = np.arange(len(self.node)), np.zeros(len(self.node), np.int64)
        self.open = np.zeros(len(self.node), bool)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of vectors a and b."""
        if (self.label[a] != self.label[b]).any():
            self.label = local_components(len(self.label), np.append(np.arange(len(self.label)), a), np.append(self.label, b))

    def compare_own(self, threshold: float) -> None:
        """Link the vectors of this place with each other."""
        codes, fits = codes_for(self.size).encode(self.whole)
        for at in range(0, len(self.whole), 256):
            a, b = np.nonzero(codes_for(self.size).may_reach(self.whole[at : at + 256], codes[at:], fits[at:], threshold))
            a, b = a[b > a] + at, b[b > a] + at
            near = np.concatenate([np.einsum("ij,ij->i", self.whole[a[k : k + PAIRS]], self.whole[b[k : k + PAIRS]]) for k in range(0, len(a), PAIRS)] or [a]) >= threshold
            a, b = a[near], b[near]
            np.add.at(self.links, a, self.copies[b])
            np.add.at(self.links, b, self.copies[a])
            self.connect(a, b)

    def compare_guests(self, guests: pa.RecordBatch, cell: int, threshold: float, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which guests have neighbours here, one of these, and how many links; for codes, these are -1."""
        if exact:
            near = self.whole @ np.frombuffer(b"".join(guests["vector"].to_pylist())).reshape(-1, self.size).T >= threshold
        else:
            codes = np.frombuffer(b"".join(guests["code"].to_pylist()), np.uint8).reshape(len(guests), -1)
            near = codes_for(self.size).may_reach(self.whole, codes, guests["fit"].to_numpy(), threshold)
        a, b = np.nonzero(near)
        home = guests["home"].to_numpy()[b]  # two vectors that look into each other's cell are compared in the lower one
        once = np.concatenate([(home[k : k + PAIRS] >= cell) | ~(self.probes[a[k : k + PAIRS]] == home[k : k + PAIRS, None]).any(axis=1)
                               for k in range(0, len(a), PAIRS)] or [a > 0])
        a, b = a[once], b[once]
        rows, first = np.unique(b, return_index=True)
        if not exact:
            self.open[a] = True
            return rows, np.full(len(rows), -1), np.full(len(rows), -1)
        np.add.at(self.links, a, guests["copies"].to_numpy()[b])
        links, some = np.zeros(len(guests), np.int64), np.zeros(len(guests), np.int64)
        np.add.at(links, b, self.copies[a])
        some[rows] = a[first]
        self.connect(a, some[b])
        return rows, self.node[a[first]], links[rows]


def pair_links(batches: Iterator[pa.RecordBatch], threshold: float, exact: bool) -> Iterator[pa.RecordBatch]:
    """Links within each place (cell and tile), between its own vectors and with visiting ones.

    Rows come sorted by place, its own vectors first, so only these and a few guests
    are held at a time. Guests come as codes, or whole if ``exact``; own vectors are
    compared with each other only in the first case. Returns the links that whole
    vectors show (node, other: one it is connected with here, and links), and with -1
    links the vectors that codes leave open.
    """
    place, own, at = None, [], None

    def give(guest: int, node: np.ndarray, other: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        cell, tile, _ = at
        values = {"cell": np.full(len(node), cell), "tile": np.full(len(node), tile), "guest": np.full(len(node), guest), "node": node, "other": other, "links": links}
        return pa.record_batch({c: x.astype(np.int64) for c, x in values.items()})

    def settle() -> Place:
        found = Place(pa.Table.from_batches(own), at[2])
        if not exact:
            found.compare_own(threshold)
        return found

    def leave() -> Iterator[pa.RecordBatch]:
        if own:
            done = place or settle()
            rows, left = np.flatnonzero(done.links), np.flatnonzero(done.open)
            yield give(0, done.node[rows], done.node[done.label[rows]], done.links[rows])
            yield give(0, done.node[left], np.full(len(left), -1), np.full(len(left), -1))

    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("cell", "tile", "size", "guest")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if len(batch) else []
        for start, end in zip(starts, np.append(starts[1:], len(batch))):
            *key, guest = keys[:, start].tolist()
            if key != at:
                yield from leave()
                place, own, at = None, [], key
            if not guest:
                own.append(batch.slice(start, end - start))
            elif own:
                place = place or settle()
                for k in range(start, end, 1024):
                    some = batch.slice(k, min(1024, end - k))
                    rows, others, links = place.compare_guests(some, key[0], threshold, exact)
                    yield give(1, some["node"].to_numpy()[rows], others, links)
    yield from leave()


def near_links(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", tile: int = 2000) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what hangs together.

    Returns for every row id_col, links (how many other rows it is linked with) and
    component_id (the least id it is connected with, itself included). Vectors that are
    null, empty, all zeros or hold null or non-finite numbers link with nothing, and
    vectors of different sizes don't link. A repeated row counts as another vector. Ids
    are whole numbers; rows with a null id link only with equal vectors. Vectors of one
    cell are dealt to tiles of ``tile``, or more where there would be over 5000 such cells.
    """
    kind = vectors.schema[id_col].dataType
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    def unify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch.column("vector"))
            yield pa.record_batch({"id": batch.column("id"), "vector": pa.array([None if x is None else x.tobytes() for x in units], pa.binary()),
                                   "digest": pa.array([None if x is None else hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in units], pa.binary())})

    rows = reliable_checkpoint(source.mapInArrow(unify, "id bigint, vector binary, digest binary"))
    classes = reliable_checkpoint(rows.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    count = classes.count()
    tile = max(tile, count // 5000)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) // 8 for x in batch.column("vector").to_pylist()], dtype=np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                units = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(-1, size)
                cells = cells_for(size, count, threshold)
                probes = np.concatenate([cells.ranked(units[k : k + 500], cells.probes) for k in range(0, len(units), 500)])
                codes, fits = codes_for(size).encode(units)
                yield pa.record_batch({"node": part.column("node"), "copies": part.column("copies"), "size": np.full(len(units), size), "home": probes[:, 0],
                                       "probes": pa.array([x.tobytes() for x in probes], pa.binary()), "vector": part.column("vector"),
                                       "code": pa.array([x.tobytes() for x in codes], pa.binary()), "fit": fits.astype(np.float64)})

    settled = reliable_checkpoint(classes.where("node is not null").mapInArrow(
        settle, "node bigint, copies bigint, size bigint, home bigint, probes binary, vector binary, code binary, fit double"))
    crowded = settled.groupBy("size", "home").count().where(F.col("count") > tile).collect()  # at most 5000 cells
    tiles = {(r.size, r.home): math.ceil(r["count"] / tile) for r in crowded}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector at home, and its code in all tiles where it may have neighbours."""
        def give(batch: pa.RecordBatch, out: list[tuple], guest: int) -> pa.RecordBatch:
            row, cell, at = np.array(out, np.int64).reshape(-1, 3).T
            shown = ("code", "fit") if guest else ("vector", "probes")
            taken = batch.select(["node", "copies", "size", "home", *shown]).take(pa.array(row))
            hidden = {c: pa.nulls(len(row), batch.schema.field(c).type) for c in ("vector", "probes", "code", "fit") if c not in shown}
            columns = {"cell": pa.array(cell), "tile": pa.array(at), "guest": pa.array(np.full(len(row), guest))} | dict(zip(taken.schema.names, taken.columns)) | hidden
            return pa.record_batch({c: columns[c] for c in PLACE})

        for batch in batches:
            homes, guests = [], []
            for k, (size, home, node, probes) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("size", "home", "node", "probes")))):
                own = node % tiles.get((size, home), 1)
                homes.append((k, home, own))
                for cell in np.frombuffer(probes, np.int64).tolist():
                    guests += [(k, cell, at) for at in range(own if cell == home else tiles.get((size, cell), 1))]
                if len(guests) >= PAIRS:
                    yield give(batch, guests, 1)
                    guests = []
            yield give(batch, homes, 0)
            yield give(batch, guests, 1)

    def compare(places: DataFrame, exact: bool) -> DataFrame:
        dealt = places.repartition(max(1, math.ceil(count / 2000)), "size", "cell", "tile").sortWithinPartitions("size", "cell", "tile", "guest")
        return reliable_checkpoint(dealt.mapInArrow(
            lambda batches: pair_links(batches, threshold, exact), "cell bigint, tile bigint, guest bigint, node bigint, other bigint, links bigint"))

    rough = compare(settled.mapInArrow(visit, ", ".join(f"{c} {kind}" for c, kind in PLACE.items())), exact=False)
    left = rough.where("links < 0").select("cell", "tile", "guest", "node")
    whole = settled.select("node", "copies", "size", "home", "vector", "probes")
    exact = compare(left.join(whole, "node").withColumn("probes", F.when(F.col("guest") == 0, F.col("probes"))), exact=True)
    checked = rough.unionByName(exact).where("links >= 0")
    linked = connected_components(checked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))
    found = (classes.select("digest", "node", "copies").join(linked, "node", "left").join(links, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.select("id", "digest").join(found, "digest", "left")
            .select(F.col("id").cast(kind).alias(id_col), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").cast(kind).alias("component_id")))
