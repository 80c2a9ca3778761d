"""Packing tokenised documents into training sequences of a fixed size.

Each partition encodes its documents, cuts those longer than a sequence, and
packs the pieces by best fit. Nearly full sequences are final. The others go on
as single items to fewer, larger groups, level by level, until they no longer
join up. Only lengths and places move between tasks, never token ids.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.arrays import slices
from salesframe.llm.encoders import word_bpe
from salesframe.session import reliable_checkpoint


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = made = 0  # bit r of rooms: some bin has room r
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            to = with_room[room].pop()
            rooms ^= (not with_room[room]) << room
        else:
            room, to, made = size, made, made + 1
        bins[k], offsets[k] = to, size - room
        if left := room - length:
            with_room[left].append(to)
            rooms |= 1 << left
    return bins, offsets


def merge_bins(bins: pa.Table, size: int) -> pa.Table:
    """Best-fit whole bins (fill, members) into bins again."""
    into, base = best_fit(bins["fill"].to_numpy(), size)
    order = np.lexsort((base, into))
    members = bins["members"].combine_chunks()
    members = (members.chunk(0) if isinstance(members, pa.ChunkedArray) else members).take(pa.array(order))
    counts = members.value_lengths().to_numpy(zero_copy_only=False)
    flat = members.flatten()
    fields = {f.name: flat.field(f.name) for f in flat.type}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(base[order], counts).astype(np.int64))
    made = int(into.max()) + 1 if len(into) else 0
    ends = np.concatenate([[0], np.cumsum(np.bincount(into[order], weights=counts, minlength=made))]).astype(np.int32)
    fill = np.bincount(into, weights=bins["fill"].to_numpy(), minlength=made).astype(np.int64)
    structs = pa.StructArray.from_arrays(list(fields.values()), fields=list(flat.type))
    return pa.table({"fill": fill, "members": pa.ListArray.from_arrays(pa.array(ends), structs)})


def encoded_pieces(batch: pa.RecordBatch, id_col: str, text_col: str, tokenizer: str, size: int, end_id: int) -> pa.Table:
    """One bin for each piece of the batch's documents."""
    ids, at = word_bpe(tokenizer)(batch.column(text_col))
    ids = np.insert(ids, at[1:], end_id).astype("<u4")
    at = at + np.arange(len(at))
    counts = -(-np.diff(at) // size)
    row = np.repeat(np.arange(len(counts)), counts)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = piece * size
    length = np.minimum(size, np.diff(at)[row] - start)
    raw = memoryview(ids.tobytes())
    crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((at[row] + start).tolist(), (at[row] + start + length).tolist())]
    fields = [batch.column(id_col).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.zeros(len(row), np.int64))]
    structs = pa.StructArray.from_arrays(fields, names=[id_col, "piece", "start", "length", "ids_crc32", "offset"])
    return pa.table({"fill": length, "members": pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32)), structs)})


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", group_rows: int = 100_000, nearly_full: float = 0.995) -> DataFrame:
    """Place every document, as tokens and a closing ``end_id``, in sequences of at most ``size``.

    Returns a row for each piece: id_col, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there; no gaps). A null or empty
    text is the closing id alone. Only documents longer than a sequence are cut.
    Rows with equal or null ids are packed each by itself. ``group_rows`` bounds
    what one task packs at once; no rows give no sequences.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"fill bigint, members array<struct<`{id_col}`: {kind}, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>>"

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in slices(batch, text_col, 2 << 20):
                held.append(encoded_pieces(part, id_col, text_col, tokenizer, size, end_id))
                n += held[-1].num_rows
                if n >= group_rows:
                    yield from merge_bins(pa.concat_tables(held), size).to_batches()
                    held, n = [], 0
        if n:
            yield from merge_bins(pa.concat_tables(held), size).to_batches()

    full = F.col("fill") >= int(size * nearly_full)
    bins = reliable_checkpoint(docs.select(id_col, text_col).mapInArrow(local, schema))
    done, rest = [bins.where(full)], bins.where(~full)
    left = rest.count()
    while left > 1:
        groups = math.ceil(left / group_rows)
        merged = reliable_checkpoint(
            rest.withColumn("part", F.pmod(F.xxhash64(F.lit(left), F.element_at("members", 1)), F.lit(groups)))
            .groupBy("part").applyInArrow(lambda t: merge_bins(t.select(["fill", "members"]), size), schema))
        now = merged.where(~full).count()
        done.append(merged.where(full))
        rest = merged.where(~full)
        if groups == 1 or now > 0.98 * left:  # what is left does not join up
            break
        left = now
    for more in done:
        rest = rest.unionByName(more)
    return (rest.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")
            .select(id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
