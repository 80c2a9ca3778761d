"""Removal of passages that an earlier document has too.

Every window of ``size`` words gets a Rabin-Karp hash. Documents lie in blocks
of rising ids; a block sends each of its hashes once, packed by hash range.
There Spark groups them, and the blocks learn which of their hashes some earlier
block has: one bit for each. Repeated windows then merge into maximal intervals,
which are cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.arrays import prefix_sums, span_hashes, text_bytes, window_hashes, word_spans
from salesframe.llm.ranges import free_name, with_blocks


class BlockWindows:
    """The words and window hashes of one block's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, size: int):
        self.rows = table.take(pa.compute.sort_indices(table[id_col], null_placement="at_end")) if table.num_rows else table
        text = self.rows[text_col].combine_chunks()
        self.data, self.bounds = text_bytes(text.chunk(0) if isinstance(text, pa.ChunkedArray) and text.num_chunks else text)
        self.starts, self.ends, self.words = word_spans(self.data, self.bounds)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), *self.windows(size)]
        hashes, self.at, doc = map(np.concatenate, zip(*found))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        self.distinct = hashes[new]
        self.number = np.zeros(len(hashes), np.int64)
        self.number[order] = np.cumsum(new) - 1
        ids = self.rows[id_col].to_pandas().rank(method="dense", na_option="bottom").to_numpy() if len(hashes) else np.zeros(0)
        self.later = ids[doc] > ids[doc[order][new]][self.number]  # a smaller id of this block has the window

    def windows(self, size: int, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hash, first word and row of all windows, for a few rows at a time, as hashing takes many times the memory of a text."""
        row = 0
        while row < len(self.bounds) - 1:
            end = max(row + 1, int(np.searchsorted(self.bounds, self.bounds[row] + most, side="right")) - 1)
            words, base = slice(self.words[row], self.words[end]), self.bounds[row]
            sums = prefix_sums(self.data[base : self.bounds[end]])
            hashes = window_hashes(span_hashes(sums, self.starts[words] - base, self.ends[words] - base), size)
            doc = np.repeat(np.arange(row, end), np.diff(self.words[row : end + 1]))
            at = np.flatnonzero(doc[: len(hashes)] == doc[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
            yield hashes[at], at + words.start, doc[at]
            row = end


def packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as gaps, byte by byte, so that Spark's compression finds the zeros."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(packs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes, pack after pack, and how many each pack has."""
    counts = pa.compute.binary_length(packs).to_numpy().astype(np.int64) // 8
    out, at = np.zeros(counts.sum(), np.uint64), 0
    for pack, n in zip(packs, counts.tolist()):
        gaps = np.ascontiguousarray(np.frombuffer(pack.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
        np.cumsum(gaps, out=out[at : at + n])
        at += n
    return out, counts


def remove_repeats(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = 2_000_000, range_hashes: int = 2_000_000) -> DataFrame:
    """Cut out every word that lies in a window of ``size`` words which a smaller id's text has too.

    Words are runs of anything but ASCII white space. Windows are judged on the
    input, not on what is left. Returns the columns of ``docs`` with the text cut
    (each removed word goes with the white space after it; other texts stay as
    they are, null too) and the columns n_words and n_removed, which replace any
    of these names. Ids are numbers; a null id counts as larger than any other,
    and rows with equal ids keep what they share. Texts under ``size`` words and
    empty tables pass unchanged. Windows are compared by 64-bit hashes.
    """
    docs = docs.drop("n_words", "n_removed")
    block = free_name(docs, "block")
    dealt = with_blocks(docs, id_col, text_col, block, block_chars)
    ranges = max(1, math.ceil((docs.agg(F.sum(F.length(text_col))).first()[0] or 0) / 6 / range_hashes))
    limits = np.array([k * 2**64 // ranges for k in range(1, ranges)], dtype=np.uint64)

    def send(key: tuple, table: pa.Table) -> pa.Table:
        hashes = BlockWindows(table, id_col, text_col, size).distinct
        parts = np.split(hashes, np.searchsorted(hashes, limits))
        full = [k for k, x in enumerate(parts) if len(x)]
        return pa.table({"hash_range": pa.array(full, pa.int32()), "block": pa.array([key[0].as_py()] * len(full), pa.int32()), "hashes": pa.array([packed(parts[k]) for k in full], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        hashes, counts = unpacked(table["hashes"])
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), bool)
        hashes = hashes[order]
        again[order[1:]] = hashes[1:] == hashes[:-1]
        marks = [np.packbits(x).tobytes() for x in np.split(again, np.cumsum(counts)[:-1])]
        return pa.table({"block": table["block"], "hash_range": table["hash_range"], "hashes": pa.array(counts, pa.int64()), "seen": pa.array(marks, pa.binary())})

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        own = BlockWindows(table, id_col, text_col, size)
        marks = marks.sort_by("hash_range")
        seen = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for x, n in zip(marks["seen"].to_pylist(), marks["hashes"].to_pylist()))])
        first = own.at[seen[own.number] | own.later]
        change = np.zeros(len(own.starts) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + size, -1)
        removed = np.cumsum(change[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(removed)])[own.words]
        until = np.append(own.starts[1:], len(own.data))  # a word and the white space after it, within its row
        last = own.words[1:][np.diff(own.words) > 0] - 1
        until[last] = own.bounds[1:][np.diff(own.words) > 0]
        edge = np.zeros(len(own.data) + 1, np.int8)
        edge[own.starts[removed]] += 1
        np.subtract.at(edge, until[removed], 1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        gone = np.concatenate([[0], np.cumsum(np.where(removed, until - own.starts, 0))])
        ends = own.bounds - gone[own.words]
        column = own.rows.schema.get_field_index(text_col)
        kept = pa.LargeStringArray.from_buffers(own.rows.num_rows, pa.py_buffer(ends), pa.py_buffer(own.data[keep]))
        kept = pa.compute.if_else(own.rows[text_col].is_null(), pa.scalar(None, pa.large_string()), kept).cast(own.rows.schema.field(text_col).type)
        rows = own.rows.set_column(column, text_col, kept).drop_columns([block])
        return rows.append_column("n_words", pa.array(np.diff(own.words), pa.int64())).append_column("n_removed", pa.array(np.diff(sums), pa.int64()))

    sent = dealt.groupBy(block).applyInArrow(send, "hash_range int, block int, hashes binary")
    marks = sent.groupBy("hash_range").applyInArrow(compare, "block int, hash_range int, hashes bigint, seen binary")
    out = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy(block).cogroup(marks.groupBy("block")).applyInArrow(cut, out)
