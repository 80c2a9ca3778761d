"""Training-order shards: token sequences in a keyed random order, at fixed strides.

Texts of one input split are encoded, joined and cut into sequences of equal
length. A keyed permutation of 0 … n-1 gives each sequence its slot in training,
without a sort or a stored order. A shard holds a range of slots in order, so a
reader finds slot s at s // per_shard and can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.arrays import mix, slices
from salesframe.llm.encoders import byte_bpe


def permuted(numbers: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where a permutation of 0 … n-1, chosen by ``key``, puts the numbers.

    A Feistel network permutes the next even power of two; results outside of
    the range go through it again until they fall inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 0x9E3779B97F4A7C15 + k * 0xD1342543DE82EF95) % 2**64)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def cut_sequences(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, end_id: int) -> Iterator[tuple[tuple[str, int], int, np.ndarray]]:
    """Split, number of the first sequence within it, and whole sequences, as they fill up."""
    split, rest, made = None, np.zeros(0, np.uint32), 0

    def filled_up() -> np.ndarray:
        return np.append(rest, np.full(-len(rest) % length, end_id, np.uint32)).reshape(-1, length)

    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            keys = list(zip(part.column("file").to_pylist(), part.column("start").to_pylist()))
            ids, at = byte_bpe(tokenizer)(part.column("text"))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            for k, key in enumerate(keys):
                if key != split:
                    if len(rest):
                        yield split, made, filled_up()
                    split, rest, made = key, np.zeros(0, np.uint32), 0
                last = k + 1 == len(keys) or keys[k + 1] != key
                if k == 0 or keys[k - 1] != key:
                    first = at[k]
                if last:
                    rest = np.append(rest, ids[first : at[k + 1]])
                    whole = len(rest) // length
                    if whole:
                        yield split, made, rest[: whole * length].reshape(-1, length)
                    rest, made = rest[whole * length :], made + whole
    if len(rest):
        yield split, made, filled_up()


def write_shards(docs: DataFrame, path: str, tokenizer: str, length: int = 1024, per_shard: int = 4096, end_id: int = 50256,
                 key: int = 1, text_col: str = "text") -> int:
    """Write all texts as shards below ``path``, a new folder, and return the number of sequences.

    ``docs`` must come straight from files, whose splits name the sequences: one
    pass counts those of each split and one writes them. Every text ends with
    ``end_id``; null texts are empty. The last sequence of a split is filled up
    with it. A sequence is ``length`` ids of 16 bits, little-endian, and a zero
    id that ends it. No rows give no shards.
    """
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), first, found in cut_sequences(batches, tokenizer, length, end_id):
            yield pa.record_batch({"file": [file], "start": pa.array([start], pa.int64()), "n": pa.array([first + len(found)], pa.int64())})

    splits = rows.mapInArrow(count, "file string, start bigint, n bigint").groupBy("file", "start").agg(F.max("n").alias("n")).orderBy("file", "start").collect()
    ends = np.cumsum([r.n for r in splits], dtype=np.int64)
    total = int(ends[-1]) if splits else 0
    before = {(r.file, r.start): int(end) - r.n for r, end in zip(splits, ends)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, first, found in cut_sequences(batches, tokenizer, length, end_id):
            slots = permuted(before[split] + first + np.arange(len(found)), total, key)
            yield pa.record_batch({"shard": pa.array(slots // per_shard), "slot": pa.array(slots), "ids": pa.array([x.tobytes() for x in found.astype("<u2")], pa.binary())})

    (rows.mapInArrow(place, "shard bigint, slot bigint, ids binary").repartition("shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string")).write.partitionBy("shard").option("lineSep", "\0\0").text(path))
    return total


def read_shards(spark: SparkSession, path: str, length: int = 1024, per_shard: int = 4096, from_slot: int = 0) -> DataFrame:
    """Sequences (slot, ids as bytes) from a slot on; earlier shards are not read."""
    stride = 2 * (length + 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                content = content.as_buffer()
                slots = np.arange(len(content) // stride) + shard * per_shard
                skip = max(0, from_slot - shard * per_shard)
                yield pa.record_batch({"slot": pa.array(slots[skip:]), "ids": pa.array([content[k * stride : (k + 1) * stride - 2].to_pybytes() for k in range(skip, len(slots))], pa.binary())})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where(F.col("shard") >= from_slot // per_shard)
            .select(F.col("shard").cast("bigint"), "content").mapInArrow(split, "slot bigint, ids binary"))
