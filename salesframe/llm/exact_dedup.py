"""Exact deduplication of texts with compressed radix tries.

Texts are dealt to partitions by length and content hash. A partition inserts
the full bytes of its distinct texts into a radix trie whose terminal nodes hold
the largest id and the number of rows. Each input partition first folds its own
copies, so a text that fills the corpus reaches the trie once per partition.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import partial
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rough bytes that a node takes besides its label.
NODE_BYTES = 300


class Node:
    """A trie node; ``label`` holds the bytes between its parent and it."""

    __slots__ = ("label", "children", "keep", "rows", "spilled")

    def __init__(self, label: bytes):
        self.label, self.children, self.keep, self.rows, self.spilled = label, {}, None, 0, None


class RadixTrie:
    """Owners of byte strings; a subtree moves to a file when memory runs out."""

    def __init__(self, memory: int):
        self.memory, self.used, self.root = memory, 0, Node(b"")

    def insert(self, key: bytes, keep: int | None, rows: int) -> None:
        """Add rows of one string; its terminal node keeps the largest id (null is least)."""
        node, at = self.root, 0
        while True:
            if node.spilled is not None:
                pickle.dump((key, keep, rows), node.spilled)
                return
            if at == len(key):
                node.rows += rows
                node.keep = keep if node.keep is None else node.keep if keep is None else max(keep, node.keep)
                if self.used > self.memory:
                    self.spill()
                return
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.used += NODE_BYTES + len(child.label)
            elif key[at : at + len(child.label)] != child.label:
                child = self.split(node, child, key[at : at + len(child.label)])
            node, at = child, at + len(child.label)

    def split(self, parent: Node, child: Node, other: bytes) -> Node:
        """Put a node where the child's label and ``other`` part."""
        low, high = 1, min(len(child.label), len(other))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if child.label[:middle] == other[:middle] else (low, middle - 1)
        upper = Node(child.label[:low])
        parent.children[upper.label[0]] = upper
        child.label = child.label[low:]
        upper.children[child.label[0]] = child
        self.used += NODE_BYTES
        return upper

    def spill(self) -> None:
        """Write the branches below the first fork to files, which later strings join."""
        fork, prefix = self.root, b""
        while len(fork.children) == 1 and not fork.rows:
            (fork,) = fork.children.values()
            prefix += fork.label
        for child in fork.children.values():
            if child.children and child.spilled is None:
                file = tempfile.TemporaryFile()
                for entry in self.entries(child, prefix + child.label):
                    pickle.dump(entry, file)
                for below in spilled_nodes(child):
                    for entry in read_entries(below.spilled):
                        pickle.dump(entry, file)
                child.children, child.keep, child.rows, child.spilled = {}, None, 0, file
        self.used = sum(NODE_BYTES + len(c.label) for c in fork.children.values())
        self.memory = max(self.memory, 2 * self.used)

    def entries(self, node: Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        """Every string below the node in memory, with the id it keeps and its rows."""
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.rows:
                yield prefix, node.keep, node.rows
            stack.extend((child, prefix + child.label) for child in node.children.values() if child.spilled is None)

    def owners(self) -> Iterator[tuple[bytes, int | None, int]]:
        """All strings; each spilled subtree is built anew by itself."""
        yield from self.entries(self.root, b"")
        for node in spilled_nodes(self.root):
            below = RadixTrie(self.memory)
            for entry in read_entries(node.spilled):
                below.insert(*entry)
            yield from below.owners()


def spilled_nodes(top: Node) -> Iterator[Node]:
    """The nodes from ``top`` down whose strings lie in files."""
    stack = [top]
    while stack:
        node = stack.pop()
        stack.extend(node.children.values())
        if node.spilled is not None:
            yield node


def read_entries(file: IO[bytes]) -> Iterator[tuple[bytes, int | None, int]]:
    """What was written to a spill file, which is closed and gone afterwards."""
    with file:
        file.seek(0)
        while True:
            try:
                entry = pickle.load(file)
            except EOFError:
                return
            yield entry


def distinct_texts(batches: Iterator[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    """One row (id, text, rows) for each distinct text of a partition."""
    trie = RadixTrie(memory)
    for batch in batches:
        for key, keep, rows in zip(*(batch.column(name).to_pylist() for name in ("text", "id", "rows"))):
            trie.insert(key.encode(), keep, rows)
    out, size = [], 0
    for entry in trie.owners():
        out.append(entry)
        size += len(entry[0])
        if size > 8 << 20:
            yield as_batch(out, batch.schema)
            out, size = [], 0
    if out:
        yield as_batch(out, batch.schema)


def as_batch(entries: list[tuple[bytes, int | None, int]], schema: pa.Schema) -> pa.RecordBatch:
    texts, ids, rows = zip(*entries)
    columns = {"id": ids, "text": [x.decode() for x in texts], "rows": rows}
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], names=schema.names)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", memory: int = 128 << 20) -> DataFrame:
    """Decide for every row whether it stays: of equal texts, the one with the largest id.

    Returns id_col, keep_id (the id that stays), group_size (rows with the text),
    kept and text_sha256, one row for each input row. Texts are equal when their
    bytes are; null counts as empty. A null id is less than any other. Rows that
    share both id and text stay or go together. ``memory`` bounds the trie of a
    task in bytes; beyond it, subtrees wait in temporary files of that task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.lit(1).cast("bigint").alias("rows"))
    find = partial(distinct_texts, memory=memory)
    owners = (rows.mapInArrow(find, rows.schema)
              .repartition(F.octet_length("text"), F.xxhash64("text")).mapInArrow(find, rows.schema)
              .select(F.sha2("text", 256).alias("text_sha256"), F.col("id").alias("keep_id"), F.col("rows").alias("group_size")))
    return (rows.select("id", F.sha2("text", 256).alias("text_sha256")).join(owners, "text_sha256")
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
