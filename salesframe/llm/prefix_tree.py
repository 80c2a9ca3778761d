"""The tree of all beginnings that conversations share.

Conversations are sorted by their turns and dealt to range shards, where each
distinct one is put into a ternary search tree over the shard's numbered turns. A
beginning that several shards have lies on the edge of each; these few nodes are
merged afterwards, and what more than one shard counted is taken off again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import reliable_checkpoint

#: Hex digits of a turn's code.
CODE = 32
#: What the root is called; other nodes are called by a digest of their turns.
ROOT = b""
NODES = ("shard int, node binary, parent binary, depth bigint, chars bigint, least bigint, members bigint, children bigint, "
         "leaves bigint, saved bigint, ends string, parent_least bigint, edge boolean, parent_edge boolean")


def code_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id and turns, an array of (code, chars) in order of ``turn_col``.

    Equal codes mean equal role and text; chars is the length of the text. A null
    turn number comes first, turns of equal number follow each other by code, and
    null roles and texts are empty. Rows without an id belong to no conversation
    and are left out. Texts themselves are not shuffled.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("code"), F.length(text).alias("chars"))
    return (turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("id", F.transform("turns", lambda t: F.struct(t["code"], t["chars"])).alias("turns")))


class TernaryTree:
    """A ternary search tree over sequences of numbers.

    Its nodes are the beginnings of the sequences. Node 0 is the empty one, and every
    node has a greater number than its parent.
    """

    def __init__(self, sequences: list[list[int]]):
        """Sequences are distinct and sorted; putting in the middle ones first keeps the tree balanced."""
        self.symbol, self.parent, self.lower, self.higher, self.below = [-1], [-1], [0], [0], [0]
        self.last = [0] * len(sequences)  # node of each whole sequence
        waiting = [(0, len(sequences))]
        for start, end in waiting:
            if start < end:
                middle = (start + end) // 2
                self.last[middle] = self.insert(sequences[middle])
                waiting += [(start, middle), (middle + 1, end)]

    def insert(self, sequence: list[int]) -> int:
        symbol, node = self.symbol, 0
        for x in sequence:
            branch, at, where = self.below, node, self.below[node]
            while where and symbol[where] != x:
                branch, at = (self.lower if x < symbol[where] else self.higher), where
                where = branch[at]
            if not where:
                where = branch[at] = len(symbol)
                symbol.append(x)
                self.parent.append(node)
                for links in (self.lower, self.higher, self.below):
                    links.append(0)
            node = where
        return node

    def line(self, node: int) -> list[int]:
        """The node and all beginnings of it, from the root on."""
        out = [node]
        while out[-1]:
            out.append(self.parent[out[-1]])
        return out[::-1]


def shard_nodes(shard: int, paths: list[str], chars: list[list[int]], least: list[int], members: list[int], ends: list[str]) -> pa.RecordBatch:
    """All nodes of a shard's distinct conversations, given in order, with what the shard knows of each."""
    codes, flat = np.unique(np.array([p[k : k + CODE] for p in paths for k in range(0, len(p), CODE)], dtype=f"S{CODE}"), return_inverse=True)
    flat, bounds = flat.tolist(), [0, *accumulate(len(p) // CODE for p in paths)]
    tree = TernaryTree([flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
    n = len(tree.symbol)
    size, lowest, total, own_ends = [0] * n, [None] * n, [0] * n, [None] * n
    for k, node in enumerate(tree.last):
        total[node], lowest[node], own_ends[node] = members[k], least[k], ends[k]
        for at, length in zip(tree.line(node)[1:], chars[k]):
            size[at] = length
    depth, name = [0] * n, [ROOT] * n
    for node in range(1, n):  # parents come before their children
        up = tree.parent[node]
        depth[node] = depth[up] + 1
        name[node] = hashlib.blake2b(name[up] + codes[tree.symbol[node]], digest_size=16).digest()
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # and children after them
        leaves[node] += not children[node]
        saved[node] += (total[node] - 1) * size[node]
        if node:
            up = tree.parent[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            total[up] += total[node]
            lowest[up] = lowest[node] if lowest[up] is None else min(lowest[up], lowest[node])
    edge = np.zeros(n, bool)
    edge[tree.line(tree.last[0]) + tree.line(tree.last[-1])] = True
    parent = [0, *tree.parent[1:]]
    return pa.record_batch({
        "shard": np.full(n, shard, np.int32), "node": pa.array(name, pa.binary()), "parent": pa.array([None, *(name[p] for p in parent[1:])], pa.binary()),
        "depth": np.array(depth), "chars": np.array(size), "least": pa.array(lowest, pa.int64()), "members": np.array(total), "children": np.array(children),
        "leaves": np.array(leaves), "saved": np.array(saved), "ends": pa.array(own_ends, pa.string()),
        "parent_least": pa.array([lowest[p] for p in parent], pa.int64()), "edge": edge, "parent_edge": edge[parent]})


def gather_copies(batches: Iterator[pa.RecordBatch], most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows (path, chars, id) of equal path into rows of up to ``most`` ids, written as text."""
    path, chars, ids = None, None, []

    def row() -> pa.RecordBatch:
        return pa.record_batch({"path": [path], "chars": pa.array([chars], pa.list_(pa.int32())), "least": pa.array([ids[0]], pa.int64()),
                                "members": pa.array([len(ids)], pa.int64()), "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for own, length, i in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "id"))):
            if ids and (own != path or len(ids) == most):
                yield row()
                ids = []
            path, chars = own, length
            ids.append(i)
    if ids:
        yield row()


def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all rows of ``gather_copies`` in this partition, sorted by path and id."""
    paths, chars, least, members, digests = [], [], [], [], []
    for batch in batches:
        for path, length, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "chars", "least", "members", "ids"))):
            if paths and path == paths[-1]:
                members[-1] += n
                digests[-1].update(b"," + ids.encode())
            else:
                for out, x in zip((paths, chars, least, members, digests), (path, length, first, n, hashlib.sha256(ids.encode()))):
                    out.append(x)
    if paths:
        yield shard_nodes(TaskContext.get().partitionId(), paths, chars, least, members, [x.hexdigest() for x in digests])


def merge_edges(edges: DataFrame) -> DataFrame:
    """One row for every node on a shard's edge.

    A node that two neighbouring shards have was counted in both: as a child, with
    one saving too few for its text, and, if a conversation ends there and the next
    shard has its continuation, as a leaf. The same goes for all nodes above it.
    """
    seen = Window.partitionBy("node").orderBy("shard")
    upwards = Window.partitionBy("shard").orderBy(F.desc("depth"))
    met = (edges.withColumn("before", F.lag("children").over(seen)).where("before is not null")
           .select("shard", "node", F.lit(0).alias("members"), F.when(F.row_number().over(upwards) > 1, -1).otherwise(0).alias("children"),
                   (-F.max((F.col("before") == 0).cast("int")).over(upwards)).alias("leaves"), F.sum("chars").over(upwards).alias("saved")))
    both = edges.unionByName(met, allowMissingColumns=True)
    return both.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("least").alias("least"), F.max("ends").alias("ends"),
                                    *(F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")))


def prefix_tree(conversations: DataFrame, shard_turns: int = 100_000) -> DataFrame:
    """Every distinct beginning of the conversations (id, turns), as ``code_turns`` gives them.

    Returns per node: least (the smallest id of its members, which are all
    conversations that begin so), depth (number of turns), parent_least, members,
    children, leaves (nodes without children in its subtree, itself included),
    saved (over its subtree, the characters of each node's last text that need
    not be stored again for each further member) and ends_sha256 (of the ids that end
    here, ascending, joined by commas). Null turns are an empty conversation, which
    ends at the root; a table without rows has no nodes. Ids are whole numbers.
    All ids that end at one node pass through one task as text, as SHA-256
    asks, but are never held together. A shard has about ``shard_turns`` turns.
    """
    coded = reliable_checkpoint(conversations.select(F.col("id").cast("bigint").alias("id"), F.coalesce(F.array_join("turns.code", ""), F.lit("")).alias("path"),
                                                     F.coalesce("turns.chars", F.array().cast("array<int>")).alias("chars")))
    total = coded.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = max(1, math.ceil(total / shard_turns))
    copies = (coded.repartitionByRange(shards, "path", "id").sortWithinPartitions("path", "id")
              .mapInArrow(gather_copies, "path string, chars array<int>, least bigint, members bigint, ids string"))
    copies = reliable_checkpoint(copies)
    nodes = reliable_checkpoint(copies.repartitionByRange(shards, "path").sortWithinPartitions("path", "least").mapInArrow(build_shard, NODES))

    edges, inner = nodes.where("edge"), nodes.where("not edge")
    merged = reliable_checkpoint(merge_edges(edges))
    above = merged.select(F.col("node").alias("parent"), F.col("least").alias("parent_least"))
    # every shard gets its own copy of the edge nodes, so that the children of a common one are joined shard by shard
    own_above = edges.select("shard", F.col("node").alias("parent")).join(above, "parent")
    found = (inner.where("not parent_edge")
             .unionByName(inner.where("parent_edge").drop("parent_least").join(own_above, ["shard", "parent"]))
             .unionByName(merged.join(above, "parent", "left"), allowMissingColumns=True))
    return found.select("least", "depth", "parent_least", "members", "children", "leaves", "saved", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
