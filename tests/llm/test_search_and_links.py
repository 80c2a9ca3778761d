"""Conversation trees, links between embeddings and ranked search, each against a plain version."""

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa

from salesframe.llm import embedding_links, prefix_tree, ranked_search


def plain_tree(conversations):
    """Every beginning of the conversations (id: turns) with its figures, worked out one by one."""
    members = collections.defaultdict(list)
    for i in sorted(conversations):
        for k in range(len(conversations[i]) + 1):
            members[conversations[i][:k]].append(i)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    children.update(k[:-1] for k in members if k)
    for node, own in members.items():
        for k in range(len(node) + 1):
            saved[node[:k]] += (len(own) - 1) * (len(node[-1][1]) if node else 0)
            leaves[node[:k]] += not children[node]
    ends = {n: ",".join(str(i) for i in own if conversations[i] == n) for n, own in members.items()}
    return collections.Counter((own[0], len(n), members[n[:-1]][0] if n else None, len(own), children[n], leaves[n], saved[n],
                                hashlib.sha256(ends[n].encode()).hexdigest()) for n, own in members.items())


def test_beginnings_of_conversations_across_shards(spark):
    rng = np.random.default_rng(3)
    # made-up turns: few different ones, so that many conversations share their beginning, and one very common conversation
    talks = {i: tuple(("user", "é" * int(x)) for x in rng.integers(0, 3, rng.integers(1, 6))) for i in range(300)}
    talks |= {i: (("user", "hi"), ("bot", "")) for i in range(300, 500)} | {500: (("", ""),), 501: tuple(("user", "é" * (k % 2)) for k in range(400))}
    rows = [(i, None if k == 0 else k, role or None, text or None, "x") for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id bigint, turn int, role string, text string, path string").repartition(5)
    coded = prefix_tree.code_turns(turns).unionByName(spark.createDataFrame([(502, None)], "id bigint, turns array<struct<code: string, chars: int>>"))
    expected = plain_tree(talks | {502: ()})
    for size in (60, 100_000):
        assert collections.Counter(map(tuple, prefix_tree.prefix_tree(coded, shard_turns=size).collect())) == expected
    assert prefix_tree.prefix_tree(coded.limit(0)).count() == 0


def plain_links(vectors, threshold):
    units = np.array([np.array(x) / np.linalg.norm(x) for x in vectors])
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    label = np.arange(len(units))
    for _ in label:
        label = np.array([min([label[k], *label[near[k]]]) for k in range(len(units))])
    return near.sum(axis=1).tolist(), label.tolist()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    heart = rng.standard_normal((6, 24))
    # made-up groups: one large and wide, some small, copies, and vectors at all angles from one of them
    vectors = np.concatenate([heart[0] + 0.25 * rng.standard_normal((250, 24)), np.repeat(heart[1:3], 40, axis=0), rng.standard_normal((300, 24)),
                              heart[3] + np.linspace(0, 1, 60)[:, None] * rng.standard_normal((60, 24))]).tolist()
    links, groups = plain_links(vectors, 0.9)
    odd = [None, [], [0.0] * 24, [math.nan] * 24, [1.0, None], [math.inf, 1.0], [1.0, 0.0], [0.0, 2.0]]
    same = range(250, 290)  # equal to the vector of the row without an id
    rows = [(k, x, k) for k, x in enumerate(vectors + odd)] + [(None, vectors[250], 0)]
    expected = {k: (links[k] + (k in same), groups[k]) for k in range(len(vectors))} | {len(vectors) + k: (0, len(vectors) + k) for k in range(len(odd))}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell bigint").repartition(3)
    for tile in (40, 2000):
        got = {r.vec_id: (r.links, r.component_id) for r in embedding_links.near_links(table, tile=tile).collect()}
        assert got.pop(None) == (len(same), min(same))
        assert got == expected
    assert embedding_links.near_links(table.limit(0)).count() == 0


def test_pairs_at_the_threshold_meet_in_a_cell():
    cells, rng = embedding_links.cells_for(32, 100_000, 0.9), np.random.default_rng(11)
    a, b = rng.standard_normal((2, 4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + math.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    one, two = (cells.ranked(x, cells.probes) for x in (a, b))
    assert ((one == two[:, :1]).any(axis=1) | (two == one[:, :1]).any(axis=1)).mean() > 0.99
    codes = embedding_links.codes_for(32)
    signs, fits = codes.encode(b)
    reach = [codes.may_reach(a[k : k + 1], signs[k : k + 1], fits[k : k + 1], 0.9)[0, 0] for k in range(len(a))]
    assert all(reach)
    assert codes.may_reach(a[:200], signs[200:400], fits[200:400], 0.9).mean() < 0.02


def plain_search(docs, query, most):
    """BM25 in whole numbers over texts by id, one document at a time."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))

    counts = {i: collections.Counter(words(text)) for i, text in docs}
    lengths = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(map(bool, lengths.values())), sum(lengths.values())
    scores = collections.Counter()
    for word in words(query):
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(word in c for c in counts.values()) + 1)))
        for i, c in counts.items():
            scores[i] += weight * (10**9 * c[word] // (1000 * c[word] + 8 * (25 + 75 * lengths[i] * n // total)))
    return sorted((-score, i) for i, score in scores.items() if score > 0)[:most]


def test_ranked_search_equals_plain_scoring(spark):
    rng = np.random.default_rng(6)
    lexicon = [f"w{k}" for k in range(40)] + ["Élan", "ÉLAN", "x9", "漢字"]
    odds = 1 / np.arange(1, len(lexicon) + 1)
    texts = [" ".join(rng.choice(lexicon, rng.integers(0, 60), p=odds / odds.sum())) for _ in range(700)]
    docs = list(enumerate(texts + [None, "", "...", texts[5], texts[5], "w1 " * 30_000]))
    queries = [(1, "W3 w20, w20 x9"), (2, texts[5]), (3, None), (4, "unheard of"), (1, "w0"), (None, "élan Élan 漢字-w39"), (7, " ".join(lexicon))]
    table = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    expected = sorted((str(q), rank + 1, i, -score) for q, text in queries for rank, (score, i) in enumerate(plain_search(docs, text, 5)))
    for together in (2, 1000):
        got = ranked_search.search(table, asked, most=5, together=together).collect()
        assert sorted((str(r.item_id), r["rank"], r.doc_id, r.score) for r in got) == expected
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_search_skips_blocks_that_cannot_score():
    import pyarrow as pa

    texts = pa.array(["common"] * 2000 + ["common rare"] * 12 + ["common"] * 2000)
    asked = ranked_search.Queries.of(pa.array(["common rare"]))
    segment = ranked_search.Segment(texts, asked.vocabulary, len(texts), len(texts) + 12)
    best, weights = ranked_search.Best(10), np.where(segment.row[asked.terms] < 0, 5000, 1)  # the rare word counts for more
    assert best.search(segment, np.arange(len(texts)), asked.terms, weights) <= 2
    assert best.ids.tolist() == list(range(2000, 2010))


def test_visiting_vectors_are_compared_as_they_come():
    asked, kinds = [], {"bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64()}

    def row(node, guest):
        values = {"cell": 3, "tile": 0, "guest": guest, "node": node, "copies": 1, "size": 8, "home": 5 if guest else 3,
                  "vector": np.eye(8)[0].tobytes(), "probes": None if guest else np.array([3, 5]).tobytes(), "code": None, "fit": None}
        return pa.record_batch({c: pa.array([values[c]], kinds[kind]) for c, kind in embedding_links.PLACE.items()})

    def rows():
        yield row(1, 0)
        for node in range(10, 15):
            asked.append(node)
            yield row(node, 1)

    found = embedding_links.pair_links(rows(), 0.9, exact=True)
    links = next(found).to_pylist()
    assert asked == [10]
    links += [r for batch in found for r in batch.to_pylist()]
    assert {r["node"]: (r["other"], r["links"]) for r in links} == {1: (1, 5)} | {n: (1, 1) for n in range(10, 15)}
