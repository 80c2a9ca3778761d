"""Small tables with odd rows, each compared with a plain version of the job."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesframe.llm import (encoders, exact_dedup, fingerprints, jobs, ngram_join, sentencepiece_codec, sequence_packing,
                            site_quality, substring_dedup, token_shards, toxicity, warc_archive)

LONG = " ".join(f"w{k}" for k in range(300))
#: Made-up texts: null, empty, blank, short, repeated, shared passages and one long word.
TEXTS = [None, "", " \n\t", "one", "one", LONG, LONG + " end", "start " + LONG[:700], "é" * 5000, "Ünï cödé 漢字 ▁ x", LONG.upper(), "a b  c\r\nd"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k + 1, text, "en", k, 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, block string, n_words int, score int").repartition(3)


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[text or ""].append(k + 1)
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs, memory=2000).collect()}
    assert len(got) == len(TEXTS)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_trie_that_spills_keeps_every_string():
    rng = np.random.default_rng(1)
    keys = ["".join(rng.choice(list("ab"), rng.integers(0, 12))).encode() for _ in range(3000)]
    trie, expected = exact_dedup.RadixTrie(3000), {}
    for k, key in enumerate(keys):
        trie.insert(key, k, 1)
        expected[key] = (k, expected.get(key, (0, 0))[1] + 1)
    found = list(trie.owners())
    assert len(found) == len(expected) and {key: (keep, rows) for key, keep, rows in found} == expected


def test_repeated_passages(docs):
    words = {k + 1: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in enumerate(TEXTS)}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    cut = substring_dedup.remove_repeats(docs, block_chars=1500, range_hashes=50)
    assert set(cut.columns) == set(docs.columns) | {"n_removed"}
    for r in cut.collect():
        own = words[r.doc_id]
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert (r.text or "").split() == [w for k, w in enumerate(own) if k not in gone]
        assert gone or r.text == TEXTS[r.doc_id - 1]


def test_windows_take_little_more_memory_than_the_text():
    import tracemalloc

    text = " ".join(f"word{k}" for k in range(5000))
    table = pa.table({"doc_id": range(60), "text": [text] * 60})
    tracemalloc.start()
    found = substring_dedup.BlockWindows(table, "doc_id", "text", 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.at) == 60 * 4988 and len(found.distinct) == 4988
    assert peak < 15 * table.nbytes


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    path = encoders.tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = sequence_packing.pack_documents(docs, path, size=64, group_rows=5).collect()
    for k, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == k + 1), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [(n, a, min(64, len(ids) - a)) for n, a in enumerate(range(0, len(ids), 64))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_near_classes_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"word{k}" for k in rng.integers(0, 500, 120)]
    texts = {}
    for i in range(60):  # made-up edits of one text, some far from the others
        words = list(base)
        for at in rng.integers(0, len(words), i % 9):
            words[at] = f"new{rng.integers(1000)}"
        texts[i] = " ".join(words)
    texts |= {100: None, 101: "", 102: "...", 103: "Two words", 104: "two, words!"}
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {text or ""}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for tile in (1000, 7):
        got = {r.doc_id: r for r in ngram_join.near_classes(rows, tile=tile).collect()}
        for i in sets:
            reached, todo = {i}, [i]
            while todo:
                new = near[todo.pop()] - reached
                reached |= new
                todo.extend(new)
            assert (got[i].links, got[i].class_id) == (len(near[i]), min(reached))


def test_archive_round_trip(spark, tmp_path):
    border = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny"  # made up to look like the border between records
    pages = [(1, "http://a/b c\n", border), (2, None, "é" * 50), (3, "u", None), (4, "u", "é" * 50), (5, "u", "WARC/1.1\r\n"), (6, "u", "z" * 99)]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), str(tmp_path / "w"), least_revisit=60, chunk_bytes=16)
    got = {int(r.record): r for r in warc_archive.check_payloads(warc_archive.read_chunks(spark, str(tmp_path / "w"))).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].bytes, got[i].digest, got[i].intact) == (len(data), hashlib.sha1(data).hexdigest(), True)
        assert (got[i].kind, got[i].refers_to) == (("revisit", "4") if i == 2 else ("response", None))


def test_fingerprints_and_next_document(docs):
    order = sorted(range(len(TEXTS)), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs, chars=500).collect()}
    for at, k in enumerate(order):
        text, after = TEXTS[k] or "", TEXTS[order[(at + 1) % len(order)]] or ""
        n = len(text) // 3
        assert (got[k + 1].n_chars, got[k + 1].edited_text) == (len(text), text[: len(text) - n] + after[:n])
        assert 0 <= got[k + 1].near_edited <= 1 and 0 <= got[k + 1].near_next <= 1
    assert got[4].fingerprint == got[5].fingerprint and got[1].fingerprint == ""
    assert got[7].near_next > 0.9  # it only adds a word to the next document


def plain_anchors(text):
    """The places and words of a text's closed syncmers, found run by run."""
    words = [None] * (fingerprints.K - 1) + [w for w in re.split(r"[\t-\r ]+", text) if w] + [None] * (fingerprints.K - 1)
    rank = {w: xxhash.xxh64(w.encode(), seed=42).intdigest() for w in words if w is not None}
    rank = {w: h - 2**64 if h >= 2**63 else h for w, h in rank.items()} | {None: 2**63 - 1}
    runs = [words[i:i + fingerprints.K] for i in range(len(words) - fingerprints.K + 1)]
    return [tuple(r) for r in runs if any(w is not None for w in r) and min(rank[r[0]], rank[r[-1]]) == min(rank[w] for w in r)]


def test_anchors_and_likeness_match_plain_version(spark):
    words = [f"w{k % 23}" for k in range(90)]
    texts = ["", "one", "one two", " ".join(words[:39]), " ".join(words[:40]), " ".join(words[:41]), " ".join(words), "x " * 30, "é\u00a0漢 b"]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for k, text in enumerate(texts):
        mine = plain_anchors(text)
        marks = [got[k].fingerprint[i:i + 8] for i in range(0, len(got[k].fingerprint), 8)]
        assert len(marks) == len(mine) and len(set(zip(marks, mine))) == len(set(mine)) and (mine or not text)
        for other, near in ((got[k].edited_text, got[k].near_edited), (texts[k - 1], got[k].near_next)):
            a, b = set(mine), set(plain_anchors(other))
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_sentencepiece_ids_equal_the_library(docs):
    import sentencepiece

    path = encoders.tokenizer_path("piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, path), path).collect():
        assert r.ids == (None if r.text is None else plain.encode(r.text))
        assert r.decoded == (None if r.text is None else r.text.replace("▁", " "))


def encoded_chunks(encoder, text):
    """What the encoder looks up by itself when it reads the text, and the ids of the whole."""
    seen, encode = [], encoder.encode
    encoder.encode = lambda chunks: seen.extend(chunks) or encode(chunks)
    return seen, encoder(pa.array([text]))[0].tolist()


def test_pieces_of_a_word_are_found_once_whatever_sign_follows():
    import sentencepiece

    path = encoders.tokenizer_path("piece_bpe_32k.model")
    text = " wordy&wordy, wordy; wordy% it's 5x"
    seen, ids = encoded_chunks(sentencepiece_codec.codec.__wrapped__(path).chunks, text)
    assert seen.count(" wordy") == 1 and " wordy," not in seen
    assert ids == sentencepiece.SentencePieceProcessor(model_file=path).encode(text[1:])


def test_likeliest_pieces_match_all_segmentations():
    scores = {"a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.0, "aba": -6.5, "bb": -9.0}
    codec = sentencepiece_codec.Codec({p: k for k, p in enumerate(scores)}, scores, list(range(10, 266)), merges=False)

    def best(text):
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=-1e9) if text else 0

    for text in ("abab", "bbabab", "abba" * 4):
        pieces = list(codec.pieces(text))
        assert "".join(pieces) == text and sum(scores[p] for p in pieces) == pytest.approx(best(text))
    assert "".join(codec.pieces("ab" * 500)) == "ab" * 500


def test_tokens_of_a_word_are_found_once_whatever_sign_follows():
    import base64

    import tiktoken

    path = encoders.tokenizer_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=encoders.BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    text = "a wordy, wordy; wordy. it's 5's 'll,'s x1y\n\nwordy.\nwordy \u00a0 é! \t "
    seen, ids = encoded_chunks(encoders.byte_bpe.__wrapped__(path), text)
    assert seen.count(" wordy") == 1 and " wordy," not in seen
    assert ids == plain.encode_ordinary(text)


def test_shards_hold_every_token(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    path = encoders.tokenizer_path("byte_bpe_50k.tiktoken")
    source = spark.read.parquet(str(tmp_path / "docs"))
    n = token_shards.write_shards(source, str(tmp_path / "shards"), path, length=32, per_shard=8)
    rows = token_shards.read_shards(spark, str(tmp_path / "shards"), length=32, per_shard=8).collect()
    assert sorted(r.slot for r in rows) == list(range(n))
    found = collections.Counter(np.frombuffer(b"".join(r.ids for r in rows), "<u2").tolist())
    ids, _ = encoders.byte_bpe(path)(pa.array([t or "" for t in TEXTS]))
    expected = collections.Counter(ids.tolist())
    assert all(found[i] == expected[i] for i in expected) and set(found) == {*expected, 50256}
    later = token_shards.read_shards(spark, str(tmp_path / "shards"), length=32, per_shard=8, from_slot=11).collect()
    assert sorted(r.slot for r in later) == list(range(11, n))


def test_toxicity_and_quality_on_held_out_labels(spark, sf001):
    labels = {r.doc_id: r for r in jobs.table(spark, sf001, "labels").collect()}
    toxic = [(labels[r.doc_id].toxic, r.predicted) for r in jobs.toxic_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(p for y, p in toxic if not y) == 0 and sum(p for y, p in toxic if y) >= 0.7 * sum(y for y, _ in toxic)
    good = [(labels[r.doc_id].quality, r.kept) for r in jobs.quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([bool(y) == kept for y, kept in good]) > 0.97


def test_one_word_does_not_make_a_long_text_toxic(spark):
    # Made up for the test: 40 short toxic texts with one telling word, 160 clean ones, and a long clean text with that word.
    rng = np.random.default_rng(3)
    plain = [" ".join("".join(rng.choice(list("abcdefgh"), 3)) for _ in range(n)) for n in [12] * 200 + [3000]]
    texts = [f"{text} scum" if k < 40 or k == 200 else text for k, text in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = toxicity.fit(docs, docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id < 40) toxic"))
    assert len(model.labels) == 200  # clean examples count too
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[200] < jobs.TOXIC_FROM <= min(scores[k] for k in range(40))


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(5)
    dense = rng.random((500, 30)) * (rng.random((500, 30)) < 0.1)
    row, term = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(row, term, dense[row, term], 30)
    for _ in range(20):
        terms, weights = np.sort(rng.choice(30, 4, replace=False)), rng.random(4)
        scores = (dense[:, terms] @ weights).round(12)
        expected = [r for r in np.lexsort((np.arange(500), -scores))[:15] if scores[r] > 0]
        assert index.nearest(terms, weights, 15)[0].tolist() == expected


def test_blocks_that_cannot_matter_are_skipped():
    # Row r has the one term r // 100, more of it the later it comes in its hundred.
    row = np.arange(6400)
    index = toxicity.BlockMaxIndex(row, row // 100, (row % 100 + 1) / 100, 64)
    rows, scores, read = index.nearest(np.array([3, 40]), np.array([1.0, 0.5]), 10)
    assert rows.tolist() == list(range(399, 389, -1)) and scores[0] == 1 and read <= 16 < 6400 // index.block


def test_bounds_of_blocks_are_used_only_where_they_save_work():
    rng = np.random.default_rng(3)
    row, term = np.nonzero(rng.random((640, 200)) < 0.03)
    scattered = toxicity.BlockMaxIndex(row, term, rng.random(len(row)), 200)
    terms, weights = np.arange(0, 200, 5), rng.random(40)
    rows, scores, _ = scattered.nearest(terms, weights, 10)
    assert "entries" not in vars(scattered)  # no bounds were worked out
    scattered.gathered = True
    again = scattered.nearest(terms, weights, 10)
    assert again[0].tolist() == rows.tolist() and again[1].tolist() == scores.tolist()


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    none.write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    model = toxicity.fit(none, none.selectExpr("doc_id", "1 toxic"))
    results = [exact_dedup.mark_copies(none), substring_dedup.remove_repeats(none), ngram_join.near_classes(none), fingerprints.compare_with_edits(none),
               sequence_packing.pack_documents(none, encoders.tokenizer_path("word_bpe_49k.json")), toxicity.score(none, model),
               site_quality.with_sites(site_quality.classify(none, None), ["block"])]
    assert [r.count() for r in results] == [0] * len(results)
    assert token_shards.write_shards(none, str(tmp_path / "s"), encoders.tokenizer_path("byte_bpe_50k.tiktoken")) == 0
