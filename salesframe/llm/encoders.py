"""Encoders for vocabulary files of public tokenizers, fast on many short chunks."""

from __future__ import annotations

import base64
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np

from salesframe.llm.arrays import BLANKS, ChunkEncoder

#: How byte-level BPE splits a text before merging, as published with the rank files.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def splits_between() -> np.ndarray:
    """For each pair of bytes, whether ``BYTE_BPE_SPLIT`` always splits between them.

    It does where ASCII letters, digits and other signs meet, but for an
    apostrophe before a letter, which may begin an ending such as 's.
    """
    kind = np.array([0 if b > 127 or BLANKS[b] else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)])
    apart = (kind[:, None] != kind) & (kind[:, None] > 0) & (kind > 0)
    apart[ord("'")] = False
    return apart.ravel()


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ChunkEncoder:
    """Byte-level BPE from a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    bpe = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    widths[list(ranks.values())] = list(map(len, ranks))

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chunks without white space, but for one space in front, go in one call with a line feed after each; their ids are told apart by length."""
        alone = [k for k, x in enumerate(chunks) if len(x) - len(x.strip()) > (len(x) > 1 and x[0] == " ")]
        parts = dict(zip(alone, (bpe.encode_ordinary(chunks[k]) for k in alone)))
        joined = [x for k, x in enumerate(chunks) if k not in parts] if parts else chunks
        if not joined:
            return merged(np.zeros(0, np.uint32), np.zeros(0, np.int64), parts, len(chunks))
        ids = bpe.encode_to_numpy("\n".join(joined) + "\n", disallowed_special=())
        sizes = np.fromiter(map(len, map(str.encode, joined)), np.int64, len(joined)) + 1
        feeds = np.searchsorted(np.cumsum(widths[ids]), np.cumsum(sizes))
        return merged(np.delete(ids, feeds), feeds - np.arange(len(feeds)), parts, len(chunks))

    return ChunkEncoder(encode, apart=splits_between())


def merged(ids: np.ndarray, ends: np.ndarray, others: dict[int, list[int]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the id lists of ``others``, by position, between those that ids and ends hold in order."""
    if not others:
        return ids, ends
    sizes = np.zeros(n, np.int64)
    own = np.ones(n, bool)
    own[list(others)] = False
    sizes[own] = np.diff(ends, prepend=0)
    sizes[~own] = [len(others[k]) for k in sorted(others)]
    out = np.zeros(int(sizes.sum()), np.uint32)
    mine = np.repeat(own, sizes)
    out[mine], out[~mine] = ids, [i for k in sorted(others) for i in others[k]]
    return out, np.cumsum(sizes)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> ChunkEncoder:
    """BPE over lower-cased words whose last character is marked, from a tokenizer's JSON file.

    As the file asks, texts are composed (NFC) and lower-cased, and white space
    is dropped. Its merges, which are numbered in order, run as ranks over
    bytes, with a zero byte as the mark of a word's end.
    """
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        rules = json.load(f)
    split = regex.compile("\0|" + rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"[^\s", r"[^\0\s"))
    special = {x["content"] for x in rules["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}  # how such files spell bytes
    end = rules["model"]["end_of_word_suffix"]
    ranks = {bytes(byte[c] for c in word.removesuffix(end)) + b"\0" * word.endswith(end): i for word, i in rules["model"]["vocab"].items() if word not in special}
    bpe = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    last = np.zeros(max(ranks.values()) + 1, dtype=bool)
    last[[i for word, i in ranks.items() if len(word) > 1 and word[-1] == 0]] = True

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All chunks in one call; a chunk that holds a zero byte is encoded by itself."""
        parts = {k: tokenizer.encode(x, add_special_tokens=False).ids for k, x in enumerate(chunks) if "\0" in x}
        joined = "".join([x + "\0" for x in chunks] if not parts else [x + "\0" for k, x in enumerate(chunks) if k not in parts])
        if not joined.isascii():  # lower() alone would look at what stands around a capital sigma
            joined = unicodedata.normalize("NFC", joined).replace("\u03a3", "\u03c3")
        found = split.findall(joined.lower())
        stops = np.fromiter((x == "\0" for x in found), dtype=bool, count=len(found))
        ids = bpe.encode_to_numpy("".join(x + "\0" for x in found if x != "\0"), disallowed_special=())
        ends = np.concatenate([[0], np.flatnonzero(last[ids]) + 1])
        return merged(ids, ends[np.cumsum(~stops)[stops]], parts, len(chunks))

    return ChunkEncoder(encode)
