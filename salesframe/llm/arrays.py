"""Vectorised text handling inside tasks: words, their hashes and cached encoding.

The functions take one Arrow string column and work on its UTF-8 bytes with
numpy, so that no Python code runs per character or per word occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15 | 3)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 … base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(1 << max(16, n.bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def inverse(base: int) -> int:
    """The number that base (odd) times gives 1 modulo 2**64."""
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts (plus the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return (data[bounds[0] : bounds[-1]], bounds - bounds[0]) if len(bounds) else (data[:0], np.zeros(1, np.int64))


def slices(batch: pa.RecordBatch | pa.Table, column: str, most: int) -> Iterator:
    """The batch in runs of rows whose texts have about ``most`` bytes together, one row at least."""
    if isinstance(batch, pa.Table):
        for part in batch.to_batches():
            yield from slices(part, column, most)
        return
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words before each row (plus all).

    A word is a run of bytes that ``gaps`` does not mark; it never spans two rows.
    """
    solid = np.zeros(len(data) + 1, dtype=bool)
    solid[:-1] = ~gaps[data]
    first = solid[:-1].copy()
    first[1:] &= ~solid[:-2]
    last = solid[:-1] & ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(int(_ODD), len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they lie."""
    back = powers(inverse(int(_ODD)), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` items; empty if there are fewer."""
    if len(items) < size:
        return np.zeros(0, dtype=np.uint64)
    base = 0xD1342543DE82EF95
    sums = np.zeros(len(items) + 1, dtype=np.uint64)
    np.cumsum(items * powers(base, len(items)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(inverse(base), len(items) - size + 1))


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen lists, one after another, and where each starts (plus the end)."""
    sizes = np.diff(bounds)[chosen]
    out = np.zeros(len(chosen) + 1, dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    return values[np.repeat(bounds[:-1][chosen] - out[:-1], sizes) + np.arange(out[-1])], out


class ChunkEncoder:
    """Encodes texts by encoding each distinct chunk once.

    A chunk begins at every single space between two other characters, where no
    tokenizer used here looks across. ``apart`` can name more such places: one bit
    for each pair of bytes, in the order of 256 times the first plus the second,
    whether a chunk may begin between them. ``encode`` maps a list of new chunks to
    all their ids and to the number of ids up to the end of each chunk. At most
    ``keep`` chunks are remembered between batches.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], keep: int = 1_000_000, apart: np.ndarray | None = None):
        self.encode, self.keep, self.apart = encode, keep, apart
        self.forget()

    def forget(self) -> None:
        self.known, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes of chunks and their place in the table
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Append the ids of new chunks to the flat table of known ones."""
        ids, ends = self.encode(chunks)
        n, m = len(self.known), len(chunks)
        ends = self.ends[n] + ends
        if n + m >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(n + m, np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(ends[-1]), np.uint32)])
        self.ids[self.ends[n] : ends[-1]] = ids
        self.ends[n + 1 : n + 1 + m] = ends

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column as uint32, and where each row's ids start (plus the end)."""
        data, bounds = text_bytes(column)
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 2:
            blank = BLANKS[data]
            cut[1:-2] = (data[1:-1] == 32) & ~blank[:-2] & ~blank[2:]
            if self.apart is not None:
                cut[1:-1] |= self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        codes, distinct = pd.factorize(span_hashes(prefix_sums(data), cuts[:-1], cuts[1:]))
        if len(self.known) + len(distinct) > self.keep:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        old = place < len(self.known)
        old[old] = self.known[place[old]] == distinct[old]
        rows, new = np.zeros(len(distinct), np.int64), np.flatnonzero(~old)
        rows[old] = self.rows[place[old]]
        if len(new):
            where = np.zeros(len(distinct), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            text = data.tobytes()
            self.learn([text[a:b].decode() for a, b in zip(cuts[where[new]].tolist(), cuts[where[new] + 1].tolist())])
            rows[new] = len(self.known) + np.arange(len(new))
            new = new[np.argsort(distinct[new])]
            self.known, self.rows = np.insert(self.known, place[new], distinct[new]), np.insert(self.rows, place[new], rows[new])
        ids, at = gather(self.ids, self.ends, rows[codes])
        return ids, at[np.searchsorted(cuts, bounds)]
