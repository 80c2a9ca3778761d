"""SentencePiece encoding and decoding of whole texts with bounded memory.

Pieces are found by a Viterbi pass that keeps one back pointer for each of the
last boundaries, as many as the longest piece has characters. An Aho-Corasick
automaton, built as far as texts need it, names the pieces that end at each
character. Ids are final as soon as the paths from all boundaries meet in one. For a model of
merges (BPE), a piece may follow another only if merging the two again gives
just these; that leaves one path, which is what merging the whole text gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesframe.llm.arrays import BLANKS, ChunkEncoder, gather, slices

SPACE = "▁"


class Codec:
    """Pieces with ids and scores; ``merges`` tells a BPE model from one of likelihoods."""

    def __init__(self, pieces: dict[str, int], scores: dict[str, float], byte_ids: list[int], merges: bool):
        self.ids, self.scores, self.byte_ids, self.merges = pieces, scores, byte_ids, merges
        self.longest = max(map(len, pieces))
        self.beginnings = {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        self.steps: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.states: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.lowest = min(scores.values()) - 10
        self.follows: dict[tuple[str, str], bool] = {}
        together = {piece[n : n + 2].encode() for piece in pieces for n in range(len(piece) - 1)}
        apart = np.array([max(a, b) < 128 and not BLANKS[a] and not BLANKS[b] and bytes([a, b]) not in together for a in range(256) for b in range(256)])
        self.chunks = ChunkEncoder(self.encode_chunks, keep=500_000, apart=apart)  # no piece reaches over these pairs

    def merged(self, text: str) -> list[str]:
        """Join the neighbours with the best score, the first of equals, until none are a piece."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            k = min(found)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        if len(self.follows) > 250_000:
            self.follows.clear()
        found = self.follows[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return found

    def step(self, read: str) -> tuple[str, tuple[str, ...]]:
        """After the last state and a character: the longest end that begins a piece, and all pieces that end here, longest first.

        A character by itself always counts as a piece.
        """
        if len(self.steps) > 200_000:
            self.steps.clear()
        state = next((read[k:] for k in range(len(read)) if read[k:] in self.beginnings), "")
        ending = tuple(state[k:] for k in range(len(state) - 1) if state[k:] in self.scores)
        found = (state, (*ending, read[-1]))
        self.steps[read] = found = self.states.setdefault(state, found) if state else found
        return found

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text in order, each as soon as it is certain."""
        back, totals = {0: ""}, {0: 0.0}  # the piece that ends at each boundary, and the score up to there
        steps, follows, scores = self.steps, self.follows, self.scores
        sure, state = 0, ""
        for end, char in enumerate(text, 1):
            read = state + char
            state, ending = steps.get(read) or self.step(read)
            if self.merges:
                for piece in ending:
                    before = back.get(end - len(piece))
                    if before is not None:
                        fits = follows.get((before, piece))
                        if fits or fits is None and self.may_follow(before, piece):
                            back[end] = piece
                            break
            else:
                totals[end], _, back[end] = max((totals[end - len(x)] + scores.get(x, self.lowest), end - len(x), x) for x in ending if end - len(x) in totals)
            if end % 64 == 0 or end == len(text):
                alive = {b for b in back if b > end - self.longest} if end < len(text) else {end}
                while len(alive) > 1:  # follow the furthest path back until all have met
                    furthest = max(alive)
                    alive.remove(furthest)
                    alive.add(furthest - len(back[furthest]))
                (meet,) = alive
                path, at = [], meet
                while at > sure:
                    path.append(back[at])
                    at -= len(back[at])
                yield from reversed(path)
                if end == len(text):
                    return
                back = {b: x for b, x in back.items() if b >= meet}
                totals = {b: x for b, x in totals.items() if b >= meet}
                sure = meet

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out, ends = [], []
        for chunk in chunks:
            for piece in self.pieces(chunk.replace(" ", SPACE)):
                found = self.ids.get(piece)
                if found is None:  # a character without a piece
                    out.extend(self.byte_ids[b] for b in piece.encode())
                else:
                    out.append(found)
            ends.append(len(out))
        return np.array(out, np.uint32), np.array(ends, np.int64)

    def encode(self, column: pa.Array) -> pa.Array:
        """Lists of ids; a text is read as if a space stood before it, and null stays null."""
        text = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), SPACE, " ")
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        ids, at = self.chunks(pc.if_else(pc.equal(text, nothing), nothing, pc.binary_join_element_wise(space, text, nothing)))
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)), mask=column.is_null())

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The texts that the ids spell; bytes that are no UTF-8 become replacement characters."""
        words = [b""] * (max(max(self.ids.values()), *self.byte_ids) + 1)
        for piece, i in self.ids.items():
            words[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            words[i] = bytes([b])
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in words])])
        ids = column.flatten().to_numpy()
        data, at = gather(np.frombuffer(b"".join(words), np.uint8), bounds, ids)
        counts = column.value_lengths().fill_null(0).to_numpy()
        ends = at[np.concatenate([[0], np.cumsum(counts)])].tolist()
        data = data.tobytes()
        return pa.array([None if null else data[a:b].decode(errors="replace")[1:] for null, a, b in zip(column.is_null().to_pylist(), ends, ends[1:])], pa.string())


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """Read a model file. Models of merges number their scores down from the first merge."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    return Codec({model.id_to_piece(i): i for i in plain}, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                 merges=all(x == int(x) for x in scores.values()))


def id_slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` ids together, one row at least."""
    ends = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy())
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def with_column(df: DataFrame, source: str, target: str, kind: T.DataType, work: str, path: str) -> DataFrame:
    df = df.drop(target) if source.lower() != target.lower() else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # ids are decoded a few rows at a time too, as their bytes are put together with numbers of 8 bytes each
            for part in slices(batch, source, 1 << 20) if work == "encode" else id_slices(batch, source, 1 << 18):
                yield part.append_column(target, getattr(codec(path), work)(part.column(source)))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(target, kind)]))


def encode_texts(df: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of each text by the model file; a column of that name is replaced.

    Null texts have null ids and empty ones none. The other columns stay.
    """
    return with_column(df, text_col, ids_col, T.ArrayType(T.IntegerType()), "encode", model)


def decode_ids(df: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each list of ids spells; a column of that name is replaced."""
    return with_column(df, ids_col, text_col, T.StringType(), "decode", model)
