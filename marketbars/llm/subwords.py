"""Subword encoding and decoding with a SentencePiece model as a weighted transducer.

The model is compiled into arcs from text to piece numbers: white space
becomes the mark that pieces use, each piece is one arc, and a character
without a piece goes through the arcs of its UTF-8 bytes. Weights follow the
tropical semiring: two pieces in a row cost nothing if merging their joint
text gives back the same two, and infinitely much if not. Exactly one path
through a text is then finite, and it is the model's encoding. Texts are cut
where no piece can cross, and the paths of frequent parts and beginnings are
remembered.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from sentencepiece import sentencepiece_model_pb2 as proto

SPACE = "▁"
_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Parts remembered by a task, and characters of the longest of them.
MOST_PARTS, LONGEST_PART = 150_000, 48
#: Places that tell whether a part has been seen before.
SEEN = 1 << 22
#: Characters of a part's beginning whose paths are remembered, and how many beginnings.
BEGINNING, MOST_BEGINNINGS = 7, 60_000
#: Neighbouring pieces remembered by a task.
MOST_PAIRS = 200_000
#: Texts encoded before their pieces are handed on.
MOST_TEXTS = 500
INFINITE = float("inf")
#: Marks after a word, which mostly have pieces of their own.
MARKS = string.punctuation
#: Lengths that a piece may have at any end of a text.
SHORT = (2, 1)


class Transducer(dict):
    """Maps a normalised part of a text to its piece numbers; as a dictionary, it remembers parts."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = proto.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models of merged pieces that keep the text as it is are supported")
        kind = proto.ModelProto.SentencePiece
        self.arcs = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        self.ranks = {p.piece: -p.score for p in spec.pieces if p.type == kind.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        if len(self.bytes) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.arcs):
            raise ValueError("pieces must cover all bytes and hold the space mark at their start only")
        self.output = [b"" if p.type in (kind.CONTROL, kind.UNKNOWN) else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.pieces = {i: p for p, i in self.arcs.items()}
        self.seen = bytearray(SEEN)  # places of the hashes of parts
        self.begun: dict[str, tuple[list[int], list[int]]] = {}  # by the first characters of a part
        self.joined = {p[i : i + 2] for p in self.arcs for i in range(len(p) - 1)}  # neighbours inside pieces
        self.grown: dict[int, tuple] = {}  # by piece
        self.free: dict[int, bool] = {}  # by two pieces in a row: is the second one's weight zero?
        lengths: dict[str, set[int]] = {}
        for piece in self.arcs:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set(SHORT)).add(len(piece))
        self.ending = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}  # lengths of pieces by their last characters
        self.line_end = self.path("\n") if "\n" not in self.arcs else []

    def growth(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How the first and the last part of a piece grow while it is merged from characters.

        Merging always joins the neighbours whose joint piece scores best,
        leftmost first. Each entry is a merge's rank (lower is earlier) and
        the first or last part after it.
        """
        parts = list(piece)
        first, last = [(-INFINITE, parts[0])], [(-INFINITE, parts[-1])]
        while len(parts) > 1:
            ranks = [self.ranks.get(x + y, INFINITE) for x, y in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == INFINITE:  # merging cannot make this piece
                return [(-INFINITE, "")], [(-INFINITE, "")]
            i = ranks.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            first.append((rank, parts[0]))
            last.append((rank, parts[-1]))
        return [*first, (INFINITE, "")], [*last, (INFINITE, "")]

    def follows(self, left: int, right: int) -> bool:
        """Whether the weight of ``right`` after ``left`` is zero, not infinite.

        It is if no merge across their border comes before those inside them.
        """
        lefts, rights = (self.grown.get(i) or self.grown.setdefault(i, self.growth(self.pieces[i])) for i in (left, right))
        lasts, firsts = lefts[1], rights[0]
        if len(lasts) == 1 or len(firsts) == 1:
            return False
        i = j = 0
        while True:
            across = self.ranks.get(lasts[i][1] + firsts[j][1], INFINITE)
            in_left, in_right = lasts[i + 1][0], firsts[j + 1][0]
            if across < in_left and across <= in_right:
                return False
            if in_left == in_right == INFINITE:
                return True
            if in_left <= in_right:
                i += 1
            else:
                j += 1

    def path(self, part: str) -> list[int]:
        """Piece numbers along the shortest path through a normalised part."""
        arcs, free, ending = self.arcs, self.free, self.ending
        size, head = len(part), part[:BEGINNING]
        # The arc that ends the finite path to each place, and where it starts; -1 stands for a byte or the start.
        # Both depend on the text before that place only, so words with one beginning share them.
        last, origin = self.begun.get(head) or ([-1], [0])
        done = len(last)
        last, origin = last + [-1] * (size + 1 - done), origin + [0] * (size + 1 - done)
        for end in range(done, size + 1):
            if part[end - 1] not in arcs:
                origin[end] = end - 1
                continue
            for length in ending.get(part[end - 3 : end], SHORT) if end > 2 else SHORT:
                start = end - length
                if start < 0 or (arc := arcs.get(part[start:end])) is None:
                    continue
                before = last[start]
                if before >= 0:
                    pair = before << 32 | arc
                    if (known := free.get(pair)) is None:
                        if len(free) >= MOST_PAIRS:
                            free.clear()
                        known = free[pair] = self.follows(before, arc)
                    if not known:
                        continue
                last[end], origin[end] = arc, start
                break
        if done == 1 and size >= BEGINNING:
            if len(self.begun) >= MOST_BEGINNINGS:
                self.begun.clear()
            self.begun[head] = last[: BEGINNING + 1], origin[: BEGINNING + 1]
        found, end = [], size
        while end:
            if last[end] >= 0:
                found.append(last[end])
            else:
                found.extend(self.bytes[b] for b in reversed(part[end - 1].encode()))
            end = origin[end]
        found.reverse()
        return found

    def __missing__(self, part: str) -> list[int]:
        if "\n" in part and "\n" not in self.arcs:  # no piece crosses a line end
            first, *rest = part.split("\n")
            return list(chain(self[first] if first else [], *([*self.line_end, *(self[r] if r else [])] for r in rest)))
        word = part.rstrip(MARKS)
        if 0 < len(word) < len(part) and part[len(word) - 1 : len(word) + 1] not in self.joined:
            # No piece holds the last letter and the mark after it, so the path is that of both sides.
            found = self[word] + self[part[len(word) :]]
        else:
            found = self.path(part)
        if len(part) <= LONGEST_PART:
            place = hash(part) % SEEN
            if self.seen[place]:
                if len(self) >= MOST_PARTS:
                    self.clear()
                    self.seen = bytearray(SEEN)
                self[part] = found
            else:  # most parts never come again, so one is remembered when it comes twice
                self.seen[place] = 1
        return found

    def encode(self, text: str) -> Iterator[int]:
        """Piece numbers of a whole text."""
        if not text:
            return iter(())
        if "  " in text or text[0] == " " or SPACE in text:
            parts = _PARTS.findall(SPACE + text.replace(" ", SPACE))
        else:
            parts = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        return chain.from_iterable(map(self.__getitem__, parts))

    def decode(self, numbers: list[int]) -> str:
        """The text of piece numbers; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.output.__getitem__, numbers)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """One transducer for all tasks of a Python worker."""
    return Transducer(model)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_pieces, pieces, restored)`` for every row.

    ``model`` is the content of a model file. ``restored`` tells whether
    decoding gives back the text; it is false only for texts that hold the
    space mark itself. Null and empty texts have no pieces.
    """
    compiled(model)
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("n_pieces", T.IntegerType(), False),
            T.StructField("pieces", T.ArrayType(T.IntegerType(), False), False),
            T.StructField("restored", T.BooleanType(), False),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model)
        for batch in (whole.slice(i, MOST_TEXTS) for whole in batches for i in range(0, len(whole), MOST_TEXTS)):
            texts = batch.column(1).to_pylist()
            found, restored = [], []
            for text in texts:
                numbers = list(transducer.encode(text))
                restored.append(transducer.decode(numbers) == text)
                found.append(np.array(numbers, np.int32))
            sizes = np.array([len(f) for f in found], np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int32), *found]))
            pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pieces, pa.array(restored, pa.bool_())], schema.names)

    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """``(id_col, text)`` for every row of piece numbers; null lists give empty texts."""
    schema = T.StructType([T.StructField(id_col, encoded.schema[id_col].dataType), T.StructField("text", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [compiled(model).decode(numbers or []) for numbers in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema.names)

    return encoded.select(id_col, pieces_col).mapInArrow(run, schema)
