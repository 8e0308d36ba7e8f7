"""Packing tokenised documents into sequences of a fixed length by linear grouping.

Which document goes where depends on its length alone, so the packing is
planned on the number of pieces of each length, a table of at most ``capacity``
rows whatever the corpus holds. The plan is a list of placements, each of which
puts many pieces of one length into consecutive sequences. Spark numbers the
pieces of each length and looks up the placement of each.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F, types as T

#: How the byte-level vocabulary cuts text before it merges bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Id that ends each document.
DOCUMENT_END = 0
#: Groups of equal size that long pieces are rounded up in.
GROUPS = 32
#: Pieces longer than this part of a sequence count as long. Each bound is tried, as the best one depends on how many short pieces there are to fill gaps.
LONG = (1 / 8, 1 / 5, 1 / 3, 1 / 2)
#: Steps of the search for configurations per group. Every step leaves a valid plan; more only fill sequences better.
STEPS_PER_GROUP = 20


class Placement(NamedTuple):
    """Pieces ``first_rank ..`` of one length go, one each, to ``count`` sequences from ``first_sequence``, at one offset."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokeniser of a rank file; the mark for the end of a text takes the first free id, as in the full vocabulary."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=CUTS, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def rank_file(path: str | None = None) -> bytes:
    """Content of a rank file; without a path, of the byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document into pieces of at most ``capacity`` tokens.

    Returns ``(id_col, piece, start, length, ids_crc32)`` and, if asked for,
    ``ids``. A document is its tokens and a closing id; null texts count as
    empty. Only documents longer than ``capacity`` are cut, and then all pieces
    but the first are full. ``start`` counts the document's ids before the
    piece; the checksum is that of the ids as little-endian 32-bit numbers.
    """
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = encoding(ranks)
        for batch in batches:
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = np.append(tokeniser.encode_to_numpy(text, allowed_special="all"), DOCUMENT_END).astype("<u4")
                cuts = [0, *range(len(found) % capacity or capacity, len(found) + 1, capacity)] if len(found) > capacity else [0, len(found)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(found[start:end].tobytes()))
                    if with_ids:
                        ids.append(found[start:end].astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(run, T.StructType(fields))


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence with a few sizes, and how often to use each.

    Solves the covering problem over all configurations by column generation:
    prices of the sizes follow from the current configurations, and the best
    new one for these prices enters until none saves anything. Fractions are
    rounded down, so a few items of each size are left over.
    """
    basis = np.diag(capacity // sizes).astype(float)
    places = np.arange(capacity + 1)
    for _ in range(STEPS_PER_GROUP * len(sizes)):
        amounts = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        worth, choices = np.zeros(capacity + 1), []
        for _ in range(capacity // sizes.min()):  # one more item at a time
            room = places[None, :] - sizes[:, None]
            added = np.where(room >= 0, worth[room] + prices[:, None], -np.inf)
            best = added.argmax(0)
            better = added[best, places] > worth + 1e-12
            worth = np.where(better, added[best, places], worth)
            choices.append(np.where(better, best, -1))
        if worth[-1] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        for choice in reversed(choices):
            if choice[room] >= 0:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratios.argmin()] = column
    amounts = np.floor(np.linalg.solve(basis, demand) + 1e-7).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(amounts) if n > 0]


class _Plan:
    """Placements so far, the next free piece of each length, and runs of equal sequences by the room left in them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = dict(counts)
        self.next = dict.fromkeys(counts, 0)
        self.capacity, self.sequences = capacity, 0
        self.placements: list[Placement] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.rooms: list[int] = []

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.placements.append(Placement(length, self.next[length], count, sequence, offset))
        self.next[length] += count
        self.left[length] -= count

    def add_run(self, room: int, first: int, count: int) -> None:
        if room:
            if not self.runs.get(room):
                bisect.insort(self.rooms, room)
            self.runs.setdefault(room, []).append((first, count))

    def best_fit(self, length: int) -> None:
        """Put all pieces left of one length where least room remains."""
        while count := self.left[length]:
            i = bisect.bisect_left(self.rooms, length)
            if i == len(self.rooms):
                opened = -(-count // (self.capacity // length))
                self.add_run(self.capacity, self.sequences, opened)
                self.sequences += opened
                continue
            room = self.rooms[i]
            first, size = self.runs[room].pop()
            used = min(size, count)
            if used < size:
                self.runs[room].append((first + used, size - used))
            if not self.runs[room]:
                del self.rooms[i]
            self.place(length, used, first, self.capacity - room)
            self.add_run(room - length, first, used)


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Placements in the fewest sequences found for all pieces, given how many there are of each length from 1 to ``capacity``."""
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return min((_linear_grouping(counts, capacity, long * capacity) for long in LONG), key=lambda plan: plan.sequences).placements


def _linear_grouping(counts: dict[int, int], capacity: int, long: float) -> _Plan:
    """A plan in which pieces longer than ``long`` are grouped.

    Long pieces are sorted and dealt into groups of equal size. With each piece
    rounded up to the longest of its group, few sizes remain, and the best
    configurations of these are found. Actual pieces then take the places of
    the rounded ones, and short pieces fill the room left, each where it fits best.
    """
    plan = _Plan({n: c for n, c in counts.items() if c}, capacity)
    large = sorted((n for n in plan.left if long < n < capacity), reverse=True)
    total = sum(plan.left[n] for n in large)
    groups: dict[int, list[list[int]]] = {}  # by rounded length: [length, count] of its pieces, longest first
    seen, size, due = 0, 0, 0
    for length in large:
        count = plan.left[length]
        while count:
            if seen >= due or len(large) <= GROUPS:  # the next group begins here; few lengths need no rounding
                size = length
                due = -(-total * (seen * GROUPS // total + 1) // GROUPS)
            taken = min(count, due - seen)
            groups.setdefault(size, []).append([length, taken])
            seen, count = seen + taken, count - taken
    if groups:
        sizes = np.array(list(groups))
        demand = np.array([float(sum(c for _, c in g)) for g in groups.values()])
        for pattern, times in configurations(sizes, demand, capacity):
            slots = [groups[int(sizes[i])] for i in np.flatnonzero(pattern) for _ in range(pattern[i])]
            _substitute(plan, slots, times)
    for length in sorted(plan.left, reverse=True):
        plan.best_fit(length)
    return plan


def _substitute(plan: _Plan, slots: list[list[list[int]]], times: int) -> None:
    """Fill ``times`` sequences of one configuration with actual pieces of the groups that its slots name."""
    taken = []
    for group in slots:
        need, runs = times, []
        while need and group:
            length, count = group[-1]
            used = min(need, count)
            runs.append([length, used])
            need -= used
            group[-1][1] -= used
            if count == used:
                group.pop()
        taken.append(runs[::-1])
    while times:
        count = min([times, *(runs[-1][1] for runs in taken if runs)])
        offset = 0
        for runs in taken:
            if runs:
                plan.place(runs[-1][0], count, plan.sequences, offset)
                offset += runs[-1][0]
                runs[-1][1] -= count
                if not runs[-1][1]:
                    runs.pop()
        plan.add_run(plan.capacity - offset, plan.sequences, count)
        plan.sequences += count
        times -= count


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Pieces of a sequence lie one after the other from offset 0. All other
    columns stay; an old ``sequence_id`` or ``offset`` is replaced. Pieces of
    one length are numbered within the partitions of a checkpoint, so a length
    that very many share is spread over tasks. Only the plan is broadcast: its
    size depends on ``capacity``, not on the number of pieces.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = pieces.select(F.struct(*columns).alias("row"), F.col("length").cast("long").alias("length"), F.spark_partition_id().alias("part")).checkpoint()
    counts = kept.groupBy("length", "part").agg(F.count("*").alias("n"))
    found = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = kept.withColumn("number", number).join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("number"))
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(found, capacity), "planned long, first_rank long, n_placed long, first_sequence long, offset long"
    )
    here = (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("n_placed"))
    placed = ranked.join(F.broadcast(plan), here)
    return placed.select("row.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
