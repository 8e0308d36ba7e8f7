"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by a generalised pigeonhole rule. Their bits are
dealt into parts, correlated bits together, and each part gets its own
distance so that two fingerprints within the wanted distance must agree that
closely in one part at least. The distances come from a dynamic program over
the number of candidate pairs that each would cause. Buckets of fingerprints
that agree in a part are verified on all bits; large ones are first divided
further by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from xxhash import xxh64_intdigest

from marketbars.llm.components import connected_components, forest_roots

BITS = 64
PARTS = 4
SEED = 42
#: Fingerprints in a bucket above which it is divided, and cost of one more row in a bucket against comparing one pair.
#: The first must exceed the 697 values within three bits of one of 16: their bucket cannot be divided.
MOST_IN_BUCKET = 1024
ROW_COST = 64
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a UTF-8 text over its shingles of ``words`` words, as a signed 64-bit number.

    A-Z count as a-z; words are runs of bytes other than ASCII white space. A
    bit is set if it is set in over half of the shingles' hashes. A shorter
    text is one shingle, and a text without words gives zero.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    spans = zip(starts[: 1 - words or None].tolist(), ends[words - 1 :].tolist(), strict=True) if len(found) > words else [(0, len(line))]
    hashes = np.array([xxh64_intdigest(line[i:j], SEED) for i, j in spans], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` for every row; a null text has no words."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], schema.names)

    return docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("utf8")).mapInArrow(run, schema)


def group_bits(together: np.ndarray, total: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each grown from a free bit by the free bit most correlated with it.

    ``together[i, j]`` counts the fingerprints with bits ``i`` and ``j`` both set.
    """
    share = together / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    linked = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    free, parts = set(range(BITS)), []
    while free:
        part = [max(sorted(free), key=lambda i: linked[i, sorted(free)].sum())]
        free -= {part[0]}
        while len(part) < BITS // PARTS:
            part.append(max(sorted(free), key=lambda i: linked[i, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def ball_sizes(counts: np.ndarray, most: int) -> np.ndarray:
    """``[t, v]``: how many fingerprints have a value within ``t`` bits of ``v``, from the number that have each value."""
    width = len(counts).bit_length() - 1
    values = np.arange(len(counts))
    sizes = [counts.astype(float)]
    for distance in range(1, most + 1):
        flips = (sum(1 << i for i in c) for c in combinations(range(width), distance))
        sizes.append(sizes[-1] + sum(counts[values ^ flip] for flip in flips))
    return np.array(sizes)


def allocate(costs: np.ndarray, distance: int) -> list[int]:
    """Distances of the parts, -1 for a part that is left out, with the least total cost.

    ``costs[i, t]`` is the cost of distance ``t`` in part ``i``. Every pair
    within ``distance`` is found if the distances, each plus one, add up to
    ``distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                option = (cost + (row[t] if t >= 0 else 0.0), [*chosen, t])
                following[used + t + 1] = min(option, following.get(used + t + 1, (np.inf, [])))
        best = following
    return best[distance + 1][1]


def _mask(bits: list[int]) -> np.uint64:
    return np.uint64(sum(1 << i for i in bits))


def _divide(mask: int, distance: int) -> list[np.uint64]:
    """The bits outside ``mask`` in ``distance + 1`` pieces: one of them is equal in any two fingerprints that close."""
    rest = [i for i in range(BITS) if not mask >> i & 1]
    return [_mask(rest[k :: distance + 1]) for k in range(distance + 1)]


def _members(mask: np.ndarray, key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (mask, key, value)], ["mask", "key", "value"])


def _finer(mask: np.ndarray, key: np.ndarray, value: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Members of large buckets, each in the buckets of the next level."""
    for m in np.unique(mask):
        own = mask == m
        for piece in _divide(int(m), distance):
            yield np.full(own.sum(), m | piece), key[own] | (value[own] & piece), value[own]


def _plan(distinct: DataFrame, distance: int) -> list[tuple[np.uint64, list[np.uint64], np.ndarray]]:
    """For each used part: its mask, the bit flips to probe and the sorted keys of its large buckets.

    The driver sees 64 x 64 bit counts and at most 65,536 counts for each part.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint64)
            table = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            together += table.T @ table
        i, j = np.indices(together.shape)
        yield pa.RecordBatch.from_arrays([pa.array((i * BITS + j).ravel()), pa.array(together.ravel())], ["cell", "n"])

    cells = distinct.mapInArrow(bits, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    together = np.zeros(BITS * BITS)
    together[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    total = distinct.count()
    parts = group_bits(together.reshape(BITS, BITS), total)
    masks = [_mask(p) for p in parts]
    keyed = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(int(m.view(np.int64))).alias("key")) for k, m in enumerate(masks))))
    table = distinct.select(keyed.alias("x")).groupBy("x.part", "x.key").count().toArrow()
    which, keys, n = table["part"].to_numpy(), table["key"].to_numpy().view(np.uint64), table["count"].to_numpy()
    balls, costs = [], []
    for k, part in enumerate(parts):
        counts = np.zeros(1 << len(part))
        short = sum((keys[which == k] >> np.uint64(b) & np.uint64(1)).astype(np.int64) << i for i, b in enumerate(part))
        counts[short] = n[which == k]
        balls.append(ball_sizes(counts, distance))
        probes = np.cumsum([len(list(combinations(part, t))) for t in range(distance + 1)])
        costs.append(balls[-1] @ counts / 2 + ROW_COST * probes * total)
    plan = []
    for part, mask, ball, t in zip(parts, masks, balls, allocate(np.array(costs), distance), strict=True):
        if t >= 0:
            large = np.flatnonzero(ball[t] > MOST_IN_BUCKET).astype(np.uint64)
            spread = sum((large >> np.uint64(i) & np.uint64(1)) << np.uint64(b) for i, b in enumerate(part))
            plan.append((mask, [_mask(list(c)) for d in range(t + 1) for c in combinations(part, d)], np.sort(np.atleast_1d(spread)) if len(large) else large))
    return plan


def _linked(bucket: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """For each row, the first row that it is linked with inside its bucket; ``bucket`` numbers the sorted buckets."""
    root = np.arange(len(value))
    rows, held, lefts, rights = np.arange(len(value)), 0, [], []
    for step in range(1, len(value)):
        rows = rows[rows + step < len(value)]
        rows = rows[bucket[rows] == bucket[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(value[rows] ^ value[rows + step]) <= distance]
        lefts.append(near)
        rights.append(near + step)
        held += len(near)
        if held > 1 << 20:  # many links of few rows: keep what they connect
            root = forest_roots(len(value), np.concatenate([np.arange(len(value)), *lefts]), np.concatenate([root, *rights]))
            held, lefts, rights = 0, [], []
    return forest_roots(len(value), np.concatenate([np.arange(len(value)), *lefts]), np.concatenate([root, *rights]))


def _verify(distance: int):
    """Turn members sorted by bucket into links (null mask) and members of finer buckets."""

    def solve(mask: np.ndarray, key: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))
        bucket = np.cumsum(new) - 1
        large = np.bincount(bucket)[bucket] > MOST_IN_BUCKET
        root = _linked(bucket[~large], value[~large], distance)
        joined = root != np.arange(len(root))
        links = [pa.array(x.view(np.int64)) for x in (value[~large][joined], value[~large][root[joined]])]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(links[0]), pa.int64()), *links], ["mask", "key", "value"])
        for finer in _finer(mask[large], key[large], value[large], distance):
            yield _members(*finer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.uint64)] * 3
        passing = None  # bucket that has proved large: its rows go on without being kept
        for batch in batches:
            rows = [np.concatenate([k, np.asarray(c).view(np.uint64)]) for k, c in zip(kept, batch.columns, strict=True)]
            if passing is not None:
                same = (rows[0] == passing[0]) & (rows[1] == passing[1])
                for finer in _finer(*(r[same] for r in rows), distance):
                    yield _members(*finer)
                rows = [r[~same] for r in rows]
                passing = None if len(rows[0]) else passing
            if not len(rows[0]):
                kept = rows
                continue
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            if last.sum() > MOST_IN_BUCKET:
                passing = (rows[0][-1], rows[1][-1])
                last[:] = False
            if not last.all():
                yield from solve(*(r[~last] for r in rows))
            kept = [r[last] for r in rows]
        if len(kept[0]):
            yield from solve(*kept)

    return run


def link_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(key, value)`` that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has one column ``fingerprint`` without repeats or nulls. Not
    every close pair is a link, but each is connected through links.
    """
    plan = _plan(distinct, distance)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint64)
            for mask, flips, large in plan:
                for flip in flips:
                    key = (value & mask) ^ flip
                    hot = np.isin(key, large)
                    yield _members(np.full((~hot).sum(), mask), key[~hot], value[~hot])
                    for finer in _finer(np.full(hot.sum(), mask), key[hot], value[hot], distance):
                        yield _members(*finer)

    schema = "mask long, key long, value long"
    members = distinct.mapInArrow(probe, schema)
    links = None
    while True:
        dealt = members.repartition("mask", "key").sortWithinPartitions("mask", "key")
        state = dealt.mapInArrow(_verify(distance), schema).checkpoint()
        found = state.where("mask is null").select("key", "value")
        links = found if links is None else links.union(found)
        members = state.where("mask is not null")
        if members.isEmpty():
            return links


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable by links. Texts
    without words share the fingerprint zero. Rows with a null id take part
    and get the smallest id of their component, null if it has none; repeated
    rows are kept.
    """
    marked = fingerprints(docs, words, id_col, text_col).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")).checkpoint()
    nodes = connected_components(link_fingerprints(classes.select("fingerprint"), distance))
    rooted = classes.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    least = rooted.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    named = rooted.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
