"""Phrases whose words stand together more often than chance, found by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turn, round after round.
Single words are counted from the start. A longer phrase joins as soon as both
phrases one word shorter inside it have reached a shard's share of the
threshold, in the middle of a round if need be, and is counted for one full
round from there. So lengths are counted together, and few phrases that turn
out to be rare are counted at all. This search counts phrases by their hash. A
last scan counts those that it found by their words over all shards, so neither
two phrases with one hash nor an uneven spread over shards changes the result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from marketbars.plans.workspace import job_folder

SHARDS = 3
#: Bits that tell frequent phrases by their hash, in rows of ROW. Two phrases that share a bit only make a longer one join early.
BITS, ROW = 1 << 25, 1 << 15
#: Bytes of text that a task counts before it hands over sums.
CHUNK_BYTES = 16_000_000
#: Bytes of text for which the hashes of a row of bits are compared in one group.
GROUP_BYTES = 1 << 36
#: Stands between pieces of text; no UTF-8 text holds this byte.
BORDER = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BORDER * 10)


def _words(texts: list[bytes]) -> pa.DictionaryArray:
    """All words in their order; a word that holds just the border stands between pieces."""
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(_LETTERS), np.uint8)
    space, border = data == 32, data == BORDER[0]
    starts = ~space & (border | np.append(True, (space | border)[:-1]))
    kept = data[~space]
    offsets = np.append(np.flatnonzero(starts[~space]), len(kept)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)]).dictionary_encode()


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7) & 1).astype(bool)


def _mixed(left: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of its beginning and that of its last word."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + last
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _packed(hashes: np.ndarray, counts: np.ndarray, least: int, parts: int) -> pa.RecordBatch:
    """Hashes as one row ``(bits, part, hashes)`` for each row of bits and part, in four bytes each.

    A hash stands there as often as it was counted, up to ``least`` times, as
    more can't change whether its phrase goes on.
    """
    place, rest = hashes & np.uint64(BITS - 1), hashes >> np.uint64(47)
    group = place // np.uint64(ROW) * np.uint64(parts) + rest % np.uint64(parts)
    keys = np.sort(np.repeat(group << np.uint64(32) | place % np.uint64(ROW) << np.uint64(17) | rest, np.minimum(counts, least)))
    group = (keys >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(keys) else np.empty(0, np.int64)
    offsets = (np.append(first, len(keys)) * 4).astype(np.int32)
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(keys.astype("<u4"))])
    return pa.RecordBatch.from_arrays([pa.array(group[first] // parts), pa.array(group[first] % parts), packed], ["bits", "part", "hashes"])


def _count(
    group: str, texts: list[bytes], least: int, longest: int, parts: int, now: np.ndarray, before: np.ndarray | None, final: bool
) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases whose shorter parts are frequent by ``now``.

    While phrases are being searched, they are counted by hash, and those
    already counted at the last visit to this shard are left out: ``before``
    holds what was frequent then, None at the first visit. In the final count,
    all that may be frequent are counted by their words.
    """
    words = _words(texts)
    ids, names = words.indices.to_numpy(), words.dictionary
    border = names.index(BORDER).as_py()
    word_hash = np.fromiter((xxh64_intdigest(w, len(group)) for w in names.to_pylist()), np.uint64, len(names))
    word_hash ^= np.uint64(xxh64_intdigest(group.encode()))

    def rows(starts: np.ndarray, size: int, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        if not final:
            return _packed(hashes, counts, least, parts)
        phrases = pc.binary_join_element_wise(*(names.take(pa.array(ids[starts + i])) for i in range(size)), b" ").cast(pa.string())
        columns = [pa.array([group] * len(starts), pa.string()), phrases, pa.array(np.full(len(starts), size, np.int32)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["grp", "phrase", "size", "n"])

    at, hashes = ids, word_hash  # the phrase that starts at each place, -1 for none
    usable, counted = _known(now, hashes), np.full(len(hashes), before is not None)
    usable[border] = False
    if before is None:
        first = np.empty(len(names), np.int64)
        first[ids] = np.arange(len(ids))
        counts = np.bincount(ids, minlength=len(names))
        counts[border] = 0
        told = np.flatnonzero(usable if final else counts)
        yield rows(first[told], 1, hashes[told], counts[told])
        if final:
            total = [pa.array([v], t) for v, t in ((group, pa.string()), ("", pa.string()), (0, pa.int32()), (int(counts.sum()), pa.int64()))]
            yield pa.RecordBatch.from_arrays(total, ["grp", "phrase", "size", "n"])
    for size in range(2, longest + 1):
        good = (at >= 0) & usable[at]
        starts = np.flatnonzero(good[:-1] & good[1:])
        if before is not None:
            old = counted & _known(before, hashes)
        if final or before is not None:  # the others neither count now nor lead to longer phrases
            found = _known(now, _mixed(hashes[at[starts]], word_hash[ids[starts + size - 1]]))
            starts = starts[found if final else found | ~(old[at[starts]] & old[at[starts + 1]])]
        if not len(starts):
            return
        codes, pairs = pd.factorize(at[starts].astype(np.int64) << 32 | at[starts + 1])
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        place = np.empty(len(pairs), np.int64)
        place[codes] = starts
        counted = old[left] & old[right] if before is not None else np.zeros(len(pairs), bool)
        hashes = _mixed(hashes[left], word_hash[ids[place + size - 1]])
        new = np.flatnonzero(~counted)
        if len(new):
            yield rows(place[new], size, hashes[new], np.bincount(codes, minlength=len(pairs))[new])
        at = np.full(len(at), -1, np.int32)
        at[starts] = codes
        usable = _known(now, hashes)


def _scan(texts: DataFrame, schema: str, now: np.ndarray, before: np.ndarray | None, **how) -> DataFrame:
    """Partial counts of some texts; see ``_count``. Bitmaps go to the tasks compressed, as most bits are unset in all but large corpora."""
    sent = {"now": zlib.compress(now, 1), "before": before if before is None else zlib.compress(before, 1)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {name: bits if bits is None else np.frombuffer(zlib.decompress(bits), np.uint8) for name, bits in sent.items()}
        waiting: defaultdict[str, list[bytes]] = defaultdict(list)
        held = 0
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting[group].append(text)
                held += len(text)
                if held >= CHUNK_BYTES:
                    for name, found in waiting.items():
                        yield from _count(name, found, **how, **known)
                    waiting.clear()
                    held = 0
        for name, found in waiting.items():
            yield from _count(name, found, **how, **known)

    return texts.select("grp", "text").mapInArrow(run, schema)


def _frequent_bits(counts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the hashes counted at least ``least`` times; its size doesn't depend on their number."""

    def often(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(h, "<u4") for h in table["hashes"].to_pylist()]))
        later, bits = keys[least - 1 :], np.zeros(ROW, bool)
        bits[later[later == keys[: len(later)]] >> 17] = True
        return pa.table({"bits": table["bits"][:1], "found": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    found = counts.groupBy("bits", "part").applyInArrow(often, "bits long, found binary").groupBy("bits").agg(F.bitmap_or_agg("found").alias("found"))
    bitmap = np.zeros((BITS // ROW, ROW // 8), np.uint8)
    for row in found.collect():
        bitmap[row["bits"]] = np.frombuffer(row["found"], np.uint8)
    return bitmap.reshape(-1)


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(grp, phrase, size, n)``: all phrases of 1 to ``longest`` words that a group holds at least ``least`` times.

    Letters A-Z count as lower-case, and phrases don't cross ``.,;:!?`` or line
    ends. An empty phrase of size 0 holds the number of all words of a group.
    Null groups count as ``und``, null texts as empty.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows.withColumn("shard", F.monotonically_increasing_id() % SHARDS).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("grp string, text binary, shard long").parquet(f"{folder}/texts")
    # a phrase that reaches the threshold over all shards reaches its share of it in one of them
    how = {"least": -(-least // SHARDS), "longest": longest, "parts": 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_BYTES}
    known = [np.zeros(BITS // 8, np.uint8)]  # what is frequent before each step
    for step in count():
        before = known[step - SHARDS] if step >= SHARDS else None
        if before is not None and np.array_equal(known[step], before):
            break  # all phrases have been counted for a full round
        shard = texts.where(F.col("shard") == step % SHARDS)
        counts = _scan(shard, "bits long, part long, hashes binary", **how, now=known[step], before=before, final=False)
        known.append(known[step] | _frequent_bits(counts, how["least"]))
    found = _scan(texts, "grp string, phrase string, size int, n long", **how, now=known[-1], before=None, final=True)
    found = found.groupBy("grp", "phrase", "size").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("size") == 0)).checkpoint()


def top_phrases(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of each group as ``(group_col, rank, phrase, a, l, r, n, score)``.

    A phrase is cut in two where its parts explain it best: ``a``, ``l`` and
    ``r`` count the phrase, its first part and the rest, ``n`` all words, and
    ``score`` is 1000 times how much more often the parts meet than by chance.
    A phrase that only occurs inside one longer phrase gives way to it.
    """
    counts = phrase_counts(docs, least, longest, group_col, text_col)
    found = counts.where("size > 1").select("grp", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    shorter = F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " ")))
    inside = found.where("size > 2").select("grp", shorter.alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    own = found.join(inside, ["grp", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "), "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ")})
    cuts = cuts.join(counts.select("grp", F.col("phrase").alias("first"), F.col("n").alias("l")), ["grp", "first"])
    cuts = cuts.join(counts.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"])
    cuts = cuts.join(counts.where("size = 0").select("grp", "n"), "grp")
    exact = "cast(a * 1000 as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    scored = cuts.withColumn("cut", F.struct(F.expr(exact).alias("score"), "k", "l", "r")).groupBy("grp", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    scored = scored.select("grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return ranked.select(F.col("grp").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score")
