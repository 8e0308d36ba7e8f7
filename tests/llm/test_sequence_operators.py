"""Packing, phrases and moved middles against plain restatements on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm import collocations, fill_in_middle, packing

SCHEMA = "doc_id long, text string, lang string, length string, index int, offset int"
LONG = " ".join(f"word{i % 977}" for i in range(9_000))
ODD_TEXTS = [None, "", " \n\t ", "one", "a <P> mark", "  two  words \n", LONG, LONG, "x" * 5000, "é ü 😀 日本語 x y z", "ends here<|endoftext|> and goes on", "İSTANBUL the End. The end"]
#: Null, empty, blank, repeated and very long texts, a repeated and a null id; the extra columns clash with names used inside.
ODD = [(i, t, "en" if i % 3 else None, None, 0, None) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "en", None, 0, None), (None, "no id", "de", None, 0, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# --- packing ---------------------------------------------------------------


def full_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_pieces_rebuild_every_document(spark, odd, capacity):
    packed = packing.pack(packing.token_pieces(odd, packing.rank_file(), capacity, with_ids=True), capacity)
    rows = packed.collect()
    tokenizer = full_tokenizer()
    expected = Counter()
    for doc_id, text, *_ in ODD:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % capacity or capacity
        cuts = [0, len(ids)] if len(ids) <= capacity else [0, *range(first, len(ids) + 1, capacity)]
        expected.update((doc_id, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r["doc_id"], r["piece"], r["start"], tuple(r["ids"])) for r in rows) == expected
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"]) for r in rows)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["ids"]))
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for number, parts in by_sequence.items():
        joined = []
        for offset, ids in sorted(parts):
            assert offset == len(joined)
            joined += ids
        assert len(joined) <= capacity and joined == whole[number]


def test_tokens_equal_the_full_tokenizer_on_random_text():
    draw, tokenizer, encoding = random.Random(7), full_tokenizer(), packing.encoding(packing.rank_file())
    letters = "aabcdeeinorst  \n\t'.,0123ABCéüß日本😀  ǅ½²"
    for _ in range(500):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(80)))
        assert encoding.encode_to_numpy(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def planned_sequences(counts: dict[int, int], capacity: int) -> int:
    """Number of sequences of a plan, after checking that it places each piece once and overfills none."""
    ranks, used = defaultdict(list), defaultdict(list)
    for p in packing.plan_packing(counts, capacity):
        ranks[p.length] += range(p.first_rank, p.first_rank + p.count)
        for i in range(p.count):
            used[p.first_sequence + i].append((p.offset, p.length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(used)


@pytest.mark.parametrize(
    "lengths, least",
    [([], 0), ([100], 1), ([60, 50, 40, 50], 2), ([45] * 40 + [35] * 40 + [20] * 40, 40), ([51] * 7, 7), ([34, 33, 33] * 30, 30), ([1] * 1000, 10)],
)
def test_plan_reaches_the_fewest_sequences(lengths, least):
    assert planned_sequences(dict(Counter(lengths)), 100) == least


def test_plan_is_close_to_full_for_random_lengths():
    draw = random.Random(3)
    counts = Counter(min(2048, int(draw.lognormvariate(6.3, 1)) + 1) for _ in range(5000))
    full = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert planned_sequences(dict(counts), 2048) <= 1.005 * full


def test_plan_does_not_grow_with_the_number_of_pieces():
    counts = {n: 10**9 // n for n in range(1, 513)}
    assert len(packing.plan_packing(counts, 512)) < 50_000


def test_lengths_out_of_range_are_refused():
    with pytest.raises(ValueError):
        packing.plan_packing({2049: 1}, 2048)


def test_packing_an_empty_table(empty):
    assert packing.pack(packing.token_pieces(empty, packing.rank_file())).collect() == []


# --- phrases ---------------------------------------------------------------


def plain_phrases(rows, least: int, most: int) -> set[tuple]:
    """The same definition with every phrase counted outright."""
    counts, totals = defaultdict(Counter), Counter()
    for text, group in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group or "und"] += len(words)
            for size in range(1, 6):
                counts[group or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for group, seen in counts.items():
        scored = []
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(b >= a for b in longer):
                continue
            cuts = [(1000 * a * totals[group] // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            found.add((group, rank, phrase.decode(), -a, l, r, totals[group], -score))
    return found


@pytest.mark.parametrize("least, most", [(3, 2000), (20, 5)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, most):
    draw = random.Random(5)
    words = ["New", "york", "the", "of", "city", "é", "a.b", "x,", "!", "end\n", "big", "\t", "rare"]
    rows = [(" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randrange(40))), draw.choice(["en", "en", "de", None])) for _ in range(300)]
    rows += [("one fixed phrase of six words", "en")] * 25 + [(None, "en"), ("", "fr"), ("new york " * 200, "en")]
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(collocations, "GROUP_BYTES", 9000)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = collocations.top_phrases(docs, least=least, most=most)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, least, most)


def test_a_phrase_that_becomes_frequent_late_is_counted_in_full(spark):
    rows = [("quiet words here", "en")] * 40 + [("late pair", "en")] * 3
    found = collocations.top_phrases(spark.createDataFrame(rows, "text string, lang string").coalesce(1), least=3)
    assert {(r["phrase"], r["a"]) for r in found.collect()} == {("quiet words here", 40), ("late pair", 3)}


def test_phrases_of_an_empty_table_and_of_odd_rows(odd, empty):
    assert collocations.top_phrases(empty).collect() == []
    assert {tuple(r) for r in collocations.top_phrases(odd, least=2).collect()} == plain_phrases([(t, g) for _, t, g, *_ in ODD], 2, 2000)


# --- moved middles ---------------------------------------------------------

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_middle(doc_id, text: str | None) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h4 % 100 < 80:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_equal_plain_cuts_and_restore(spark, odd):
    draw = random.Random(11)
    extra = [(100 + i, "".join(draw.choice("ab \n\té😀<") for _ in range(draw.randrange(60))), "en", None, 0, None) for i in range(300)]
    docs = odd.union(spark.createDataFrame(extra, SCHEMA))
    found = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    rows = [(r[0], r[1]) for r in [*ODD, *extra]]
    assert Counter(tuple(r)[:6] for r in found) == Counter(plain_middle(*r) for r in rows)
    assert Counter((r["doc_id"], r["restored"]) for r in found) == Counter((i, t or "") for i, t in rows)
    assert {r["form"] for r in found} == {"plain", "spm", "psm"}


def test_moving_the_middle_of_an_empty_table(empty):
    assert fill_in_middle.fill_in_middle(empty).collect() == []


@pytest.mark.parametrize("longest", [3, 200, 100_000])
def test_index_finds_every_boundary(spark, longest):
    draw = np.random.default_rng(longest)
    places = np.concatenate([[0], np.cumsum(draw.integers(1, longest, 5000))])
    index = fill_in_middle.fit_index(places)
    assert len(index.residuals) == len(places) and index.ranks[0] == 0
    row = (len(places) - 1, *(part.tolist() for part in index))
    table = spark.createDataFrame([(row,)], "index struct<n long, ranks array<long>, places array<long>, slopes array<double>, residuals array<tinyint>>")
    looked_up = table.select(F.explode(F.transform(F.sequence(F.lit(0), F.col("index.n")), lambda k: fill_in_middle.boundary_at(F.col("index"), k))))
    assert [r[0] for r in looked_up.collect()] == places.tolist()
    if longest == 3:
        assert len(index.ranks) < 5


def test_phrase_search_sends_little_to_each_task(spark, monkeypatch):
    """What tasks get is written to disk on every executor at each step, so it must not take megabytes for a few texts."""
    docs = spark.createDataFrame([("one two three four",)] * 20, "text string").withColumn("lang", F.lit("en"))
    sizes, plain = [], type(docs).mapInArrow

    def watched(df, run, schema, *more):
        sizes.append(len(cloudpickle.dumps(run)))
        return plain(df, run, schema, *more)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    assert collocations.top_phrases(docs, least=10).count() > 0
    assert sizes and max(sizes) < 1 << 20
