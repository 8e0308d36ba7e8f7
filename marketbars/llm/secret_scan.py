"""Secrets in text: known forms, and long tokens that pass a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Kinds in the order in which spans with one start are listed, with the pattern that finds each.
KINDS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}",
}
BASE_KINDS = ("assign", "access", "hex")
#: Fewest characters of an assigned value.
LEAST_VALUE = 6
#: Encodings by the characters that they use; the first that fits a token is taken to be its own.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Tokens are judged beside others of about their length: bands begin at 20 characters and widen by half an octave.
BANDS, BINS = 5, 20
#: Random tokens that each band is taken to hold before any is counted, so that small tables have a defined result.
PRIOR = 10.0


def _spans(text: Column, kind: str) -> Column:
    """``(start, order, end)`` of the matches of a kind in a text, in code points.

    Between two matches lies one piece of the split text, so lengths of both,
    added up in turn, give the places.
    """
    pattern = F.lit(KINDS[kind])
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.split(text, KINDS[kind], -1)
    values = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else matches
    order = list(KINDS).index(kind)
    empty = F.array().cast("array<struct<start:int,order:int,end:int>>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"))
        keep = F.length(pair["value"]) >= (LEAST_VALUE if kind == "assign" else 1)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    turns = F.arrays_zip(F.slice(pieces, 1, F.size(matches)).alias("piece"), matches.alias("match"), values.alias("value"))
    walked = F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(KINDS[kind]), walked).otherwise(empty)


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """Chance of a token at least this irregular if its characters were drawn at random from its encoding.

    Three tests take part: chi-squared of the character counts (too uneven),
    runs of characters from the lower and upper half of the alphabet, and
    correlation of neighbours. A token without digits is also held against the
    chance that its encoding gives none, which sorts out long words. The
    smallest chance counts, adjusted for the number of tests.
    """
    plain = F.translate(token, "-_", "+/")
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(plain.rlike(pattern), letters).otherwise(alphabet)

    def count(done: Column, code: Column) -> Column:
        seen = F.when(code == done["code"], done["seen"] + 1).otherwise(1.0)
        return F.struct(code.alias("code"), seen.alias("seen"), (done["squares"] + 2 * seen - 1).alias("squares"))

    def battery(given: Column) -> Column:
        text, letters = given["text"], given["letters"]
        n, k = F.length(text).cast("double"), F.length(letters).cast("double")
        codes = F.transform(F.split(text, ""), lambda c: F.instr(letters, c).cast("double"))
        none = F.struct(*(F.lit(0.0).alias(name) for name in ("code", "seen", "squares")))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
        squares = F.aggregate(F.sort_array(codes), none, count, lambda done: done["squares"])  # of how often each character occurs
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        following = F.slice(codes, F.lit(2), F.size(codes) - 1)
        before = F.slice(codes, F.lit(1), F.size(codes) - 1)
        upper = total(F.transform(codes, lambda x: F.when(x > k / 2, 1.0).otherwise(0.0)))
        runs = 1 + total(F.zip_with(before, following, lambda x, y: F.when((x > k / 2) != (y > k / 2), 1.0).otherwise(0.0)))
        share = 2 * upper * (n - upper) / n
        spread = F.sqrt(F.greatest(share * (share - 1) / (n - 1), F.lit(0.01)))
        mean = (k + 1) / 2
        product = total(F.zip_with(before, following, lambda x, y: (x - mean) * (y - mean)))
        serial = product / F.sqrt((n - 1) * F.pow((k * k - 1) / 12, 2))
        chances = F.least(_normal_tail(uneven), 2 * _normal_tail(F.abs((runs - 1 - share) / spread)), 2 * _normal_tail(F.abs(serial)))
        other = F.length(F.translate(letters, "0123456789", ""))
        wordlike = ~text.rlike("[0-9]")
        chances = F.when(wordlike, F.least(chances, F.pow(other / k, n))).otherwise(chances)
        return 1 - F.pow(1 - F.least(chances, F.lit(1.0)), F.when(wordlike, 4).otherwise(3))

    return F.transform(F.array(F.struct(plain.alias("text"), alphabet.alias("letters"))), battery)[0]


def _with_candidates(texts: DataFrame) -> DataFrame:
    """``texts`` with ``tokens``, the long mixed tokens of ``text``: place, length band and chance under randomness."""
    text, placed = F.col("text"), texts.withColumn("tokens", _spans(F.col("text"), "random"))

    def judge(span: Column) -> Column:
        length = span["end"] - span["start"]
        band = F.least(F.floor(2 * F.log2(length / 20.0)), F.lit(BANDS - 1)).cast("int")
        return F.struct(span.alias("span"), band.alias("band"), randomness(F.substring(text, span["start"] + 1, length)).alias("chance"))

    return placed.withColumn("tokens", F.transform("tokens", judge))


def length_cutoffs(docs: DataFrame, text_col: str = "text", false_share: float = 0.1) -> list[float]:
    """For each length band, the least chance at which a token counts as a secret.

    Random tokens spread evenly over all chances, ordinary ones gather near
    zero. So tokens above one half tell how many are random, and the cut-off
    is the lowest at which at most ``false_share`` of the tokens above it are
    in excess of that. All documents are counted; the driver sees at most
    ``BANDS * BINS`` counts.
    """
    found = _with_candidates(docs.select(F.coalesce(text_col, F.lit("")).alias("text"))).select(F.explode("tokens").alias("x"))
    bins = F.least(F.floor(F.col("x.chance") * BINS), F.lit(BINS - 1)).alias("bin")
    counts = [[0] * BINS for _ in range(BANDS)]
    for row in found.groupBy("x.band", bins).count().collect():
        counts[row["band"]][row["bin"]] = row["count"]
    return [_cutoff(band, false_share) for band in counts]


def _cutoff(counts: list[int], false_share: float) -> float:
    random = PRIOR + 2 * sum(counts[BINS // 2 :])
    for low in range(BINS // 2):
        above = sum(counts[low:])
        if above - random * (1 - low / BINS) <= false_share * above:
            return max(low / BINS, 0.01)
    return 0.5


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets", false_share: float = 0.1) -> DataFrame:
    """``docs`` with an array of the secrets in each text as ``(start, order, end)``, sorted.

    ``order`` is the place of the kind in ``KINDS``; places are code points,
    the end exclusive. Assigned values, access keys and hexadecimal strings
    are always listed. Other long tokens with a letter are added if they look
    random and overlap none of those. Null texts count as
    empty and have no secrets. A column named ``spans_col`` is replaced; all
    others stay.
    """
    cutoffs = F.array(*map(F.lit, length_cutoffs(docs, text_col, false_share)))
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    judged = _with_candidates(texts.withColumn("base", F.concat(*(_spans(F.col("text"), kind) for kind in BASE_KINDS))))
    secret = F.filter(
        "tokens",
        lambda x: (x["chance"] >= F.get(cutoffs, x["band"])) & ~F.exists("base", lambda b: (b["start"] < x["span"]["end"]) & (x["span"]["start"] < b["end"])),
    )
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != spans_col]
    found = judged.select("row", F.array_sort(F.concat("base", F.transform(secret, lambda x: x["span"]))).alias("found"))
    return found.select(*others, F.col("found").alias(spans_col))


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by ``marker``."""

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(marker)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ",")
