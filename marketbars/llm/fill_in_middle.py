"""Fill-in-the-middle training texts: a document's middle moves behind its prefix and suffix.

Cuts fall between tokens. Each document gets an index from the rank of a token
boundary to its place in the text: straight segments that miss no boundary by
more than a fixed bound, and what they miss it by, in one byte for each
boundary. Any cut is then looked up without reading the text's tokens again,
so one index serves new cuts in every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Most that a segment may miss a boundary by before rounding; the rounded residual then fits one signed byte.
BOUND = 126
#: Boundaries that a growing segment is first tested on.
FIRST_STEP = 256

INDEX = T.StructType(
    [
        T.StructField("n", T.LongType(), False),
        T.StructField("ranks", T.ArrayType(T.LongType(), False), False),
        T.StructField("places", T.ArrayType(T.LongType(), False), False),
        T.StructField("slopes", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("residuals", T.ArrayType(T.ByteType(), False), False),
    ]
)


class RankIndex(NamedTuple):
    """Segments by their first rank, the place and slope of each, and a residual for each boundary."""

    ranks: np.ndarray
    places: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray


def boundaries(text: bytes) -> np.ndarray:
    """Places of all token boundaries in a UTF-8 text, in code points, from 0 to its length.

    A token is a run of other characters with the white space before it; white
    space at the end of the text is a token of its own.
    """
    data = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of the characters
    first = data[starts]
    white = np.append((first == 32) | ((first >= 9) & (first <= 13)), True)
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    tail = [len(first)] if len(first) and white[-2] else []
    return np.concatenate([[0], ends, tail]).astype(np.int64)


def fit_index(places: np.ndarray) -> RankIndex:
    """Cover increasing places with as long segments as the bound allows, from left to right.

    A segment starts at its first place exactly. Each further place narrows the
    slopes that pass it closely enough; when none is left, a new segment starts.
    """
    ranks, slopes = [], []
    start, count = 0, len(places)
    while start < count:
        low, high, end, step = -np.inf, np.inf, start + 1, FIRST_STEP
        while end < count:
            stop = min(count, end + step)
            run, rise = np.arange(end - start, stop - start), places[end:stop] - places[start]
            lows = np.maximum(np.maximum.accumulate((rise - BOUND) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + BOUND) / run), high)
            fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(run)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end, step = end + fits, 2 * step
            if fits < len(run):
                break
        ranks.append(start)
        slopes.append(0.0 if end == start + 1 else (low + high) / 2)
        start = end
    ranks, slopes = np.array(ranks), np.array(slopes)
    sizes = np.diff(np.append(ranks, count))
    guess = np.repeat(places[ranks], sizes) + np.floor(np.repeat(slopes, sizes) * (np.arange(count) - np.repeat(ranks, sizes)) + 0.5)
    return RankIndex(ranks, places[ranks], slopes, (places - guess).astype(np.int8))


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts), kind))


def index_boundaries(texts: DataFrame) -> DataFrame:
    """Add the rank index of ``text`` as ``index`` to ``(id, text)``; null texts become empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [fit_index(boundaries(t)) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = [_lists([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int8()))]
            counts = pa.array([len(f.residuals) - 1 for f in found], pa.int64())
            index = pa.StructArray.from_arrays([counts, *columns], INDEX.names)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), index], ["id", "text", "index"])

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("text", T.StringType()), T.StructField("index", INDEX)])
    return texts.select("id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def boundary_at(index: Column, rank: Column) -> Column:
    """The place of the boundary with a rank from 0 to ``n``: the segment's guess, put right by the stored residual."""
    segment = F.size(F.filter(index["ranks"], lambda first: first <= rank))
    steps = rank - F.element_at(index["ranks"], segment)
    guess = F.element_at(index["places"], segment) + F.floor(F.element_at(index["slopes"], segment) * steps + F.lit(0.5))
    return guess + F.element_at(index["residuals"], (rank + 1).cast("int"))


def fill_in_middle(docs: DataFrame, rate: int = 50, spm_rate: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``n`` counts tokens. ``rate`` percent of the texts are cut at two random
    boundaries; of these, ``spm_rate`` percent take the form ``spm`` (suffix,
    prefix, middle), the others ``psm`` (prefix, suffix, middle). All other
    texts stay as they are, in the form ``plain`` and without lengths, as do
    empty ones and those that hold a mark themselves. The draws follow from
    ``seed`` and the id, so repeated rows are cut alike; a null id draws like
    an empty one. Null texts count as empty.
    """
    indexed = index_boundaries(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda i: F.conv(F.substring(digest, i, F.lit(8)), 16, 10).cast("long"))
    n = F.col("index.n")
    drawn = indexed.withColumn("draws", draws).withColumn("ranks", F.array_sort(F.transform(F.slice("draws", 1, 2), lambda d: d % (n + 1))))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("draws")[2] % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < spm_rate, "spm").otherwise("psm")
    first, second = (F.when(F.col("form") != "plain", boundary_at(F.col("index"), F.col("ranks")[i])).cast("int") for i in (0, 1))
    cut = drawn.withColumn("form", form).select("id", "text", n.alias("n"), "form", first.alias("first"), second.alias("second"))
    text = F.col("text")
    prefix, middle = F.substring(text, F.lit(1), F.col("first")), F.substring(text, F.col("first") + 1, F.col("second") - F.col("first"))
    suffix = F.substring(text, F.col("second") + 1, F.length(text))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    return cut.select(
        F.col("id").alias(id_col), "n", "form", F.col("first").cast("long").alias("prefix_chars"),
        (F.col("second") - F.col("first")).cast("long").alias("middle_chars"), output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The original text of an output and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(first, parts[3], second))
