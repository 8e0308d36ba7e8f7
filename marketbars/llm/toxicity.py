"""Toxic text by compression distance: how much better windows compress with a dictionary of toxic text."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.training import fit_logistic, labelled_sample, logistic, score_texts

#: Bytes after which a window ends at the next space, or after as many again if there is none.
WINDOW = 96
#: Bytes a window must save to count as evidence, and the most that one window counts for.
LEAST_GAIN, MOST_GAIN = 3, 8
ORDINARY_BYTES = 65536
#: Characters of the word beginnings that are counted beside whole words.
BEGINNINGS = (4, 12)


def words_of(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().split()


def windows_of(text: bytes) -> list[bytes]:
    """A text in lower case with single spaces, cut at words into windows that share their border space."""
    line = b" " + b" ".join(words_of(text)) + b" "
    cuts, start, last = [], 0, len(line) - 1
    while start < last:
        end = line.find(b" ", start + WINDOW, start + 2 * WINDOW)
        end = min(last, start + 2 * WINDOW) if end < 0 else end
        cuts.append(line[start : end + 1])
        start = end
    return cuts or [b" "]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=17, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries of ordinary and toxic text, and the calibration of what windows save.

    ``cut`` is the chance from which a text is best called toxic, and ``found``
    and ``spared`` the shares of toxic and of other calibration texts on its
    right side. Texts longer than the longest of these count as that long.
    """

    ordinary: bytes
    toxic: bytes
    calibration: np.ndarray
    cut: float = 1.0
    found: float = 0.0
    spared: float = 1.0
    longest: float = math.inf

    def features(self, text: bytes) -> list[float]:
        """Largest and mean saving of the windows, share that saves enough, evidence for the length, length."""
        plain, with_toxic = _compressor(self.ordinary), _compressor(self.ordinary + self.toxic)
        gains = np.array([len(plain(w)) - len(with_toxic(w)) for w in windows_of(text)])
        telling = gains[gains >= LEAST_GAIN]
        evidence = np.minimum(telling, MOST_GAIN).sum() / math.sqrt(len(gains))
        return [gains.max(), gains.mean(), len(telling) / len(gains), evidence, math.log(len(gains))]

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        if not self.toxic:
            return np.full(len(texts), logistic(self.calibration[-1]))
        rows = np.array([self.features(t) for t in texts], float).reshape(len(texts), 5)
        rows[:, -1] = np.minimum(rows[:, -1], self.longest)
        return logistic(np.c_[rows, np.ones(len(rows))] @ self.calibration)


def toxic_words(texts: DataFrame, least_z: float = 6.0, least_ratio: float = 5.0, most: int = 4000) -> list[bytes]:
    """Words and beginnings of words that stand in clearly more surroundings in toxic than in ordinary texts, most telling first.

    A word counts once for each different word before it, so many copies of
    one text weigh no more than the text. Forms of one word count together by
    their common beginning, and of entries that begin alike only the most
    telling one is kept. ``texts`` has ``label`` and ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text.encode())
                pairs = list(set(zip([b"", *words], words, strict=False)))
                columns = [pa.array([label] * len(pairs), pa.int32()), pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1].decode() for p in pairs], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["label", "before", "word"])

    pairs = texts.select("label", "text").mapInArrow(run, "label int, before binary, word string").distinct()
    words = pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("plain")).persist()
    toxic, plain = words.agg(F.sum("toxic"), F.sum("plain")).first()
    if not toxic or not plain:
        words.unpersist()
        return []
    shorter = F.transform(F.sequence(*map(F.lit, BEGINNINGS)), lambda n: F.substring(F.col("word"), F.lit(1), n))
    entries = words.withColumn("word", F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))))
    counts = entries.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
    expected = (F.col("toxic") + F.col("plain")) * (toxic / (toxic + plain))
    z = (F.col("toxic") - expected) / F.sqrt(expected * (plain / (toxic + plain)))
    telling = counts.where((F.col("toxic") >= 4) & (z > least_z) & (F.col("toxic") * plain > least_ratio * toxic * (F.col("plain") + 0.5)))
    rows = telling.orderBy(z.desc(), F.length("word").desc(), "word").limit(most).collect()
    words.unpersist()
    kept: list[str] = []
    for word in (r["word"] for r in rows):
        if not any(word.startswith(k) or k.startswith(word) for k in kept):
            kept.append(word)
    return [k.encode() for k in kept]


def ordinary_dictionary(texts: DataFrame, windows: int = 100_000) -> bytes:
    """A dictionary trained by zstandard on about ``windows`` windows, drawn from whole texts by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(windows_of(text.encode()), pa.binary())], ["window"])

    cut = texts.where("label = 0").select("text").mapInArrow(run, "window binary").distinct().persist()
    total = cut.count()
    drawn = cut.where(F.pmod(F.xxhash64("window"), F.lit(1 << 20)) <= int((1 << 20) * min(1.0, windows / max(total, 1))))
    samples = sorted(drawn.toArrow()["window"].to_pylist())
    cut.unpersist()
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=64, d=8, level=3).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary themselves
        return b"".join(samples)[-ORDINARY_BYTES:] or b" " * 8


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 9000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learn toxicity from at most about ``max_rows`` labelled documents.

    Two thirds of them make the dictionaries, the rest calibrates the scores.
    If nothing sets toxic texts apart, or one class is missing, every text
    gets the share of toxic rows as its score, and none reaches the cut.
    """
    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col).withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(3))).persist()
    build = sample.where("part > 0")
    toxic = b" ".join([b"", *reversed(toxic_words(build)), b""]) if build.where("label = 1").limit(1).count() else b""
    toxic = b"" if not toxic.strip() else toxic
    ordinary = ordinary_dictionary(build) if toxic else b""
    rough = ToxicityModel(ordinary, toxic, np.zeros(6))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rough.features(t.encode()) for t in batch.column(1).to_pylist()] if toxic else [[]] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "features"])

    table = sample.where("part = 0").select("label", "text").mapInArrow(run, "label int, features array<double>").toArrow()
    sample.unpersist()
    truth = table["label"].to_numpy().astype(float)
    if not toxic or len(set(truth)) < 2:
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        return ToxicityModel(b"", b"", np.array([0.0] * 5 + [math.log(share / (1 - share))]))
    rows = np.array(table["features"].to_pylist())
    weights = _calibrate(rows, truth)
    return ToxicityModel(ordinary, toxic, weights, *best_cut(logistic(np.c_[rows, np.ones(len(rows))] @ weights), truth), rows[:, -1].max())


def best_cut(scores: np.ndarray, truth: np.ndarray) -> tuple[float, float, float]:
    """The cut with the greatest sum of two shares, and these: toxic texts at or above it, and others below it.

    It lies half way between two scores.
    """
    cuts = np.unique(scores)
    found = 1 - np.searchsorted(np.sort(scores[truth == 1]), cuts) / max(truth.sum(), 1)
    spared = np.searchsorted(np.sort(scores[truth == 0]), cuts) / max((truth == 0).sum(), 1)
    best = int(np.argmax(found + spared))
    return float(cuts[max(best - 1, 0) : best + 1].mean()), float(found[best]), float(spared[best])


def _calibrate(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Logistic weights for raw features, fitted on standardised ones."""
    mean, spread = rows.mean(0), rows.std(0) + 1e-9
    weights = fit_logistic((rows - mean) / spread, truth)
    return np.append(weights[:-1] / spread, weights[-1] - weights[:-1] @ (mean / spread))


def toxic_chance(text: Column, model: ToxicityModel) -> Column:
    """The score of a text as a column; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model(list(texts)))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` of every document: the chance that it is toxic, from all windows of its whole text.

    Every row keeps its score, repeated ids included; null texts count as empty.
    """
    return score_texts(docs, model, id_col, text_col)
