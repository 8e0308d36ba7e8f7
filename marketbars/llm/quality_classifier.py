"""Text quality by a support vector machine on n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbars.llm.training import fit_logistic, labelled_sample, logistic, score_texts

#: Indicators: single bytes, byte pairs, then two for word pairs of one word twice (any; a tenth of all pairs).
PAIRS_AT = 256
REPEATS_AT = PAIRS_AT + 65536
SIZE = REPEATS_AT + 2


def indicators(text: bytes) -> np.ndarray:
    """Sorted numbers of the n-grams that occur in a text, each once."""
    present = np.zeros(SIZE, bool)
    codes = np.frombuffer(text, np.uint8).astype(np.int64)
    present[codes] = True
    present[PAIRS_AT + codes[:-1] * 256 + codes[1:]] = True
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    present[REPEATS_AT] = repeats > 0
    present[REPEATS_AT + 1] = repeats * 10 > len(words)
    return np.flatnonzero(present)


@dataclass(frozen=True)
class QualityModel:
    """``scale``: log-count ratio of each indicator; ``weights``: of the scaled ones; ``calibration``: slope and constant."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def margin(self, found: np.ndarray) -> float:
        scaled = self.scale[found]
        return float(self.weights[found] @ scaled / (np.linalg.norm(scaled) or 1.0) + self.bias)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        margins = np.fromiter((self.margin(indicators(t)) for t in texts), float, len(texts))
        return logistic(margins * self.calibration[0] + self.calibration[1])


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each indicator, the log of its share among good rows over its share among the others, with one added to each count."""
    counts = np.ones((2, SIZE))
    for found, label in zip(rows, good, strict=True):
        counts[int(label), found] += 1
    return np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))


def dual_coordinate_descent(
    rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 10
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with squared hinge loss, one dual variable at a time."""
    weights, bias = np.zeros(SIZE), 0.0
    dual = np.zeros(len(rows))
    sign = np.where(good, 1.0, -1.0)
    slack = 1 / (2 * cost)
    curvature = [v @ v + 1 + slack for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            found, value = rows[i], values[i]
            gradient = sign[i] * (weights[found] @ value + bias) - 1 + slack * dual[i]
            new = max(dual[i] - gradient / curvature[i], 0.0)
            if change := (new - dual[i]) * sign[i]:
                weights[found] += change * value
                bias += change
                dual[i] = new
    return weights, bias


def fit_indicators(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the rest.

    With no row of one class, the model gives every text the share of good
    rows (a half if there are no rows).
    """
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        nothing = np.zeros(SIZE)
        return QualityModel(nothing, nothing, 0.0, np.array([0.0, np.log(share / (1 - share))]))
    apart = np.arange(len(rows)) % 5 == 4
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart[:] = False
    fit = [r for r, a in zip(rows, apart, strict=True) if not a]
    scale = log_count_ratios(fit, good[~apart])
    values = [scale[r] / (np.linalg.norm(scale[r]) or 1.0) for r in fit]
    weights, bias = dual_coordinate_descent(fit, values, good[~apart])
    model = QualityModel(scale, weights, bias, np.array([1.0, 0.0]))
    held = [r for r, a in zip(rows, apart, strict=True) if a] or fit
    margins = np.array([model.margin(r) for r in held])
    truth = good[apart] if apart.any() else good
    return QualityModel(scale, weights, bias, fit_logistic(margins[:, None], truth.astype(float)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn quality from at most about ``max_rows`` labelled documents.

    Tasks turn texts into indicators; the driver receives only those of the
    bounded sample, packed one bit each.
    """
    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [indicators(t.encode()).astype(np.int32).tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["id", "label", "found"])

    id_type = sample.schema["id"].dataType.simpleString()
    table = sample.select("id", "label", "text").mapInArrow(run, f"id {id_type}, label int, found binary").toArrow().sort_by("id")
    rows = [np.frombuffer(f, np.int32) for f in table["found"].to_pylist()]
    return fit_indicators(rows, table["label"].to_numpy().astype(bool))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` of every document: the chance that it is good text.

    Every row keeps its score, repeated ids included; null texts count as
    empty, and an empty text has the score of a text without any n-gram.
    """
    return score_texts(docs, model, id_col, text_col)
