"""Shared steps of the trained scorers: bounded labelled samples, calibration, batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

def hashed_below(ids: Column, share: float) -> Column:
    """Whether the hash of an id lies in the lowest ``share`` of all 64-bit hashes."""
    return F.lit(True) if share >= 1 else F.xxhash64(ids) < F.lit(int(share * 2**64) - 2**63)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """About ``max_rows`` labelled documents as ``(id, text, label)``, chosen by a hash of their id.

    The sample is all labelled documents while there are at most ``max_rows``.
    Rows with a null id or label are left out; a repeated id counts once, with
    its largest label and its smallest text. Only the chosen ids are
    broadcast, and their number is bounded by ``max_rows``.
    """
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg((F.max(label) > 0).cast("int").alias("label"))
    )
    total = known.count()
    if total > max_rows:
        known = known.where(hashed_below(F.col("id"), max_rows / total))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.join(F.broadcast(known), "id").groupBy("id", "label").agg(F.min("text").alias("text"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the constant."""
    x = np.c_[features, np.ones(len(features))]
    penalty = ridge * np.eye(x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - labels) + penalty @ weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def score_texts(
    docs: DataFrame, scorer: Callable[[list[bytes]], np.ndarray], id_col: str, text_col: str, score_col: str = "score"
) -> DataFrame:
    """``(id_col, score_col)`` for every row: ``scorer`` maps a batch of UTF-8 texts to one double each.

    Null texts are scored as empty ones. Nothing is shuffled.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(score_col, T.DoubleType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, score_col])

    texts = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col), texts.alias("utf8")).mapInArrow(run, schema)
