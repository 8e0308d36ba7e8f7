"""Quality rules on text statistics, and outliers by robust estimates for each language and source.

The estimates are minimum covariance determinants: mean and covariance of the
three quarters of a group's documents that lie closest to them, found by
repeating both steps. A step sums documents into bands of distance, so that
one pass gives both the nearest documents and their moments, and a group of
any size becomes a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = 5
#: Words in a window that may repeat.
REPEAT = 5
#: Documents below which a group is judged by the estimate of a wider one, and the share of nearest ones that make an estimate.
LEAST_GROUP, NEAREST = 100, 0.75
STEPS = 5
#: Name of the group of all documents.
ALL = "{}"
#: Parts that the rows of one group are dealt to, as one group may hold most rows.
PARTS = 64
#: Bands of squared distance, eight to a factor of two, from 2 ** -8.
BANDS, PER_OCTAVE, LOWEST = 200, 8, 8
#: Least standard deviation of each statistic, so that constant ones do not reject slight differences. In a text of
#: usual length, about 250 words, one symbol makes a root share of 0.03, and one repeated line or passage makes 0.2,
#: twice its floor.
FLOORS = (0.5, 0.5, 0.03, 0.1, 0.1)
#: Squared distance beyond which one in a million normal vectors of five statistics lies, and their three-quarter quantile and median.
REJECT, QUANTILE, MEDIAN = 37.33, 6.626, 4.351


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of a UTF-8 text. Words are runs of bytes other than ASCII white space."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), len(joined.decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``REPEAT`` words found twice or more in the text."""
    if len(words) <= REPEAT:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows, kinds = codes, len(numbers)
    for width in range(1, REPEAT):  # number the windows of one more word; start afresh when numbers get too large
        if kinds * len(numbers) >= 1 << 62:
            windows = np.unique(windows, return_inverse=True)[1]
            kinds = int(windows.max()) + 1
        windows = windows[:-1] * len(numbers) + codes[width:]
        kinds *= len(numbers)
    _, inverse, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[inverse] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def document_counts(docs: DataFrame, id_col: str, text_col: str, group_cols: tuple[str, ...]) -> DataFrame:
    """``COUNTS`` beside the id and groups of every row; null texts count as empty."""
    kept = [docs.schema[c] for c in (id_col, *group_cols)]
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in kept), *(T.StructField(c, T.LongType(), False) for c in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t) for t in batch.column(len(kept)).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, counts.T)], schema.names)

    return docs.select(id_col, *group_cols, F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("utf8")).mapInArrow(run, schema)


def _statistics() -> list[Column]:
    """Counts as shares, with roots or logarithms so that ordinary texts lie about evenly around their mean."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.col("word_chars") / words,
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.least(F.col("n_dup_lines") * 10 / words, F.lit(1.0))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def _distance(x: Column, model: Column) -> Column:
    """Squared Mahalanobis distance; ``model`` has the mean and the rows of a whitening matrix."""
    centred = F.zip_with(x, model["mean"], lambda a, m: a - m)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    return total(F.transform(model["whiten"], lambda row: F.pow(total(F.zip_with(row, centred, lambda w, c: w * c)), 2)))


def _estimate(mean: np.ndarray, covariance: np.ndarray, size: int) -> dict:
    values, vectors = np.linalg.eigh(covariance / np.outer(FLOORS, FLOORS))
    whiten = (vectors / np.sqrt(np.maximum(values, 1.0))).T / np.array(FLOORS)
    return {"mean": mean.tolist(), "whiten": whiten.tolist(), "size": size}


def _nearest(table: pa.Table) -> dict:
    """Mean and covariance of the nearest documents of a group from the sums of its bands."""
    table = table.sort_by("band")
    n = table["n"].to_numpy()
    last = int(np.searchsorted(np.cumsum(n), NEAREST * n.sum()))
    sums = np.array(table["sums"].to_pylist()[: last + 1]).sum(0)
    used = n[: last + 1].sum()
    mean = sums[:FEATURES] / used
    covariance = sums[FEATURES:].reshape(FEATURES, FEATURES) / used - np.outer(mean, mean)
    # the nearest part of normal vectors varies less than all of them
    return _estimate(mean, covariance * QUANTILE / MEDIAN, int(n.sum()))


_MODEL = "group string, model struct<mean:array<double>,whiten:array<array<double>>,size:long>"


def _with_models(rows: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` beside the model of their group, joined by group and ``part``."""
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return rows.join(models.withColumn("part", parts), ["group", "part"], how)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``(group, model)`` from ``rows`` with ``group``, ``part`` (below ``PARTS``) and the array ``x``, for groups of at least ``LEAST_GROUP`` rows and for ``ALL``.

    Starts at the medians with spreads from the quartiles.
    """
    parts = [F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(FEATURES)]
    quartiles = rows.groupBy("group").agg(F.count("*").alias("n"), *parts).where((F.col("n") >= LEAST_GROUP) | (F.col("group") == ALL))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                q = np.array([row[f"q{i}"] for i in range(FEATURES)])
                found.append(_estimate(q[:, 1], np.diag(((q[:, 2] - q[:, 0]) / 1.349) ** 2), row["n"]))
            yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(found, _type)], ["group", "model"])

    def improve(table: pa.Table) -> pa.Table:
        return pa.table({"group": table["group"].slice(0, 1), "model": pa.array([_nearest(table)], _type)})

    _type = pa.struct([("mean", pa.list_(pa.float64())), ("whiten", pa.list_(pa.list_(pa.float64()))), ("size", pa.int64())])
    models = quartiles.mapInArrow(begin, _MODEL).checkpoint()
    products = [F.get("x", F.lit(i)) * F.get("x", F.lit(j)) for i in range(FEATURES) for j in range(FEATURES)]
    moments = [F.get("x", F.lit(i)) for i in range(FEATURES)] + products
    for _ in range(STEPS):
        octaves = (F.log2(F.greatest(_distance(F.col("x"), F.col("model")), F.lit(2.0**-LOWEST))) + LOWEST) * PER_OCTAVE
        banded = _with_models(rows, models).withColumn("band", F.least(F.floor(octaves), F.lit(BANDS)))
        sums = banded.groupBy("group", "band").agg(F.count("*").alias("n"), *(F.sum(m).alias(f"s{i}") for i, m in enumerate(moments)))
        sums = sums.select("group", "band", "n", F.array(*(f"s{i}" for i in range(len(moments)))).alias("sums"))
        models = sums.groupBy("group").applyInArrow(improve, _MODEL).checkpoint()
    return models


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """``(id_col, COUNTS, base_failed, distance, kept)`` for every row.

    A text fails the fixed rules with fewer than ten words, or if over a fifth
    of its words lie in repeated windows of five. The others are kept unless
    their squared distance from the documents of their groups exceeds
    ``REJECT``. Null groups form a group of their own. Where fewer than
    ``LEAST_GROUP`` texts of a group pass, the last of ``group_cols`` is left
    out, and so on up to all documents, so every text has a distance unless
    none passes. Texts that fail take no part in the estimates.
    """
    counted = document_counts(docs, id_col, text_col, group_cols)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    groups = [F.to_json(F.struct(*group_cols[:n]), {"ignoreNullFields": "false"}) for n in range(len(group_cols), 0, -1)] + [F.lit(ALL)]
    part = F.monotonically_increasing_id() % PARTS
    rows = counted.select(
        F.col(id_col), *COUNTS, failed.alias("base_failed"), F.array(*groups).alias("groups"), part.alias("part"), F.array(*_statistics()).alias("x")
    ).checkpoint()
    models = robust_estimates(rows.where("not base_failed").select(F.explode("groups").alias("group"), "part", "x"))
    judged = rows
    for n in range(len(groups)):
        grouped = judged.withColumn("group", F.get("groups", F.lit(n)))
        judged = _with_models(grouped, models.withColumnRenamed("model", f"model{n}"), "left").drop("group")
    judged = judged.withColumn("model", F.coalesce(*(f"model{n}" for n in range(len(groups)))))
    distance = _distance(F.col("x"), F.col("model"))
    return judged.select(id_col, *COUNTS, "base_failed", distance.alias("distance")).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= REJECT, F.lit(True)))
