"""Rows of one short piece of time combined where they are read, before any shuffle.

Feeds mostly store the minutes of an instrument one after another, so a task
finds nearly all rows of a piece together. What it combines is still exact if
they are spread over batches or tasks: partial pieces keep the times and closes
that decide which row came first and last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.schema import CLOSE, HIGH, LOW, OPEN, VOLUME

FIRST_US, FIRST_CLOSE, LAST_US = "_first_us", "_first_close", "_last_row_us"
#: Rows that a task combines at once.
MOST_ROWS = 200_000


def _filled(column: pa.Array, fill: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Values with nulls replaced, and which of them are not null."""
    known = column.is_valid().to_numpy(zero_copy_only=False)
    values = pc.fill_null(column, 0).to_numpy(zero_copy_only=False)
    return values if fill is None else np.where(known, values, np.asarray(fill, values.dtype)), known


def _extreme(column: pa.Array, order: np.ndarray, starts: np.ndarray, largest: bool) -> pa.Array:
    """Largest or smallest value of each piece; nulls don't count, and NaN is larger than all numbers."""
    kind = column.type.to_pandas_dtype()
    if np.issubdtype(kind, np.floating):
        fill = -np.inf if largest else np.nan
    else:
        fill = np.iinfo(kind).min if largest else np.iinfo(kind).max
    values, known = _filled(column, fill)
    found = (np.maximum if largest else np.fmin).reduceat(values[order], starts)
    return pa.array(found, column.type, mask=~np.logical_or.reduceat(known[order], starts))


def _combined(rows: pa.Table, keys: Sequence[str], time_us: str, piece: str, names: list[str]) -> pa.RecordBatch:
    columns = {name: rows[name].combine_chunks() for name in rows.column_names}
    series = np.zeros(len(rows), np.int64)
    for key in keys:
        coded = columns[key].dictionary_encode("encode")
        series = series * len(coded.dictionary) + coded.indices.to_numpy()
    t, pieces = columns[time_us].to_numpy(), columns[piece].to_numpy()
    # rows sharing a time go by close, then open, nulls first
    order = np.lexsort((*_filled(columns[OPEN]), *_filled(columns[CLOSE]), t, series))
    series, ordered = series[order], pieces[order]
    starts = np.flatnonzero(np.append(True, (series[1:] != series[:-1]) | (ordered[1:] != ordered[:-1])))
    first, last = order[starts], order[np.append(starts[1:], len(order)) - 1]
    volume, known = _filled(columns[VOLUME])
    wide = np.float64 if np.issubdtype(volume.dtype, np.floating) else np.int64
    found = [
        *(columns[key].take(pa.array(first)) for key in keys),
        pa.array(pieces[first]),
        pa.array(t[first]),
        columns[CLOSE].take(pa.array(first)),
        columns[OPEN].take(pa.array(first)),
        _extreme(columns[HIGH], order, starts, largest=True),
        _extreme(columns[LOW], order, starts, largest=False),
        pa.array(t[last]),
        columns[CLOSE].take(pa.array(last)),
        pa.array(np.add.reduceat(np.where(known, volume, 0).astype(wide)[order], starts), mask=~np.logical_or.reduceat(known[order], starts)),
    ]
    return pa.RecordBatch.from_arrays(found, names)


def combine_rows(rows: DataFrame, keys: Sequence[str], time_us: str, piece: str) -> DataFrame:
    """Partial pieces of bar rows: one or more for each series and ``piece``.

    ``rows`` holds the keys, prices, volume and two long columns without nulls:
    the time and the piece, which must not fall as time grows. Merge the result
    with ``merged_pieces``.
    """
    kinds = {f.name: f.dataType for f in rows.schema}
    volume = T.DoubleType() if isinstance(kinds[VOLUME], T.FractionalType) else T.LongType()
    fields = [*((key, kinds[key]) for key in keys), (piece, T.LongType()), (FIRST_US, T.LongType()), (FIRST_CLOSE, kinds[CLOSE]), (OPEN, kinds[OPEN])]
    fields += [(HIGH, kinds[HIGH]), (LOW, kinds[LOW]), (LAST_US, T.LongType()), (CLOSE, kinds[CLOSE]), (VOLUME, volume)]
    names = [name for name, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= MOST_ROWS:
                yield _combined(pa.Table.from_batches(waiting), keys, time_us, piece, names)
                waiting, held = [], 0
        if held:
            yield _combined(pa.Table.from_batches(waiting), keys, time_us, piece, names)

    return rows.mapInArrow(run, T.StructType([T.StructField(*field) for field in fields]))


def merged_pieces() -> list[Column]:
    """Aggregates that merge partial pieces into open, high, low, close and volume."""
    return [
        F.min_by(OPEN, F.struct(FIRST_US, FIRST_CLOSE, OPEN)).alias(OPEN),
        F.max(HIGH).alias(HIGH),
        F.min(LOW).alias(LOW),
        F.max_by(CLOSE, F.struct(LAST_US, CLOSE)).alias(CLOSE),
        F.sum(VOLUME).alias(VOLUME),
    ]
