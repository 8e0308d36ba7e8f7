"""Shapes of peaks in trailing frames: widths, a selection by distance, and each instrument's current levels.

The search over frames is that of ``marketbars.operators.frame_peaks``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions.time import epoch_micros
from marketbars.operators.frame_peaks import Selection, Values, over_frames, sorted_columns
from marketbars.operators.support_resistance import PEAKS, SCAN_DAYS, resistance_peaks
from marketbars.schema import CLOSE, CURRENCY_PAIR, OPEN, TIME

WIDTH_COLUMNS = ("left_crossings", "right_crossings", "widths")


def peak_widths(bars: DataFrame, window_days: int = SCAN_DAYS) -> DataFrame:
    """Append ``peak_indices`` and, in step with them, both crossings at half prominence and the width between them."""

    def measure(values: Values, frame: np.ndarray, peak: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        left, right = values.crossings(peak, low, high)
        return frame, values.places[peak] - low, left, right, right - left

    added = {PEAKS: T.IntegerType(), **dict.fromkeys(WIDTH_COLUMNS, T.DoubleType())}
    return over_frames(bars, window_days, [(True, added, Selection(), measure)])


def selected_peaks(
    bars: DataFrame, window_days: int = SCAN_DAYS, height: float = 1.0, threshold: float = 0.0001, distance: int = 24, width: float = 2.0
) -> DataFrame:
    """Append ``peak_indices`` of the peaks that pass all selections, applied in the order of the arguments.

    A peak must be at least ``height`` high, exceed both neighbouring values
    by ``threshold``, lie ``distance`` places from any higher one that stays,
    and be ``width`` wide at half its prominence.
    """
    return resistance_peaks(bars, window_days, height=height, threshold=threshold, distance=distance, width=width)


def latest_levels(bars: DataFrame, window_days: int = SCAN_DAYS) -> DataFrame:
    """Resistance and support levels of each instrument's latest frame, with time, price and prominence.

    The latest times are found first, so that only rows of the last frames are
    read in full. A task holds one instrument's frame.
    """
    span = F.expr(f"interval {int(window_days)} days")
    latest = bars.groupBy(CURRENCY_PAIR).agg(F.max(TIME).alias("latest")).checkpoint()
    earliest = latest.agg(F.min(F.col("latest") - span)).first()[0]
    recent = bars.select(TIME, OPEN, CLOSE, CURRENCY_PAIR)
    if earliest is not None:
        recent = recent.where(F.col(TIME) >= F.lit(earliest))
    frames = recent.join(latest, CURRENCY_PAIR).where(F.col(TIME) >= F.col("latest") - span)
    frames = frames.select(CURRENCY_PAIR, epoch_micros(TIME).alias("at"), OPEN, CLOSE)
    names = [CURRENCY_PAIR, "kind", "position", "at", "price", "prominence"]

    def run(rows: pa.Table) -> pa.Table:
        _, time, upper, lower = sorted_columns(rows, "at")
        found = []
        for kind, sign, bound in (("resistance", 1, upper), ("support", -1, lower)):
            present = ~np.isnan(bound)
            if not present.any():
                continue
            values = Values(sign * bound[present])
            place, peak = values.places, np.arange(len(values.places))
            whole = np.zeros(len(peak), int), np.full(len(peak), present.sum())
            columns = [[rows[CURRENCY_PAIR][0].as_py()] * len(peak), [kind] * len(peak), place.astype(np.int32), time[present][place]]
            found.append(pa.table([*map(pa.array, columns[:2]), *map(pa.array, columns[2:]), pa.array((sign * values.heights).astype(np.float32)), pa.array(values.prominence(peak, *whole))], names))
        return pa.concat_tables([t.cast(shape) for t in found]) if found else shape.empty_table()

    shape = pa.schema(list(zip(names, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.float32(), pa.float64()))))
    levels = frames.groupBy(CURRENCY_PAIR).applyInArrow(run, f"{CURRENCY_PAIR} string, kind string, position int, at long, price float, prominence double")
    return levels.select(CURRENCY_PAIR, "kind", "position", F.timestamp_micros("at").alias(TIME), "price", "prominence")
