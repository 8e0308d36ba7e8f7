"""Peaks of the trailing frames of a series, searched for all frames of a time slab together.

A run of equal values is a peak of every frame that strictly holds it, so peaks
are found once for each slab (see ``marketbars.operators.frames``) and a frame
takes those between its ends. Minima and maxima over 1, 2, 4, ... runs turn the
walk from a peak to a higher or lower value into a few lookups. A task holds the
rows of one slab and the peaks of a bounded number of frames, and hands each such
part on before it builds the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.functions.peaks import Range, check_selection, range_bounds
from marketbars.functions.time import MICROS, duration_seconds
from marketbars.operators.frames import COPIES_COL, HALO_COL, ORDER_COL, SLAB_COL, SlabbedFrames
from marketbars.schema import CLOSE, CURRENCY_PAIR, OPEN

# Peaks of all frames that are measured together.
MOST_PAIRS = 500_000
# Slabs of so many frames: short enough that one busy series spreads over many tasks.
SLAB_FRAMES = 4


def within(measure: np.ndarray, wanted: Range) -> np.ndarray:
    """Which measures lie in a range given as a minimum or an inclusive ``(min, max)``."""
    lo, hi = range_bounds(wanted)
    return (measure >= (-np.inf if lo is None else lo)) & (measure <= (np.inf if hi is None else hi))


class Values:
    """A list of values with fast minima, walks and peaks; ``copies`` tells how often each value stands there.

    Places count from 0 and frames are ``[low, high)``. Runs of equal values are kept once.
    """

    def __init__(self, values: np.ndarray, copies: np.ndarray | None = None):
        ends = np.cumsum(np.ones(len(values), int) if copies is None else copies)
        last = np.append(np.flatnonzero(values[1:] != values[:-1]), len(values) - 1)
        self.x, self.run_last = values[last], ends[last] - 1
        self.run_first = np.append(0, self.run_last[:-1] + 1)
        self.minima, self.maxima = [self.x], [self.x]
        while 2 << (len(self.minima) - 1) <= len(self.x):
            half = 1 << (len(self.minima) - 1)
            for tables, pick in ((self.minima, np.minimum), (self.maxima, np.maximum)):
                tables.append(pick(tables[-1][:-half], tables[-1][half:]))
        self._take(np.flatnonzero((self.x[1:-1] > self.x[:-2]) & (self.x[1:-1] > self.x[2:])) + 1)

    def _take(self, runs: np.ndarray) -> None:
        """Let ``runs`` be the peaks."""
        self.runs, self.heights = runs, self.x[runs]
        self.first, self.last = self.run_first[runs], self.run_last[runs]
        self.places = (self.first + self.last) // 2
        self._higher = None

    def keep(self, plateau_size: Range = None, height: Range = None, threshold: Range = None) -> None:
        """Forget the peaks that fail a selection which is the same in all frames."""
        kept = within(self.last - self.first + 1, plateau_size) & within(self.heights, height)
        if threshold is not None:
            lo, hi = range_bounds(threshold)
            left = np.where(self.places > self.first, 0, self.heights - self.x[self.runs - 1])
            right = np.where(self.places < self.last, 0, self.heights - self.x[self.runs + 1])
            kept &= within(np.minimum(left, right), (lo, None)) & within(np.maximum(left, right), (None, hi))
        self._take(self.runs[kept])

    def left_until(self, start: np.ndarray, low: np.ndarray | int, tables: list, passes: Callable) -> np.ndarray:
        """The nearest run left of ``start`` whose value doesn't pass, or one before ``low``."""
        at = start.copy()
        for k in range(len(tables) - 1, -1, -1):
            block = at - (1 << k)
            at = np.where((block >= low) & passes(tables[k][np.maximum(block, 0)]), block, at)
        return at - 1

    def right_until(self, start: np.ndarray, high: np.ndarray | int, tables: list, passes: Callable) -> np.ndarray:
        """The nearest run right of ``start`` whose value doesn't pass, or ``high``."""
        at = start + 1
        for k in range(len(tables) - 1, -1, -1):
            end = at + (1 << k)
            at = np.where((end <= high) & passes(tables[k][np.minimum(at, len(tables[k]) - 1)]), end, at)
        return at

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest value in the runs ``[low, high)``, none of which is empty."""
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low))
        for k in np.unique(level):
            mine = level == k
            found[mine] = np.minimum(self.minima[k][low[mine]], self.minima[k][high[mine] - (1 << k)])
        return found

    def in_frames(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First peak, and one past the last, whose run lies strictly inside each frame."""
        start = np.searchsorted(self.first, low, "right")
        return start, np.maximum(start, np.searchsorted(self.last, high - 1, "left"))

    def _sides(self, peak: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """First run and one past the last of each frame, and the lowest values on both ways to a higher one or the frame's end."""
        if self._higher is None:
            passes = lambda most: most <= self.heights
            self._higher = self.left_until(self.runs, 0, self.maxima, passes), self.right_until(self.runs, len(self.x), self.maxima, passes)
        run = self.runs[peak]
        start, end = np.searchsorted(self.run_last, low, "left"), np.searchsorted(self.run_first, high, "left")
        left = self.least(np.maximum(self._higher[0][peak] + 1, start), run + 1)
        return start, end, left, self.least(run, np.minimum(self._higher[1][peak], end))

    def prominence(self, peak: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Height of peaks above the higher of the two lowest values on the way to a higher one or the frame's end."""
        _, _, left, right = self._sides(peak, low, high)
        return self.heights[peak] - np.maximum(left, right)

    def crossings(self, peak: np.ndarray, low: np.ndarray, high: np.ndarray, rel_height: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
        """Interpolated places, counted from ``low``, where the list falls by a part of the prominence on both sides.

        A side that stays higher than that counts up to its lowest value.
        """
        x, run, place = self.x, self.runs[peak], self.places[peak] - low
        start, end, left, right = self._sides(peak, low, high)
        level = x[run] - (x[run] - np.maximum(left, right)) * rel_height
        flat = level >= x[run]
        i = np.where(flat, run - 1, self.left_until(run, start, self.minima, lambda least: least > np.maximum(level, left)))
        j = np.where(flat, run + 1, self.right_until(run, end, self.minima, lambda least: least > np.maximum(level, right)))
        before = np.maximum(level - x[i], 0) / (x[i + 1] - x[i])
        after = np.maximum(level - x[j], 0) / (x[j - 1] - x[j])
        return np.where(flat, place, self.run_last[i] - low + before), np.where(flat, place, self.run_first[j] - low - after)


def apart(frame: np.ndarray, place: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """Which peaks stay if, from the highest down, each removes others of its frame fewer than ``distance`` places away.

    Of equal peaks the later one goes first. Peaks come sorted by frame and
    place. In each round, those that no open peak nearby outranks stay and
    their neighbours go, which gives the same result as going one by one.
    """
    kept, left = np.zeros(len(place), bool), np.arange(len(place))
    while len(left):
        f, p, v = frame[left], place[left], value[left]
        best, shift, near = np.ones(len(left), bool), 1, []
        while shift < len(left) and (close := (f[shift:] == f[:-shift]) & (p[shift:] - p[:-shift] < distance)).any():
            later = v[shift:] >= v[:-shift]
            best[:-shift] &= ~(close & later)
            best[shift:] &= ~(close & ~later)
            near.append(close)
            shift += 1
        gone = best.copy()
        for shift, close in enumerate(near, 1):
            gone[:-shift] |= close & best[shift:]
            gone[shift:] |= close & best[:-shift]
        kept[left[best]] = True
        left = left[~gone]
    return kept


class Selection:
    """The selections of ``marketbars.functions.peaks.find_peaks``, in the same order, for the peaks of many frames."""

    def __init__(
        self,
        plateau_size: Range = None,
        height: Range = None,
        threshold: Range = None,
        distance: float | None = None,
        prominence: Range = None,
        width: Range = None,
        wlen: float | None = None,
        rel_height: float = 0.5,
    ):
        check_selection(distance, wlen, rel_height)
        self.in_all_frames = {"plateau_size": plateau_size, "height": height, "threshold": threshold}
        self.distance = None if distance is None else math.ceil(distance)
        self.half = None if wlen is None else math.ceil(wlen) // 2
        self.prominence, self.width, self.rel_height = prominence, width, rel_height

    def places(self, values: Values, frame: np.ndarray, peak: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """The frames of the peaks that stay, and their places in them."""
        if self.distance is not None:
            kept = apart(frame, values.places[peak], values.heights[peak], self.distance)
            frame, peak, low, high = (a[kept] for a in (frame, peak, low, high))
        if self.prominence is not None or self.width is not None:
            place, first, end = values.places[peak], low, high
            if self.half is not None:
                first, end = np.maximum(low, place - self.half), np.minimum(high, place + self.half + 1)
            kept = np.ones(len(peak), bool)
            if self.prominence is not None:
                kept &= within(values.prominence(peak, first, end), self.prominence)
            if self.width is not None:
                left, right = values.crossings(peak, first, end, self.rel_height)
                kept &= within(right - left, self.width)
            frame, peak, low = frame[kept], peak[kept], low[kept]
        return frame, values.places[peak] - low


def sorted_columns(rows: pa.Table, time_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by time, close and open, nulls first, and the time and larger and smaller price in it; null prices are NaN.

    A stored NaN counts as larger than any number, as in Spark.
    """
    time, keys, prices = rows[time_col].to_numpy(), [], []
    for column in (rows[c].combine_chunks() for c in (OPEN, CLOSE)):
        price, missing = column.cast(pa.float64()).to_numpy(zero_copy_only=False), column.is_null().to_numpy(zero_copy_only=False)
        price = np.where(np.isnan(price), np.inf, price)
        keys += [price, ~missing]
        prices.append(np.where(missing, np.nan, price))
    order = np.lexsort((*keys, time))
    return order, time[order], np.fmax(*prices)[order], np.fmin(*prices)[order]


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype()), kind))


def search_slab(rows: pa.Table, names: list[str], seconds: int, searches: Sequence[tuple]) -> Iterator[pa.RecordBatch]:
    """The rows of one slab, those before it left out, with the columns of all searches; in parts of at most about ``MOST_PAIRS`` peaks."""
    order, time, upper, lower = sorted_columns(rows, ORDER_COL)
    own = np.flatnonzero(~rows[HALO_COL].to_numpy()[order])
    present = ~np.isnan(upper)
    copies = rows[COPIES_COL].to_numpy()[order][present]
    places = np.append(0, np.cumsum(copies))
    low = places[np.searchsorted(time[present], time[own] - seconds * MICROS, "left")]
    high = places[np.searchsorted(time[present], time[own], "right")]
    rows, found, pairs = rows.select(names), [], np.zeros(len(own), int)
    for is_upper, columns, selection, measure in searches:
        values, start, end = None, low, low
        if len(copies):
            values = Values((upper if is_upper else -lower)[present], copies)
            values.keep(**selection.in_all_frames)
            start, end = values.in_frames(low, high)
        found.append((values, start, end - start, columns, measure))
        pairs += end - start
    parts = np.append(0, np.cumsum(pairs)) // MOST_PAIRS
    for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(parts[:-1])) + 1):
        if not len(part):
            continue
        out = rows.take(pa.array(order[own[part]]))
        for values, start, sizes, columns, measure in found:
            counts = sizes[part]
            frame = np.repeat(part, counts)
            lists = [np.empty(0) for _ in columns]
            if len(frame):
                peak = np.arange(len(frame)) - np.repeat(np.cumsum(counts) - counts - start[part], counts)
                frame, *lists = measure(values, frame, peak, low[frame], high[frame])
                counts = np.bincount(frame - part[0], minlength=len(part))
            for (name, kind), entries in zip(columns.items(), lists):
                out = out.append_column(name, _lists(counts, entries, pa.int32() if isinstance(kind, T.IntegerType) else pa.float64()))
        yield from out.combine_chunks().to_batches()


def over_frames(
    bars: DataFrame,
    window_days: int,
    searches: Sequence[tuple[bool, dict[str, T.DataType], Selection, Callable]],
    keys: Sequence[str] = (CURRENCY_PAIR,),
    slab_seconds: int | None = None,
) -> DataFrame:
    """Append list columns about the peaks of each row's frame.

    A search says whether it is for peaks of the upper bounds (or of the negated
    lower ones), which columns it adds, which peaks it drops in all frames, and
    how to get the columns: ``measure(values, frame, peak, low, high)`` gives the
    frame of each entry and then the entries of each column.
    """
    seconds = duration_seconds(window_days, "days")
    frames = SlabbedFrames(bars, seconds, keys, slab_seconds=slab_seconds or max(SLAB_FRAMES * seconds, 86_400), compress_copies=True)
    names = [*bars.columns, COPIES_COL]
    added = {name: kind for _, columns, _, _ in searches for name, kind in columns.items()}
    schema = T.StructType([*bars.schema.fields, T.StructField(COPIES_COL, T.LongType()), *(T.StructField(n, T.ArrayType(t)) for n, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search_slab(pa.Table.from_batches(batches), names, seconds, searches)

    # The lists are far larger than the rows they come from, so tasks keep their number, whatever the size of their input.
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slabs = frames.prepared.repartition(tasks, *keys, SLAB_COL).groupBy(*keys, SLAB_COL)
    return frames.expand(slabs.applyInArrow(run, schema))
