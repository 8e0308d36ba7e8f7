"""Candle body bounds and support and resistance points over trailing frames.

``upper_bound`` and ``lower_bound`` are the larger and smaller of open and
close, skipping a null. For each row, the trailing frame ``[t - d, t]`` of
its series gives the list of non-null upper bounds (and lower bounds), oldest
first, rows sharing a time in order of close and then open, nulls first.
Resistance points are the peak positions of the upper-bound list; support
points are the peaks of the negated lower-bound list. Positions are
zero-based indices into the row's own list, not prices or times.

Peaks are found once for each time slab and dealt to the frames that hold them
(see ``marketbars.operators.frame_peaks``), so the work grows with the positions
returned and not with the length of every frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators.frame_peaks import Selection, over_frames
from marketbars.schema import CLOSE, CURRENCY_PAIR, OPEN

UPPER = "upper_bound"
LOWER = "lower_bound"
PEAKS = "peak_indices"
DIPS = "dip_indices"

# The intended selection of the exploration analysis: 28-day frames,
# plateaus of at least 3 bars, prominence at least 0.001 in a 14-bar window.
SCAN_DAYS = 28
SCAN_SELECTION = {"plateau_size": 3, "prominence": 0.001, "wlen": 14}


def body_bounds(bars: DataFrame) -> DataFrame:
    """Append ``upper_bound`` and ``lower_bound``; 32-bit like the prices."""
    return bars.withColumns(
        {UPPER: F.greatest(OPEN, CLOSE), LOWER: F.least(OPEN, CLOSE)}
    )


def support_resistance(
    bars: DataFrame,
    window_days: int = SCAN_DAYS,
    peaks: bool = True,
    dips: bool = True,
    bounds: bool = True,
    keys: Sequence[str] = (CURRENCY_PAIR,),
    slab_seconds: int | None = None,
    **selection,
) -> DataFrame:
    """Append resistance ``peak_indices`` and support ``dip_indices`` over ``[t - d, t]``.

    ``selection`` takes the arguments of ``marketbars.functions.peaks.find_peaks``
    (``plateau_size``, ``height``, ``threshold``, ``distance``, ``prominence``,
    ``width``, ``wlen``, ``rel_height``); for dips they apply to the negated
    lower bounds. ``bounds`` keeps ``upper_bound`` and ``lower_bound``.
    """
    wanted = Selection(**selection)
    searches = [
        (is_upper, {name: T.IntegerType()}, wanted, wanted.places)
        for asked, is_upper, name in ((peaks, True, PEAKS), (dips, False, DIPS))
        if asked
    ]
    found = over_frames(bars, window_days, searches, keys, slab_seconds)
    if not bounds:
        return found
    return body_bounds(found).select(*bars.columns, UPPER, LOWER, *(name for _, added, _, _ in searches for name in added))


def resistance_peaks(bars: DataFrame, window_days: int = SCAN_DAYS, **selection) -> DataFrame:
    """Append ``peak_indices`` only."""
    return support_resistance(bars, window_days, dips=False, bounds=False, **selection)


def support_dips(bars: DataFrame, window_days: int = SCAN_DAYS, **selection) -> DataFrame:
    """Append ``dip_indices`` only."""
    return support_resistance(bars, window_days, peaks=False, bounds=False, **selection)


def support_resistance_scan(bars: DataFrame, window_days: int = SCAN_DAYS) -> DataFrame:
    """Bounds, peaks and dips with the exploration analysis's intended selection."""
    return support_resistance(bars, window_days, **SCAN_SELECTION)
