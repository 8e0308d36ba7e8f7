"""OHLCV bars: grid filter, rolling aggregation and resampling.

Bars follow one convention throughout. With ``S = 60 * R`` seconds, the bar
labelled ``T`` covers ``[T - S, T]``, closed at both ends, where ``T`` is a
multiple of ``S`` counted from the Unix epoch. A bar exists only where some
row sits exactly on ``T``; a row on the grid therefore belongs to two bars
and its volume counts in both, and an interval without a row on its end gives
no bar. Rows are ordered by time, and rows sharing a time by close and then
open, smaller and nulls first; ``open`` comes from the first row and
``close`` from the last. ``high``, ``low`` and ``volume`` skip nulls.
Resolutions below 15 minutes are refused.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.time import (
    MICROS,
    check_resolution,
    epoch_micros,
    epoch_seconds,
)
from marketbars.operators.bar_pieces import combine_rows, merged_pieces
from marketbars.operators.frames import COPIES_COL, HALO_COL, ORDER_COL, SLAB_COL, SlabbedFrames
from marketbars.schema import (
    CLOSE,
    CURRENCY_PAIR,
    HIGH,
    LOW,
    OPEN,
    TIME,
    VOLUME,
)

RESOLUTION_COL = "resolution_minutes"
EXPLORATION_RESOLUTIONS = (15, 30, 60, 1440)

_END = "_bar_end_us"
_PIECE = "_piece_us"
_SPAN = "_span_end_us"


def _row_order(t_us: Column | str) -> Column:
    """Total order of rows in a bar: time, then close, then open, nulls first."""
    t = F.col(t_us) if isinstance(t_us, str) else t_us
    return F.struct(t.alias("t"), F.col(CLOSE).alias("c"), F.col(OPEN).alias("o"))


def grid_filter(bars: DataFrame, resolution_minutes: int = 15, time_col: str = TIME) -> DataFrame:
    """Rows whose whole epoch seconds are a multiple of ``60 * R``; null times are dropped."""
    step = 60 * int(resolution_minutes)
    if step <= 0:
        raise ValueError("resolution must be positive")
    return bars.where(
        F.col(time_col).isNotNull() & (F.pmod(epoch_seconds(time_col), F.lit(step)) == 0)
    )


def rolling_ohlcv(
    bars: DataFrame,
    resolution_minutes: int = 15,
    keys: Sequence[str] = (CURRENCY_PAIR,),
    slab_seconds: int | None = None,
) -> DataFrame:
    """For every row, the OHLCV aggregate of its series over ``[t - 60 R, t]``.

    One output row per input row with a time: ``time, open, high, low,
    close, volume`` and the key columns. The windows run on time slabs, so a
    series with most of the rows still spreads over many tasks.
    """
    r = check_resolution(resolution_minutes)
    seconds = 60 * r
    cols = [TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, *keys]
    frames = SlabbedFrames(
        bars.where(F.col(TIME).isNotNull()).select(*cols),
        seconds,
        keys,
        TIME,
        slab_seconds,
        compress_copies=True,
    )
    w = frames.window(seconds)
    order = _row_order(ORDER_COL)
    out = frames.prepared.select(
        TIME,
        F.min_by(OPEN, order).over(w).alias(OPEN),
        F.max(HIGH).over(w).alias(HIGH),
        F.min(LOW).over(w).alias(LOW),
        F.max_by(CLOSE, order).over(w).alias(CLOSE),
        # Exact copies were collapsed; each counts as often as it occurred.
        F.sum(F.col(VOLUME).cast("double") * F.col(COPIES_COL)).over(w).alias(VOLUME),
        *keys,
        ORDER_COL,
        SLAB_COL,
        HALO_COL,
        COPIES_COL,
    )
    return frames.finish(out)


def _bar_ends(t_us: Column, step_us: int) -> Column:
    """Ends of the bars a row belongs to: its own time if on the grid, and the next end."""
    rem = F.pmod(t_us, F.lit(step_us))
    return F.when(rem == 0, F.array(t_us, t_us + F.lit(step_us))).otherwise(
        F.array(t_us - rem + F.lit(step_us))
    )


def _tag(r: int):
    return lambda e: F.struct(F.lit(int(r)).alias("r"), e.alias("e"))


def bar_end_tags(t_us: Column, resolutions: Sequence[int]) -> Column:
    """``array<struct<r, e>>``: every resolution and bar end (epoch micros) a row feeds."""
    return F.flatten(
        F.array(
            *[F.transform(_bar_ends(t_us, 60 * int(r) * MICROS), _tag(r)) for r in resolutions]
        )
    )


def _aggregate_bars(exploded: DataFrame, group: list[str], order: Column) -> DataFrame:
    return (
        exploded.groupBy(*group, _END)
        .agg(
            F.max(ORDER_COL).alias("_last_us"),
            F.min_by(OPEN, order).alias(OPEN),
            F.max(HIGH).alias(HIGH),
            F.min(LOW).alias(LOW),
            F.max_by(CLOSE, order).alias(CLOSE),
            F.sum(VOLUME).cast("double").alias(VOLUME),
        )
        # A bar exists only where a row sits exactly on its end.
        .where(F.col("_last_us") == F.col(_END))
        .withColumn(TIME, F.timestamp_micros(_END))
    )


def resample_ohlcv(
    bars: DataFrame,
    resolution_minutes: int = 15,
    keys: Sequence[str] = (CURRENCY_PAIR,),
) -> DataFrame:
    """Resample to ``R``-minute bars closed at both ends and labelled by their end.

    One row per key and bar end ``T`` that has a row exactly at ``T``;
    repeated rows at ``T`` give one bar. Written as a single aggregation:
    each row is sent to the one or two bar ends it belongs to, so the plan
    is a partial and final aggregate with one shuffle, and no window.
    """
    r = check_resolution(resolution_minutes)
    step_us = 60 * r * MICROS
    t = epoch_micros(TIME)
    exploded = bars.where(F.col(TIME).isNotNull()).select(
        *keys,
        OPEN,
        HIGH,
        LOW,
        CLOSE,
        VOLUME,
        t.alias(ORDER_COL),
        F.explode(_bar_ends(t, step_us)).alias(_END),
    )
    return _aggregate_bars(exploded, list(keys), _row_order(ORDER_COL)).select(
        TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, *keys
    )


def resample_multi(
    bars: DataFrame,
    resolutions: Sequence[int] = EXPLORATION_RESOLUTIONS,
    keys: Sequence[str] = (CURRENCY_PAIR,),
) -> DataFrame:
    """Bars at several resolutions from one scan and one shuffle; ``resolution_minutes`` holds ``R``.

    No resolution is computed from bars of another one, because shared
    boundary rows and missing bars would change the result. Instead, rows are
    dealt by spans of time that hold whole bars of every resolution. There,
    the rows at one point of the finest grid that all resolutions share, or
    between two, always go into the same bars, so they are aggregated first,
    and only these few pieces are sent to each bar they belong to.
    """
    rs = [check_resolution(r) for r in resolutions]
    if not rs:
        raise ValueError("at least one resolution is needed")
    step_us, span_us = (60 * shared(*rs) * MICROS for shared in (math.gcd, math.lcm))
    t = epoch_micros(TIME)
    rem = F.pmod(t, F.lit(step_us))
    # A piece between two points goes by the time in its middle, which lies in the same bars as its rows.
    piece = F.when(rem == 0, t).otherwise(t - rem + F.lit(step_us // 2))
    rows = bars.where(F.col(TIME).isNotNull()).select(
        *keys, OPEN, HIGH, LOW, CLOSE, VOLUME, t.alias(ORDER_COL), piece.alias(_PIECE)
    )
    partial = combine_rows(rows, keys, ORDER_COL, _PIECE).withColumn(_SPAN, F.explode(_bar_ends(F.col(_PIECE), span_us)))
    pieces = partial.repartition(*keys, _SPAN).groupBy(*keys, _SPAN, _PIECE).agg(*merged_pieces())
    inside = F.filter(bar_end_tags(F.col(_PIECE), rs), lambda x: (x["e"] > F.col(_SPAN) - F.lit(span_us)) & (x["e"] <= F.col(_SPAN)))
    exploded = (
        pieces.withColumn("_re", F.explode(inside))
        .withColumnRenamed(_PIECE, ORDER_COL)
        .select(
            "*",
            F.col("_re.r").cast("int").alias(RESOLUTION_COL),
            F.col("_re.e").alias(_END),
        )
        .drop("_re")
    )
    return _aggregate_bars(exploded, [RESOLUTION_COL, *keys, _SPAN], F.col(ORDER_COL)).select(
        RESOLUTION_COL, TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, *keys
    )
