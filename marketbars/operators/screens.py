"""Swing measures, time cut-offs and rankings of bars.

Ratios are computed in double from the 32-bit prices and are null on a null
operand or a zero divisor, never infinite. Rankings break ties by instrument
and time so that they are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.ranking import global_rank, number_small_result
from marketbars.schema import CLOSE, CURRENCY_PAIR, HIGH, LOW, OPEN, TIME

# The exploration analysis looks at bars strictly after this instant (UTC).
EXPLORATION_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

HIGH_LOW_SWING = "high_low_swing"
OPEN_CLOSE_RATIO = "open_close_ratio"


def _instant(cutoff: dt.datetime | str) -> Column:
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    micros = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return F.timestamp_micros(F.lit(micros))


def time_cutoff(bars: DataFrame, cutoff: dt.datetime | str = EXPLORATION_CUTOFF) -> DataFrame:
    """Rows strictly later than ``cutoff``; a zone-less cutoff is read as UTC."""
    return bars.where(F.col(TIME) > _instant(cutoff))


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` in double; null on null or zero divisor."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def high_low_swing_column() -> Column:
    """``1 - low / high``; negative where low exceeds high."""
    return F.lit(1.0) - ratio(LOW, HIGH)


def add_high_low_swing(bars: DataFrame) -> DataFrame:
    return bars.withColumn(HIGH_LOW_SWING, high_low_swing_column())


def add_open_close_ratio(bars: DataFrame) -> DataFrame:
    return bars.withColumn(OPEN_CLOSE_RATIO, ratio(OPEN, CLOSE))


def top_swings(
    bars: DataFrame, n: int = 20, cutoff: dt.datetime | str = EXPLORATION_CUTOFF
) -> DataFrame:
    """The ``n`` bars after ``cutoff`` with the largest high-low swing, all instruments together.

    Ties are broken by instrument and time; ``rank`` numbers them from 1.
    Planned as a per-partition top-k merged on the driver.
    """
    order = [F.col(HIGH_LOW_SWING).desc(), F.col(CURRENCY_PAIR).asc(), F.col(TIME).asc()]
    candidates = add_high_low_swing(time_cutoff(bars, cutoff)).where(
        F.col(HIGH_LOW_SWING).isNotNull()
    )
    return number_small_result(candidates.orderBy(*order).limit(n), order, "rank")


def rank_open_close(bars: DataFrame, cutoff: dt.datetime | str = EXPLORATION_CUTOFF) -> DataFrame:
    """Every bar after ``cutoff`` ranked by open-to-close ratio, descending, nulls last.

    Adds ``high_low_swing`` and ``open_close_ratio``; ``rank`` is 1, 2, ...
    with ties broken by instrument and time, and rows come in rank order.
    """
    order = [
        F.col(OPEN_CLOSE_RATIO).desc_nulls_last(),
        F.col(CURRENCY_PAIR).asc(),
        F.col(TIME).asc(),
    ]
    rows = add_open_close_ratio(add_high_low_swing(time_cutoff(bars, cutoff)))
    return global_rank(rows, order, "rank")


def series_order(df: DataFrame) -> DataFrame:
    """Ascending by instrument, then time."""
    return df.orderBy(CURRENCY_PAIR, TIME)
