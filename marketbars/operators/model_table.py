"""Features of several resolutions joined to the finest bars as they stood at each time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.bars import EXPLORATION_RESOLUTIONS, RESOLUTION_COL
from marketbars.operators.indicators import FORECAST_HORIZON_DAYS, INDICATORS
from marketbars.schema import CLOSE, CURRENCY_PAIR, TIME

FEATURES = tuple(f"{i}_{d}_day" for d in FORECAST_HORIZON_DAYS for i in INDICATORS)


def model_table(features: DataFrame, resolutions: Sequence[int] = EXPLORATION_RESOLUTIONS) -> DataFrame:
    """One row per bar of the first resolution, with the latest bar of each other one and the next close.

    ``features`` holds one row per resolution, instrument and bar end. Bars
    carry the time of their end, so a bar at the row's own time is complete and
    counts. A null feature of the latest bar stays null. ``next_close`` needs a
    bar exactly one step later. One window over all resolutions takes the place
    of a join for each; a series has at most 35,136 bars a year at 15 minutes,
    so it fits one task.
    """
    finest, *coarser = (int(r) for r in resolutions)
    series = Window.partitionBy(CURRENCY_PAIR).orderBy(TIME)
    so_far = series.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [
        F.last(F.when(F.col(RESOLUTION_COL) == r, F.struct(TIME, *FEATURES)), ignorenulls=True).over(so_far).alias(f"_{r}")
        for r in coarser
    ]
    joined = features.select("*", *latest).where(F.col(RESOLUTION_COL) == finest)
    is_next = F.lead(TIME).over(series) == F.col(TIME) + F.expr(f"interval {finest} minutes")
    own = [c for c in features.columns if c != RESOLUTION_COL]
    others = [F.col(f"_{r}.{c}").alias(f"{c}_{r}min") for r in coarser for c in (TIME, *FEATURES)]
    return joined.select(*own, *others, F.when(is_next, F.lead(CLOSE).over(series)).alias("next_close"))
