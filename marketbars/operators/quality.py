"""Data-quality reports on minute bars.

``bar_coverage`` counts, per resolution and instrument, the bars that exist
and the intervals that hold rows but no row on their end, which therefore
give no bar. ``conflicting_minutes`` lists instrument minutes stored more
than once with different values, which is where resampled open and close
depend on the tie-break among rows sharing a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.time import check_resolution, epoch_micros
from marketbars.operators.bars import EXPLORATION_RESOLUTIONS, RESOLUTION_COL, bar_end_tags
from marketbars.schema import CLOSE, CURRENCY_PAIR, HIGH, LOW, OPEN, TIME, VOLUME


def bar_coverage(
    minutes: DataFrame, resolutions: Sequence[int] = EXPLORATION_RESOLUTIONS
) -> DataFrame:
    """``resolution_minutes, currency_pair, intervals, bars, missing_bars`` per series.

    An interval is a bar end ``T`` with rows in ``[T - S, T]``; it is a bar
    when a row sits exactly on ``T``. Two hash aggregations, no sort.
    """
    rs = [check_resolution(r) for r in resolutions]
    t = epoch_micros(TIME)
    ends = (
        minutes.where(F.col(TIME).isNotNull())
        .select(CURRENCY_PAIR, t.alias("_t"), F.explode(bar_end_tags(t, rs)).alias("_re"))
        .select(
            F.col("_re.r").alias(RESOLUTION_COL),
            CURRENCY_PAIR,
            (F.col("_t") == F.col("_re.e")).alias("_on_end"),
            F.col("_re.e").alias("_e"),
        )
    )
    per_end = ends.groupBy(RESOLUTION_COL, CURRENCY_PAIR, "_e").agg(
        F.max("_on_end").alias("_has_end")
    )
    return per_end.groupBy(RESOLUTION_COL, CURRENCY_PAIR).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if("_has_end").alias("bars"),
        F.count_if(~F.col("_has_end")).alias("missing_bars"),
    ).select(F.col(RESOLUTION_COL).cast("int"), CURRENCY_PAIR, "intervals", "bars", "missing_bars")


def conflicting_minutes(minutes: DataFrame) -> DataFrame:
    """``currency_pair, time, copies, variants, min_close, max_close`` for minutes stored
    with more than one distinct set of values; exact repeats alone do not count.

    Two hash aggregations: one per distinct row, then one per instrument minute.
    """
    measures = [OPEN, HIGH, LOW, CLOSE, VOLUME]
    per_variant = (
        minutes.where(F.col(TIME).isNotNull())
        .groupBy(CURRENCY_PAIR, TIME, *measures)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_minute = per_variant.groupBy(CURRENCY_PAIR, TIME).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min(CLOSE).alias("min_close"),
        F.max(CLOSE).alias("max_close"),
    )
    return per_minute.where(F.col("variants") > 1)
