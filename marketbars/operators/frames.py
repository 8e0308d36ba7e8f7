"""Trailing time frames ``[t - size, t]`` per series, and time slabs.

A frame is a span of elapsed time, not a row count. Both ends are inclusive
and every row sharing the current row's time is in the frame, so one day of
gap-free hourly bars holds 25 rows and three days hold 73.

Windows partitioned by instrument alone run one task per instrument, and a
single instrument may hold a large share of all rows. ``SlabbedFrames`` cuts
each series into time slabs at least as long as the longest frame and copies
the last ``lookback`` of every slab into the next one as halo rows. Windows
then partition by ``(instrument, slab)``; every frame of a non-halo row lies
inside its own slab, so results are exact, and the halo copies are dropped
afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.time import MICROS, duration_seconds, epoch_micros
from marketbars.schema import CURRENCY_PAIR, TIME

ORDER_COL = "_t_us"
SLAB_COL = "_slab"
HALO_COL = "_halo"
COPIES_COL = "_copies"

# Copies of one row are expanded back in chunks of at most this many rows.
EXPAND_CHUNK = 1 << 16

DAY_SECONDS = 86_400


def _as_list(cols: str | Column | Sequence[str | Column]) -> list[str | Column]:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def lookback_window(
    window_size: int,
    unit_of_time: str,
    order_col: str | Column = TIME,
    partition_col: str | Column | Sequence[str | Column] = CURRENCY_PAIR,
) -> WindowSpec:
    """Window over ``[t - size, t]`` of the same partition, ordered by epoch time.

    ``order_col`` is a timestamp column; ``partition_col`` is a name, a
    column or a list of them. A negative size or unknown unit is refused and
    a size of 0 gives frames of the rows sharing ``t``.
    """
    seconds = duration_seconds(window_size, unit_of_time)
    return (
        Window.partitionBy(*_as_list(partition_col))
        .orderBy(epoch_micros(order_col))
        .rangeBetween(-seconds * MICROS, 0)
    )


def default_slab_seconds(lookback_seconds: int) -> int:
    """Slabs of at least a day and at least 16 frames, so halo copies stay under ~6%."""
    return max(DAY_SECONDS, 16 * int(lookback_seconds))


class SlabbedFrames:
    """Trailing frames over a bar table, parallel within each series.

    ``prepared`` is the input plus an epoch-microsecond order column, a slab
    id and a halo flag. Build window columns with ``window(seconds)`` on it,
    then pass the result to ``finish`` to drop halo rows and helper columns.

    With ``tie_break`` columns, ``prepared`` is also clustered by series and
    slab and sorted by time and then those columns (nulls first), so that
    order-sensitive aggregates over a frame, such as ``collect_list``, see
    rows sharing a time in that order.

    With ``compress_copies``, exact copies of a row are first collapsed into
    one row with their count in ``_copies`` (a hash aggregation that combines
    copies before shuffling), so a row repeated a huge number of times is one
    row in the windows; frame aggregates must then weight rows by
    ``_copies``. ``finish`` expands every row back to its copies.
    """

    def __init__(
        self,
        df: DataFrame,
        max_lookback_seconds: int,
        keys: Sequence[str] = (CURRENCY_PAIR,),
        time_col: str = TIME,
        slab_seconds: int | None = None,
        tie_break: Sequence[str] = (),
        compress_copies: bool = False,
    ) -> None:
        if max_lookback_seconds < 0:
            raise ValueError("lookback must not be negative")
        slab = slab_seconds or default_slab_seconds(max_lookback_seconds)
        if slab < max_lookback_seconds or slab <= 0:
            raise ValueError("a slab must be at least as long as the longest frame")
        self.keys = list(keys)
        self.max_lookback_us = int(max_lookback_seconds) * MICROS
        self.slab_us = int(slab) * MICROS
        self.compress_copies = compress_copies
        if compress_copies:
            df = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES_COL))
        t = F.col(ORDER_COL)
        # Exact integer slab id, also for times before the epoch.
        own = F.expr(f"({ORDER_COL} - pmod({ORDER_COL}, {self.slab_us})) div {self.slab_us}")
        # Rows in the last `lookback` of a slab are also needed by the next slab.
        needed_next = t >= (own + 1) * F.lit(self.slab_us) - F.lit(self.max_lookback_us)
        copies = F.when(
            needed_next,
            F.array(
                F.struct(own.alias("s"), F.lit(False).alias("h")),
                F.struct((own + 1).alias("s"), F.lit(True).alias("h")),
            ),
        ).otherwise(F.array(F.struct(own.alias("s"), F.lit(False).alias("h"))))
        prepared = (
            df.withColumn(ORDER_COL, epoch_micros(time_col))
            .withColumn("_copy", F.explode(copies))
            .withColumn(SLAB_COL, F.col("_copy.s"))
            .withColumn(HALO_COL, F.col("_copy.h"))
            .drop("_copy")
        )
        self.tie_break = list(tie_break)
        if self.tie_break:
            # One shuffle by series and slab, and one sort that also orders rows
            # sharing a time; the windows reuse both, so frame lists come out in
            # the full row order without sorting each list.
            prepared = prepared.repartition(*self.keys, SLAB_COL).sortWithinPartitions(
                *self.keys,
                SLAB_COL,
                ORDER_COL,
                *[F.col(c).asc_nulls_first() for c in self.tie_break],
            )
        self.prepared = prepared

    def window(self, lookback_seconds: int) -> WindowSpec:
        """Frame ``[t - lookback, t]`` within the series and slab."""
        lookback_us = int(lookback_seconds) * MICROS
        if lookback_us > self.max_lookback_us:
            raise ValueError("frame longer than the slab halo")
        return (
            Window.partitionBy(*self.keys, SLAB_COL)
            .orderBy(ORDER_COL)
            .rangeBetween(-lookback_us, 0)
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Keep each input row once (with all its copies) and drop the helper columns."""
        out = df.where(~F.col(HALO_COL)).drop(ORDER_COL, SLAB_COL, HALO_COL)
        return self.expand(out) if self.compress_copies else out

    def expand(self, out: DataFrame) -> DataFrame:
        """Every collapsed row as often as it occurred, without the count."""
        n = F.col(COPIES_COL)
        # Two steps keep every generated array at most EXPAND_CHUNK long.
        chunks = out.withColumn(
            "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / EXPAND_CHUNK).cast("long")))
        )
        size = F.least(F.lit(EXPAND_CHUNK).cast("long"), n - F.col("_chunk") * EXPAND_CHUNK)
        return chunks.withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(
            "_chunk", "_rep", COPIES_COL
        )


def lookback_frame(
    bars: DataFrame,
    window_size: int = 3,
    unit_of_time: str = "days",
    keys: Sequence[str] = (CURRENCY_PAIR,),
    time_col: str = TIME,
) -> DataFrame:
    """Describe each row's trailing frame: ``frame_rows`` and ``frame_start``.

    Returns the time and key columns with the number of rows in
    ``[t - size, t]`` of the same series and the earliest time in it.
    """
    seconds = duration_seconds(window_size, unit_of_time)
    frames = SlabbedFrames(
        bars.select(time_col, *keys), seconds, keys, time_col, compress_copies=True
    )
    w = frames.window(seconds)
    out = frames.prepared.select(
        "*",
        F.sum(COPIES_COL).over(w).alias("frame_rows"),
        F.min(time_col).over(w).alias("frame_start"),
    )
    return frames.finish(out).select(time_col, *keys, "frame_rows", "frame_start")
