"""Resampled bars kept current from a stream of minute bars, late rows included.

A new row at ``t`` can change only the bars whose interval ``[T - S, T]``
holds ``t`` (at most two bar ends). Bars are stored by the slab of their end;
a touched bar slab is recomputed from the store's rows of that slab and the
one before it, which covers every bar interval when ``S`` is at most a slab.
After the whole input has arrived, the output equals
``marketbars.operators.bars.resample_ohlcv`` over all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.time import MICROS, check_resolution, epoch_micros
from marketbars.operators.bars import bar_end_tags, resample_ohlcv
from marketbars.schema import BAR_COLUMNS, TIME
from marketbars.streaming import slabs

# A week: rows of any age can arrive in one batch, and each slab they touch costs files of its own.
SLAB_SECONDS = 7 * 86_400


def start_bar_stream(
    minutes: DataFrame,
    store: str,
    output: str,
    checkpoint: str,
    resolution_minutes: int = 15,
    slab_seconds: int = SLAB_SECONDS,
    available_now: bool = False,
):
    """Start keeping ``R``-minute bars of the streaming ``minutes`` under ``output``."""
    r = check_resolution(resolution_minutes)
    if 60 * r > slab_seconds:
        raise ValueError("a bar must not be longer than a slab")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(TIME).isNotNull()).select(*BAR_COLUMNS)
        t = epoch_micros(TIME)
        rows = rows.withColumn(slabs.SLAB, slabs.slab_id(t, slab_seconds))
        slabs.append_batch(rows, store, batch_id)
        ends = F.transform(bar_end_tags(t, (r,)), lambda e: slabs.slab_id(e["e"], slab_seconds))
        bar_slabs = slabs.touched(rows, ends)
        if not bar_slabs:
            return
        needed = sorted(set(bar_slabs) | {s - 1 for s in bar_slabs})
        source = slabs.read_store(spark, store, needed).select(*BAR_COLUMNS)
        bars = resample_ohlcv(source, r).withColumn(
            slabs.SLAB, slabs.slab_id(epoch_micros(TIME), slab_seconds)
        )
        slabs.overwrite_slabs(bars.where(F.col(slabs.SLAB).isin(*bar_slabs)), output)

    return slabs.start(minutes, handle, checkpoint, available_now, f"bars_{r}min")


def read_stream_bars(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*BAR_COLUMNS)
