"""Numbering rows in a total order.

``number_small_result`` numbers the rows of an already limited result (a
top-k), where one task over k rows is fine. ``global_rank`` numbers a whole
table without gathering it into one partition: it range-sorts the table,
checkpoints the sorted rows so partition boundaries are fixed, counts rows per
partition (one small row per partition), and adds each partition's offset
through a broadcast whose size is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_pid"
_MID = "_mid"
# monotonically_increasing_id puts the partition index above the lower 33 bits.
_PARTITION_SHIFT = 33


def number_small_result(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend a 1-based position in ``order``; meant for results of a ``limit``."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(name), *df.columns)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Prepend ``name`` = 1, 2, ... in ``order``; rows come back in that order.

    Needs a checkpoint directory on the session's SparkContext (the cluster's
    ``spark.checkpoint.dir``), where the sorted rows are written once.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("global_rank needs spark.checkpoint.dir to be set")
    cols = df.columns
    ordered = df.orderBy(*order).checkpoint(eager=True)
    positioned = ordered.select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID)
    )
    sizes = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), _PARTITION_SHIFT)
    ranked = positioned.join(F.broadcast(offsets), _PID).select(
        (F.col("_off") + within + 1).alias(name), *cols
    )
    return ranked.sortWithinPartitions(name)
