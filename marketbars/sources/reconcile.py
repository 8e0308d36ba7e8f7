"""One bar per instrument and minute from raw files that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.schema import CURRENCY_PAIR, PRICE_COLUMNS, TIME, VOLUME
from marketbars.sources.cleaning import type_raw_rows

VALUES = (*PRICE_COLUMNS, VOLUME)


def typed_rows(raw_rows: DataFrame) -> DataFrame:
    """Routed raw rows as typed bars that keep their ``file_id`` and ``line_no``."""
    return type_raw_rows(raw_rows, keep=("file_id", "line_no"))


def is_usable() -> Column:
    """Whether a bar has its time and all measures."""
    found = F.col(TIME).isNotNull()
    for name in VALUES:
        found = found & F.col(name).isNotNull()
    return found


def reconciled_bars(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The usable row of the most recently changed file for each instrument and minute.

    Ties go to the larger ``file_id``, then to the later row of the file.
    Values of different rows never mix. ``row_count`` counts the usable rows of
    that minute, repeats included. Changed times join the small per-file part,
    and copies combine before the shuffle.
    """
    changed = listing.select("file_id", "modified_at")
    winner = F.max_by(F.struct(*VALUES, "file_id"), F.struct("modified_at", "file_id", "line_no"))
    return (
        rows.where(is_usable())
        .join(changed, "file_id", "left")
        .groupBy(CURRENCY_PAIR, TIME)
        .agg(winner.alias("_won"), F.count(F.lit(1)).alias("row_count"))
        .select(TIME, *[f"_won.{c}" for c in VALUES], CURRENCY_PAIR, "_won.file_id", "row_count")
    )
