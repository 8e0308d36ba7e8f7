"""A trend rule on bars: hold an instrument while its close is above its moving average.

Windows run over one instrument at a time. They take resampled bars, of which
an hourly series has at most 8,784 a year, so a whole series fits one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.schema import CLOSE, CURRENCY_PAIR, TIME


def trend_trades(bars: DataFrame, average: str = "sma_3_day") -> DataFrame:
    """One row for each trade of the rule; ``bars`` has one row per instrument and time.

    A trade begins at the first bar with its close above ``average`` and ends
    at the next bar where that no longer holds. Exit columns are null while a
    trade is open. Bars without a close are skipped; costs are not counted.
    """
    series = Window.partitionBy(CURRENCY_PAIR).orderBy(TIME)
    held = F.coalesce(F.col(CLOSE).cast("double") > F.col(average), F.lit(False))
    marked = (
        bars.where(F.col(CLOSE).isNotNull())
        .select(CURRENCY_PAIR, TIME, CLOSE, held.alias("held"))
        .withColumn("was_held", F.lag("held", 1, False).over(series))
        .where(F.col("held") | F.col("was_held"))
        .withColumn("trade", F.count_if(F.col("held") & ~F.col("was_held")).over(series))
    )
    entry_close, exit_close = F.col("entry_close").cast("double"), F.col("exit_close").cast("double")
    return (
        marked.groupBy(CURRENCY_PAIR, "trade")
        .agg(
            F.min(TIME).alias("entry_time"),
            F.min_by(CLOSE, TIME).alias("entry_close"),
            F.max(F.when(~F.col("held"), F.col(TIME))).alias("exit_time"),
            F.max(F.when(~F.col("held"), F.col(CLOSE))).alias("exit_close"),
            F.count_if("held").alias("bars_held"),
        )
        .drop("trade")
        .withColumn("trade_return", F.try_divide(exit_close, entry_close) - 1.0)
    )


def compare_with_holding(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compounded return of each instrument's closed trades beside that of holding it from first to last close."""
    traded = trades.groupBy(CURRENCY_PAIR).agg(
        F.count("trade_return").alias("n_trades"), (F.product(F.col("trade_return") + 1.0) - 1.0).alias("trend_return")
    )
    first, last = F.min_by(CLOSE, TIME).cast("double"), F.max_by(CLOSE, TIME).cast("double")
    throughout = bars.where(F.col(CLOSE).isNotNull()).groupBy(CURRENCY_PAIR).agg((F.try_divide(last, first) - 1.0).alias("holding_return"))
    return throughout.join(traded, CURRENCY_PAIR, "left").select(
        CURRENCY_PAIR, F.coalesce("n_trades", F.lit(0)).alias("n_trades"), F.coalesce("trend_return", F.lit(0.0)).alias("trend_return"), "holding_return"
    )
