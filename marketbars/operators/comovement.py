"""How instruments move together: monthly correlations of hourly returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.time import epoch_seconds
from marketbars.schema import CLOSE, CURRENCY_PAIR, TIME


def hourly_returns(bars: DataFrame) -> DataFrame:
    """``time, currency_pair, return``: change of the largest close at a time against exactly one hour before.

    Each price is sent to its own time and to the hour after it, so one
    aggregation finds both prices of a return, without a join or a window over
    a whole instrument. Times where either price is missing or 0 have no return.
    """
    hour = F.expr("interval 1 hour")
    price = F.col(CLOSE).cast("double")
    sent = F.explode(
        F.array(
            F.struct(F.col(TIME).alias("t"), price.alias("now"), F.lit(None).cast("double").alias("before")),
            F.struct((F.col(TIME) + hour).alias("t"), F.lit(None).cast("double").alias("now"), price.alias("before")),
        )
    )
    prices = (
        bars.where(F.col(CLOSE).isNotNull() & F.col(TIME).isNotNull())
        .select(CURRENCY_PAIR, sent.alias("_s"))
        .groupBy(CURRENCY_PAIR, F.col("_s.t").alias(TIME))
        .agg(F.max("_s.now").alias("now"), F.max("_s.before").alias("before"))
    )
    return prices.where((F.col("now") != 0) & (F.col("before") != 0)).select(
        TIME, CURRENCY_PAIR, (F.col("now") / F.col("before") - 1.0).alias("return")
    )


def pair_correlations(bars: DataFrame) -> DataFrame:
    """Pearson correlation of hourly returns of every two instruments in each UTC month.

    Needs two shared times in the month; null where one side never changes its
    return. Instruments meet at equal times only, and their moments are summed
    before the second shuffle, which then carries one row for each month and
    pair from each task.
    """
    # Written once, so that both sides of the join read the same returns.
    returns = hourly_returns(bars).checkpoint()
    one = returns.select(TIME, F.col(CURRENCY_PAIR).alias("first_pair"), F.col("return").alias("x"))
    other = returns.select(TIME, F.col(CURRENCY_PAIR).alias("second_pair"), F.col("return").alias("y"))
    day = F.date_from_unix_date(F.floor(epoch_seconds(TIME) / 86_400).cast("int"))
    # Spark's own correlation fails on equal values while ANSI mode is on.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    moves = F.when((F.min("x") < F.max("x")) & (F.min("y") < F.max("y")), correlation)
    return (
        one.join(other, TIME)
        .where(F.col("first_pair") < F.col("second_pair"))
        .groupBy(F.trunc(day, "month").alias("month"), "first_pair", "second_pair")
        .agg(F.count(F.lit(1)).alias("shared_hours"), moves.alias("correlation"))
        .where(F.col("shared_hours") >= 2)
    )
