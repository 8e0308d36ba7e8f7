"""A forecast of the next hourly close from the features of a bar.

The model is a ridge regression of the relative change to the next close on
how far each feature lies from the close. It is fitted from sums over all
rows before a cut-off, so one small row reaches Spark's driver whatever the
size of the input. Changes and distances are cut at ``WIDEST``, so that a few
wrong prices don't decide the fit. A prediction depends on its own row and on
rows before the cut-off only.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.indicators import FORECAST_HORIZON_DAYS, INDICATORS
from marketbars.operators.screens import EXPLORATION_CUTOFF
from marketbars.schema import CLOSE, CURRENCY_PAIR, TIME

NEXT_CLOSE, PREDICTION = "next_close", "prediction"
HOUR = "interval 1 hour"
#: Relative changes and distances are cut at this size.
WIDEST = 0.05
#: Weight of the pull towards no change, as a share of the inputs' mean square.
RIDGE = 0.01


def add_next_close(bars: DataFrame) -> DataFrame:
    """Append the largest close of the same instrument exactly one hour later; null without one."""
    later = bars.groupBy(CURRENCY_PAIR, (F.col(TIME) - F.expr(HOUR)).alias(TIME)).agg(F.max(CLOSE).alias(NEXT_CLOSE))
    return bars.join(later, [CURRENCY_PAIR, TIME], "left").select(*bars.columns, NEXT_CLOSE)


def _change(to: Column) -> Column:
    """Relative distance from the close, cut at ``WIDEST``; 0 where it is unknown or not finite."""
    found = F.try_divide(to.cast("double"), F.col(CLOSE).cast("double")) - 1.0
    usable = found.isNotNull() & ~F.isnan(found)
    return F.when(usable, F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), found))).otherwise(0.0)


def _inputs() -> list[Column]:
    """The model's inputs: a constant, averages as distances from the close, volatility as a share of it."""
    found = [F.lit(1.0)]
    for days in FORECAST_HORIZON_DAYS:
        for indicator in INDICATORS:
            feature = F.col(f"{indicator}_{days}_day")
            found.append(_change(feature + F.col(CLOSE) if indicator == "volatility" else feature))
    return found


def fit(features: DataFrame, cutoff: dt.datetime = EXPLORATION_CUTOFF) -> list[float]:
    """Weights of the inputs, learned from rows whose next close is known by ``cutoff``; zeros without such rows."""
    known = features.where((F.col(TIME) < F.lit(cutoff)) & (F.col(TIME) + F.expr(HOUR) <= F.lit(cutoff)))
    known = known.where(F.col(NEXT_CLOSE).isNotNull() & (F.col(CLOSE) != 0))
    xs = _inputs()
    size = len(xs)
    named = known.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], _change(F.col(NEXT_CLOSE)).alias("y"))
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(size) for j in range(size)]
    row = named.agg(*sums, *[F.sum(F.col(f"x{i}") * F.col("y")) for i in range(size)]).first()
    if row[0] is None:
        return [0.0] * size
    values = np.array(row, float)
    squares, products = values[: size * size].reshape(size, size), values[size * size :]
    pull = np.diag(RIDGE * np.diag(squares) + 1e-12 * row[0])
    return np.linalg.solve(squares + pull, products).tolist()


def forecast_next_close(features: DataFrame, cutoff: dt.datetime = EXPLORATION_CUTOFF) -> DataFrame:
    """A prediction of the next close for every row from ``cutoff`` on, repeats included.

    ``features`` is the feature table of hourly bars. Rows with unknown
    features get the prediction of a bar that stands at its averages, and only
    rows without a close get none.
    """
    known = add_next_close(features)
    change = sum((F.lit(w) * x for w, x in zip(fit(known, cutoff), _inputs())), F.lit(0.0))
    return known.where(F.col(TIME) >= F.lit(cutoff)).select(
        TIME, CURRENCY_PAIR, CLOSE, NEXT_CLOSE, (F.col(CLOSE).cast("double") * (1.0 + change)).alias(PREDICTION)
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Median relative error of the forecast and of the last close, for each instrument and for all (null).

    Medians come from mergeable sketches with a relative rank error of 1 in 10,000.
    """

    def error(guess: str) -> Column:
        miss = F.abs(F.try_divide(F.col(guess).cast("double"), F.col(NEXT_CLOSE).cast("double")) - 1.0)
        return F.percentile_approx(miss, 0.5, 10_000)

    return forecast.where(F.col(CLOSE).isNotNull() & F.col(NEXT_CLOSE).isNotNull()).rollup(CURRENCY_PAIR).agg(
        F.count(F.lit(1)).alias("n_rows"), error(PREDICTION).alias("forecast_error"), error(CLOSE).alias("last_close_error")
    )
