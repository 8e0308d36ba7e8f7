"""The forecast of closes, and hand-worked cases of the studies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.operators import comovement, forecast, trend

UTC = dt.timezone.utc


def series(spark, closes: dict[str, list]):
    """Made-up hourly closes, each instrument from the same hour on."""
    rows = [(dt.datetime(2020, 1, 31, 20, tzinfo=UTC) + dt.timedelta(hours=i), p, c) for p, found in closes.items() for i, c in enumerate(found)]
    return spark.createDataFrame(rows, "time timestamp, currency_pair string, close float")


def test_correlation_of_opposite_and_of_constant_returns(spark):
    bars = series(spark, {"A": [1.0, 2.0, 2.0, 4.0], "B": [4.0, 4.0, 8.0, 8.0], "C": [1.0, 1.0, 1.0, 1.0], "D": [1.0, None, 1.0, 0.0]})
    found = {(r.first_pair, r.second_pair): (r.shared_hours, r.correlation) for r in comovement.pair_correlations(bars.union(bars)).collect()}
    assert set(found) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert found["A", "B"] == (3, pytest.approx(-1.0))
    assert found["A", "C"] == found["B", "C"] == (3, None)


def test_trades_and_what_holding_gives(spark):
    bars = series(spark, {"A": [1.0, 2.0, None, 4.0, 1.0, 2.0], "B": [1.0, 1.0]}).withColumn("sma_3_day", F.lit(1.5))
    trades = trend.trend_trades(bars)
    found = [(r.entry_close, r.exit_close, r.bars_held, r.trade_return) for r in trades.orderBy("entry_time").collect()]
    assert found == [(2.0, 1.0, 2, -0.5), (2.0, None, 1, None)]
    summary = {r.currency_pair: tuple(r)[1:] for r in trend.compare_with_holding(trades, bars).collect()}
    assert summary == {"A": (1, -0.5, 1.0), "B": (0, 0.0, 0.0)}
