"""Properties of resampling and frames on generated bar series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketbars.operators import bars
from marketbars.schema import CLEAN_BAR_SCHEMA

BASE = dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc)
price = st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.0, 2.5, 3.0]))
row = st.tuples(st.integers(0, 24 * 60), price, price, price, price, st.one_of(st.none(), st.integers(0, 9)))


def frame(spark, rows, pairs=("EURUSD",)):
    data = [
        (BASE + dt.timedelta(minutes=m), o, h, lo, c, None if v is None else float(v), pairs[i % len(pairs)])
        for i, (m, o, h, lo, c, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, CLEAN_BAR_SCHEMA)


def brute_force_bars(rows, r):
    """Bars by the definition, from plain Python rows of one series."""
    step = 60 * r
    out = {}
    times = sorted({m * 60 for m, *_ in rows})
    for end in (t for t in times if t % step == 0):
        inside = sorted(
            (x for x in rows if end - step <= x[0] * 60 <= end),
            key=lambda x: (x[0], x[4] is not None, x[4] or 0, x[1] is not None, x[1] or 0),
        )
        highs = [x[2] for x in inside if x[2] is not None]
        lows = [x[3] for x in inside if x[3] is not None]
        vols = [x[5] for x in inside if x[5] is not None]
        out[end] = (
            inside[0][1],
            max(highs) if highs else None,
            min(lows) if lows else None,
            inside[-1][4],
            float(sum(vols)) if vols else None,
        )
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_resample_matches_definition(spark, rows):
    got = {
        round(r["time"].timestamp() - BASE.timestamp()): (r["open"], r["high"], r["low"], r["close"], r["volume"])
        for r in bars.resample_ohlcv(frame(spark, rows), 15).collect()
    }
    assert got == brute_force_bars(rows, 15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40, unique_by=lambda x: x[0]))
def test_resample_equals_rolling_on_grid_for_unique_times(spark, rows):
    df = frame(spark, rows)
    rolled = bars.grid_filter(bars.rolling_ohlcv(df, 30), 30)
    a = sorted(tuple(r) for r in rolled.collect())
    b = sorted(tuple(r) for r in bars.resample_ohlcv(df, 30).select(*rolled.columns).collect())
    assert a == b
