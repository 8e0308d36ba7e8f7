"""Hand-worked cases: routing, cleaning, bar boundaries, indicators and guards."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.functions.time import duration_seconds
from marketbars.operators import bars, frames
from marketbars.schema import CLEAN_BAR_SCHEMA
from marketbars.sources import  manifest

UTC = dt.timezone.utc


def listing(spark, paths):
    rows = [(i + 1, p, d, None if d else 10, dt.datetime(2024, 1, 1)) for i, (p, d) in enumerate(paths)]
    return spark.createDataFrame(rows, "file_id long, path string, is_dir boolean, size_bytes long, modified_at timestamp")


def test_routing_and_rejects(spark):
    files = listing(
        spark,
        [
            ("a/b/EURUSD_2021.csv", False),
            ("a/b/feed_UsdJpy.v2.xlsx", False),
            ("a/b/gbpusd_vs_eurusd.csv", False),
            ("a/audusd.csv", False),
            ("a/eurusd/prices.csv", False),
            ("a/eurusd", True),
            ("a/b/nzdusd.txt", False),
            ("a/b/usdcad.txt", False),
            ("a/b/usdcad.CSV", False),
            ("top_gbpusd.csv", False),
        ],
    )
    routed = {r["path"]: r["currency_pair"] for r in manifest.route_instruments(files).collect()}
    assert routed == {
        "a/b/EURUSD_2021.csv": "EURUSD",
        "a/b/feed_UsdJpy.v2.xlsx": "USDJPY",
        "a/b/gbpusd_vs_eurusd.csv": "EURUSD",
        "a/audusd.csv": "AUDUSD",
        "a/b/usdcad.txt": "USDCAD",
        "a/b/usdcad.CSV": "USDCAD",
        "top_gbpusd.csv": "GBPUSD",
    }
    rejected = {r["path"] for r in manifest.rejected_files(files).collect()}
    assert rejected == {"a/b/usdcad.txt", "a/b/usdcad.CSV"}
    m = {r["path"]: r for r in manifest.raw_manifest(files).collect()}
    assert "a/eurusd" not in m
    assert (m["a/b/feed_UsdJpy.v2.xlsx"]["stem"], m["a/b/feed_UsdJpy.v2.xlsx"]["extension"]) == ("feed_UsdJpy", "xlsx")
    assert m["top_gbpusd.csv"]["depth"] == 1 and m["a/b/nzdusd.txt"]["depth"] == 3


def test_parent_key(spark):
    files = listing(spark, [("x/EURUSD/a.csv", False), ("x/currency_pair=USDJPY/b.csv", False), ("c.csv", False)])
    got = {r["file_id"]: r["parent"] for r in manifest.key_from_path(files).collect()}
    assert got == {1: "EURUSD", 2: "USDJPY", 3: None}


BOUNDARY = [
    ("00:00", 10, 12, 9, 11, 1),
    ("00:05", 11, 15, 10, 14, 2),
    ("00:15", 14, 16, 13, 13, 4),
    ("00:20", 13, 14, 8, 9, 8),
    ("00:30", 9, 11, 9, 10, 16),
    ("00:40", 10, 20, 10, 12, 32),
    ("00:50", 12, 13, 11, 11, 64),
    ("01:00", 11, 12, 7, 8, 128),
]


def bar_frame(spark, rows, day="2021-01-04"):
    data = [
        (dt.datetime.fromisoformat(f"{day}T{t}:00+00:00"), *map(float, v), "EURUSD")
        for t, *v in rows
    ]
    return spark.createDataFrame(data, CLEAN_BAR_SCHEMA)


def test_bar_boundaries(spark):
    got = bars.resample_ohlcv(bar_frame(spark, BOUNDARY), 15).orderBy("time").collect()
    summary = [(r["time"].strftime("%H:%M"), r["open"], r["high"], r["low"], r["close"], r["volume"]) for r in got]
    assert summary == [
        ("00:00", 10, 12, 9, 11, 1),
        ("00:15", 10, 16, 9, 13, 7),
        ("00:30", 14, 16, 8, 10, 28),
        ("01:00", 12, 13, 7, 8, 192),
    ]


def test_resample_equals_rolling_on_grid(spark):
    df = bar_frame(spark, BOUNDARY)
    rolled = bars.grid_filter(bars.rolling_ohlcv(df, 15), 15)
    a = sorted(tuple(r) for r in rolled.collect())
    b = sorted(tuple(r) for r in bars.resample_ohlcv(df, 15).select(*rolled.columns).collect())
    assert a == b


def test_ties_use_close_then_open(spark):
    rows = [
        ("00:00", 5, 6, 4, None, 1),
        ("00:00", 3, 6, 4, 2, 1),
        ("00:00", 1, 6, 4, 2, 1),
        ("00:15", 7, 8, 6, 9, 1),
        ("00:15", 7, 8, 6, 8, 1),
    ]
    data = [
        (dt.datetime.fromisoformat(f"2021-01-04T{t}:00+00:00"), float(o), float(h), float(lo), None if c is None else float(c), float(v), "EURUSD")
        for t, o, h, lo, c, v in rows
    ]
    df = spark.createDataFrame(data, CLEAN_BAR_SCHEMA)
    got = {r["time"].strftime("%H:%M"): r for r in bars.resample_ohlcv(df, 15).collect()}
    # First row: null close comes first; last row at 00:15 has the larger close.
    assert got["00:15"]["open"] == 5 and got["00:15"]["close"] == 9
    assert got["00:00"]["open"] == 5 and got["00:00"]["close"] == 2
    assert got["00:15"]["volume"] == 5


def test_guards(spark):
    df = bar_frame(spark, BOUNDARY)
    with pytest.raises(ValueError):
        bars.resample_ohlcv(df, 14)
    with pytest.raises(ValueError):
        bars.rolling_ohlcv(df, 14)
    with pytest.raises(ValueError):
        duration_seconds(-1, "days")
    with pytest.raises(ValueError):
        duration_seconds(1, "seconds")
    assert duration_seconds(0, "days") == 0
    bars.resample_ohlcv(df, 15)
    zero = frames.lookback_frame(df.union(df), 0, "minutes").collect()
    assert {r["frame_rows"] for r in zero} == {2}


def _python_features(closes):
    """SMA, EMA and volatility of a frame's closes, written as plain loops."""
    xs = [c for c in closes if c is not None]
    n = len(xs)
    if n == 0:
        return None, None, None
    sma = sum(xs) / n
    alpha = 2.0 / (n + 1)
    acc = 0.0
    for x in xs:
        acc = acc * alpha + x
    ema = None if alpha**n == 1 else (1 - alpha) / (1 - alpha**n) * acc
    vol = None
    if n >= 2:
        mean = sum(xs) / n
        vol = (sum((x - mean) ** 2 for x in xs) / (n - 1)) ** 0.5 / n
    return sma, ema, vol


def test_plain_lookback_window_agrees_with_slabs(spark, data_root):
    from pyspark.sql import functions as F

    hourly = spark.read.parquet(f"{data_root}/odd/hourly_bars.parquet")
    w = frames.lookback_window(3, "days", "time", "currency_pair")
    plain = hourly.select("time", "currency_pair", F.count(F.lit(1)).over(w).alias("frame_rows"))
    slabbed = frames.lookback_frame(hourly, 3, "days").select("time", "currency_pair", "frame_rows")
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, slabbed.collect()), key=str)
