"""Widths, selections and current levels against a plain walk through every frame."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.operators import frame_peaks, peak_shapes
from marketbars.plans import jobs

SCHEMA = "time timestamp, open float, high float, low float, close float, volume double, currency_pair string"


def plain_peaks(x: list[float]) -> list[int]:
    found, i = [], 0
    while i < len(x):
        j = i
        while j + 1 < len(x) and x[j + 1] == x[i]:
            j += 1
        if 0 < i and j < len(x) - 1 and x[i - 1] < x[i] > x[j + 1]:
            found.append((i + j) // 2)
        i = j + 1
    return found


def plain_shape(x: list[float], p: int) -> tuple[float, float, float]:
    """Prominence and both crossings of one peak."""
    sides = []
    for step in (-1, 1):
        i, least = p, x[p]
        while 0 <= i < len(x) and x[i] <= x[p]:
            least, i = min(least, x[i]), i + step
        sides.append(least)
    prominence = x[p] - max(sides)
    h, i, j = x[p] - prominence / 2, p - 1, p + 1
    while x[i] > h:
        i -= 1
    while x[j] > h:
        j += 1
    return prominence, i + (h - x[i]) / (x[i + 1] - x[i]), j - (h - x[j]) / (x[j - 1] - x[j])


def plain_selection(x: list[float], height: float = 1, threshold: float = 0.0001, distance: int = 24, width: float = 2) -> list[int]:
    left = [p for p in plain_peaks(x) if x[p] >= height and x[p] - x[p - 1] >= threshold and x[p] - x[p + 1] >= threshold]
    kept = []
    for p in sorted(left, key=lambda p: (-x[p], -p)):
        if all(abs(p - q) >= distance for q in kept):
            kept.append(p)
    return sorted(p for p in kept if plain_shape(x, p)[2] - plain_shape(x, p)[1] >= width)


EXAMPLE = [0.0, 2, 1, 5, 0, 3, 3, 3, 0]


def test_example_of_widths_and_selections():
    values = peak_shapes.Values(np.array(EXAMPLE))
    whole = np.zeros(3, int), np.full(3, len(EXAMPLE))
    left, right = values.crossings(np.arange(3), *whole)
    assert values.places.tolist() == [1, 3, 6] and (right - left).tolist() == [0.75, 1.125, 3]
    assert plain_selection(EXAMPLE, width=0) == [3] and plain_selection(EXAMPLE) == []


def rows_of(bars) -> list[tuple]:
    return [tuple(r) for r in bars.select((F.unix_micros("time")).alias("t"), "open", "close", "currency_pair").collect()]


def frames(rows: list[tuple], days: int = 28):
    """Each row with the upper bounds of its frame, oldest first."""
    by_pair = defaultdict(list)
    for row in rows:
        by_pair[row[3]].append(row)
    low = lambda v: float("-inf") if v is None else v
    for own in by_pair.values():
        own.sort(key=lambda r: (r[0], low(r[2]), low(r[1])))
        for row in own:
            yield row, [max(v for v in r[1:3] if v is not None) for r in own if row[0] - days * 86_400_000_000 <= r[0] <= row[0] and (r[1], r[2]) != (None, None)]


def key(row: tuple) -> tuple:
    return tuple("" if v is None else v for v in (row[3], row[0])) + tuple(-1.0 if v is None else v for v in row[1:3])


@pytest.fixture(scope="module")
def bars(spark, data_root):
    """Some weeks of stored bars, and made-up ones with many ties, nulls, copies and gaps over several slabs."""
    draw, start = random.Random(4), dt.datetime(2020, 1, 1)
    made = []
    for i in range(900):
        price = lambda: None if draw.random() < 0.05 else float(draw.randrange(1, 9))
        made.append((start + dt.timedelta(hours=draw.randrange(40_000)), price(), 1.0, 1.0, price(), 1.0, "AAABBB"))
        if i % 50 == 0:
            made.append(made[-1])
    made.append((start, None, None, None, None, None, "NULNUL"))
    stored = spark.read.parquet(f"{data_root}/odd/hourly_bars.parquet").where("currency_pair = 'EURUSD' and time < '2015-04-01'")
    return stored.select(*[c.split()[0] for c in SCHEMA.split(", ")]).union(spark.createDataFrame(made, SCHEMA)).checkpoint()


def test_widths_equal_a_plain_walk(bars):
    expected = sorted(((key(r), x) for r, x in frames(rows_of(bars))), key=lambda e: e[0])
    found = peak_shapes.peak_widths(bars).withColumn("t", F.unix_micros("time")).collect()
    found = sorted(((key((r["t"], r["open"], r["close"], r["currency_pair"])), r) for r in found), key=lambda e: e[0])
    assert [k for k, _ in found] == [k for k, _ in expected]
    for (_, row), (_, x) in zip(found, expected):
        assert row["peak_indices"] == plain_peaks(x)
        shapes = [plain_shape(x, p) for p in row["peak_indices"]]
        assert np.allclose(row["left_crossings"], [s[1] for s in shapes], rtol=1e-12) and np.allclose(row["right_crossings"], [s[2] for s in shapes], rtol=1e-12)
        assert row["widths"] == [b - a for a, b in zip(row["left_crossings"], row["right_crossings"])]


@pytest.mark.parametrize("distance", [3, 24])
def test_selected_peaks_equal_one_by_one_removal(bars, distance):
    expected = sorted((key(r), plain_selection(x, distance=distance)) for r, x in frames(rows_of(bars)))
    found = peak_shapes.selected_peaks(bars, distance=distance).withColumn("t", F.unix_micros("time")).collect()
    assert sorted((key((r["t"], r["open"], r["close"], r["currency_pair"])), r["peak_indices"]) for r in found) == expected
    assert any(p for _, p in expected)


def test_latest_levels_equal_the_last_frame(spark, data_root, bars):
    bars = bars.union(spark.read.parquet(f"{data_root}/sf0.001/hourly_bars.parquet").select(*bars.columns))
    last = {}
    for row, x in frames(rows_of(bars)):
        last[row[3]] = x
    expected = {(pair, p, x[p], plain_shape(x, p)[0]) for pair, x in last.items() for p in plain_peaks(x)}
    levels = peak_shapes.latest_levels(bars).collect()
    assert {(r["currency_pair"], r["position"], r["price"], r["prominence"]) for r in levels if r["kind"] == "resistance"} == expected
    assert all(r["prominence"] > 0 for r in levels) and {r["kind"] for r in levels} == {"resistance", "support"}
    bounds = {(r[3], r[0], v) for r in rows_of(bars) for v in r[1:3]}
    assert all((r["currency_pair"], int(r["time"].replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6, r["price"]) in bounds for r in levels)


def test_shapes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for shape in (peak_shapes.peak_widths, peak_shapes.selected_peaks, peak_shapes.latest_levels):
        assert shape(empty).collect() == []


def test_peak_indices_equal_the_unfiltered_peaks(spark, data_root):
    columns = ["currency_pair", "time", "open", "close", "peak_indices"]
    found = jobs.peak_widths(spark, f"{data_root}/sf0.001").select(columns)
    plain = jobs.resistance_peaks(spark, f"{data_root}/sf0.001").select(columns)
    assert found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0


def test_a_busy_slab_is_handed_on_in_parts(monkeypatch):
    """Peaks of all frames of a slab are never held together."""
    n = 200
    prices = pa.array([float(i % 2) for i in range(n)], pa.float32())
    rows = pa.table({"_t_us": pa.array(range(n), pa.int64()), "open": prices, "close": prices, "_copies": pa.array([1] * n, pa.int64()), "_halo": pa.array([False] * n)})
    wanted = frame_peaks.Selection()
    search = [(True, {"peak_indices": T.IntegerType()}, wanted, wanted.places)]
    whole = list(frame_peaks.search_slab(rows, ["_t_us"], 1, search))
    monkeypatch.setattr(frame_peaks, "MOST_PAIRS", 500)
    parts = list(frame_peaks.search_slab(rows, ["_t_us"], 1, search))
    assert len(whole) == 1 and len(parts) > 15 and pa.Table.from_batches(parts).to_pylist() == pa.Table.from_batches(whole).to_pylist()
    assert max(len(p["peak_indices"].flatten()) for p in parts) < 500 + n / 2
