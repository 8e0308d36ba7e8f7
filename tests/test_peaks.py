"""Peak finding: hand-worked lists, random lists against plain Python, whole tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import takewhile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.functions.peaks import find_peaks
from marketbars.operators import support_resistance as sr
from marketbars.plans import jobs


def python_peaks(x, plateau_size=None, height=None, threshold=None, distance=None,
                 prominence=None, width=None, wlen=None, rel_height=0.5):
    """The documented peak rule and selection, written as plain loops."""
    n = len(x)
    runs = []
    i = 0
    while i < n:
        j = i
        while j + 1 < n and x[j + 1] == x[i]:
            j += 1
        runs.append((i, j))
        i = j + 1
    peaks = []
    for k in range(1, len(runs) - 1):
        f, l = runs[k]
        if x[runs[k - 1][0]] < x[f] and x[runs[k + 1][0]] < x[f]:
            peaks.append(((f + l) // 2, f, l))

    def ok(v, cond):
        if cond is None:
            return True
        lo, hi = cond if isinstance(cond, tuple) else (cond, None)
        return (lo is None or v >= lo) and (hi is None or v <= hi)

    peaks = [p for p in peaks if ok(p[2] - p[1] + 1, plateau_size)]
    peaks = [p for p in peaks if ok(x[p[0]], height)]
    if threshold is not None:
        lo, hi = threshold if isinstance(threshold, tuple) else (threshold, None)
        kept = []
        for p in peaks:
            a, b = x[p[0]] - x[p[0] - 1], x[p[0]] - x[p[0] + 1]
            if (lo is None or min(a, b) >= lo) and (hi is None or max(a, b) <= hi):
                kept.append(p)
        peaks = kept
    if distance is not None:
        gap = math.ceil(distance)
        order = sorted(range(len(peaks)), key=lambda i: (x[peaks[i][0]], i), reverse=True)
        keep = [True] * len(peaks)
        for j in order:
            if not keep[j]:
                continue
            for k in range(len(peaks)):
                if k != j and abs(peaks[k][0] - peaks[j][0]) < gap:
                    keep[k] = False
        peaks = [p for p, k in zip(peaks, keep) if k]
    def crossing(way, level):
        """Steps outward until the values fall to ``level``, between the last two in proportion."""
        way = way[: way.index(min(way)) + 1]
        at = next((k for k, v in enumerate(way) if v <= level), len(way) - 1)
        return at - (level - way[at]) / (way[at - 1] - way[at]) if way[at] < level else at

    half = n if wlen is None else math.ceil(wlen) // 2
    kept = []
    for p in peaks:
        top = x[p[0]]
        outward = (x[max(p[0] - half, 0) : p[0]][::-1], x[p[0] + 1 : p[0] + half + 1])
        ways = [[top, *takewhile(lambda v: v <= top, side)] for side in outward]
        rise = top - max(map(min, ways))
        if ok(rise, prominence) and (width is None or ok(sum(crossing(w, top - rise * rel_height) for w in ways), width)):
            kept.append(p)
    peaks = kept
    return [p[0] for p in peaks]


def spark_peaks(spark, lists, **kw):
    df = spark.createDataFrame([(i, xs) for i, xs in enumerate(lists)], "id int, x array<double>")
    out = find_peaks(df, "x", "peaks", **kw).orderBy("id").collect()
    return [list(r["peaks"]) for r in out]


SAMPLE = [0, 2, 1, 5, 0, 3, 3, 3, 0]


def test_plain_rule_on_hand_worked_lists(spark):
    cases = {
        (): [], (1,): [], (3, 1, 3): [], (1, 3, 3): [],
        (1, 3, 2): [1], (1, 3, 3, 2): [1], (1, 3, 3, 3, 2): [2], (1, 2, 2, 3, 1): [3],
        tuple(SAMPLE): [1, 3, 6],
    }
    got = spark_peaks(spark, [list(map(float, k)) for k in cases])
    assert got == list(cases.values())


@pytest.mark.parametrize(
    "kw, expected",
    [
        ({"height": 3}, [3, 6]),
        ({"distance": 3}, [3, 6]),
        ({"prominence": 2}, [3, 6]),
        ({"width": 1}, [3, 6]),
        ({"threshold": 1}, [1, 3]),
        ({"plateau_size": 3}, [6]),
        ({"prominence": 2, "wlen": 3}, [3]),
        ({"width": (0.7, 0.8)}, [1]),
        ({"prominence": (2, 4)}, [6]),
    ],
)
def test_selection_on_hand_worked_list(spark, kw, expected):
    assert spark_peaks(spark, [[float(v) for v in SAMPLE]], **kw) == [expected]


def test_guards(spark):
    df = spark.createDataFrame([([1.0],)], "x array<double>")
    with pytest.raises(ValueError):
        find_peaks(df, "x", "p", distance=0.5)
    with pytest.raises(ValueError):
        find_peaks(df, "x", "p", wlen=1)


@pytest.mark.parametrize(
    "kw",
    [
        {},
        {"plateau_size": 2},
        {"height": (1, 2)},
        {"threshold": 0.5},
        {"distance": 2.5},
        {"prominence": 1, "wlen": 4},
        {"width": 1.0, "rel_height": 0.75},
        {"plateau_size": 1, "prominence": 0.5, "wlen": 14, "distance": 2},
    ],
)
def test_random_lists_match_plain_python(spark, kw):
    rng = random.Random(7)
    lists = [[float(rng.choice([0, 1, 2, 3])) for _ in range(rng.randint(0, 14))] for _ in range(300)]
    assert spark_peaks(spark, lists, **kw) == [python_peaks(x, **kw) for x in lists]


def _frames_by_brute_force(pdf: pd.DataFrame, days: int, column: str, sign: float):
    """Per row: the frame's non-null values in frame order, built with pandas."""
    pdf = pdf.copy()
    pdf["t"] = pdf["time"].astype("int64") // 1000
    pdf["u"] = pdf[["open", "close"]].max(axis=1, skipna=True)
    pdf["l"] = pdf[["open", "close"]].min(axis=1, skipna=True)
    out = []
    span = days * 86_400 * 1_000_000
    for _, g in pdf.groupby("currency_pair"):
        g = g.sort_values(["t", "close", "open"], na_position="first", kind="mergesort")
        t = g["t"].to_numpy()
        vals = g[column].to_numpy()
        for i in range(len(g)):
            mask = (t >= t[i] - span) & (t <= t[i])
            xs = [sign * float(v) for v in vals[mask] if not pd.isna(v)]
            out.append((g.index[i], xs))
    return dict(out)


@pytest.mark.parametrize(
    "selection",
    [
        {},
        sr.SCAN_SELECTION,
        {"distance": 5, "threshold": 0.0001},
        {"width": 1.5, "wlen": 10, "height": 1.0},
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_peaks_and_dips_match_brute_force(spark, data_root, folder, selection):
    data_dir = str(data_root / folder)
    hourly = spark.read.parquet(f"{data_dir}/hourly_bars.parquet")
    indexed = hourly.withColumn("_row", F.monotonically_increasing_id())
    pdf = indexed.toPandas().set_index("_row")
    result = (
        sr.support_resistance(indexed, 28, **selection)
        .select("_row", "peak_indices", "dip_indices")
        .collect()
    )
    ups = _frames_by_brute_force(pdf, 28, "u", 1.0)
    downs = _frames_by_brute_force(pdf, 28, "l", -1.0)
    assert len(result) == len(pdf)
    for r in result:
        assert list(r["peak_indices"]) == python_peaks(ups[r["_row"]], **selection)
        assert list(r["dip_indices"]) == python_peaks(downs[r["_row"]], **selection)


def test_unfiltered_job_columns(spark, data_root):
    df = jobs.support_resistance(spark, str(data_root / "sf0.001"))
    assert df.columns[-4:] == ["upper_bound", "lower_bound", "peak_indices", "dip_indices"]
    assert dict(df.dtypes)["peak_indices"] == "array<int>"
    assert dict(df.dtypes)["upper_bound"] == "float"


@pytest.mark.parametrize("copies", [3, 50_000])
def test_copies_form_plateaus(spark, copies):
    """Copies of one bar are collapsed for the search but still count as positions."""
    schema = "time timestamp, open float, high float, low float, close float, volume double, currency_pair string"
    day = dt.datetime(2021, 1, 4, tzinfo=dt.timezone.utc)
    closes = [1.0, 3.0, 2.0, 5.0, 4.0, 6.0, 0.5]
    few = spark.createDataFrame(
        [(day + dt.timedelta(hours=i), c, c, c, c, 1.0, "EURUSD") for i, c in enumerate(closes) if i != 3],
        schema,
    )
    hot = spark.range(copies).select(
        F.lit(day + dt.timedelta(hours=3)).cast("timestamp").alias("time"),
        *[F.lit(5.0).cast("float").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(1.0).alias("volume"),
        F.lit("EURUSD").alias("currency_pair"),
    )
    bars = few.unionByName(hot)
    for selection in ({}, {"plateau_size": 3, "prominence": 0.5, "wlen": 14}, {"width": 2, "wlen": 6}):
        out = sr.support_resistance(bars, 28, **selection)
        got = {
            r["close"]: (list(r["p"]), r["n"])
            for r in out.groupBy("close").agg(
                F.first("peak_indices").alias("p"), F.count(F.lit(1)).alias("n")
            ).collect()
        }
        assert got[5.0][1] == copies
        expanded = closes[:3] + [5.0] * copies + closes[4:]
        for i, c in enumerate(closes):
            if i == 3:
                frame = closes[:3] + [5.0] * copies
            else:
                frame = expanded[: i + (copies - 1 if i > 3 else 0) + 1]
            assert got[c][0] == python_peaks(frame, **selection), (selection, c)


@pytest.mark.parametrize("selection", [{}, sr.SCAN_SELECTION])
def test_frames_are_not_collected_for_every_row(spark, selection):
    """A window that lists each row's frame takes time with the square of the rows in a frame."""
    bars = spark.range(10).selectExpr("timestamp_seconds(id * 3600) time", "float(id % 3) open", "float(id % 2) close", "'AAABBB' currency_pair")
    plan = sr.support_resistance(bars, **selection)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "Window" not in plan
