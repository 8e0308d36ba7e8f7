"""Local maxima of a numeric array column, as Spark array expressions.

The rule follows the publicly documented behaviour of SciPy's ``find_peaks``
(Virtanen et al., Nature Methods 17, 2020). Split the array into runs of equal
adjacent values; a run is a peak when runs exist on both sides and both are
strictly lower. Its position is ``floor((first + last) / 2)``; runs touching
either end never are peaks.

Optional selection, applied in this order to the remaining peaks:

* ``plateau_size`` -- length of the peak's run;
* ``height`` -- the peak value;
* ``threshold`` -- the drop to each adjacent sample, both within range;
* ``distance`` -- peaks are taken from the highest down (ties: the later
  one first), removing any closer than ``ceil(distance)`` to a kept one;
* ``prominence`` (window ``wlen``) -- walk each way, at most ``wlen // 2``
  positions, stopping before the first strictly higher value; prominence is
  the peak minus the higher of the two minima seen;
* ``width`` (``rel_height``) -- distance between the interpolated crossings of
  ``peak - prominence * rel_height``, bounded by the prominence bases.

Each range argument is a minimum or an inclusive ``(min, max)`` pair, either
side ``None`` for open. Work per array is linear in its length for the plain
rule and bounded by the window for prominence and width.

Lambdas reference helper columns by name, so that an array built once per
row is not rebuilt for every element.
"""

from __future__ import annotations

import math
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Range = Union[float, int, tuple, None]


def range_bounds(value: Range) -> tuple[float | None, float | None]:
    """Minimum and maximum of a range argument, ``None`` for open."""
    if value is None:
        return None, None
    if isinstance(value, (tuple, list)):
        lo, hi = value
        return lo, hi
    return value, None


def check_selection(distance: float | None, wlen: float | None, rel_height: float) -> None:
    """Refuse selection arguments that have no meaning."""
    if distance is not None and distance < 1:
        raise ValueError("distance must be at least 1")
    if wlen is not None and wlen <= 1:
        raise ValueError("wlen must be larger than 1")
    if rel_height < 0:
        raise ValueError("rel_height must be non-negative")


def _within(measure: Column, value: Range) -> Column:
    lo, hi = range_bounds(value)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (measure >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (measure <= F.lit(float(hi)))
    return cond


def _arr(arr: str | Column) -> Column:
    return F.col(arr) if isinstance(arr, str) else arr


def _at(arr: str | Column, i: Column) -> Column:
    return F.get(_arr(arr), i)


def _run_ends(x: str) -> Column:
    """Last positions of every run of equal values except the final run."""
    n = F.size(F.col(x))
    inner = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    return F.filter(inner, lambda j: _at(x, j + 1) != _at(x, j))


def _candidates(x: str, ends: str) -> Column:
    """Peaks of the plain rule as ``struct(pos, first, last)``, ascending.

    Run ``j`` (for ``j >= 1``) spans ``ends[j-1] + 1 .. ends[j]``; it is a peak
    when the samples just outside it are both strictly lower. The final run
    touches the end of the list and has no entry in ``ends``.
    """
    def run(e, j):
        first = _at(ends, j - 1) + 1
        is_peak = (j >= 1) & (_at(x, first - 1) < _at(x, e)) & (_at(x, e + 1) < _at(x, e))
        return F.when(
            is_peak,
            F.struct(
                F.floor((first + e) / 2).cast("int").alias("pos"),
                first.alias("first"),
                e.alias("last"),
            ),
        )

    return F.filter(F.transform(F.col(ends), run), lambda c: c.isNotNull())


def _walk(x: str | Column, p: Column, stop: Column, step: int) -> Column:
    """Walk from ``p`` toward ``stop`` (inclusive) while values are at most ``x[p]``.

    Returns ``struct(m, base)``: the smallest value seen, ``x[p]`` included,
    and the position nearest ``p`` where it was first reached.
    """
    top = _at(x, p)
    init = F.struct(F.lit(False).alias("done"), top.alias("m"), p.alias("base"))

    def step_fn(acc, i):
        v = _at(x, i)
        return F.when(acc["done"], acc).otherwise(
            F.when(v > top, F.struct(F.lit(True).alias("done"), acc["m"].alias("m"), acc["base"].alias("base")))
            .otherwise(
                F.struct(
                    F.lit(False).alias("done"),
                    F.least(acc["m"], v).alias("m"),
                    F.when(v < acc["m"], i).otherwise(acc["base"]).alias("base"),
                )
            )
        )

    return F.aggregate(F.sequence(p, stop, F.lit(step)), init, step_fn)


def prominence_data(x: str | Column, p: Column, wlen: float | None) -> Column:
    """``struct(prom, lbase, rbase)`` of the peak at position ``p`` of array ``x``."""
    n = F.size(_arr(x))
    lo, hi = F.lit(0), n - 1
    if wlen is not None:
        half = int(math.ceil(wlen)) // 2
        lo = F.greatest(p - half, F.lit(0))
        hi = F.least(p + half, n - 1)
    left = _walk(x, p, lo, -1)
    right = _walk(x, p, hi, 1)
    prom = _at(x, p) - F.greatest(left["m"], right["m"])
    return F.struct(prom.alias("prom"), left["base"].alias("lbase"), right["base"].alias("rbase"))


def _crossing(x: str | Column, p: Column, bound: Column, height: Column, step: int) -> Column:
    """Interpolated position where the array first falls to ``height``, walking from ``p``."""
    # First index from p toward bound (exclusive of bound) with x <= height, else bound.
    first_low = F.aggregate(
        F.sequence(p, bound, F.lit(step)),
        F.lit(None).cast("int"),
        lambda acc, i: F.coalesce(acc, F.when((i != bound) & (_at(x, i) <= height), i)),
    )
    i = F.coalesce(first_low, bound)
    xi = _at(x, i)
    inner = _at(x, i - step)
    shift = F.when(xi < height, (height - xi) / (inner - xi)).otherwise(F.lit(0.0))
    return F.when(F.lit(step) < 0, i + shift).otherwise(i - shift)


def peak_width(x: str | Column, p: Column, pd: Column, rel_height: float) -> Column:
    """Width at ``x[p] - prominence * rel_height`` between the interpolated crossings."""
    h = _at(x, p) - pd["prom"] * F.lit(float(rel_height))
    left = _crossing(x, p, pd["lbase"], h, -1)
    right = _crossing(x, p, pd["rbase"], h, 1)
    return right - left


def find_peaks(
    df: DataFrame,
    x: str,
    out: str,
    plateau_size: Range = None,
    height: Range = None,
    threshold: Range = None,
    distance: float | None = None,
    prominence: Range = None,
    width: Range = None,
    wlen: float | None = None,
    rel_height: float = 0.5,
    candidates: str | None = None,
    runs: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Append ``out``: ascending peak positions (``ARRAY<INT>``) of array column ``x``.

    ``x`` is cast to ``ARRAY<DOUBLE>``; a null array gives null. With no
    selection arguments this is the plain rule. ``candidates`` optionally
    names a column already holding the plain rule's peaks of ``x`` as
    ``array<struct<pos, first, last>>``, ascending; the search then starts
    from it.

    ``runs`` switches to collapsed input, where ``x`` is not needed: it names
    a column of ``array<struct<v, m, idx>>`` (``m`` equal values starting at
    position ``idx``), the position of the list's first value and the list
    length. Candidates then also carry ``v``, ``lv`` and ``rv`` (the run's
    value and its neighbours' values), and prominence and width walk a window
    of at most ``wlen`` values expanded around each candidate, so ``wlen`` is
    required for them.
    """
    check_selection(distance, wlen, rel_height)
    ends, cand = f"_{out}_ends", f"_{out}_cand"
    cols = df.columns
    if runs is not None:
        if (prominence is not None or width is not None) and wlen is None:
            raise ValueError("collapsed input needs wlen for prominence and width")
        xs, d = None, df
    elif dict(df.dtypes)[x] == "array<double>":
        xs, d = x, df
    else:
        xs = f"_{out}_x"
        d = df.withColumn(xs, F.col(x).cast("array<double>"))

    def value(c):
        return c["v"] if runs is not None else _at(xs, c["pos"])

    def neighbours(c):
        if runs is None:
            return _at(xs, c["pos"] - 1), _at(xs, c["pos"] + 1)
        # Inside a plateau the neighbour is the run's own value.
        left = F.when(c["pos"] > c["first"], c["v"]).otherwise(c["lv"])
        right = F.when(c["pos"] < c["last"], c["v"]).otherwise(c["rv"])
        return left, right

    def view(c):
        """The array to walk for a candidate and the candidate's index in it."""
        if runs is None:
            return F.col(xs), c["pos"]
        entries, start, size = runs
        half = int(math.ceil(wlen)) // 2
        lo = F.greatest(c["pos"] - half, F.lit(0))
        hi = F.least(c["pos"] + half, F.col(size) - 1)
        near = F.filter(
            F.col(entries),
            lambda e: (e["idx"] - F.col(start) <= hi) & (e["idx"] - F.col(start) + e["m"] - 1 >= lo),
        )
        window = F.flatten(
            F.transform(
                near,
                lambda e: F.array_repeat(
                    e["v"],
                    (F.least(e["idx"] - F.col(start) + e["m"] - 1, hi) - F.greatest(e["idx"] - F.col(start), lo) + 1).cast("int"),
                ),
            )
        )
        return window, (c["pos"] - lo).cast("int")
    if candidates is None:
        if runs is not None:
            raise ValueError("collapsed input needs candidates")
        d = d.withColumn(ends, _run_ends(xs))
        d = d.withColumn(cand, _candidates(xs, ends))
    else:
        d = d.withColumn(cand, F.col(candidates))

    def keep(pred) -> None:
        nonlocal d
        d = d.withColumn(cand, F.filter(F.col(cand), pred))

    if plateau_size is not None:
        keep(lambda c: _within(c["last"] - c["first"] + 1, plateau_size))
    if height is not None:
        keep(lambda c: _within(value(c), height))
    if threshold is not None:
        lo, hi = range_bounds(threshold)

        def thr(c):
            v = value(c)
            lv, rv = neighbours(c)
            left, right = v - lv, v - rv
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.least(left, right) >= F.lit(float(lo)))
            if hi is not None:
                cond = cond & (F.greatest(left, right) <= F.lit(float(hi)))
            return cond

        keep(thr)
    if distance is not None:
        gap = int(math.ceil(distance))
        by_priority = f"_{out}_prio"
        # Highest first; among equal heights the later peak first.
        d = d.withColumn(
            by_priority,
            F.array_sort(
                F.transform(
                    F.col(cand),
                    lambda c: F.struct(
                        (-value(c)).alias("v"), (-c["pos"]).alias("np"), c["pos"].alias("pos")
                    ),
                )
            ),
        )
        kept = F.aggregate(
            F.col(by_priority),
            F.array().cast("array<int>"),
            lambda acc, c: F.when(
                F.exists(acc, lambda k: F.abs(k - c["pos"]) < gap), acc
            ).otherwise(F.concat(acc, F.array(c["pos"]))),
        )
        d = d.withColumn(f"_{out}_kept", kept)
        keep(lambda c: F.array_contains(F.col(f"_{out}_kept"), c["pos"]))
        d = d.drop(by_priority, f"_{out}_kept")
    if prominence is not None or width is not None:
        # A collapsed window already spans at most wlen values around the peak.
        walk_wlen = None if runs is not None else wlen

        if runs is not None:
            # Build each candidate's value window once; the walks read it many times.
            d = d.withColumn(
                cand,
                F.transform(
                    F.col(cand),
                    lambda c: F.struct(
                        c["pos"].alias("pos"), view(c)[0].alias("win"), view(c)[1].alias("at")
                    ),
                ),
            )

        def measured(c):
            arr, at = (c["win"], c["at"]) if runs is not None else view(c)
            pd = prominence_data(arr, at, walk_wlen)
            fields = [c["pos"].alias("pos"), pd.alias("pd")]
            if width is not None:
                fields.append(peak_width(arr, at, pd, rel_height).alias("width"))
            return F.struct(*fields)

        d = d.withColumn(cand, F.transform(F.col(cand), measured))
        if prominence is not None:
            keep(lambda c: _within(c["pd"]["prom"], prominence))
        if width is not None:
            keep(lambda c: _within(c["width"], width))
    d = d.withColumn(out, F.transform(F.col(cand), lambda c: c["pos"]))
    return d.select(*[c for c in cols if c not in (out, candidates)], out)
