"""Plan shape, session independence and the ML stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.ml import Pipeline, PipelineModel

from marketbars.ml import OHLCVTransformer
from marketbars.operators import bar_pieces, bars, screens
from marketbars.operators import support_resistance as sr
from marketbars.plans import jobs
from tests.support import assert_same_rows, rows_of_spark

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange ")


def test_resample_is_one_aggregation_without_window(spark, data_root):
    minutes = spark.read.parquet(f"{data_root}/sf0.001/minute_bars.parquet")
    for df in (bars.resample_ohlcv(minutes, 15), bars.resample_multi(minutes)):
        text = plan(df)
        assert "Window" not in text
        assert exchanges(text) == 1
        assert "partial_min_by" in text


def test_rows_are_aggregated_before_they_go_to_each_resolution(spark):
    """Rows with shared times, on and between bar ends, before and after 1970; bars equal those made for one resolution."""
    times = [i * 97 + d for i in range(-900, 900) for d in (0, 0, 3)] + [900 * i for i in range(-200, 200)]
    rows = [(t, *(float(x) if x else None for x in (i % 7, i % 11, i % 5, i * 31 % 13, i % 3)), "AB"[i % 2]) for i, t in enumerate(times)]
    minutes = spark.createDataFrame(rows, "t long, open float, high float, low float, close float, volume float, currency_pair string")
    minutes = minutes.withColumn("time", F.timestamp_seconds("t")).drop("t")
    found = bars.resample_multi(minutes, (15, 20, 60, 1440))
    for r in (15, 20, 60, 1440):
        alone = bars.resample_ohlcv(minutes, r)
        assert alone.count() > 0
        assert sorted(map(str, found.where(f"resolution_minutes = {r}").select(alone.columns).collect())) == sorted(map(str, alone.collect()))
    text = plan(found)
    assert text.index("resolution_minutes") < text.index("Generate explode(filter(") < text.rindex("partial_min_by")


def test_rows_of_one_piece_are_combined_before_the_shuffle(spark):
    """Two hours of minutes, with nulls and NaN, leave the task that reads them as 17 pieces, not as 121 rows."""
    odd = {3: None, 5: float("nan"), 15: None, 31: float("nan")}
    rows = [(60 * i, *(odd.get(i + d, float(i * 31 % (7 + d))) for d in range(5)), "A") for i in range(121)]
    minutes = spark.createDataFrame(rows, "t long, open float, high float, low float, close float, volume float, currency_pair string")
    minutes = minutes.withColumn("time", F.timestamp_seconds("t")).drop("t").coalesce(1)
    us = minutes.select(*minutes.columns, F.unix_micros("time").alias("us")).withColumn("piece", F.ceil(F.col("us") / 900_000_000) + F.floor(F.col("us") / 900_000_000))
    assert bar_pieces.combine_rows(us.drop("time"), ["currency_pair"], "us", "piece").count() == 17
    found = bars.resample_multi(minutes, (15, 60))
    for r in (15, 60):
        alone = bars.resample_ohlcv(minutes, r)
        assert sorted(map(str, found.where(f"resolution_minutes = {r}").select(alone.columns).collect())) == sorted(map(str, alone.collect()))


def test_peaks_run_without_python(spark, data_root):
    hourly = spark.read.parquet(f"{data_root}/sf0.001/hourly_bars.parquet")
    text = plan(sr.support_resistance_scan(hourly))
    assert not any(n in text for n in PYTHON_NODES)
    assert exchanges(text) == 2  # collapse exact copies, then frames


def test_cutoff_is_pushed_to_the_scan(spark, data_root):
    hourly = spark.read.parquet(f"{data_root}/sf0.001/hourly_bars.parquet")
    text = plan(screens.time_cutoff(hourly).select("time", "close"))
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in text
    assert "ReadSchema: struct<time:timestamp,close:float>" in text


def test_top_swings_is_a_top_k(spark, data_root):
    hourly = spark.read.parquet(f"{data_root}/sf0.001/hourly_bars.parquet")
    text = plan(screens.top_swings(hourly))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", ["clean_bars", "resample_ohlcv", "forecast_features", "rank_open_close"])
def test_session_zone_and_ansi_do_not_change_results(spark, data_root, job):
    d = str(data_root / "odd")
    base = getattr(jobs, job)(spark, d)
    want = rows_of_spark(base)
    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = rows_of_spark(getattr(jobs, job)(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert_same_rows(got, want, ordered=job == "rank_open_close")


def test_stage_in_a_saved_pipeline(spark, data_root, scratch_dir):
    minutes = spark.read.parquet(f"{data_root}/sf0.001/minute_bars.parquet")
    model = Pipeline(stages=[OHLCVTransformer(resolution_in_minutes=30)]).fit(minutes)
    model.write().overwrite().save(str(scratch_dir / "pipeline"))
    loaded = PipelineModel.load(str(scratch_dir / "pipeline"))
    assert loaded.stages[0].getResolutionInMinutes() == 30
    assert_same_rows(rows_of_spark(loaded.transform(minutes)), rows_of_spark(bars.rolling_ohlcv(minutes, 30)))


def test_stage_refuses_fine_resolutions():
    with pytest.raises(ValueError):
        OHLCVTransformer(resolution_in_minutes=14)
    with pytest.raises(ValueError):
        OHLCVTransformer().setResolutionInMinutes(5)


def test_listing_of_a_folder_tree(spark, scratch_dir):
    from marketbars.sources import manifest

    (scratch_dir / "desk" / "données").mkdir(parents=True)
    for name in ("desk/EURUSD_1.csv", "desk/données/feed_UsdJpy.xlsx"):
        (scratch_dir / name).write_text("x")
    listing = manifest.list_raw_files(spark, str(scratch_dir))
    assert {r["path"]: r["currency_pair"] for r in manifest.route_instruments(listing).collect()} == {
        "desk/EURUSD_1.csv": "EURUSD",
        "desk/données/feed_UsdJpy.xlsx": "USDJPY",
    }
