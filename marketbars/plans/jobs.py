"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the project's tables as ``<name>.parquet`` (see
``marketbars.sources.tables``). Jobs that write output put it in a new folder
under the cluster's checkpoint folder (``marketbars.plans.workspace``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import bars as bar_ops
from marketbars.operators import comovement, forecast, frames, indicators, model_table as models, peak_shapes, quality, screens, trend
from marketbars.operators import support_resistance as sr
from marketbars.plans import exploration, gold, workspace
from marketbars.schema import CURRENCY_PAIR
from marketbars.sources import cleaning, csv_lines, headed_csv, landing, manifest, parquet, reconcile, workbooks
from marketbars.sources.tables import read_table, table_path


def _minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars")


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_bars")


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


# --- bars -----------------------------------------------------------------


def grid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars on the 15-minute epoch grid."""
    return bar_ops.grid_filter(_minutes(spark, data_dir), 15)


def rolling_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-minute OHLCV for every minute bar."""
    return bar_ops.rolling_ohlcv(_minutes(spark, data_dir), 15)


def resample_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute bars from minute bars."""
    return bar_ops.resample_ohlcv(_minutes(spark, data_dir), 15)


# --- frames and indicators on hourly bars -----------------------------------


def lookback_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and start of every hourly bar's trailing 3-day frame."""
    return frames.lookback_frame(_hours(spark, data_dir), 3, "days")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma(_hours(spark, data_dir), 3)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema(_hours(spark, data_dir), 3)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.volatility(_hours(spark, data_dir), 3)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA, EMA and volatility at 1 and 3 days, ordered by instrument and time."""
    return indicators.feature_table(_hours(spark, data_dir))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 rows of the forecasting feature table."""
    hours = indicators.history_of_first(_hours(spark, data_dir), 20)
    return indicators.series_preview(indicators.feature_table(hours, ordered=False), 20)


def hourly_sma_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-day SMA of hourly bars resampled from minute bars: the main analysis path."""
    hourly = bar_ops.resample_ohlcv(_minutes(spark, data_dir), 60)
    return indicators.sma(hourly, 3, unique_rows=True)


def features_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = bar_ops.resample_ohlcv(_minutes(spark, data_dir), 60)
    return indicators.feature_table(hourly, ordered=False, unique_rows=True)


def multi_resolution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMA, EMA and volatility at 1 and 3 days on bars of every written resolution."""
    bars = bar_ops.resample_multi(_minutes(spark, data_dir))
    keys = (bar_ops.RESOLUTION_COL, CURRENCY_PAIR)
    return indicators.feature_table(bars, ordered=False, unique_rows=True, keys=keys)


# --- screens and rankings ---------------------------------------------------


def time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.time_cutoff(_hours(spark, data_dir))


def high_low_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.add_high_low_swing(_hours(spark, data_dir))


def open_close_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.add_open_close_ratio(_days(spark, data_dir))


def top_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.top_swings(_hours(spark, data_dir), 20)


def rank_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.rank_open_close(_days(spark, data_dir))


def daily_ranking_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = bar_ops.resample_ohlcv(_minutes(spark, data_dir), 1440)
    return screens.rank_open_close(daily)


def swings_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = bar_ops.resample_ohlcv(_minutes(spark, data_dir), 60)
    return screens.top_swings(hourly, 20)


# --- support and resistance on hourly bars ------------------------------------


def body_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.body_bounds(_hours(spark, data_dir))


def resistance_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered 28-day resistance points."""
    return sr.resistance_peaks(_hours(spark, data_dir), sr.SCAN_DAYS)


def support_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered 28-day support points."""
    return sr.support_dips(_hours(spark, data_dir), sr.SCAN_DAYS)


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds with unfiltered 28-day peaks and dips."""
    return sr.support_resistance(_hours(spark, data_dir), sr.SCAN_DAYS)


def filtered_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.resistance_peaks(_hours(spark, data_dir), sr.SCAN_DAYS, **sr.SCAN_SELECTION)


def filtered_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.support_dips(_hours(spark, data_dir), sr.SCAN_DAYS, **sr.SCAN_SELECTION)


def support_resistance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.support_resistance_scan(_hours(spark, data_dir))


def peaks_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered 28-day support and resistance on hourly bars resampled from minutes."""
    hourly = bar_ops.resample_ohlcv(_minutes(spark, data_dir), 60)
    return sr.support_resistance_scan(hourly)


# --- raw ingest ----------------------------------------------------------------


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _listing(spark, data_dir),
        read_table(spark, data_dir, "file_lines"),
        read_table(spark, data_dir, "sheet_rows"),
    )


def raw_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.raw_manifest(_listing(spark, data_dir))


def route_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.route_instruments(_listing(spark, data_dir))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.rejected_files(_listing(spark, data_dir))


def key_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.key_from_path(_listing(spark, data_dir))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.ingest_workbooks(_listing(spark, data_dir), read_table(spark, data_dir, "sheet_rows"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.scan_csv(_listing(spark, data_dir), read_table(spark, data_dir, "file_lines"))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.header_check(_listing(spark, data_dir), read_table(spark, data_dir, "file_lines"))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_bars(*_raw(spark, data_dir))


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rows of routed files as headed CSV under a new silver folder and return the lines of these files."""
    silver = workspace.job_folder(spark, "land_raw_files")
    listing, lines, rows = _raw(spark, data_dir)
    manifest.rejected_files(listing).write.parquet(f"{silver}/rejected_files")
    headed_csv.write_headed_csv(cleaning.routed_raw_rows(listing, lines, rows), f"{silver}/landed")
    return landing.land_raw_files(listing, lines, rows)


def clean_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw drop, then clean the landed files into Parquet."""
    root = workspace.job_folder(spark, "clean_to_gold")
    listing, lines, rows = _raw(spark, data_dir)
    headed_csv.write_headed_csv(cleaning.routed_raw_rows(listing, lines, rows), f"{root}/silver/landed")
    return gold.clean_to_gold(spark, f"{root}/silver/landed", f"{root}/gold")


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.job_folder(spark, "bronze_to_gold")
    return gold.bronze_to_gold(spark, *_raw(spark, data_dir), f"{root}/silver", f"{root}/gold")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.job_folder(spark, "gold_refresh")
    return gold.gold_refresh(spark, *_raw(spark, data_dir), f"{root}/silver", f"{root}/gold")


def raw_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.job_folder(spark, "raw_to_features")
    return gold.raw_to_features(spark, *_raw(spark, data_dir), f"{root}/silver", f"{root}/gold")


# --- gold layer from cleaned minute bars -----------------------------------------


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute bars partitioned by instrument and read them back."""
    target = workspace.job_folder(spark, "parquet_roundtrip")
    return parquet.roundtrip(spark, _minutes(spark, data_dir), target)


def write_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = workspace.job_folder(spark, "write_resolutions")
    return gold.write_resolutions(spark, _minutes(spark, data_dir), root)


# --- analyses -------------------------------------------------------------------


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration analysis over minute bars, written under a new folder."""
    root = workspace.job_folder(spark, "exploration_run")
    return exploration.exploration_run(spark, _minutes(spark, data_dir), root)


def ohlcv_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OHLCV stage at 15 minutes, saved, loaded in a new session and applied."""
    root = workspace.job_folder(spark, "ohlcv_stage")
    return exploration.ohlcv_stage_roundtrip(
        spark, table_path(data_dir, "minute_bars"), f"{root}/stage", 15
    )


# --- data quality ---------------------------------------------------------------


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and missing bars per resolution and instrument of the minute feed."""
    return quality.bar_coverage(_minutes(spark, data_dir))


def conflicting_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument minutes stored with different values."""
    return quality.conflicting_minutes(_minutes(spark, data_dir))


# --- shapes of peaks ----------------------------------------------------------


def peak_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and crossings at half prominence of every 28-day resistance peak."""
    return peak_shapes.peak_widths(_hours(spark, data_dir))


def selected_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day resistance peaks that are high, sharp, wide and a day of bars apart."""
    return peak_shapes.selected_peaks(_hours(spark, data_dir))


def latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support and resistance levels of each instrument's latest 28 days."""
    return peak_shapes.latest_levels(_hours(spark, data_dir))


# --- models and studies ---------------------------------------------------------


def forecast_next_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next hourly closes from 2021 on; ``errors`` beside them compares with the last close."""
    root = workspace.job_folder(spark, "forecast_next_close")
    found = forecast.forecast_next_close(indicators.feature_table(_hours(spark, data_dir), ordered=False))
    parquet.write_partitioned(found, f"{root}/forecast")
    written = parquet.scan_partitioned(spark, f"{root}/forecast", found.schema)
    forecast.forecast_errors(written).write.parquet(f"{root}/errors")
    return written


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute bars with the features of every resolution at their time and the close to learn."""
    return models.model_table(multi_resolution_features(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the 3-day trend rule on hourly bars; ``summary`` compares them with holding throughout."""
    root = workspace.job_folder(spark, "trend_backtest")
    hourly = hourly_sma_from_minutes(spark, data_dir).checkpoint()
    trades = trend.trend_trades(hourly)
    trend.compare_with_holding(trades, hourly).write.parquet(f"{root}/summary")
    return trades


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly correlation of the hourly returns of every two instruments."""
    return comovement.pair_correlations(_hours(spark, data_dir))


def reconciled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per instrument and minute from overlapping raw files; ``unusable_rows`` lists the others."""
    root = workspace.job_folder(spark, "reconciled_bars")
    listing, lines, rows = _raw(spark, data_dir)
    # kept, as both results need all rows, and binding and typing them takes longest
    reconcile.typed_rows(cleaning.routed_raw_rows(listing, lines, rows)).write.parquet(f"{root}/typed_rows")
    typed = spark.read.parquet(f"{root}/typed_rows")
    typed.where(~reconcile.is_usable()).write.parquet(f"{root}/unusable_rows")
    found = reconcile.reconciled_bars(typed, listing)
    parquet.write_partitioned(found, f"{root}/bars")
    return parquet.scan_partitioned(spark, f"{root}/bars", found.schema)
