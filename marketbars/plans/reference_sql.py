"""DuckDB statements that state what some jobs return, for testing them.

Each ``sql/<name>.sql`` file computes one result over the project's tables,
registered as views under their table names. A few are templates whose
``{bars}`` or ``{features}`` placeholder takes another statement as a
subquery, so that composite jobs are stated from their parts.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def statement(name: str, **parts: str) -> str:
    """The statement in ``sql/<name>.sql`` with placeholders filled by ``parts``."""
    text = (_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    for key, value in parts.items():
        body = body.replace("{" + key + "}", f"({value})")
    return body.strip()


MINUTES = "SELECT * FROM minute_bars"


def resampled(r: int, minutes: str = MINUTES) -> str:
    return statement(f"minute_bars_resampled_{r}min", minutes=minutes)


def resolutions_together(minutes: str = MINUTES) -> str:
    return statement(
        "resolutions_together",
        **{f"r{r}": resampled(r, minutes) for r in (15, 30, 60, 1440)},
    )


def cleaned_rows() -> str:
    routed = statement("raw_files_routed")
    lines = statement("csv_lines_bound", headers=statement("csv_file_headers"))
    return statement(
        "routed_rows_typed", lines=lines, books=statement("workbook_rows_named"), routed=routed
    )


def by_job() -> dict[str, str]:
    """Reference statements keyed by the job they state."""
    routed = statement("raw_files_routed")
    headers = statement("csv_file_headers")
    cleaned = cleaned_rows()
    hourly_features = statement("hourly_bars_forecast_features")
    peaks = statement("hourly_bars_28day_peaks")
    scan = statement("bars_28day_scan", bars="SELECT * FROM hourly_bars")
    return {
        "raw_manifest": statement("raw_files_manifest"),
        "route_instruments": routed,
        "rejected_files": statement("raw_files_rejected", routed=routed),
        "key_from_path": statement("raw_files_parent_key"),
        "header_check": statement("csv_headers_nonstandard", headers=headers),
        "scan_csv": statement("csv_lines_bound", headers=headers),
        "ingest_workbooks": statement("workbook_rows_named"),
        "clean_bars": cleaned,
        "land_raw_files": statement(
            "landed_lines", routed=routed, books=statement("workbook_rows_named")
        ),
        "clean_to_gold": cleaned,
        "bronze_to_gold": cleaned,
        "stream_land_and_clean": cleaned,
        "parquet_roundtrip": MINUTES,
        "scan_partitioned": "SELECT * FROM hourly_bars",
        "grid_filter": statement("minute_bars_on_15min_grid"),
        "rolling_ohlcv": statement("minute_bars_trailing_15min_ohlcv", minutes=MINUTES),
        "ohlcv_stage": statement("minute_bars_trailing_15min_ohlcv", minutes=MINUTES),
        "resample_ohlcv": resampled(15),
        "stream_resample": resampled(15),
        "write_resolutions": resolutions_together(),
        "upsert_resolutions": resolutions_together(),
        "gold_refresh": resolutions_together(cleaned),
        "lookback_frame": statement("hourly_bars_3day_frames"),
        "sma": statement("hourly_bars_sma_3day"),
        "ema": statement("hourly_bars_ema_3day"),
        "volatility": statement("hourly_bars_volatility_3day"),
        "forecast_features": hourly_features,
        "stream_features": hourly_features,
        "series_preview": statement("hourly_bars_series_preview", features=hourly_features),
        "hourly_sma_from_minutes": statement("minute_bars_hourly_sma_3day"),
        "features_from_minutes": statement("bars_forecast_features", bars=resampled(60)),
        "raw_to_features": statement("bars_forecast_features", bars=resampled(60, cleaned)),
        "time_cutoff": statement("hourly_bars_after_2021"),
        "high_low_swing": statement("hourly_bars_high_low_swing"),
        "open_close_ratio": statement("daily_bars_open_close_ratio"),
        "top_swings": statement("hourly_bars_top_swings", bars="SELECT * FROM hourly_bars"),
        "rank_open_close": statement(
            "daily_bars_open_close_ranking", bars="SELECT * FROM daily_bars"
        ),
        "daily_ranking_from_minutes": statement(
            "daily_bars_open_close_ranking", bars=resampled(1440)
        ),
        "swings_from_minutes": statement("hourly_bars_top_swings", bars=resampled(60)),
        "body_bounds": statement("hourly_bars_body_bounds"),
        "support_resistance": peaks,
        "resistance_peaks": f"SELECT * EXCLUDE (upper_bound, lower_bound, dip_indices) FROM ({peaks})",
        "support_dips": f"SELECT * EXCLUDE (upper_bound, lower_bound, peak_indices) FROM ({peaks})",
        "support_resistance_scan": scan,
        "filtered_peaks": f"SELECT * EXCLUDE (upper_bound, lower_bound, dip_indices) FROM ({scan})",
        "filtered_dips": f"SELECT * EXCLUDE (upper_bound, lower_bound, peak_indices) FROM ({scan})",
        "peaks_from_minutes": statement("bars_28day_scan", bars=resampled(60)),
        "model_table": statement(
            "bars_model_table",
            **{f"f{r}": statement("bars_forecast_features", bars=resampled(r)) for r in (15, 30, 60, 1440)},
        ),
        "trend_backtest": statement("hourly_bars_trend_trades", bars=statement("minute_bars_hourly_sma_3day")),
        "pair_correlations": statement("hourly_bars_pair_correlations"),
        "reconciled_bars": statement("minute_bars_reconciled", cleaned=cleaned),
        "bar_coverage": statement("minute_bars_bar_coverage"),
        "conflicting_minutes": statement("minute_bars_conflicting_minutes"),
    }
