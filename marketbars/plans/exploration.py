"""The exploration analysis, end to end, and the ML stage round trip.

``exploration_run`` writes the four resolutions from minute bars, adds 3-day
SMA, EMA and volatility to the hourly bars, lists the top hourly swings and
ranks the daily bars by open-to-close ratio. Each result is written under
the run's folder; the returned report holds the swing list and the whole
daily ranking, tagged by ``section``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.ml.ohlcv_stage import OHLCVTransformer
from marketbars.operators import indicators, screens
from marketbars.plans import gold
from marketbars.schema import BAR_SCHEMA, CURRENCY_PAIR, TIME
from marketbars.sources.parquet import replace_target, scan_partitioned, write_partitioned

REPORT_COLUMNS = ("section", "rank", CURRENCY_PAIR, TIME, "value")


def exploration_run(spark: SparkSession, minutes: DataFrame, root: str) -> DataFrame:
    """Resolutions, 3-day hourly features, top swings and daily ranking under ``root``."""
    gold_root = f"{root.rstrip('/')}/gold"
    gold.write_resolutions(spark, minutes, gold_root)
    hourly = scan_partitioned(spark, gold.resolution_folder(gold_root, 60), BAR_SCHEMA)
    daily = scan_partitioned(spark, gold.resolution_folder(gold_root, 1440), BAR_SCHEMA)
    features = indicators.add_indicators(hourly, (3,), unique_rows=True)
    write_partitioned(features, f"{root}/analysis/hourly_features_3day")
    swings = screens.top_swings(hourly, 20)
    swings_target, ranking_target = f"{root}/analysis/top_hourly_swings", f"{root}/analysis/daily_open_close_ranking"
    replace_target(spark, swings_target, swings.write.parquet)
    ranking = screens.rank_open_close(daily)
    replace_target(spark, ranking_target, ranking.write.parquet)
    swing_rows = spark.read.parquet(swings_target).select(
        F.lit("top_hourly_swing").alias("section"),
        F.col("rank").cast("long"),
        CURRENCY_PAIR,
        TIME,
        F.col(screens.HIGH_LOW_SWING).alias("value"),
    )
    rank_rows = spark.read.parquet(ranking_target).select(
        F.lit("daily_open_close_ratio").alias("section"),
        "rank",
        CURRENCY_PAIR,
        TIME,
        F.col(screens.OPEN_CLOSE_RATIO).alias("value"),
    )
    return swing_rows.unionByName(rank_rows)


def ohlcv_stage_roundtrip(
    spark: SparkSession, minutes_path: str, stage_path: str, resolution_minutes: int = 15
) -> DataFrame:
    """Save an ``OHLCVTransformer``, load it in a new session and transform with it."""
    OHLCVTransformer(resolution_in_minutes=resolution_minutes).write().overwrite().save(stage_path)
    other = spark.newSession()
    loaded = OHLCVTransformer.load(stage_path)
    if loaded.getResolutionInMinutes() != resolution_minutes:
        raise RuntimeError("the loaded stage lost its resolution")
    return loaded.transform(other.read.parquet(minutes_path))
