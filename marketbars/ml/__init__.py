"""Spark ML pipeline stages over bar tables."""

from marketbars.ml.ohlcv_stage import OHLCVTransformer

__all__ = ["OHLCVTransformer"]
