"""The trailing-frame OHLCV aggregation as a Spark ML ``Transformer``.

The stage has one integer parameter, ``resolution_in_minutes``; transforming
a bar table gives ``marketbars.operators.bars.rolling_ohlcv`` for that
resolution. It saves and loads with the standard ML persistence, so it can
sit in a ``Pipeline`` that is written and read back in another session.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from marketbars.functions.time import MIN_RESOLUTION_MINUTES, check_resolution
from marketbars.operators.bars import rolling_ohlcv


class OHLCVTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Rolling OHLCV over ``[t - resolution, t]`` for every row of its instrument."""

    resolution_in_minutes = Param(
        Params._dummy(),
        "resolution_in_minutes",
        f"length of the trailing frame in minutes, at least {MIN_RESOLUTION_MINUTES}",
        typeConverter=TypeConverters.toInt,
    )

    @keyword_only
    def __init__(self, *, resolution_in_minutes: int = MIN_RESOLUTION_MINUTES) -> None:
        super().__init__()
        self._setDefault(resolution_in_minutes=MIN_RESOLUTION_MINUTES)
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, resolution_in_minutes: int = MIN_RESOLUTION_MINUTES) -> "OHLCVTransformer":
        kwargs = self._input_kwargs
        if "resolution_in_minutes" in kwargs:
            check_resolution(kwargs["resolution_in_minutes"])
        return self._set(**kwargs)

    def setResolutionInMinutes(self, value: int) -> "OHLCVTransformer":
        return self.setParams(resolution_in_minutes=value)

    def getResolutionInMinutes(self) -> int:
        return self.getOrDefault(self.resolution_in_minutes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return rolling_ohlcv(dataset, check_resolution(self.getResolutionInMinutes()))
