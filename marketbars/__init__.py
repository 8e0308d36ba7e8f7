"""marketbars: foreign-exchange price bars on Spark.

The package turns raw price files into typed bar tables, resamples them into
OHLCV bars, adds trailing-window indicators and support/resistance points,
and ranks price swings. Every operator is a ``DataFrame -> DataFrame``
function or a ``Column`` builder, so plans stay declarative and Catalyst
optimises them end to end.
"""

from marketbars import schema

__all__ = ["schema"]
