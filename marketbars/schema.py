"""Column names and table schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

TIME = "time"
OPEN = "open"
HIGH = "high"
LOW = "low"
CLOSE = "close"
VOLUME = "volume"
CURRENCY_PAIR = "currency_pair"

PRICE_COLUMNS = (OPEN, HIGH, LOW, CLOSE)
BAR_COLUMNS = (TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, CURRENCY_PAIR)

# Header names of raw price files, in their standard order.
RAW_FIELDS = ("Time", "Open", "High", "Low", "Close", "Volume")
STANDARD_HEADER = ",".join(RAW_FIELDS)

# Instruments recognised in raw file names, in matching priority order.
DEFAULT_INSTRUMENTS = ("EURUSD", "USDJPY", "AUDUSD", "GBPUSD", "USDCAD")

# Landed files hold raw text; workbooks keep only their first sheet.
RAW_EXTENSIONS = ("csv", "xlsx")


def _bar_schema(volume_type: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField(TIME, T.TimestampType())]
        + [T.StructField(c, T.FloatType()) for c in PRICE_COLUMNS]
        + [
            T.StructField(VOLUME, volume_type),
            T.StructField(CURRENCY_PAIR, T.StringType()),
        ]
    )


# Cleaned one-minute bars: 32-bit prices and volume.
CLEAN_BAR_SCHEMA = _bar_schema(T.FloatType())
# Resampled bars: summing widens volume to double, prices stay 32-bit.
BAR_SCHEMA = _bar_schema(T.DoubleType())

RAW_ROW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)
