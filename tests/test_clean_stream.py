"""The stream of cleaned rows against the batch job, on small files made up for the test."""

from __future__ import annotations
from marketbars.streaming import cleaning

HEADER = "Time,Open,High,Low,Close,Volume"
LISTING = [(1, "fx/EURUSD_a.csv", False), (2, "fx/USDJPY_b.csv", False)]
#: The header of file 1 comes after its first data line; file 2 has no lines 1 and 2.
EARLY = [(1, 2, "2021.01.04 00:00,1,2,0.5,1.5,10"), (2, 4, "5,2021.01.04 00:00,6,4,5.5,10")]
LATE = [(1, 1, HEADER), (1, 3, "2021.01.04 00:01,2,3,1,2,n/a"), (2, 3, "Open,Time,High,Low,Close,Volume"), (1, 1, HEADER)]


def test_rows_that_follow_their_header_are_not_stored(spark, scratch_dir):
    listing = spark.createDataFrame(LISTING[:1], "file_id long, path string, is_dir boolean")
    inbox, store, output = (str(scratch_dir / n) for n in ("inbox", "store", "output"))
    row = "2021.01.04 00:0{0},1,2,0.5,1.5,10"
    for numbers in ([2], [1, 3], [4, 5]):
        part = spark.createDataFrame([(1, n, HEADER if n == 1 else row.format(n)) for n in numbers], "file_id long, line_no int, line string")
        cleaning.raw_lines_as_rows(part).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(cleaning.RAW_SCHEMA).parquet(inbox)
        cleaning.start_clean_stream(stream, listing, store, output, str(scratch_dir / "progress"), available_now=True).awaitTermination()
    assert sorted(r.row_no for r in spark.read.parquet(store).collect()) == [1, 2]
    assert sorted(r.time.minute for r in cleaning.read_stream_cleaned(spark, output).collect()) == [2, 3, 4, 5]
