"""Cleaning raw lines and workbook rows as they arrive, exactly once.

Raw text lines (``file_id, line_no, line``) and workbook rows (``file_id,
sheet_no, sheet_name, row_no, cells``) arrive as streams in any order and
batch size; the file listing is static. A file's rows are bound by its own
header (line 1, or row 1 of sheet 1), which may arrive after some of its data
rows: those rows are held in the input store until it does. Every data row is
emitted once, in the batch where both it and its header are present, i.e.
``max(row batch, header batch)``, and written with its batch id so a replayed
batch replaces its own output. The store is bucketed by file so each batch
reads only the buckets of the files it touches.

A text file may lack line 1: its header is then the lowest line it has, which
is known only when no more lines can come. ``held_files`` reports such files,
and ``release_held_files`` cleans them once the input is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.schema import CLEAN_BAR_SCHEMA, CURRENCY_PAIR, DEFAULT_INSTRUMENTS
from marketbars.sources.cleaning import type_raw_rows
from marketbars.sources.csv_lines import bind_lines
from marketbars.sources.manifest import landable_files
from marketbars.sources.workbooks import ingest_workbooks
from marketbars.streaming import slabs

BUCKET = "file_bucket"
BUCKETS = 64
#: Bucket of all files' headers.
HEADERS = -1
#: Batch number of files cleaned after the end of the stream.
RELEASED = -1

RAW_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

STORE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType()), T.StructField(slabs.BATCH, T.LongType())])


def raw_lines_as_rows(lines: DataFrame) -> DataFrame:
    """Text lines in the common raw-row shape."""
    return lines.select(
        "file_id",
        F.lit("line").alias("kind"),
        F.lit(None).cast("int").alias("sheet_no"),
        F.lit(None).cast("string").alias("sheet_name"),
        F.col("line_no").alias("row_no"),
        "line",
        F.lit(None).cast("array<string>").alias("cells"),
    )


def sheet_rows_as_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows in the common raw-row shape."""
    return rows.select(
        "file_id",
        F.lit("cells").alias("kind"),
        "sheet_no",
        "sheet_name",
        "row_no",
        F.lit(None).cast("string").alias("line"),
        "cells",
    )


def _is_header() -> F.Column:
    header = (F.col("row_no") == 1) & (
        (F.col("kind") == "line") | (F.col("sheet_no") == 1)
    )
    return F.coalesce(header, F.lit(False))


def _lines(rows: DataFrame) -> DataFrame:
    return rows.where("kind = 'line'").select("file_id", F.col("row_no").alias("line_no"), "line")


def _append_cleaned(
    rows: DataFrame, headers: DataFrame, listing: DataFrame, routed: DataFrame, output: str, batch_id: int
) -> None:
    """Bind raw data rows by the headers of their files, type them and write them as one batch of ``output``."""
    cells = rows.unionByName(headers).where("kind = 'cells'").select("file_id", "sheet_no", "sheet_name", "row_no", "cells")
    csv_files = routed.where(F.col("extension") == "csv").select("file_id", CURRENCY_PAIR)
    books = routed.where(F.col("extension") == "xlsx").select("file_id", CURRENCY_PAIR)
    csv_rows = bind_lines(_lines(rows), (CURRENCY_PAIR,), csv_files, _lines(headers))
    book_rows = (
        ingest_workbooks(listing, cells)
        .join(books, "file_id")
        .withColumnRenamed("row_no", "line_no")
    )
    slabs.append_batch(type_raw_rows(csv_rows.unionByName(book_rows)), output, batch_id, (CURRENCY_PAIR,))


def held_files(spark: SparkSession, store: str) -> DataFrame:
    """``file_id, first_line, n_lines`` of text files whose line 1 has not arrived."""
    lines = spark.read.parquet(store).where("kind = 'line'")
    files = lines.groupBy("file_id").agg(F.min("row_no").alias("first_line"), F.count("*").alias("n_lines"))
    return files.where("first_line > 1")


def release_held_files(
    spark: SparkSession,
    listing: DataFrame,
    store: str,
    output: str,
    instruments: Sequence[str] = DEFAULT_INSTRUMENTS,
) -> None:
    """Clean the text files that lack line 1, each bound by its lowest line.

    Call it when the stream has stopped and no more rows will come. A repeated
    call replaces what the last one wrote.
    """
    held = held_files(spark, store).select("file_id")
    rows = spark.read.parquet(store).where("kind = 'line'").join(held, "file_id", "left_semi")
    _append_cleaned(rows, rows, listing, landable_files(listing, instruments), output, RELEASED)


def start_clean_stream(
    raw_rows: DataFrame,
    listing: DataFrame,
    store: str,
    output: str,
    checkpoint: str,
    instruments: Sequence[str] = DEFAULT_INSTRUMENTS,
    available_now: bool = False,
):
    """Start appending cleaned bars of the streaming ``raw_rows`` to ``output``.

    ``raw_rows`` has the common raw-row shape (see ``raw_lines_as_rows`` and
    ``sheet_rows_as_rows``); ``listing`` is the raw drop's file listing.
    """
    routed = landable_files(listing, instruments)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RAW_SCHEMA.fieldNames())
        data = rows.where(~_is_header())
        slabs.append_batch(rows.where(_is_header()).withColumn(BUCKET, F.lit(HEADERS)), store, batch_id, (BUCKET,))
        stored = spark.read.schema(STORE_SCHEMA).parquet(store)
        headers = stored.where((F.col(BUCKET) == HEADERS) & (F.col(slabs.BATCH) <= int(batch_id)))
        known = headers.groupBy("file_id", "kind").agg(F.min(slabs.BATCH).alias("_since"))
        bucket = F.pmod(F.xxhash64("file_id"), F.lit(BUCKETS)).cast("int")
        slabs.append_batch(data.join(known, ["file_id", "kind"], "left_anti").withColumn(BUCKET, bucket), store, batch_id, (BUCKET,))
        new = known.where(F.col("_since") == int(batch_id))
        held = stored.where((F.col(slabs.BATCH) < int(batch_id)) & F.col(BUCKET).isin(*slabs.touched(new, F.array(bucket))))
        due = data.join(known, ["file_id", "kind"], "left_semi").unionByName(
            held.join(new, ["file_id", "kind"], "left_semi").select(*rows.columns)
        )
        _append_cleaned(due, headers.select(*rows.columns), listing, routed, output, batch_id)

    return slabs.start(raw_rows, handle, checkpoint, available_now, "clean_raw_rows")


def read_stream_cleaned(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*CLEAN_BAR_SCHEMA.fieldNames())
