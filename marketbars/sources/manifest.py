"""The raw drop folder's listing: names, routing to instruments, rejects, keys.

A listing has one row per entry with ``file_id``, ``path`` (``/``-separated,
below the raw root), ``is_dir``, ``size_bytes`` and ``modified_at``. Files at
every depth count; folders never do. ``list_raw_files`` builds such a listing
from a real folder tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.schema import CURRENCY_PAIR, DEFAULT_INSTRUMENTS, RAW_EXTENSIONS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
PARTITION_PREFIX = f"{CURRENCY_PAIR}="


def base_name(path: Column | str = "path") -> Column:
    """Text after the last ``/``, or the whole path without one."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def stem(name: Column) -> Column:
    """Text before the first ``.``; the whole name without one."""
    return F.substring_index(name, ".", 1)


def extension(name: Column) -> Column:
    """Text after the last ``.``, case kept; the whole name without one."""
    return F.substring_index(name, ".", -1)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(text, _UPPER, _LOWER)


def files_only(listing: DataFrame) -> DataFrame:
    return listing.where(~F.col("is_dir"))


def raw_manifest(listing: DataFrame) -> DataFrame:
    """Every file with its base name, stem, extension and depth (root level is 1)."""
    name = base_name("path")
    return files_only(listing).select(
        "file_id",
        "path",
        name.alias("file_name"),
        stem(name).alias("stem"),
        extension(name).alias("extension"),
        F.size(F.split("path", "/")).cast("int").alias("depth"),
        "size_bytes",
    )


def instrument_of(name: Column, instruments: Sequence[str] = DEFAULT_INSTRUMENTS) -> Column:
    """First instrument, in list order, whose code occurs in the name, ignoring case."""
    lowered = ascii_lower(name)
    return F.coalesce(
        *[F.when(lowered.contains(code.lower()), F.lit(code)) for code in instruments],
        F.lit(None).cast("string"),
    )


def route_instruments(
    listing: DataFrame, instruments: Sequence[str] = DEFAULT_INSTRUMENTS
) -> DataFrame:
    """Files whose base name names an instrument; folder names never count."""
    name = base_name("path")
    return (
        files_only(listing)
        .select(
            "file_id",
            "path",
            extension(name).alias("extension"),
            instrument_of(name, instruments).alias(CURRENCY_PAIR),
        )
        .where(F.col(CURRENCY_PAIR).isNotNull())
    )


def rejected_files(
    listing: DataFrame,
    instruments: Sequence[str] = DEFAULT_INSTRUMENTS,
    accepted: Sequence[str] = RAW_EXTENSIONS,
) -> DataFrame:
    """Routed files whose extension is not exactly one of ``accepted`` (case-sensitive)."""
    routed = route_instruments(listing, instruments)
    return routed.where(~F.col("extension").isin(*accepted))


def landable_files(
    listing: DataFrame,
    instruments: Sequence[str] = DEFAULT_INSTRUMENTS,
    accepted: Sequence[str] = RAW_EXTENSIONS,
) -> DataFrame:
    """Routed files that can be landed: ``file_id, extension, currency_pair``."""
    routed = route_instruments(listing, instruments)
    return routed.where(F.col("extension").isin(*accepted)).select(
        "file_id", "extension", CURRENCY_PAIR
    )


def parent_key(path: Column) -> Column:
    """The folder just above the base name, without a ``currency_pair=`` prefix."""
    parts = F.split(path, "/")
    parent = F.when(F.size(parts) > 1, F.element_at(parts, -2))
    return F.when(
        parent.startswith(PARTITION_PREFIX),
        parent.substr(F.lit(len(PARTITION_PREFIX) + 1), F.length(parent)),
    ).otherwise(parent)


def key_from_path(listing: DataFrame) -> DataFrame:
    """Each file's instrument key taken from its parent folder name."""
    return files_only(listing).select("file_id", parent_key(F.col("path")).alias("parent"))


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of every file below ``root``, read without opening the files.

    Only file metadata is selected, so the binary-file source does not read
    contents. ``file_id`` is a hash of the relative path; folders are not
    listed by this source, so ``is_dir`` is always false.
    """
    prefix = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    full = F.col("path")
    start = F.locate(prefix.split(":", 1)[-1], full) + F.lit(len(prefix.split(":", 1)[-1]))
    relative = full.substr(start, F.length(full))
    return files.select(
        F.xxhash64(relative).alias("file_id"),
        relative.alias("path"),
        F.lit(False).alias("is_dir"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
