"""Streaming file sources over landed tables.

Landed data arrives as new Parquet files; the file source picks them up in
modification-time order (landing order), with a declared schema and an
optional per-trigger cap so one micro-batch never exceeds a bounded size.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.plans.storage import _fs
from tickvault.session import pin_session


def _exact_glob(path: str) -> str:
    """A glob matching exactly one file path (the file source lists folders or
    globs, not single files)."""
    head, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, f"{name[:-1]}[{name[-1]}]")


def landed_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Read a landed Parquet table (a folder of files, or one file) as a stream."""
    pin_session(spark)
    fs, hpath = _fs(spark, path)
    source = _exact_glob(path) if fs.exists(hpath) and fs.isFile(hpath) else path
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:  # Spark takes one of the two limits
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def trade_frame_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: str | None = None) -> DataFrame:
    """Landed tick-feed frames (one frame text per row) as an unbounded stream."""
    return landed_stream(spark, path, schemas.TRADE_FRAMES, max_files_per_trigger,
                         max_bytes_per_trigger)
