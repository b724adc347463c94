"""Locating and loading call recordings from the storage listing."""

from __future__ import annotations

from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import file_name_of

KEY = "audio_filename"


def best_copies(listing: DataFrame) -> DataFrame:
    """Per file name: copy counts and the non-empty copy with the latest
    modification time (ties: smallest path) as ``_best``."""
    named = listing.select(file_name_of().alias("_name"), "path", "length",
                           "modificationTime")
    nonempty = F.col("length") > 0
    order = F.struct((-F.unix_micros(F.col("modificationTime")
                                     .cast("timestamp"))).alias("t"),
                     F.col("path").alias("p"))
    return named.groupBy("_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(nonempty).alias("_nonempty"),
        F.min_by(F.when(nonempty, F.struct("path", "length",
                                           "modificationTime")),
                 F.when(nonempty, order)).alias("_best"))


def recording_paths(listing: DataFrame, calls: DataFrame) -> DataFrame:
    """The storage path to read for each call, NULL when it has none."""
    best = best_copies(listing).select(F.col("_name").alias(KEY),
                                       F.col("_best.path").alias("path"))
    return calls.select(KEY).join(best, KEY, "left")


def listed_recordings(listing: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A loader: calls -> (audio_filename, path) of those that have a file.

    No file is read yet: tasks open the path with :func:`open_recording` and
    read only the stretches they need.
    """
    def load(calls: DataFrame) -> DataFrame:
        return recording_paths(listing, calls).where(
            F.col("path").isNotNull())

    return load


# Hadoop's names of storage schemes that PyArrow knows by another name.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_recording(row: dict) -> BinaryIO:
    """Open the file at a recording row's ``path`` for reading at any place.

    Local paths and those of the file systems that PyArrow supports work;
    for other storage, pass the jobs a function of your own.
    """
    path = row["path"]
    scheme, found, rest = path.partition(":")
    if not found or "/" in scheme or scheme == "file":
        local = rest if scheme == "file" and found else path
        return open("/" + local.lstrip("/") if local.startswith("/")
                    else local, "rb")
    host, _, name = rest.removeprefix("//").partition("/")
    system, root = fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{host}/")
    return system.open_input_file(f"{root.rstrip('/')}/{name}")
