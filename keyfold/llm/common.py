"""Helpers shared by the corpus operations: stored intermediates and word rules."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import shared_folder

# A word: characters other than ASCII white space. `bytes.split()` cuts alike.
WORD = r"[^\x20\x09-\x0D]+"

FILE_ROWS = 1 << 18   # rows of a small stored table that make another file worthwhile

T = TypeVar("T")
_kept: dict = {}   # of this worker process


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, cutting its lineage.

    ``rows``: about how many narrow rows it has, if known. A small table then goes to
    a file per core instead of one per partition, as each file costs time to open
    and, on a mounted file system, processes that set its permissions.
    """
    spark = df.sparkSession
    path = shared_folder(spark, label)
    if rows is not None:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, -(-rows // FILE_ROWS)))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def fold_of(key: Column, folds: int) -> Column:
    """The key's fold for held-out checks: crc32 of its text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def kept_in_worker(key: Hashable, build: Callable[[], T]) -> T:
    """``build()``, kept for the later tasks of this worker process. Only the last key's value is kept."""
    if key not in _kept:
        free_worker()
        _kept[key] = build()
    return _kept[key]


def free_worker() -> None:
    """Give back what earlier tasks left in this worker process, so that two jobs' memory doesn't add up.

    That is the kept value, and memory that is held but no longer used.
    """
    _kept.clear()
    release_unused()


def release_unused() -> None:
    """Return memory that Arrow and the C library hold but no longer use. A worker may wait long for its next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):   # glibc only
        trim(0)
