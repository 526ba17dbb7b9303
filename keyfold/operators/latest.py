"""Tables kept from changelogs: the latest value per key.

A changelog is a stream of (key, value) facts; the table holds, per key, the
value with the greatest arrival order.  A null value deletes the key; the
delete is applied *after* choosing the latest row, so an older non-null value
never resurfaces.  ``max_by`` is a partial aggregate, so a hot key is merged
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, columns: Sequence[str], order: Column | str = "seq",
                  deleted_when_null: str | None = None) -> DataFrame:
    """One row per non-null ``key`` with ``columns`` of its latest row.

    If ``deleted_when_null`` names a column and that column is null on the
    latest row, the key is dropped.
    """
    order = F.col(order) if isinstance(order, str) else order
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_latest"))
              .select(key, "_latest.*"))
    if deleted_when_null:
        latest = latest.where(F.col(deleted_when_null).isNotNull())
    return latest


def changelog_per_interval(df: DataFrame, key: str, time_col: str, interval: str,
                           columns: Sequence[str], order: str = "seq") -> DataFrame:
    """What a table emits when updates are flushed once per interval: per key
    and interval ``[start, start + length)`` (aligned to the epoch), only the
    latest update survives.  Deletes (null values) are emitted as such."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key, F.window(time_col, interval).alias("_w"))
            .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_latest"))
            .select(key, F.col("_w.start").alias("interval_start"), "_latest.*"))
