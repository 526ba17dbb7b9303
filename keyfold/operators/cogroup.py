"""Co-grouping of two keyed feeds on a periodic flush.

Both feeds are buffered per key and, at each tick (a multiple of the period
since the epoch), every key with anything buffered is emitted with one list
per feed, each in arrival order, and its buffers are cleared.  In batch this
is a tagged union grouped by (key, tick); each group holds one period of one
key, so its lists are bounded by the period, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tick_after(time: Column | str, period_seconds: float) -> Column:
    """The first multiple of the period strictly after ``time``: the tick that
    emits a row arriving at ``time`` (tick T covers ``[T - p, T)``)."""
    time = F.col(time) if isinstance(time, str) else time
    p = int(round(period_seconds * 1_000_000))
    return F.timestamp_micros((F.floor(F.unix_micros(time) / F.lit(p)) + 1) * F.lit(p))


def cogroup_by_tick(left: DataFrame, right: DataFrame, key: str, time: str, period_seconds: float,
                    left_fields: Sequence[str], right_fields: Sequence[str], order: str = "seq",
                    left_out: str = "left", right_out: str = "right",
                    tick: str = "emit_ts") -> DataFrame:
    """One row per (key, tick) with at least one row: ``left_out`` and
    ``right_out`` are arrays of structs of the given fields (``order`` first),
    sorted by ``order``.  Rows with a null key or time are skipped."""
    def tagged(df: DataFrame, side: int, fields: Sequence[str]) -> DataFrame:
        return (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
                .select(F.col(key), tick_after(time, period_seconds).alias(tick),
                        F.lit(side).alias("_cg_side"),
                        F.struct(*[F.col(f) for f in [order, *fields]]).alias(f"_cg_{side}")))

    both = tagged(left, 0, left_fields).unionByName(tagged(right, 1, right_fields),
                                                    allowMissingColumns=True)
    return (both.groupBy(key, tick)
            .agg(F.sort_array(F.collect_list("_cg_0")).alias(left_out),
                 F.sort_array(F.collect_list("_cg_1")).alias(right_out)))
