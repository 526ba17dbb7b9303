"""Session aggregates: per key, runs of events separated by more than a gap.

Spark's ``session_window`` puts all of a key's rows into one task.  Instead,
rows are first cut into time buckets of one gap's width: two rows of a bucket
are less than a gap apart, so they always share a session.  Each (key, bucket)
is reduced to a partial summary (first and last time plus decomposable
aggregates) with map-side combine, so a hot key is pre-aggregated before any
shuffle.  Sessions are then found over the summaries alone: a bucket starts a
session when its first time is more than a gap after the previous bucket's
last time.  The per-key window runs over at most ``span / gap`` summaries.

A late row is simply another row, so it merges neighbouring sessions exactly
as the definition requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How a partial aggregate is merged across buckets.
MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def session_aggregate(df: DataFrame, keys: Sequence[str], time: Column | str, gap_seconds: float,
                      partials: Sequence[tuple[str, Column, str]],
                      start: str = "session_start", end: str = "session_end") -> DataFrame:
    """One row per session of each key.

    ``partials`` lists ``(name, aggregate expression, merge)`` where merge is
    ``sum``, ``min`` or ``max``: e.g. ``("trade_count", F.count("*"), "sum")``.
    A gap longer than ``gap_seconds`` starts a new session; exactly the gap
    does not.  Rows with a null time are ignored.  Null key values form groups
    of their own.
    """
    keys = list(keys)
    time = F.col(time) if isinstance(time, str) else time
    gap_us = int(round(gap_seconds * 1_000_000))
    rows = df.withColumn("_ss_t", time).where(F.col("_ss_t").isNotNull())
    rows = rows.withColumn("_ss_b", F.floor(F.unix_micros("_ss_t") / F.lit(gap_us)).cast("long"))
    buckets = rows.groupBy(*keys, "_ss_b").agg(
        F.min("_ss_t").alias("_ss_first"), F.max("_ss_t").alias("_ss_last"),
        *[agg.alias(name) for name, agg, _ in partials])
    w = Window.partitionBy(*keys).orderBy("_ss_b")
    prev_last = F.lag("_ss_last").over(w)
    starts = F.when(prev_last.isNull()
                    | ((F.unix_micros("_ss_first") - F.unix_micros(prev_last)) > F.lit(gap_us)), 1
                    ).otherwise(0)
    numbered = buckets.withColumn("_ss_new", starts).withColumn(
        "_ss_id", F.sum("_ss_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "_ss_id")
            .agg(F.min("_ss_first").alias(start), F.max("_ss_last").alias(end),
                 *[MERGE[merge](name).alias(name) for name, _, merge in partials])
            .drop("_ss_id"))
