"""Joins of keyed feeds: interval, as-of and lookup joins.

* ``interval_join`` pairs rows of two feeds with equal keys whose times lie
  within a bound.  A plain equi-join on the key would compare every pair of a
  key's rows; adding a time bucket of the bound's width to the key (the right
  side copied into the neighbouring buckets) keeps the work per join key to
  the rows of three buckets, and lets AQE split a skewed key.
* ``asof_join`` gives each left row the right row of its key that was current
  at the left row's time.  The right rows become validity intervals, cut at
  time-bucket edges, and the left rows are equi-joined to them on (key,
  bucket) with a range condition: no window runs over the left side, and a
  skewed (key, bucket) can be split by AQE.
* ``lookup_join`` adds columns from a lookup table.  The table is broadcast
  only after its row count is checked against a bound; beyond the bound a
  shuffle join is planned instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookup tables up to this many rows are copied whole to every executor.
MAX_BROADCAST_ROWS = 2_000_000
# End of the last interval of each key in an as-of join: valid for ever.
OPEN_END = (1 << 63) - 1


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within_seconds: float,
                  stream_how: str = "inner") -> DataFrame:
    """Inner join: every pair with ``left_key == right_key`` and
    ``|right_time - left_time| <= within_seconds`` (both bounds included).

    Column names of the two sides must not collide.  Null keys or times never
    pair.  On streaming inputs the time bound is stated as a range so that
    Spark can expire state once both watermarks have passed; ``stream_how`` may
    then be ``full_outer``, which also emits rows that found no partner by that time.
    """
    lt, rt = F.col(left_time), F.col(right_time)
    l = left.where(F.col(left_key).isNotNull() & lt.isNotNull())
    r = right.where(F.col(right_key).isNotNull() & rt.isNotNull())
    within = F.expr(f"INTERVAL {_micros(within_seconds)} MICROSECONDS")
    if left.isStreaming or right.isStreaming:
        cond = (l[left_key] == r[right_key]) & r[right_time].between(
            l[left_time] - within, l[left_time] + within)
        return l.join(r, cond, stream_how)
    w = F.lit(_micros(within_seconds))
    l = l.withColumn("_ij_b", F.floor(F.unix_micros(lt) / w).cast("long"))
    r = (r.withColumn("_ij_b0", F.floor(F.unix_micros(rt) / w).cast("long"))
         .withColumn("_ij_rb", F.explode(F.array(F.col("_ij_b0") - 1, F.col("_ij_b0"),
                                                 F.col("_ij_b0") + 1))))
    cond = ((l[left_key] == r[right_key]) & (l["_ij_b"] == r["_ij_rb"])
            & (F.abs(F.unix_micros(r[right_time]) - F.unix_micros(l[left_time])) <= w))
    return l.join(r, cond, "inner").drop("_ij_b", "_ij_b0", "_ij_rb")


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: Column | str,
              right_time: str, right_order: str, values: Sequence[str], out: str = "asof",
              bucket_seconds: float = 3600.0) -> DataFrame:
    """Add struct column ``out`` to every left row: the ``values`` of the right
    row with the same ``by`` and the greatest ``(right_time, right_order)``
    such that ``right_time <= left_time``; null if none or if ``by`` is null.

    Only ``by`` is shared between the two frames; the right row's values
    come back inside ``out``, so left columns never clash with them.

    Each right row is valid from its time until the next right row of its
    key.  These validity intervals are built from the right side alone
    (windows per key and time bucket, plus a per-bucket summary to link
    buckets), cut at bucket edges, and equi-joined to the left rows on
    (key, bucket) with a range condition.  No window ever runs over the left
    side, a left row matches at most one interval, and the join is broadcast
    or skew-split by AQE as sizes dictate.  Left times past the right side's
    last bucket share one tail bucket, so the number of pieces depends on the
    right side's time span alone and the left side is never scanned ahead of
    the join.
    """
    lt = F.col(left_time) if isinstance(left_time, str) else left_time
    bw = _micros(bucket_seconds)
    lrows = left.withColumn("_aj_t", F.unix_micros(lt))
    r = (right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(by).alias("_aj_by"), F.unix_micros(right_time).alias("_aj_from"),
                 F.col(right_order).alias("_aj_o"), F.struct(*[F.col(v) for v in values]).alias("_aj_v")))
    # The one eager step reads the right side only (the smaller, slower feed);
    # the left side is planned once and never scanned twice.
    rhi = r.agg(F.max("_aj_from")).first()[0]
    if rhi is None:
        return lrows.withColumn(out, F.lit(None).cast(
            right.select(F.struct(*[F.col(v) for v in values])).schema[0].dataType)).drop("_aj_t")
    # Buckets after the last right row's bucket all fold into ``tail``, which
    # only the open-ended last interval of each key reaches.
    tail = rhi // bw + 1
    r = r.withColumn("_aj_b", F.floor(F.col("_aj_from") / F.lit(bw)).cast("long"))
    # Next right row within the bucket, else the first one of a later bucket.
    within = Window.partitionBy("_aj_by", "_aj_b").orderBy("_aj_from", "_aj_o")
    r = r.withColumn("_aj_next", F.lead("_aj_from").over(within))
    firsts = r.groupBy("_aj_by", "_aj_b").agg(F.min("_aj_from").alias("_aj_first"))
    later = firsts.select(
        "_aj_by", "_aj_b",
        F.lead("_aj_first").over(Window.partitionBy("_aj_by").orderBy("_aj_b")).alias("_aj_later"))
    intervals = (r.join(later, ["_aj_by", "_aj_b"])
                 .select("_aj_by", "_aj_from", "_aj_v",
                         F.coalesce("_aj_next", "_aj_later", F.lit(OPEN_END)).alias("_aj_to"))
                 .where(F.col("_aj_to") > F.col("_aj_from")))
    # Cut every interval at bucket edges, one row per bucket it covers.
    pieces = intervals.withColumn("_aj_b", F.explode(F.sequence(
        F.floor(F.col("_aj_from") / F.lit(bw)).cast("long"),
        F.least(F.floor((F.col("_aj_to") - 1) / F.lit(bw)).cast("long"), F.lit(tail)))))
    lkeyed = lrows.withColumn(
        "_aj_lb", F.least(F.floor(F.col("_aj_t") / F.lit(bw)).cast("long"), F.lit(tail)))
    cond = ((lkeyed[by] == pieces["_aj_by"]) & (lkeyed["_aj_lb"] == pieces["_aj_b"])
            & (pieces["_aj_from"] <= lkeyed["_aj_t"]) & (lkeyed["_aj_t"] < pieces["_aj_to"]))
    joined = lkeyed.join(pieces, cond, "left")
    return (joined.withColumn(out, F.col("_aj_v"))
            .drop("_aj_t", "_aj_lb", "_aj_by", "_aj_b", "_aj_from", "_aj_to", "_aj_v"))


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``lookup`` if it has at most ``max_rows`` rows.

    Nothing is cached, so each call sees the table as it is now.  Beyond the
    bound the hint is left out and Spark plans a shuffle join (AQE may still
    pick a broadcast at run time).
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str,
                columns: Sequence[str], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join ``columns`` of ``lookup`` (unique on ``lookup_key``) onto ``df``.

    No row of ``df`` is dropped or repeated.  Every lookup is counted before
    it is broadcast, small as it may look: no table promises a bound.
    """
    right = lookup.select(F.col(lookup_key).alias("_lk_key"), *columns)
    right = checked_broadcast(right, max_rows)
    return df.join(right, df[left_key] == right["_lk_key"], "left").drop("_lk_key")
