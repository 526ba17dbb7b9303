"""Per-key computations in arrival order that stay parallel on hot keys.

Running totals, carry-forward of the last valid value and trailing frames
("the last 20 trades") all depend on a key's rows in ``seq`` order.  A plain
``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
so a key holding a third of the table would serialize the whole job.

Here the rows of a hot key (more than ``width`` rows) also get a *sequence
bucket*, by default ``floor(seq / width)``; because ``seq`` is unique, such a
bucket holds at most ``width`` rows, whatever the key.  Windows run per (key,
bucket); what a bucket needs from earlier buckets is a small summary (a sum, a
last value, or the last ``n`` rows), computed from the rows of hot keys alone,
carried forward over the bucket summaries (one row per key and bucket), and
joined back.  Other keys stay whole, and when no key is hot the plan is one
plain window.  All steps are aggregations, windows and equi-joins, so Catalyst
plans them and AQE can coalesce or split them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 22
BUCKET = "_seq_bucket"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hot_keys(df: DataFrame, keys: Sequence[str], width: int = DEFAULT_WIDTH) -> DataFrame | None:
    """The keys with more than ``width`` rows, or None when there are none
    (found by counting rows per key now).  There are at most ``rows / width``
    of them, so their list may be broadcast."""
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sb_rows"))
           .where(F.col("_sb_rows") > F.lit(width)).select(*keys))
    return None if hot.isEmpty() else hot


def with_seq_bucket(df: DataFrame, keys: Sequence[str], hot: DataFrame | None, order: str = "seq",
                    width: int = DEFAULT_WIDTH, split: Column | None = None) -> DataFrame:
    """Add the sequence bucket: ``split`` (by default ``floor(order / width)``)
    for rows of ``hot`` keys, null for all others.  ``split`` must never fall
    as ``order`` rises.  Without ``keys`` the whole table is one hot key."""
    if split is None:
        split = F.floor(F.col(order) / F.lit(width)).cast("long")
    if not keys:
        return df.withColumn(BUCKET, split)
    marked = df.join(F.broadcast(hot.withColumn("_sb_hot", F.lit(True))), on=list(keys), how="left")
    return marked.withColumn(BUCKET, F.when(F.col("_sb_hot"), split)).drop("_sb_hot")


_RUNNING = {"sum": F.sum, "max": F.max, "min": F.min}


def running_total(df: DataFrame, keys: str | Sequence[str], value: Column | str, out: str,
                  order: str = "seq", width: int = DEFAULT_WIDTH, how: str = "sum",
                  empty: object = 0) -> DataFrame:
    """Add ``out``: the ``how`` (sum, max or min) of ``value`` over the key's
    rows with ``order`` up to and including this row, nulls ignored; ``empty``
    when there are none.  Pass ``keys=[]`` for one running value over the
    whole table (still computed bucket by bucket)."""
    keys = _keys(keys)
    agg = _RUNNING[how]
    value = F.col(value) if isinstance(value, str) else value
    hot = hot_keys(df, keys, width) if keys else None
    if keys and hot is None:
        whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.coalesce(agg(value).over(whole), F.lit(empty)))
    b = with_seq_bucket(df, keys, hot, order, width).withColumn("_rt_v", value)
    per_bucket = b.where(F.col(BUCKET).isNotNull()).groupBy(*keys, BUCKET).agg(agg("_rt_v").alias("_rt_b"))
    prior = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, BUCKET, agg("_rt_b").over(prior).alias("_rt_carry"))
    joined = b.join(carry, [*keys, BUCKET], "left")
    within = agg("_rt_v").over(Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0))
    if how == "sum":
        total = F.coalesce(F.col("_rt_carry"), F.lit(0)) + F.coalesce(within, F.lit(0))
    else:
        total = F.coalesce(agg_pair(how, F.col("_rt_carry"), within), F.lit(empty))
    if how == "sum" and empty != 0:
        total = F.when(F.col("_rt_carry").isNull() & within.isNull(), F.lit(empty)).otherwise(total)
    return joined.withColumn(out, total).drop("_rt_v", "_rt_carry", BUCKET)


def agg_pair(how: str, a: Column, b: Column) -> Column:
    """max / min of two values where null means "nothing yet"."""
    pick = F.greatest if how == "max" else F.least
    return pick(a, b)


def carry_forward(df: DataFrame, keys: str | Sequence[str], value: Column | str, valid: Column,
                  out: str, order: str = "seq", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out``: ``value`` where ``valid`` holds, otherwise the value of the
    key's latest earlier row (by ``order``) where it held; null if none."""
    keys = _keys(keys)
    value = F.col(value) if isinstance(value, str) else value
    hot = hot_keys(df, keys, width) if keys else None
    if keys and hot is None:
        whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.last(F.when(valid, value), ignorenulls=True).over(whole))
    b = (with_seq_bucket(df, keys, hot, order, width)
         .withColumn("_cf_v", F.when(valid, value))
         .withColumn("_cf_ok", valid & value.isNotNull()))
    last_in_bucket = b.where(F.col(BUCKET).isNotNull()).groupBy(*keys, BUCKET).agg(
        F.max_by(F.col("_cf_v"), F.when(F.col("_cf_ok"), F.col(order))).alias("_cf_last"))
    prior = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(*keys, BUCKET,
                                  F.last("_cf_last", ignorenulls=True).over(prior).alias("_cf_carry"))
    joined = b.join(carry, [*keys, BUCKET], "left")
    within = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.last(F.when(F.col("_cf_ok"), F.col("_cf_v")), ignorenulls=True).over(within),
                      F.col("_cf_carry"))
    return (joined.withColumn(out, F.when(F.col("_cf_ok"), F.col("_cf_v")).otherwise(prev))
            .drop("_cf_v", "_cf_ok", "_cf_carry", BUCKET))


def with_trailing_rows(df: DataFrame, keys: str | Sequence[str], carry_cols: Sequence[str], n: int,
                       order: str = "seq", width: int = DEFAULT_WIDTH, rn: str = "_row_number",
                       split: Column | None = None) -> tuple[DataFrame, Window]:
    """Prepare ``df`` for windows that look back at most ``n`` rows per key.

    Returns ``(frame, w)``.  ``frame`` holds every row of ``df`` plus, in each
    (key, bucket), up to ``n`` copies of the key's rows just before the bucket
    (flagged ``_halo``; only ``keys``, ``order`` and ``carry_cols`` are set on
    them) and a column ``rn``: the 1-based position of the row among its key's
    rows in ``order``.  ``w`` is ordered by ``order`` and partitioned by key and
    bucket; any frame of ``w`` reaching back at most ``n`` rows sees exactly
    the rows a per-key window would.  Drop the ``_halo`` rows afterwards.
    ``split`` cuts hot keys into buckets when ``order`` is not a number.
    """
    keys = _keys(keys)
    cols = [order, *[c for c in carry_cols if c != order]]
    hot = hot_keys(df, keys, width)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    if hot is None:
        frame = df.withColumn(BUCKET, F.lit(None).cast("long")).withColumn("_halo", F.lit(False))
        return frame.withColumn(rn, F.row_number().over(w).cast("long")), w
    b = with_seq_bucket(df, keys, hot, order, width, split)
    split_rows = b.where(F.col(BUCKET).isNotNull())
    # The last n rows of every bucket of a hot key.  A bare row_number() <= n is planned as
    # a window group limit, applied before the shuffle as well as after it.
    tails = (split_rows.select(*keys, BUCKET, *cols)
             .withColumn("_tr_desc", F.row_number().over(
                 Window.partitionBy(*keys, BUCKET).orderBy(F.col(order).desc())))
             .where(F.col("_tr_desc") <= n))
    counts = split_rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_tr_cnt"))
    # Over the tails only (at most n rows per bucket): the last n rows up to
    # and including each bucket; then the running row count per key.
    wk = Window.partitionBy(*keys).orderBy(BUCKET, order)
    upto = (tails
            .withColumn("_tr_upto", F.collect_list(F.struct(*cols)).over(wk.rowsBetween(1 - n, 0)))
            .where(F.col("_tr_desc") == 1)
            .join(counts, [*keys, BUCKET]))
    wkb = Window.partitionBy(*keys).orderBy(BUCKET)
    halos = (upto
             .withColumn("_tr_cum", F.sum("_tr_cnt").over(wkb.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_tr_next", F.lead(BUCKET).over(wkb))
             .where(F.col("_tr_next").isNotNull())
             .select(*keys, F.col("_tr_next").alias(BUCKET), F.col("_tr_cum").alias("_tr_carry"),
                     F.inline("_tr_upto"))
             .withColumn("_halo", F.lit(True)))
    real = b.withColumn("_halo", F.lit(False)).withColumn("_tr_carry", F.lit(None).cast("long"))
    frame = real.unionByName(halos, allowMissingColumns=True)
    frame = frame.withColumn(
        rn,
        F.coalesce(F.max("_tr_carry").over(Window.partitionBy(*keys, BUCKET)), F.lit(0))
        + F.sum(F.when(F.col("_halo"), 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, 0))).drop("_tr_carry")
    return frame, w


def drop_halo(frame: DataFrame) -> DataFrame:
    return frame.where(~F.col("_halo")).drop("_halo", BUCKET)
