"""Moving price and volume statistics per symbol, and threshold alerts.

Per symbol, trades are numbered 1, 2, ... in arrival (``seq``) order.  Trade n
gets the mean price and volume of trades n-19..n (null while n < 20) and its
differentials: the percent by which its price and volume exceed the mean of
the 20 trades before it (0 for the first 20 trades, null on a zero mean).

The frames are evaluated with ``ordered.with_trailing_rows``, so a symbol that
carries a large share of all trades is still spread over many tasks.

Alerts are emitted on ticks, multiples of a period since the epoch on a time
column.  At tick T a symbol's state is its latest trade (greatest ``seq``)
among those that arrived before T; every symbol whose state reaches the
threshold is reported at every tick, idle symbols included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators import ordered
from keyfold.operators.cogroup import tick_after

HOUR_MICROS = 3_600_000_000
STAT_COLUMNS = ["average_price", "average_volume", "price_differential", "share_differential"]


def moving_stats(trades: DataFrame, n: int = 20, width: int = ordered.DEFAULT_WIDTH,
                 keep: tuple[str, ...] = (), clock: str | None = None) -> DataFrame:
    """Per trade (non-null symbol, price and shares): ``trade_number``,
    moving averages and differentials over ``n`` trades, in ``seq`` order.
    With ``clock``, a time column, the order is by that time, then ``seq``;
    a hot symbol's trades are then split by the hour."""
    keep = tuple(dict.fromkeys([*keep, *([clock] if clock else [])]))
    cols = ["symbol", "seq", "share_price", "shares", *[c for c in keep
                                                       if c not in ("symbol", "seq", "share_price", "shares")]]
    base = (trades.where(F.col("symbol").isNotNull() & F.col("share_price").isNotNull()
                         & F.col("shares").isNotNull())
            .select(*cols))
    order, split = "seq", None
    if clock:
        base = base.withColumn("_taken", F.struct(clock, "seq"))
        order, split = "_taken", F.floor(F.unix_micros(clock) / F.lit(HOUR_MICROS)).cast("long")
    frame, w = ordered.with_trailing_rows(base, "symbol", ["share_price", "shares"], n, order=order,
                                          width=width, rn="trade_number", split=split)
    cur = w.rowsBetween(1 - n, 0)
    prev = w.rowsBetween(-n, -1)
    num = F.col("trade_number")

    def differential(x: str):
        mean_prev = F.avg(x).over(prev)
        return F.when(num <= n, F.lit(0.0)).otherwise(
            (F.try_divide(F.col(x).cast("double"), mean_prev) - F.lit(1.0)) * F.lit(100.0))

    stats = (frame
             .withColumn("average_price", F.when(num >= n, F.avg("share_price").over(cur)))
             .withColumn("average_volume", F.when(num >= n, F.avg("shares").over(cur)))
             .withColumn("price_differential", differential("share_price"))
             .withColumn("share_differential", differential("shares")))
    return ordered.drop_halo(stats).drop("_taken")


def latest_performance(stats: DataFrame, time: str = "record_ts") -> DataFrame:
    """One row per symbol describing its trade with the greatest ``seq``."""
    fields = ["seq", "share_price", "shares", *STAT_COLUMNS, time]
    return (stats.groupBy("symbol")
            .agg(F.max_by(F.struct(*fields), F.col("seq")).alias("_last"),
                 F.count(F.lit(1)).alias("trade_count"))
            .select("symbol",
                    F.col("_last.share_price").alias("current_price"),
                    F.col("_last.shares").alias("current_volume"),
                    *[F.col(f"_last.{c}").alias(c) for c in STAT_COLUMNS],
                    "trade_count",
                    F.col(f"_last.{time}").alias("last_update")))


def alerts_on_ticks(stats: DataFrame, final_tick_source_max: object, time: str = "record_ts",
                    period_seconds: float = 15.0, threshold_pct: float = 0.02,
                    cutoff: object = None, list_buckets: int | None = None,
                    by_time: bool = False) -> DataFrame:
    """Alerts per (symbol, tick) from per-trade ``stats``.

    ``final_tick_source_max`` is the greatest arrival time of the whole feed;
    the last tick is the first one after it.  Ticks at or after ``cutoff``
    (if given) emit nothing.  The per-symbol state table has one row per tick
    in which the symbol traded, so its window is bounded by the number of
    ticks, and idle ticks are generated only for alerting states.

    With ``by_time`` a symbol's latest trade is the one with the greatest
    (``time``, ``seq``) instead of the greatest ``seq``.

    With ``list_buckets`` each alert also gets ``symbol_bucket``, a hash
    bucket of its symbol, and the alerting states are placed by that bucket
    before their ticks are expanded, so grouping the alerts by (bucket, tick)
    needs no second shuffle: only the states move, not the alerts.
    """
    p_us = int(round(period_seconds * 1_000_000))
    latest = [time, "seq"] if by_time else ["seq"]
    state_fields = [*latest, "share_price", "shares", *STAT_COLUMNS]
    per_tick = (stats.where(F.col(time).isNotNull())
                .withColumn("tick_ts", tick_after(time, period_seconds))
                .groupBy("symbol", "tick_ts")
                .agg(F.max_by(F.struct(*state_fields), F.struct(*latest)).alias("_arrived")))
    w = Window.partitionBy("symbol").orderBy("tick_ts")
    final_tick = tick_after(F.lit(final_tick_source_max).cast("timestamp"), period_seconds)
    states = (per_tick
              .withColumn("_state", F.max("_arrived").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("tick_ts").over(w)))
    hit = ((F.col("_state.price_differential") >= F.lit(threshold_pct))
           | (F.col("_state.share_differential") >= F.lit(threshold_pct)))
    last_valid = F.coalesce(F.timestamp_micros(F.unix_micros("_next") - F.lit(p_us)), final_tick)
    if cutoff is not None:
        last_valid = F.least(last_valid, F.timestamp_micros(
            F.unix_micros(F.lit(cutoff).cast("timestamp")) - F.lit(1)))
    ticks = F.when(F.col("tick_ts") <= last_valid,
                   F.sequence("tick_ts", last_valid, F.expr(f"INTERVAL {p_us} MICROSECONDS")))
    hits = states.where(hit)
    extra = []
    if list_buckets:
        hits = (hits.withColumn("symbol_bucket", F.pmod(F.xxhash64("symbol"), F.lit(list_buckets)))
                .repartition(list_buckets, "symbol_bucket"))
        extra = ["symbol_bucket"]
    alerts = hits.select("symbol", F.explode(ticks).alias("tick_ts"), "_state", *extra)
    return alerts.select(
        "symbol", "tick_ts",
        F.col("_state.seq").alias("last_seq"),
        F.col("_state.share_price").alias("current_price"),
        F.col("_state.shares").alias("current_volume"),
        F.col("_state.price_differential").alias("price_differential"),
        F.col("_state.share_differential").alias("share_differential"),
        F.col("_state.average_price").alias("average_price"),
        F.col("_state.average_volume").alias("average_volume"),
        *extra)
