"""Market jobs over stock trades, clicks, ticker updates, news and lookups.

Volumes and leaderboards, sessions and fixed windows per account and symbol,
enrichment from keyed tables (as-of news, lookup names), click and trade
co-grouping, moving statistics with alerts, and changelog tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import (epoch_millis, event_time, format_english_time, format_news_message,
                               local_time_text)
from keyfold.operators import ordered
from keyfold.operators.cogroup import cogroup_by_tick
from keyfold.operators.joins import asof_join, lookup_join
from keyfold.operators.latest import changelog_per_interval, latest_by_key
from keyfold.operators.performance import alerts_on_ticks, latest_performance, moving_stats
from keyfold.operators.ranking import render_leaderboard, top_k
from keyfold.operators.sessions import session_aggregate
from keyfold.operators.windows import hopping_counts, window_aggregate
from keyfold.sources.tables import read_table

TOP_K = 5
MOVING_WINDOW = 20
ALERT_PERIOD_SECONDS = 15.0
ALERT_THRESHOLD_PCT = 0.02
ALERT_STOP_AFTER_SECONDS = 15 * 60
CLOCK_PERIOD_SECONDS = 10.0
TRADE_SESSION_GAP_SECONDS = 20.0
ACCOUNT_SESSION_GAP_SECONDS = 60 * 60.0
COGROUP_PERIOD_SECONDS = 15.0
CHANGELOG_INTERVAL = "15 seconds"
SHARE_SUM_WINDOW = "10 seconds"
COUNT_WINDOW = "20 seconds"
HOP_SLIDE = "5 seconds"
SUMMARY_KEYS = ["customer_id", "symbol", "industry"]


# --- volumes, top-k and summaries ---------------------------------------------------------

def share_volume(trades: DataFrame) -> DataFrame:
    """Per symbol: summed shares (64-bit) and the industry of its first trade."""
    return (trades.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.min_by(F.struct("industry"), F.col("seq"))["industry"].alias("industry"),
                 F.sum("shares").cast("long").alias("shares"))
            .select("symbol", "industry", "shares"))


def ranked_volume(trades: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k symbols with most shares per industry, ties by symbol."""
    vol = share_volume(trades)
    return top_k(vol, "industry", [F.col("shares").desc_nulls_last(), F.col("symbol").asc()], k
                 ).select("industry", "rank", "symbol", "shares")


def industry_regroup(trades: DataFrame) -> DataFrame:
    """The per-symbol volume table regrouped under industry: each symbol
    counts once, with its final total."""
    return (share_volume(trades).where(F.col("industry").isNotNull())
            .groupBy("industry")
            .agg(F.count("symbol").alias("symbol_count"),
                 F.sum("shares").cast("long").alias("total_shares")))


def first_trade_with_total(trades: DataFrame) -> DataFrame:
    fields = ["seq", "sector", "industry", "share_price", "customer_id", "transaction_ts", "purchase"]
    return (trades.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.min_by(F.struct(*fields), F.col("seq")).alias("_first"),
                 F.sum("shares").cast("long").alias("shares"))
            .select("symbol", F.col("_first.seq").alias("first_seq"), "_first.sector",
                    "_first.industry", "shares", "_first.share_price", "_first.customer_id",
                    "_first.transaction_ts", "_first.purchase"))


def _buy_sell_aggs() -> list[Column]:
    bought = F.coalesce(F.col("purchase"), F.lit(False))
    return [F.sum("share_price").alias("amount"),
            F.coalesce(F.sum(F.when(bought, F.col("shares"))), F.lit(0)).cast("long").alias("shares_bought"),
            F.coalesce(F.sum(F.when(~bought, F.col("shares"))), F.lit(0)).cast("long").alias("shares_sold")]


def buy_sell(trades: DataFrame) -> DataFrame:
    """Per symbol: shares bought and sold (by the purchase flag) and the plain
    sum of share prices."""
    return trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(*_buy_sell_aggs())


def recently_updated(intake: DataFrame, as_of: _dt.datetime | None = None,
                     limit_seconds: float = 3600.0) -> DataFrame:
    """Buy and sell summaries whose last trade was taken in at most ``limit``
    before ``as_of`` (default: the feed's greatest intake time).  The limit
    selects symbols, never trades within a symbol."""
    if as_of is None:
        as_of = intake.agg(F.max("ingest_ts")).first()[0]
    summary = (intake.where(F.col("symbol").isNotNull()).groupBy("symbol")
               .agg(*_buy_sell_aggs(), F.max("ingest_ts").alias("last_update")))
    floor_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.lit(int(limit_seconds * 1_000_000))
    return summary.where(F.unix_micros("last_update") >= floor_us)


# --- sessions and windows -------------------------------------------------------------------

def trade_sessions(trades: DataFrame, gap_seconds: float = TRADE_SESSION_GAP_SECONDS) -> DataFrame:
    """Trade counts per (account, symbol, industry) session on event time."""
    keyed = trades.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull())
    return session_aggregate(keyed, SUMMARY_KEYS, event_time(), gap_seconds,
                             [("trade_count", F.count(F.lit(1)), "sum")])


def account_sessions(trades: DataFrame, gap_seconds: float = ACCOUNT_SESSION_GAP_SECONDS) -> DataFrame:
    """Per account sessions on arrival time: shares, value and average price."""
    valued = F.when(F.col("shares").isNotNull() & F.col("share_price").isNotNull(),
                    F.col("share_price") * F.col("shares"))
    s = session_aggregate(trades.where(F.col("customer_id").isNotNull()), ["customer_id"],
                          "record_ts", gap_seconds,
                          [("total_shares", F.sum("shares").cast("long"), "sum"),
                           ("total_price", F.sum(valued), "sum")])
    return s.withColumn("average_price", F.try_divide(
        F.col("total_price"), F.when(F.col("total_shares") != 0, F.col("total_shares"))))


def windowed_trade_counts(trades: DataFrame, size: str = COUNT_WINDOW,
                          slide: str | None = None) -> DataFrame:
    keyed = trades.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull())
    if slide:
        return hopping_counts(keyed, SUMMARY_KEYS, event_time(), size, slide, "trade_count")
    return window_aggregate(keyed, SUMMARY_KEYS, event_time(), size, {"trade_count": F.count(F.lit(1))})


def keyed_share_sums(trades: DataFrame, size: str = SHARE_SUM_WINDOW) -> DataFrame:
    """Shares per message key in tumbling windows of arrival time; the key
    is reported as ``symbol``."""
    keyed = trades.where(F.col("record_key").isNotNull()).select(
        F.col("record_key").alias("symbol"), "shares", "record_ts")
    return window_aggregate(keyed, ["symbol"], "record_ts", size,
                            {"total_shares": F.coalesce(F.sum("shares"), F.lit(0)).cast("long")})


# --- enrichment -----------------------------------------------------------------------------

def latest_companies(company_names: DataFrame) -> DataFrame:
    return latest_by_key(company_names, "symbol", ["company_name", "record_ts"])


def latest_customers(customer_names: DataFrame) -> DataFrame:
    return latest_by_key(customer_names, "customer_id", ["customer_name", "seq", "record_ts"],
                         deleted_when_null="customer_name")


def with_news(df: DataFrame, news: DataFrame, at: Column | str) -> DataFrame:
    """Add ``headline``: the industry's latest news at time ``at``."""
    out = asof_join(df, news, "industry", at, "news_ts", "seq", ["headline"], out="_news")
    return out.withColumn("headline", F.col("_news.headline")).drop("_news")


def with_names(df: DataFrame, company_names: DataFrame, customer_names: DataFrame) -> DataFrame:
    """Add company and account holder names from the two lookup tables."""
    companies = latest_companies(company_names)
    customers = latest_customers(customer_names)
    out = lookup_join(df, companies, "symbol", "symbol", ["company_name"])
    return lookup_join(out, customers, "customer_id", "customer_id", ["customer_name"])


# --- jobs -------------------------------------------------------------------------------

def reduce_share_volume(spark: SparkSession, root: str) -> DataFrame:
    return share_volume(read_table(spark, root, "trades"))


def top_volume_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return ranked_volume(read_table(spark, root, "trades"))


def market_top_volume_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    ranked = ranked_volume(read_table(spark, root, "trades"))
    return render_leaderboard(ranked, "industry", "rank", "symbol", "shares")


def industry_volume_regroup(spark: SparkSession, root: str) -> DataFrame:
    return industry_regroup(read_table(spark, root, "trades"))


def reduce_trades(spark: SparkSession, root: str) -> DataFrame:
    return first_trade_with_total(read_table(spark, root, "trades"))


def buy_sell_summary(spark: SparkSession, root: str) -> DataFrame:
    return buy_sell(read_table(spark, root, "trades"))


def recently_updated_summaries(spark: SparkSession, root: str, as_of: _dt.datetime | None = None,
                               limit_seconds: float = 3600.0) -> DataFrame:
    return recently_updated(read_table(spark, root, "trade_intake"), as_of, limit_seconds)


def moving_average(spark: SparkSession, root: str, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    return moving_stats(read_table(spark, root, "trades"), MOVING_WINDOW, width).select(
        "seq", "symbol", "trade_number", "average_price", "average_volume")


def moving_differential(spark: SparkSession, root: str, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    return moving_stats(read_table(spark, root, "trades"), MOVING_WINDOW, width).select(
        "seq", "symbol", "trade_number", "price_differential", "share_differential")


def performance_snapshot(spark: SparkSession, root: str, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    stats = moving_stats(read_table(spark, root, "trades"), MOVING_WINDOW, width, keep=("record_ts",))
    return latest_performance(stats)


def performance_alerts(trades: DataFrame, period_seconds: float = ALERT_PERIOD_SECONDS,
                       threshold_pct: float = ALERT_THRESHOLD_PCT,
                       width: int = ordered.DEFAULT_WIDTH,
                       list_buckets: int | None = None) -> DataFrame:
    """Alerts per (symbol, tick) on ticks of the log append time.
    ``list_buckets`` adds a ``symbol_bucket`` column (see ``alerts_on_ticks``)."""
    last = trades.agg(F.max("record_ts")).first()[0]
    stats = moving_stats(trades, MOVING_WINDOW, width, keep=("record_ts",))
    return alerts_on_ticks(stats, last, "record_ts", period_seconds, threshold_pct,
                           list_buckets=list_buckets)


def clock_alerts(intake: DataFrame, period_seconds: float = CLOCK_PERIOD_SECONDS,
                 threshold_pct: float = ALERT_THRESHOLD_PCT, stop_after_seconds: float | None = None,
                 width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Alerts per (symbol, tick) on ticks of the wall clock at which trades
    were taken in (``ingest_ts``).  With ``stop_after_seconds`` the first trade
    taken in that long after the start, whatever its columns hold, stops all
    later ticks; until one comes, ticks go on."""
    clock = F.unix_micros("ingest_ts")
    start, last = intake.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    cutoff = None
    if stop_after_seconds is not None and start is not None:
        stop = F.unix_micros(F.lit(start).cast("timestamp")) + F.lit(int(stop_after_seconds * 1e6))
        cutoff = intake.where(clock >= stop).agg(F.min("ingest_ts")).first()[0]
    stats = moving_stats(intake, MOVING_WINDOW, width, clock="ingest_ts")
    return alerts_on_ticks(stats, last, "ingest_ts", period_seconds, threshold_pct, cutoff, by_time=True)


def stock_performance_alerts(spark: SparkSession, root: str,
                             width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    return performance_alerts(read_table(spark, root, "trades"), width=width)


def performance_alerts_clock(spark: SparkSession, root: str, period_seconds: float = CLOCK_PERIOD_SECONDS,
                             threshold_pct: float = ALERT_THRESHOLD_PCT,
                             width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Alerts on the wall clock of the job that took the trades in.  Typical
    settings are every 10 s at 0.02 % and every 5 s at 0.05 %."""
    return clock_alerts(read_table(spark, root, "trade_intake"), period_seconds, threshold_pct, width=width)


def performance_alerts_until(spark: SparkSession, root: str,
                             width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """The clock alerts, stopped for good by the first trade taken in fifteen
    minutes after the job started."""
    return clock_alerts(read_table(spark, root, "trade_intake"),
                        stop_after_seconds=ALERT_STOP_AFTER_SECONDS, width=width)


def alert_list_flatten(spark: SparkSession, root: str, list_buckets: int | None = None) -> DataFrame:
    """Alerts emitted as lists per tick, flattened to one record each.

    As a stateful task emits the alerts of the symbols it holds, each list is
    one tick's alerts for one hash bucket of symbols (by default as many
    buckets as shuffle partitions).  A symbol gives at most one alert per
    tick, so a list holds at most its bucket's symbols, however many trades a
    hot symbol has; no list holds every symbol of a tick.  The alerting
    states are placed by bucket before their ticks are expanded, so the
    alerts themselves are never shuffled."""
    buckets = list_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    alerts = performance_alerts(read_table(spark, root, "trades"), list_buckets=buckets)
    fields = [c for c in alerts.columns if c not in ("tick_ts", "symbol_bucket")]
    per_list = alerts.groupBy("symbol_bucket", "tick_ts").agg(
        F.collect_list(F.struct(*fields)).alias("alerts"))
    return flatten_lists(per_list, "alerts", keep=["tick_ts"])


def flatten_lists(df: DataFrame, list_col: str, keep: list[str]) -> DataFrame:
    """One record per element of an array-of-struct column."""
    return df.select(*keep, F.inline(list_col))


def session_count(spark: SparkSession, root: str) -> DataFrame:
    return trade_sessions(read_table(spark, root, "trades")).select(
        *SUMMARY_KEYS, "session_start", "session_end", "trade_count")


def tumbling_count(spark: SparkSession, root: str) -> DataFrame:
    return windowed_trade_counts(read_table(spark, root, "trades"))


def hopping_count(spark: SparkSession, root: str) -> DataFrame:
    return windowed_trade_counts(read_table(spark, root, "trades"), slide=HOP_SLIDE)


def session_avg_price(spark: SparkSession, root: str) -> DataFrame:
    return account_sessions(read_table(spark, root, "trades")).select(
        "customer_id", "session_start", "session_end", "total_shares", "total_price", "average_price")


def tumbling_share_sum(spark: SparkSession, root: str) -> DataFrame:
    return keyed_share_sums(read_table(spark, root, "trades"))


def market_session_news_enrichment(spark: SparkSession, root: str) -> DataFrame:
    sessions = trade_sessions(read_table(spark, root, "trades"))
    enriched = with_news(sessions, read_table(spark, root, "industry_news"), "session_end")
    return enriched.select(*SUMMARY_KEYS, "session_start", "session_end", "trade_count", "headline",
                           format_news_message("trade_count", "symbol", "headline").alias("message"))


def market_session_name_enrichment(spark: SparkSession, root: str) -> DataFrame:
    sessions = trade_sessions(read_table(spark, root, "trades"))
    enriched = with_names(sessions, read_table(spark, root, "company_names"),
                          read_table(spark, root, "customer_names"))
    return enriched.select(*SUMMARY_KEYS, "session_start", "session_end", "trade_count",
                           "company_name", "customer_name")


def news_asof_join(spark: SparkSession, root: str) -> DataFrame:
    trades = read_table(spark, root, "trades").select("seq", "industry",
                                                      event_time().alias("event_time"))
    return with_news(trades, read_table(spark, root, "industry_news"), "event_time").select(
        "seq", "industry", "event_time", "headline")


def trade_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    trades = read_table(spark, root, "trades").select("seq", "symbol", "customer_id")
    return with_names(trades, read_table(spark, root, "company_names"),
                      read_table(spark, root, "customer_names"))


def tagged_union(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    """Clicks and trades as one stream keyed by symbol, tagged by source."""
    c = clicks.select(F.lit("click").alias("source"), "seq", "symbol",
                      F.col("click_ts").alias("event_ts"), "link")
    t = trades.select(F.lit("trade").alias("source"), "seq", "symbol",
                      F.col("transaction_ts").alias("event_ts"), "shares", "share_price")
    return c.unionByName(t, allowMissingColumns=True).select(
        "source", "seq", "symbol", "event_ts", "link", "shares", "share_price")


def union_clicks_trades(spark: SparkSession, root: str) -> DataFrame:
    return tagged_union(read_table(spark, root, "click_events"), read_table(spark, root, "trades"))


def cogroup(clicks: DataFrame, trades: DataFrame, period_seconds: float = COGROUP_PERIOD_SECONDS,
            time: str = "record_ts") -> DataFrame:
    return cogroup_by_tick(clicks, trades, "symbol", time, period_seconds,
                           ["link", "click_ts"],
                           ["customer_id", "shares", "share_price", "transaction_ts", "purchase"],
                           left_out="clicks", right_out="trades", tick="emit_ts")


def clicks_trades_cogroup(spark: SparkSession, root: str) -> DataFrame:
    return cogroup(read_table(spark, root, "click_events"), read_table(spark, root, "trades"))


def cogroup_clock(spark: SparkSession, root: str) -> DataFrame:
    """Co-grouping flushed on the wall clock at which clicks and trades were
    taken in, rather than on record time."""
    return cogroup(read_table(spark, root, "click_intake"), read_table(spark, root, "trade_intake"),
                   time="ingest_ts")


def drop_unkeyed_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades").where(F.col("record_key").isNotNull()).select(
        "seq", "record_key", "symbol")


def epoch_and_local_time(spark: SparkSession, root: str) -> DataFrame:
    t = event_time()
    return read_table(spark, root, "trades").select(
        "seq", epoch_millis(t).alias("epoch_ms"), local_time_text(t).alias("local_time"))


def trade_json(trades: DataFrame) -> DataFrame:
    """Keyed JSON records: key = symbol, value = camelCase trade object with
    null fields left out and the time in the English text form."""
    value = F.to_json(F.struct(
        F.col("symbol"), F.col("sector"), F.col("industry"), F.col("shares"),
        F.col("share_price").alias("sharePrice"), F.col("customer_id").alias("customerId"),
        format_english_time("transaction_ts").alias("transactionTimestamp"), F.col("purchase")))
    return trades.select("seq", F.col("symbol").alias("key"), value.alias("value"))


def encode_trade_json(spark: SparkSession, root: str) -> DataFrame:
    return trade_json(read_table(spark, root, "trades"))


def tap(df: DataFrame, label: str = "trades") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows under ``label``.
    On a stream the count is reported per micro-batch in the query progress."""
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def tap_stream_passthrough(spark: SparkSession, root: str) -> DataFrame:
    out, _ = tap(read_table(spark, root, "trades"))
    return out


def latest_company_names(spark: SparkSession, root: str) -> DataFrame:
    return latest_companies(read_table(spark, root, "company_names"))


def latest_customer_names(spark: SparkSession, root: str) -> DataFrame:
    return latest_customers(read_table(spark, root, "customer_names")).select(
        "customer_id", "customer_name", "seq", "record_ts")


def ticker_table(updates: DataFrame) -> DataFrame:
    """The ticker as a table: latest price per symbol, deletes applied, with
    the number of updates the symbol's stream carried."""
    return (updates.where(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.max_by(F.struct("price", "seq"), F.col("seq")).alias("_l"),
                 F.count(F.lit(1)).alias("stream_updates"))
            .where(F.col("_l.price").isNotNull())
            .select("symbol", F.col("_l.price").alias("price"), "stream_updates",
                    F.col("_l.seq").alias("last_seq")))


def ticker_stream_vs_table(spark: SparkSession, root: str) -> DataFrame:
    return ticker_table(read_table(spark, root, "ticker_updates"))


def ticker_changelog(spark: SparkSession, root: str, interval: str = CHANGELOG_INTERVAL) -> DataFrame:
    return changelog_per_interval(read_table(spark, root, "ticker_updates"), "symbol", "record_ts",
                                  interval, ["seq", "price"])


def processing_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Trades stamped with the time they are processed (``processed_ts``)."""
    return stamp_processing_time(read_table(spark, root, "trades"))


def stamp_processing_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processed_ts``: the processing clock, or ``clock`` for replay."""
    return df.withColumn("processed_ts", clock if clock is not None else F.current_timestamp())


def with_stream_time(trades: DataFrame, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Keyed trades with their event time ``_t`` and ``_seen``, the greatest
    event time (microseconds) among them and all trades before them in ``seq``
    order: the stream time at which each was counted."""
    keyed = trades.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull())
    timed = keyed.withColumn("_t", event_time()).withColumn("_tu", F.unix_micros("_t"))
    return ordered.running_total(timed, [], "_tu", "_seen", how="max", empty=None, width=width)


def late_tolerant_counts(trades: DataFrame, retention_seconds: float = 15 * 60.0,
                         size: str = COUNT_WINDOW, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Windowed trade counts that accept a late trade while its window is
    retained: a trade is dropped when the stream time is ``retention`` or more
    past its window's end.  ``accepted`` counts kept rows, ``dropped`` the rest."""
    late = ((F.col("_seen") - F.unix_micros(F.col("_win.end"))) >= F.lit(int(retention_seconds * 1_000_000)))
    return (with_stream_time(trades, width).withColumn("_win", F.window("_t", size))
            .groupBy(*SUMMARY_KEYS, "_win")
            .agg(F.count_if(~late).alias("accepted"), F.count_if(late).alias("dropped"))
            .select(*SUMMARY_KEYS, F.col("_win.start").alias("window_start"),
                    F.col("_win.end").alias("window_end"), "accepted", "dropped"))


def late_tolerant_sessions(trades: DataFrame, retention_seconds: float = 15 * 60.0,
                           gap_seconds: float = TRADE_SESSION_GAP_SECONDS,
                           width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Session counts under the same rule: a trade on its own would close one
    gap after its event time, and is dropped when the stream time is
    ``retention`` or more past that.  Accepted late trades extend and merge
    sessions; dropped ones are counted in sessions of their own, with
    ``accepted`` 0."""
    closes = F.col("_tu") + F.lit(int(gap_seconds * 1_000_000))
    late = (F.col("_seen") - closes) >= F.lit(int(retention_seconds * 1_000_000))
    sessions = session_aggregate(with_stream_time(trades, width).withColumn("_late", late),
                                 [*SUMMARY_KEYS, "_late"], "_t", gap_seconds,
                                 [("trade_count", F.count(F.lit(1)), "sum")],
                                 start="window_start", end="window_end")
    return sessions.select(*SUMMARY_KEYS, "window_start", "window_end",
                           F.when(F.col("_late"), 0).otherwise(F.col("trade_count")).alias("accepted"),
                           F.when(F.col("_late"), F.col("trade_count")).otherwise(0).alias("dropped"))


def late_data_retention(spark: SparkSession, root: str) -> DataFrame:
    """Window and session counts (``kind``) of trades, late ones included
    while they are retained."""
    trades = read_table(spark, root, "trades")
    windows = late_tolerant_counts(trades).select(F.lit("window").alias("kind"), "*")
    return windows.unionByName(late_tolerant_sessions(trades).select(F.lit("session").alias("kind"), "*"))


# --- user functions -----------------------------------------------------------------------

def custom_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per account: shares and traded value folded by user-supplied initial
    value, add and merge functions (see ``keyfold.operators.udf``)."""
    from keyfold.operators.udf import fold_per_key
    trades = read_table(spark, root, "trades").where(F.col("customer_id").isNotNull())
    return fold_per_key(
        trades.select("customer_id", "shares", "share_price"), ["customer_id"],
        initial=lambda: {"total_shares": 0, "total_price": 0.0},
        add=_add_trades, merge=_merge_totals,
        schema="customer_id string, total_shares long, total_price double")


def custom_aggregate_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Shares per message key and 10-second window of arrival time, folded by
    user-supplied add and merge functions written batch-wise (see
    ``keyfold.operators.udf.fold_batches``): windows are small groups, so no
    Python runs per group.  Partial sums merge per input partition before the
    shuffle.  Equals ``tumbling_share_sum`` by construction."""
    from keyfold.operators.udf import fold_batches
    trades = read_table(spark, root, "trades").where(F.col("record_key").isNotNull())
    window = F.window("record_ts", SHARE_SUM_WINDOW)
    keyed = trades.select(F.col("record_key").alias("symbol"), window.start.alias("window_start"),
                          window.end.alias("window_end"), "shares")
    return fold_batches(keyed, WINDOW_KEYS, _add_window_shares, _merge_window_shares,
                        "symbol string, window_start timestamp, window_end timestamp, "
                        "total_shares long")


WINDOW_KEYS = ["symbol", "window_start", "window_end"]


def _add_window_shares(rows):
    """Partial sums of one batch: nulls ignored, 0 when all are null."""
    out = rows.groupby(WINDOW_KEYS, sort=False)["shares"].sum().reset_index()
    return out.rename(columns={"shares": "total_shares"}).astype({"total_shares": "int64"})


def _merge_window_shares(partials):
    return partials.groupby(WINDOW_KEYS, sort=False)["total_shares"].sum().reset_index()


def _add_trades(state: dict, rows) -> dict:
    import numpy as np
    shares = rows["shares"].to_numpy(dtype="float64", na_value=np.nan)
    prices = rows["share_price"].to_numpy(dtype="float64", na_value=np.nan)
    both = ~np.isnan(shares) & ~np.isnan(prices)
    state["total_shares"] += int(np.nansum(shares))
    state["total_price"] += float((shares[both] * prices[both]).sum())
    return state


def _merge_totals(a: dict, b: dict) -> dict:
    return {"total_shares": a["total_shares"] + b["total_shares"],
            "total_price": a["total_price"] + b["total_price"]}


# One record per event that the user logic reports, from either feed.
KEYED_EVENTS = "feed string, key string, seq long, value double, previous double"
SPENDING_STEP = 1000.0


def keyed_values(trades: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices by symbol and amounts by customer, as ``(key, seq, value)``; rows without one are left out."""
    prices = trades.select(F.col("symbol").alias("key"), "seq", F.col("share_price").alias("value"))
    amounts = purchases.select(F.col("customer_id").alias("key"), "seq", (F.col("price") * F.col("quantity")).alias("value"))
    return prices.dropna(), amounts.dropna()


def keyed_stateful_transform(spark: SparkSession, root: str) -> DataFrame:
    """User logic with a state per key, over two feeds: a symbol's price when it
    has moved 1 % or more from the last one reported (the first always counts),
    and a customer's spending whenever it completes another 1,000.
    (``keyfold.streaming.jobs.start_keyed_transform`` runs the same logic on streams.)"""
    from keyfold.operators.udf import stateful_per_key
    feeds = keyed_values(read_table(spark, root, "trades"), read_table(spark, root, "purchases"))
    moves, spending = (stateful_per_key(df, "key", "seq", step, KEYED_EVENTS)
                       for df, step in zip(feeds, (price_move_step, spending_step)))
    return moves.unionByName(spending)


def spending_step(key, rows, state: float | None):
    """One customer's next purchases with the sum of all before: yields those that complete another 1,000."""
    total, out = state or 0.0, []
    for seq, amount in zip(rows["seq"].tolist(), rows["value"].tolist()):
        before, total = total, total + amount
        if total // SPENDING_STEP > before // SPENDING_STEP:
            out.append(("purchases", key, seq, total, before))
    return out, total


def price_move_step(key, rows, state: dict | None):
    """One key's next rows (in seq order) with its state: yields the rows to
    emit and returns the new state."""
    last = None if state is None else state.get("last")
    out = []
    for seq, price in zip(rows["seq"].tolist(), rows["value"].tolist()):
        if last is None or abs(price - last) >= 0.01 * abs(last):
            out.append(("trades", key, seq, price, last))
            last = price
    return out, {"last": last}


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Purchases keyed by customer with a user function applied to the value:
    here it masks the card and prices the purchase (see ``keyfold.operators.udf``)."""
    from keyfold.operators.udf import map_values as apply_values
    purchases = read_table(spark, root, "purchases")
    return apply_values(purchases.select("seq", "customer_id", "credit_card_number", "price",
                                         "quantity"),
                        ["seq", "customer_id"], _price_and_mask,
                        "seq long, customer_id string, masked_card string, amount double")


def _price_and_mask(values):
    """The user function of ``map_values``: card mask and amount, on a
    pandas batch of values."""
    import numpy as np
    import pandas as pd
    cards = values["credit_card_number"]
    parts = cards.str.replace(r"-+$", "", regex=True).str.split("-")
    masked = np.where(parts.str.len() < 4, "xxxx", "xxxx-xxxx-xxxx-" + parts.str[3].fillna(""))
    return pd.DataFrame({"masked_card": pd.Series(masked, dtype=object).where(cards.notna(), None),
                         "amount": values["price"] * values["quantity"]})
