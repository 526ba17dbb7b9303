"""Streaming forms of the jobs.

Each ``start_*`` function reads its feed folder(s) as a stream, applies the
same transforms as the batch job and starts a query with a checkpoint under
``checkpoint`` (by default a folder per job under the session's
``spark.checkpoint.dir``); outputs are written exactly once per micro-batch.  Pass
``trigger={"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions import event_time, upper_text
from keyfold.operators.joins import interval_join
from keyfold.operators.performance import latest_performance
from keyfold.plans import markets, retail
from keyfold.plans.results import sector_counts
from keyfold.session import checkpoint_root
from keyfold.sources.positions import stream_records
from keyfold.sources.tables import stream_table
from keyfold.sources.topics import stream_topics
from keyfold.streaming.keyed import stateful_stream, temporal_join
from keyfold.streaming.sinks import fan_out, write_once
from keyfold.streaming.stateful import (clock_alerts_stream, moving_stats_stream, performance_alerts_stream,
                                        running_points_stream)

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
SNAPSHOT_COLUMNS = ["symbol", "current_price", "current_volume", "average_price", "average_volume",
                    "price_differential", "share_differential", "trade_count", "last_update"]


def _checkpoint(spark: SparkSession, checkpoint: str | None, job: str) -> str:
    """The given checkpoint folder, else ``<spark.checkpoint.dir>/streams/<job>``
    on the cluster's shared storage."""
    return checkpoint or f"{checkpoint_root(spark)}/streams/{job}"


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append",
           batch_fn=None, path: str | None = None, fmt: str = "parquet",
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format(fmt).start(path)


def _batches_to(path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, path, batch_id)
    return run


def start_masked_fanout(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                        trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Mask each purchase once, then write masked purchases, patterns and rewards."""
    checkpoint = _checkpoint(spark, checkpoint, "masked_fanout")
    masked = retail.masked(stream_table(spark, feeds, "purchases", files_per_batch))
    outputs = {"purchases": (lambda b: b, f"{out}/purchases"),
               "patterns": (retail.patterns, f"{out}/patterns"),
               "rewards": (retail.rewards, f"{out}/rewards")}
    return _start(masked, checkpoint, trigger, batch_fn=fan_out(outputs))


def start_advanced_routing(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                           trigger: dict | None = None,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Masked purchases to patterns, rewards, purchases above 5.00 keyed by
    epoch milliseconds, one output per department route, and audit rows."""
    checkpoint = _checkpoint(spark, checkpoint, "advanced_routing")
    masked = retail.masked(stream_table(spark, feeds, "purchases", files_per_batch))
    def keyed(b: DataFrame) -> DataFrame:
        return retail.above_min_price(b).withColumn("key_ms", F.unix_millis("purchase_date"))

    def routed(route: str):
        return lambda b: retail.with_route(b).where(F.col("route") == route)

    outputs = {"patterns": (retail.patterns, f"{out}/patterns"),
               "rewards": (retail.rewards, f"{out}/rewards"),
               "keyed": (keyed, f"{out}/purchases_by_time"),
               "coffee": (routed("coffee"), f"{out}/coffee"),
               "electronics": (routed("electronics"), f"{out}/electronics"),
               "audit": (retail.audit_rows, f"{out}/audit")}
    return _start(masked, checkpoint, trigger, batch_fn=fan_out(outputs))


def start_running_rewards(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                          trigger: dict | None = None,
                          files_per_batch: int | None = None) -> StreamingQuery:
    checkpoint = _checkpoint(spark, checkpoint, "running_rewards")
    purchases = stream_table(spark, feeds, "purchases", files_per_batch)
    rewards = retail.rewards(purchases.where(F.col("customer_id").isNotNull()))
    return _start(running_points_stream(rewards), checkpoint, trigger, batch_fn=_batches_to(out))


def start_moving_stats(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                       trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    checkpoint = _checkpoint(spark, checkpoint, "moving_stats")
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    return _start(moving_stats_stream(trades).drop("record_ts"), checkpoint, trigger, batch_fn=_batches_to(out))


def start_performance_alerts(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                             delay: str = "1 hour", period_ms: int = 15_000, threshold_pct: float = 0.02,
                             trigger: dict | None = None,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Per-symbol statistics kept in state across restarts; alerts written on
    every 15-second tick the watermark passes."""
    checkpoint = _checkpoint(spark, checkpoint, "performance_alerts")
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    alerts = performance_alerts_stream(trades, delay, period_ms, threshold_pct)
    return _start(alerts, checkpoint, trigger, batch_fn=_batches_to(out))


def start_sector_counts(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                        trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Sector counts in update mode; each batch's changed rows go to a
    changelog that ``sinks.read_latest`` turns into the current table."""
    checkpoint = _checkpoint(spark, checkpoint, "sector_counts")
    counts = sector_counts(stream_table(spark, feeds, "trades", files_per_batch))
    return _start(counts, checkpoint, trigger, mode="update", batch_fn=_batches_to(out))


def start_share_sums(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                     delay: str = "2 hours",
                     trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """10-second share sums per message key; a window is written once the
    watermark (greatest arrival time minus ``delay``) has passed its end."""
    checkpoint = _checkpoint(spark, checkpoint, "share_sums")
    trades = stream_table(spark, feeds, "trades", files_per_batch).withWatermark("record_ts", delay)
    return _start(markets.keyed_share_sums(trades), checkpoint, trigger, batch_fn=_batches_to(out))


def start_account_sessions(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                           delay: str = "2 hours", trigger: dict | None = None,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Closed 60-minute account sessions (append mode)."""
    checkpoint = _checkpoint(spark, checkpoint, "account_sessions")
    trades = (stream_table(spark, feeds, "trades", files_per_batch)
              .where(F.col("customer_id").isNotNull()).withWatermark("record_ts", delay))
    valued = F.when(F.col("shares").isNotNull() & F.col("share_price").isNotNull(),
                    F.col("share_price") * F.col("shares"))
    sessions = (trades.groupBy("customer_id", F.session_window("record_ts", "60 minutes"))
                .agg(F.min("record_ts").alias("session_start"), F.max("record_ts").alias("session_end"),
                     F.sum("shares").cast("long").alias("total_shares"), F.sum(valued).alias("total_price"))
                .select("customer_id", "session_start", "session_end", "total_shares", "total_price",
                        F.try_divide(F.col("total_price"),
                                     F.when(F.col("total_shares") != 0, F.col("total_shares")))
                        .alias("average_price")))
    return _start(sessions, checkpoint, trigger, batch_fn=_batches_to(out))


def start_late_tolerant_counts(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                               retention: str = "15 minutes", trigger: dict | None = None,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """20-second trade counts that accept late trades until the watermark,
    ``retention`` behind the greatest event time, passes the window."""
    checkpoint = _checkpoint(spark, checkpoint, "late_tolerant_counts")
    trades = (stream_table(spark, feeds, "trades", files_per_batch)
              .where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull())
              .withColumn("event_time", event_time())
              .withWatermark("event_time", retention))
    counts = markets.windowed_trade_counts(trades)
    return _start(counts, checkpoint, trigger, batch_fn=_batches_to(out))


def start_correlated_purchases(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                               delay: str = "1 hour", trigger: dict | None = None,
                               files_per_batch: int | None = None, unmatched: bool = False) -> StreamingQuery:
    """Coffee and electronics purchases within 20 minutes, joined stream to
    stream; state is dropped once both watermarks pass.  With ``unmatched``,
    purchases that have found no partner by then are written too."""
    checkpoint = _checkpoint(spark, checkpoint, "correlated_purchases_outer" if unmatched else "correlated_purchases")
    purchases = retail.masked(stream_table(spark, feeds, "purchases", files_per_batch))
    coffee, electronics = retail.coffee_and_electronics(purchases)
    coffee = coffee.withWatermark("c_purchase_date", delay)
    electronics = electronics.withWatermark("e_purchase_date", delay)
    pairs = interval_join(coffee, electronics, "c_customer_id", "e_customer_id", "c_purchase_date",
                          "e_purchase_date", retail.CORRELATION_WINDOW_SECONDS, "full_outer" if unmatched else "inner")
    return _start(retail.correlated_record(pairs), checkpoint, trigger, batch_fn=_batches_to(out))


def start_cogroup(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                  delay: str = "1 minute",
                  period: str = "15 seconds", trigger: dict | None = None,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Clicks and trades per symbol and period of arrival time, emitted once
    the period has closed (the tick is the period's end)."""
    checkpoint = _checkpoint(spark, checkpoint, "cogroup")
    clicks = stream_table(spark, feeds, "click_events", files_per_batch)
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    c = clicks.where(F.col("symbol").isNotNull()).select(
        "symbol", "record_ts", F.struct("seq", "link", "click_ts").alias("click"),
        F.lit(None).cast("struct<seq:bigint,customer_id:string,shares:int,share_price:double,"
                         "transaction_ts:timestamp,purchase:boolean>").alias("trade"))
    t = trades.where(F.col("symbol").isNotNull()).select(
        "symbol", "record_ts", F.lit(None).cast("struct<seq:bigint,link:string,click_ts:timestamp>").alias("click"),
        F.struct("seq", "customer_id", "shares", "share_price", "transaction_ts", "purchase").alias("trade"))
    grouped = (c.unionByName(t).withWatermark("record_ts", delay)
               .groupBy("symbol", F.window("record_ts", period).alias("w"))
               .agg(F.sort_array(F.collect_list("click")).alias("clicks"),
                    F.sort_array(F.collect_list("trade")).alias("trades"))
               .select("symbol", F.col("w.end").alias("emit_ts"), "clicks", "trades"))
    return _start(grouped, checkpoint, trigger, batch_fn=_batches_to(out))


def start_cogroup_clock(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                        period: str = "15 seconds", files_per_batch: int | None = None) -> StreamingQuery:
    """Co-grouping flushed on the wall clock: every ``period`` the rows taken
    in since the last flush are grouped per symbol and emitted together."""
    checkpoint = _checkpoint(spark, checkpoint, "cogroup_clock")
    clicks = stream_table(spark, feeds, "click_events", files_per_batch)
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    c = clicks.select("symbol", F.struct("seq", "link", "click_ts").alias("click"),
                      F.lit(None).cast("struct<seq:bigint,customer_id:string,shares:int,share_price:double,"
                                       "transaction_ts:timestamp,purchase:boolean>").alias("trade"))
    t = trades.select("symbol", F.lit(None).cast("struct<seq:bigint,link:string,click_ts:timestamp>").alias("click"),
                      F.struct("seq", "customer_id", "shares", "share_price", "transaction_ts",
                               "purchase").alias("trade"))

    def flush(batch: DataFrame, batch_id: int) -> None:
        grouped = (batch.where(F.col("symbol").isNotNull())
                   .groupBy("symbol")
                   .agg(F.sort_array(F.collect_list("click")).alias("clicks"),
                        F.sort_array(F.collect_list("trade")).alias("trades"))
                   .withColumn("emit_ts", F.current_timestamp()))
        write_once(grouped, out, batch_id)

    return _start(c.unionByName(t), checkpoint, {"processingTime": period}, batch_fn=flush)


def start_shout_uppercase(spark: SparkSession, topics_path: str, out: str, checkpoint: str | None = None,
                          regex: str = r"shout\..*", trigger: dict | None = None) -> StreamingQuery:
    """Upper-case the lines of every matching ``topic=`` folder, including
    folders that appear while the query runs."""
    checkpoint = _checkpoint(spark, checkpoint, "shout_uppercase")
    records = stream_topics(spark, topics_path, regex)
    lines = records.select("topic", "src_partition", "src_offset", upper_text("payload").alias("value"))
    return _start(lines, checkpoint, trigger, batch_fn=_batches_to(out))


def start_trade_json(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                     trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keyed JSON trade records to a JSON file sink; the checkpoint and the
    sink's log make a restart repeat no record."""
    checkpoint = _checkpoint(spark, checkpoint, "trade_json")
    encoded = markets.trade_json(stream_table(spark, feeds, "trades", files_per_batch))
    return _start(encoded, checkpoint, trigger, path=out, fmt="json")


def start_tap(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None, label: str = "trades",
              trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Pass trades through unchanged; each batch's row count is reported
    under ``label`` in ``query.lastProgress['observedMetrics']``."""
    checkpoint = _checkpoint(spark, checkpoint, "tap")
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    tapped = trades.observe(label, F.count(F.lit(1)).alias("rows"))
    return _start(tapped, checkpoint, trigger, batch_fn=_batches_to(out))


def start_leaderboard(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None, k: int = 5,
                      trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Per-symbol volumes regrouped by industry and ranked, kept current as
    trades arrive.

    Per-symbol totals run in update mode.  Each batch's changed totals replace
    the symbols' earlier totals in a compacted snapshot (``<out>/volumes``, one
    version per batch), which retracts a symbol's old contribution.  Only the
    industries touched by the batch -- a changed symbol's new industry and,
    should its first trade have changed, its old one -- are recomputed, and
    written per batch to ``<out>/ranked`` (top-k rows), ``<out>/leaderboards``
    and ``<out>/industry_totals`` (an industry left empty is written with a
    null leaderboard and zero symbols).  The snapshot holds one row per symbol,
    whatever the number of trades.
    """
    checkpoint = _checkpoint(spark, checkpoint, "leaderboard")
    from keyfold.operators.ranking import render_leaderboard, top_k
    trades = stream_table(spark, feeds, "trades", files_per_batch)
    totals = (trades.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.min_by(F.struct("industry"), F.col("seq"))["industry"].alias("industry"),
                   F.sum("shares").cast("long").alias("shares")))

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select("symbol", "industry", "shares")
        previous = _latest_version(spark, f"{out}/volumes", batch_id)
        snapshot, touched = changed, changed.select("industry")
        if previous is not None:
            snapshot = previous.join(changed.select("symbol"), "symbol", "left_anti").unionByName(changed)
            touched = touched.unionByName(
                previous.join(changed.select("symbol"), "symbol", "left_semi").select("industry"))
        write_once(snapshot, f"{out}/volumes", batch_id)
        current = spark.read.parquet(f"{out}/volumes/batch_id={batch_id}").drop("batch_id")
        touched = touched.where(F.col("industry").isNotNull()).distinct()
        members = current.join(touched, "industry", "left_semi").cache()
        ranked = top_k(members, "industry", [F.col("shares").desc_nulls_last(), F.col("symbol")], k)
        write_once(ranked.select("industry", "rank", "symbol", "shares"), f"{out}/ranked", batch_id)
        # A touched industry left without members is written as a delete
        # (null leaderboard, zero symbols), so readers of the latest rows drop it.
        boards = render_leaderboard(ranked, "industry", "rank", "symbol", "shares")
        write_once(touched.join(boards, "industry", "left"), f"{out}/leaderboards", batch_id)
        regrouped = members.groupBy("industry").agg(
            F.count("symbol").alias("symbol_count"), F.sum("shares").cast("long").alias("total_shares"))
        regrouped = touched.join(regrouped, "industry", "left").select(
            "industry", F.coalesce("symbol_count", F.lit(0)).alias("symbol_count"), "total_shares")
        write_once(regrouped, f"{out}/industry_totals", batch_id)
        members.unpersist()

    return _start(totals, checkpoint, trigger, mode="update", batch_fn=publish)


def _latest_version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The newest committed snapshot version older than batch ``before``."""
    from keyfold.streaming.sinks import is_committed
    for b in range(before - 1, -1, -1):
        if is_committed(spark, f"{path}/batch_id={b}"):
            return spark.read.parquet(f"{path}/batch_id={b}")
    return None


def start_performance_snapshot(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                               trigger: dict | None = None,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Moving statistics kept in state; each batch writes the latest row of
    every symbol it touched to a changelog, read as the current snapshot with
    ``sinks.read_latest(spark, out, "symbol")``."""
    checkpoint = _checkpoint(spark, checkpoint, "performance_snapshot")
    stats = moving_stats_stream(stream_table(spark, feeds, "trades", files_per_batch))

    def latest(batch: DataFrame, batch_id: int) -> None:
        # A trade's number is the count of its symbol's trades so far.
        snap = latest_performance(batch).drop("trade_count")
        counts = batch.groupBy("symbol").agg(F.max("trade_number").alias("trade_count"))
        write_once(snap.join(counts, "symbol").select(*SNAPSHOT_COLUMNS), out, batch_id)

    return _start(stats, checkpoint, trigger, batch_fn=latest)


def start_performance_alerts_clock(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                                   period_ms: int = 10_000, threshold_pct: float = 0.02,
                                   files_per_batch: int | None = None) -> StreamingQuery:
    """Alerts on the wall clock, every 10 s at 0.02 % (or pass
    ``period_ms=5000, threshold_pct=0.05``).  They go on while no trades arrive."""
    checkpoint = _checkpoint(spark, checkpoint, "performance_alerts_clock")
    alerts = clock_alerts_stream(stream_table(spark, feeds, "trades", files_per_batch), period_ms, threshold_pct)
    return _start(alerts, checkpoint, {"processingTime": f"{period_ms} milliseconds"},
                  batch_fn=_batches_to(out))


def start_ticker(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                 trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Ticker updates published twice: every update unchanged to
    ``<out>/stream``, and the table's changes to ``<out>/table_changes`` --
    per batch (commit interval) only the last update per symbol, deletes
    included; ``sinks.read_latest`` on it, minus deletes, is the table."""
    checkpoint = _checkpoint(spark, checkpoint, "ticker")
    updates = stream_table(spark, feeds, "ticker_updates", files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_once(batch, f"{out}/stream", batch_id)
            changes = (batch.where(F.col("symbol").isNotNull()).groupBy("symbol")
                       .agg(F.max_by(F.struct("seq", "price", "record_ts"), F.col("seq")).alias("_l"))
                       .select("symbol", "_l.*"))
            write_once(changes, f"{out}/table_changes", batch_id)
        finally:
            batch.unpersist()

    return _start(updates, checkpoint, trigger, batch_fn=publish)


def start_latest_table(spark: SparkSession, feeds: str, feed: str, key: str, columns: list[str],
                       out: str, checkpoint: str | None = None, trigger: dict | None = None,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """A changelog feed kept as a latest-value table: each batch writes the
    changed keys' latest rows (by ``seq``) to ``out``; ``sinks.read_latest``
    gives the current table (drop rows whose value is null: deletes)."""
    checkpoint = _checkpoint(spark, checkpoint, "latest_table")
    changes = stream_table(spark, feeds, feed, files_per_batch).where(F.col(key).isNotNull())
    latest = (changes.groupBy(key)
              .agg(F.max_by(F.struct(*columns), F.col("seq")).alias("_l"))
              .select(key, "_l.*"))
    return _start(latest, checkpoint, trigger, mode="update", batch_fn=_batches_to(out))


def start_topic_ingest(spark: SparkSession, topics_path: str, out: str, checkpoint: str | None = None,
                       trigger: dict | None = None, start: str | dict = "earliest") -> StreamingQuery:
    """Raw log records to typed purchase, trade and click tables plus a
    quarantine table.  The stream keeps its position per topic partition, so
    copies of a record are dropped however late they come, and a restart
    continues after the committed records (see ``keyfold.sources.positions``)."""
    checkpoint = _checkpoint(spark, checkpoint, "topic_ingest")
    from keyfold.plans import ingest as plans_ingest
    records = stream_records(spark, topics_path, "|".join(map(re.escape, plans_ingest.JSON_TOPICS)), start)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, table in plans_ingest.typed_tables(batch).items():
                write_once(table, f"{out}/{name}", batch_id)
        finally:
            batch.unpersist()

    return _start(records, checkpoint, trigger, batch_fn=route)


def _session_counts_stream(spark: SparkSession, feeds: str, delay: str,
                           files_per_batch: int | None) -> DataFrame:
    """Closed 20-second trade sessions per (account, symbol, industry) on
    event time, emitted once the watermark passes their end."""
    trades = (stream_table(spark, feeds, "trades", files_per_batch)
              .where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull())
              .withColumn("event_time", event_time())
              .withWatermark("event_time", delay))
    return (trades.groupBy(*markets.SUMMARY_KEYS, F.session_window("event_time", "20 seconds"))
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("trade_count"))
            .select(*markets.SUMMARY_KEYS, "session_start", "session_end", "trade_count"))


def start_session_news(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                       delay: str = "1 hour", trigger: dict | None = None,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Closed trade sessions re-keyed by industry and given the headline the
    industry had at the session's end (news as stored when the batch runs),
    written as keyed JSON messages (key = industry)."""
    checkpoint = _checkpoint(spark, checkpoint, "session_news")
    from keyfold.functions import format_news_message
    sessions = _session_counts_stream(spark, feeds, delay, files_per_batch)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        news = read_table_like(spark, feeds, "industry_news")
        rows = markets.with_news(batch, news, "session_end").withColumn(
            "message", format_news_message("trade_count", "symbol", "headline"))
        write_once(rows.select(F.col("industry").alias("key"), "*"), out, batch_id)

    return _start(sessions, checkpoint, trigger, batch_fn=enrich)


def start_session_names(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                        delay: str = "1 hour", trigger: dict | None = None,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Closed trade sessions with company and account holder names from the
    lookup tables (copied whole to every worker when their size allows)."""
    checkpoint = _checkpoint(spark, checkpoint, "session_names")
    sessions = _session_counts_stream(spark, feeds, delay, files_per_batch)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        rows = markets.with_names(batch, read_table_like(spark, feeds, "company_names"),
                                  read_table_like(spark, feeds, "customer_names"))
        write_once(rows, out, batch_id)

    return _start(sessions, checkpoint, trigger, batch_fn=enrich)


def start_keyed_transform(spark: SparkSession, feeds: str, out: str, feed: str = "trades", checkpoint: str | None = None,
                          trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """The user logic of ``markets.keyed_stateful_transform`` over the stream of
    ``feed`` (trades or purchases), its state kept across restarts."""
    checkpoint = _checkpoint(spark, checkpoint, f"keyed_transform_{feed}")
    streams = {name: stream_table(spark, feeds, name, files_per_batch) for name in ("trades", "purchases")}
    values = dict(zip(streams, markets.keyed_values(**streams)))[feed]
    step = {"trades": markets.price_move_step, "purchases": markets.spending_step}[feed]
    return _start(stateful_stream(values, "key", "seq", step, markets.KEYED_EVENTS), checkpoint, trigger, batch_fn=_batches_to(out))


def start_trade_news(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                     delay: str = "1 hour", trigger: dict | None = None,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Each trade with the headline its industry had at the trade's event time,
    written once neither trades nor news of that time can arrive any more."""
    checkpoint = _checkpoint(spark, checkpoint, "trade_news")
    trades = stream_table(spark, feeds, "trades", files_per_batch).select("seq", "symbol", "industry", "transaction_ts")
    news = stream_table(spark, feeds, "industry_news", files_per_batch)
    joined = temporal_join(trades, news, "industry", "transaction_ts", "news_ts", "seq", "headline", delay)
    return _start(joined, checkpoint, trigger, batch_fn=_batches_to(out))


def start_beer_routing(spark: SparkSession, feeds: str, out: str, checkpoint: str | None = None,
                       trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Beer sales routed and converted as they arrive, to ``<out>/sales`` by route.

    Every micro-batch leaves the last valid log time of each partition in
    ``<out>/times``.  The next one puts these in front of its own rows, so an
    invalid time takes the previous valid one across batches and restarts, and
    a partition's rows are still split into ranges within a batch.
    """
    checkpoint = _checkpoint(spark, checkpoint, "beer_routing")
    orders = stream_table(spark, feeds, "beer_orders", files_per_batch)

    def run(batch: DataFrame, batch_id: int) -> None:
        before = _latest_version(spark, f"{out}/times", batch_id)
        if before is not None:
            before = before.drop("batch_id")
            batch = batch.unionByName(before, allowMissingColumns=True)
        first = F.lit(-1).cast("bigint")   # before every seq of the feed
        write_once(retail.route_beer_sales(batch).where(F.col("seq") > first), f"{out}/sales", batch_id, partition_by=["route"])
        times = (batch.where(F.col("record_ms") >= 0).groupBy("src_partition")
                 .agg(F.max_by("record_ms", "seq").alias("record_ms")).withColumn("seq", first))
        write_once(times, f"{out}/times", batch_id)

    return _start(orders, checkpoint, trigger, batch_fn=run)


def read_table_like(spark: SparkSession, feeds: str, name: str) -> DataFrame:
    from keyfold.sources.tables import read_table
    return read_table(spark, feeds, name)
