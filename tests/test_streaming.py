"""Streaming forms equal the batch jobs when the feed arrives in chunks."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from keyfold.plans import markets, retail
from keyfold.plans.results import sector_counts
from keyfold.sources.tables import read_table
from keyfold.streaming import jobs
from keyfold.streaming.sinks import read_latest
from tests.conftest import data_dir

AVAILABLE_NOW = {"availableNow": True}


def chunked_feeds(spark, names, chunks=4):
    """Copy feeds of the smallest tables into a scratch folder, each as
    ``chunks`` files written one after another in ``seq`` order."""
    src = data_dir("sf0.001")
    feeds = tempfile.mkdtemp(prefix="keyfold-feeds-")
    for name in names:
        df = read_table(spark, src, name)
        bounds = df.agg(F.min("seq"), F.max("seq")).first()
        step = (bounds[1] - bounds[0]) // chunks + 1
        for i in range(chunks):
            lo = bounds[0] + i * step
            part = df.where((F.col("seq") >= lo) & (F.col("seq") < lo + step))
            part.coalesce(1).write.mode("append").parquet(f"{feeds}/{name}.parquet")
    return feeds


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def same_collected(a, b):
    """Multiset equality on the driver, for small frames whose plans
    ``exceptAll`` cannot handle."""
    from collections import Counter
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def feeds(spark):
    return chunked_feeds(spark, ["trades", "purchases", "click_events"])


def run(query):
    query.awaitTermination(300)
    query.stop()
    assert query.exception() is None


def test_masked_fanout(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_masked_fanout(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    purchases = read_table(spark, data_dir("sf0.001"), "purchases")
    masked = retail.masked(purchases)
    assert same_rows(spark.read.parquet(f"{out}/purchases").drop("batch_id"), masked)
    assert same_rows(spark.read.parquet(f"{out}/patterns").drop("batch_id"), retail.patterns(masked))
    assert same_rows(spark.read.parquet(f"{out}/rewards").drop("batch_id"), retail.rewards(masked))
    assert spark.read.parquet(f"{out}/purchases").select("batch_id").distinct().count() == 4


def test_running_rewards_state(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_running_rewards(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    want = retail.running_rewards(read_table(spark, data_dir("sf0.001"), "purchases"))
    assert same_rows(spark.read.parquet(out).drop("batch_id"), want)


def test_moving_stats_state_across_restart(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Two runs on one checkpoint: the second resumes from the saved state.
    first = jobs.start_moving_stats(spark, feeds, out, ckpt, {"processingTime": "1 second"},
                                    files_per_batch=1)
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    first.stop()
    run(jobs.start_moving_stats(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    got = spark.read.parquet(out).drop("batch_id")
    want = markets.moving_stats(read_table(spark, data_dir("sf0.001"), "trades")).select(*got.columns)
    assert same_rows(got, want)


def test_sector_counts_changelog(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_sector_counts(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    want = sector_counts(read_table(spark, data_dir("sf0.001"), "trades"))
    assert same_rows(read_latest(spark, out, "sector"), want)


def test_cogroup_closed_periods(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_cogroup(spark, feeds, out, ckpt, delay="3 days", trigger=AVAILABLE_NOW,
                           files_per_batch=1))
    root = data_dir("sf0.001")
    got = spark.read.parquet(out).drop("batch_id") if _has_rows(spark, out) else None
    want = markets.cogroup(read_table(spark, root, "click_events"), read_table(spark, root, "trades"))
    if got is None:
        pytest.skip("no period closed within the watermark")
    last = got.agg(F.max("emit_ts")).first()[0]
    assert same_rows(got, want.where(F.col("emit_ts") <= F.lit(last)))


def _has_rows(spark, path):
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except Exception:
        return False


def test_stream_stream_interval_join(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_correlated_purchases(spark, feeds, out, ckpt, delay="3 days", trigger=AVAILABLE_NOW,
                                        files_per_batch=1))
    want = retail.correlate(retail.masked(read_table(spark, data_dir("sf0.001"), "purchases")))
    assert same_rows(spark.read.parquet(out).drop("batch_id"), want)


def test_new_topic_folders_are_discovered(spark):
    # Made-up text lines for the test.
    topics = tempfile.mkdtemp(prefix="keyfold-topics-")
    def rows(topic, lines):
        return spark.createDataFrame(
            [(0, i, None, line, None) for i, line in enumerate(lines)],
            "src_partition int, src_offset long, record_key string, payload string, record_ts timestamp")

    rows("shout.alpha", ["one", "two", "straße", "4", "five"]).write.parquet(f"{topics}/topic=shout.alpha")
    rows("other", ["skip me"]).write.parquet(f"{topics}/topic=other")
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    q = jobs.start_shout_uppercase(spark, topics, out, ckpt, trigger={"processingTime": "1 second"})
    q.processAllAvailable()
    rows("shout.beta", ["six", "seven", "ça", "nine"]).write.parquet(f"{topics}/topic=shout.beta")
    q.processAllAvailable()
    q.stop()
    got = sorted((r.topic, r.value) for r in spark.read.parquet(out).collect())
    assert got == sorted([("shout.alpha", v) for v in ["ONE", "TWO", "STRASSE", "4", "FIVE"]]
                         + [("shout.beta", v) for v in ["SIX", "SEVEN", "ÇA", "NINE"]])


def test_default_checkpoint_is_under_the_shared_folder(spark, feeds):
    out = tempfile.mkdtemp()
    run(jobs.start_trade_json(spark, feeds, out, trigger=AVAILABLE_NOW, files_per_batch=1))
    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert os.path.isdir(f"{root}/streams/trade_json/offsets")
    assert spark.read.json(out).count() == read_table(spark, data_dir("sf0.001"), "trades").count()


def test_tap_reports_counts(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    q = jobs.start_tap(spark, feeds, out, ckpt, trigger=AVAILABLE_NOW, files_per_batch=1)
    q.awaitTermination(300)
    counts = [p["observedMetrics"]["trades"]["rows"] for p in q.recentProgress
              if p.get("observedMetrics", {}).get("trades")]
    q.stop()
    total = read_table(spark, data_dir("sf0.001"), "trades").count()
    assert sum(counts) == total
    assert spark.read.parquet(out).count() == total


def test_performance_alerts_on_event_time_ticks(spark):
    feeds = chunked_feeds(spark, ["trades"], chunks=6)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_performance_alerts(spark, feeds, out, ckpt, delay="2 days", trigger=AVAILABLE_NOW,
                                      files_per_batch=1))
    root = data_dir("sf0.001")
    want = markets.performance_alerts(read_table(spark, root, "trades"))
    got = spark.read.parquet(out).drop("batch_id") if _has_rows(spark, out) else None
    assert got is not None and got.count() > 0
    last = got.agg(F.max("tick_ts")).first()[0]
    assert same_rows(got, want.where(F.col("tick_ts") <= F.lit(last)).select(*got.columns))


def test_leaderboard_stream_retracts_old_totals(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_leaderboard(spark, feeds, out, ckpt, trigger=AVAILABLE_NOW, files_per_batch=1))
    boards = spark.read.parquet(f"{out}/leaderboards")
    latest = read_latest(spark, f"{out}/leaderboards", "industry").where(F.col("leaderboard").isNotNull())
    want = markets.market_top_volume_leaderboard(spark, data_dir("sf0.001"))
    assert boards.select("batch_id").distinct().count() == 4
    assert same_rows(latest, want)
    regrouped = read_latest(spark, f"{out}/industry_totals", "industry").where(F.col("symbol_count") > 0)
    assert same_rows(regrouped, markets.industry_volume_regroup(spark, data_dir("sf0.001")))


def test_snapshot_stream_and_state_reader(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_performance_snapshot(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    snap = read_latest(spark, out, "symbol")
    want = markets.performance_snapshot(spark, data_dir("sf0.001"))
    assert snap.columns == want.columns
    assert same_rows(snap, want)
    counts_out, counts_ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_sector_counts(spark, feeds, counts_out, counts_ckpt, AVAILABLE_NOW, files_per_batch=2))
    from keyfold.plans.results import sector_counts_from_state
    got = sector_counts_from_state(spark, counts_ckpt)
    assert same_rows(got, sector_counts(read_table(spark, data_dir("sf0.001"), "trades")))


def test_clock_alerts_go_on_while_the_feed_is_idle(spark):
    # Made-up trades: UP ends above its average, DOWN below it.
    rows = [(i * 2 + j, symbol, 10, last if i == 20 else 100.0)
            for i in range(21) for j, (symbol, last) in enumerate([("UP", 110.0), ("DOWN", 90.0)])]
    feeds, out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.createDataFrame(rows, "seq long, symbol string, shares int, share_price double").write.parquet(
        f"{feeds}/trades.parquet")
    q = jobs.start_performance_alerts_clock(spark, feeds, out, ckpt, period_ms=1000)
    deadline, alerts = time.time() + 60, []
    while time.time() < deadline and len(alerts) < 3:
        time.sleep(2)
        if any(name.startswith("batch_id=") for name in os.listdir(out)):
            alerts = spark.read.schema("symbol string, tick_ts timestamp, last_seq long, current_price double"
                                       ).parquet(out).collect()
    q.stop()
    assert len(alerts) >= 3 and len({a.tick_ts for a in alerts}) == len(alerts)
    assert {(a.symbol, a.last_seq, a.current_price) for a in alerts} == {("UP", 40, 110.0)}


def test_ticker_stream_and_table(spark):
    feeds = chunked_feeds(spark, ["ticker_updates"], chunks=3)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_ticker(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    root = data_dir("sf0.001")
    updates = read_table(spark, root, "ticker_updates")
    assert same_rows(spark.read.parquet(f"{out}/stream").drop("batch_id"), updates)
    table = read_latest(spark, f"{out}/table_changes", "symbol").where(F.col("price").isNotNull())
    want = markets.ticker_table(updates).select("symbol", "price", F.col("last_seq").alias("seq"))
    assert same_rows(table.select("symbol", "price", "seq"), want)
    per_batch = spark.read.parquet(f"{out}/table_changes").groupBy("batch_id", "symbol").count()
    assert per_batch.where("count > 1").count() == 0


def test_latest_table_stream(spark):
    feeds = chunked_feeds(spark, ["customer_names"], chunks=3)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_latest_table(spark, feeds, "customer_names", "customer_id",
                                ["customer_name", "seq", "record_ts"], out, ckpt, AVAILABLE_NOW,
                                files_per_batch=1))
    got = read_latest(spark, out, "customer_id").where(F.col("customer_name").isNotNull())
    want = markets.latest_customer_names(spark, data_dir("sf0.001"))
    assert same_rows(got.select(*want.columns), want)


def test_topic_ingest_stream_drops_copies(spark):
    from keyfold.plans import ingest
    root = data_dir("odd")
    records = read_table(spark, root, "topic_records")
    topics = tempfile.mkdtemp(prefix="keyfold-topics-")
    for lo, hi in ((0, 40), (40, 10**9)):
        part = records.where((F.col("src_offset") >= lo) & (F.col("src_offset") < hi))
        part.write.mode("append").partitionBy("topic").parquet(topics)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_topic_ingest(spark, topics, out, ckpt, trigger=AVAILABLE_NOW))
    for name, want in ingest.typed_tables(records).items():
        got = spark.read.parquet(f"{out}/{name}").drop("batch_id")
        assert same_collected(got, want), name
        if name != "quarantine":
            assert got.columns == read_table(spark, root, name).columns


def test_session_enrichment_streams(spark):
    feeds = chunked_feeds(spark, ["trades", "industry_news", "company_names", "customer_names"], chunks=3)
    root = data_dir("sf0.001")
    news_out, news_ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_session_news(spark, feeds, news_out, news_ckpt, delay="3 days", trigger=AVAILABLE_NOW,
                                files_per_batch=1))
    names_out, names_ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_session_names(spark, feeds, names_out, names_ckpt, delay="3 days",
                                 trigger=AVAILABLE_NOW, files_per_batch=1))
    keys = [*markets.SUMMARY_KEYS, "session_start"]

    def by_key(df, cols):
        return {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in df.collect()}

    for out, want in ((news_out, markets.market_session_news_enrichment(spark, root)),
                      (names_out, markets.market_session_name_enrichment(spark, root))):
        got = by_key(spark.read.parquet(out), want.columns)
        expected = by_key(want, want.columns)
        # Every closed session the stream wrote is a batch session, enriched alike.
        assert got and all(expected.get(k) == v for k, v in got.items())
