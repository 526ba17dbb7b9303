"""Streams with user state, table versions and carried-forward times equal the batch jobs, restarts included."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from keyfold.plans import markets, retail
from keyfold.sources.tables import read_table
from keyfold.streaming import jobs
from tests.conftest import data_dir
from tests.test_streaming import AVAILABLE_NOW, chunked_feeds, run, same_collected


@pytest.fixture(scope="module")
def feeds(spark):
    return chunked_feeds(spark, ["trades", "purchases", "beer_orders"], chunks=3)


def append_rest(spark, feeds, name, above):
    """Feed rows that arrive after a first run."""
    later = read_table(spark, data_dir("sf0.001"), name).withColumn("seq", F.col("seq") + above)
    later.coalesce(1).write.mode("append").parquet(f"{feeds}/{name}.parquet")


@pytest.mark.parametrize("feed", ["trades", "purchases"])
def test_user_state_goes_on_after_a_restart(spark, feed):
    feeds = chunked_feeds(spark, ["trades", "purchases"], chunks=2)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    run(jobs.start_keyed_transform(spark, feeds, out, feed, ckpt, AVAILABLE_NOW, files_per_batch=1))
    append_rest(spark, feeds, feed, above=10_000_000)
    run(jobs.start_keyed_transform(spark, feeds, out, feed, ckpt, AVAILABLE_NOW, files_per_batch=1))
    got = spark.read.parquet(out).drop("batch_id")
    want = markets.keyed_stateful_transform(spark, feeds).where(F.col("feed") == feed)
    assert want.where("seq > 10000000").count() > 0
    assert same_collected(got, want)


def test_beer_routes_carry_times_across_batches_and_restarts(spark, feeds):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    # An invalid time right after the restart takes the last valid one from before it.
    run(jobs.start_beer_routing(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    first = read_table(spark, feeds, "beer_orders").agg(F.max("seq")).first()[0] + 1
    rows = [(first + i, i % 4, "EURO", 10.0, 1, "ale", -1 if i < 6 else 1_800_000_000_000 + i) for i in range(12)]
    spark.createDataFrame(rows, read_table(spark, feeds, "beer_orders").schema).coalesce(1).write.mode("append").parquet(f"{feeds}/beer_orders.parquet")
    run(jobs.start_beer_routing(spark, feeds, out, ckpt, AVAILABLE_NOW, files_per_batch=1))
    want = retail.route_beer_sales(read_table(spark, feeds, "beer_orders"))
    assert want.where(F.col("seq") >= first).where("event_ms is null").count() == 0
    got = spark.read.parquet(f"{out}/sales").select(*want.columns)
    assert same_collected(got, want)


def test_late_news_reaches_the_trades_of_its_time(spark):
    """Made-up feeds: every headline arrives after the trades that it applies to."""
    feeds, out, ckpt = (tempfile.mkdtemp() for _ in range(3))
    at = lambda minute: dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minute)
    trade = read_table(spark, data_dir("sf0.001"), "trades").schema
    news = read_table(spark, data_dir("sf0.001"), "industry_news").schema

    def arrive(name, schema, rows):
        full = [tuple(r.get(f.name) for f in schema) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{feeds}/{name}.parquet")

    def trades(*minutes, industry="food", start=0):
        arrive("trades", trade, [dict(seq=start + m, symbol="A", industry=industry, transaction_ts=at(m), record_ts=at(m), src_partition=0) for m in minutes])

    def headlines(*rows):
        arrive("industry_news", news, [dict(seq=s, industry=i, headline=h, news_ts=at(m)) for s, i, h, m in rows])

    headlines((1, "food", "first", 0))
    trades(0, 5, 10, 15)
    run(jobs.start_trade_news(spark, feeds, out, ckpt, "30 minutes", AVAILABLE_NOW, files_per_batch=1))
    headlines((3, "food", None, 12), (2, "food", "second", 7), (4, "food", "tie", 7))
    trades(7, 11, 20, start=100)
    trades(3, industry="metal", start=200)
    run(jobs.start_trade_news(spark, feeds, out, ckpt, "30 minutes", AVAILABLE_NOW, files_per_batch=1))
    trades(500, industry="metal", start=1000)   # moves both watermarks past all rows above
    headlines((9, "metal", "late", 500))
    run(jobs.start_trade_news(spark, feeds, out, ckpt, "30 minutes", AVAILABLE_NOW, files_per_batch=1))
    got = spark.read.parquet(out).select("seq", "industry", "transaction_ts", "headline")
    stored = read_table(spark, feeds, "trades").where(F.col("transaction_ts") < at(400)).select("seq", "industry", "transaction_ts")
    want = markets.with_news(stored, read_table(spark, feeds, "industry_news"), "transaction_ts")
    assert same_collected(got, want)
    assert {r.seq: r.headline for r in got.collect()} == {
        0: "first", 5: "first", 10: "tie", 15: None, 107: "tie", 111: "tie", 120: None, 203: None}


def test_unmatched_purchases_are_emitted_behind_the_watermark(spark):
    feeds, out, ckpt = chunked_feeds(spark, ["purchases"], chunks=3), tempfile.mkdtemp(), tempfile.mkdtemp()
    purchases = read_table(spark, feeds, "purchases")
    run(jobs.start_correlated_purchases(spark, feeds, out, ckpt, "6 days", AVAILABLE_NOW, files_per_batch=1, unmatched=True))
    # Two made-up purchases months later move the watermark past all others.
    end = dt.datetime(2026, 9, 1)
    rows = [tuple({"seq": 10**9 + i, "customer_id": f"late-{i}", "department": d, "item_purchased": "x", "store_id": "s",
                   "purchase_date": end, "record_ts": end}.get(f.name) for f in purchases.schema) for i, d in enumerate(("coffee", "electronics"))]
    want = retail.correlate_outer(retail.masked(read_table(spark, data_dir("sf0.001"), "purchases")))
    spark.createDataFrame(rows, purchases.schema).coalesce(1).write.mode("append").parquet(f"{feeds}/purchases.parquet")
    run(jobs.start_correlated_purchases(spark, feeds, out, ckpt, "6 days", AVAILABLE_NOW, files_per_batch=1, unmatched=True))
    got = spark.read.parquet(out).drop("batch_id")
    assert want.where("electronics_seq is null").count() > 0
    items = F.to_json("items_purchased")
    assert same_collected(got.withColumn("items_purchased", items), want.withColumn("items_purchased", items))
