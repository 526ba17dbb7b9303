"""Stored result tables and the point queries over them."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from keyfold.plans import results, retail
from keyfold.sources.tables import read_table
from tests.conftest import data_dir


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_point_queries_read_stored_results(spark):
    root = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="keyfold-results-")
    trades = read_table(spark, root, "trades")
    results.write_results(trades, store)
    assert same_rows(results.query_sector_counts(spark, root, results=store),
                     results.query_sector_counts(spark, root))
    symbol = results.default_symbol(trades)
    hi = trades.agg(F.max("record_ts")).first()[0]
    lo = hi - dt.timedelta(days=2)
    stored = results.query_window_range(spark, root, symbol, lo, hi, results=store)
    direct = results.query_window_range(spark, root, symbol, lo, hi)
    assert stored.count() > 0 and same_rows(stored, direct)
    customer = results.default_customer(trades)
    assert same_rows(results.query_customer_sessions(spark, root, customer, results=store),
                     results.query_customer_sessions(spark, root, customer))


def test_window_range_bounds_are_inclusive(spark):
    sums = spark.createDataFrame(
        [("A", dt.datetime(2026, 3, 2, 0, 0, s), 1) for s in (0, 10, 20, 30)] + [("B", dt.datetime(2026, 3, 2), 9)],
        "symbol string, window_start timestamp, total_shares long")
    got = results.window_range(sums, "A", dt.datetime(2026, 3, 2, 0, 0, 10), dt.datetime(2026, 3, 2, 0, 0, 30))
    assert sorted(r.window_start.second for r in got.collect()) == [10, 20, 30]


def test_customer_buckets_on_disk(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="keyfold-buckets-") + "/purchases"
    purchases = read_table(spark, root, "purchases")
    retail.write_partitioned_by_customer(purchases, out, n=8)
    stored = spark.read.parquet(out)
    assert stored.count() == purchases.count()
    per_customer = stored.groupBy("customer_id").agg(F.countDistinct("bucket").alias("b"))
    assert per_customer.where("b > 1").count() == 0
    listed = retail.partition_purchases_by_customer(spark, root, n=8)
    assert same_rows(listed, stored.select("seq", "customer_id", "bucket"))
    assert listed.inputFiles() and all("/bucket=" in f for f in listed.inputFiles())


def test_beer_routes_written_as_two_outputs(spark):
    root = data_dir("odd")
    routed = retail.beer_currency_routing(spark, root)
    out = tempfile.mkdtemp(prefix="keyfold-beer-") + "/sales"
    retail.write_beer_routes(routed, out)
    stored = spark.read.parquet(out)
    assert sorted(r.route for r in stored.select("route").distinct().collect()) == ["domestic", "international"]
    assert same_rows(stored.select(*routed.columns), routed)
