"""Late trades, stopping alerts and reports on small made-up feeds."""

import datetime as dt

from pyspark.sql import functions as F

from keyfold import schemas
from keyfold.plans import markets, reports

START = dt.datetime(2026, 3, 4, 15, 0, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def rows(spark, table, records):
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in records], schema)


def test_late_trades_count_while_their_window_or_session_is_kept(spark):
    # Stream time reaches 1,000 s; with 900 s kept, a trade at 105 s is still taken, one at 45 s is not.
    trades = rows(spark, "trades", [
        dict(seq=i, customer_id="c", symbol="S", industry="i", transaction_ts=at(t), record_ts=at(2000))
        for i, t in enumerate([1000, 105, 45])])
    windows = {(r.window_start.minute * 60 + r.window_start.second): (r.accepted, r.dropped)
               for r in markets.late_tolerant_counts(trades, 900).collect()}
    assert windows == {1000: (1, 0), 100: (1, 0), 40: (0, 1)}
    sessions = sorted((r.accepted, r.dropped) for r in markets.late_tolerant_sessions(trades, 900).collect())
    assert sessions == [(0, 1), (1, 0), (1, 0)]


def test_first_trade_after_the_stop_time_ends_alerts(spark):
    prices = [100.0] * 20 + [110.0]
    intake = [dict(seq=i, symbol="UP", shares=10, share_price=p, record_ts=at(i), ingest_ts=at(i))
              for i, p in enumerate(prices)]
    # A trade without a symbol also stops the alerts.
    intake += [dict(seq=50, record_ts=at(95), ingest_ts=at(95)), dict(seq=51, record_ts=at(200), ingest_ts=at(200))]
    feed = rows(spark, "trade_intake", intake)
    ticks = [r.tick_ts.second + 60 * r.tick_ts.minute for r in
             markets.clock_alerts(feed, stop_after_seconds=60).orderBy("tick_ts").collect()]
    assert ticks == [30, 40, 50, 60, 70, 80, 90]
    assert markets.clock_alerts(feed).count() == 19


def test_summaries_outside_the_limit_are_left_out(spark):
    feed = rows(spark, "trade_intake", [
        dict(seq=i, symbol=s, shares=1, share_price=2.0, record_ts=at(0), ingest_ts=at(t))
        for i, (s, t) in enumerate([("OLD", 0), ("EDGE", 1), ("NEW", 0), ("NEW", 3601)])])
    got = {r.symbol: r.amount for r in markets.recently_updated(feed).collect()}
    assert got == {"EDGE": 2.0, "NEW": 4.0}


def test_large_purchase_earns_several_vouchers(spark):
    purchases = rows(spark, "purchases", [
        dict(seq=i, customer_id="c", price=float(p), quantity=1, item_purchased="x", store_id="s", record_ts=at(i))
        for i, p in enumerate([900, 1200, 100])])
    got = sorted((r.voucher_number, r.seq, r.total_points) for r in reports.vouchers(purchases).collect())
    assert got == [(1, 1, 2100), (2, 1, 2100)]


def test_lateness_counts_and_quantiles(spark):
    trades = rows(spark, "trades", [
        dict(seq=i, transaction_ts=None if d is None else at(-d), record_ts=at(0))
        for i, d in enumerate([1, 2, 3, 901, 90_000, None])])
    row = reports.lateness({"trades": (trades, "transaction_ts")}).first()
    assert (row.row_count, row.untimed, row.over_15_min, row.over_2_h, row.over_24_h) == (6, 1, 2, 1, 1)
    assert row.median_delay_ms == 3000.0 and row.p99_delay_ms == 90_000_000.0


def test_departments_combine_at_the_bound_and_not_beyond(spark):
    purchases = rows(spark, "purchases", [
        dict(seq=i, customer_id=c, department=d, purchase_date=at(t), item_purchased="x", store_id="s", record_ts=at(0))
        for i, (c, d, t) in enumerate([("a", " Coffee", 0), ("a", "TOYS", 1200), ("b", "coffee", 1), ("b", "toys", 1202)])])
    got = reports.combined_departments(purchases).select(F.struct("*").alias("r")).collect()
    assert [tuple(r.r) for r in got] == [("coffee", "toys", 1, 2, 2, 0.5)]
