"""Keyed operators on small hand-made feeds with the edge cases spelled out."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyfold.operators import ordered
from keyfold.operators.cogroup import cogroup_by_tick
from keyfold.operators.joins import asof_join, interval_join, lookup_join
from keyfold.operators.latest import changelog_per_interval, latest_by_key
from keyfold.operators.performance import alerts_on_ticks, moving_stats
from keyfold.operators.ranking import render_leaderboard, top_k
from keyfold.operators.sessions import session_aggregate
from keyfold.operators.windows import hopping_counts, window_aggregate

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def test_latest_by_key_applies_deletes_after_choosing(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "a", 3), (4, "b", None), (5, None, 9)],
                               "seq long, k string, v int")
    got = latest_by_key(df, "k", ["v"], deleted_when_null="v").collect()
    assert [(r.k, r.v) for r in got] == [("a", 3)]


def test_changelog_keeps_last_per_interval(spark):
    df = spark.createDataFrame([(1, "a", 1.0, at(0)), (2, "a", 2.0, at(14999)), (3, "a", None, at(15000))],
                               "seq long, symbol string, price double, t timestamp")
    got = sorted(changelog_per_interval(df, "symbol", "t", "15 seconds", ["seq", "price"]).collect())
    assert [(r.seq, r.price) for r in got] == [(2, 2.0), (3, None)]


def test_sessions_gap_bounds_and_late_merge(spark):
    rows = [("a", at(0)), ("a", at(20_000)), ("a", at(40_001)),
            ("b", at(0)), ("b", at(40_000)), ("b", at(20_000))]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    out = session_aggregate(df, ["k"], "t", 20, [("n", F.count(F.lit(1)), "sum")])
    got = sorted((r.k, r.session_start, r.session_end, r.n) for r in out.collect())
    assert got == [("a", at(0), at(20_000), 2), ("a", at(40_001), at(40_001), 1),
                   ("b", at(0), at(40_000), 3)]


def test_sessions_match_a_per_key_scan_on_a_hot_key(spark):
    import random
    rnd = random.Random(7)
    # Made-up arrivals: one key holds most rows, gaps straddle the 20 s bound.
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(5)}", at(rnd.randrange(0, 3_000_000)))
            for _ in range(3000)]
    rows.append((None, at(5)))
    df = spark.createDataFrame(rows, "k string, t timestamp")
    out = session_aggregate(df, ["k"], "t", 20, [("n", F.count(F.lit(1)), "sum")])
    expected = []
    for key in {r[0] for r in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last) > dt.timedelta(seconds=20):
                expected.append((key, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((key, start, last, n))
    got = [(r.k, r.session_start, r.session_end, r.n) for r in out.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_hopping_window_membership(spark):
    df = spark.createDataFrame([("a", dt.datetime(1970, 1, 1, 0, 0, 22))], "k string, t timestamp")
    out = window_aggregate(df, ["k"], "t", "20 seconds", {"n": F.count(F.lit(1))}, "5 seconds")
    starts = sorted(r.window_start.second for r in out.collect())
    assert starts == [5, 10, 15, 20]


def test_hopping_counts_equal_plain_windows(spark):
    import random
    rnd = random.Random(5)
    # Made-up rows: some before 1970, many at one moment, some keys null.
    rows = [(rnd.choice(["a", "b", None]), at(rnd.choice([0, rnd.randrange(-400_000, 900_000)]))) for _ in range(600)]
    df = spark.createDataFrame(rows + [("a", None)], "k string, t timestamp")
    for size, slide in (("20 seconds", "5 seconds"), ("5 seconds", "5 seconds"), ("7 seconds", "3 seconds")):
        got = hopping_counts(df, ["k"], "t", size, slide, "n")
        want = window_aggregate(df, ["k"], "t", size, {"n": F.count(F.lit(1))}, slide)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_hopping_trade_counts_repeat_no_row_before_the_shuffle(spark):
    from keyfold.plans.markets import windowed_trade_counts
    trades = spark.createDataFrame([("c", "s", None, at(22_000), at(0))],
                                   "customer_id string, symbol string, industry string, transaction_ts timestamp, record_ts timestamp")
    counts = windowed_trade_counts(trades, slide="5 seconds")
    assert [r.trade_count for r in counts.collect()] == [1] * 4
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "HashAggregate" not in plan


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([(1, "c", at(1_200_000))], "ls long, lk string, lt timestamp")
    right = spark.createDataFrame([(10, "c", at(0)), (11, "c", at(2_400_000)), (12, "c", at(2_400_001)),
                                   (13, "d", at(1_200_000)), (14, None, at(1_200_000))],
                                  "rs long, rk string, rt timestamp")
    got = sorted(r.rs for r in interval_join(left, right, "lk", "rk", "lt", "rt", 1200).collect())
    assert got == [10, 11]


def test_interval_join_equals_brute_force(spark):
    import random
    rnd = random.Random(3)
    # Made-up purchases of a few customers, dense enough to cross bucket edges.
    left = [(i, f"c{rnd.randrange(4)}", at(rnd.randrange(0, 20_000_000))) for i in range(300)]
    right = [(i, f"c{rnd.randrange(4)}", at(rnd.randrange(0, 20_000_000))) for i in range(300)]
    l = spark.createDataFrame(left, "ls long, lk string, lt timestamp")
    r = spark.createDataFrame(right, "rs long, rk string, rt timestamp")
    got = sorted((x.ls, x.rs) for x in interval_join(l, r, "lk", "rk", "lt", "rt", 600).collect())
    want = sorted((a[0], b[0]) for a in left for b in right
                  if a[1] == b[1] and abs((b[2] - a[2]).total_seconds()) <= 600)
    assert got == want


def test_asof_join_example_and_ties(spark):
    news = spark.createDataFrame([(1, "I", "first", at(10)), (2, "I", "second", at(30)),
                                  (3, "J", "j-old", at(0)), (4, "J", "j-new", at(0)),
                                  (5, "K", None, at(1))],
                                 "seq long, industry string, headline string, news_ts timestamp")
    trades = spark.createDataFrame([(1, "I", at(5)), (2, "I", at(10)), (3, "I", at(20)), (4, "I", at(40)),
                                    (5, "J", at(0)), (6, None, at(50)), (7, "K", at(7)),
                                    (8, "I", at(7_200_000))],
                                   "tid long, industry string, t timestamp")
    out = asof_join(trades, news, "industry", "t", "news_ts", "seq", ["headline"], out="n",
                    bucket_seconds=60)
    got = {r.tid: r.n.headline if r.n else None for r in out.collect()}
    assert got == {1: None, 2: "first", 3: "first", 4: "second", 5: "j-new", 6: None, 7: None,
                   8: "second"}


def test_asof_join_matches_brute_force_across_many_buckets(spark):
    """Ten-second buckets: news intervals span many buckets, and a third of
    the trades come after the last headline of their industry."""
    import random
    rng = random.Random(7)
    news = [(i, rng.choice("IJK"), f"h{i}", rng.randrange(0, 600)) for i in range(40)]
    news += [(40, "I", "tie-a", 300), (41, "I", "tie-b", 300), (42, None, "no-key", 5)]
    trades = [(i, rng.choice(["I", "J", "K", "L", None]), rng.randrange(-50, 900)) for i in range(300)]
    n_df = spark.createDataFrame([(a, b, c, at(d * 1000)) for a, b, c, d in news],
                                 "seq long, industry string, headline string, news_ts timestamp")
    t_df = spark.createDataFrame([(a, b, at(c * 1000)) for a, b, c in trades],
                                 "tid long, industry string, t timestamp")
    out = asof_join(t_df, n_df, "industry", "t", "news_ts", "seq", ["headline"], out="n", bucket_seconds=10)
    got = {r.tid: r.n.headline if r.n else None for r in out.collect()}
    want = {}
    for tid, ind, t in trades:
        best = max(((ts, seq, h) for seq, i, h, ts in news if i == ind and ind is not None and ts <= t),
                   default=None)
        want[tid] = best[2] if best else None
    assert got == want


def test_lookup_join_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, k string")
    dim = spark.createDataFrame([("a", "A")], "k string, name string")
    got = sorted((r.id, r.name) for r in lookup_join(df, dim, "k", "k", ["name"], max_rows=0).collect())
    assert got == [(1, "A"), (2, None), (3, None)]


def test_top_k_ties_and_leaderboard(spark):
    rows = [("I", "B", 10), ("I", "A", 10), ("I", "C", 5), ("I", "D", 4), ("I", "E", 3), ("I", "F", 1),
            ("J", "Z", 1234567)]
    df = spark.createDataFrame(rows, "industry string, symbol string, shares long")
    ranked = top_k(df, "industry", [F.col("shares").desc(), F.col("symbol")], 5)
    got = sorted((r.industry, r.rank, r.symbol) for r in ranked.collect())
    assert got == [("I", 1, "A"), ("I", 2, "B"), ("I", 3, "C"), ("I", 4, "D"), ("I", 5, "E"),
                   ("J", 1, "Z")]
    boards = dict(render_leaderboard(ranked, "industry", "rank", "symbol", "shares").collect())
    assert boards == {"I": "1)A:10 2)B:10 3)C:5 4)D:4 5)E:3 ", "J": "1)Z:1,234,567 "}


def test_cogroup_periods(spark):
    clicks = spark.createDataFrame([(1, "ABC", "/a", at(1000)), (3, "ABC", "/b", at(31000))],
                                   "seq long, symbol string, link string, t timestamp")
    trades = spark.createDataFrame([(2, "ABC", 100, at(2000)), (4, None, 1, at(2000))],
                                   "seq long, symbol string, shares int, t timestamp")
    out = cogroup_by_tick(clicks, trades, "symbol", "t", 15, ["link"], ["shares"],
                          left_out="clicks", right_out="trades")
    got = sorted((r.emit_ts, len(r.clicks), len(r.trades)) for r in out.collect())
    assert got == [(at(15000), 1, 1), (at(45000), 1, 0)]


def _trades(spark, prices, shares=None, symbol="S"):
    shares = shares or [100] * len(prices)
    rows = [(i + 1, symbol, p, v, at(i * 1000)) for i, (p, v) in enumerate(zip(prices, shares))]
    return spark.createDataFrame(rows, "seq long, symbol string, share_price double, shares int, "
                                       "record_ts timestamp")


def test_moving_stats_example(spark):
    out = moving_stats(_trades(spark, [100.0] * 20 + [110.0]), width=4).orderBy("seq").collect()
    assert [r.average_price for r in out[:19]] == [None] * 19
    assert out[19].average_price == 100.0 and abs(out[20].average_price - 100.5) < 1e-12
    assert [r.price_differential for r in out[:20]] == [0.0] * 20
    assert abs(out[20].price_differential - 10.0) < 1e-9
    assert out[20].share_differential == 0.0


def test_moving_stats_zero_mean_gives_null(spark):
    out = moving_stats(_trades(spark, [0.0] * 20 + [5.0]), width=3).orderBy("seq").collect()
    assert out[20].price_differential is None


def test_trailing_frame_matches_plain_window(spark):
    import random
    rnd = random.Random(11)
    # Made-up trades: one hot symbol and some sparse ones, seq with gaps.
    rows, seq = [], 0
    for _ in range(2000):
        seq += rnd.randrange(1, 5)
        rows.append((seq, "HOT" if rnd.random() < 0.6 else f"S{rnd.randrange(7)}",
                     float(rnd.randrange(1, 1000)), rnd.randrange(1, 100), at(seq)))
    df = spark.createDataFrame(rows, "seq long, symbol string, share_price double, shares int, "
                                     "record_ts timestamp")
    got = moving_stats(df, n=5, width=37)
    w = Window.partitionBy("symbol").orderBy("seq")
    plain = df.select("seq", F.row_number().over(w).alias("n"),
                      F.avg("share_price").over(w.rowsBetween(-4, 0)).alias("ap"),
                      F.avg("shares").over(w.rowsBetween(-5, -1)).alias("pv"))
    joined = got.join(plain, "seq").collect()
    assert len(joined) == len(rows)
    for r in joined:
        assert r.trade_number == r.n
        if r.n >= 5:
            assert abs(r.average_price - r.ap) < 1e-9
        if r.n > 5:
            assert abs(r.share_differential - (r.shares / r.pv - 1) * 100) < 1e-9


def test_running_total_and_carry_forward_match_scans(spark):
    rows = [(s, k, v) for s, k, v in [(1, "a", 3), (2, "a", None), (5, "b", 4), (9, "a", -1),
                                       (12, "a", 7), (13, "b", -1), (40, "b", -2), (41, "b", 6)]]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    rt = {r.seq: r.t for r in ordered.running_total(df, "k", "v", "t", width=4).collect()}
    assert rt == {1: 3, 2: 3, 9: 2, 12: 9, 5: 4, 13: 3, 40: 1, 41: 7}
    cf = {r.seq: r.c for r in ordered.carry_forward(df, "k", "v", F.col("v") >= 0, "c", width=4).collect()}
    assert cf == {1: 3, 2: 3, 9: 3, 12: 7, 5: 4, 13: 4, 40: 4, 41: 6}
    mx = {r.seq: r.m for r in ordered.running_total(df, [], "v", "m", how="max", empty=None,
                                                    width=4).collect()}
    assert mx == {1: 3, 2: 3, 5: 4, 9: 4, 12: 7, 13: 7, 40: 7, 41: 7}


def test_alerts_repeat_for_idle_symbols(spark):
    prices = [100.0] * 20 + [110.0]
    trades = _trades(spark, prices).unionByName(_trades(spark, [50.0] * 60, symbol="Z").withColumn(
        "seq", F.col("seq") + 1000))
    stats = moving_stats(trades, width=8, keep=("record_ts",))
    last = trades.agg(F.max("record_ts")).first()[0]
    got = sorted((r.symbol, r.tick_ts) for r in alerts_on_ticks(stats, last).collect())
    # The 110 trade arrives at 20 s: ticks 30, 45, 60 (the first after the last arrival at 59 s).
    assert got == [("S", at(30000)), ("S", at(45000)), ("S", at(60000))]
    falling = moving_stats(_trades(spark, [100.0] * 20 + [90.0]), keep=("record_ts",))
    assert alerts_on_ticks(falling, at(20000)).count() == 0


def _purchases(spark, rows):
    # Made-up purchases: (seq, customer, department, item, quantity, price, minutes after T0).
    return spark.createDataFrame(
        [(s, "Doe", "Jo", c, "1111-2222-3333-4444", item, dep, "123456", q, p, at(m * 60_000), "1", "S1", at(0))
         for s, c, dep, item, q, p, m in rows],
        "seq long, last_name string, first_name string, customer_id string, credit_card_number string, "
        "item_purchased string, department string, employee_id string, quantity int, price double, "
        "purchase_date timestamp, zip_code string, store_id string, record_ts timestamp")


def test_running_rewards_example(spark):
    from keyfold.plans.retail import running_rewards
    df = _purchases(spark, [(1, "c1", "Toys", "a", 3, 9.99, 0), (2, "c1", "Toys", "b", 1, 0.99, 1),
                            (3, "c1", "Toys", "c", 2, 5.50, 2), (4, "c2", "Toys", "d", 1, 7.0, 3),
                            (5, "c1", "Toys", "e", None, 1.0, 4)])
    got = {r.seq: (r.points, r.total_points, r.member) for r in running_rewards(df, width=2).collect()}
    assert got == {1: (29, 29, "Doe,Jo"), 2: (0, 29, "Doe,Jo"), 3: (11, 40, "Doe,Jo"),
                   4: (7, 7, "Doe,Jo"), 5: (None, 40, "Doe,Jo")}


def test_correlated_total_uses_unit_prices(spark):
    from keyfold.plans.retail import correlate, correlate_outer
    df = _purchases(spark, [(1, "c", "COFFEE", "latte", 2, 4.0, 0), (2, "c", "electronics", "phone", 3, 100.0, 5),
                            (3, "c", "Electronics", "cable", 1, None, 21), (4, "d", "coffee", None, 1, 2.0, 0)])
    pairs = {(r.coffee_seq, r.electronics_seq): (r.items_purchased, r.total_amount) for r in correlate(df).collect()}
    assert pairs == {(1, 2): (["latte", "phone"], 104.0)}
    outer = {(r.coffee_seq, r.electronics_seq): r.total_amount for r in correlate_outer(df).collect()}
    assert outer == {(1, 2): 104.0, (None, 3): 0.0, (4, None): 2.0}


def test_account_session_average_price(spark):
    from keyfold.plans.markets import account_sessions
    df = spark.createDataFrame([("a", 100, 10.0, at(0)), ("a", 300, 20.0, at(60_000)),
                                ("a", None, 5.0, at(120_000)), ("b", 0, 3.0, at(0))],
                               "customer_id string, shares int, share_price double, record_ts timestamp")
    got = {r.customer_id: (r.total_shares, r.total_price, r.average_price)
           for r in account_sessions(df).collect()}
    assert got == {"a": (400, 7000.0, 17.5), "b": (0, 0.0, None)}
