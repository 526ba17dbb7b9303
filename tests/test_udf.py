"""User-function operators against brute-force results."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyfold.operators.udf import fold_batches, fold_per_key, map_values, stateful_per_key
from keyfold.plans import markets
from tests.conftest import data_dir


def test_map_values_keeps_keys(spark):
    root = data_dir("odd")
    out = markets.map_values(spark, root)
    from keyfold.plans.retail import masked
    want = masked(markets.read_table(spark, root, "purchases")).select(
        "seq", "customer_id", F.col("credit_card_number").alias("masked_card"),
        (F.col("price") * F.col("quantity")).alias("amount"))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_fold_per_key_equals_sums(spark):
    root = data_dir("sf0.001")
    got = {r.customer_id: r for r in markets.custom_aggregate(spark, root).collect()}
    trades = markets.read_table(spark, root, "trades").where(F.col("customer_id").isNotNull())
    want = trades.groupBy("customer_id").agg(
        F.coalesce(F.sum("shares"), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("shares") * F.col("share_price")), F.lit(0.0)).alias("v")).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r.customer_id].total_shares == r.s
        assert abs(got[r.customer_id].total_price - r.v) <= 1e-6 * max(1.0, abs(r.v))


def test_fold_per_key_spread_over_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    out = fold_per_key(df, ["k"], lambda: {"n": 0, "s": 0},
                       lambda st, rows: {"n": st["n"] + len(rows), "s": st["s"] + int(rows["v"].sum())},
                       lambda a, b: {"n": a["n"] + b["n"], "s": a["s"] + b["s"]},
                       "k long, n long, s long")
    got = sorted((r.k, r.n, r.s) for r in out.collect())
    assert got == [(k, len(range(k, 1000, 3)), sum(range(k, 1000, 3))) for k in range(3)]


def test_fold_per_window_equals_window_sums(spark):
    """The same user aggregate per (account, 10-second window): the window
    start is just another key column."""
    trades = markets.read_table(spark, data_dir("odd"), "trades").where(F.col("customer_id").isNotNull())
    keyed = trades.select("customer_id", F.window("record_ts", "10 seconds").start.alias("window_start"),
                          "shares", "share_price")
    out = fold_per_key(keyed, ["customer_id", "window_start"], lambda: {"trades": 0, "shares": 0},
                       lambda st, rows: {"trades": st["trades"] + len(rows),
                                         "shares": st["shares"] + int(rows["shares"].fillna(0).sum())},
                       lambda a, b: {"trades": a["trades"] + b["trades"], "shares": a["shares"] + b["shares"]},
                       "customer_id string, window_start timestamp, trades long, shares long")
    want = keyed.groupBy("customer_id", "window_start").agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("shares"), F.lit(0)).cast("long").alias("shares"))
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_fold_per_window_job_equals_built_in_window_sums(spark):
    root = data_dir("odd")
    got = markets.custom_aggregate_per_window(spark, root)
    want = markets.tumbling_share_sum(spark, root)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fold_batches_many_keys_across_partitions(spark):
    """About three rows per key over three partitions: partials are merged
    both before and after the shuffle, and in several rounds per partition."""
    df = spark.range(0, 300_000, numPartitions=3).select(
        (F.col("id") % 100_003).alias("k"), F.col("id").alias("v"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id") % 5).alias("w"))

    def add(rows):
        g = rows.groupby("k", sort=False)
        return pd.DataFrame({"n": g.size(), "s": g["v"].sum(), "w": g["w"].sum()}).reset_index()

    def merge(parts):
        return parts.groupby("k", sort=False)[["n", "s", "w"]].sum().reset_index()

    out = fold_batches(df, ["k"], add, merge, "k long, n long, s long, w long")
    want = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"),
                               F.coalesce(F.sum("w"), F.lit(0)).alias("w"))
    assert out.count() == 100_003
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_keyed_transform_equals_sequential_scan(spark):
    root = data_dir("sf0.001")
    got = sorted(tuple(r) for r in markets.keyed_stateful_transform(spark, root).collect())
    want = []
    prices, amounts = markets.keyed_values(*(markets.read_table(spark, root, t) for t in ("trades", "purchases")))
    last = {}
    for key, seq, price in sorted(prices.collect(), key=lambda r: r.seq):
        if key not in last or abs(price - last[key]) >= 0.01 * abs(last[key]):
            want.append(("trades", key, seq, price, last.get(key)))
            last[key] = price
    total = {}
    for key, seq, amount in sorted(amounts.collect(), key=lambda r: r.seq):
        before = total.get(key, 0.0)
        total[key] = before + amount
        if total[key] // 1000 > before // 1000:
            want.append(("purchases", key, seq, total[key], before))
    assert {r[0] for r in want} == {"trades", "purchases"}
    assert got == sorted(want)


def test_stateful_chunks_carry_state(spark):
    df = spark.createDataFrame([("a", i, float(i % 3)) for i in range(50)], "k string, s long, v double")

    def step(key, rows: pd.DataFrame, state):
        total = (state or 0.0) + float(rows["v"].sum())
        return [(key, int(rows["s"].max()), total)], total

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = stateful_per_key(df, "k", "s", step, "k string, s long, total double", partitions=3)
        last = max(out.collect(), key=lambda r: r.s)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert last.total == sum(float(i % 3) for i in range(50))


def test_map_values_on_a_plain_frame(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, None)], "id long, k string, v double")
    out = map_values(df, ["id", "k"], lambda p: pd.DataFrame({"w": p["v"] * 2}), "id long, k string, w double")
    assert sorted(out.collect()) == [(1, "a", 4.0), (2, None, None)]


@pytest.mark.parametrize("sf, buckets", [("sf0.001", None), ("odd", 3)])
def test_flattened_alert_lists_give_back_every_alert_once(spark, sf, buckets):
    """Alerts are gathered into lists per tick and symbol bucket, then
    flattened: the result is the same multiset as the alerts themselves."""
    root = data_dir(sf)
    got = markets.alert_list_flatten(spark, root, list_buckets=buckets)
    want = markets.performance_alerts(markets.read_table(spark, root, "trades")).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_stateful_per_key_with_integer_keys_across_small_batches(spark):
    """Integer keys whose runs cross Arrow batch edges, plus a null key that
    is skipped: every key's running count matches a plain scan."""
    rows = [(k, s) for k in (3, 1, 2) for s in range(k * 4)] + [(None, 99)]
    df = spark.createDataFrame(rows, "k long, s long")

    def step(key, chunk: pd.DataFrame, state):
        seen = state or 0
        out = [(int(key), int(s), seen + i + 1) for i, s in enumerate(chunk["s"].tolist())]
        return out, seen + len(chunk)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted(tuple(r) for r in stateful_per_key(
            df, "k", "s", step, "k long, s long, n long", partitions=2).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = sorted((k, s, s + 1) for k in (3, 1, 2) for s in range(k * 4))
    assert got == want
