"""Decoding, topic readers, round trips and incremental ingest."""

import contextlib
import datetime as dt
import io
import json
import tempfile

from pyspark.sql import functions as F

from keyfold import schemas
from keyfold.plans import ingest, markets
from keyfold.sources import decode, incremental
from keyfold.sources.topics import topic_from, topics_matching
from tests.conftest import data_dir

T = dt.datetime(2026, 3, 2, 0, 0, 0)


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_record_classes(spark):
    # Made-up payloads, some deliberately corrupted.
    good = json.dumps({"symbol": "AB", "shares": 5, "sharePrice": 1.5, "purchase": True,
                       "transactionTimestamp": "Mar 2, 2026 1:04:05 PM", "extra": [1]})
    rows = [("mkt.trades", 0, 0, "AB", good, T),
            ("mkt.trades", 0, 0, "AB", good, T),                                  # a copy
            ("mkt.trades", 0, 1, None, '{"symbol":"AB","shares":"5"}', T),          # quoted int
            ("mkt.trades", 0, 2, None, '{"symbol":12}', T),                         # number as text
            ("mkt.trades", 0, 3, None, '{"symbol":"AB","shar', T),                  # truncated
            ("mkt.trades", 0, 4, None, '[1, 2]', T),                                # not an object
            ("mkt.trades", 0, 5, None, None, T),                                    # delete
            ("mkt.trades", 1, 0, None, '{"sector":"X","shares":null}', T),          # missing fields
            ("mkt.trades", 1, 1, None,
             '{"symbol":"CD","transactionTimestamp":"2026-03-01T19:31:45.900-0500"}', T)]
    recs = records(spark, rows)
    counts = ingest.class_counts(recs, ("mkt.trades",)).collect()[0]
    assert (counts.decoded, counts.rejected, counts.deletes) == (3, 4, 1)
    got = {(r.src_partition, r.src_offset): r for r in ingest.decode_trades(recs).collect()}
    assert got[(0, 0)].shares == 5 and got[(0, 0)].purchase is True
    assert got[(0, 0)].transaction_ts == dt.datetime(2026, 3, 2, 13, 4, 5)
    assert (got[(1, 0)].shares, got[(1, 0)].share_price, got[(1, 0)].purchase) == (0, 0.0, False)
    assert got[(1, 1)].transaction_ts == dt.datetime(2026, 3, 2, 0, 31, 45, 900000)
    rejected = sorted((r.src_partition, r.src_offset) for r in ingest.rejects(recs, ("mkt.trades",)).collect())
    assert rejected == [(0, 1), (0, 2), (0, 3), (0, 4)]


def test_click_time_from_seconds_and_nanos(spark):
    rows = [("mkt.clicks", 0, 0, "A", '{"symbol":"A","link":"/x","timestamp":{"seconds":1,"nanos":999999}}', T),
            ("mkt.clicks", 0, 1, "A", '{"symbol":"A","link":"/y"}', T),
            ("mkt.clicks", 0, 2, "A", '{"symbol":"A","timestamp":{"seconds":"1"}}', T)]
    got = {r.src_offset: r.click_ts for r in ingest.decode_clicks(records(spark, rows)).collect()}
    assert got == {0: dt.datetime(1970, 1, 1, 0, 0, 1, 999), 1: None}


def test_topic_positions_and_patterns(spark):
    rows = [("mkt.trades", 0, o, None, "p", T) for o in range(5)] + \
           [("mkt.trades", 1, o, None, "p", T) for o in range(3)] + \
           [("mkt.clicks", 0, 0, None, None, T), ("mkt.clicksX", 0, 0, None, "p", T),
            ("xmkt.trades", 0, 0, None, "p", T), ("mkt.trades", 1, 2, None, "p", T)]
    recs = records(spark, rows)
    assert topic_from(recs, "mkt.trades").count() == 8
    assert topic_from(recs, "mkt.trades", {0: 3}).count() == 2 + 3
    assert topic_from(recs, "mkt.trades", {0: 3, 1: 2}).count() == 3
    assert sorted(r.topic for r in topics_matching(recs, r"mkt\.clicks").collect()) == ["mkt.clicks"]
    assert topics_matching(recs, r"mkt\..*").count() == 10


def test_shout_uppercase_matches_python(spark):
    root = data_dir("sf0.001")
    out = ingest.shout_uppercase(spark, root).collect()
    raw = {(r.topic, r.src_partition, r.src_offset): r.payload for r in
           ingest.read_table(spark, root, "topic_records").where(F.col("topic").startswith("shout.")).collect()}
    assert len(out) == len(raw)
    for r in out:
        src = raw[(r.topic, r.src_partition, r.src_offset)]
        assert r.value == (None if src is None else src.upper())


def test_trade_json_round_trip(spark):
    root = data_dir("odd")
    trades = ingest.read_table(spark, root, "trades")
    encoded = markets.trade_json(trades)
    as_records = encoded.select(F.lit("mkt.trades").alias("topic"), F.lit(0).alias("src_partition"),
                                F.col("seq").alias("src_offset"), F.col("key").alias("record_key"),
                                F.col("value").alias("payload"), F.lit(T).alias("record_ts"))
    back = ingest.decode_trades(as_records, missing_defaults=False).select(
        F.col("src_offset").alias("seq"), "symbol", "sector", "industry", "shares", "share_price",
        "customer_id", "transaction_ts", "purchase")
    want = trades.select("seq", "symbol", "sector", "industry", "shares", "share_price", "customer_id",
                         F.date_trunc("second", "transaction_ts").alias("transaction_ts"), "purchase")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    for r in encoded.limit(50).collect():
        assert all(v is not None for v in json.loads(r.value).values())


def test_incremental_ingest_reads_each_row_once(spark):
    root = data_dir("sf0.001")
    rows = ingest.read_table(spark, root, "trade_rows")
    ids = sorted(r.txn_id for r in rows.select("txn_id").collect())
    work = tempfile.mkdtemp(prefix="keyfold-ingest-")
    marks, out = f"{work}/marks", f"{work}/keyed_trades"

    def write(batch):
        ingest.reshape_rows(batch).write.mode("append").parquet(out)

    # Three runs over a growing table, then a run with nothing new.
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    n1 = incremental.ingest_new_rows(spark, rows.where(F.col("txn_id") <= cut1), "txn_id", marks, write, "r1")
    n2 = incremental.ingest_new_rows(spark, rows.where(F.col("txn_id") <= cut2), "txn_id", marks, write, "r2")
    n3 = incremental.ingest_new_rows(spark, rows, "txn_id", marks, write, "r3")
    n4 = incremental.ingest_new_rows(spark, rows, "txn_id", marks, write, "r4")
    assert (n1 + n2 + n3, n4) == (len(ids), 0)
    totals = ingest.totals_by_symbol(spark.read.parquet(out))
    want = ingest.db_trade_ingest_totals(spark, root)
    assert totals.exceptAll(want).count() == 0 and want.exceptAll(totals).count() == 0


def test_append_once_and_new_identities(spark):
    root = data_dir("sf0.001")
    appended = ingest.append_trades_to_db(spark, root)
    base = ingest.read_table(spark, root, "trade_rows").agg(F.max("txn_id")).first()[0]
    ids = [r.txn_id for r in appended.select("txn_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > base
    table = tempfile.mkdtemp(prefix="keyfold-table-") + "/trade_rows"
    assert incremental.append_once(appended, table, "b1") is True
    assert incremental.append_once(appended, table, "b1") is False
    assert spark.read.parquet(table).count() == len(ids)


def test_classify_is_column_only(spark):
    recs = records(spark, [("mkt.trades", 0, 0, None, "{}", T)])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        decode.classify(recs, schemas.TRADE_PAYLOAD).explain()
    assert "Python" not in buf.getvalue()


def test_topic_reader_resumes_after_saved_offsets(spark):
    from keyfold.sources.topics import read_new_records
    rows = [("mkt.trades", p, o, None, f"{p}-{o}", T) for p in range(2) for o in range(6)]
    offsets = tempfile.mkdtemp(prefix="keyfold-offsets-") + "/offsets"
    seen = []

    def handle(batch):
        seen.extend(r.payload for r in batch.collect())

    first = records(spark, [r for r in rows if r[2] < 4] + [rows[0]])
    assert read_new_records(spark, first, "mkt.trades", offsets, handle) == 8
    assert read_new_records(spark, records(spark, rows), "mkt.trades", offsets, handle) == 4
    assert read_new_records(spark, records(spark, rows), "mkt.trades", offsets, handle) == 0
    assert sorted(seen) == sorted(r[4] for r in rows)


def test_database_ingest_runs_and_appends(spark):
    root = data_dir("sf0.001")
    rows = ingest.read_table(spark, root, "trade_rows")
    work = tempfile.mkdtemp(prefix="keyfold-db-")
    half = rows.where(F.col("txn_id") <= rows.agg(F.percentile_approx("txn_id", 0.5)).first()[0])
    assert ingest.ingest_trade_rows(spark, half, f"{work}/topic", f"{work}/marks", "a") > 0
    ingest.ingest_trade_rows(spark, rows, f"{work}/topic", f"{work}/marks", "b")
    assert ingest.ingest_trade_rows(spark, rows, f"{work}/topic", f"{work}/marks", "c") == 0
    want = ingest.db_trade_ingest_totals(spark, root)
    got = ingest.ingested_totals(spark, f"{work}/topic")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    trades = ingest.read_table(spark, root, "trades")
    table = f"{work}/table"
    assert ingest.append_trades(spark, trades, table, "1") is True
    first_max = spark.read.parquet(table).agg(F.max("txn_id")).first()[0]
    assert ingest.append_trades(spark, trades, table, "1") is False
    assert ingest.append_trades(spark, trades.limit(10), table, "2") is True
    second = spark.read.parquet(table).where(F.col("batch_id") == 2)
    assert second.agg(F.min("txn_id")).first()[0] > first_max
