"""Tables that change between calls, runs that break off, and payloads that aren't one JSON object."""

import os

import pandas as pd
import pytest

from keyfold.operators import joins, ordered
from keyfold.plans import ingest, retail
from keyfold.sources import decode, incremental


def add_file(folder, name, frame):
    """Another program adds a file; Spark isn't involved."""
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(f"{folder}/{name}.parquet", index=False, coerce_timestamps="us")


def test_lookup_sees_a_rename_by_another_program(spark, tmp_path):
    names = str(tmp_path / "names")
    rows = spark.createDataFrame([(1,), (2,)], "k bigint")
    found = lambda: {r["k"]: r["name"] for r in joins.lookup_join(rows, spark.read.parquet(names), "k", "id", ["name"]).collect()}
    add_file(names, "a", pd.DataFrame({"id": [1], "name": ["old"]}))
    assert found() == {1: "old", 2: None}
    add_file(names, "a", pd.DataFrame({"id": [1, 2], "name": ["new", "also"]}))
    assert found() == {1: "new", 2: "also"}


def test_unmatched_purchase_finds_its_partner_later(spark, tmp_path):
    folder = str(tmp_path / "purchases")

    def purchase(seq, department, minute):
        return pd.DataFrame({"seq": [seq], "customer_id": ["c"], "item_purchased": ["i"], "department": [department], "price": [6.0],
                             "quantity": [1], "purchase_date": [pd.Timestamp(2026, 3, 2, 10, minute, tz="UTC")]})

    pairs = lambda: [(r["coffee_seq"], r["electronics_seq"]) for r in retail.correlate_outer(spark.read.parquet(folder)).collect()]
    add_file(folder, "a", purchase(1, "coffee", 0))
    assert pairs() == [(1, None)]
    add_file(folder, "b", purchase(2, "electronics", 9))
    assert pairs() == [(1, 2)]


@pytest.mark.parametrize("payload,kind", [
    ('{"shares": 1}', "decoded"), (' {"shares": null} ', "decoded"), ('{"shares": 5000000000}', "decoded"), (None, "delete"),
    ('{"shares": 1} trailing', "reject"), ('{"shares": 1}{"shares": 2}', "reject"), ('{"shares": 1},{"shares": 2}', "reject"),
    ('{"shares": 1},0', "reject"), ('{"shares": 1},1] trailing', "reject"), ('{"shares": 1},0]', "reject"), ("", "reject"), ("[]", "reject"), ('{"shares": "1"}', "reject"), ('{"shares": 1', "reject")])
def test_payload_is_one_object(spark, payload, kind):
    from pyspark.sql.types import IntegerType
    fields = [("shares", "shares", "int", IntegerType())]
    row = decode.classify(spark.createDataFrame([(payload,)], "payload string"), fields).select("record_class", *decode.decoded_columns(fields)).first()
    assert row["record_class"] == kind
    if kind == "decoded":   # a number out of range isn't zero
        assert row["shares"] == {"1": 1, "n": 0, "5": None}[payload.strip()[11]]


def test_broken_runs_are_repeated_whole(spark, tmp_path):
    rows = spark.createDataFrame([(i, i) for i in range(20)], "id bigint, v bigint")
    table = str(tmp_path / "table")
    incremental.append_once(rows, table, "b1")
    os.remove(f"{table}/batch_id=b1/_SUCCESS")   # as if the job had ended before its commit
    assert incremental.append_once(rows, table, "b1") and spark.read.parquet(table).count() == 20
    assert not incremental.append_once(rows, table, "b1")


def test_ingest_repeats_a_run_without_mark(spark, tmp_path, monkeypatch):
    trades = spark.createDataFrame([(i, "S", "a", "b", 2, 1.5, "c", None) for i in range(30)], "txn_id bigint, smbl string, sctr string, "
                                   "indsty string, shrs int, shrprc double, cstmrid string, txnts timestamp")
    topic, marks = str(tmp_path / "topic"), str(tmp_path / "marks")
    with monkeypatch.context() as m:
        m.setattr(incremental, "save_mark", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            ingest.ingest_trade_rows(spark, trades, topic, marks, "a")
    assert ingest.ingest_trade_rows(spark, trades, topic, marks, "b") == 30
    assert spark.read.parquet(topic).count() == 30


def test_running_total_keeps_null_keys(spark):
    rows = spark.createDataFrame([(i, None if i % 2 else "k", 1) for i in range(10)], "seq bigint, k string, v int")
    got = ordered.running_total(rows, "k", "v", "total", width=2).collect()
    assert len(got) == 10 and max(r["total"] for r in got if r["k"] == "k") == 5
