"""The stored log as a stream: start positions, restarts, and copies of any age."""

import tempfile

import pytest

from keyfold import schemas
from keyfold.sources.positions import stream_records
from tests.test_streaming import AVAILABLE_NOW, run


@pytest.fixture
def log(spark):
    """A made-up log of two topics; ``append`` adds records given as (topic, partition, offset)."""
    path = tempfile.mkdtemp(prefix="keyfold-log-")

    def append(*records, folders=True):
        rows = spark.createDataFrame([(t, p, o, "k", f"{t}-{p}-{o}", None) for t, p, o in records], schemas.TOPIC_RECORDS)
        writer = rows.coalesce(1).write.mode("append")
        (writer.partitionBy("topic") if folders else writer).parquet(path)
    append.path = path
    return append


def read(spark, log, out, topics="a", start="earliest"):
    records = stream_records(spark, log.path, topics, start)
    run(records.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(**AVAILABLE_NOW).format("parquet").start(f"{out}/rows"))
    return sorted((r.topic, r.src_partition, r.src_offset) for r in spark.read.parquet(f"{out}/rows").collect())


def test_a_restart_continues_and_copies_stay_out(spark, log):
    out = tempfile.mkdtemp()
    log(("a", 0, 3), ("a", 0, 4), ("a", 0, 4), ("a", 1, 0), ("b", 0, 9))
    first = [("a", 0, 3), ("a", 0, 4), ("a", 1, 0)]
    assert read(spark, log, out) == first
    log(("a", 0, 3), ("a", 0, 4), ("a", 0, 7), ("a", 2, 5))   # two copies, a gap, a new partition
    assert read(spark, log, out) == sorted([*first, ("a", 0, 7), ("a", 2, 5)])


def test_latest_and_given_positions(spark, log):
    log(*[("a", p, o) for p in (0, 1) for o in range(5)], ("ab", 0, 1), folders=False)
    given, latest = tempfile.mkdtemp(), tempfile.mkdtemp()
    assert read(spark, log, given, "a|ab", {"a": {0: 3}}) == [("a", 0, 3), ("a", 0, 4), *[("a", 1, o) for o in range(5)], ("ab", 0, 1)]
    assert read(spark, log, latest, "a", "latest") == []
    log(("a", 0, 5), ("a", 1, 4), folders=False)
    assert read(spark, log, latest, "a", "latest") == [("a", 0, 5)]
