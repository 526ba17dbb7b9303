"""Jobs that store their results: what lies on disk afterwards, and empty or partly null feeds."""

import pytest
from pyspark.sql import functions as F

from keyfold import schemas
from keyfold.plans import ingest, markets, results, retail
from keyfold.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture
def folders(monkeypatch, tmp_path):
    """Shared folders that the jobs ask for, by label."""
    found = {}

    def folder(spark, label):
        found[label] = str(tmp_path / label)
        return found[label]

    for module in (ingest, results, retail):
        monkeypatch.setattr(module, "shared_folder", folder)
    return found


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_jobs_write_what_they_return(spark, folders):
    root = data_dir("sf0.001")
    routed = retail.beer_currency_routing(spark, root)
    assert same(routed, retail.route_beer_sales(read_table(spark, root, "beer_orders")))
    assert spark.read.parquet(f"{folders['beer-sales']}/route=domestic").count() == routed.where("route = 'domestic'").count() > 0

    bad = ingest.quarantine_corrupt_records(spark, root)
    assert same(bad, spark.read.parquet(folders["quarantine"])) and bad.count() > 0

    counts = results.live_market_results(spark, root)
    trades = read_table(spark, root, "trades")
    assert same(counts, results.sector_counts(trades))
    stored = spark.read.parquet(f"{folders['market-results']}/share_sums").select("symbol", "window_start", "total_shares")
    assert same(stored, markets.keyed_share_sums(trades).select("symbol", "window_start", "total_shares"))


def test_trade_ingest_runs_once_per_row(spark, folders):
    root = data_dir("sf0.001")
    totals = ingest.db_trade_ingest_totals(spark, root)
    rows = read_table(spark, root, "trade_rows")
    assert totals.agg(F.sum("total_shares")).first()[0] == rows.agg(F.sum("shrs")).first()[0]
    where = folders["trade-ingest"]
    assert ingest.ingest_trade_rows(spark, rows, f"{where}/trades", f"{where}/mark", "again") == 0
    assert same(ingest.ingested_totals(spark, f"{where}/trades"), totals)


def test_records_are_parsed_once_for_all_tables(spark, folders):
    root = data_dir("odd")
    counts = {r.topic: r for r in ingest.topic_ingest_to_tables(spark, root).collect()}
    records = read_table(spark, root, "topic_records")
    for name, want in ingest.typed_tables(records).items():
        assert same(spark.read.parquet(f"{folders['ingested']}/{name}"), want), name
    assert sum(r.rejected for r in counts.values()) == ingest.rejects(records).count()


def test_point_query_on_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], schemas.TABLES["trades"]).write.parquet(str(tmp_path / "trades.parquet"))
    assert results.query_window_range(spark, str(tmp_path)).collect() == []


def test_point_query_equals_all_windows(spark):
    root = data_dir("sf0.001")
    trades = read_table(spark, root, "trades")
    symbol, end = results.default_symbol(trades), trades.agg(F.max("record_ts")).first()[0]
    for seconds in (0, 30, 3600):
        start = end - results._dt.timedelta(seconds=seconds)
        got = results.query_window_range(spark, root, symbol, start, end)
        assert same(got, results.window_range(markets.keyed_share_sums(trades), symbol, start, end))


def test_ranked_symbol_without_shares_is_printed(spark):
    """Made-up trades: one symbol of the industry never has a number of shares."""
    schema = "seq bigint, symbol string, industry string, shares int"
    rows = [(1, "A", "food", 1200), (2, "B", "food", None)]
    ranked = markets.ranked_volume(spark.createDataFrame(rows, schema))
    board = markets.render_leaderboard(ranked, "industry", "rank", "symbol", "shares")
    assert [r["leaderboard"] for r in board.collect()] == ["1)A:1,200 2)B:0 "]
