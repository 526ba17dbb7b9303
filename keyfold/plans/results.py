"""Maintained result tables over trades and the queries served from them.

Three results are kept: trade count per sector, shares per symbol per
10-second window, and per-account 60-minute sessions.  ``write_results``
stores each as a Parquet table laid out for its point queries (the window
and session tables partitioned by a key bucket, so a query for one key reads
one folder); the query functions filter those tables.  Each job function here
also works straight from the feed when no stored result is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import local_time_text
from keyfold.plans.markets import account_sessions, keyed_share_sums
from keyfold.session import shared_folder
from keyfold.sources.tables import read_table

RESULT_BUCKETS = 64


def sector_counts(trades: DataFrame) -> DataFrame:
    """Trades per exact sector value (case matters); usable on a stream in
    update mode."""
    return (trades.where(F.col("sector").isNotNull())
            .groupBy("sector").agg(F.count(F.lit(1)).alias("trade_count")))


def key_bucket(col: str, n: int = RESULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def write_results(trades: DataFrame, path: str, n: int = RESULT_BUCKETS) -> None:
    """Store the three results as tables readable by key: the window and
    session tables in one folder per key bucket, so a point query reads one
    folder.  Each task writes its rows into the bucket folders itself."""
    sector_counts(trades).write.mode("overwrite").parquet(f"{path}/sector_counts")
    for name, df, key in (("share_sums", keyed_share_sums(trades), "symbol"),
                          ("account_sessions", account_sessions(trades), "customer_id")):
        (df.withColumn("key_bucket", key_bucket(key, n))
         .sortWithinPartitions("key_bucket", key)
         .write.mode("overwrite").partitionBy("key_bucket").parquet(f"{path}/{name}"))


def window_range(share_sums: DataFrame, symbol: str, start: _dt.datetime, end: _dt.datetime,
                 n: int = RESULT_BUCKETS) -> DataFrame:
    """One key's windows with ``start <= window_start <= end``."""
    out = share_sums
    if "key_bucket" in share_sums.columns:
        out = out.where(F.col("key_bucket") == key_bucket_of(symbol, n))
    return (out.where((F.col("symbol") == F.lit(symbol))
                      & F.col("window_start").between(F.lit(start), F.lit(end)))
            .select("symbol", "window_start", "total_shares"))


def key_bucket_of(value: str, n: int = RESULT_BUCKETS) -> F.Column:
    """Bucket of a literal key, evaluated by Spark so it matches ``key_bucket``."""
    return F.pmod(F.xxhash64(F.lit(value)), F.lit(n)).cast("int")


def customer_sessions(sessions: DataFrame, customer_id: str, n: int = RESULT_BUCKETS) -> DataFrame:
    """One account's sessions with New York local start and end times."""
    out = sessions
    if "key_bucket" in sessions.columns:
        out = out.where(F.col("key_bucket") == key_bucket_of(customer_id, n))
    return (out.where(F.col("customer_id") == F.lit(customer_id))
            .select("session_start", "session_end",
                    local_time_text("session_start", pattern="HH:mm:ss").alias("local_start"),
                    local_time_text("session_end", pattern="HH:mm:ss").alias("local_end"),
                    "total_shares", "total_price", "average_price"))


# --- jobs -------------------------------------------------------------------------------

def live_market_results(spark: SparkSession, root: str) -> DataFrame:
    """Writes the three results to a new shared folder, each readable by key, and returns the stored sector counts."""
    path = shared_folder(spark, "market-results")
    write_results(read_table(spark, root, "trades"), path)
    return query_sector_counts(spark, root, path)


def query_sector_counts(spark: SparkSession, root: str, results: str | None = None) -> DataFrame:
    """All entries of the sector count result, each sector once."""
    if results:
        return spark.read.parquet(f"{results}/sector_counts").select("sector", "trade_count")
    return sector_counts(read_table(spark, root, "trades"))


def default_symbol(trades: DataFrame) -> str:
    """The message key of the latest keyed arrival: its window always lies in
    the default range, so a default point query has something to show."""
    row = (trades.where(F.col("record_key").isNotNull())
           .agg(F.max_by("record_key", F.struct("record_ts", "seq"))).first())
    return row[0] if row and row[0] is not None else ""


def query_window_range(spark: SparkSession, root: str, symbol: str | None = None,
                       start: _dt.datetime | None = None, end: _dt.datetime | None = None,
                       results: str | None = None) -> DataFrame:
    """Windows of ``symbol`` starting in ``[start, end]``; by default the 30
    seconds up to the feed's last arrival."""
    trades = read_table(spark, root, "trades")
    if symbol is None:
        symbol = default_symbol(trades)
    if end is None:   # of an empty feed, any time will do
        end = trades.agg(F.max("record_ts")).first()[0] or _dt.datetime(1970, 1, 1)
    if start is None:
        start = end - _dt.timedelta(seconds=30)
    if results:
        sums = spark.read.parquet(f"{results}/share_sums")
    else:   # only these trades fall into the key's windows that start in the range
        sums = keyed_share_sums(trades.where(
            (F.col("record_key") == F.lit(symbol)) & (F.col("record_ts") >= F.lit(start))
            & (F.col("record_ts") < F.lit(end + _dt.timedelta(seconds=10)))))
    return window_range(sums, symbol, start, end).select("symbol", "window_start", "total_shares")


def default_customer(trades: DataFrame) -> str:
    row = (trades.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
           .orderBy(F.desc("count"), F.asc("customer_id")).first())
    return row[0] if row else ""


def query_customer_sessions(spark: SparkSession, root: str, customer_id: str | None = None,
                            results: str | None = None) -> DataFrame:
    trades = read_table(spark, root, "trades")
    if customer_id is None:
        customer_id = default_customer(trades)
    sessions = (spark.read.parquet(f"{results}/account_sessions") if results
                else account_sessions(trades))
    return customer_sessions(sessions, customer_id)


def sector_counts_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All entries of a running sector-count query read from its checkpointed
    state (every state partition, each key once), without stopping it."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.sector").alias("sector"), F.col("value.count").alias("trade_count"))
