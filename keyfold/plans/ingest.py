"""Ingest jobs: raw log records to typed tables, SQL views over the log,
topic readers, and the operational trades database table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keyfold import schemas
from keyfold.functions import upper_text
from keyfold.session import shared_folder
from keyfold.sources import decode
from keyfold.sources.tables import read_table
from keyfold.sources.topics import distinct_records, topic_from, topics_matching

PURCHASE_TOPIC, TRADE_TOPIC, CLICK_TOPIC = "shop.purchases", "mkt.trades", "mkt.clicks"
JSON_TOPICS = (PURCHASE_TOPIC, TRADE_TOPIC, CLICK_TOPIC)
ISO_MILLIS_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


# --- decoding -------------------------------------------------------------------------------

def classified(records: DataFrame, topic: str) -> DataFrame:
    """One topic's distinct records with their ``record_class``; ``records`` may have it already."""
    if "record_class" in records.columns:
        return records.where(F.col("topic") == F.lit(topic))
    return decode.classify(topic_from(records, topic), schemas.PAYLOADS[topic])


def decode_purchases(records: DataFrame) -> DataFrame:
    c = classified(records, PURCHASE_TOPIC).where(F.col("record_class") == decode.DECODED)
    cols = decode.decoded_columns(schemas.PURCHASE_PAYLOAD)
    return c.select("src_partition", "src_offset", "record_ts", *cols).withColumn(
        "purchase_date", decode.parse_english_time("purchase_date"))


def decode_trades(records: DataFrame, missing_defaults: bool = True,
                  fields: Sequence[decode.Field] = schemas.TRADE_PAYLOAD) -> DataFrame:
    c = classified(records, TRADE_TOPIC).where(F.col("record_class") == decode.DECODED)
    cols = decode.decoded_columns(fields, missing_defaults)
    return (c.select("src_partition", "src_offset", "record_key", "record_ts", *cols)
            .withColumn("transaction_ts", decode.trade_time("transaction_timestamp")))


def decode_clicks(records: DataFrame) -> DataFrame:
    c = classified(records, CLICK_TOPIC).where(F.col("record_class") == decode.DECODED)
    cols = decode.decoded_columns(schemas.CLICK_PAYLOAD)
    return c.select("src_partition", "src_offset", "record_key", "record_ts", *cols).withColumn(
        "click_ts", decode.click_time("timestamp")).drop("timestamp")


def classified_topics(records: DataFrame, topics: tuple[str, ...] = JSON_TOPICS) -> DataFrame:
    """Distinct records of several JSON topics with their ``record_class``,
    in one scan and one de-duplication; ``records`` may have it already."""
    if "record_class" in records.columns:
        return records.where(F.col("topic").isin(*topics))
    wanted = distinct_records(records.where(F.col("topic").isin(*topics)))
    return decode.classify_by_topic(wanted, {t: schemas.PAYLOADS[t] for t in topics})


def rejects(records: DataFrame, topics: tuple[str, ...] = JSON_TOPICS) -> DataFrame:
    """Records that cannot be decoded, raw payload kept as is."""
    return (classified_topics(records, topics).where(F.col("record_class") == decode.REJECT)
            .select("topic", "src_partition", "src_offset", "payload", "record_ts"))


def class_counts(records: DataFrame, topics: tuple[str, ...] = JSON_TOPICS) -> DataFrame:
    """Per topic, the number of decoded, rejected and deleted records."""
    return classified_topics(records, topics).groupBy("topic").agg(
        F.count_if(F.col("record_class") == decode.DECODED).alias("decoded"),
        F.count_if(F.col("record_class") == decode.REJECT).alias("rejected"),
        F.count_if(F.col("record_class") == decode.DELETE).alias("deletes"))


def as_stored_table(decoded: DataFrame, table: str) -> DataFrame:
    """Decoded records with the columns of the stored feed ``table``.  ``seq``
    is the log position: unique, and rising with the offset in each partition."""
    position = F.shiftleft(F.col("src_partition").cast("long"), 40) + F.col("src_offset")
    return decoded.withColumn("seq", position).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.TABLES[table]])


def typed_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The typed purchase, trade and click tables and the quarantine table."""
    return {"purchases": as_stored_table(decode_purchases(records), "purchases"),
            "trades": as_stored_table(decode_trades(records), "trades"),
            "click_events": as_stored_table(decode_clicks(records), "click_events"),
            "quarantine": rejects(records)}


def write_ingested_tables(records: DataFrame, path: str) -> None:
    """Write the typed and quarantine tables under ``path`` (one folder each)."""
    for name, table in typed_tables(records).items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")


def parse_once(records: DataFrame) -> DataFrame:
    """The JSON topics' records parsed and classified, stored for several readers."""
    spark, path = records.sparkSession, shared_folder(records.sparkSession, "parsed-records")
    parsed = classified_topics(records)
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


# --- SQL views over the trade topic -------------------------------------------------------

TRADE_STREAM_VIEW = "trade_stream"
TRADE_TABLE_VIEW = "trade_table"

# Tumbling 10-second share sums over the declared trade stream.
TUMBLING_SHARE_SUM_STATEMENT = f"""
SELECT symbol, window.start AS window_start, window.end AS window_end,
       CAST(sum(shares) AS BIGINT) AS total_shares
FROM {TRADE_STREAM_VIEW}
WHERE symbol IS NOT NULL
GROUP BY symbol, window(record_ts, '10 seconds')
"""


def trade_stream_view(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Declare the trade topic as a typed stream for SQL: declared columns
    (shares as BIGINT, the time as text), missing fields null."""
    fields = [(*f[:3], LongType()) if f[1] == "shares" else f for f in schemas.TRADE_PAYLOAD]
    decoded = decode_trades(records, missing_defaults=False, fields=fields).select(
        "src_partition", "src_offset", "record_ts", "symbol", "sector", "industry", "shares",
        "share_price", "customer_id", "transaction_timestamp", "purchase")
    decoded.createOrReplaceTempView(TRADE_STREAM_VIEW)
    return decoded


def trade_table_view(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Declare the same topic as a table keyed by symbol: the latest record
    per symbol by log time (then partition, then offset)."""
    stream = trade_stream_view(spark, records)
    cols = ["sector", "industry", "shares", "share_price", "customer_id", "transaction_timestamp",
            "purchase"]
    table = (stream.where(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.max_by(F.struct(*cols), F.struct("record_ts", "src_partition", "src_offset"))
                  .alias("_l"))
             .select("symbol", "_l.*"))
    table.createOrReplaceTempView(TRADE_TABLE_VIEW)
    return table


# --- database rows --------------------------------------------------------------------------

def reshape_rows(rows: DataFrame) -> DataFrame:
    """Operational trade rows as keyed trade records."""
    return rows.select(
        "txn_id", F.col("smbl").alias("key"), F.col("smbl").alias("symbol"),
        F.col("sctr").alias("sector"), F.col("indsty").alias("industry"),
        F.col("shrs").alias("shares"), F.col("shrprc").alias("share_price"),
        F.col("cstmrid").alias("customer_id"),
        F.date_format("txnts", ISO_MILLIS_WITH_OFFSET).alias("transaction_timestamp"),
        F.lit(False).alias("purchase"))


def totals_by_symbol(keyed_trades: DataFrame) -> DataFrame:
    return keyed_trades.groupBy(F.col("symbol")).agg(
        F.sum("shares").cast("long").alias("total_shares"))


def rows_for_table(trades: DataFrame, base_id: int) -> DataFrame:
    """Trades shaped as rows of the operational table, each with a new
    identity above ``base_id`` (unique, rising with the input's partition
    order; no global sort is needed)."""
    complete = trades.where(F.col("symbol").isNotNull() & F.col("shares").isNotNull()
                            & F.col("share_price").isNotNull() & F.col("customer_id").isNotNull()
                            & F.col("transaction_ts").isNotNull())
    return complete.select(
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("txn_id"),
        F.col("symbol").alias("smbl"), F.col("sector").alias("sctr"),
        F.col("industry").alias("indsty"), F.col("shares").alias("shrs"),
        F.col("share_price").alias("shrprc"), F.col("customer_id").alias("cstmrid"),
        F.date_trunc("millisecond", "transaction_ts").alias("txnts"))


# --- jobs -------------------------------------------------------------------------------

def decode_purchase_records(spark: SparkSession, root: str) -> DataFrame:
    return decode_purchases(read_table(spark, root, "topic_records")).drop("record_ts")


def decode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    return decode_trades(read_table(spark, root, "topic_records")).select(
        "src_partition", "src_offset", "record_key", "symbol", "sector", "industry", "shares",
        "share_price", "customer_id", "transaction_ts", "purchase")


def decode_click_records(spark: SparkSession, root: str) -> DataFrame:
    return decode_clicks(read_table(spark, root, "topic_records")).select(
        "src_partition", "src_offset", "record_key", "symbol", "link", "click_ts")


def quarantine_corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes what can't be decoded to a quarantine table in a new shared folder and reads it back."""
    bad, path = rejects(read_table(spark, root, "topic_records")), shared_folder(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def topic_ingest_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed and quarantine tables to a new shared folder; returns,
    per topic, how many records decoded, were rejected or were deletes.
    (``keyfold.streaming.jobs.start_topic_ingest`` keeps such tables current.)"""
    records = parse_once(read_table(spark, root, "topic_records"))
    write_ingested_tables(records, shared_folder(spark, "ingested"))
    return class_counts(records)


def sql_tumbling_share_sum(spark: SparkSession, root: str) -> DataFrame:
    """Registers the trade topic as a typed stream view and as a table view
    keyed by symbol, then sums shares per symbol in 10-second windows."""
    trade_table_view(spark, read_table(spark, root, "topic_records"))
    return spark.sql(TUMBLING_SHARE_SUM_STATEMENT)


def sql_trade_table_view(spark: SparkSession, root: str) -> DataFrame:
    trade_table_view(spark, read_table(spark, root, "topic_records"))
    return spark.sql(f"SELECT * FROM {TRADE_TABLE_VIEW}")


def read_topic_from_position(spark: SparkSession, root: str, topic: str = TRADE_TOPIC,
                             start: str | Mapping[int, int] = "earliest") -> DataFrame:
    return topic_from(read_table(spark, root, "topic_records"), topic, start)


def read_topics_by_pattern(spark: SparkSession, root: str, regex: str = r"mkt\..*") -> DataFrame:
    return topics_matching(read_table(spark, root, "topic_records"), regex)


def shout_uppercase(spark: SparkSession, root: str, regex: str = r"shout\..*") -> DataFrame:
    records = topics_matching(read_table(spark, root, "topic_records"), regex)
    return records.select("topic", "src_partition", "src_offset",
                          upper_text("payload").alias("value"))


def reshape_db_rows(spark: SparkSession, root: str) -> DataFrame:
    return reshape_rows(read_table(spark, root, "trade_rows"))


def db_trade_ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the rows above the saved mark as keyed trades, saves the mark, and
    totals what was published. Topic and mark lie in a new shared folder, so a
    first run takes the whole table."""
    path = shared_folder(spark, "trade-ingest")
    rows = read_table(spark, root, "trade_rows")
    if not ingest_trade_rows(spark, rows, f"{path}/trades", f"{path}/mark", "first"):
        return totals_by_symbol(reshape_rows(rows))   # nothing was published
    return ingested_totals(spark, f"{path}/trades")


def append_trades_to_db(spark: SparkSession, root: str) -> DataFrame:
    """Append all trades to an operational table in a new shared folder and
    read the appended rows back.  Identities continue above the largest
    ``txn_id`` of the rows that the stored table holds already."""
    present = read_table(spark, root, "trade_rows").agg(F.max("txn_id")).first()[0] or 0
    table = shared_folder(spark, "trade-rows")
    append_trades(spark, read_table(spark, root, "trades"), table, "first", int(present))
    return spark.read.parquet(table).drop("batch_id")


# --- database ingest and append runs ------------------------------------------------------

def ingest_trade_rows(spark: SparkSession, source: DataFrame, topic_path: str, marks_path: str,
                      run_id: str) -> int:
    """One incremental run over the operational trades table: rows above the
    saved id mark are reshaped into keyed trades and appended to the keyed
    trades topic (a Parquet folder); the mark is saved only after the write.
    Returns the number of rows ingested (0 when nothing is new)."""
    from keyfold.sources.incremental import ingest_new_rows, read_mark

    # A run that broke off before its mark was saved is repeated into the same folder.
    after = read_mark(spark, marks_path)

    def write(batch: DataFrame) -> None:
        reshape_rows(batch).write.mode("overwrite").parquet(f"{topic_path}/after_id={'start' if after is None else after}")

    return ingest_new_rows(spark, source, "txn_id", marks_path, write, run_id)


def ingested_totals(spark: SparkSession, topic_path: str) -> DataFrame:
    """Total shares per symbol over everything ingested so far."""
    return totals_by_symbol(spark.read.parquet(topic_path))


def append_trades(spark: SparkSession, trades: DataFrame, table_path: str, batch_id: str,
                  above: int = 0) -> bool:
    """Append trades to the operational table (a Parquet table) as batch
    ``batch_id``, with identities above ``above`` and the table's largest id; a
    retried batch is not appended twice.  Returns True if rows were added."""
    from pyspark.sql.utils import AnalysisException

    from keyfold.sources.incremental import append_once
    try:
        base = max(above, spark.read.parquet(table_path).agg(F.max("txn_id")).first()[0] or 0)
    except AnalysisException:
        base = above
    return append_once(rows_for_table(trades, int(base)), table_path, batch_id)
