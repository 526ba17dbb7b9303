"""Raw log records: (topic, partition, offset, key, payload, log time).

A record is identified by (topic, src_partition, src_offset); a redelivered
copy repeats all its fields, so copies are removed by that identity.  Topics
are selected by name, by a start position per partition, or by a regular
expression over the whole name.  On disk a topic feed can be laid out as
``topic=<name>`` folders; a streaming reader over the parent folder then
discovers topics that appear while it runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyfold import schemas

RECORD_ID = ["topic", "src_partition", "src_offset"]
RECORD_COLUMNS = ["topic", "src_partition", "src_offset", "record_key", "payload", "record_ts"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (copies dropped)."""
    return records.dropDuplicates(RECORD_ID)


def start_condition(start: str | Mapping[int, int]) -> Column:
    """Offsets at or above each partition's first offset; partitions missing
    from the map start at their earliest record."""
    if start == "earliest" or not start:
        return F.lit(True)
    expr = F.lit(True)
    for part, first in sorted(start.items(), reverse=True):
        expr = F.when(F.col("src_partition") == F.lit(int(part)),
                      F.col("src_offset") >= F.lit(int(first))).otherwise(expr)
    return expr


def topic_from(records: DataFrame, topic: str, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records of one topic from the given start position, copies dropped."""
    return distinct_records(
        records.where((F.col("topic") == F.lit(topic)) & start_condition(start))
    ).select(*RECORD_COLUMNS)


def whole_name(regex: str) -> str:
    """Anchor a pattern so that it must match the entire topic name."""
    return f"^(?:{regex})$"


def topics_matching(records: DataFrame, regex: str) -> DataFrame:
    """Records of every topic whose whole name matches ``regex`` (case-sensitive)."""
    return distinct_records(records.where(F.col("topic").rlike(whole_name(regex)))).select(
        *RECORD_COLUMNS)


def stream_topics(spark: SparkSession, path: str, regex: str) -> DataFrame:
    """Stream the records of all ``topic=<name>`` folders under ``path`` whose
    name matches; a folder created later is read from its first file on."""
    return (spark.readStream.schema(schemas.TOPIC_RECORDS)
            .option("basePath", path).parquet(path)
            .where(F.col("topic").rlike(whole_name(regex))))


def next_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition), the offset a restarted reader continues from."""
    return records.groupBy("topic", "src_partition").agg(
        (F.max("src_offset") + 1).alias("next_offset"))


def saved_offsets(spark: SparkSession, offsets_path: str, topic: str) -> dict[int, int]:
    """Next offset per partition saved by earlier runs of ``read_new_records``."""
    try:
        rows = (spark.read.parquet(offsets_path).where(F.col("topic") == F.lit(topic))
                .groupBy("src_partition").agg(F.max("next_offset").alias("next_offset")).collect())
    except AnalysisException:
        return {}
    return {int(r.src_partition): int(r.next_offset) for r in rows}


def read_new_records(spark: SparkSession, records: DataFrame, topic: str, offsets_path: str,
                     handle) -> int:
    """Pass the records of ``topic`` not read by earlier runs to ``handle``,
    then save the next offset per partition, so a restart continues there.
    Returns the number of records handled.  The saved offsets form one row per
    (topic, partition) per run; only a handful of rows per partition, however
    large the topic."""
    start = saved_offsets(spark, offsets_path, topic)
    batch = topic_from(records, topic, start or "earliest").cache()
    n = batch.count()
    if n:
        handle(batch)
        next_offsets(batch).coalesce(1).write.mode("append").parquet(offsets_path)
    batch.unpersist()
    return n


def kafka_records(spark: SparkSession, bootstrap_servers: str, subscribe_pattern: str | None = None,
                  topics: str | None = None, starting_offsets: str = "earliest",
                  streaming: bool = True) -> DataFrame:
    """Records of a Kafka cluster in the log-record layout (requires the
    Spark Kafka connector on the classpath).  ``starting_offsets`` takes
    ``earliest``, ``latest`` or Spark's JSON per-partition form."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    reader = (reader.option("subscribePattern", subscribe_pattern) if subscribe_pattern
              else reader.option("subscribe", topics))
    raw = reader.option("startingOffsets", starting_offsets).load()
    return raw.select("topic", F.col("partition").alias("src_partition"),
                      F.col("offset").alias("src_offset"),
                      F.col("key").cast("string").alias("record_key"),
                      F.col("value").cast("string").alias("payload"),
                      F.col("timestamp").alias("record_ts"))
