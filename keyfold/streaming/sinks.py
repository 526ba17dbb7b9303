"""Streaming sinks that survive retries and restarts.

A micro-batch may be run again after a failure.  ``write_once`` stores each
batch's rows under ``<path>/batch_id=<n>`` and skips a batch whose folder was
already committed, so every batch lands exactly once and the output stays
one table (partitioned by ``batch_id``) for readers.  ``fan_out`` persists a
batch once and feeds several outputs from it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Transform = Callable[[DataFrame], DataFrame]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its ``_SUCCESS`` marker at ``path``."""
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_once(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> bool:
    """Write one batch's rows unless that batch is already committed."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    if is_committed(df.sparkSession, target):
        return False
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return True


def fan_out(outputs: Mapping[str, tuple[Transform, str]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to each path."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for transform, path in outputs.values():
                write_once(transform(batch), path, batch_id)
        finally:
            batch.unpersist()
    return run


def read_latest(spark: SparkSession, changes_path: str, key: str) -> DataFrame:
    """Current table from an update-mode changelog written by ``write_once``:
    per key, the row of the greatest batch."""
    changes = spark.read.parquet(changes_path)
    cols = [c for c in changes.columns if c not in (key, "batch_id")]
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_l"))
            .select(key, "_l.*"))
