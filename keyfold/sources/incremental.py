"""Incremental ingest of an operational table by a rising id column, and
idempotent appends to a table.

The *mark* is the largest id already ingested.  Each run reads only rows
above it, writes them out, and only then records the new mark, so a failed
run is simply repeated and a rerun without new rows changes nothing.  Marks
are kept as a small append-only Parquet table (one row per run) in shared
storage; the current mark is its maximum.

The source can be any DataFrame: ``spark.read.parquet`` of a table folder or
``jdbc_table`` for a database, where the id bound is pushed into the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def rows_above(rows: DataFrame, id_col: str, mark: int | None) -> DataFrame:
    """Rows whose id is above ``mark`` (all rows when there is no mark)."""
    return rows if mark is None else rows.where(F.col(id_col) > F.lit(mark))


def read_mark(spark: SparkSession, marks_path: str) -> int | None:
    """The saved mark, or None before the first run."""
    try:
        row = spark.read.parquet(marks_path).agg(F.max("mark")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def save_mark(spark: SparkSession, marks_path: str, run_id: str, mark: int) -> None:
    spark.createDataFrame([(run_id, int(mark))], "run_id string, mark long").coalesce(1) \
        .write.mode("append").parquet(marks_path)


def ingest_new_rows(spark: SparkSession, source: DataFrame, id_col: str, marks_path: str,
                    write: Callable[[DataFrame], None], run_id: str) -> int:
    """One incremental run: read rows above the saved mark, pass them to
    ``write``, then save the new mark.  Returns the number of rows read."""
    mark = read_mark(spark, marks_path)
    batch = rows_above(source, id_col, mark).cache()
    stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max(id_col).alias("hi")).first()
    if stats["n"] == 0:
        batch.unpersist()
        return 0
    # Bounded by the mark about to be saved: if a lost executor makes Spark
    # recompute the batch from a source that has grown meanwhile, the write
    # still holds exactly the rows the new mark covers.
    write(batch.where(F.col(id_col) <= F.lit(stats["hi"])))
    save_mark(spark, marks_path, run_id, stats["hi"])
    batch.unpersist()
    return int(stats["n"])


def jdbc_table(spark: SparkSession, url: str, table: str, id_col: str, mark: int | None,
               properties: dict[str, str] | None = None, partitions: int = 8,
               upper: int | None = None) -> DataFrame:
    """Rows of a database table above ``mark``, read in ``partitions``
    parallel id ranges (the bound is pushed into each range query)."""
    props = dict(properties or {})
    if upper is None:
        return rows_above(spark.read.jdbc(url, table, properties=props), id_col, mark)
    # The bounds only set the ranges' width; the first and last range are open.
    return rows_above(spark.read.jdbc(url, table, column=id_col, lowerBound=(mark or 0) + 1, upperBound=upper,
                                      numPartitions=partitions, properties=props), id_col, mark)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written folder has the marker that Spark leaves once a whole write is committed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def append_once(df: DataFrame, table_path: str, batch_id: str) -> bool:
    """Append ``df`` to a Parquet table as batch ``batch_id`` unless that
    batch is already there whole; a retried batch therefore lands once, and one
    that broke off is written anew.  Returns True when rows were written."""
    target = f"{table_path.rstrip('/')}/batch_id={batch_id}"
    if is_complete(df.sparkSession, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table; the database assigns identities."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
