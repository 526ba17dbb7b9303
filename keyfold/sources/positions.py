"""A stored log as a stream source with positions, as a log broker's consumer has them.

The position is the next offset of every topic partition.  A stream starts at the
earliest records, behind the latest ones or at given offsets, and Spark keeps its
position in the checkpoint, so a restart continues there.  Records below the
position are never read again: redelivered copies fall away at any age, without
a state that remembers every record.

A log's records land in the order of their offsets within a partition; a file
that brings older offsets than the position holds copies.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from keyfold import schemas

FORMAT = "stored_log"
# Offsets that one task reads at most.
TASK_OFFSETS = 200_000
_ARROW = pa.schema([("topic", pa.string()), ("src_partition", pa.int32()), ("src_offset", pa.int64()),
                    ("record_key", pa.string()), ("payload", pa.string()), ("record_ts", pa.timestamp("us", tz="UTC"))])


def stream_records(spark: SparkSession, path: str, topics: str, start: str | Mapping[str, Mapping[int, int]] = "earliest") -> DataFrame:
    """Stream each record of the log under ``path`` once, for all topics whose whole name matches the pattern ``topics``.

    ``start`` is ``earliest``, ``latest`` or a first offset per topic and
    partition; partitions without one, and those that appear later, start at their earliest
    record.  It counts for a new checkpoint only.  ``path`` holds Parquet files,
    in ``topic=<name>`` folders or not, on storage that pyarrow reaches.
    """
    spark.dataSource.register(StoredLog)
    wanted = start if isinstance(start, str) else json.dumps(start)
    return spark.readStream.format(FORMAT).option("topics", topics).option("start", wanted).load(path)


class StoredLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return schemas.TOPIC_RECORDS

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return LogReader(self.options["path"], self.options["topics"], self.options.get("start", "earliest"))


@dataclass
class OffsetRange(InputPartition):
    """Offsets of one topic partition from ``first`` up to ``end``, and the files that may hold them."""

    topic: str
    part: int
    first: int
    end: int
    files: list[str] = field(default_factory=list)


class LogReader(DataSourceStreamReader):
    def __init__(self, path: str, topics: str, start: str):
        self.path, self.start = path.removeprefix("file:"), start
        self.topics = re.compile(topics)
        self.held: dict[str, list[tuple[str, int, int, int]]] = {}   # file: its (topic, partition, first, last)

    def _log(self, files: Sequence[str] | None = None) -> pads.Dataset:
        # The folder names are read by themselves, since a list of files has no common schema with them.
        return pads.dataset(self.path if files is None else list(files), format="parquet",
                            partitioning=pads.partitioning(pa.schema([("topic", pa.string())]), flavor="hive"))

    def _ranges(self) -> dict[str, list[tuple[str, int, int, int]]]:
        """Offsets per file; only new files are opened, for three columns."""
        try:
            log = self._log()
        except FileNotFoundError:
            return {}
        for part in log.get_fragments():
            if part.path not in self.held:
                found = part.to_table(schema=log.schema, columns=["topic", "src_partition", "src_offset"]).group_by(
                    ["topic", "src_partition"]).aggregate([("src_offset", "min"), ("src_offset", "max")]).to_pylist()
                self.held[part.path] = [(r["topic"], r["src_partition"], r["src_offset_min"], r["src_offset_max"])
                                        for r in found if r["topic"] is not None and self.topics.fullmatch(r["topic"])]
        return self.held

    def initialOffset(self) -> dict:
        if self.start == "latest":
            return self.latestOffset()
        return {} if self.start == "earliest" else json.loads(self.start)

    def latestOffset(self) -> dict:
        ends: dict[str, dict[str, int]] = {}
        for ranges in self._ranges().values():
            for topic, part, _, last in ranges:
                parts = ends.setdefault(topic, {})
                parts[str(part)] = max(parts.get(str(part), 0), last + 1)
        return ends

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        held: dict[tuple[str, int], list[tuple[int, int, str]]] = {}
        for file, ranges in self._ranges().items():
            for topic, part, first, last in ranges:
                held.setdefault((topic, part), []).append((first, last, file))
        out = []
        for topic, parts in end.items():
            for part, stop in parts.items():
                files = held.get((topic, int(part)), [])
                at = start.get(topic, {}).get(part, min((f[0] for f in files), default=stop))
                for first in range(at, stop, TASK_OFFSETS):
                    upto = min(first + TASK_OFFSETS, stop)
                    inside = [f for low, high, f in files if low < upto and high >= first]
                    if inside:
                        out.append(OffsetRange(topic, int(part), first, upto, inside))
        return out

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        own = ((pc.field("src_partition") == partition.part) & (pc.field("src_offset") >= partition.first)
               & (pc.field("src_offset") < partition.end) & (pc.field("topic") == partition.topic))
        rows = self._log(partition.files).to_table(filter=own, columns=_ARROW.names).cast(_ARROW).sort_by("src_offset")
        at = rows["src_offset"].combine_chunks()
        if len(at):   # copies stand side by side now
            first = pa.concat_arrays([pa.array([True]), pc.not_equal(at[1:], at[:-1])])
            yield from rows.filter(first).to_batches(max_chunksize=10_000)
