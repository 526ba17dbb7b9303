"""Keyed stream operators whose state is richer than an aggregate.

``stateful_stream`` runs user logic with per-key state, the same ``step``
function that ``keyfold.operators.udf.stateful_per_key`` runs over stored
tables.  ``temporal_join`` joins stream rows to the version of a table that was
valid at their own time, however the two arrive.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class UserLogic(StatefulProcessor):
    """Keeps what ``step`` returns as state, one value per key; None drops the key's state."""

    def __init__(self, step: Callable, order: str, columns: Sequence[str]):
        self.step, self.order, self.columns = step, order, list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "pickled binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ordered = pd.concat(list(rows)).sort_values(self.order, kind="stable", ignore_index=True)
        before = pickle.loads(self.state.get()[0]) if self.state.exists() else None
        records, after = self.step(key[0], ordered, before)
        if after is not None:
            self.state.update((pickle.dumps(after),))
        elif before is not None:
            self.state.clear()
        yield pd.DataFrame(records, columns=self.columns)

    def close(self) -> None:
        pass


def stateful_stream(df: DataFrame, key: str, order: str, step: Callable, schema: str) -> DataFrame:
    """Run ``step(key, rows, state) -> (records, state)`` over a stream.

    A micro-batch's rows of a key come in ``order``; the state (any value that
    can be pickled) lives in the state store, so a restart goes on with it.
    The results equal ``stateful_per_key`` over the stored feed if rows arrive in order across
    micro-batches.  Rows with a null key are skipped.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]
    return df.where(F.col(key).isNotNull()).groupBy(key).transformWithStateInPandas(
        UserLogic(step, order, columns), schema, "Append", "None")


class VersionedLookup(StatefulProcessor):
    """Buffers a key's stream rows until no earlier table version can arrive any more.

    State: the table's versions, and the waiting rows in chunks by period of
    their time.  A timer at each period's end releases its rows once the
    watermark passes.  Versions that no waiting row can need are dropped.
    """

    def __init__(self, columns: Sequence[str], value: str, period_ms: int):
        self.columns, self.value, self.period = list(columns), value, period_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getValueState("versions", "pickled binary")
        self.waiting = handle.getMapState("waiting", "period long, chunk long", "pickled binary")
        self.chunks = handle.getValueState("chunks", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        chunk = self.chunks.get()[0] if self.chunks.exists() else 0
        new = []
        for pdf in rows:
            new.append(pdf.loc[pdf["tj_version"], ["tj_at", "tj_order", "tj_value"]])
            events = pdf[~pdf["tj_version"]]
            for period, part in events.groupby(events["tj_at"] // (self.period * 1000)):
                self.waiting.updateValue((int(period), chunk), (pickle.dumps(part[["tj_at", *self.columns]]),))
                self.handle.registerTimer((int(period) + 1) * self.period)
                chunk += 1
        self.chunks.update((chunk,))
        new = pd.concat(new)
        if len(new):
            self._keep(pd.concat([self._known(), new]).sort_values(["tj_at", "tj_order"], kind="stable", ignore_index=True))
        return iter([])

    def _known(self) -> pd.DataFrame:
        if self.versions.exists():
            return pickle.loads(self.versions.get()[0])
        return pd.DataFrame({"tj_at": pd.Series(dtype="int64"), "tj_order": pd.Series(dtype="int64"), "tj_value": pd.Series(dtype=object)})

    def _keep(self, versions: pd.DataFrame) -> None:
        self.versions.update((pickle.dumps(versions),))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = expiredTimerInfo.getExpiryTimeInMs()
        ready = sorted(k for k in self.waiting.keys() if (k[0] + 1) * self.period <= end)
        known = self._known()
        if ready:
            rows = pd.concat([pickle.loads(self.waiting.getValue(k)[0]) for k in ready]).sort_values("tj_at", kind="stable")
            for k in ready:
                self.waiting.removeKey(k)
            found = known["tj_at"].searchsorted(rows["tj_at"], side="right") - 1
            values = known["tj_value"].to_numpy(dtype=object)
            rows[self.value] = [values[i] if i >= 0 else None for i in found]
            yield rows[[*self.columns, self.value]]
        passed = int(known["tj_at"].searchsorted(end * 1000, side="left")) - 1
        if passed > 0:   # the latest passed version still holds for rows to come
            self._keep(known.iloc[passed:].reset_index(drop=True))

    def close(self) -> None:
        pass


def temporal_join(stream: DataFrame, table: DataFrame, by: str, stream_time: str, table_time: str,
                  table_order: str, value: str, delay: str = "1 hour", period_ms: int = 60_000,
                  spread: int = 8) -> DataFrame:
    """Add to each stream row the ``value`` that ``table`` had for its key at the row's time.

    ``table`` is a stream of versions: the valid one has the greatest
    ``(table_time, table_order)`` up to the row's time; null if there is none.
    Both sides may arrive late by ``delay``, and a row is emitted when the watermark passes
    its period, so the result does not depend on micro-batches.  A
    key's rows are spread over ``spread`` groups, each with its own copy of the
    (much smaller) table side, so that a hot key has several tasks.  Rows
    without key or time are left out, as they match nothing.
    """
    columns = [c for c in stream.columns if c != by]
    rows = (stream.where(F.col(by).isNotNull() & F.col(stream_time).isNotNull())
            .withColumn("tj_time", F.col(stream_time)).withWatermark("tj_time", delay)
            .select("tj_time", F.col(by).alias("tj_key"), F.pmod(F.xxhash64(*columns), F.lit(spread)).cast("int").alias("tj_part"),
                    F.lit(False).alias("tj_version"), *stream.columns))
    versions = (table.where(F.col(by).isNotNull() & F.col(table_time).isNotNull())
                .withColumn("tj_time", F.col(table_time)).withWatermark("tj_time", delay)
                .select("tj_time", F.col(by).alias("tj_key"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("tj_part"),
                        F.lit(True).alias("tj_version"), F.col(table_order).cast("bigint").alias("tj_order"), F.col(value).alias("tj_value")))
    both = rows.unionByName(versions, allowMissingColumns=True).withColumn("tj_at", F.unix_micros("tj_time"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema),
                        f"`{value}` {table.schema[value].dataType.simpleString()}"])
    return both.groupBy("tj_key", "tj_part").transformWithStateInPandas(
        VersionedLookup(stream.columns, value, period_ms), schema, "Append", "EventTime")
