"""User-supplied functions over keyed feeds, run as Arrow-batched pandas code.

Column expressions are always preferred; these helpers are for logic a
column cannot state.

* ``map_values``: a function on each batch of values; keys pass unchanged.
* ``fold_per_key``: a user aggregate given as initial value, add and merge.
  Each input partition folds its own rows first (map-side combine), so the
  final merge of a key sees at most one partial state per input partition,
  however many rows the key has.
* ``fold_batches``: the same aggregate written batch-wise: ``add`` turns a
  batch of rows into partial rows (one per key), ``merge`` combines partial
  rows.  No Python runs per group, so it suits many small groups (windows).
* ``stateful_per_key``: user logic with per-key state that must see a key's
  rows in order.  Rows are hash-partitioned by key and sorted within each
  partition, then streamed through the function batch by batch; memory holds
  one key's state, never a whole key's rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def map_values(df: DataFrame, keys: Sequence[str],
               fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to the value columns (all but ``keys``) of every batch;
    the result has the key columns followed by ``fn``'s columns."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf[values].reset_index(drop=True))
            yield pd.concat([pdf[keys].reset_index(drop=True), out.reset_index(drop=True)], axis=1)

    return df.mapInPandas(run, schema)


def fold_per_key(df: DataFrame, keys: Sequence[str], initial: Callable[[], dict],
                 add: Callable[[dict, pd.DataFrame], dict], merge: Callable[[dict, dict], dict],
                 schema: str, finish: Callable[[dict], dict] | None = None) -> DataFrame:
    """Aggregate per key with user functions.

    ``add(state, rows)`` folds a pandas frame of one key's rows into a state
    dict, ``merge(a, b)`` combines two states, ``finish(state)`` maps the final
    state to the output fields (default: the state itself).  ``schema`` gives
    the output: the keys, then the finished fields.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = StructType([*key_fields, StructField("_state", StringType())])

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, dict] = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if pd.isna(k) else k for k in key)
                states[key] = add(states.get(key) or initial(), rows)
        if states:
            out = pd.DataFrame([list(k) for k in states], columns=keys)
            out["_state"] = [json.dumps(s) for s in states.values()]
            yield out

    partials = df.mapInPandas(fold_partition, partial_schema)
    done = finish or (lambda s: s)
    out_columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A key's partial states all land in one shuffle partition; there are
        # at most as many per key as the input had partitions.
        states: dict[tuple, dict] = {}
        for pdf in batches:
            keys_seen = pdf[keys].itertuples(index=False, name=None)
            for key, raw in zip(keys_seen, pdf["_state"].tolist()):
                key = tuple(None if pd.isna(k) else k for k in key)
                part = json.loads(raw)
                states[key] = merge(states[key], part) if key in states else merge(initial(), part)
        rows = []
        for key, state in states.items():
            row = dict(zip(keys, key))
            row.update(done(state))
            rows.append(row)
        yield pd.DataFrame(rows, columns=out_columns)

    return partials.repartition(*keys).mapInPandas(merge_partition, schema)


def fold_batches(df: DataFrame, keys: Sequence[str], add: Callable[[pd.DataFrame], pd.DataFrame],
                 merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str,
                 schema: str | None = None,
                 finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Aggregate per key with batch-wise user functions.

    ``add(rows)`` maps a pandas batch of input rows to partial rows (the keys
    and state columns of ``partial_schema``, at most one row per key);
    ``merge(partials)`` maps any frame of partial rows to one row per key.
    An empty aggregate is the initial value.  Each input partition merges its
    partials before the shuffle, and after it each shuffle partition merges
    what arrives, so memory holds one partial row per key present, never a
    group's rows.  ``finish`` maps merged partials to ``schema`` (default:
    the partial rows themselves).
    """
    keys = list(keys)

    def merged(acc: pd.DataFrame | None, pending: list[pd.DataFrame]) -> pd.DataFrame | None:
        frames = ([acc] if acc is not None else []) + pending
        return merge(pd.concat(frames, ignore_index=True)) if frames else acc

    def combine(parts: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
        # Merge when the pending partials outgrow the merged ones, so each
        # partial row is merged a logarithmic number of times at most.
        acc, pending, waiting = None, [], 0
        for part in parts:
            if len(part):
                pending.append(part)
                waiting += len(part)
            if waiting > max(len(acc) if acc is not None else 0, 65536):
                acc, pending, waiting = merged(acc, pending), [], 0
        return merged(acc, pending)

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = combine(add(pdf) for pdf in batches)
        if acc is not None and len(acc):
            yield acc

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = combine(batches)
        if acc is not None and len(acc):
            yield finish(acc) if finish else acc

    partials = df.mapInPandas(fold_partition, partial_schema)
    return partials.repartition(*keys).mapInPandas(merge_partition, schema or partial_schema)


def stateful_per_key(df: DataFrame, key: str, order: str,
                     step: Callable[[object, pd.DataFrame, object], tuple[list, object]],
                     schema: str, partitions: int | None = None) -> DataFrame:
    """Run ``step(key, rows, state) -> (records, state)`` over each key's rows
    in ``order``; ``rows`` is the key's next chunk, ``state`` starts as None.
    ``records`` are tuples in ``schema`` order.  Rows with a null key are
    skipped."""
    keyed = df.where(F.col(key).isNotNull())
    parts = keyed.repartition(partitions, key) if partitions else keyed.repartition(key)
    ordered = parts.sortWithinPartitions(key, order)
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            out: list = []
            values = pdf[key].to_numpy()
            cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                k = values[start]
                if k != current:
                    current, state = k, None
                records, state = step(k, pdf.iloc[start:end], state)
                out.extend(records)
            yield pd.DataFrame(out, columns=columns)

    return ordered.mapInPandas(run, schema)
