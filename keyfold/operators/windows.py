"""Fixed time windows: tumbling and hopping, aligned to the epoch.

Windows are ``[start, start + size)``: a row exactly on a boundary belongs to
the later window.  ``window_aggregate`` is a plain ``groupBy(window(...))``, so
partial aggregation runs before the shuffle and hot keys are combined early.
``hopping_counts`` serves keys with few rows a window, which nothing combines:
there a hash table of every row's windows would only take memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 64   # slides after which a key's rows may go to another task


def window_aggregate(df: DataFrame, keys: Sequence[str], time: Column | str, size: str,
                     aggs: Mapping[str, Column], slide: str | None = None) -> DataFrame:
    """Aggregate per key and window; with ``slide`` the windows hop, so a row
    lies in ``size / slide`` windows.  Returns the keys, ``window_start``,
    ``window_end`` and one column per entry of ``aggs``."""
    time = F.col(time) if isinstance(time, str) else time
    win = F.window(time, size, slide) if slide else F.window(time, size)
    return (df.where(time.isNotNull())
            .groupBy(*keys, win.alias("_win"))
            .agg(*[a.alias(n) for n, a in aggs.items()])
            .select(*keys, F.col("_win.start").alias("window_start"),
                    F.col("_win.end").alias("window_end"), *aggs.keys()))


def hopping_counts(df: DataFrame, keys: Sequence[str], time: Column | str, size: str, slide: str,
                   name: str = "count") -> DataFrame:
    """Rows per key and hopping window, as ``window_aggregate`` counts them.

    Rows are sorted, and each window is counted at its last row by looking back,
    so rows are repeated for their windows only on output.  A key's rows are dealt
    out by spans of time; those whose windows start in two spans go to both.
    """
    time = F.col(time) if isinstance(time, str) else time
    step = pd.Timedelta(slide) // pd.Timedelta(microseconds=1)
    n, rest = divmod(pd.Timedelta(size) // pd.Timedelta(microseconds=1), step)
    if rest or df.isStreaming:
        return window_aggregate(df, keys, time, size, {name: F.count(F.lit(1))}, slide)

    micros = F.unix_micros(time.cast("timestamp"))
    span = lambda pane: F.floor(pane / SPAN)
    rows = (df.where(time.isNotNull())
            .select(*keys, ((micros - F.pmod(micros, F.lit(step))) / step).cast("long").alias("_pane"))
            .select("*", F.explode(F.array_distinct(F.array(span(F.col("_pane") - (n - 1)), span(F.col("_pane"))))).alias("_span")))
    own = Window.partitionBy(*keys, "_span").orderBy("_pane")
    back = [F.count(F.lit(1)).over(own.rangeBetween(-i, 0)).alias(f"_back{i}") for i in range(n)]
    following = F.lead("_pane").over(own).alias("_next")
    windows = F.array(*[F.struct((F.col("_pane") - i).alias("start"), F.col(f"_back{i}").alias("n")) for i in range(n)])
    ends_here = lambda w: (span(w["start"]) == F.col("_span")) & (F.col("_next").isNull() | (F.col("_next") >= w["start"] + n))
    start = lambda shift: F.timestamp_micros((F.col("_win.start") + shift) * step)
    return (rows.select("*", *back, following)
            .select(*keys, F.explode(F.filter(windows, ends_here)).alias("_win"))
            .select(*keys, start(0).alias("window_start"), start(n).alias("window_end"), F.col("_win.n").alias(name)))
