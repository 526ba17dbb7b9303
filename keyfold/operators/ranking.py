"""Top-k per group and rendered leaderboards.

Ranking runs over already-reduced rows (one per member, e.g. per symbol), so
each group's window holds only that group's members; ``row_number() <= k`` is
planned as a window group limit, which also cuts rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions import leaderboard_entry


def top_k(df: DataFrame, group: str, order: Sequence[Column], k: int = 5,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no gaps, ties broken by the later ``order`` terms) in
    each group; rows with a null group are left out."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.where(F.col(group).isNotNull())
            .withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))


def render_leaderboard(ranked: DataFrame, group: str, rank: str, symbol: str, amount: str,
                       out: str = "leaderboard") -> DataFrame:
    """One row per group: entries ``<rank>)<symbol>:<amount> `` in rank order."""
    entry = F.struct(F.col(rank).alias("r"), leaderboard_entry(rank, symbol, amount).alias("e"))
    return (ranked.groupBy(group)
            .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
            .select(group, F.array_join(F.transform("_entries", lambda x: x["e"]), "").alias(out)))
