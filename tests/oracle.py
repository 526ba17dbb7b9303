"""Run the reference SQL of a job in DuckDB and compare results with Spark.

Both results are reduced to multisets of normalized rows: timestamps become
UTC epoch microseconds, floats are rounded to 9 significant digits, nested
rows and lists become tuples.  Rows that still differ are matched again with
a relative tolerance, since sums of doubles depend on the order of addition.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["trades", "purchases", "click_events", "ticker_updates", "beer_orders", "industry_news",
         "company_names", "customer_names", "trade_rows", "topic_records", "trade_intake", "click_intake"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, root: str, sql: str, max_report: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(root, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = Counter(tuple(norm(x) for x in r) for r in s_rows)
    b = Counter(tuple(norm(x) for x in r) for r in d_rows)
    if a == b:
        return None
    if _close_multisets(list((a - b).elements()), list((b - a).elements())):
        return None
    only_s = list((a - b).elements())[:max_report]
    only_d = list((b - a).elements())[:max_report]
    return (f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
            f"only in spark {only_s}; only in sql {only_d}")


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.4g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close_multisets(xs: list, ys: list) -> bool:
    if len(xs) != len(ys):
        return False
    xs = sorted(xs, key=lambda r: repr(_coarse(r)))
    ys = sorted(ys, key=lambda r: repr(_coarse(r)))
    return all(_close(p, q) for p, q in zip(xs, ys))
