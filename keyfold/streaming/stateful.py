"""Stateful stream processors for work that depends on a key's arrival order.

Both processors keep a small state per key (a running total, or the last 20
prices and volumes with a trade count) in Spark's state store, so a restart
resumes from the checkpoint.  Within a micro-batch a key's rows are sorted by
``seq``; across micro-batches the feed must arrive in ``seq`` order, which is
what arrival order means.  The results then equal the batch forms in
``keyfold.plans.retail.running_rewards`` and
``keyfold.operators.performance.moving_stats``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

REWARD_OUTPUT = ("seq long, customer_id string, member string, purchase_total double, points int, "
                 "total_points long")
STATS_OUTPUT = ("seq long, symbol string, trade_number long, average_price double, "
                "average_volume double, price_differential double, share_differential double, "
                "share_price double, shares int, record_ts timestamp")


class RunningPoints(StatefulProcessor):
    """Per customer: each purchase's points and the running total so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        start = self.total.get()[0] if self.total.exists() else 0
        totals = start + pdf["points"].fillna(0).astype("int64").cumsum()
        pdf["total_points"] = totals.astype("int64")
        self.total.update((int(totals.iloc[-1]),))
        yield pdf[["seq", "customer_id", "member", "purchase_total", "points", "total_points"]]

    def close(self) -> None:
        pass


class MovingStats(StatefulProcessor):
    """Per symbol: trade number, 20-trade moving averages and differentials."""

    def __init__(self, n: int = 20):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.window = handle.getValueState(
            "window", "count long, prices array<double>, volumes array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = self.n
        pdf = pd.concat(list(rows)).sort_values("seq", kind="stable", ignore_index=True)
        if self.window.exists():
            count, prices, volumes = self.window.get()
            prices, volumes = list(prices), list(volumes)
        else:
            count, prices, volumes = 0, [], []
        out = {"seq": [], "symbol": [], "trade_number": [], "average_price": [], "average_volume": [],
               "price_differential": [], "share_differential": []}
        for seq, price, shares in zip(pdf["seq"].tolist(), pdf["share_price"].tolist(),
                                      pdf["shares"].tolist()):
            count += 1
            shares = float(shares)
            before_p, before_v = prices[-n:], volumes[-n:]
            prices.append(price)
            volumes.append(shares)
            prices, volumes = prices[-n:], volumes[-n:]
            out["seq"].append(seq)
            out["symbol"].append(key[0])
            out["trade_number"].append(count)
            out["average_price"].append(_mean(prices) if count >= n else None)
            out["average_volume"].append(_mean(volumes) if count >= n else None)
            out["price_differential"].append(_differential(price, before_p) if count > n else 0.0)
            out["share_differential"].append(_differential(shares, before_v) if count > n else 0.0)
        self.window.update((count, prices, volumes))
        yield pd.DataFrame(out).assign(share_price=pdf["share_price"], shares=pdf["shares"],
                                       record_ts=pdf["record_ts"])

    def close(self) -> None:
        pass


ALERT_OUTPUT = ("symbol string, tick_ts timestamp, last_seq long, current_price double, "
                "current_volume int, price_differential double, share_differential double, "
                "average_price double, average_volume double")
_SNAPSHOT = ("seq long, price double, volume int, price_differential double, "
             "share_differential double, average_price double, average_volume double")


class PerformanceAlerts(StatefulProcessor):
    """Per symbol: moving statistics per trade and alerts on event-time ticks.

    Ticks are multiples of ``period_ms`` on the arrival time.  For every tick
    in which the symbol received trades, the statistics of its latest trade
    (greatest ``seq``) in that tick are kept as a pending snapshot, with a
    timer at the tick.  When the watermark passes ticks, they are processed
    in order up to the watermark: the state is the latest of the previous
    state and the pending snapshots up to the tick, and every alerting state
    is emitted at every tick, so idle symbols keep alerting.  A timer after
    the watermark keeps an alerting symbol going.  Rows behind the watermark
    are late and ignored.
    """

    def __init__(self, period_ms: int = 15_000, threshold_pct: float = 0.02, n: int = 20):
        self.period_ms, self.threshold, self.n = period_ms, threshold_pct, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.window = handle.getValueState(
            "window", "count long, prices array<double>, volumes array<double>")
        self.pending = handle.getMapState("pending", "tick long", _SNAPSHOT)
        self.current = handle.getValueState("current", _SNAPSHOT)
        self.done = handle.getValueState("done", "tick long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n, p = self.n, self.period_ms
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        if self.window.exists():
            count, prices, volumes = self.window.get()
            prices, volumes = list(prices), list(volumes)
        else:
            count, prices, volumes = 0, [], []
        for seq, price, shares, arrival_us in zip(pdf["seq"].tolist(), pdf["share_price"].tolist(),
                                                  pdf["shares"].tolist(), pdf["arrival_us"].tolist()):
            count += 1
            volume = float(shares)
            before_p, before_v = prices[-n:], volumes[-n:]
            prices, volumes = (prices + [price])[-n:], (volumes + [volume])[-n:]
            snap = (int(seq), float(price), int(shares),
                    _differential(price, before_p) if count > n else 0.0,
                    _differential(volume, before_v) if count > n else 0.0,
                    _mean(prices) if count >= n else None,
                    _mean(volumes) if count >= n else None)
            tick = (int(arrival_us) // (p * 1000) + 1) * p
            held = self.pending.getValue((tick,)) if self.pending.containsKey((tick,)) else None
            if held is None or held[0] < snap[0]:
                self.pending.updateValue((tick,), snap)
                self.handle.registerTimer(tick)
        self.window.update((count, prices, volumes))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        p = self.period_ms
        watermark = timerValues.getCurrentWatermarkInMs()
        last = max(expiredTimerInfo.getExpiryTimeInMs(), (watermark // p) * p)
        done = self.done.get()[0] if self.done.exists() else None
        if done is not None and done >= last:
            return iter([])
        ready = sorted((t, snap) for (t,), snap in self.pending.iterator() if t <= last)
        state = self.current.get() if self.current.exists() else None
        tick = ready[0][0] if done is None and ready else (done + p if done is not None else last)
        out: list[tuple] = []
        for t, snap in ready:
            if state is not None and _alerts(state, self.threshold):
                out.extend((tk, state) for tk in range(tick, t, p))
            if state is None or snap[0] > state[0]:
                state = snap
            self.pending.removeKey((t,))
            tick = max(tick, t)
        if state is not None:
            if _alerts(state, self.threshold):
                out.extend((tk, state) for tk in range(tick, last + 1, p))
                self.handle.registerTimer(last + p)
            self.current.update(state)
        self.done.update((last,))
        if not out:
            return iter([])
        return iter([_alert_rows(key[0], out)])

    def close(self) -> None:
        pass


class ClockAlerts(StatefulProcessor):
    """Per symbol: moving statistics per trade and alerts on the wall clock.

    While the latest trade's statistics reach the threshold, a processing-time
    timer stands at the next tick (a multiple of ``period_ms``).  It emits the
    statistics known when it fires, once for every tick since the last one,
    whether or not new trades arrived.
    """

    def __init__(self, period_ms: int = 10_000, threshold_pct: float = 0.02, n: int = 20):
        self.period_ms, self.threshold, self.n = period_ms, threshold_pct, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.window = handle.getValueState("window", "count long, prices array<double>, volumes array<double>")
        self.current = handle.getValueState("current", _SNAPSHOT)
        self.next_tick = handle.getValueState("next_tick", "tick long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n = self.n
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        count, prices, volumes = self.window.get() if self.window.exists() else (0, [], [])
        prices = [*prices, *pdf["share_price"].astype(float)]
        volumes = [*volumes, *pdf["shares"].astype(float)]
        count += len(pdf)
        self.current.update((
            int(pdf["seq"].iloc[-1]), prices[-1], int(volumes[-1]),
            _differential(prices[-1], prices[-n - 1:-1]) if count > n else 0.0,
            _differential(volumes[-1], volumes[-n - 1:-1]) if count > n else 0.0,
            _mean(prices[-n:]) if count >= n else None, _mean(volumes[-n:]) if count >= n else None))
        self.window.update((count, prices[-n:], volumes[-n:]))
        if _alerts(self.current.get(), self.threshold) and not self.next_tick.exists():
            self._wait(timerValues.getCurrentProcessingTimeInMs())
        return iter([])

    def _wait(self, now: int) -> None:
        tick = (now // self.period_ms + 1) * self.period_ms
        self.next_tick.update((tick,))
        self.handle.registerTimer(tick)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, state = timerValues.getCurrentProcessingTimeInMs(), self.current.get()
        if not _alerts(state, self.threshold):
            self.next_tick.clear()
            return iter([])
        ticks = range(expiredTimerInfo.getExpiryTimeInMs(), now + 1, self.period_ms)
        self._wait(now)
        return iter([_alert_rows(key[0], [(t, state) for t in ticks])])

    def close(self) -> None:
        pass


def _alert_rows(symbol: str, alerts: list[tuple[int, tuple]]) -> pd.DataFrame:
    """One row per (tick, statistics) in the columns of ``ALERT_OUTPUT``."""
    frame = pd.DataFrame([s for _, s in alerts], columns=[
        "last_seq", "current_price", "current_volume", "price_differential", "share_differential",
        "average_price", "average_volume"])
    frame.insert(0, "tick_ts", pd.to_datetime([t for t, _ in alerts], unit="ms"))
    frame.insert(0, "symbol", symbol)
    return frame


def _alerts(state: tuple, threshold: float) -> bool:
    return any(d is not None and d >= threshold for d in (state[3], state[4]))


def _mean(xs: list[float]) -> float:
    total = 0.0
    for x in xs:
        total += x
    return total / len(xs)


def _differential(x: float, previous: list[float]) -> float | None:
    mean = _mean(previous)
    return None if mean == 0 else (x / mean - 1.0) * 100.0


def running_points_stream(rewards: DataFrame) -> DataFrame:
    """Running reward totals on a stream of reward records (see ``RunningPoints``)."""
    return rewards.groupBy("customer_id").transformWithStateInPandas(
        RunningPoints(), REWARD_OUTPUT, "Append", "None")


def moving_stats_stream(trades: DataFrame, n: int = 20) -> DataFrame:
    """Moving statistics on a stream of trades with symbol, price and shares set."""
    base = trades.where("symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL").select(
        "symbol", "seq", "share_price", "shares", "record_ts")
    return base.groupBy("symbol").transformWithStateInPandas(MovingStats(n), STATS_OUTPUT, "Append", "None")


def performance_alerts_stream(trades: DataFrame, delay: str = "1 hour", period_ms: int = 15_000,
                              threshold_pct: float = 0.02) -> DataFrame:
    """Alerts on a stream of trades; ticks follow the arrival-time watermark."""
    from pyspark.sql import functions as F
    base = (trades.where("symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL")
            .withWatermark("record_ts", delay)
            .select("symbol", "seq", "share_price", "shares", "record_ts",
                    F.unix_micros("record_ts").alias("arrival_us")))
    return base.groupBy("symbol").transformWithStateInPandas(
        PerformanceAlerts(period_ms, threshold_pct), ALERT_OUTPUT, "Append", "EventTime")


def clock_alerts_stream(trades: DataFrame, period_ms: int = 10_000, threshold_pct: float = 0.02) -> DataFrame:
    """Alerts on a stream of trades; ticks follow the wall clock (see ``ClockAlerts``)."""
    base = trades.where("symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL").select(
        "symbol", "seq", "share_price", "shares")
    return base.groupBy("symbol").transformWithStateInPandas(
        ClockAlerts(period_ms, threshold_pct), ALERT_OUTPUT, "Append", "ProcessingTime")
