"""Reports over the retail and market feeds.

Portfolio values, price bars, news impact, store days, cross-selling, loyalty
vouchers and feed lateness.  Where a report counts facts and not deliveries, a
row that equals another in every column but ``seq`` and ``record_ts`` is a
redelivery, and only the first one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions import event_time
from keyfold.operators import ordered
from keyfold.operators.joins import asof_join, lookup_join
from keyfold.operators.latest import latest_by_key
from keyfold.plans.markets import latest_customers
from keyfold.plans.retail import CORRELATION_WINDOW_SECONDS, running_rewards
from keyfold.sources.tables import read_table

VOUCHER_STEP = 1000
NEWS_SPAN_SECONDS = 30 * 60


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per distinct fact: that with the smallest ``seq``.  Copies are
    merged before the shuffle as well as after it."""
    payload = [c for c in feed.columns if c not in ("seq", "record_ts")]
    return (feed.groupBy(*payload).agg(F.min(F.struct("seq", "record_ts")).alias("_first"))
            .select(*payload, "_first.*"))


def clean_department() -> F.Column:
    return F.lower(F.trim("department"))


# --- market reports -----------------------------------------------------------------------

def portfolio_values(trades: DataFrame, ticker_updates: DataFrame, customer_names: DataFrame) -> DataFrame:
    """Per account and symbol: shares held, net cash paid, and value and gain
    at the latest price (null without one)."""
    complete = trades.where("customer_id IS NOT NULL AND symbol IS NOT NULL "
                            "AND shares IS NOT NULL AND share_price IS NOT NULL")
    sign = F.when(F.col("purchase"), 1).otherwise(-1)
    held = first_deliveries(complete).groupBy("customer_id", "symbol").agg(
        F.sum(sign * F.col("shares").cast("long")).alias("shares_held"),
        F.sum(sign * F.col("share_price") * F.col("shares")).alias("net_cost"))
    prices = latest_by_key(ticker_updates, "symbol", ["price"]).withColumnRenamed("price", "latest_price")
    priced = lookup_join(held, prices, "symbol", "symbol", ["latest_price"])
    named = lookup_join(priced, latest_customers(customer_names), "customer_id", "customer_id", ["customer_name"])
    value = F.col("shares_held") * F.col("latest_price")
    return named.select("customer_id", "symbol", "customer_name", "shares_held", "net_cost", "latest_price",
                        value.alias("market_value"), (value - F.col("net_cost")).alias("gain"))


def minute_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and
    minute of event time."""
    complete = trades.where("symbol IS NOT NULL AND share_price IS NOT NULL AND shares IS NOT NULL")
    timed = first_deliveries(complete).select(
        "symbol", "share_price", F.col("shares").cast("long").alias("shares"),
        F.struct(event_time().alias("t"), "seq").alias("at"))
    volume = F.sum("shares")
    return (timed.groupBy("symbol", F.window("at.t", "1 minute").alias("minute"))
            .agg(F.min_by("share_price", "at").alias("open"), F.max("share_price").alias("high"),
                 F.min("share_price").alias("low"), F.max_by("share_price", "at").alias("close"),
                 volume.alias("volume"), F.count(F.lit(1)).alias("trade_count"),
                 F.try_divide(F.sum(F.col("share_price") * F.col("shares")), volume).alias("vwap"))
            .select("symbol", F.col("minute.start").alias("minute_start"), "open", "high", "low", "close",
                    "volume", "trade_count", "vwap"))


def news_impact(news: DataFrame, trades: DataFrame, span_seconds: int = NEWS_SPAN_SECONDS) -> DataFrame:
    """Per headline, its industry's trades in the span before and after it.

    The edges of all spans, with the borders of the span-wide time slots they
    lie in, cut time into pieces.  Each trade is counted once, in its piece,
    however many headlines are near; a headline's figures are differences of
    running totals within the slots of its three edges.
    """
    span = F.lit(span_seconds * 1_000_000)
    headlines = news.where(F.col("headline").isNotNull() & F.col("industry").isNotNull()).select(
        "seq", "industry", "news_ts", F.unix_micros("news_ts").alias("at"))
    marks = F.array(F.col("at") - span, F.col("at"), F.col("at") + span)
    slot_start = F.floor(F.col("edge") / span).cast("long") * span
    edges = (headlines.select("industry", F.explode(marks).alias("edge")).distinct()
             .select("industry", F.explode(F.array("edge", slot_start, slot_start + span)).alias("edge"))
             .distinct().withColumn("edge_ts", F.timestamp_micros("edge")))

    timed = trades.where(F.col("industry").isNotNull()).select("industry", "shares", event_time().alias("t"))
    pieces = (asof_join(timed, edges, "industry", "t", "edge_ts", "edge", ["edge"], out="piece", bucket_seconds=60)
              .where(F.col("piece").isNotNull())
              .groupBy("industry", F.col("piece.edge").alias("edge"))
              .agg(F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("shares"), F.lit(0)).alias("shares")))
    slot = Window.partitionBy("industry", F.floor(F.col("edge") / span))
    earlier = slot.orderBy("edge").rowsBetween(Window.unboundedPreceding, -1)
    totals = edges.join(pieces, ["industry", "edge"], "left").select(
        "industry", "edge",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("trades", "shares")],
        *[F.coalesce(F.sum(c).over(slot), F.lit(0)).alias(f"{c}_slot") for c in ("trades", "shares")])

    # Edge 0 opens the span before the headline, 1 is the headline, 2 closes the span after it.
    reads = headlines.select("seq", "industry", "news_ts", F.posexplode(marks).alias("mark", "edge"))

    def between(column: str, opening: int) -> F.Column:
        return F.sum(F.when(F.col("mark") == opening, F.col(f"{column}_slot") - F.col(f"{column}_earlier"))
                     .when(F.col("mark") == opening + 1, F.col(f"{column}_earlier")).otherwise(0))

    figures = reads.join(totals, ["industry", "edge"]).groupBy("seq", "industry", "news_ts").agg(
        between("trades", 0).alias("trades_before"), between("trades", 1).alias("trades_after"),
        between("shares", 0).alias("shares_before"), between("shares", 1).alias("shares_after"))
    change = (F.try_divide(F.col("shares_after"), F.col("shares_before")) - 1) * 100
    return figures.withColumn("change_pct", change)


# --- retail reports -----------------------------------------------------------------------

def store_days(purchases: DataFrame) -> DataFrame:
    """Per store, day and department: purchases, buying customers, revenue and
    its share of the store's day."""
    revenue = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0.0))
    keys = ["store_id", "day", "department"]
    per_customer = (first_deliveries(purchases)
                    .select("store_id", F.to_date(F.coalesce("purchase_date", "record_ts")).alias("day"),
                            clean_department().alias("department"), "customer_id", revenue.alias("revenue"))
                    .groupBy(*keys, "customer_id")
                    .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue")))
    departments = per_customer.groupBy(*keys).agg(
        F.sum("purchases").alias("purchase_count"), F.count("customer_id").alias("customer_count"),
        F.sum("revenue").alias("revenue"))
    whole_day = F.sum("revenue").over(Window.partitionBy("store_id", "day"))
    return departments.withColumn("revenue_share", F.try_divide("revenue", whole_day))


def combined_departments(purchases: DataFrame, within_seconds: int = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """Pairs of departments that customers combine within the time limit.

    A customer's purchases are first reduced to one row per department and
    time slot as wide as the limit.  Departments of one slot are combined;
    those of neighbouring slots are if the last purchase of the earlier slot
    and the first of the later one are close enough.  No two purchases are
    ever paired.
    """
    limit = F.lit(within_seconds * 1_000_000)
    at = F.unix_micros("purchase_date")
    visits = (purchases.where("customer_id IS NOT NULL AND department IS NOT NULL AND purchase_date IS NOT NULL")
              .groupBy("customer_id", clean_department().alias("department"),
                       F.floor(at / limit).cast("long").alias("slot"))
              .agg(F.min(at).alias("first"), F.max(at).alias("last")))
    earlier = visits.select("customer_id", "slot", F.col("department").alias("one"), "last")
    later = visits.select("customer_id", F.col("department").alias("other"), "first",
                          F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"),
                          F.col("slot").alias("own_slot"))
    close = (F.col("own_slot") == F.col("slot")) | (F.col("first") - F.col("last") <= limit)
    both = (earlier.join(later, ["customer_id", "slot"]).where((F.col("one") != F.col("other")) & close)
            .select("customer_id", F.least("one", "other").alias("department_a"),
                    F.greatest("one", "other").alias("department_b")).distinct()
            .groupBy("department_a", "department_b").agg(F.count(F.lit(1)).alias("customers_both")))
    shoppers = visits.select("customer_id", "department").distinct()
    sizes = shoppers.groupBy("department").agg(F.count(F.lit(1)).alias("customers"))
    everyone = shoppers.select("customer_id").distinct().count()
    for side in ("a", "b"):
        both = both.join(sizes.select(F.col("department").alias(f"department_{side}"),
                                      F.col("customers").alias(f"customers_{side}")), f"department_{side}")
    lift = (F.col("customers_both") * F.lit(float(everyone))
            / (F.col("customers_a").cast("double") * F.col("customers_b")))
    return both.select("department_a", "department_b", "customers_both", "customers_a", "customers_b",
                       lift.alias("lift"))


def vouchers(purchases: DataFrame, step: int = VOUCHER_STEP, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """One row per voucher: voucher k goes to the customer's first purchase
    that brings the running points to k times ``step``."""
    times = purchases.select("seq", "record_ts")
    before = F.col("total_points") - F.coalesce("points", F.lit(0))
    first = F.greatest(F.floor(before / F.lit(step)), F.lit(0)) + 1
    last = F.floor(F.col("total_points") / F.lit(step))
    reached = (running_rewards(purchases, width).where(last >= first)
               .select("customer_id", "seq", "total_points", F.explode(F.sequence(first, last)).alias("voucher_number")))
    # Points given back can be earned again; the first time counts.
    issued = (reached.groupBy("customer_id", "voucher_number")
              .agg(F.min(F.struct("seq", "total_points")).alias("by"))
              .select("customer_id", "voucher_number", "by.*"))
    return issued.join(times, "seq").select("customer_id", "voucher_number", "seq", "record_ts", "total_points")


# --- operations ---------------------------------------------------------------------------

def lateness(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed and arrival day: how far arrival runs behind event time.
    ``feeds`` maps a feed's name to its rows and their event-time column."""
    rows = None
    for name, (feed, time) in feeds.items():
        one = feed.select(F.lit(name).alias("feed"), F.to_date("record_ts").alias("day"),
                          (F.unix_micros("record_ts") - F.unix_micros(time)).alias("delay"))
        rows = one if rows is None else rows.unionByName(one)

    def over(minutes: int) -> F.Column:
        return F.count_if(F.col("delay") > F.lit(minutes * 60_000_000))

    quantiles = F.percentile_approx("delay", [0.5, 0.99], 10_000)
    return (rows.groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("delay").isNull()).alias("untimed"),
                 over(15).alias("over_15_min"), over(2 * 60).alias("over_2_h"), over(24 * 60).alias("over_24_h"),
                 quantiles.alias("q"))
            .select("feed", "day", "row_count", "untimed", "over_15_min", "over_2_h", "over_24_h",
                    (F.col("q")[0] / 1000).alias("median_delay_ms"), (F.col("q")[1] / 1000).alias("p99_delay_ms")))


# --- jobs over stored feeds ---------------------------------------------------------------

def account_portfolio_valuation(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_values(read_table(spark, root, "trades"), read_table(spark, root, "ticker_updates"),
                            read_table(spark, root, "customer_names"))


def market_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return minute_bars(read_table(spark, root, "trades"))


def news_impact_study(spark: SparkSession, root: str) -> DataFrame:
    return news_impact(read_table(spark, root, "industry_news"), read_table(spark, root, "trades"))


def retail_store_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return store_days(read_table(spark, root, "purchases"))


def department_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    return combined_departments(read_table(spark, root, "purchases"))


def loyalty_voucher_issue(spark: SparkSession, root: str) -> DataFrame:
    return vouchers(read_table(spark, root, "purchases"))


def feed_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    return lateness({"trades": (read_table(spark, root, "trades"), "transaction_ts"),
                     "purchases": (read_table(spark, root, "purchases"), "purchase_date"),
                     "clicks": (read_table(spark, root, "click_events"), "click_ts")})
