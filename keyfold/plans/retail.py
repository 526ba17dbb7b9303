"""Retail jobs over till purchases and wholesale beer orders.

Card numbers are masked before anything else sees a purchase; patterns and
reward records are projections of the masked purchase; routing, auditing and
the coffee-and-electronics correlation build on the same masked feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import (convert_to_dollars, mask_card, member_name, purchase_total,
                               reward_points, route_department)
from keyfold.operators import ordered
from keyfold.operators.joins import interval_join
from keyfold.session import shared_folder
from keyfold.sources.tables import read_table

AUDIT_EMPLOYEE = "000000"
MIN_UNIT_PRICE = 5.0
CORRELATION_WINDOW_SECONDS = 20 * 60


# --- transforms (batch or streaming) ------------------------------------------------------

def masked(purchases: DataFrame) -> DataFrame:
    """Purchases with ``credit_card_number`` replaced by its mask."""
    return purchases.withColumn("credit_card_number", mask_card("credit_card_number"))


def patterns(purchases: DataFrame) -> DataFrame:
    """Pattern records: place, item, time and amount, no personal fields."""
    return purchases.select("seq", "zip_code", F.col("item_purchased").alias("item"),
                            F.col("purchase_date").alias("date"),
                            purchase_total().alias("amount"))


def rewards(purchases: DataFrame) -> DataFrame:
    """Reward records: member ``last,first``, purchase total and whole points."""
    total = purchase_total()
    return purchases.select("seq", "customer_id", member_name().alias("member"),
                            total.alias("purchase_total"), reward_points(total).alias("points"))


def above_min_price(purchases: DataFrame, min_price: float = MIN_UNIT_PRICE) -> DataFrame:
    """Purchases whose unit price is strictly above ``min_price``."""
    return purchases.where(F.col("price") > F.lit(min_price))


def audit_rows(purchases: DataFrame, employee: str = AUDIT_EMPLOYEE) -> DataFrame:
    """(date, employee, item) of purchases handled by the given till account."""
    return (purchases.where(F.col("employee_id") == F.lit(employee))
            .select("seq", "purchase_date", "employee_id", "item_purchased"))


def with_route(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("route", route_department("department"))


def running_rewards(purchases: DataFrame, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Per customer, each purchase's points and the running total of points
    in arrival order (the purchase itself included)."""
    r = rewards(purchases.where(F.col("customer_id").isNotNull()))
    return ordered.running_total(r, "customer_id", "points", "total_points", width=width).select(
        "seq", "customer_id", "member", "purchase_total", "points", "total_points")


def coffee_and_electronics(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    routed = with_route(purchases.where(F.col("customer_id").isNotNull()
                                        & F.col("purchase_date").isNotNull()))
    side = ["seq", "customer_id", "item_purchased", "price", "purchase_date"]
    coffee = routed.where(F.col("route") == "coffee").select(
        *[F.col(c).alias(f"c_{c}") for c in side])
    electronics = routed.where(F.col("route") == "electronics").select(
        *[F.col(c).alias(f"e_{c}") for c in side])
    return coffee, electronics


def correlated_record(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("c_seq").alias("coffee_seq"), F.col("e_seq").alias("electronics_seq"),
        F.coalesce("c_customer_id", "e_customer_id").alias("customer_id"),
        F.array_compact(F.array("c_item_purchased", "e_item_purchased")).alias("items_purchased"),
        (F.coalesce("c_price", F.lit(0.0)) + F.coalesce("e_price", F.lit(0.0))).alias("total_amount"),
        F.col("c_purchase_date").alias("first_purchase_time"),
        F.col("e_purchase_date").alias("second_purchase_time"))


def correlate(purchases: DataFrame, within_seconds: float = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """Every (coffee, electronics) pair of one customer at most ``within``
    apart, merged into one correlated purchase record."""
    coffee, electronics = coffee_and_electronics(purchases)
    pairs = interval_join(coffee, electronics, "c_customer_id", "e_customer_id",
                          "c_purchase_date", "e_purchase_date", within_seconds)
    return correlated_record(pairs)


def correlate_outer(purchases: DataFrame,
                    within_seconds: float = CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """As ``correlate``, plus one row per coffee or electronics purchase that
    found no partner (its missing side null)."""
    coffee, electronics = coffee_and_electronics(purchases)
    pairs = interval_join(coffee, electronics, "c_customer_id", "e_customer_id",
                          "c_purchase_date", "e_purchase_date", within_seconds)
    lonely_coffee = coffee.join(pairs.select("c_seq").distinct(), "c_seq", "left_anti")
    lonely_electronics = electronics.join(pairs.select("e_seq").distinct(), "e_seq", "left_anti")
    both = (pairs.unionByName(lonely_coffee, allowMissingColumns=True)
            .unionByName(lonely_electronics, allowMissingColumns=True))
    return correlated_record(both)


def route_beer_sales(orders: DataFrame, width: int = ordered.DEFAULT_WIDTH) -> DataFrame:
    """Domestic (dollar) sales pass; foreign ones are converted to dollars.
    An invalid (negative) log time takes the partition's previous valid one."""
    valid = F.col("record_ms") >= 0
    timed = ordered.carry_forward(orders, "src_partition", "record_ms", valid, "event_ms",
                                  width=width)
    dollars = F.col("currency") == F.lit("DOLLARS")
    convertible = F.col("currency").isin("EURO", "POUNDS")
    return timed.select(
        "seq",
        F.when(dollars, F.lit("domestic")).otherwise(F.lit("international")).alias("route"),
        F.when(convertible, F.lit("DOLLARS")).otherwise(F.col("currency")).alias("currency"),
        convert_to_dollars("currency", "total_sale").alias("total_sale"),
        "number_cases", "beer_type", "event_ms")


def write_beer_routes(routed: DataFrame, path: str) -> None:
    """Write routed beer sales as two outputs, ``route=domestic`` and
    ``route=international``, each task writing its own rows."""
    (routed.sortWithinPartitions("route").write.mode("overwrite")
     .partitionBy("route").parquet(path))


def customer_bucket(customer: str = "customer_id", n: int = 16) -> F.Column:
    """Bucket 0..n-1 of a customer id from a fixed hash, so it depends on
    nothing but the id; all null ids share one bucket."""
    return F.pmod(F.xxhash64(F.col(customer)), F.lit(n)).cast("int")


# --- jobs over stored feeds ---------------------------------------------------------------

def mask_card_numbers(spark: SparkSession, root: str) -> DataFrame:
    return masked(read_table(spark, root, "purchases")).select(
        "seq", "customer_id", F.col("credit_card_number").alias("masked_card"))


def purchase_patterns(spark: SparkSession, root: str) -> DataFrame:
    return patterns(read_table(spark, root, "purchases"))


def purchase_rewards(spark: SparkSession, root: str) -> DataFrame:
    return rewards(read_table(spark, root, "purchases"))


def filter_min_price(spark: SparkSession, root: str) -> DataFrame:
    return above_min_price(read_table(spark, root, "purchases")).select(
        "seq", "customer_id", "price", "quantity")


def employee_audit_records(spark: SparkSession, root: str) -> DataFrame:
    return audit_rows(read_table(spark, root, "purchases"))


def retail_masked_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The masked purchases output of the fan-out (patterns and rewards are
    written by ``keyfold.streaming.jobs.start_masked_fanout``)."""
    return masked(read_table(spark, root, "purchases"))


def retail_advanced_routing(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "purchases")
    keyed = F.when(F.col("price") > F.lit(MIN_UNIT_PRICE), F.unix_millis("purchase_date"))
    return p.select("seq", "customer_id", mask_card("credit_card_number").alias("masked_card"),
                    keyed.alias("purchase_key_ms"),
                    route_department("department").alias("route"),
                    F.coalesce(F.col("employee_id") == F.lit(AUDIT_EMPLOYEE),
                               F.lit(False)).alias("audited"))


def retail_running_rewards(spark: SparkSession, root: str) -> DataFrame:
    return running_rewards(read_table(spark, root, "purchases"))


def retail_coffee_electronics_join(spark: SparkSession, root: str) -> DataFrame:
    return correlate(masked(read_table(spark, root, "purchases")))


def correlate_purchases_outer(spark: SparkSession, root: str) -> DataFrame:
    return correlate_outer(masked(read_table(spark, root, "purchases")))


def beer_currency_routing(spark: SparkSession, root: str) -> DataFrame:
    """Writes domestic and international sales to a new shared folder, one output each, and reads both back."""
    routed, path = route_beer_sales(read_table(spark, root, "beer_orders")), shared_folder(spark, "beer-sales")
    write_beer_routes(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(*routed.columns)


def partition_purchases_by_customer(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Write the purchases to a new shared folder, one folder per customer
    bucket, and read each purchase back with its bucket."""
    purchases, path = read_table(spark, root, "purchases"), shared_folder(spark, "purchases-by-customer")
    write_partitioned_by_customer(purchases, path, n)
    schema = purchases.withColumn("bucket", customer_bucket("customer_id", n)).schema
    return spark.read.schema(schema).parquet(path).select("seq", "customer_id", "bucket")


def write_partitioned_by_customer(purchases: DataFrame, path: str, n: int = 16,
                                  max_records_per_file: int = 5_000_000) -> None:
    """Write purchases so that a customer's rows share one bucket folder.

    Every task writes its own rows into the bucket folders (sorted first, so
    a task holds one open file at a time); no bucket is funnelled through a
    single task, however large the feed."""
    (purchases.withColumn("bucket", customer_bucket("customer_id", n))
     .sortWithinPartitions("bucket")
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("bucket").parquet(path))
