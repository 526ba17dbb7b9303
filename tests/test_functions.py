"""Column functions on hand-made rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from keyfold.functions import (convert_to_dollars, epoch_millis, format_news_message,
                               leaderboard_entry, local_time_text, mask_card, member_name,
                               purchase_total, reward_points, route_department, upper_text)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_mask_card(spark):
    # Made-up card numbers for the test.
    cards = ["1111-2222-3333-4444", "1-2-3-4-5", "1-2-3", "1-2-3-", None, "1111 2222 3333 4444",
             "1111-2222-3333-4444---", "", "1--3-4", "xxxx-xxxx-xxxx-4444"]
    assert one_col(spark, cards, mask_card) == [
        "xxxx-xxxx-xxxx-4444", "xxxx-xxxx-xxxx-4", "xxxx", "xxxx", None, "xxxx",
        "xxxx-xxxx-xxxx-4444", "xxxx", "xxxx-xxxx-xxxx-4", "xxxx-xxxx-xxxx-4444"]


def test_mask_is_idempotent(spark):
    cards = ["1111-2222-3333-4444", "1-2-3-4-5", "9-", None, "a-b-c-d-e-f"]
    once = one_col(spark, cards, mask_card)
    assert one_col(spark, once, mask_card) == once


def test_points_and_running_example(spark):
    df = spark.createDataFrame([(3, 9.99), (1, 0.99), (2, 5.50), (None, 1.0), (2, None)],
                               "quantity int, price double")
    total = purchase_total()
    rows = df.select(total.alias("t"), reward_points(total).alias("p")).collect()
    assert [r.p for r in rows] == [29, 0, 11, None, None]
    assert abs(rows[0].t - 29.97) < 1e-9


def test_member_name(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Bo", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(member_name()).collect()] == ["Lee,Ann", None]


def test_routes_ignore_case_without_trimming(spark):
    deps = ["COFFEE", "coffee", "Electronics", "Electronics & Toys", " Coffee", None, "Toys"]
    assert one_col(spark, deps, route_department) == [
        "coffee", "coffee", "electronics", None, None, None, None]


def test_currency_conversion(spark):
    df = spark.createDataFrame([("EURO", 100.0), ("POUNDS", 100.0), ("DOLLARS", 100.0), ("YEN", 5.0),
                                (None, 1.0)], "c string, a double")
    got = [r[0] for r in df.select(convert_to_dollars("c", "a")).collect()]
    assert got == [91.74, 77.35, 100.0, None, None]


def test_news_message_prints_null(spark):
    df = spark.createDataFrame([(3, "AB", None), (1, "CD", "up")], "n long, s string, h string")
    got = [r[0] for r in df.select(format_news_message("n", "s", "h")).collect()]
    assert got == ["3 shares purchased AB related news [null]", "1 shares purchased CD related news [up]"]


def test_leaderboard_entry(spark):
    df = spark.createDataFrame([(1, "AB", 12345), (2, "CD", 678)], "r int, s string, v long")
    got = [r[0] for r in df.select(leaderboard_entry("r", "s", "v")).collect()]
    assert got == ["1)AB:12,345 ", "2)CD:678 "]


def test_epoch_and_new_york_time(spark):
    ts = [dt.datetime(2026, 3, 2, 14, 5, 6, 123999), dt.datetime(2026, 7, 1, 12, 0, 0),
          dt.datetime(1969, 12, 31, 23, 59, 59, 999500)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(epoch_millis("t").alias("e"), local_time_text("t").alias("l")).collect()
    assert [r.e for r in rows] == [1772460306123, 1782907200000, -1]
    assert [r.l for r in rows] == ["2026-03-02 09:05:06", "2026-07-01 08:00:00", "1969-12-31 18:59:59"]


def test_upper_case_full_unicode(spark):
    # Made-up lines for the test.
    lines = ["straße", "ça marche", "ok 123!", None]
    got = one_col(spark, lines, upper_text)
    assert got == ["STRASSE", "ÇA MARCHE", "OK 123!", None]
    assert got[:3] == [s.upper() for s in lines[:3]]
