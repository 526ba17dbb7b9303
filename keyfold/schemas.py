"""Declared schemas of the stored feeds and of the JSON payloads on the log.

Schemas are fixed in code and never inferred: a stored table is read with its
declared schema, and JSON payloads are decoded against the payload schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR, INT, LONG, DBL, BOOL, TS = (StringType(), IntegerType(), LongType(), DoubleType(),
                                 BooleanType(), TimestampType())

TRADES = _s(("seq", LONG), ("src_partition", INT), ("record_key", STR), ("symbol", STR),
            ("sector", STR), ("industry", STR), ("shares", INT), ("share_price", DBL),
            ("customer_id", STR), ("transaction_ts", TS), ("purchase", BOOL), ("record_ts", TS))

PURCHASES = _s(("seq", LONG), ("first_name", STR), ("last_name", STR), ("customer_id", STR),
               ("credit_card_number", STR), ("item_purchased", STR), ("department", STR),
               ("employee_id", STR), ("quantity", INT), ("price", DBL), ("purchase_date", TS),
               ("zip_code", STR), ("store_id", STR), ("record_ts", TS))

CLICK_EVENTS = _s(("seq", LONG), ("symbol", STR), ("link", STR), ("click_ts", TS), ("record_ts", TS))

TICKER_UPDATES = _s(("seq", LONG), ("symbol", STR), ("price", DBL), ("record_ts", TS))

BEER_ORDERS = _s(("seq", LONG), ("src_partition", INT), ("currency", STR), ("total_sale", DBL),
                 ("number_cases", INT), ("beer_type", STR), ("record_ms", LONG))

INDUSTRY_NEWS = _s(("seq", LONG), ("industry", STR), ("headline", STR), ("news_ts", TS))

COMPANY_NAMES = _s(("seq", LONG), ("symbol", STR), ("company_name", STR), ("record_ts", TS))

CUSTOMER_NAMES = _s(("seq", LONG), ("customer_id", STR), ("customer_name", STR), ("record_ts", TS))

TRADE_ROWS = _s(("txn_id", LONG), ("smbl", STR), ("sctr", STR), ("indsty", STR), ("shrs", INT),
                ("shrprc", DBL), ("cstmrid", STR), ("txnts", TS))

TOPIC_RECORDS = _s(("topic", STR), ("src_partition", INT), ("src_offset", LONG), ("record_key", STR),
                   ("payload", STR), ("record_ts", TS))

# Feeds as one running job took them in; ``ingest_ts`` is its wall clock.
TRADE_INTAKE = _s(("seq", LONG), ("symbol", STR), ("shares", INT), ("share_price", DBL),
                  ("customer_id", STR), ("transaction_ts", TS), ("purchase", BOOL), ("record_ts", TS),
                  ("ingest_ts", TS))

CLICK_INTAKE = _s(("seq", LONG), ("symbol", STR), ("link", STR), ("click_ts", TS), ("record_ts", TS),
                  ("ingest_ts", TS))

TABLES: dict[str, StructType] = {
    "trades": TRADES,
    "purchases": PURCHASES,
    "click_events": CLICK_EVENTS,
    "ticker_updates": TICKER_UPDATES,
    "beer_orders": BEER_ORDERS,
    "industry_news": INDUSTRY_NEWS,
    "company_names": COMPANY_NAMES,
    "customer_names": CUSTOMER_NAMES,
    "trade_rows": TRADE_ROWS,
    "topic_records": TOPIC_RECORDS,
    "trade_intake": TRADE_INTAKE,
    "click_intake": CLICK_INTAKE,
}

# Payload fields per JSON topic: (json field, column, declared JSON kind, Spark type).
# Kinds: "string", "int" (integral number), "number", "boolean", "object".
PURCHASE_PAYLOAD = [
    ("firstName", "first_name", "string", STR),
    ("lastName", "last_name", "string", STR),
    ("customerId", "customer_id", "string", STR),
    ("creditCardNumber", "credit_card_number", "string", STR),
    ("itemPurchased", "item_purchased", "string", STR),
    ("department", "department", "string", STR),
    ("employeeId", "employee_id", "string", STR),
    ("quantity", "quantity", "int", INT),
    ("price", "price", "number", DBL),
    ("purchaseDate", "purchase_date", "string", STR),
    ("zipCode", "zip_code", "string", STR),
    ("storeId", "store_id", "string", STR),
]

TRADE_PAYLOAD = [
    ("symbol", "symbol", "string", STR),
    ("sector", "sector", "string", STR),
    ("industry", "industry", "string", STR),
    ("shares", "shares", "int", INT),
    ("sharePrice", "share_price", "number", DBL),
    ("customerId", "customer_id", "string", STR),
    ("transactionTimestamp", "transaction_timestamp", "string", STR),
    ("purchase", "purchase", "boolean", BOOL),
]

CLICK_PAYLOAD = [
    ("symbol", "symbol", "string", STR),
    ("link", "link", "string", STR),
    ("timestamp", "timestamp", "object", _s(("seconds", LONG), ("nanos", LONG))),
]

PAYLOADS = {
    "shop.purchases": PURCHASE_PAYLOAD,
    "mkt.trades": TRADE_PAYLOAD,
    "mkt.clicks": CLICK_PAYLOAD,
}

# Element types of the co-grouped lists.
COGROUP_CLICK = _s(("seq", LONG), ("link", STR), ("click_ts", TS))
COGROUP_TRADE = _s(("seq", LONG), ("customer_id", STR), ("shares", INT), ("share_price", DBL),
                   ("transaction_ts", TS), ("purchase", BOOL))
COGROUP = _s(("symbol", STR), ("emit_ts", TS), ("clicks", ArrayType(COGROUP_CLICK)),
             ("trades", ArrayType(COGROUP_TRADE)))
