"""Decoding JSON payloads of log records against declared schemas.

Every record is classified as

* ``delete``  -- the payload is null,
* ``reject``  -- the payload is not one JSON object, or a declared field holds
  a JSON value of another type (a quoted number where an integer is
  declared, a number where text is declared, ...),
* ``decoded`` -- otherwise.  Missing and unknown fields do not reject.

Payloads are parsed once into Spark's ``VARIANT`` type, which keeps the JSON
type of every value, so the type checks and the field extraction are column
expressions evaluated in the JVM; no Python code touches a record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import parse_english_time, parse_iso_offset_time

Field = tuple[str, str, str, object]

DELETE, REJECT, DECODED = "delete", "reject", "decoded"
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "DECIMAL")


def _json_type(variant: str, path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({variant}, '{path}'))")


def _kind_ok(t: Column, kind: str) -> Column:
    """True when JSON type ``t`` (from ``schema_of_variant``) fits ``kind``;
    a JSON null or a missing field always fits."""
    if kind == "string":
        fits = t == F.lit("STRING")
    elif kind == "int":
        fits = (t == F.lit("BIGINT")) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    elif kind == "number":
        fits = F.lit(False)
        for n in _NUMBER_TYPES:
            fits = fits | t.startswith(n)
    elif kind == "boolean":
        fits = t == F.lit("BOOLEAN")
    elif kind == "object":
        fits = t.startswith("OBJECT")
    else:
        raise ValueError(kind)
    return t.isNull() | (t == F.lit("VOID")) | fits


def fields_ok(fields: Sequence[Field], variant: str = "_v") -> Column:
    """True when the parsed payload is one JSON object whose declared fields
    all hold values of their declared JSON type (or are null or missing)."""
    ok = F.col(variant).isNotNull() & F.expr(f"schema_of_variant({variant})").startswith("OBJECT")
    for json_name, _, kind, spark_type in fields:
        ok = ok & _kind_ok(_json_type(variant, f"$.{json_name}"), kind)
        if kind == "object":
            for sub in spark_type.fields:
                ok = ok & _kind_ok(_json_type(variant, f"$.{json_name}.{sub.name}"), "int")
    return F.coalesce(ok, F.lit(False))


def _with_class(parsed: DataFrame, ok: Column, payload: str) -> DataFrame:
    return parsed.withColumn(
        "record_class",
        F.when(F.col(payload).isNull(), F.lit(DELETE))
        .when(ok, F.lit(DECODED))
        .otherwise(F.lit(REJECT)))


def parsed_object(payload: str) -> Column:
    """The payload as VARIANT; null unless it is one whole JSON value with nothing after it.

    The parser ignores what follows the first value, so the payload is parsed as
    the first of two elements of an array. The second is the payload's own hash, which text
    behind the value can't contain.
    """
    both = f"try_parse_json(concat('[', {payload}, ',', xxhash64({payload}), ']'))"
    whole = f"try_variant_get({both}, '$[1]', 'bigint') = xxhash64({payload})"
    return F.expr(f"if({whole}, try_variant_get({both}, '$[0]', 'variant'), null)")


def classify(records: DataFrame, fields: Sequence[Field], payload: str = "payload") -> DataFrame:
    """Add ``_v`` (the parsed payload) and ``record_class``."""
    parsed = records.withColumn("_v", parsed_object(payload))
    return _with_class(parsed, fields_ok(fields), payload)


def classify_by_topic(records: DataFrame, payloads: Mapping[str, Sequence[Field]],
                      payload: str = "payload") -> DataFrame:
    """``classify`` for records of several topics in one pass, each topic
    checked against its own declared fields."""
    parsed = records.withColumn("_v", parsed_object(payload))
    ok = F.lit(False)
    for topic, fields in reversed(list(payloads.items())):
        ok = F.when(F.col("topic") == F.lit(topic), fields_ok(fields)).otherwise(ok)
    return _with_class(parsed, ok, payload)


def field_value(json_name: str, spark_type, default=None) -> Column:
    type_name = spark_type.simpleString()
    value = F.expr(f"try_variant_get(_v, '$.{json_name}', '{type_name}')")
    if default is None:
        return value
    # Only a missing or null field has the default; a number out of range is null.
    return F.when(F.expr(f"try_variant_get(_v, '$.{json_name}', 'string')").isNull(), F.lit(default)).otherwise(value)


def decoded_columns(fields: Sequence[Field], missing_defaults: bool = True) -> list[Column]:
    """Typed columns of the declared fields.  With ``missing_defaults`` a
    missing integer or number is 0 and a missing boolean false (as the log's
    producers' decoders do); otherwise missing fields are null."""
    cols = []
    for json_name, column, kind, spark_type in fields:
        default = None
        if missing_defaults:
            default = {"int": 0, "number": 0.0, "boolean": False}.get(kind)
        if kind == "object":
            cols.append(F.expr(f"try_variant_get(_v, '$.{json_name}', "
                               f"'{spark_type.simpleString()}')").alias(column))
        else:
            cols.append(field_value(json_name, spark_type, default).alias(column))
    return cols


def trade_time(text: Column | str) -> Column:
    """Trade time from either encoding on the log: English text (UTC) or ISO
    with a numeric offset."""
    return F.coalesce(parse_english_time(text), parse_iso_offset_time(text))


def click_time(ts: Column | str) -> Column:
    """``{"seconds": s, "nanos": n}`` as a timestamp, cut to microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = (F.coalesce(ts["seconds"], F.lit(0)) * F.lit(1_000_000)
              + F.floor(F.coalesce(ts["nanos"], F.lit(0)) / F.lit(1000)))
    return F.when(ts.isNotNull(), F.timestamp_micros(micros))
