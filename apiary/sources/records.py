"""Parse JSON scoring records against the ten-field reading contract.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's JSON type, so
``"7"`` (a string) and ``7`` (a number) stay distinguishable without a Python UDF:

* ``sensor_id`` must be present and non-null: an integer, an integral number, or a
  string of an optional sign and digits.  It becomes BIGINT.
* ``timestamp`` must be a non-null string.
* the three measures may be absent or null, a number, or a numeric string (DOUBLE).
* the five other text fields may be absent, null or a string, kept unchanged.

Anything else, or a body that is not a JSON object, rejects the row with a reason.  A
bad row never fails the batch; unknown fields are ignored, repeated or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.config import RECORD_FIELDS

NUMERIC_FIELDS = ("temperature_sensor", "ihs_to_gw_transmission_strength", "temperature_gateway")
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f not in NUMERIC_FIELDS + ("sensor_id", "timestamp"))

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_INTEGRAL_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"


def _kind(v: Column, field: str) -> Column:
    """JSON type of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null), OBJECT<..>, ..."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def _sensor_id(v: Column) -> tuple[Column, Column]:
    kind = _kind(v, "sensor_id")
    as_str = F.try_variant_get(v, "$.sensor_id", "string")
    # Digits with at most a zero fraction convert exactly; other forms, like 1e7, by value.
    number = F.try_variant_get(v, "$.sensor_id", "double")
    from_number = F.when(
        as_str.rlike(_INTEGRAL_NUMBER_TEXT), F.regexp_replace(as_str, r"\.0+$", "").try_cast("bigint")
    ).when((number == F.rint(number)) & (F.abs(number) < 2.0**63), number.try_cast("bigint"))
    from_text = F.when(as_str.rlike(_INTEGER_TEXT), as_str.try_cast("bigint"))
    value = F.when(_is_number(kind), from_number).when(kind == "STRING", from_text)
    error = (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("sensor_id is missing"))
        .when(value.isNull(), F.concat(F.lit("sensor_id is not an integer: "), F.coalesce(as_str, kind)))
    )
    return value, error


def _timestamp(v: Column) -> tuple[Column, Column]:
    kind = _kind(v, "timestamp")
    value = F.when(kind == "STRING", F.try_variant_get(v, "$.timestamp", "string"))
    error = (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("timestamp is missing"))
        .when(kind != "STRING", F.concat(F.lit("timestamp is not a string: "), kind))
    )
    return value, error


def _measure(v: Column, field: str) -> tuple[Column, Column]:
    kind = _kind(v, field)
    text = F.try_variant_get(v, f"$.{field}", "string")
    value = (
        F.when(_is_number(kind), F.try_variant_get(v, f"$.{field}", "double"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )
    absent = kind.isNull() | (kind == "VOID")
    error = F.when(~absent & value.isNull(), F.concat(F.lit(f"{field} is not a number: "), F.coalesce(text, kind)))
    return value, error


def _text(v: Column, field: str) -> tuple[Column, Column]:
    kind = _kind(v, field)
    value = F.when(kind == "STRING", F.try_variant_get(v, f"$.{field}", "string"))
    absent = kind.isNull() | (kind == "VOID")
    error = F.when(~absent & (kind != "STRING"), F.concat(F.lit(f"{field} is not a string: "), kind))
    return value, error


def parse_records(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, then accepted, error and the ten typed fields (NULL when rejected)."""
    # A repeated field must not spoil the record: its last value counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col(body))
    parsed = df.select(*keep, v.alias("__v"))
    v = F.col("__v")
    pairs = {"sensor_id": _sensor_id(v), "timestamp": _timestamp(v)}
    for f in NUMERIC_FIELDS:
        pairs[f] = _measure(v, f)
    for f in TEXT_FIELDS:
        pairs[f] = _text(v, f)
    top = F.schema_of_variant(v)
    body_error = F.when(v.isNull(), F.lit("body is not valid JSON")).when(
        ~top.startswith("OBJECT"), F.concat(F.lit("body is not a JSON object: "), top)
    )
    error = F.coalesce(body_error, *[pairs[f][1] for f in RECORD_FIELDS])
    typed = parsed.select(*keep, error.alias("error"), *[pairs[f][0].alias(f) for f in RECORD_FIELDS])
    ok = F.col("error").isNull()
    return typed.select(
        *keep,
        ok.alias("accepted"),
        "error",
        *[F.when(ok, F.col(f)).alias(f) for f in RECORD_FIELDS],
    )
