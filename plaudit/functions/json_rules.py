"""Strict JSON checks built on Spark's VARIANT type.

``try_parse_json`` rejects malformed text and repeated keys, and
``schema_of_variant`` tells a JSON integer (``BIGINT``) apart from a fraction,
an exponent, a string or a null (``VOID``). Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not valid JSON or repeats a key.

    The parser stops after the first value. Text behind it shows when the whole is put
    inside an array and inside an object: no text but a single value fits both.
    """

    def parsed(value: Column) -> Column:
        return F.call_function("try_parse_json", value)

    in_array = parsed(F.concat(F.lit("["), text, F.lit("]")))
    in_object = parsed(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), parsed(text))


def type_of(variant: Column) -> Column:
    """The JSON type of a VARIANT (``BIGINT``, ``STRING``, ``VOID``, ``OBJECT<...>``, ...)."""
    return F.call_function("schema_of_variant", variant)


def field(variant: Column, path: str) -> Column:
    """The VARIANT found at ``path``, or null when the path is absent."""
    return F.call_function("variant_get", variant, F.lit(path))


def field_as(variant: Column, path: str, sql_type: str) -> Column:
    """The value at ``path`` cast to ``sql_type``, null when absent or not castable."""
    return F.call_function("try_variant_get", variant, F.lit(path), F.lit(sql_type))


def is_object(variant: Column) -> Column:
    return type_of(variant).startswith("OBJECT<")


def is_array(variant: Column) -> Column:
    return type_of(variant).startswith("ARRAY<")


def is_integer(variant: Column) -> Column:
    """True for a JSON integer that fits 64 bits (no fraction, no exponent)."""
    return type_of(variant) == "BIGINT"


def top_level_keys(text: Column) -> Column:
    """The keys of a JSON object in text order, repeats included; null for non-objects."""
    return F.call_function("json_object_keys", text)
