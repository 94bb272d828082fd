"""Typing JSON request bodies on the JVM.

Bodies are parsed once into Spark's VARIANT type. A field's JSON type is read
with ``schema_of_variant`` so that ``5``, ``5.0`` and ``"5"`` stay distinct:
ids, quantities and thresholds must be JSON integers, amounts any JSON
number, texts JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def kind_of(v: Column, name: str) -> Column:
    """The JSON type of a field: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for null, or NULL when the field is absent."""
    return F.schema_of_variant(field(v, name))


def is_integer_type(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES)


def is_number_type(k: Column) -> Column:
    return k.isin(*INTEGER_TYPES) | k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")


def type_ok(k: Column, expected: str) -> Column:
    """True when a present, non-null field has the expected JSON type.

    ``expected`` is one of int, num, str, bool, array.
    """
    present = k.isNotNull() & (k != "VOID")
    if expected == "int":
        good = is_integer_type(k)
    elif expected == "num":
        good = is_number_type(k)
    elif expected == "str":
        good = k == "STRING"
    elif expected == "bool":
        good = k == "BOOLEAN"
    elif expected == "array":
        good = k.startswith("ARRAY<")
    elif expected == "any":
        good = F.lit(True)
    else:
        raise ValueError(expected)
    return ~present | good


def get_long(v: Column, name: str) -> Column:
    """An integer field as bigint; NULL unless it is a JSON integer."""
    return F.when(is_integer_type(kind_of(v, name)), F.try_variant_get(v, f"$.{name}", "bigint"))


def get_decimal(v: Column, name: str, dtype: str = "decimal(12,2)") -> Column:
    """A numeric field as a decimal; NULL unless it is a JSON number."""
    k = kind_of(v, name)
    return F.when(is_number_type(k), F.try_variant_get(v, f"$.{name}", dtype))


def get_string(v: Column, name: str) -> Column:
    return F.when(kind_of(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def get_bool(v: Column, name: str) -> Column:
    return F.when(kind_of(v, name) == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))


def get_array(v: Column, name: str) -> Column:
    """An array field as array<variant>; NULL unless it is a JSON array."""
    return F.when(kind_of(v, name).startswith("ARRAY<"),
                  F.try_variant_get(v, f"$.{name}", "array<variant>"))


def raw_json(v: Column, name: str) -> Column:
    """A field re-serialised as JSON text."""
    return F.to_json(field(v, name))
