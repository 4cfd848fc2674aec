"""Strict JSON validation on top of Spark's permissive parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark variant type name prefixes to JSON types. Any other type is a number.
_VARIANT_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
_TYPES_BY_FIRST_CHARACTER = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def is_strict_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Never returns null.

    Spark stops parsing after the first value, so it accepts ``{"a":1} junk``. To reject trailing content, parse
    ``[text, sentinel]`` instead: the sentinel is the second element only if the text is one complete value. The
    sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = F.xxhash64(text).cast("string")

    def parse_second_element(prefix: str, suffix: str, element_type: str) -> Column:
        json_array = F.concat(
            F.lit("["), text, F.lit(f",{prefix}"), sentinel, F.lit(f"{suffix}]")
        )
        return F.get(
            F.from_json(json_array, f"array<{element_type}>", STRICT_JSON_OPTIONS), 1
        )

    # Parsing an object as a struct validates and skips its fields. Parsing it as a string would copy them all.
    after_object = parse_second_element('{"_seal":', "}", "struct<_seal:string>")[
        "_seal"
    ]
    after_any_value = parse_second_element("", "", "string")
    return (
        F.when(text.startswith("{"), after_object)
        .otherwise(after_any_value)
        .eqNullSafe(sentinel)
    )


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _VARIANT_TYPES.items() for item in pair)
    )
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), "<", 1
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def member_types(text: Column) -> Column:
    """Return ``field_name`` and ``json_type`` for each member of a valid JSON object, in order; null for non-objects.

    Variants do not support duplicate keys, so members are parsed as strings. Every JSON string is first prefixed
    with ``s`` so that the first character of any value identifies its type.
    """
    prefixed_json = F.regexp_replace(text, r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"s$1"')
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPES_BY_FIRST_CHARACTER.items() for item in pair)
    )

    def describe_member(member: Column) -> Column:
        value_type = F.try_element_at(
            type_map, F.substring(F.coalesce(member["value"], F.lit("null")), 1, 1)
        )
        field_name = F.substr(member["key"], F.lit(2))
        return F.struct(
            field_name.alias("field_name"),
            F.coalesce(value_type, F.lit("number")).alias("json_type"),
        )

    return F.transform(
        F.map_entries(
            F.from_json(prefixed_json, "map<string,string>", STRICT_JSON_OPTIONS)
        ),
        describe_member,
    )


def decode_utf8(binary_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(binary_col).cast("string"))
