"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces types: it accepts a number as a string and an object as a single-element array.
A variant preserves the JSON type of each value, so responses that do not match the schema can be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_wrapped_json(text: Column) -> Column:
    """Parse ``[text, checksum]`` as a variant. Use ``unwrap_json`` to extract the original value.

    Spark's parser stops after the first complete value and ignores trailing content. The checksum
    is the second element only if the text contains exactly one value.
    """
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def unwrap_json(wrapped: Column, text: Column) -> Column:
    """Return the value parsed by ``parse_wrapped_json``, or null unless the text is a single valid JSON value."""
    checksum_matches = try_variant_get(wrapped, "$[1]", "long") == xxhash64(text)
    return when(checksum_matches, get_json_member(wrapped, "$[0]"))


def parse_json_with_duplicate_keys(text: Column, schema: str) -> Column:
    """Parse text into a struct whose ``body`` has the given schema; null unless it is a single valid JSON value.

    JSON allows duplicate keys, but the variant parser rejects them as a syntax error. The last value is kept.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"items":[{"body":'),
        text,
        lit(',"end":'),
        checksum.cast("string"),
        lit("}]}"),
    )

    def parse_field(name: str, data_type: str) -> Column:
        return get(
            from_json(
                wrapped,
                f"items array<struct<{name}: {data_type}>>",
                _STRICT_JSON_OPTIONS,
            )["items"],
            0,
        )[name]

    return when(
        parse_field("end", "long") == checksum,
        struct(parse_field("body", schema).alias("body")),
    )


def get_json_member(value: Column, path: str) -> Column:
    """Return the variant at a JSON path. A missing path yields SQL null, but a JSON null does not."""
    return try_variant_get(value, path, "variant")


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
        value.try_cast("double"),
    )


def is_string_or_json_null(value: Column) -> Column:
    """Check whether an existing member is a string or a JSON null."""
    return schema_of_variant(value).isin("STRING", "VOID")
