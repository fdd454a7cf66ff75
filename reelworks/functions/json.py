"""Strict JSON parsing.

Spark's JSON functions are lenient: they accept single quotes, trailing content and numbers in string
fields. Malformed input must be detected here, so these helpers return null instead of coercing it.
"""

from collections.abc import Callable, Iterable
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.schemas import to_struct_ddl

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
SENTINELS = [token_hex(8), token_hex(8)]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def parse_strictly(text: Column, schema: str) -> Column:
    """Parse ``text`` if it is exactly one JSON value matching the DDL type ``schema``; otherwise return null.

    Declare a field as ``variant`` to accept any value for it.
    """
    # Wrapping the input in an envelope turns trailing content into a syntax error, a second value or an extra key,
    # all of which are detected. The sentinel keys are random, so the input cannot close and reopen the envelope.
    start_key, end_key = SENTINELS
    envelope = F.concat(
        F.lit(f'{{"sealed":{{"{start_key}":['), text, F.lit(f'],"{end_key}":[]}}}}')
    )
    parsed = F.from_json(
        envelope,
        f"sealed map<string, array<{schema}>>, rejected string",
        STRICT_JSON_OPTIONS,
    )

    def extract_single_value(row: Column) -> Column:
        values = row["sealed"][start_key]
        is_valid = (
            row["rejected"].isNull()
            & (F.map_keys(row["sealed"]) == F.lit(SENTINELS))
            & (F.array_size(values) == 1)
        )
        return F.when(is_valid, F.get(values, 0))

    return let(parsed, extract_single_value)


def variant_struct_type(fields: Iterable[str]) -> str:
    """Return the DDL for a struct with each of ``fields`` typed as ``variant``."""
    return to_struct_ddl(dict.fromkeys(fields, "variant"))


def array_elements(text: Column) -> Column:
    """Return each array element as JSON text, or null if ``text`` is not a valid JSON array."""

    def as_json(raw: Column, variant: Column) -> Column:
        return F.when(is_string(variant), F.to_json(variant)).otherwise(
            F.coalesce(raw, F.lit("null"))
        )

    # Parse twice: string parsing strips the quotes from string elements, and variant parsing turns 1.0 into 1.
    variants = F.coalesce(
        parse_strictly(text, "array<variant>"), F.array().cast("array<variant>")
    )
    return F.zip_with(parse_strictly(text, "array<string>"), variants, as_json)


def parse_object_array(text: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON array into structs of variant ``fields``; return null if ``text`` is not a valid array.

    Non-object elements are kept as nulls.
    """
    element_schema = variant_struct_type(fields)
    parsed_elements = F.transform(
        array_elements(text), lambda element: parse_strictly(element, element_schema)
    )
    return F.coalesce(parse_strictly(text, f"array<{element_schema}>"), parsed_elements)


def is_absent(value: Column) -> Column:
    """Check whether a variant field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def as_text(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(is_string(value), value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer that fits in 64 bits; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
