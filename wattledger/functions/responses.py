"""Helpers for parsing logged lookup function responses. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

# Indicators of "no data" in a normalized response: the fields that must all be zero, a regex
# matching exactly zero, and the serialized forms of an empty result cell.
ZERO_FIELDS = ("total_tco2e", "electricity_kwh")
ZERO_PATTERN = r"0(\.0+)?(?![.\d])"
EMPTY_CELL_MARKERS = ("[[{}]]", "[[null]]", "[[[]]]")


def normalize_response(response: Column | str) -> Column:
    """Strip backslashes, double quotes and spaces so that matching is independent of escaping."""
    return regexp_replace(coalesce(response, lit("")), r'[\\" ]+', "")


def is_all_zero(text: Column) -> Column:
    """Check whether a normalized response reports zero for both emissions and electricity."""
    return least(*(text.rlike(f"{field}:{ZERO_PATTERN}") for field in ZERO_FIELDS))


def has_empty_cell(text: Column) -> Column:
    """Check whether a normalized response contains an empty result cell."""
    return greatest(*(text.contains(marker) for marker in EMPTY_CELL_MARKERS))


def parse_json_strict(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless the whole string is one JSON value.

    Spark stops parsing after the first value, so the input is wrapped in an array with a sentinel
    element to detect trailing content.
    """
    elements = try_parse_json(concat(lit("["), text, lit(",0]"))).try_cast(
        "array<variant>"
    )
    return when(size(elements) == 2, get(elements, 0))


def is_json_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never returns null."""
    return coalesce(schema_of_variant(value).startswith("OBJECT"), lit(False))


def get_json_string(value: Column | str, path: str) -> Column:
    """Extract the JSON string at `path`, or null if it is missing or has another type."""
    data_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(data_type == "STRING", try_variant_get(value, path, "string"))


def get_json_number(value: Column | str, path: str) -> Column:
    """Extract the JSON number at `path`, or null if it is missing or has another type."""
    data_type = schema_of_variant(try_variant_get(value, path, "variant"))
    return when(
        data_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        try_variant_get(value, path, "double"),
    )
