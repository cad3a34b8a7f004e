"""Strictly typed JSON field extraction: the string ``"1.5"`` is never coerced to a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_or_null(text: Column | str) -> Column:
    """Return the text if it is a single well-formed JSON object, otherwise null.

    Duplicate keys are allowed at any depth; field extraction uses the last value.

    Spark's parser ignores content after the first value. To detect it, the text is parsed inside an
    array with its hash appended as a sentinel. The sentinel is the second element only if the
    object has no trailing content.
    """
    text = F.col(text) if isinstance(text, str) else text
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_valid = (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    return F.when(text.rlike(r"\A\s*\{") & is_valid, text)


def json_number(body: Column | str, name: str) -> Column:
    """Return the field if it is a finite, unquoted number, otherwise null."""
    value = finite(_extract_field(body, name, "double"))
    return F.when(_field_has_type(body, name, "BIGINT|DECIMAL|DOUBLE"), value)


def json_int(body: Column | str, name: str) -> Column:
    """Return the field if it is an unquoted 32-bit integer, otherwise null."""
    return F.when(
        _field_has_type(body, name, "BIGINT"), _extract_field(body, name, "int")
    )


def json_text(body: Column | str, name: str) -> Column:
    """Return the decoded field if it is a string, otherwise null."""
    return F.when(
        _field_has_type(body, name, "STRING"), _extract_field(body, name, "string")
    )


def _extract_field(body: Column | str, name: str, sql_type: str) -> Column:
    return F.try_variant_get(
        F.from_json(body, f"{name} variant", _STRICT_JSON_OPTIONS)[name], "$", sql_type
    )


def _field_has_type(body: Column | str, name: str, type_pattern: str) -> Column:
    return F.schema_of_variant(_extract_field(body, name, "variant")).rlike(
        f"^({type_pattern})"
    )
