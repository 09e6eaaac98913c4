"""Strict parsing of external text input. Invalid values become null instead of raising.

Spark's casts are more lenient (they trim whitespace and accept ``2018-1`` as a date), so each cast
is guarded by a regex. Patterns end in ``\\z`` because ``$`` allows a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DateType, StructType

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"[+-]?[0-9]+"
_CANONICAL_INTEGER = r"0|-?[1-9][0-9]*"
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_COMMA_AND_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'


def parse_as(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast the text if it fully matches the pattern and the value fits the type."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def csv_fields(line: Column) -> Column:
    """Split a line at the commas outside double quotes. Fields keep their quotes."""
    quoted = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def parse_csv_value(field: Column, data_type: DataType) -> Column:
    """Parse a yyyy-MM-dd date or an integer, with or without enclosing quotes."""
    unquoted = btrim(field, lit('"'))
    return when(
        field.rlike(rf'\A("?){_pattern_for_type(data_type)}\1\z'),
        unquoted.try_cast(data_type),
    )


def is_plain_csv(line: Column, schema: StructType) -> Column:
    """Check that all fields are well-formed and unquoted. Cheaper than one check per field."""
    return line.rlike(
        rf"\A{','.join(_pattern_for_type(field.dataType) for field in schema)}\z"
    )


def parse_request_date(text: Column | str) -> Column:
    """Parse a request date in yyyy-MM-dd format, ignoring any trailing time component."""
    return regexp_extract(text, rf"\A *+({_DAY})(?:[ T]|\z)", 1).try_cast("date")


def parse_canonical_id(text: Column) -> Column:
    """Parse a store or item id in canonical form: ``4``, but not ``04``, ``+4`` or ``4.0``."""
    return parse_as(text, _CANONICAL_INTEGER, "bigint")


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes as UTF-8. Malformed escapes and plus signs are left unchanged."""
    escaped = regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def form_field(body: Column | str, name: str) -> Column:
    """Return the decoded value of the first field with this (ASCII) name; empty if it is missing.

    The pattern matches every percent-encoded form of the name, so other fields are never decoded.
    """
    name_pattern = "".join(
        rf"(?:\x{ord(char):02x}|(?i:%{ord(char):02x}))" for char in name
    )
    value = regexp_extract(body, rf"(?:\A|&){name_pattern}(?:=([^&]*+))?(?:&|\z)", 1)
    return percent_decode(replace(value, lit("+"), lit(" ")))


def _pattern_for_type(data_type: DataType) -> str:
    return _DAY if isinstance(data_type, DateType) else _INTEGER
