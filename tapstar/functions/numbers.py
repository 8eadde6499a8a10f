"""Parse the publisher's number formats: thousands separators, decimal commas and ids stored as doubles.

Text is validated against a regex before casting. Spark's own cast would accept ``NaN``, ``1d``
and hexadecimal, and it incurs the cost of an exception for every value it rejects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:[.]\d*)?|[.]\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
# Fast paths that need no further validation: an integer exactly representable as a double, and a short decimal.
_PLAIN_INTEGER_PATTERN = r"^\d{1,15}(?:[.]0)?\z"
_PLAIN_DECIMAL_PATTERN = r"^\d{1,15}[.]?\d{0,15}\z"
# ASCII whitespace, plus the two non-breaking spaces used as thousands separators.
_WHITESPACE_PATTERN = r"[\s\u00a0\u202f]"

# The privacy mask "Moins de 5", lowercased and with whitespace removed.
_MASKED_COUNT_MARKER = "moinsde5"


def _parse_double(text: Column) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 0), 0).cast(
        "double"
    )


def _parse_integer(text: Column, cleaned_text: Column) -> Column:
    # The cast clamps 2^63 to the maximum bigint, which no other double maps to; adding one overflows it to null.
    fallback = F.try_add(_parse_double(cleaned_text).try_cast("bigint"), F.lit(1)) - 1
    return F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).cast("bigint"),
    ).otherwise(fallback)


def finite_number(text: Column) -> Column:
    """Parse a decimal number as a finite double. A sign, an exponent and surrounding spaces are allowed."""
    value = _parse_double(text)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.cast("double")).when(
        F.abs(value) < float("inf"), value
    )


def decimal_comma(text: Column) -> Column:
    """Like :func:`finite_number`, but accept a decimal comma: ``12,5`` parses as ``12.5``."""
    return finite_number(F.replace(text, F.lit(","), F.lit(".")))


def strict_int(text: Column) -> Column:
    """Parse a 32-bit integer written in plain digits; values such as ``12.0`` and ``r3`` return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def numeric_id(text: Column) -> Column:
    """An id that went through a double, back as digits: ``2.00100411E8`` is ``200100411``."""
    return _parse_integer(text, text).cast("string")


def validation_count(text: Column) -> Column:
    """Parse a count, ignoring whitespace and truncating toward zero; null if masked, unparseable or over 64 bits."""
    return _parse_integer(text, F.regexp_replace(text, _WHITESPACE_PATTERN, ""))


def is_masked(text: Column) -> Column:
    """Return whether a count was replaced by the privacy mask; null for a null count."""
    lower_text = F.lower(text)
    return lower_text.contains(_MASKED_COUNT_MARKER[0]) & F.regexp_replace(
        lower_text, _WHITESPACE_PATTERN, ""
    ).contains(_MASKED_COUNT_MARKER)
