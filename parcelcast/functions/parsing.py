"""Strict parsers for raw values. Each function takes and returns a SQL expression.

Spark's casts are too lenient for registry exports: they accept ``12d`` as a number and ``2021`` as
a timestamp. Strings must therefore match a pattern before being cast; anything else becomes null.
"""

from __future__ import annotations

import string

# Null markers used by exporters. Matching is exact, so "Null" and " none" are regular strings.
NULL_TOKENS = ("null", "NULL", "None", "none", "NaN", "nan")

_MISSING_PATTERN = r"^(?:\p{IsWhite_Space}*+|" + "|".join(NULL_TOKENS) + r")\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def is_missing_text(text: str) -> str:
    """Check whether the text is null, empty, only Unicode whitespace, or a null token."""
    return f"coalesce({text} RLIKE r'{_MISSING_PATTERN}', true)"


def is_integer_text(text: str) -> str:
    """Check whether the text is an ASCII integer with optional sign and surrounding spaces."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def is_decimal_text(text: str) -> str:
    """Check whether the text is an ASCII decimal with optional sign, exponent and surrounding spaces."""
    return f"({text} RLIKE r'{_DECIMAL_PATTERN}')"


def clean_text(text: str) -> str:
    """Replace missing text with null and leave other values unchanged."""
    return f"IF({text} RLIKE r'{_MISSING_PATTERN}', NULL, {text})"


def lower_case(text: str) -> str:
    """Lowercase the text. ASCII input bypasses ``lower``, whose first call in a JVM takes seconds."""
    ascii_lower = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), {ascii_lower}, lower({text}))"


def clean_number(number: str) -> str:
    """Cast to double, normalizing NaN to null and negative zero to zero."""
    return f"(nanvl(double({number}), NULL) + 0D)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, or return null if it is invalid."""
    return f"try_cast(IF({is_decimal_text(text)}, {text}, NULL) AS DOUBLE)"


def parse_whole_number(text: str) -> str:
    """Parse an integral decimal string such as ``230.00`` as a bigint, or return null otherwise."""
    number = parse_number(text)
    return (
        f"CASE WHEN {is_integer_text(text)} THEN try_cast({text} AS BIGINT) "
        f"WHEN {number} % 1 = 0 THEN try_cast({number} AS BIGINT) END"
    )


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` as a ``TIMESTAMP_NTZ``, or return null if it is invalid."""
    return f"try_cast(IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', {text}, NULL) AS TIMESTAMP_NTZ)"
