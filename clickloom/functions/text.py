"""Strict parsers for string values.

Spark's casts are lenient: they trim, and accept signs, exponents and partial dates. These
parsers validate the exact format first and return null for anything else.
"""

from clickloom.functions.numbers import is_finite, only_if

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"
_ALWAYS_FINITE_LENGTH = 309
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def empty_to_null(text: str) -> str:
    return only_if(f"{text} <> ''", text)


def parse_id(text: str) -> str:
    """Parse ASCII digits as a bigint, returning null on invalid input or overflow."""
    return only_if(_matches(text, r"\d++"), f"try_cast({text} AS bigint)")


def parse_decimal(text: str) -> str:
    """Parse ``[-]digits[.digits]`` as a double, returning null on invalid input or overflow."""
    finite_check = f"(length({text}) < {_ALWAYS_FINITE_LENGTH} OR {is_finite(f'try_cast({text} AS double)')})"
    return only_if(
        f"{_matches(text, _DECIMAL_PATTERN)} AND {finite_check}", f"double({text})"
    )


def parse_utc_timestamp(text: str, suffix: str = "") -> str:
    """Parse a valid UTC timestamp formatted as ``yyyy-MM-dd HH:mm:ss``, followed by exactly ``suffix``."""
    timestamp = f"try_cast(substr({text}, 1, 19) || 'Z' AS timestamp)"
    return only_if(_matches(text, _TIMESTAMP_PATTERN + suffix), timestamp)


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields for :func:`unquote_csv_field`, returning null on malformed quoting.

    A field either contains no quotes or is fully quoted with inner quotes doubled. Two common
    cases skip regex validation: no quotes at all, and every field quoted with no inner quotes.
    """
    terminated_line = f"({line} || ',')"
    inner_text = rf"""replace(substr({line}, 2, length({line}) - 2), '","', '\n')"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} LIKE '"%"' AND NOT contains({inner_text}, '"') THEN split({inner_text}, '\n')
        WHEN {_matches(terminated_line, f"(?:(?:{_CSV_FIELD_PATTERN}),)++")}
            THEN regexp_extract_all({terminated_line}, r'({_CSV_FIELD_PATTERN}),', 1)
    END"""


def unquote_csv_field(field: str) -> str:
    """Strip enclosing quotes and unescape inner quotes in a field from :func:`split_csv_line`."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""
