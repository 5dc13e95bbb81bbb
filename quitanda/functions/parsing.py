"""Parse typed values from source text.

A value is valid if it matches its column's format, ignoring surrounding spaces. Invalid values parse as
null and never fail a job. The format is validated before the cast because Spark's casts are lenient:
they would accept ``1e3`` as an amount and ``2018-03`` as a timestamp.

Every function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats for source values.
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]{1,10}(?:[.][0-9]{1,2})?"
INTEGER_PATTERN = "-?[0-9]{1,9}"
DEGREES_PATTERN = "-?[0-9]{1,10}(?:[.][0-9]+)?"
ZIP_PATTERN = "[0-9]{1,5}"


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> Column:
    return expr(rf"CASE WHEN {text} RLIKE r'^ *{pattern} *\z' THEN {parse_expr} END")


def clock_time(text: str) -> Column:
    """Parse a timestamp without a time zone, so that dates and hours do not depend on the session time zone."""
    return _parse_if_matches(
        text, TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)"
    )


def utc_time(text: str) -> Column:
    """Parse a timestamp as a UTC instant, regardless of the session time zone."""
    return _parse_if_matches(
        text, TIMESTAMP_PATTERN, f"try_cast(concat(trim({text}), 'Z') AS TIMESTAMP_LTZ)"
    )


def month(text: str) -> Column:
    """Extract ``yyyy-MM`` from a valid timestamp."""
    is_valid = f"try_cast({text} AS TIMESTAMP_NTZ) IS NOT NULL"
    return _parse_if_matches(
        text,
        TIMESTAMP_PATTERN,
        f"CASE WHEN {is_valid} THEN substring(trim({text}), 1, 7) END",
    )


def cents(text: str) -> Column:
    """Parse a monetary amount as integer cents. Sums of cents are exact, and much cheaper than sums of decimals.

    An amount has at most twelve digits, so the intermediate cast to double loses no precision.
    """
    return _parse_if_matches(
        text,
        AMOUNT_PATTERN,
        f"try_cast(rint(try_cast({text} AS DOUBLE) * 100) AS BIGINT)",
    )


def whole(text: str) -> Column:
    """Parse an integer of up to nine digits."""
    return _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS INT)")


def degrees(text: str) -> Column:
    """Parse a latitude or longitude as a decimal, so that sums do not depend on row order."""
    return _parse_if_matches(
        text, DEGREES_PATTERN, f"try_cast({text} AS DECIMAL(28, 17))"
    )


def zip_code(text: str) -> Column:
    """Parse a five-digit postal prefix, restoring leading zeros dropped by spreadsheets."""
    return _parse_if_matches(text, ZIP_PATTERN, f"lpad(trim({text}), 5, '0')")


def is_blank(text: str) -> Column:
    """Check whether the trimmed text is empty or the null marker used in database exports."""
    return expr(rf"trim({text}) IN ('', r'\N')")
