"""Parsers for string columns, referenced by name. Malformed input yields null instead of an error.

These expressions run on every raw field, so regular expressions are reserved for rare edge cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the farm number in a source file name.
DATA_GROUP_PATTERN = "data_group_([0-9]+)"


def _cast_string_sql(column: str) -> str:
    return f"string(`{column}`)"


def empty_to_null(column: str) -> Column:
    return F.expr(f"nullif({_cast_string_sql(column)}, '')")


def parse_timestamp(column: str) -> Column:
    """Parse an ISO date with an optional time and UTC offset.

    A full date is required because a plain Spark cast reads "2025" as a year and "10:30" as a
    time on the current date. The cast also requires seconds before an offset.
    """
    text = _cast_string_sql(column)
    with_seconds = rf"regexp_replace({text}, r'([ T]\d\d:\d\d)([Z+-])', '$1:00$2')"
    return F.expr(f"""
        CASE WHEN substr(ltrim({text}), 5, 4) LIKE '-%-'
        THEN coalesce(try_cast({text} AS timestamp), try_cast({with_seconds} AS timestamp)) END
    """)


def parse_number(column: str) -> Column:
    """Parse a decimal number, NaN or infinity as a double.

    Values such as "12F" or "3d" become null: a plain Spark cast treats the letter as a Java type
    suffix, but in logger output it is a unit.
    """
    text = _cast_string_sql(column)
    has_suffix_letter = " OR ".join(
        f"contains({text}, '{letter}')" for letter in "dDfF"
    )
    return F.expr(f"""
        CASE WHEN NOT ({has_suffix_letter}) OR {text} ILIKE '%infinity%'
        THEN try_cast({text} AS double) END
    """)


def normalize_text(column: str) -> Column:
    """Convert full-width characters to ASCII, remove whitespace and uppercase the result."""
    ascii_codes = range(ord("!"), ord("~") + 1)
    full_width = "".join(chr(code + ord("！") - ord("!")) for code in ascii_codes)
    half_width = F.translate(column, full_width, "".join(map(chr, ascii_codes)))
    return F.upper(F.regexp_replace(half_width, r"[\s\p{Z}]", ""))


def data_group_of(column: str) -> Column:
    """Extract the farm number from a file name, keeping leading zeros; empty string if absent."""
    return F.regexp_extract(column, DATA_GROUP_PATTERN, 1)
