"""SQL expressions for parsing numbers and CSV fields from raw text."""

from __future__ import annotations

# A decimal number with an optional sign and exponent.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# A comma and the following field. An unterminated quote consumes the rest of the line.
_CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def strip_non_numeric(text: str) -> str:
    """Strip currency symbols, separators, units, signs and exponent markers ('-5' becomes '5')."""
    return f"regexp_replace({text}, '[^0-9.]', '')"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double; null for anything else, such as 'NaN' or '$12.40'."""
    return f"IF({text} RLIKE r'{_DECIMAL}', try_cast({text} AS DOUBLE), NULL)"


def parse_bigint(text: str) -> str:
    """Parse a numeric string as a bigint, truncating decimals; null if invalid or out of range."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"""
        CASE WHEN {text} RLIKE '[eE]' THEN IF(abs({value}) < {2**63}D, bigint({value}), NULL)
             WHEN {value} IS NOT NULL THEN coalesce(
                 try_cast(substring_index({text}, '.', 1) AS BIGINT),
                 IF(abs({value}) <= 1, 0, NULL))
        END"""


def split_csv_line(line: str) -> str:
    """Split a CSV line into an array of unquoted fields."""
    return f"""
        IF(contains({line}, '"'),
           transform(
               regexp_extract_all(concat(',', {line}), r'{_CSV_FIELD}', 1),
               f -> IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)),
           split({line}, ','))"""
