"""Classify quote service responses and flatten the accepted ones into bars.

Each payload is processed within its own row, so parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barwatch.functions.columns import derive, derive_once, listed
from barwatch.functions.text import strip_non_numeric
from barwatch.operators.casting import cast_volume, parse_numbers, parse_timestamps
from barwatch.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Keys in the service's JSON responses, and the mapping from bar columns to entry fields.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"
ENTRY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "adj_close": "5. adjusted close",
    "volume": "6. volume",
}

FETCH_COLUMNS = ("payload_id", "ticker", "output_size", "fetched_at")

# Parsing a nested value as STRING preserves its JSON text; VARIANT preserves its JSON type.
_OBJECT_SCHEMA = "MAP<STRING, STRING>"
_ENTRY_SCHEMA = (
    f"STRUCT<{', '.join(f'`{field}`: VARIANT' for field in ENTRY_FIELDS.values())}>"
)
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_END_SENTINEL = "barwatch: end of body"
# Matches the next JSON number that exceeds the parser's length limit, capturing the text before it.
_LONG_NUMBER_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?![\d.eE+-]{1000})[\d.eE+-]++)*+)"""
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
)


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, '{schema}', {_STRICT_JSON})"


def _extract_variant_string(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _normalize_numeric_string(value: str, text: str) -> str:
    """Strip signs, symbols and separators from a JSON string, leaving JSON numbers unchanged."""
    # The JSON type check is slow, and unnecessary when the text contains only digits and dots.
    needs_cleaning = f"{text} RLIKE '[^0-9.]' AND schema_of_variant({value}) = 'STRING'"
    return f"IF({needs_cleaning}, {strip_non_numeric(text)}, {text})"


def _get_last_member_value(key: str) -> str:
    return f"try_element_at(filter(map_entries(members), member -> member.key = '{key}'), -1).value"


def _nullify_long_numbers(body: str) -> str:
    """Replace overlong numbers with null so they invalidate only their entry, not the payload."""
    sanitized_body = f"regexp_replace({body}, r'{_LONG_NUMBER_PATTERN}', '$1null')"
    return rf"IF(body RLIKE r'\d{{300}}', {sanitized_body}, {body})"


def _extract_message(key: str) -> str:
    """Extract the last value of a top-level key, or null if it is not a JSON string."""
    member = _from_json(_nullify_long_numbers("body"), f"`{key}` VARIANT")
    text = _extract_variant_string(f"{member}.`{key}`")
    return f"IF(ltrim({text}) = ltrim({_get_last_member_value(key)}), {text}, NULL)"


def _with_json_members(payloads: DataFrame) -> DataFrame:
    """Add ``members``, a map of the top-level fields; null unless the body is one JSON object."""
    # Prepend a space to string values that start with a brace, to distinguish them from objects.
    padded_body = r"""regexp_replace(body, r':\s*"(?=\{|\\u007[bB])', ':" ')"""
    body = rf"""IF(contains(body, '"{{') OR contains(body, r'"\u007'), {padded_body}, body)"""

    def parse(text: str) -> str:
        # The parser ignores content after the first value, so wrap it in an array to detect that.
        wrapped_json = f"""concat('[', {text}, ', {{"{_END_SENTINEL}": 0}}]')"""
        return _from_json(wrapped_json, f"ARRAY<{_OBJECT_SCHEMA}>")

    fallback_body = _nullify_long_numbers(body)
    parsed_df = derive_once(
        payloads, "parsed", f"coalesce({parse(body)}, {parse(fallback_body)})"
    )
    is_single_object = (
        f"size(parsed) = 2 AND map_contains_key(get(parsed, 1), '{_END_SENTINEL}')"
    )
    return derive(parsed_df, members=f"IF({is_single_object}, get(parsed, 0), NULL)")


def classify_payloads(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Classify each response in a batch or streaming DataFrame, without deduplicating.

    ``status`` is the first that applies: 'malformed' (not one JSON object), 'error', 'throttled',
    'unexpected' (no series object) or 'accepted'. ``message`` is the service's text for an error
    or a throttled request, ``top_keys`` are the sorted keys of an unexpected payload, and
    ``series`` is the JSON text of an accepted series. ``passthrough_cols`` are also retained.
    """
    classified_df = derive(
        derive(_with_json_members(payloads), series=_get_last_member_value(SERIES_KEY)),
        status=f"""CASE WHEN members IS NULL THEN 'malformed'
                        WHEN map_contains_key(members, '{ERROR_KEY}') THEN 'error'
                        WHEN map_contains_key(members, '{NOTE_KEY}') THEN 'throttled'
                        WHEN startswith(series, '{{') THEN 'accepted'
                        ELSE 'unexpected' END""",
    )
    return classified_df.selectExpr(
        *FETCH_COLUMNS,
        *passthrough_cols,
        "status",
        f"""CASE status WHEN 'error' THEN {_extract_message(ERROR_KEY)}
                        WHEN 'throttled' THEN {_extract_message(NOTE_KEY)}
            END AS message""",
        """IF(status = 'unexpected', sort_array(array_distinct(map_keys(members))), NULL)
            AS top_keys""",
        "IF(status = 'accepted', series, NULL) AS series",
    )


def triage_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its status, message and entry count."""
    keys = f"array_distinct(map_keys({_from_json('series', _OBJECT_SCHEMA)}))"
    summary_df = derive(
        classify_payloads(payloads), entries=f"bigint(array_size({keys}))"
    )
    return summary_df.drop("top_keys", "series").distinct()


def explode_quotes(accepted_df: DataFrame) -> DataFrame:
    """Explode each ``series`` into one row per key, keeping the last entry for duplicate keys.

    ``fields`` holds the entry's JSON values. ``offered`` lists the price columns present in any
    entry of the payload, since the service omits some entirely.
    """
    # A single non-object entry fails the whole series, so fall back to parsing entry by entry.
    entry_expr = _from_json("IF(startswith(text, '{'), text, NULL)", _ENTRY_SCHEMA)
    parsed_entries = f"""map_entries(coalesce(
        {_from_json("series", f"MAP<STRING, {_ENTRY_SCHEMA}>")},
        transform_values({_from_json("series", _OBJECT_SCHEMA)}, (key, text) -> {entry_expr})))"""
    sorted_keys = "sort_array(transform(parsed, (entry, i) -> struct(entry.key AS key, i AS position)))"
    deduplicated_entries = """transform(
        filter(by_key, (e, i) -> NOT (get(by_key, i + 1).key <=> e.key)),
        e -> struct(e.key AS entry_key, parsed[e.position].value AS fields))"""
    available_prices = ", ".join(
        f"IF(exists(entries, e -> e.fields.`{ENTRY_FIELDS[p]}` IS NOT NULL), '{p}', NULL)"
        for p in PRICE_COLUMNS
    )
    return (
        accepted_df.transform(derive_once, "parsed", parsed_entries)
        .transform(derive_once, "by_key", sorted_keys)
        .transform(derive_once, "entries", deduplicated_entries)
        .transform(derive_once, "offered", f"array_compact(array({available_prices}))")
        .selectExpr(*FETCH_COLUMNS, "offered", "inline(entries)")
    )


def project_bars(quotes: DataFrame) -> DataFrame:
    """Parse ``entry_key`` and ``fields`` into typed, unrounded bar columns, null if unparseable."""
    values = ", ".join(f"fields.`{ENTRY_FIELDS[name]}`" for name in BAR_VALUE_COLUMNS)
    numeric_strings = f"""zip_with(array({values}), CAST(array({values}) AS ARRAY<STRING>),
        (value, text) -> {_normalize_numeric_string("value", "text")})"""
    columns = {
        name: f"texts[{position}]" for position, name in enumerate(BAR_VALUE_COLUMNS)
    }
    bars = derive(
        derive(quotes, texts=numeric_strings), timestamp="entry_key", **columns
    )
    bars = parse_timestamps(
        cast_volume(parse_numbers(bars, PRICE_COLUMNS, strip=False))
    )
    bars = derive_once(bars, "bar", f"struct({listed(BAR_COLUMNS)})")
    passthrough_cols = [
        name for name in quotes.columns if name not in ("fields", "ticker")
    ]
    return bars.selectExpr(*passthrough_cols, "bar.*")
