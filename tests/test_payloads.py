"""Test quote response classification and parsing. All bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from barwatch import schemas
from barwatch.operators import ingest
from barwatch.sources.payloads import SERIES_KEY, triage_payloads
from tests.support import NOW, bar, day, make_df, make_payload, make_series_body, values

SERIES_KEY_JSON = json.dumps(SERIES_KEY)
PRICE_FIELDS_JSON = '"1. open": "10", "2. high": "11", "3. low": "9", "4. close": "10"'


def payloads(spark, bodies):
    return make_df(
        spark,
        [make_payload(i, body) for i, body in enumerate(bodies)],
        schemas.QUOTE_PAYLOADS,
    )


def make_response_body(*entries: str) -> str:
    return f"{{{SERIES_KEY_JSON}: {{{', '.join(entries)}}}}}"


def test_triage_classifies_edge_case_bodies(spark):
    malformed = ("malformed", None, None)
    unexpected = ("unexpected", None, None)
    cases = {
        **dict.fromkeys(
            [None, "", " ", "null", "[]", "[{}]", '"text"', "5"], malformed
        ),
        **dict.fromkeys(
            ["{} x", "{},{}", "{}]", '{"a": 1,}', "{'a': 1}", '{"a": NaN}'], malformed
        ),
        **dict.fromkeys(["{}", '{"note": "x"}', '{"a": {"Note": "x"}}'], unexpected),
        **dict.fromkeys(
            [f"{{{SERIES_KEY_JSON}: {v}}}" for v in ("null", "[]", '"{}"', "1")],
            unexpected,
        ),
        f'{{{SERIES_KEY_JSON}: "\\u007b}}"}}': unexpected,
        f"{{{SERIES_KEY_JSON}: {{}}, {SERIES_KEY_JSON}: 1}}": unexpected,
        '{"Note": "wait", "Error Message": "{no}"}': ("error", "{no}", None),
        '{"Error Message": 404}': ("error", None, None),
        '{"Note": "first", "Note": "last"}': ("throttled", "last", None),
        '{"Note": "first", "Note": {"a": 1, "a": 2}}': ("throttled", None, None),
        f'{{{SERIES_KEY_JSON}: {{}}, "Note": null}}': ("throttled", None, None),
        f" {make_response_body()}\n": ("accepted", None, 0),
        make_response_body('"a": {}', '"b": null', '"a": 3'): ("accepted", None, 2),
    }
    payloads_df = payloads(spark, cases)
    triaged_df = triage_payloads(payloads_df.unionByName(payloads_df))
    actual = values(triaged_df, "status", "message", "entries", by="payload_id")
    assert dict(zip(cases, actual, strict=True)) == cases


def test_corrupted_body_is_malformed_iff_not_a_json_object(spark):
    valid_body = make_response_body('"2024-01-02": {"6. volume": 5, "x": [1.5, "a"]}')
    rng = random.Random(7)
    bodies = [valid_body[:length] for length in range(len(valid_body))]
    for _ in range(1500):
        position = rng.randrange(len(valid_body))
        char = rng.choice('{}[]":,\\ 0e.-x\t')
        bodies.append(
            valid_body[:position] + char + valid_body[position + rng.randrange(3) :]
        )

    def is_malformed(body: str) -> bool:
        try:
            return not isinstance(json.loads(body), dict)
        except ValueError:
            return True

    statuses = values(
        triage_payloads(payloads(spark, bodies)), "status", by="payload_id"
    )
    pairs = zip(bodies, statuses, strict=True)
    assert [
        body for body, status in pairs if (status == "malformed") != is_malformed(body)
    ] == []


def test_json_numbers_are_preserved_and_strings_are_stripped_to_digits_and_dots(spark):
    cases = {
        '"-5.25"': (5.25, 5, None),
        "-5.25": (-5.25, -5, "bad_price"),
        '"1e3"': (13.0, 13, None),
        "1e3": (1000.0, 1000, None),
        '"$1,020.456"': (1020.456, 1020, None),
        '".5"': (0.5, 0, None),
        '"0"': (0.0, 0, "bad_price"),
        "10000": (10_000.0, 10_000, "bad_price"),
        "9007199254740993": (9007199254740992.0, 9007199254740993, "bad_price"),
        '"9223372036854775808"': (2.0**63, None, "bad_volume"),
    }
    unparseable = ('"1.2.3"', '"N/A"', '""', "null", "true", "[5]", '{"a": 5}', "1e400")
    cases |= dict.fromkeys(unparseable, (None, None, "bad_volume"))
    bodies = [
        make_response_body(f'"2024-01-02": {{"4. close": {v}, "6. volume": {v}}}')
        for v in cases
    ]
    parsed_df = ingest.parse_quotes(payloads(spark, bodies))
    actual = values(parsed_df, "close", "volume", "reject_reason", by="payload_id")
    assert dict(zip(cases, actual, strict=True)) == cases


def test_entries_are_validated_independently_and_duplicate_keys_keep_last_value(spark):
    body = make_response_body(
        f'"2024-01-02": {{{PRICE_FIELDS_JSON}, "6. volume": "1"}}',
        f'"2024-01-02T09:30:00.25": {{{PRICE_FIELDS_JSON}, "6. volume": "2"}}',
        '"2024-01-03": "closed"',
        '"2024-01-04": "{\\"6. volume\\": 5}"',
        f'"2024-02-30": {{{PRICE_FIELDS_JSON}, "6. volume": "3"}}',
        f'"2024-01-02": {{{PRICE_FIELDS_JSON}, "6. volume": "4", "6. volume": "5"}}',
    )
    parsed_df = ingest.parse_quotes(payloads(spark, [body]))
    assert values(
        parsed_df, "timestamp", "volume", "reject_reason", by="entry_key"
    ) == [
        (day(1), 5, None),
        (datetime(2024, 1, 2, 9, 30, 0, 250_000), 2, None),
        (day(2), None, "bad_volume"),
        (day(3), None, "bad_volume"),
        (None, 3, "bad_timestamp"),
    ]


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_invalid_entries_do_not_misalign_or_drop_adjacent_entries(
    spark, configure, partial_results
):
    configure("spark.sql.json.enablePartialResults", partial_results)
    templates = [
        *['{"6. volume": N}'] * 6,
        '{"4. close": {"a": 1, "a": 2}, "6. volume": N}',
        '{"x": {"6. volume": 7}, "4. close": [[{}]]}',
        '[{"6. volume": N}]',
        *("null", "N", '""', '"N"', "true", "[]", "{}"),
    ]
    rng = random.Random(3)

    def make_entry(number: int) -> str:
        return (
            f'"{rng.randrange(6)}": {rng.choice(templates).replace("N", str(number))}'
        )

    bodies = [
        make_response_body(*map(make_entry, range(rng.randrange(6))))
        for _ in range(400)
    ]
    expected = [
        (i, key, fields.get("6. volume") if isinstance(fields, dict) else None)
        for i, body in enumerate(bodies)
        for key, fields in sorted(json.loads(body)[SERIES_KEY].items())
    ]
    key_cols = ["payload_id", "entry_key"]
    assert (
        values(
            ingest.parse_quotes(payloads(spark, bodies)),
            *key_cols,
            "volume",
            by=key_cols,
        )
        == expected
    )


def test_price_field_is_required_only_if_present_in_any_payload_entry(spark):
    unadjusted = f'"2024-01-02": {{{PRICE_FIELDS_JSON}, "6. volume": 1}}'
    adjusted = f'"2024-01-03": {{{PRICE_FIELDS_JSON}, "6. volume": 1, "5. adjusted close": null}}'
    parsed_df = ingest.parse_quotes(
        payloads(
            spark,
            [make_response_body(unadjusted), make_response_body(unadjusted, adjusted)],
        )
    )
    assert values(parsed_df, "reject_reason", by="payload_id") == [
        None,
        "bad_price",
        "bad_price",
    ]


def test_ingestion_uses_latest_accepted_payload_per_request(spark):
    def make_quote_body(price: float) -> str:
        return make_series_body([bar(0, price), bar(400, price)])

    rows = [
        make_payload(9, make_quote_body(10.0), day(1)),
        make_payload(1, make_quote_body(20.0), day(2)),
        make_payload(2, make_quote_body(30.005), day(2)),
        make_payload(3, '{"Note": "wait"}', day(3)),
        make_payload(4, make_quote_body(40.0), day(4), output_size="full"),
        make_payload(5, make_quote_body(50.0), day(1), ticker="EMPTIED"),
        make_payload(6, make_series_body([]), day(2), ticker="EMPTIED"),
        make_payload(7, make_quote_body(60.0), day(1), ticker="aaa"),
    ]
    requests = ingest.resolve_requests(
        spark, None, ["AAA", "AAA", "EMPTIED", "UNKNOWN"]
    )
    bars_df = ingest.ingest_quotes(
        make_df(spark, rows * 2, schemas.QUOTE_PAYLOADS), requests, NOW
    )
    assert values(bars_df, "ticker", "timestamp", "close", "fetched_at") == [
        ("AAA", day(0), 30.0, day(2))
    ]


def test_volumes_are_truncated_to_integers_and_null_on_bigint_overflow(spark):
    expected = {
        "9.223372036854775808e18": None,
        "9223372036854775808": None,
        '"9223372036854775807.9"': 2**63 - 1,
        '"0.99999999999999999999"': 0,
        '".5"': 0,
        "1.5e3": 1500,
    }
    entries = (f'"{n}": {{"6. volume": {volume}}}' for n, volume in enumerate(expected))
    body = f'{{"Time Series (Daily)": {{{", ".join(entries)}}}}}'
    parsed_df = ingest.parse_quotes(
        make_df(spark, [make_payload(1, body)], schemas.QUOTE_PAYLOADS)
    )
    assert values(parsed_df, "volume", by="entry_key") == list(expected.values())


def test_number_exceeding_parser_length_limit_rejects_only_its_entry(spark):
    digits = "7" * 1200
    body = make_series_body([bar(0, volume="LONG"), bar(1), bar(2, close="LONG")])
    bodies = [
        body.replace('"LONG"', digits),
        f'{{"x": -{digits}.5, "Note": "\\" {digits}"}}',
    ]
    bodies.append(f'{{"x": 0{digits}}}')
    payloads_df = make_df(
        spark, [make_payload(*row) for row in enumerate(bodies)], schemas.QUOTE_PAYLOADS
    )
    assert values(
        triage_payloads(payloads_df), "status", "message", by="payload_id"
    ) == [
        ("accepted", None),
        ("throttled", f'" {digits}'),
        ("malformed", None),
    ]
    reasons = values(ingest.parse_quotes(payloads_df), "reject_reason")
    assert reasons == ["bad_volume", None, "bad_price"]
