"""Detect identifiers (PII) in a text: high-confidence seeds and context-dependent candidates.

All positions are byte offsets. Every search runs in time linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "key")
# The kind assigned to candidates that are known not to be PII.
HARMLESS = "harmless"

Span = tuple[int, int, str | None]

_EMAIL = rb"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = rb"[0-9]++(?:\.[0-9]++){3}"
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED_KEY = re.compile(rb"""[=:] ?["']([0-9a-f]{32,}+)["']""")
# A token with a digit or an at sign, together with the digit groups that follow it.
_CANDIDATE = re.compile(
    rb"""(?<![\w@.%+/()\[\]-]) (?=[A-Za-z_.%+/()\[\]-]*? (?:[0-9@] | [(\[]at[)\]]))
    [\w@.%+/()\[\]-]++ (?: (?: (?<=[0-9)]) \x20 (?=\(?[0-9]) | ::? ) [\w@.%+/()\[\]-]++ )*+""",
    re.VERBOSE,
)
_IDENTIFYING = re.compile(rb"(?:\D*+\d){5}|.*?(?:@|[(\[]at[)\]])\w{2}")
# Dates, times, year ranges and amounts.
_HARMLESS = re.compile(
    rb"\d{4}-\d\d-\d\d(?:[ T][\d:.+Z]+)?|\d\d?[./-]\d\d?[./-]\d\d(?:\d\d)?|\d\d?:\d\d:\d\d"
    rb"|(?:1[5-9]|20)\d\d[-/](?:1[5-9]|20)?\d\d|\d+\.\d\d?%?"
)
_LUHN_DOUBLED = bytes.maketrans(b"0123456789", b"0246813579")


def find_seeds(text: bytes) -> list[Span]:
    """Return the validated matches for each of ``KINDS``. Spans of different kinds may overlap."""
    spans = [
        (*match.span(), "email")
        for match in _iter_matches(_EMAIL, rb"[A-Za-z0-9._%+-]", text)
    ]
    spans += [
        (*match.span(), "ip")
        for match in _iter_matches(_IP, rb"[0-9]", text)
        if _is_ip(match[0])
    ]
    spans += [
        (*match.span(), "card") for match in _CARD.finditer(text) if _is_card(match[0])
    ]
    spans += [
        (*match.span(), "phone")
        for match in _PHONE.finditer(text)
        if _is_phone(match[0])
    ]
    return spans + [(*match.span(1), "key") for match in _ASSIGNED_KEY.finditer(text)]


def find_candidates(text: bytes, known_spans: list[Span]) -> list[Span]:
    """Return candidate identifiers outside ``known_spans``, with kind ``HARMLESS`` or ``None``."""
    masked_text = bytearray(text)
    for start, end, _ in known_spans:
        masked_text[start:end] = bytes(end - start)
    spans = []
    for match in _CANDIDATE.finditer(masked_text):
        value = match[0].rstrip(b"./([])-")
        if _IDENTIFYING.match(value):
            kind = HARMLESS if _HARMLESS.fullmatch(value) else None
            spans.append((match.start(), match.start() + len(value), kind))
    return spans


def mask_spans(text: bytes, spans: list[Span]) -> bytes:
    """Replace spans with placeholders such as ``[EMAIL]``, merging overlapping spans into one.

    Also masks seeds that only match after an adjacent span has been replaced, such as a card number
    immediately following an IP address.
    """
    while spans:
        parts, offset = [], 0
        for start, end, kind in sorted(spans):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]".encode()]
            offset = max(offset, end)
        text = b"".join([*parts, text[offset:]])
        spans = find_seeds(text)
    return text


def _iter_matches(
    pattern: bytes, leading_class: bytes, text: bytes
) -> Iterator[re.Match]:
    """Yield matches like ``finditer``, without retrying at each byte of a ``leading_class`` run."""
    regex = re.compile(pattern)
    boundary_regex = re.compile(b"(?<!" + leading_class + b")" + pattern)
    offset = 0
    while match := regex.match(text, offset) or boundary_regex.search(text, offset):
        yield match
        offset = match.end()


def _extract_digits(value: bytes) -> bytes:
    return value.translate(None, b"+ ().-")


def _is_ip(value: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in value.split(b"."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: bytes) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_card(value: bytes) -> bool:
    digits = _extract_digits(value)
    luhn_digits = digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)
    return (
        12 <= len(digits) <= 19
        and (sum(luhn_digits) - ord("0") * len(digits)) % 10 == 0
    )
