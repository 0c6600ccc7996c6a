"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations


def sha256(parts: Iterable[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams. A non-empty sequence shorter than ``n`` counts as a single n-gram."""
    starts = range(max(len(tokens) - n + 1, 1) if tokens else 0)
    return [tuple(tokens[start : start + n]) for start in starts]


def find_benchmark_overlaps(
    texts: Sequence[str | None], items: Sequence[tuple]
) -> list[tuple]:
    """Return each text's word count, count of words in benchmark n-grams, and matched item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text), 10):
            ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, ids_by_ngram))
    for tokens in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for n in ngram_sizes:
            for start in range(len(tokens) - n + 1):
                if matched_ids := ids_by_ngram.get(tuple(tokens[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    item_ids |= matched_ids
        results.append(
            (len(tokens), len(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return results


def find_pii_spans(text: str | None) -> list[str]:
    """Return ``kind:start:end`` spans for emails, IP addresses, card numbers and phone numbers."""

    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        weighted = (d * (1 + i % 2) for i, d in enumerate(reversed(get_digits(value))))
        return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 12 <= len(get_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(get_digits(v)) <= 15,
        ),
    }
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    shingles = ngrams(tokens, 5)
    counts = Counter(shingles)
    repeated = {
        i + k
        for i, shingle in enumerate(shingles)
        if counts[shingle] > 1
        for k in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def near_duplicate_groups(
    texts: Mapping[int, str | None],
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle set size and the lowest ID in its near-duplicate cluster."""
    shingle_sets = {
        key: set(ngrams(words(lowercase_ascii(text)), 5)) for key, text in texts.items()
    }
    ids_by_shingle = defaultdict(list)
    for key, shingles in shingle_sets.items():
        for shingle in shingles:
            ids_by_shingle[shingle].append(key)
    groups = {key: {key} for key in shingle_sets}
    candidate_pairs = {
        pair
        for keys in set(map(tuple, ids_by_shingle.values()))
        for pair in combinations(keys, 2)
    }
    for a, b in candidate_pairs:
        if groups[a] is not groups[b]:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 75 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return {key: (len(shingle_sets[key]), min(groups[key])) for key in shingle_sets}


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Compute target sizes using cyclic weights 1, 2, 3, capped at three times the source size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: position % 3 + 1 for position, source in enumerate(sources)}
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def ppm_bits(training_texts: Iterable[str], text: str, order: int) -> float:
    """Return the code length in bits under byte-level PPM method C with exclusions."""

    def iter_contexts(doc: str) -> Iterable[tuple[bytes, int]]:
        padded = b"\xff" * order + lowercase_ascii(doc).encode()
        return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))

    counts = defaultdict(Counter)
    for context, byte in (
        pair for doc in training_texts for pair in iter_contexts(doc)
    ):
        for offset in range(order + 1):
            counts[context[offset:]][byte] += 1
    bits = 0.0
    for context, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts.get(context[offset:]) for offset in range(order + 1))
        ):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits
