"""URL filtering with site rules and a blocklist backed by a blocked Bloom filter.

A blocklist can be far too large to broadcast, and joining every page to it would shuffle the
corpus, so its Bloom filter is broadcast instead. Pages that miss the filter are not shuffled. Only
candidate matches go through an exact hash join, which removes the false positives.

The filter is blocked (Putze et al., 2007): each URL sets one bit in each of the eight words of a
single 512-bit block. Each block is a row, so building takes one aggregation and probing one lookup.
Implemented with DataFrame and SQL functions only.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, struct, when

from barwatch.functions.columns import derive, named
from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.plans.skew import join_skewed
from barwatch.plans.staging import row_count, stage

BITS_PER_URL = 16
# Caps the filter at 64 MB. A larger blocklist only sends more false positives to the exact join.
MAX_BLOCKS = 1 << 20

_BLOCK_WORDS = 8
_BIT_MASKS = {
    f"word{n}": f"shiftleft(1L, int(shiftrightunsigned(bit_hash, {6 * n}) & 63))"
    for n in range(_BLOCK_WORDS)
}
_URL_PARTS = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z_]+|fbclid|gclid|msclkid)(=|$)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlBlocklist:
    """Distinct canonical URLs and their Bloom filter, reusable across tables."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *,
        bits_per_url: int = BITS_PER_URL,
        max_blocks: int = MAX_BLOCKS,
    ) -> UrlBlocklist:
        """Index the ``url`` column. Entries that are null or have no host are skipped."""
        urls = stage(
            _parse_urls(df.select("url")).select("canonical_url").dropna().distinct()
        )
        count = min(
            math.ceil((row_count(urls) + 1) * bits_per_url / _BLOCK_WORDS / 64),
            max_blocks,
        )
        words = {name: f"bit_or({mask})" for name, mask in _BIT_MASKS.items()}
        return cls(
            urls,
            stage(
                _with_bloom_hashes(urls, count).groupBy("block").agg(*named(**words))
            ),
            count,
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit``, true for each listed ``canonical_url`` and some false positives."""
        probed = _with_bloom_hashes(df, self.block_count).join(
            broadcast(self.blocks), "block", "left"
        )
        all_bits_set = " AND ".join(
            f"({name} & {mask}) <> 0" for name, mask in _BIT_MASKS.items()
        )
        is_candidate = f"canonical_url IS NOT NULL AND coalesce({all_bits_set}, false)"
        return probed.select(*df.columns, *named(possible_hit=is_candidate))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, an exact membership flag. Rows with hot-key URLs are not shuffled."""
        probed = self.probe(df)
        misses = derive(probed.where("NOT possible_hit"), listed="false")
        entries = derive(self.urls, listed="true").hint("shuffle_hash")
        checked = join_skewed(
            probed.where("possible_hit"), entries, ["canonical_url"], "left"
        )
        return misses.unionByName(checked.fillna({"listed": False})).drop(
            "possible_hit"
        )


def classify_urls(
    pages: DataFrame, blocklist: UrlBlocklist, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Allow or block each ``url`` by the longest matching rule, falling back to ``blocklist``.

    Adds ``host``, ``path``, ``rule`` (its host and path, or null), ``verdict``, ``canonical_url``
    and ``listed``, replacing columns of the same name. Ties between rules are broken by preferring
    the longer host, and then block over allow.

    The canonical form ignores the scheme, credentials, default ports, a leading ``www.`` or ``m.``,
    repeated and trailing slashes, tracking parameters, the order of parameters and the fragment.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rows, including
    duplicates, are classified independently. Empty input returns an empty DataFrame.
    """
    df = blocklist.look_up(_parse_urls(stash_columns(pages, url="url")))
    df = derive(
        df.withColumn("fitting", _match_longest_rule(rules)),
        rule="fitting.rule",
        verdict="coalesce(fitting.verdict, IF(listed, 'block', 'allow'))",
    )
    return restore_with_results(
        df, pages, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``canonical_url`` of each ``url``."""
    host, path, query = (
        f"coalesce(regexp_extract(url, {_URL_PARTS}, {n}), '')" for n in (1, 2, 3)
    )
    host = f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    df = expand_struct(df, struct(*named(host=host, path=path, query=query)))
    clean_host = r"regexp_replace(substring_index(host, '@', -1), r'^(www|m)\.|\.?(:80|:443)?\z', '')"
    clean_path = r"regexp_replace(path, r'/(?=/|\z)', '')"
    params = f"filter(split(query, '&'), part -> part <> '' AND NOT part RLIKE '{_TRACKING_PARAM_PATTERN}')"
    clean_query = f"nullif(array_join(sort_array({params}), '&'), '')"
    canonical = f"IF(host = '', NULL, concat_ws('?', concat({clean_host}, {clean_path}), {clean_query}))"
    return expand_struct(df, struct(*named(canonical_url=canonical))).drop("query")


def _with_bloom_hashes(df: DataFrame, block_count: int) -> DataFrame:
    block = f"pmod(xxhash64(canonical_url), {block_count})"
    return derive(df, block=block, bit_hash="xxhash64(1, canonical_url)")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    dotted_host = concat(lit("."), "host")
    rule_exprs = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(rules, key=precedence, reverse=True)
    ]
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
