"""MinHash signatures and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared one batch of
hashes at a time. Given ``m`` matches in ``n`` hashes and a uniform prior, the posterior similarity
is Beta(m + 1, n - m + 1). A pair is pruned as soon as the posterior mass above the threshold is too
small. Pairs that pass every batch are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from barwatch.llm.texts import TextBatch, WordBatch, window_hashes

_HASHES_PER_BATCH = 32
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """An LSH banding scheme and its verification test. Create instances with :meth:`design`."""

    shingle_words: int
    threshold: Fraction
    multipliers: np.ndarray
    band_weights: np.ndarray
    least_matches: tuple[int, ...]

    @classmethod
    def design(
        cls,
        threshold: float = 0.75,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
        band_rows: int = 5,
        seed: int = 0,
    ) -> MinHash:
        """Build a scheme whose false-negative rate at the threshold is at most ``miss_probability``.

        The error budget is split evenly between banding and pruning. The rate is lower for more
        similar pairs.
        """
        if not (0 < threshold < 1 and 0 < miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        n_bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-(threshold**band_rows))
        )
        n_hashes = n_bands * band_rows
        batch_ends = [*range(_HASHES_PER_BATCH, n_hashes, _HASHES_PER_BATCH), n_hashes]
        # A posterior bound of b prunes a pair at the threshold with probability below b / (1 - t).
        posterior_bound = miss_probability / 2 / len(batch_ends) * (1 - threshold)
        rng = np.random.default_rng(seed)
        return cls(
            shingle_words,
            Fraction(str(threshold)),
            rng.integers(2**32, size=n_hashes, dtype=np.uint32) | 1,
            rng.integers(2**64, size=(n_bands, band_rows), dtype=np.uint64) | 1,
            tuple(
                _min_matches(n_compared, threshold, posterior_bound)
                for n_compared in batch_ends
            ),
        )

    def sketch(self, texts: TextBatch) -> dict:
        """Return the shingle set size, shingle set digest and LSH band keys for each text."""
        shingle_sets = self.hashed_sets(texts.words())
        band_keys = self._band_keys(self._signatures(shingle_sets))
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": list(band_keys.view(np.int64)),
        }

    def merge_groups(self, texts: TextBatch, group_ids: np.ndarray) -> np.ndarray:
        """Return the minimum group ID in each text's connected component of verified near-duplicates.

        Pairs that are already in the same component are not compared.
        """
        words = texts.words()
        signatures = self._signatures(self.hashed_sets(words))
        band_keys = self._band_keys(signatures)
        shingle_sets = self._exact_sets(words)
        in_current_set = np.zeros(len(words.starts), bool)
        group_ids = group_ids.copy()
        for doc_idx, shingles in enumerate(shingle_sets):
            other_docs = np.flatnonzero(group_ids[:doc_idx] != group_ids[doc_idx])
            candidates = other_docs[
                (band_keys[other_docs] == band_keys[doc_idx]).any(axis=1)
            ]
            in_current_set[shingles] = True
            for other_idx in self.survivors(
                signatures[doc_idx], signatures, candidates
            ):
                if group_ids[other_idx] != group_ids[doc_idx]:
                    intersection_size = np.count_nonzero(
                        in_current_set[shingle_sets[other_idx]]
                    )
                    if self._is_link(
                        int(intersection_size),
                        len(shingles) + len(shingle_sets[other_idx]),
                    ):
                        min_id, max_id = sorted(
                            group_ids[[doc_idx, other_idx]].tolist()
                        )
                        group_ids[group_ids == max_id] = min_id
            in_current_set[shingles] = False
        return group_ids

    def survivors(
        self,
        query_signature: np.ndarray,
        signatures: np.ndarray,
        candidates: np.ndarray,
    ) -> list:
        """Return the candidates that pass every pruning batch, by descending estimated similarity."""
        match_counts = np.zeros(len(candidates), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = slice(
                batch_idx * _HASHES_PER_BATCH, (batch_idx + 1) * _HASHES_PER_BATCH
            )
            match_counts += (
                signatures[candidates, batch] == query_signature[batch]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates[np.argsort(-match_counts)].tolist()

    def hashed_sets(self, words: WordBatch) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        width = self.shingle_words
        return [
            (
                _distinct(shingles[low : high - width + 1])
                if high - low >= width
                else window_hashes(hashes[low:high], max(high - low, 1))
            )
            for low, high in pairwise(words.bounds.tolist())
        ]

    def _is_link(self, intersection_size: int, total_size: int) -> bool:
        numer, denom = self.threshold.as_integer_ratio()
        return intersection_size > 0 and denom * intersection_size >= numer * (
            total_size - intersection_size
        )

    def _exact_sets(self, words: WordBatch) -> list[np.ndarray]:
        """Dictionary-encode each text's shingle set as collision-free integer IDs."""
        token_ids = words.values.dictionary_encode().indices.to_numpy()
        width = self.shingle_words
        windows = []
        for low, high in pairwise(words.bounds.tolist()):
            padded = np.full(max(high - low, width), -1, np.int32)
            padded[: high - low] = token_ids[low:high]
            windows.append(sliding_window_view(padded, width)[: high - low])
        rows = np.ascontiguousarray(np.concatenate(windows))
        packed = pa.Array.from_buffers(
            pa.binary(4 * width), len(rows), [None, pa.py_buffer(rows)]
        )
        shingle_ids = packed.dictionary_encode().indices.to_numpy().astype(np.intp)
        bounds = accumulate(map(len, windows), initial=0)
        return [_distinct(shingle_ids[low:high]) for low, high in pairwise(bounds)]

    def _signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        signatures = np.full(
            (len(shingle_sets), len(self.multipliers)), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                batch = (
                    shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32) | 1
                )
                np.minimum(
                    signature,
                    (self.multipliers[:, None] * batch).min(axis=1),
                    out=signature,
                )
        return signatures

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(-1, *self.band_weights.shape) * self.band_weights
        ).sum(axis=2)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _min_matches(n_compared: int, threshold: float, posterior_bound: float) -> int:
    """Return the minimum match count for which P(similarity >= threshold) reaches ``posterior_bound``.

    With n = ``n_compared``, this tail of Beta(m + 1, n - m + 1) is P(Binomial(n + 1, threshold) <= m).
    """
    trials, tail_prob = n_compared + 1, 0.0
    for matches in range(n_compared):
        misses = trials - matches
        log_binom = (
            math.lgamma(trials + 1) - math.lgamma(matches + 1) - math.lgamma(misses + 1)
        )
        tail_prob += math.exp(
            log_binom + matches * math.log(threshold) + misses * math.log1p(-threshold)
        )
        if tail_prob >= posterior_bound:
            return matches
    return n_compared
