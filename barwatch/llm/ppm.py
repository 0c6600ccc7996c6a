"""Byte-level prediction by partial matching (PPM) with a static model.

Implements method C with exclusions (Moffat, 1990). A byte is encoded in the longest context in
which it has been observed. Each longer context first emits an escape, whose count is the number of
distinct bytes observed in that context, and those bytes are then excluded from shorter contexts.

A *gram* packs a byte and its context into one integer, with the most recent byte in the lowest
bits. Right-shifting a gram gives its context, and masking it gives the same byte in a shorter
context.
"""

from __future__ import annotations

import numpy as np

from barwatch.llm.texts import TextBatch

MAX_ORDER = 6

# A context tree has one level per order, starting at 0. Each level holds sorted ``contexts`` with
# their ``totals``, ``escapes`` and ``in_parent`` (the total count of their bytes in the parent
# context), and sorted ``grams`` with their ``counts``.
ContextTree = list[dict[str, np.ndarray]]


def extract_ngrams(texts: TextBatch, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, with ASCII letters lowercased.

    Contexts are left-padded at the start of each text with 0xFF, which never occurs in UTF-8.
    """
    full_mask = _byte_mask(order + 1)
    windows = np.ndarray(
        len(texts.data), ">i8", bytes(7) + texts.data.lower(), strides=1
    )
    grams = windows & full_mask
    for prefix_len in range(1, order + 1):
        positions = (texts.offsets[:-1] + prefix_len - 1)[
            np.diff(texts.offsets) >= prefix_len
        ]
        grams[positions] |= full_mask - _byte_mask(prefix_len)
    return grams


def build_tree(grams: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
    """Build the context tree for all orders from the counts of distinct highest-order n-grams."""
    tree: ContextTree = []
    for context_len in range(order + 1):
        level_grams, gram_idx = np.unique(
            grams & _byte_mask(context_len + 1), return_inverse=True
        )
        contexts, context_idx, escapes = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        level = {
            "grams": level_grams,
            "counts": np.bincount(gram_idx, counts),
            "contexts": contexts,
        }
        if tree:
            parent_counts = tree[-1]["counts"][
                np.searchsorted(
                    tree[-1]["grams"], level_grams & _byte_mask(context_len)
                )
            ]
        else:
            parent_counts = np.ones(len(level_grams))
        level["totals"] = np.bincount(context_idx, level["counts"])
        tree.append(
            level
            | {"escapes": escapes, "in_parent": np.bincount(context_idx, parent_counts)}
        )
    return tree


def code_lengths(tree: ContextTree, grams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of each n-gram's last byte given its context."""
    bits = np.zeros(len(grams))
    excluded = np.zeros(len(grams))
    is_pending = np.ones(len(grams), bool)
    for context_len, level in reversed(list(enumerate(tree))):
        pending_idx = np.flatnonzero(is_pending)
        level_grams = grams[pending_idx] & _byte_mask(context_len + 1)
        context_idx, context_found = _lookup_sorted(level["contexts"], level_grams >> 8)
        pending_idx = pending_idx[context_found]
        context_idx = context_idx[context_found]
        gram_idx, gram_found = _lookup_sorted(
            level["grams"], level_grams[context_found]
        )
        escapes = level["escapes"][context_idx]
        counts = np.where(gram_found, level["counts"][gram_idx], escapes)
        bits[pending_idx] += np.log2(
            (level["totals"][context_idx] - excluded[pending_idx] + escapes) / counts
        )
        excluded[pending_idx] = level["in_parent"][context_idx]
        is_pending[pending_idx[gram_found]] = False
    bits[is_pending] += np.log2(256 - excluded[is_pending])
    return bits


def _byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_keys[:-1], queries)
    return positions, sorted_keys[positions] == queries
