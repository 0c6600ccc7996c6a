"""Main-text extraction by tag-path ratios (based on Wu et al., 2013).

Unlike menus and notices, the paragraphs of an article share a root-to-leaf tag path and are long
and punctuated. Each page is processed in four steps:

1. **Aggregate.** Compute the mean text length and punctuation count per node for each tag path.
   Drop paths that have high link density or that repeat like user comments.
2. **Smooth.** Propagate the ratios up the tree, decaying at each container, then propagate each
   container's total to its descendants. This boosts an article's headings, lists and tables.
3. **Combine.** Score each node by the geometric mean of the two smoothed ratios.
4. **Threshold.** Keep the nodes that score close to the page's maximum.

Pages are processed independently, so no shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from barwatch.functions.columns import derive
from barwatch.llm.frames import stash_columns, expand_struct, restore_with_results
from barwatch.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from barwatch.llm.texts import TextBatch, text_udf

THRESHOLD = 0.4

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
_CONTAINERS = frozenset("article body center div form html li main section td".split())
_DECAY_FACTOR = 0.25
# Ratio multiplier, applied once inside an article element and again inside the headline's container.
_EMPHASIS = 8.0
_MAX_LINK_DENSITY = 2 / 3
_BYLINE_CHARS = 50
# The headline's container is its nearest ancestor that exceeds this character count, or this
# fraction, of the text after the headline.
_STORY_CHARS, _STORY_SHARE = 300, 0.2


def extract_main_text(pages: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main content of each ``html`` page, adding or replacing ``text`` and ``n_chars``.

    Character references are decoded and whitespace is collapsed. Blocks are joined in document
    order with blank lines; one ``<br>`` becomes a space and two end a block. Scripts, forms, hidden
    elements and anything marked up as navigation, an advert, a notice or a comment are excluded.
    ``threshold`` is the minimum node score, as a fraction of the page's highest score.

    Null or empty HTML and pages without content produce empty text. Malformed markup is parsed on a
    best-effort basis. Duplicate rows get identical results, and empty input produces empty output.
    """

    def extract_batch(sources: TextBatch) -> dict:
        return {
            "text": [
                main_text(source.decode(errors="replace"), threshold)
                for source in sources
            ]
        }

    work_df = expand_struct(
        stash_columns(pages, html="html"),
        text_udf(extract_batch, "text string")("html"),
    )
    return restore_with_results(
        derive(work_df, n_chars="bigint(length(text))"), pages, "text", "n_chars"
    )


def main_text(source: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks, title = parse_blocks(source.removeprefix("\ufeff"))
    if blocks:
        blocks, ratios = _compute_path_ratios(blocks)
    if not blocks:
        return ""
    not_comment = ~_flag_comment_blocks(elements, blocks)
    blocks, ratios = list(compress(blocks, not_comment)), ratios[:, not_comment]
    headline_idx = _find_headline(blocks, title)
    in_headline_container = _flag_article_blocks(elements, blocks, headline_idx)
    in_article = np.array([block.element.in_article for block in blocks], int)
    smoothed = _smooth_ratios(
        elements, blocks, ratios * _EMPHASIS ** (in_headline_container + in_article)
    )
    scores = np.sqrt(smoothed.prod(axis=0))
    selected = scores >= threshold * scores.max()

    # The headline and lead paragraph may be in a separate container just before the body.
    first_idx = selected.argmax()
    if in_headline_container[first_idx] and headline_idx < first_idx:
        is_intro = (
            first_idx - headline_idx <= 2
            and blocks[first_idx].element.tag not in HEADINGS
        )
        selected[headline_idx:first_idx] = is_intro or title.startswith(
            blocks[headline_idx].text
        )
    return "\n\n".join(
        block.text for block, is_selected in zip(blocks, selected) if is_selected
    )


def _compute_path_ratios(blocks: list[Block]) -> tuple[list[Block], np.ndarray]:
    """Filter blocks by path link density; return them with per-path mean length and punctuation."""
    paths = np.array([block.element.path for block in blocks])

    def average_by_path(values: list[int]) -> np.ndarray:
        return np.bincount(paths, values)[paths] / np.bincount(paths)[paths]

    length = average_by_path(
        [len(block.text) - block.text.count(" ") for block in blocks]
    )
    link_chars = average_by_path([block.link_chars for block in blocks])
    # Add a small pseudocount so that unpunctuated text still gets a non-zero score.
    punctuation = (
        average_by_path([len(_PUNCTUATION.findall(block.text)) for block in blocks])
        + length / 100
    )
    is_content = (link_chars <= _MAX_LINK_DENSITY * length) | [
        b.element.tag in HEADINGS for b in blocks
    ]
    return (
        list(compress(blocks, is_content)),
        np.array([length, punctuation])[:, is_content],
    )


def _flag_comment_blocks(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """Return a boolean mask of blocks in user comments that are not marked up as comments.

    Comments are siblings that share a tag path, follow body text and each start with a short byline.
    """
    first_block = dict.fromkeys(elements, len(blocks))
    block_counts = dict.fromkeys(elements, 0)
    for position, block in enumerate(blocks):
        first_block[block.element] = min(first_block[block.element], position)
        block_counts[block.element] += 1
    siblings = defaultdict(list)
    for element in reversed(elements[1:]):
        first_block[element.parent] = min(
            first_block[element.parent], first_block[element]
        )
        block_counts[element.parent] += block_counts[element]
        if block_counts[element] and element.tag in ("article", "div", "li"):
            siblings[element.parent, element.path].append(element)
    is_short = [len(block.text) <= _BYLINE_CHARS for block in blocks]
    content_start = [*is_short, False].index(False)

    def is_comment(element: Element) -> bool:
        first_idx = first_block[element]
        has_byline = (
            is_short[first_idx] and blocks[first_idx].element.tag not in HEADINGS
        )
        has_body = block_counts[element] > 1 and blocks[first_idx + 1].element.tag in (
            "div",
            "p",
        )
        return has_byline and has_body and first_idx > content_start

    comment_groups = (
        group
        for group in siblings.values()
        if len(group) > 1 and all(map(is_comment, group))
    )
    return _flag_descendant_blocks(
        {element for group in comment_groups for element in group}, elements, blocks
    )


def _flag_descendant_blocks(
    roots: set[Element], elements: list[Element], blocks: list[Block]
) -> np.ndarray:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return np.array([block.element in subtree_elements for block in blocks])


def _smooth_ratios(
    elements: list[Element], blocks: list[Block], ratios: np.ndarray
) -> np.ndarray:
    """Accumulate each ratio up the tree, then take the maximum over each block and its ancestors."""
    smoothed = []
    for values in ratios.tolist():
        totals = dict.fromkeys(elements, 0.0)
        for block, value in zip(blocks, values):
            totals[block.element] += value
        for element in reversed(elements[1:]):
            should_decay = element.tag in _CONTAINERS and not element.parent.in_article
            totals[element.parent] += totals[element] * (
                _DECAY_FACTOR if should_decay else 1
            )
        for element in elements[1:]:
            totals[element] = max(totals[element], totals[element.parent])
        smoothed.append([totals[block.element] for block in blocks])
    return np.array(smoothed)


def _find_headline(blocks: list[Block], title: str) -> int | None:
    """Return the index of the longest heading in the title, falling back to the first h1, then h2."""
    candidates = [
        (-len(block.text) * (block.text in title), block.element.tag, position)
        for position, block in enumerate(blocks)
        if block.element.tag in (HEADINGS if block.text in title else ("h1", "h2"))
    ]
    return min(candidates)[2] if candidates else None


def _flag_article_blocks(
    elements: list[Element], blocks: list[Block], headline_idx: int | None
) -> np.ndarray:
    """Return a boolean mask of the blocks inside the headline's container."""
    if headline_idx is None:
        return np.zeros(len(blocks), bool)
    char_counts = dict.fromkeys(elements, 0)
    for block in blocks[headline_idx + 1 :]:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    container = blocks[headline_idx].element
    min_chars = min(_STORY_CHARS, _STORY_SHARE * char_counts[elements[0]])
    while (
        container.parent
        and container.tag != "article"
        and char_counts[container] <= min_chars
    ):
        container = container.parent
    return _flag_descendant_blocks({container}, elements, blocks)
