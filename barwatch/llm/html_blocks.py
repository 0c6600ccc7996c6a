"""Parse possibly malformed HTML into text blocks with their tag paths, in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?>?|\Z", re.IGNORECASE)
    for tag in "iframe noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes; other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    **dict.fromkeys(HEADINGS, ("p", *HEADINGS)),
    "li": ("p", "li"),
    "tr": ("p", "td", "th", "tr"),
    "body": ("head",),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus
    foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
# These keywords also appear on page-level wrappers, as in "content-sidebar-wrap".
_LAYOUT_WORDS = frozenset("ad ads comments footer menu nav sidebar".split())
_ARTICLE_WORDS = frozenset("article entry main post story".split())
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|tag|category)[-_]\S*|with[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element. ``path`` is the ID of its path of block tags and classes from the root."""

    tag: str
    parent: Element | None = None
    block: Element | None = None
    path: int = 0
    in_link: bool = False
    in_code: bool = False
    in_article: bool = False
    in_story: bool = False
    is_furniture: bool = False
    may_wrap_page: bool = False
    holds_story: bool = False


@dataclass(eq=False)
class Block:
    """A run of text between block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(source: str) -> tuple[list[Element], list[Block], str]:
    """Return the elements in document order, the blocks not marked as boilerplate, and the title."""
    page = _Page(source)
    for element in reversed(page.elements[1:]):
        element.is_furniture &= not (element.may_wrap_page and element.holds_story)
        if not element.is_furniture:
            element.parent.holds_story |= element.holds_story or element.tag in (
                "h1",
                "main",
            )
    for element in page.elements[1:]:
        element.is_furniture |= element.parent.is_furniture
    blocks = []
    content_runs = (run for run in page.runs if not run[1].is_furniture)
    for _, runs in groupby(content_runs, key=lambda run: run[0]):
        runs = [
            (element, html.unescape(_shorten_char_references(text)))
            for _, element, text in runs
        ]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len("".join(text.split())) for element, text in runs if element.in_link
            )
            blocks.append(Block(runs[0][0].block, text, link_chars))
    return (
        page.elements,
        blocks,
        " ".join(html.unescape(_shorten_char_references(page.title)).split()),
    )


def _shorten_char_references(text: str) -> str:
    """Shorten decimal character references too long for ``int``, preserving their decoded value."""
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text


class _Page:
    """A parsed page: its elements, and its text runs as (block number, element, text) tuples."""

    def __init__(self, source: str) -> None:
        self._current = root = Element("html")
        root.block = root
        self.elements = [root]
        self.runs = []
        self.title = ""
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._paths: dict[tuple, int] = {}
        self._block_number = 0
        self._after_break = False
        offset = 0
        while markup := _MARKUP.search(source, offset):
            self._text(source[offset : markup.start()])
            offset = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not markup[3].endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(source, offset)
                if tag == "title" and not self.title:
                    self.title = source[offset : end_tag.start()]
                offset = end_tag.end()
            elif tag:
                self._start(tag, markup[3])
        self._text(source[offset:])

    def _text(self, text: str) -> None:
        if text:
            self.runs.append((self._block_number, self._current, text))
            self._after_break &= text.isspace()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._block_number += self._after_break
            self._text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._block_number += 1
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._current.block)
        is_self_closing = (
            raw_attrs.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._current = self._element(tag, raw_attrs)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        self._block_number += tag in _BLOCK_TAGS
        open_elements = self._open[tag]
        if open_elements and (
            tag in _BLOCK_TAGS or open_elements[-1].block is self._current.block
        ):
            self._close(open_elements[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _element(self, tag: str, raw_attrs: str) -> Element:
        parent = self._current
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        classes = _WORD.findall(_STATE_CLASS.sub("", attrs.get("class", "")))
        # Ignore heading ids, which repeat the heading text, and syntax-highlighting classes in code.
        role_and_id = (
            f"{attrs.get('role', '')} {'' if tag in HEADINGS else attrs.get('id', '')}"
        )
        words = (
            set()
            if parent.in_code
            else {w.lower() for w in classes + _WORD.findall(role_and_id)}
        )

        element = Element(tag, parent, parent.block, parent.path)
        if tag in _BLOCK_TAGS:
            path_key = (parent.path, tag, *classes)
            element.block = element
            element.path = self._paths.setdefault(path_key, len(self._paths) + 1)
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.in_code = parent.in_code or tag in ("pre", "code")
        element.in_article = parent.in_article or tag == "article"
        element.in_story = parent.in_story or not _ARTICLE_WORDS.isdisjoint(
            {tag, *words}
        )
        has_article_context = parent.in_story or bool(
            words & (_ARTICLE_WORDS - {"main"})
        )
        is_page_header = "header" in (tag, *words) and not has_article_context
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or is_page_header or is_hidden
        hint_words = (
            words & _BOILERPLATE_WORDS if tag not in ("html", "body", "main") else set()
        )
        # Per the HTML standard, a nested article represents a comment on the outer article.
        element.is_furniture = (
            is_boilerplate
            or bool(hint_words)
            or (tag == "article" and parent.in_article)
        )
        element.may_wrap_page = tag == "form" or (
            not is_boilerplate and hint_words <= _LAYOUT_WORDS
        )
        return element
