"""Cutting an HTML page into flat blocks of text.

The page is read tag by tag, without building a tree, so broken markup and
missing end tags do no harm.  Every block-level tag ends the block before it.
A block knows how much of it is links and in what kind of section it stands.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "select", "button", "svg"}
#: Elements that begin and end a block.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "tfoot", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SPACES = {"br", "td", "th"}
_NO_END = {"hr"}
#: Elements that end with the next one of their kind, where the end tag is missing.
_ENDS_ITSELF = {"li", "dt", "dd", "tr", "p"}

# Kinds of sections.  ASIDE is surely no main text; MARGIN is so by its name
# only, and an article may lie in it.
ASIDE, MARGIN, PLAIN, MAIN = -2, -1, 0, 1
_ASIDES = {"nav", "aside", "footer", "form", "menu", "dialog"}
#: Words in the class, id or role of sections around the main text.
_ASIDE_WORDS = {
    "comment", "comments", "disqus", "replies", "reply", "respond", "related", "teaser", "ad", "ads", "advert", "adverts",
    "advertisement", "sponsor", "sponsored", "promo", "cookie", "cookies", "consent", "gdpr", "newsletter", "breadcrumb",
    "breadcrumbs", "share", "sharing", "pagination", "pager", "navigation", "menu", "copyright",
}
_MARGIN_WORDS = {
    "sidebar", "widget", "widgets", "footer", "nav", "navbar", "toolbar", "social", "recommended", "recommendations",
    "notice", "alert", "popup", "modal", "subscribe", "signup", "login", "search", "tags", "legal", "complementary",
}
#: The same, but inside an article these hold its title.
_TOP_WORDS = {"header", "masthead", "banner", "contentinfo"}
_MAIN_WORDS = {"article", "post", "entry", "story", "content", "main"}

_TAG = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<rest2>[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Names such as "with-sidebar" tell what lies beside a section, not what it is.
_WORD = re.compile(r"(?:with|has|no)[-_][\w-]+|[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in HIDDEN}


@dataclass(slots=True)
class Block:
    text: str
    words: int
    linked_words: int
    section: int
    heading: bool


def _section(name: str, attributes: str, around: int) -> int:
    """The kind of section that an element opens inside another."""
    if around == ASIDE or name in _ASIDES:
        return ASIDE
    words: set[str] = set()
    if attributes:
        if _INVISIBLE.search(attributes):
            return ASIDE
        for value in _NAMES.findall(attributes):
            words |= {w.lower() for w in _WORD.findall(value)}
    if name in ("html", "body"):
        return around
    if words & _ASIDE_WORDS:
        return ASIDE
    if name in ("article", "main"):
        return MAIN
    if around != MAIN and (name == "header" or words & _TOP_WORDS):
        return ASIDE if name == "header" else MARGIN
    if words & _MARGIN_WORDS:
        return MARGIN
    return MAIN if around == PLAIN and words & _MAIN_WORDS else around


class _Page:
    """The blocks of a page so far, and the elements that are open."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int]] = []
        self._count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []
        self._link_level: int | None = None

    def text(self, text: str) -> None:
        self._pieces.append(text)
        if self._link_level is not None:
            self._linked.append(text)

    def end_block(self) -> None:
        if self._pieces:
            words = "".join(self._pieces).split()
            if words:
                section = self._open[-1][1] if self._open else PLAIN
                heading = any(name in HEADINGS for name, _ in self._open[-2:])
                linked = len("".join(self._linked).split())
                self.blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), section, heading))
            self._pieces, self._linked = [], []

    def link(self, starts: bool) -> None:
        self._link_level = len(self._open) if starts else None
        if self._linked:
            self._linked.append(" ")

    def start(self, name: str, attributes: str) -> None:
        self.end_block()
        if self._open and (self._open[-1][0] == "p" or self._open[-1][0] == name and name in _ENDS_ITSELF):
            self._close()
        if name not in _NO_END:
            around = self._open[-1][1] if self._open else PLAIN
            self._open.append((name, _section(name, attributes, around)))
            self._count[name] += 1

    def end(self, name: str) -> None:
        self.end_block()
        if self._count[name]:
            while self._close() != name:
                pass

    def _close(self) -> str:
        name, _ = self._open.pop()
        self._count[name] -= 1
        if self._link_level is not None and len(self._open) < self._link_level:
            self._link_level = None
        return name


def page_blocks(html: str | None) -> list[Block]:
    """The blocks with at least one word, in page order.  Character references
    are decoded, and white space inside a block is one space."""
    html, page, at = html or "", _Page(), 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            page.text(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        ends = bool(tag["end"] or tag["end2"])
        if name in HIDDEN:
            if not ends:
                closing = _ENDS[name].search(html, at)
                # Without an end tag, scripts and styles hide the rest of the page.
                at = closing.end() if closing else len(html) if name in ("script", "style") else at
        elif name in BLOCKS:
            if ends:
                page.end(name)
            else:
                page.start(name, tag["rest"] or tag["rest2"] or "")
        elif name in _SPACES:
            page.text(" ")
        elif name == "a":
            page.link(not ends)
    page.text(unescape(html[at:]))
    page.end_block()
    return page.blocks
