"""Segment an HTML page into DOM leaf blocks: runs of text between two block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keyword patterns for inferring an element's role from its tag, class, id and ARIA role.
_ROLE_WORDS = {
    "content": "article|content|entry|main|post|prose|story",
    "comments": "comment(?!ary).*|discussion|disqus|feedback|replies|reply|respond|responses?",
    "navigation": "breadcrumbs?|crumbs?|.*menu|menubar|.*nav|navbar|navigation|pager|pagination|skip|toolbar",
    "header": "banner|brand|header|logo|masthead|topbar",
    "footer": "colophon|contentinfo|copyright|foot|footer|legal",
    "aside": "aside|complementary|popular|rail|recommend.*|related|side|sidebar|tags|teasers?|trending|widgets?",
    "advert": "ads?|adbox|adsbygoogle|adsense|adslot|advert.*|promo.*|sponsor.*",
    "notice": "alert|alertdialog|consent|cookies?|dialog|disclaimer|gdpr|modal|notice|overlay|paywall|popup",
    "form": "form|login|newsletter|search|signup|subscribe",
    "sharing": "share|sharing|social",
}
_ROLE_PATTERN = re.compile(
    "|".join(f"(?P<{role}>{words})" for role, words in _ROLE_WORDS.items())
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from index ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    roles: frozenset[str]
    parent: Element | None
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of whitespace-normalized text with its enclosing element and link density (fraction of text in links)."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page with blocks and elements in document order. The first element is the root."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks, skipping scripts, styles, form controls and hidden elements."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    return parser.finish()


@lru_cache(maxsize=4096)
def _infer_roles(names: str) -> frozenset[str]:
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
    return frozenset(
        match.lastgroup
        for word in words
        if (match := _ROLE_PATTERN.fullmatch(word.lower()))
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page("", [], [Element("body", frozenset(), None, 0)])
        self._element = self._page.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._skipped: list[str] = []
        self._link_within: Element | None = None
        self._texts: list[str] = []
        self._linked = 0

    def finish(self) -> Page:
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            self.close()
        while self._element.parent:
            self._leave()
        self._end_block()
        self._element.end = len(self._page.blocks)
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped and tag in _IMPLICITLY_CLOSED_BY.get(self._skipped[-1], ()):
            self._skipped.pop()
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = tag not in ("html", "body") and (
            "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr" and not self._skipped:
                self._end_block()
        elif self._skipped or tag in _SKIPPED_TAGS or is_hidden:
            self._skipped.append(tag)
        elif tag in _BLOCK_TAGS or "-" in tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._element.tag, ()):
                self._leave()
            self._end_block()
            roles = _infer_roles(
                " ".join(
                    [
                        tag,
                        *(
                            attr_map[name]
                            for name in ("class", "id", "role")
                            if name in attr_map
                        ),
                    ]
                )
            )
            self._element = Element(
                tag if tag in _BLOCK_TAGS else "div",
                roles,
                self._element,
                len(self._page.blocks),
            )
            self._page.elements.append(self._element)
            self._open_tags[self._element.tag] += 1
        elif tag == "a" and "href" in attr_map:
            self._link_within = self._element

    def handle_endtag(self, tag: str) -> None:
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                continue
        elif self._open_tags[tag := "div" if "-" in tag else tag]:
            self._skipped.clear()
            while self._leave() != tag:
                continue
        elif tag == "a":
            self._link_within = None

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._texts.append(data)
            self._linked += len(data.strip()) if self._link_within else 0
        elif self._skipped == ["title"]:
            self._page.title += " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _leave(self) -> str:
        self._end_block()
        closed_element, self._element = self._element, self._element.parent
        closed_element.end = len(self._page.blocks)
        self._open_tags[closed_element.tag] -= 1
        if self._link_within is closed_element:
            self._link_within = None
        return closed_element.tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self._page.blocks.append(
                Block(text, self._element, min(self._linked / len(text), 1.0))
            )
        self._texts, self._linked = [], 0
