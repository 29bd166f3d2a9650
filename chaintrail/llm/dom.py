"""Parse an HTML page into a tree of layout elements and the text blocks each directly contains."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements that never contain body text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "script style title noscript template svg iframe object select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements that hold body text, and layout containers. All other elements are inline.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary".split()
)
CONTAINER_TAGS = frozenset(
    """div section article main header footer nav aside form fieldset dialog menu center details
    figure hgroup ul ol dl table tr td th""".split()
)
# Open elements that a start tag implicitly closes, in closing order.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)
    (ads?|adverts?|advertisement|banner|sponsored|sponsors?|promo|nav|navbar|navigation|menu
    |breadcrumbs?|pagination|header|masthead|footer|contentinfo|sidebar|complementary|related
    |share|social|cookies?|consent|notice|newsletter|subscribe|popup|modal|dialog|comments?)
    (?![a-z])""",
    re.VERBOSE,
)
# Deeper elements and their text are merged into their ancestor at this depth.
MAX_DEPTH = 40
_DIGITS = re.compile(r"\d+")
# No code point is this large, and Python refuses to parse very long integer strings.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


def stable_hash(text: str) -> int:
    """Return a hash that fits in a bigint and is deterministic across processes."""
    return xxhash.xxh64_intdigest(text) - 2**63


def normalize_numbers(text: str) -> str:
    return _DIGITS.sub("0", text)


@dataclass(eq=False)
class Element:
    """A layout element. Elements at the same DOM position across a site's pages share a `path`."""

    path: tuple[int, ...]
    # Tag of the element (this one or an ancestor) whose markup identifies it as boilerplate.
    furniture: str | None = None
    in_article: bool = False
    # Whether this is the declared article itself, or a part of it with no class, id or role.
    is_article: bool = False
    children: list[str] = field(default_factory=list)
    namesakes: dict[str, int] = field(default_factory=dict)
    words: int = 0
    link_words: int = 0


@dataclass(frozen=True)
class Page:
    elements: list[Element]
    blocks: list[tuple[Element, str]]


def parse_page(html: str, site: str) -> Page:
    """Parse any text as HTML, as leniently as a browser, collapsing whitespace in each block."""
    parser = _PageParser(site)
    parser.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.page()


class _PageParser(HTMLParser):
    def __init__(self, site: str):
        super().__init__()
        self._elements = [Element((stable_hash(site),))]
        self._stack = [("", self._elements[0])]
        self._open = Counter()
        self._blocks: list[tuple[Element, str]] = []
        self._pending: list[str] = []
        self._pending_link_words = 0
        self._unseen = 0
        self._article_has_title = False

    def page(self) -> Page:
        """Return the page. If its article markup is reliable, mark the rest as boilerplate."""
        self._end_block()
        word_counts = Counter()
        for element in self._elements:
            word_counts[element.in_article] += 0 if element.furniture else element.words
        if self._article_has_title or word_counts[True] > word_counts[False]:
            for element in self._elements:
                element.furniture = element.furniture or (
                    None if element.in_article else "body"
                )
        return Page(self._elements, self._blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        names = " ".join(
            value for key, value in attrs if value and key in ("class", "id", "role")
        )
        names = normalize_numbers(names.lower()) if names else ""
        is_hidden = any(
            key == "hidden" or key == "style" and _is_hidden(value)
            for key, value in attrs
        )
        is_boilerplate = is_hidden or bool(names) and self._names_furniture(tag, names)
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if is_block and not self._unseen:
            self._end_implied(tag)
        element = self._stack[-1][1]
        if is_block or is_boilerplate:
            self._end_block()
            element.children.append(f"{tag} {names}")
            if (
                is_boilerplate
                or (names or tag in CONTAINER_TAGS)
                and len(element.path) < MAX_DEPTH
            ):
                element = self._add_element(element, tag, names, is_boilerplate)
        self._stack.append((tag, element))
        if tag == "h1" and not self._article_has_title:
            self._free_open_article()
            self._article_has_title = element.in_article and not element.furniture
        self._open[tag] += 1
        self._unseen += tag in NON_CONTENT_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            if self._stack[-1][1] is not self._stack[-2][1]:
                self._end_block()
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            self._unseen -= closed_tag in NON_CONTENT_TAGS

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pending.append(data)
            if self._open["a"]:
                self._pending_link_words += len(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def _names_furniture(self, tag: str, names: str) -> bool:
        # Match whole names: article classes list topics and settings, e.g. "tag-social comments-open".
        if tag in ("article", "main"):
            return any(map(BOILERPLATE_NAME_PATTERN.fullmatch, names.split()))
        if self._open["article"]:
            names = names.replace("header", "")
        return not self._open["pre"] and bool(BOILERPLATE_NAME_PATTERN.search(names))

    def _free_open_article(self) -> None:
        """Mark the article with the page title as main content, even in boilerplate wrappers."""
        tags = [tag for tag, _ in self._stack] if self._open["article"] else []
        article_elements = (
            [element for _, element in self._stack[tags.index("article") :]]
            if tags
            else []
        )
        if article_elements and article_elements[0].furniture not in (None, "article"):
            for element in article_elements:
                element.furniture, element.in_article, element.is_article = (
                    None,
                    True,
                    True,
                )

    def _end_implied(self, tag: str) -> None:
        if self._open["p"]:
            self.handle_endtag("p")
        for sibling in IMPLIED_END_TAGS.get(tag, ()):
            open_blocks = (
                t
                for t, _ in reversed(self._stack)
                if t in TEXT_BLOCK_TAGS or t in CONTAINER_TAGS
            )
            if self._open[sibling] and next(open_blocks) == sibling:
                self.handle_endtag(sibling)

    def _add_element(
        self, parent: Element, tag: str, names: str, is_boilerplate: bool
    ) -> Element:
        label = parent.children[-1]
        # Sibling text blocks with the same label share a path. Only containers are numbered.
        ordinal = parent.namesakes[label] = parent.namesakes.get(label, 0) + (
            tag in CONTAINER_TAGS
        )
        node_id = stable_hash(f"{parent.path[-1]} {label} {ordinal}")
        element = Element(
            (*parent.path[:MAX_DEPTH], node_id), parent.furniture, parent.in_article
        )
        if (
            is_boilerplate
            or tag in BOILERPLATE_TAGS
            and not (tag == "header" and self._open["article"])
        ):
            element.furniture = tag
        elif tag == "main" or tag == "article" and parent.furniture in (None, "form"):
            element.furniture, element.in_article, element.is_article = None, True, True
        else:
            element.is_article = parent.is_article and not names and tag != "div"
        self._elements.append(element)
        return element

    def _end_block(self) -> None:
        if not self._pending:
            return
        if words := "".join(self._pending).split():
            element = self._stack[-1][1]
            element.words += len(words)
            element.link_words += min(len(words), self._pending_link_words)
            self._blocks.append((element, " ".join(words)))
        self._pending, self._pending_link_words = [], 0


def _is_hidden(style: str | None) -> bool:
    return "display:none" in (style or "").replace(" ", "").lower()
