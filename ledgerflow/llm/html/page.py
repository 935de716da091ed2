"""Parse HTML, including malformed markup, into an element tree and text blocks in linear time."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S*+)))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags, grouped by how they affect text flow.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q"
    " rp rt ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button label select svg template object audio video"
    " canvas".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus"
    " foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range of blocks it contains. ``role`` hashes its path from the root.

    Plain paragraphs, headings and lists inherit their parent's ``slot``. Others start a new slot.
    """

    tag: str
    role: int
    slot: int
    parent: "Element | None"
    is_furniture: bool
    first_block: int
    is_header: bool = False
    stop_block: int = 0
    children: list["Element"] = field(default_factory=list)
    unnamed_children: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between element boundaries. ``prose`` is its non-link character count."""

    element: Element
    token: int
    text: str
    prose: int


def _hash(text: str, seed: int) -> int:
    """Return an even 63-bit hash. ``hash + 1`` is reserved for the element's end token."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 2 << 1


def _decode_entities(text: str) -> str:
    # Python raises on numeric references with thousands of digits, which are invalid anyway.
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text) if "&#" in text else text)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's names, normalized to match across pages, and its boilerplate flag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text.
    name_attrs = ("role", "class") if tag in HEADING_TAGS else ("id", "role", "class")
    names = " ".join(attrs.get(name, "") for name in name_attrs).split()
    words = {word.lower() for name in names for word in _NAME_PART.findall(name)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attrs.get("style", "")))
    )
    stable_names = [re.sub(r"\d{2,}", "", name) for name in names[:2]]
    return " ".join(stable_names), is_hidden or not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )


class Page:
    """A parsed page with its ``elements``, ``blocks`` and ``tokens`` in document order.

    A token identifies an element's start, its end or a text block, qualified by the element's role.
    """

    def __init__(self, html: str) -> None:
        self.root = Element("", 0, 0, None, False, 0)
        self.elements = [self.root]
        self.blocks: list[Block] = []
        self.tokens = [self.root.role]
        self.title = ""
        self._open = self.root
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._in_link = False
        self._linked = 0
        self._muted_by: str | None = None
        self._muted_depth = 0

        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if not markup[2]:
                continue
            tag = markup[2].lower()
            if markup[1]:
                self._end(tag)
            elif tag not in _RAW_TEXT_ENDS:
                self._start(tag, markup[3])
            elif not markup[3].endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(html, position)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
        self._add_text(html[position:])
        while self._open:
            self._close()

    def sums(self, values: Sequence[int]) -> dict[Element, int]:
        """Sum the per-block ``values`` over each element's subtree."""
        prefix_sums = [0, *accumulate(values)]
        return {
            node: prefix_sums[node.stop_block] - prefix_sums[node.first_block]
            for node in self.elements
        }

    def within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``predicate`` and all their descendants."""
        matched: set[Element] = set()
        for element in self.elements:
            if element.parent in matched or predicate(element):
                matched.add(element)
        return matched

    def is_titled_by(self, block: Block) -> bool:
        """Return whether the block is a heading that the page title starts or ends with."""
        return block.element.tag in HEADING_TAGS and (
            self.title.startswith(block.text) or self.title.endswith(block.text)
        )

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._texts.append(text := _decode_entities(text))
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                token = _hash(f">{text}", self._open.role)
                self.blocks.append(
                    Block(self._open, token, text, max(len(text) - self._linked, 0))
                )
                self.tokens.append(token)
            self._texts, self._linked = [], 0

    def _close(self) -> None:
        self._end_block()
        element = self._open
        element.stop_block = len(self.blocks)
        self.tokens.append(element.role + 1)
        self._open_tags[element.tag] -= 1
        self._open, self._in_link, self._muted_by = element.parent, False, None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif self._muted_by in ("svg", "select"):
            return
        elif tag in _INLINE_TAGS:
            if not attributes.endswith("/"):
                self._start_inline(
                    tag,
                    tag in _BOILERPLATE_TAGS or _classify_element(tag, attributes)[1],
                )
        else:
            self._start_element(tag, *_classify_element(tag, attributes))

    def _start_inline(self, tag: str, is_boilerplate: bool) -> None:
        if tag == self._muted_by:
            self._muted_depth += 1
        elif is_boilerplate and not self._muted_by:
            self._muted_by, self._muted_depth = tag, 1

    def _start_element(self, tag: str, name: str, is_boilerplate: bool) -> None:
        while (
            (open_tag := self._open.tag) == "p"
            or open_tag in HEADING_TAGS
            or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
        ):
            self._close()
        self._end_block()
        parent = self._open
        if not name and tag in ("div", "section", "table", "tr", "td"):
            # Unnamed containers can only be distinguished by their sibling order.
            parent.unnamed_children += 1
            name = str(parent.unnamed_children)
        role = _hash(f"{tag} {name}", parent.role)
        slot = parent.slot if tag in TEXT_TAGS and not name else role
        is_boilerplate |= tag in _BOILERPLATE_TAGS
        is_header = "header" in f"{tag} {name}".lower()
        element = Element(
            tag, role, slot, parent, is_boilerplate, len(self.blocks), is_header
        )
        parent.children.append(element)
        self.elements.append(element)
        self.tokens.append(role)
        self._open_tags[tag] += 1
        self._open, self._muted_by = element, None

    def _end(self, tag: str) -> None:
        if tag == self._muted_by:
            self._muted_depth -= 1
            self._muted_by = tag if self._muted_depth else None
        elif tag == "a":
            self._in_link = False
        elif depth := self._open_tags.get(tag):
            while self._open_tags[tag] == depth:
                self._close()
        elif tag == "p":
            self._end_block()
