"""Parse possibly malformed HTML into block elements, text blocks and tokens for template detection.

A token is a hash of a page fragment together with its role, which identifies its DOM path. The same tag or text
therefore produces different tokens at different paths, and the same token at the same path on different pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tag categories: structural containers, prose elements, and boilerplate around the main content.
CONTAINERS = frozenset(
    "html body main article section div center form header table tbody tr td".split()
)
_PROSE = HEADINGS | set(
    "p ul ol li dl dt dd pre blockquote figure figcaption caption thead tfoot th address".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button label".split()
)
_BLOCKS = (
    CONTAINERS
    | _PROSE
    | _BOILERPLATE_TAGS
    | {"hgroup", "details", "summary", "fieldset"}
) - {"button", "label"}
# Elements without an end tag, and elements whose content is never rendered as text.
_VOID = frozenset("area base col embed img input link meta source track wbr".split())
_NON_TEXT_TAGS = "script style title textarea select noscript template iframe svg object canvas audio video".split()
# The open elements that each start tag implicitly closes, in addition to <p>.
_CELLS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo
    sidebar complementary widget related share social newsletter subscribe
    notice cookie cookies consent alert popup modal dialog
    ad ads advert adverts advertisement banner promo sponsor sponsored
    comment comments reply replies
    """.split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _NON_TEXT_TAGS
}
_LETTERS = re.compile("[a-z]+")


def _hash_token(role: int, content: str) -> int:
    """Hash the content to an even integer. The next odd integer is reserved for the matching end tag."""
    return xxhash.xxh3_64_intdigest(content.encode(), role) >> 2 << 1


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's text blocks in the range ``[first, end)``."""

    tag: str
    role: int
    is_furniture: bool
    first: int
    end: int = 0
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text between two block boundaries, with its count of non-link characters."""

    text: str
    token: int
    owner: Element
    unlinked: int


def _describe_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a signature that distinguishes an element from its siblings site-wide, and whether it is boilerplate."""
    if not attributes or tag in ("html", "body"):
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not _BOILERPLATE_KEYWORDS.isdisjoint(_LETTERS.findall(names))
    )
    return (
        ".".join([tag, *_LETTERS.findall("".join(names.split()[:1]))]),
        is_boilerplate,
    )


class Page:
    """A parsed page with ``elements``, ``blocks`` and ``tokens`` in document order. The first element is the root."""

    def __init__(self, html: str):
        self.elements = [Element("html", 0, False, 0)]
        self.blocks = []
        self.tokens = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces = []
        self._unlinked = 0
        self._in_link = False
        self._muted = []
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._add_text(html[pos : match.start()])
            (slash, tag, attributes), pos = match.groups(), match.end()
            if tag and slash:
                self._end_tag(tag.lower())
            elif tag and tag.lower() not in _END_TAGS:
                self._start_tag(tag.lower(), attributes)
            elif tag and not attributes.endswith("/"):
                pos = _END_TAGS[tag.lower()].search(html, pos).end()
        self._add_text(html[pos:])
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self.elements[0].end = len(self.blocks)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._muted:
            self._pieces.append(unescape(raw_text))
            self._unlinked += 0 if self._in_link else len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1]
            self.blocks.append(
                Block(
                    text,
                    _hash_token(parent.role + 1, text),
                    parent,
                    min(len(text), self._unlinked),
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._pieces, self._unlinked, self._muted = [], 0, []

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            signature, is_boilerplate = _describe_element(tag, attributes)
            element = Element(
                tag,
                _hash_token(self._open[-1].role, signature),
                is_boilerplate,
                len(self.blocks),
            )
            self._open[-1].children.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            self.elements.append(element)
            self.tokens.append(element.role)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _VOID and (
            self._muted[-1:] == [tag] or _describe_element(tag, attributes)[1]
        ):
            self._muted.append(tag)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._open_tags[tag] and self._close().tag != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif self._muted[-1:] == [tag]:
            self._muted.pop()

    def _close(self) -> Element:
        element = self._open.pop()
        element.end, self._in_link = len(self.blocks), False
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.role + 1)
        return element
