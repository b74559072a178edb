"""Parse HTML into text blocks in a single linear scan that tolerates unclosed and unmatched tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape

# The page region of a block, inferred from the markup. FURNITURE means boilerplate.
UNMARKED = "unmarked"
ARTICLE = "article"
FURNITURE = "furniture"

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset("has no with without".split())
# Tags that sites use to wrap a whole page, and the fraction of page text above which one is treated as a wrapper.
_WRAPPER_TAGS = frozenset("center div form section table tbody td tr".split())
_WRAPPER_TEXT_RATIO = 0.7


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    region: str
    is_heading: bool


@dataclass(slots=True)
class _Element:
    name: str
    region: str = UNMARKED
    is_hidden: bool = False
    is_link: bool = False
    is_heading: bool = False
    # Parser state at the opening tag: (tag index, preceding character count, preceding <h1> count).
    start: tuple[int, int, int] = (0, 0, 0)


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A single ``<br>`` is treated as whitespace, and two in a row end the block. A form or container that holds an
    ``<h1>`` and most of the text is treated as a page wrapper, even if its tag or attributes suggest boilerplate.
    """
    parts = _MARKUP.split(html)
    page = _BlockParser().read(parts)
    wrapper_indices = {
        tag_index
        for tag_index, size in page.titled_boxes.items()
        if size > _WRAPPER_TEXT_RATIO * page.size
    }
    boilerplate_chars = sum(
        len(block.text) for block in page.blocks if block.region == FURNITURE
    )
    return (
        _BlockParser(wrapper_indices).read(parts).blocks
        if wrapper_indices and boilerplate_chars > _WRAPPER_TEXT_RATIO * page.size
        else page.blocks
    )


class _BlockParser:
    def __init__(self, wrapper_indices: Container[int] = ()) -> None:
        self.blocks: list[Block] = []
        self.size = 0
        self.titled_boxes: dict[int, int] = {}
        self._frames = wrapper_indices
        self._titles = 0
        self._open = [_Element("")]
        self._open_by_name: Counter[str] = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._holder: _Element | None = None
        self._after_break = False

    def read(self, parts: list[str]) -> _BlockParser:
        self.add_text(parts[0])
        for tag_index, (slash, name, attributes, text) in enumerate(
            zip(*(parts[offset::5] for offset in range(2, 6)))
        ):
            if slash:
                self.close(name.lower())
            elif name:
                self.open(tag_index, name.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_block()
        while len(self._open) > 1:
            self._pop()
        return self

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        if text.strip():
            self._holder, self._after_break = element, False
            self._linked += len("".join(text.split())) if element.is_link else 0

    def open(self, tag_index: int, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS or name == "br" and self._after_break:
            self.end_block()
        if name == "br":
            self._texts.append(" ")
            self._after_break = True
        if name in _BLOCK_TAGS and self._open_by_name["p"]:
            self.close("p")
        if self._open[-1].name in _CLOSED_BY_SIBLING.get(name, ()):
            self.close(self._open[-1].name)
        if name not in _VOID_TAGS and not (
            name in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            element = _make_child_element(
                self._open[-1], name, attributes, is_frame=tag_index in self._frames
            )
            element.start = tag_index, self.size, self._titles
            self._open.append(element)
            self._open_by_name[name] += 1
            self._titles += name == "h1"

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_by_name[name] - 1
        while self._open_by_name[name] > target_depth >= 0:
            self._pop()

    def end_block(self) -> None:
        if self._holder:
            words = "".join(self._texts).split()
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, self._holder.region, self._holder.is_heading)
            )
            self.size += len(text)
        self._texts, self._linked, self._holder, self._after_break = [], 0, None, False

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_by_name[element.name] -= 1
        tag_index, start_size, start_h1_count = element.start
        if element.name in _WRAPPER_TAGS and start_h1_count < self._titles:
            self.titled_boxes[tag_index] = self.size - start_size


def _make_child_element(
    parent: _Element, name: str, raw_attributes: str, *, is_frame: bool
) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes)
    }
    region = (
        parent.region if is_frame else _classify_region(parent.region, name, attributes)
    )
    is_invisible = (
        "hidden" in attributes
        or "style" in attributes
        and _INVISIBLE_STYLE.search(attributes["style"])
    )
    is_inline_boilerplate = (
        region == FURNITURE != parent.region and name not in _BLOCK_TAGS
    )
    return _Element(
        name,
        region,
        is_hidden=parent.is_hidden
        or name in _NON_TEXT_TAGS
        or bool(is_invisible)
        or is_inline_boilerplate,
        is_link=parent.is_link or name == "a" and "href" in attributes,
        is_heading=name in HEADING_TAGS
        or parent.is_heading
        and name not in _BLOCK_TAGS,
    )


def _classify_region(parent_region: str, name: str, attributes: dict[str, str]) -> str:
    role = attributes.get("role", "").lower()
    if name == "main" or role == "main" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if parent_region == FURNITURE or name in ("html", "body"):
        return parent_region
    words = (
        _tokenize_names(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if attributes
        else set()
    )
    if name == "article":
        return FURNITURE if "comment" in words else ARTICLE
    is_page_header = parent_region != ARTICLE and (
        name == "header" or "header" in words
    )
    if (
        is_page_header
        or name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return FURNITURE
    return parent_region


def _tokenize_names(names: str) -> set[str]:
    token_sets = (
        {part.lower() for part in _NAME_PARTS.findall(name)} for name in names.split()
    )
    return set().union(*(tokens for tokens in token_sets if not tokens & _LAYOUT_WORDS))
