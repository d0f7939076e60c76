"""Parse an HTML page into text blocks and classify their enclosing regions from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by how they affect text flow.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre section ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form label menu nav object select svg video".split()
)
# Maps each start tag to the elements it implicitly closes, innermost first.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "th": ("th", "td"),
    "td": ("th", "td"),
    "tr": ("th", "td", "tr"),
}

# Keywords commonly found in the class, id or role of a boilerplate region.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Keywords that are unambiguous even as substrings, as in "commentlist".
_BOILERPLATE_STEM = re.compile(
    "adsby|advert|breadcrumb|comment(?!ary)|cookie|footer|navbar|newsletter|sidebar"
)
# Class names such as "tag-search" or "no-sidebar", which describe an element's topic or features rather than its role.
_QUALIFIER = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with|without)[-_]\S+", re.IGNORECASE
)
_HEADER_WORDS = frozenset({"head", "header"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<unseen>script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</(?P=unseen)\b[^>]*>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class ElementRole(Enum):
    """An element's role, inferred from its markup. `FURNITURE` denotes boilerplate."""

    NONE = auto()
    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()


class Block(NamedTuple):
    """The text between two block boundaries, with its link density and enclosing tag.

    `container` is the ID of the nearest ancestor that is not a text element such as a paragraph, list or section.
    """

    text: str
    link_density: float
    tag: str
    container: int = 0


@dataclass
class Region:
    """An element spanning the blocks from `start` to `end` (exclusive).

    `container` is the ID of its nearest container, which may be the element itself. `depth` is its number
    of ancestors, and `attributes` is the raw attribute string.
    """

    tag: str
    role: ElementRole
    container: int
    start: int
    end: int = 0
    depth: int = 0
    attributes: str = ""


class PrefixSums:
    """Prefix sums of per-block values, for constant-time sums over any region."""

    def __init__(self, values: Iterable[float]) -> None:
        self._running = list(accumulate(values, initial=0))
        self.total = self._running[-1]

    def __getitem__(self, region: Region) -> float:
        return self._running[region.end] - self._running[region.start]


def compute_coverage_mask(num_blocks: int, regions: Iterable[Region]) -> list[bool]:
    """Return a mask indicating which blocks fall within any of the `regions`."""
    deltas = [0] * (num_blocks + 1)
    for region in regions:
        deltas[region.start] += 1
        deltas[region.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:num_blocks])]


def parse_html_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return a page's visible text blocks and non-empty regions in document order. Tolerates malformed HTML."""
    builder, position = _BlockBuilder(), 0
    for match in _MARKUP.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        if match["closing"]:
            builder.close(match["tag"].lower())
        elif match["tag"]:
            builder.open(match["tag"].lower(), match["attributes"])
    builder.add_text(html[position:])
    builder.close("")
    return builder.blocks, [
        region for region in builder.regions if region.end > region.start
    ]


class _BlockBuilder:
    """Accumulates parsed blocks and tracks the stack of open elements. The root's tag is the empty string."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.regions = [Region("", ElementRole.NONE, 0, 0)]
        self._open_tags = [""]
        self._open_regions = [(0, self.regions[0])]
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._texts: list[str] = []
        self._linked = 0

    @property
    def _current(self) -> Region:
        return self._open_regions[-1][1]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
        if text:
            self._texts.append(text)
            if self._depths["a"]:
                self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            self._end_block()
        for unclosed_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            if self._current.tag == unclosed_tag:
                self.close(unclosed_tag)
        if tag == "a":
            self.close(tag)
        if tag == "br":
            self._texts.append(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag == "a" and "href" not in attributes.lower():
            return
        role = _classify_element(tag, attributes)
        depth = len(self._open_tags)
        self._open_tags.append(tag)
        self._depths[tag].append(depth)
        if tag in _BLOCK_TAGS or role is ElementRole.FURNITURE:
            self._end_block()
            container = (
                self._current.container if tag in _TEXT_TAGS else len(self.regions)
            )
            self.regions.append(
                Region(
                    tag,
                    role,
                    container,
                    len(self.blocks),
                    depth=depth,
                    attributes=attributes,
                )
            )
            self._open_regions.append((depth, self.regions[-1]))

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and its open descendants. An inline tag never closes a nested region."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag
            and tag not in _BLOCK_TAGS
            and tag not in _BOILERPLATE_TAGS
            and depth < self._open_regions[-1][0]
        ):
            return
        while self._open_regions and self._open_regions[-1][0] >= depth:
            self._end_block()
            self._open_regions.pop()[1].end = len(self.blocks)
        while len(self._open_tags) > depth:
            self._depths[self._open_tags.pop()].pop()

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._linked / len(text),
                        self._current.tag,
                        self._current.container,
                    )
                )
            self._texts, self._linked = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> ElementRole:
    if tag in ("html", "body"):
        return ElementRole.NONE
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading IDs, which usually just repeat the heading text.
    hint_attrs = (
        ("class", "role", "itemprop")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    hints = _QUALIFIER.sub("", " ".join(attrs.get(name, "") for name in hint_attrs))
    words = {word.lower() for word in _NAME_WORD.findall(hints)} | {
        attrs.get("aria-label", "").lower()
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or words & _BOILERPLATE_WORDS
        or _BOILERPLATE_STEM.search(hints.lower())
    ):
        return ElementRole.FURNITURE
    if tag == "header" or words & _HEADER_WORDS:
        return ElementRole.HEADER
    return (
        ElementRole.CONTENT
        if tag in ("article", "main") or words & _CONTENT_WORDS
        else ElementRole.NONE
    )
