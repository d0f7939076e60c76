"""Detect boilerplate (comments, notices, ads and teasers) from text and structure when no tag or class marks it.

Text patterns alone are a weak signal, since an article may quote any of them. Most rules therefore also
require a wrapper: a separate element with no `h1` heading, alongside the article's paragraphs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from stockwright.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Region,
    ElementRole,
    PrefixSums,
    compute_coverage_mask,
)

# Common boilerplate phrases in English, German, French and Spanish: headings for comments, teasers and ads,
# reply links, labels for ads and link rows, site notices, and comment bylines.
_BOILERPLATE_HEADING = re.compile(
    r"""(?:(?:\d+|no|one|all|latest|recent|readers?['’]?|user)\s)?
        (?: comments? | replies | kommentare? | commentaires? | comentarios?
          | (?:add|leave|post|write)\sa\s(?:comment|reply) | \d+\s(?:comments?|responses?|thoughts?)(?:\s(?:on|to)\s.*)?
          | (?:more|popular|related)\s(?:articles|posts|stories) | you\s(?:may|might)\salso\slike
          | about\s(?:me|the\sauthor|us) | read\s(?:more|next)
          | advertisement | sponsored | anzeige | publicité | publicidad
        )(?:\s?\(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_REPLY_LINKS = frozenset({"reply", "antworten", "répondre", "responder"})
_ADVERT_LABELS = frozenset(
    {"advertisement", "sponsored", "anzeige", "publicité", "publicidad"}
)
_LINK_ROW = re.compile(
    r"(?:share(?: this| on)?|tags|follow us|read more|teilen|partager|compartir) ?:",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    r"""^© | \b(?: (?:we|site|website)\suses?\scookies | verwende[nt]\scookies | utili[sz]\w+\s(?:des\s)?cookies
          | all\srights\sreserved | please\senable\sjavascript | (?:subscribe\sto|sign\sup\sfor)\sour\snewsletter )""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"[^\W\d][\w.'’-]{0,24}(?: [^\W\d][\w.'’-]{0,24})?")
_BYLINE = re.compile(
    rf"{_NAME.pattern}(?: (?:says|wrote|sagt|schrieb|dit|a écrit|dice|escribió) ?:|\W+\d+ \w+ ago$)",
    re.IGNORECASE,
)
_MAX_WIDGET_LENGTH = 400


def find_unmarked_boilerplate(
    blocks: list[Block], regions: list[Region], min_prose_length: int
) -> Iterator[Region]:
    """Yield regions that look like boilerplate. Blocks of at least `min_prose_length` characters may be prose."""
    h1_counts = PrefixSums(block.tag == "h1" for block in blocks)
    unclassified = [
        region
        for region in regions
        if region.role is ElementRole.NONE and not h1_counts[region]
    ]
    wrappers = [region for region in unclassified if region.tag in ("div", "section")]
    comment_candidates = wrappers + [
        region
        for region in unclassified
        if region.tag == "li" and region.end - region.start > 1
    ]
    yield from _find_boilerplate_sections(blocks, regions, h1_counts)
    yield from _find_widgets(
        blocks,
        wrappers,
        [region for region in regions if region.tag == "form"],
        min_prose_length,
    )
    yield from _find_comment_threads(
        blocks, comment_candidates, _find_article_end(blocks, regions, min_prose_length)
    )
    for i, block in enumerate(blocks):
        if block.link_density and _LINK_ROW.match(block.text):
            yield Region(block.tag, ElementRole.FURNITURE, block.container, i, i + 1)


def is_notice(block: Block) -> bool:
    """Return whether the block is a short cookie, copyright, JavaScript or newsletter notice."""
    return (
        len(block.text) <= _MAX_WIDGET_LENGTH and _NOTICE.search(block.text) is not None
    )


def _find_boilerplate_sections(
    blocks: list[Block], regions: list[Region], h1_counts: PrefixSums
) -> Iterator[Region]:
    """Yield sections under headings such as "3 comments", and elements that end with a reply link."""
    pending = [region for region in reversed(regions) if region.end - region.start > 1]
    ancestors = regions[:1]
    for i, block in enumerate(blocks):
        while ancestors[-1].end <= i:
            ancestors.pop()
        while pending and pending[-1].start == i:
            ancestors.append(pending.pop())
        parent = ancestors[-1]
        if block.tag in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(block.text):
            if block.tag != "h1" or h1_counts.total > 1:
                next_headings = (
                    j
                    for j in range(i + 1, parent.end)
                    if "h1" <= blocks[j].tag <= block.tag
                )
                yield Region(
                    block.tag,
                    ElementRole.FURNITURE,
                    block.container,
                    i,
                    next(next_headings, parent.end),
                )
        elif (
            i + 1 == parent.end
            and block.link_density
            and block.text.lower() in _REPLY_LINKS
        ):
            if (
                not h1_counts[parent]
                and parent.role is ElementRole.NONE
                and parent.start
            ):
                yield parent


def _find_widgets(
    blocks: list[Block],
    wrappers: list[Region],
    forms: list[Region],
    min_prose_length: int,
) -> Iterator[Region]:
    """Yield wrappers that hold a captioned link list, and small ones that hold a notice, a labeled ad or a form."""
    text_lengths = PrefixSums(len(block.text) for block in blocks)
    form_block_counts = PrefixSums(compute_coverage_mask(len(blocks), forms))
    non_link_counts = PrefixSums(block.link_density < 1 for block in blocks)
    for wrapper in wrappers:
        first_block = blocks[wrapper.start]
        num_blocks = wrapper.end - wrapper.start
        if (
            num_blocks > 2
            and non_link_counts[wrapper] == 1
            and not first_block.link_density
            and len(first_block.text) < min_prose_length
        ):
            yield wrapper
        elif text_lengths[wrapper] <= min(_MAX_WIDGET_LENGTH, text_lengths.total / 2):
            if (
                0 < form_block_counts[wrapper] < num_blocks
                or first_block.text.lower() in _ADVERT_LABELS
                or is_notice(first_block)
            ):
                yield wrapper


def _find_comment_threads(
    blocks: list[Block], candidates: list[Region], article_end: int
) -> Iterator[Region]:
    """Yield adjacent sibling regions that each start with a byline. After the article, a bare name counts as one."""

    def has_byline(region: Region) -> bool:
        first_block = blocks[region.start]
        allow_bare_name = (
            region.start >= article_end
            and region.end - region.start > 1
            and first_block.tag not in HEADING_TAGS
        )
        return bool(
            _BYLINE.match(first_block.text)
            or (allow_bare_name and _NAME.fullmatch(first_block.text))
        )

    byline_regions = list(filter(has_byline, candidates))
    starts = {(region.depth, region.start) for region in byline_regions}
    ends = {(region.depth, region.end) for region in byline_regions}
    return (
        region
        for region in byline_regions
        if (region.depth, region.end) in starts or (region.depth, region.start) in ends
    )


def _find_article_end(
    blocks: list[Block], regions: list[Region], min_prose_length: int
) -> int:
    """Return the end index of the element containing the last `h1` and at least two prose blocks, else the page end."""
    last_h1_idx = max(
        (i for i, block in enumerate(blocks) if block.tag == "h1"), default=None
    )
    if last_h1_idx is None:
        return len(blocks)
    container = blocks[last_h1_idx].container
    if (
        sum(
            block.container == container and len(block.text) >= min_prose_length
            for block in blocks
        )
        < 2
    ):
        return len(blocks)
    ancestors = (
        region for region in regions if region.start <= last_h1_idx < region.end
    )
    return max(
        region.end
        for region in ancestors
        if region.container == container or region.tag == "article"
    )
