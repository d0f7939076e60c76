"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The
second pass propagates labels to undecided blocks from their nearest decided neighbours.

Markup is used to narrow down the candidates where possible. Regions marked up or detected as menus, ads,
comments and similar are treated as boilerplate. Inside a detected article, low stop-word density does not
reject a block, and the article boundaries count as good neighbours, so lists, tables and short lines are kept.
A declared article excludes the surrounding blocks only if it contains at least half of the page's prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.arrays import to_python_list
from stockwright.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Region,
    ElementRole,
    PrefixSums,
    compute_coverage_mask,
    parse_html_blocks,
)
from stockwright.llm.html_furniture import is_notice, find_unmarked_boilerplate
from stockwright.llm.tasks import apply_text_udf

# The most frequent function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his if in is it its not of on or she so that
    the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach nicht sich sie
    sind um und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui sont sur un une
    al como con del el las lo los más no para pero por se su sus una y""".split()
)
_PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡"


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7
    some_stop_words: float = 0.1
    many_stop_words: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text to `pages` as `text_column`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    a single space. Null or empty HTML, or a page with no main text, produces an empty string. Pages of any
    length or nesting depth are parsed in full in linear time, and malformed markup is tolerated. All rows
    (including duplicates and rows with nulls) and all other columns are preserved, with no shuffle.
    Empty input returns an empty DataFrame.
    """
    extract_fn = partial(_extract_text_batch, rules=rules)
    return pages.withColumn(
        text_column,
        apply_text_udf(pages.sparkSession, extract_fn, html_column, "string"),
    )


def _extract_text_batch(pages: pa.Array, rules: BlockRules) -> pa.Array:
    return pa.array(
        [extract_page_text(html, rules) for html in to_python_list(pages)], pa.string()
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, regions = parse_html_blocks(html.removeprefix("\ufeff"))
    article_mask, excluded_mask = _compute_block_masks(blocks, regions, rules)
    main_texts = []
    for in_article, segment in groupby(range(len(blocks)), article_mask.__getitem__):
        # Skip excluded blocks inside an article so an inline ad does not affect its neighbours' labels.
        indices = [i for i in segment if not (in_article and excluded_mask[i])]
        labels = [
            (
                BlockLabel.BAD
                if excluded_mask[i]
                else classify_block(blocks[i], rules, in_article)
            )
            for i in indices
        ]
        main_texts += [
            blocks[i].text
            for i, is_good in zip(indices, propagate_labels(labels, in_article))
            if is_good
        ]
    return " ".join(main_texts)


def classify_block(
    block: Block, rules: BlockRules, in_article: bool = False
) -> BlockLabel:
    """Label a block by its length, link density and stop-word density (first pass)."""
    if block.tag == "h1" and in_article:
        return BlockLabel.GOOD
    if block.link_density > (
        rules.max_article_link_density if in_article else rules.max_link_density
    ):
        return BlockLabel.BAD
    if not in_article and (
        is_notice(block) or ("©" in block.text and len(block.text) < rules.long_from)
    ):
        return BlockLabel.BAD
    if block.tag == "h1":
        return BlockLabel.NEAR_GOOD
    if len(block.text) < rules.short_below:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    stop_word_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) >= rules.long_from
    ):
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if stop_word_density >= rules.some_stop_words or in_article
        else BlockLabel.BAD
    )


def propagate_labels(
    labels: Sequence[BlockLabel], in_article: bool = False
) -> list[bool]:
    """Resolve runs of undecided blocks from their neighbours and return whether each block is good (second pass).

    A run between two neighbours with the same label takes that label. Between a good and a bad neighbour,
    the good label extends to the run's farthest near-good block, or across the whole run inside an article.
    """
    is_good = [label is BlockLabel.GOOD for label in labels]
    for is_undecided, indices in groupby(
        range(len(labels)),
        lambda i: labels[i] in (BlockLabel.NEAR_GOOD, BlockLabel.SHORT),
    ):
        run = list(indices)
        prev_good = is_good[run[0] - 1] if run[0] > 0 else in_article
        next_good = is_good[run[-1] + 1] if run[-1] + 1 < len(labels) else in_article
        if is_undecided and (prev_good or next_good):
            run = run if prev_good else run[::-1]
            while (
                run
                and prev_good != next_good
                and not in_article
                and labels[run[-1]] is BlockLabel.SHORT
            ):
                run.pop()
            for i in run:
                is_good[i] = True
    return is_good


def _compute_block_masks(
    blocks: list[Block], regions: list[Region], rules: BlockRules
) -> tuple[list[bool], list[bool]]:
    """Return two per-block masks: whether the block is in the article, and whether the markup excludes it."""
    num_blocks = len(blocks)
    non_link_chars = PrefixSums(
        len(block.text) * (1 - block.link_density) for block in blocks
    )
    h1_counts = PrefixSums(block.tag == "h1" for block in blocks)
    main_starts = {
        region.start
        for region in regions
        if region.tag == "main" or (region.tag == "article" and h1_counts[region])
    }
    main_start_counts = PrefixSums(i in main_starts for i in range(num_blocks))

    for region in regions:
        # Layout wrappers, such as a "with-sidebar" div or a page-wide form, can be mistaken for boilerplate.
        is_layout = (
            region.tag in ("article", "div", "form", "main", "section")
            and region.end - region.start > 1
        )
        wraps_page = (
            is_layout
            and (h1_counts[region] or main_start_counts[region])
            and 2 * non_link_chars[region] > non_link_chars.total
        )
        if wraps_page and region.role in (ElementRole.FURNITURE, ElementRole.HEADER):
            region.role = (
                ElementRole.CONTENT
                if region.tag in ("article", "main")
                else ElementRole.NONE
            )

    declared_boilerplate = [
        region for region in regions if region.role is ElementRole.FURNITURE
    ]
    boilerplate_mask = compute_coverage_mask(
        num_blocks,
        [
            *declared_boilerplate,
            *find_unmarked_boilerplate(blocks, regions, rules.short_below),
        ],
    )
    header_mask = compute_coverage_mask(
        num_blocks, (region for region in regions if region.role is ElementRole.HEADER)
    )
    prose_lengths = [
        (
            len(block.text)
            if len(block.text) >= rules.short_below
            and block.link_density <= rules.max_link_density
            and not (is_boilerplate or in_header)
            else 0
        )
        for block, is_boilerplate, in_header in zip(
            blocks, boilerplate_mask, header_mask
        )
    ]
    non_boilerplate_counts = PrefixSums(
        not is_boilerplate for is_boilerplate in boilerplate_mask
    )
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if block.tag == "h1" and not boilerplate_mask[i]
    ]
    # A linked headline usually names the site or another article, so use it only as a fallback.
    headline_indices = [
        i for i in headline_indices if blocks[i].link_density <= rules.max_link_density
    ] or headline_indices
    candidates = [region for region in regions if non_boilerplate_counts[region]]
    if article_regions := _find_declared_article(
        candidates, headline_indices, prose_lengths
    ):
        # Teasers can have headlines too, so require at least half of the page's prose before excluding other blocks.
        is_confident = any(
            h1_counts[region] for region in article_regions
        ) and 2 * _total_prose_length(article_regions, prose_lengths) >= sum(
            prose_lengths
        )
    else:
        article_regions = _infer_article(
            candidates, blocks, headline_indices, prose_lengths
        )
        is_confident = any(
            h1_counts[region] and PrefixSums(map(bool, prose_lengths))[region] > 1
            for region in article_regions
        )
        article_regions += [
            part
            for first_part in article_regions
            for part in _find_article_continuations(
                first_part, regions, blocks, h1_counts
            )
        ]
    article_mask = compute_coverage_mask(num_blocks, article_regions)
    article_only = is_confident or 2 * _total_prose_length(
        article_regions, prose_lengths
    ) > sum(prose_lengths)
    if (
        article_regions
        and article_regions[0].start - 1 in headline_indices
        and not (is_confident or header_mask[article_regions[0].start - 1])
    ):
        article_mask[article_regions[0].start - 1] = True
    excluded_mask = [
        is_boilerplate
        or (in_header and not (in_article and block.tag in HEADING_TAGS))
        or (article_only and not in_article)
        for block, is_boilerplate, in_header, in_article in zip(
            blocks, boilerplate_mask, header_mask, article_mask
        )
    ]
    return article_mask, excluded_mask


def _total_prose_length(regions: list[Region], prose_lengths: list[int]) -> int:
    return sum(
        length
        for length, is_covered in zip(
            prose_lengths, compute_coverage_mask(len(prose_lengths), regions)
        )
        if is_covered
    )


def _find_declared_article(
    regions: list[Region], headline_indices: list[int], prose_lengths: list[int]
) -> list[Region]:
    """Return the regions explicitly marked up as the article, if any."""
    headline_set = set(headline_indices)
    headline_counts = PrefixSums(i in headline_set for i in range(len(prose_lengths)))
    prose_sums = PrefixSums(prose_lengths)
    content_regions = [
        region for region in regions if region.role is ElementRole.CONTENT
    ]
    articles = [region for region in content_regions if region.tag == "article"]
    if with_headline := [region for region in articles if headline_counts[region]]:
        return with_headline
    if dominant_articles := [
        region for region in articles if 2 * prose_sums[region] > prose_sums.total
    ]:
        return dominant_articles
    # Teasers and titles use the same markup names as articles but contain little of the page's prose.
    large_regions = [
        region
        for region in content_regions
        if 4 * prose_sums[region] >= prose_sums.total and region.tag not in HEADING_TAGS
    ]
    if with_headline := [region for region in large_regions if headline_counts[region]]:
        return with_headline[-1:]
    if (
        articles
        and 4 * sum(prose_sums[region] for region in articles) >= prose_sums.total
    ):
        return articles
    return large_regions


def _infer_article(
    regions: list[Region],
    blocks: list[Block],
    headline_indices: list[int],
    prose_lengths: list[int],
) -> list[Region]:
    """Infer the article as the smallest container holding the headline and the first prose block after it.

    With several headlines, use the one followed by the most prose. With none, use the container with the
    most prose. Return an empty list if the container is a single block or spans the whole page.
    """
    containers = list(
        {region.container: region for region in reversed(regions)}.values()
    )
    if headline_indices:
        _, headline_idx = max(
            (sum(prose_lengths[start:end]), start)
            for start, end in pairwise([*headline_indices, len(prose_lengths)])
        )
        first_prose_idx = next(
            (
                i
                for i in range(headline_idx + 1, len(prose_lengths))
                if prose_lengths[i]
            ),
            headline_idx + 1,
        )
        candidates = [
            region
            for region in containers
            if region.start <= headline_idx and first_prose_idx < region.end
        ]
    else:
        prose_by_container = Counter()
        for block, length in zip(blocks, prose_lengths):
            prose_by_container[block.container] += length
        largest = [
            container
            for container, length in prose_by_container.most_common(1)
            if length
        ]
        candidates = [region for region in containers if region.container in largest]
    smallest = sorted(candidates, key=lambda region: region.end - region.start)[:1]
    return [
        region for region in smallest if 1 < region.end - region.start < len(blocks)
    ]


def _find_article_continuations(
    first_part: Region,
    regions: list[Region],
    blocks: list[Block],
    h1_counts: PrefixSums,
) -> Iterator[Region]:
    """Yield the remaining parts of an article split by ads: siblings with the same markup that start with text."""
    article_end = cursor = first_part.end
    for region in regions:
        if region.start != cursor or region.depth != first_part.depth:
            continue
        is_matching_sibling = (region.tag, region.attributes) == (
            first_part.tag,
            first_part.attributes,
        ) and not h1_counts[region]
        if region.role is ElementRole.FURNITURE and region.tag in (
            "aside",
            "div",
            "ins",
        ):
            cursor = region.end
        elif (
            cursor > article_end
            and is_matching_sibling
            and blocks[region.start].container == region.container
        ):
            article_end = cursor = region.end
            yield region
