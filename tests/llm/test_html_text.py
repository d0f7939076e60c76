"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import re
import time
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.html_blocks import Block, parse_html_blocks
from stockwright.llm.html_text import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    propagate_labels,
    classify_block,
    extract_page_text,
)
from stockwright.llm.jobs import page_texts
from tests.llm.samples import get_query_plan, table, text, with_conflicting_columns

FIRST = text(1, 90)
SECOND = text(2, 80)
CHATTER = text(3, 60)
MEDIUM_LENGTH_TEXT = (
    "This is one of the lines that are too long to be short and too short to be long."
)
KEYWORD_SPAM = "cheap shoes boots sandals trainers slippers loafers clogs heels wedges outlet sale discount"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/about'>About us</a></ul>"
LABELS = {
    "G": BlockLabel.GOOD,
    "B": BlockLabel.BAD,
    "n": BlockLabel.NEAR_GOOD,
    "s": BlockLabel.SHORT,
}


@pytest.mark.parametrize(
    ("content", "link_density", "label"),
    [
        (FIRST, 0.1, "G"),
        (FIRST, 0.5, "B"),
        (MEDIUM_LENGTH_TEXT, 0, "n"),
        (KEYWORD_SPAM, 0, "B"),
        ("Yes.", 0, "s"),
        ("© Us", 0, "B"),
    ],
)
def test_classify_block(content, link_density, label):
    assert (
        classify_block(Block(content, link_density, "p"), BlockRules()) is LABELS[label]
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ("GssG", "++++"),
        ("BsnB", "----"),
        ("GsB", "+--"),
        ("GsnsB", "+++--"),
        ("BsnsG", "--+++"),
        ("sGs", "-+-"),
    ],
)
def test_propagate_labels(labels, expected):
    assert (
        "".join(
            "-+"[is_good]
            for is_good in propagate_labels([LABELS[label] for label in labels])
        )
        == expected
    )


def test_falls_back_to_block_rules_without_semantic_markup():
    parts = [
        MENU_HTML,
        "Log in",
        KEYWORD_SPAM,
        FIRST,
        "A short line.",
        SECOND,
        MEDIUM_LENGTH_TEXT,
        "Print",
        MENU_HTML,
        MEDIUM_LENGTH_TEXT,
        "© Us",
    ]
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert (
        extract_page_text(page)
        == f"{FIRST} A short line. {SECOND} {MEDIUM_LENGTH_TEXT}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{menu}</header><article>{article}</article><aside><p>{chatter}</aside>",
        "<div class=cookie-notice>{chatter}</div><main>{article}<section id=comments><p>{chatter}</section></main>",
        "<article>{article}<div class='adSlot'>{chatter}</div><form><p>{chatter}</form>{menu}</article><p>{chatter}",
        "<form><div class=with-sidebar><div id=content>{article}</div><div class=sidebar>{chatter}</div></div></form>",
        "<div class=x1>{menu}</div><div class=x2>{article}</div><div class=x3><p>Ann says:<p>{chatter}</div>",
        "<div><div>{article}</div><div><div><p>{chatter}<p>{chatter}</div><div>{chatter} {chatter}</div></div></div>",
        "<table><tr><td>{menu}<td>{article}<tr><td>© Us</table>",
        "<article class='post has-comments'>{article}<article class=comment>{chatter}</article></article>",
        "<article>{article}<p hidden>{chatter}<p style='display: none'>{chatter}</article><article>{chatter}</article>",
        "<article class='post category-social tag-search'>{article}</article><div id=comments>{thread}</div>",
        "<div class='page no-sidebar'><div>{article}</div></div><div id=comments>{thread}</div>",
        "<div id=main>{article}<div class=commentlist>{thread}</div><div id=sitefooter>{chatter}</div></div>",
        "<article>{article}<div aria-hidden='true'>{chatter}</div><p aria-label=Advertisement>{chatter}</article>",
        "<main><div>{article}</div><div><h3>6 Comments</h3>{thread}</div></main>",
        "<article>{article}<section><div><h3>Kommentare</h3></div>{thread}</section></article>",
        "<div>{menu}</div><div>{article}<h2>Comments (6)</h2>{thread}</div><div>© Us</div>",
        "<div>{menu}</div><div>{article}</div><div><h1>Comments</h1>{thread}</div>",
        "<main>{article}<div><p>Ann<p>{chatter}</p><a href='#'>Reply</a></div></main>",
        "<div>{article}</div><div><h1><a href='/'>Site</a></h1>{thread}</div>",
        "<div>{article}</div><div><h1>About us</h1><p>{chatter}</div>",
        "<article>{article}</article><section><article><h1><a href='/x'>Other</a></h1><p>{chatter}</article></section>",
        "<main>{article}<div><b>Ann</b> says:<p>{chatter}</div><div><b>Bob Ng</b> says:<p>Agreed.</div></main>",
        "<div>{menu}</div><div>{article}<div><p>ann wrote: {chatter}</div><div><p>bob_7 wrote: Yes.</div></div>",
        "<article>{article}<ol><li><p>Ann · 3 days ago<p>{chatter}<li><p>Bob, 1 hour ago<p>{chatter}</ol></article>",
        "<main><div>{article}</div><div><div><b>ann</b><p>{chatter}</div><div><b>bob</b><p>No.</div></div></main>",
        "<main><div>{article}</div><div><h3>About the author</h3><p>{chatter}</div></main>",
        "<main>{article}<div><p>This website uses cookies to serve you better.</p><button>OK</button></div></main>",
        "<main>{article}<div>© 2020 Us. <a href='/privacy'>Privacy</a></div></main>",
        "<article>{article}<div><p>Get our stories every week.</p><form><button>Go</button></form></div></article>",
        "<article>{article}<div><h3>Elsewhere</h3>{menu}</div></article>",
        "<article>{article}<p>Share this: <a href=x>Mail</a></article>",
        "<article>{article}<div>Advertisement<p>The shoes that everyone wants.</div></article>",
    ],
)
def test_removes_boilerplate_from_common_layouts(layout):
    article = f"<h1>A title</h1><p>{FIRST}<h2>Part two</h2><p>{SECOND}<p>{KEYWORD_SPAM}<p>The end.</p>"
    page = layout.format(
        article=article,
        menu=MENU_HTML,
        chatter=CHATTER,
        thread=f"<div><h4>Ann</h4><p>{CHATTER}</div>" * 6,
    )
    assert (
        extract_page_text(f"<html><body>{page}")
        == f"A title {FIRST} Part two {SECOND} {KEYWORD_SPAM} The end."
    )


@pytest.mark.parametrize(
    "summary", [[], [MEDIUM_LENGTH_TEXT], [MEDIUM_LENGTH_TEXT, CHATTER]]
)
def test_keeps_main_content_next_to_teaser_article(summary):
    teaser = f"<article><h1>A teaser</h1>{''.join(f'<p>{line}' for line in summary)}</article>"
    story = f"<div><h2>The story</h2><p>{FIRST}<p>A short line.<p>{SECOND}</div>{MENU_HTML}<div>{KEYWORD_SPAM}</div>"
    for page in (teaser + story, story + teaser, f"<main>{teaser}{story}</main>"):
        extracted = extract_page_text(page)
        assert f"{FIRST} A short line. {SECOND}" in extracted
        assert KEYWORD_SPAM not in extracted and "About us" not in extracted


def test_keeps_article_text_containing_boilerplate_keywords():
    page = f"<article><h1>Comments</h1><p>{FIRST}<h2 id=related-work>Related work</h2><p>{SECOND}<p>Reply</article>"
    assert extract_page_text(page) == f"Comments {FIRST} Related work {SECOND} Reply"


@pytest.mark.parametrize(
    "part",
    [
        "<p>We use cookies, the banner said.<p>© 1999 A. Poet. All rights reserved.<p>Advertisement",
        f"<p>Ann wrote: {CHATTER}<p>Bob says: {CHATTER}",
        f"<ul><li>Ann says: {MEDIUM_LENGTH_TEXT}<li>Bob says: {MEDIUM_LENGTH_TEXT}</ul>",
        f"<div><p>Ann wrote:<blockquote>{CHATTER}</blockquote></div>",
        f"<div><b>Flour</b><p>{MEDIUM_LENGTH_TEXT}</div><div><b>Brown sugar</b><p>{MEDIUM_LENGTH_TEXT}</div>",
        "<p>Tags: they are how a page is marked up.",
    ],
)
def test_keeps_paragraphs_resembling_notices_or_comments(part):
    page = f"<article><div><h1>A title</h1><p>{FIRST}<p>{SECOND}</div>{part}</article>"
    assert extract_page_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_removes_cookie_notice_next_to_untagged_article():
    notice = f"We use cookies on this site. {MEDIUM_LENGTH_TEXT} {MEDIUM_LENGTH_TEXT} {MEDIUM_LENGTH_TEXT}"
    assert (
        extract_page_text(f"<p>{notice}<h1>A title</h1><p>{FIRST}<p>{SECOND}")
        == f"A title {FIRST} {SECOND}"
    )


@pytest.mark.parametrize("opening", ["<div>", "<div class=x1>"])
def test_untagged_article_continues_after_inline_ads(opening):
    parts = [
        f"<h1>A title</h1><p>{FIRST}<p>{MEDIUM_LENGTH_TEXT}",
        f"<p>A short line.<p>{SECOND}",
        "<p>The end.",
    ]
    article = "<div class=ad>Buy now</div>".join(
        f"{opening}{part}</div>" for part in parts
    )
    page = f"{MENU_HTML}{article}<nav>Next page</nav>{opening}<p>{CHATTER}</div>"
    assert (
        extract_page_text(page)
        == f"A title {FIRST} {MEDIUM_LENGTH_TEXT} A short line. {SECOND} The end."
    )


def test_article_continues_after_related_stories_section():
    page = f"<article><h1>A title</h1><p>{FIRST}<h3>Related stories</h3><p>{CHATTER}<h2>Two</h2><p>{SECOND}</article>"
    assert extract_page_text(page) == f"A title {FIRST} Two {SECOND}"


def test_selects_container_with_most_prose_when_headline_is_missing():
    article = f"<section><h2>One</h2><p>{FIRST}</section><section><p>{SECOND}<ul><li>An item</ul></section>"
    page = f"<div>{MEDIUM_LENGTH_TEXT}</div><div>{article}</div><div><div>Ann says:</div><div>{CHATTER}</div></div>"
    assert extract_page_text(page) == f"One {FIRST} {SECOND} An item"


def test_handles_entities_whitespace_and_non_rendered_content():
    page = (
        "<!DOCTYPE html><head><title>Tab</title><style>p{}</style></head><article><h1>Caf&eacute;&#33;</h1>"
        "<p title='a>b'>un<b>bro</b>ken\n\t &amp;lt;&nbsp;1 < 2<br>next<!-- <p>no --><script>'</p>no'</script>"
        f"<P>see <a href=x>this</a> &#{'0' * 5000}65; &#{'9' * 5000};</P></article><script>never closed"
    )
    assert extract_page_text(page) == "Café! unbroken &lt; 1 < 2 next see this A \ufffd"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=x> </a> <article> </div> <h1> <nav> < > <!-- x &#x ' = <![".split()
        )
    )
)
def test_accepts_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip()
        for block in parse_html_blocks(" ".join(fragments))[0]
    )
    assert isinstance(extract_page_text("".join(fragments)), str)


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x</i>",
        "<a ",
        "<p a='",
        "<!--",
        "<article><h1>x",
        "<script ",
        "<h2>Comments</h2><p>x",
    ],
)
def test_runs_in_linear_time_on_pathological_pages(unit):
    start = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_without_shuffle(spark, capsys):
    long_text = text(4, 500_000)
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, MENU_HTML, ""),
        (3, f"<p>{long_text}", long_text),
        *[(4, FIRST, FIRST)] * 2,
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string, expected string", rows), "text"
    )
    extracted = extract_main_text(pages)
    assert [row.text == row.expected for row in extracted.collect()] == [True] * len(
        rows
    )
    assert "Exchange" not in get_query_plan(extracted, capsys)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_article_text_from_sample_data(spark, data_dir):
    expected = {}
    for page in pq.read_table(data_dir / "sf0.01/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        article_text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected[page["page_id"]] = (page["url"], article_text, len(article_text))
    assert {
        row.page_id: row[1:] for row in page_texts(spark, data_dir / "sf0.01").collect()
    } == expected
