import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayflow.llm import queries
from stayflow.llm.html_text import extract_text, extract_main_text
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import read_table_rows, with_conflicting_columns

# The pages and their reader comments are synthetic test data.
FIRST_PARAGRAPH = "The harbour, once the busiest on the coast, now serves a few boats, a ferry and many gulls."
SECOND_PARAGRAPH = "In winter, when the ferry rests, the town turns to mending nets, roofs and old quarrels."
NOISE = (
    "Well, I must say, having read this, that it is long, wordy, odd, and, all in all, beside the point. "
    * 3
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long title, that you may like</a>" * 6
    + "</ul>"
)
MARKUP_PIECES = [
    *"<>/='\"&; x",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href=x>",
    "</a>",
    "<li>",
    "<nav>",
    "<!--",
]

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "class names": f"<div class='cookie-notice'>{NOISE}</div><div id=content>{BODY}</div>"
    f"<div id='leftSidebar'><p>{NOISE}</p></div><div class='comments'><article><p>{NOISE}</p></article></div>",
    "no names at all": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>All rights reserved</div>",
    "furniture inside the article": f"<article><p>{FIRST_PARAGRAPH}<span class=ad>Buy</span></p><div class='ad-slot'>{NOISE}</div>"
    f"<form><p>{NOISE}</p></form>{LINKS}<p hidden>x</p><p style='display: none'>x</p><p>{SECOND_PARAGRAPH}</p></article>",
    "a form around it all": f"<body class=sidebar><form><div class='has-sidebar'><h1>{FIRST_PARAGRAPH}</h1><p>{SECOND_PARAGRAPH}</div></form>",
    "sibling parts": f"<div class=part><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS}</div><div class=part><p>{SECOND_PARAGRAPH}</p></div>",
    "bare parts": f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div class=ad>Buy</div><div><p>{SECOND_PARAGRAPH}</p></div></div><div>Contact</div>",
    "a loose footer": f"<body>{LINKS}<div>{BODY}</div><p>Written in 2020</p></body>",
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</p></div></section><section><p>{SECOND_PARAGRAPH}</p></section></article>",
    "a table": f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td>Contact</table>",
    "unclosed tags": f"<DIV><P><B>{FIRST_PARAGRAPH}<P><i>{SECOND_PARAGRAPH}",
    "misleading code": f"<script>s='</p><p>{NOISE}'</script><!-- <p>{NOISE} --><div title='a>b'>{BODY}</div><style>",
    "a title in a header": f"<article><header><h1><i>{FIRST_PARAGRAPH}</i></h1><p>By a writer</p></header><p>{SECOND_PARAGRAPH}</p></article>",
    "an anchor left open": f"<a name=top><article><p>{FIRST_PARAGRAPH}</p><p><a href=/x></a>{SECOND_PARAGRAPH}</p></article><div>Contact</div>",
    "unnamed comments": f"<div><div class=a>{BODY}</div><div class=b>"
    + "<div><a href=/u>A reader's name</a><p>Nice one, thanks.</p></div>" * 5,
    "longer comments": f"<h1>Site</h1><div class=a><h1>{FIRST_PARAGRAPH}</h1><p>{SECOND_PARAGRAPH}</p></div><p>Contact</p><div class=b>"
    + "<div><b>A reader</b><p>Well, I liked it, on the whole, and will come back.</p></div>"
    * 5,
    "comments under a heading": f"<div><div class=a>{BODY}</div><div class=b><h3>1 Comment</h3><p>{NOISE}</div></div>",
    "comments in the article": f"<article>{BODY}<h2>Comments (2)</h2><p>{NOISE}</p><div>{NOISE}</div></article>",
    "comments as microdata": f"<article>{BODY}<div itemprop=comment><p>{NOISE}</p></div></article>",
    "a wrapper named after the sidebar": f"<div class=content-sidebar-wrap><article>{BODY}</article>"
    "<div class=sidebar><p>About us</p></div></div><div>All rights reserved</div>",
    "a form around it, and no title": f"<form>{LINKS}<div class=content>{BODY}</div></form>",
    "a post in a widget": f"<div><h1><a href=/x>Site</a></h1></div><div class=widget><div class=post>{BODY}</div>",
    "unnamed adverts": f"<article><p>{FIRST_PARAGRAPH}</p><div><b>Advertisement</b></div>"
    f"<div><a rel=sponsored href=/x>Buy boots</a></div><p>{SECOND_PARAGRAPH}</p></article>",
    "links under a heading": f"<article>{BODY}<div><h3>More stories, picked for you</h3>"
    + "<p><a href=/x>A story</a>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><title>{NOISE}</title></head>{LAYOUTS[layout]}"
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_extracts_title_from_sibling_header():
    page = f"<div><div class=post-header><h1>Tides</h1>Today</div><div>{BODY}</div><div>Contact</div></div>"
    assert extract_main_text(page) == f"Tides\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<h2 id=side-effects>Side effects</h2>", "Side effects"),
        (
            "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>",
            "x = 1 # one",
        ),
        ("<table><tr class=header><th>Year<tr><td>1900</table>", "Year\n1900"),
        (
            "<p>Go<h2>Comments</h2><p>Use two slashes.<h2>Loops</h2>",
            "Go\nComments\nUse two slashes.\nLoops",
        ),
        (f"<h4>3 comments</h4><p>{FIRST_PARAGRAPH}", f"3 comments\n{FIRST_PARAGRAPH}"),
        ("<p>We wore <a rel=sponsored href=/x>boots</a>.</p>", "We wore boots."),
        (f"<p>Ok.</p>{LINKS}", "Ok."),
    ],
)
def test_keeps_content_that_resembles_boilerplate(markup, text):
    assert (
        extract_main_text(f"<article><h1>Tides</h1>{markup}</article>")
        == f"Tides\n{text}"
    )


@pytest.mark.parametrize(
    ("attributes", "heading", "stays"),
    [
        ("id=social-history", "Social history", True),
        ("id=Side_effects", "2. Side effects", True),
        ("id=social-history class=promo", "Social history", False),
        ("id=social-links", "Follow us", False),
        ("id=newsletter", "Newsletter", False),
    ],
)
def test_keeps_section_whose_boilerplate_like_id_is_its_heading_slug(
    attributes, heading, stays
):
    first_section = f"<section id=early-years><h2>Early years</h2><p>{FIRST_PARAGRAPH}</p></section>"
    page = f"<article>{first_section}<section {attributes}><h2>{heading}</h2><p>{SECOND_PARAGRAPH}</p></section></article>"
    assert extract_main_text(page).split("\n") == [
        "Early years",
        FIRST_PARAGRAPH,
        *([heading, SECOND_PARAGRAPH] if stays else []),
    ]


def test_removes_boilerplate_even_when_id_matches_heading():
    notice = (
        f"<section id=cookie-settings><h2>Cookie settings</h2><p>{NOISE}</p></section>"
    )
    assert (
        extract_main_text(f"<article>{BODY}{notice}</article>")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )
    comments = (
        f"<section id=reader-comments><h2>Reader comments</h2><p>{NOISE}</p></section>"
    )
    content_section = f"<section id=tides><h2>Tides</h2>{BODY}</section>"
    assert (
        extract_main_text(f"<article>{content_section}{comments}</article>")
        == f"Tides\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_ignores_sidebar_when_article_is_short_or_missing():
    sidebar = f"<div class=sidebar><div class=content><p>{NOISE}</p></div></div>"
    assert (
        extract_main_text(f"<div><h1>Tides</h1><p>Ok.</p></div>{sidebar}")
        == "Tides\nOk."
    )
    assert extract_main_text(f"<article></article>{sidebar}") == ""
    assert extract_main_text(f"<div class=sidebar><p>{NOISE}</p></div>") == ""


def test_preserves_article_content_and_order():
    page = (
        "<article><h1>Tides</h1><p>Ok.</p><p>Ok.</p><p> a &lt; b &amp;amp;\n\t c<b>d</b> &#233;&#xE8; 1 < 2 </p>"
        "<ul><li>one<li><a href=/two>two</a></ul><blockquote>said</blockquote>loose<pre>x\n  y</pre></article>"
    )
    assert (
        extract_main_text(page)
        == "Tides\nOk.\nOk.\na < b &amp; cd éè 1 < 2\none\ntwo\nsaid\nloose\nx y"
    )


@given(st.lists(st.sampled_from(MARKUP_PIECES)))
@settings(max_examples=500, deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_text_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><article></article><footer>{NOISE}</footer>", ""),
        (LINKS, ""),
        *[("plain text", "plain text")] * 2,
        ("<div><b>" * 50_000 + "deep", "deep"),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        ("&#" + "9" * 5000 + ";", "�"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(html, 0) for html, _ in cases], "html string, text int")
    )
    assert_same_rows(
        rows_of(extract_text(pages_df).select("text", "n_chars")),
        [(text, len(text)) for _, text in cases],
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_match_reference_on_full_table(spark, medium_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_table_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(rows_of(queries.page_texts(spark, medium_dir)), expected)
