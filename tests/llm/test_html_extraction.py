"""Tests for main-text extraction on synthetic pages with a variety of layouts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelens.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import preserves_passthrough_columns, with_passthrough_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower field was under water. Nobody was hurt, the mayor said."
SECOND = "Pumps arrived at noon; they will run, weather permitting, until the end of the week. Roads stay closed."
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
LINKS = "".join(
    f'<li><a href="/{name}">{name} of the day</a></li>'
    for name in ("News", "Sport", "Weather")
)
COMMENT_TEXT = "I was there, and it was worse than this, much worse. Who pays for it? Not the mayor, surely."
COMMENT_HTML = f"<div><div>reader</div><p>{COMMENT_TEXT}</p></div>"

LAYOUTS = {
    "landmarks": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>a="</p>"</script></head>
        <body><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div class="cookie-bar">{COMMENT_TEXT}</div>
        <main><article><header><h1>Flood</h1></header><div class="body"><p>{FIRST_PARAGRAPH}<div class="ad">{COMMENT_TEXT}</div>
        <p>{SECOND}</div><ul>{LINKS}</ul></article><section id="comments">{f"<article><p>{COMMENT_TEXT}</article>" * 30}
        </section></main><aside><p>{COMMENT_TEXT}</aside><form><p>Sign up, today.</form><footer>Us.</footer></body></html>""",
    "meaningless class names": f"""<div class="a"><div class="b"><ul>{LINKS}</ul></div>
        <div class="c"><h1>Flood</h1>{BODY}</div><div class="d"><h3>More</h3><p>{COMMENT_TEXT}</p></div>
        <div class="e">{f'<div class="f"><div>reader</div><p>{COMMENT_TEXT}</p></div>' * 9}</div>
        <div class="g">All rights reserved.</div></div>""",
    "headline apart": f"""<div><ul>{LINKS}</ul></div><div class="t"><h1>Flood</h1></div><div class="u">{BODY}</div>
        <div class="v">All rights reserved.</div>""",
    "divisions as paragraphs": f"""<div><ul>{LINKS}</ul></div><div id="x"><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div>
        <div>{SECOND}</div></div><div id="y">Imprint</div>""",
    "table": f"""<TABLE><TR><TD class=l><UL>{LINKS}</UL><TD class=m><H1>Flood</H1>{BODY}<TD class=r>Buy now!</TABLE>""",
    "wrapped in a form": f"""<form><div class="page has-sidebar"><nav>{LINKS}</nav><div><h1>Flood</h1>{BODY}</div>
        <div class="sidebar">Buy now!</div></div></form>""",
    "misleading wrapper": f"""<ul>{LINKS}</ul><h1>Flood</h1><div class="text-sidebar-wrap"><div>{BODY}</div>
        <div class="sidebar">Buy now!</div></div>""",
    "two headers": f"""<div><header><h1>Site</h1></header><div><header><h1>Flood</h1></header>{BODY}</div></div>""",
    "no names at all": f"""<div><ul>{LINKS}</ul></div><div><p>We use cookies.</p></div><div><h1>Flood</h1>{BODY}</div>
        <div><h3>Readers say</h3><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div><div><p>All rights reserved.</p></div>""",
    "remarks inside the main part": f"""<main><div><h1>Flood</h1><p class="k1">{FIRST_PARAGRAPH}<p class="k2">{SECOND}</div>
        <section><h2>Readers say</h2><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></section></main>""",
    "teasers as articles": f"""<article><h1>Flood</h1>{BODY}</article>
        {f"<article><h2>Also</h2><p>{COMMENT_TEXT}</article>" * 3}""",
    "sections": f"<div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND}</section></div><p>Imprint",
    "lesser heading over a box": f"""<div><h2>Today</h2></div><div><h2>Flood</h2><div class="k">{BODY}</div></div>""",
    "unmarked thread": f"<div><h1>Flood</h1>{BODY}<section><h3>Readers say</h3>{COMMENT_HTML * 6}</section></div>",
    "unmarked thread as a list": f"""<article><h1>Flood</h1>{BODY}<section><h3>Readers say</h3>
        <ol>{f"<li><a href='/u'>reader</a> <time>2 May</time><p>{COMMENT_TEXT}" * 3}</ol></section></article>""",
    "line breaks": f"<div><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND}<p hidden>{COMMENT_TEXT}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE


def test_prefers_short_article_after_standalone_headline_over_longer_comments():
    comments = (
        f"<div class='w'><h3>Readers say</h3><p>{COMMENT_TEXT} {COMMENT_TEXT}</p></div>"
    )
    page = f"<div class='t'><h1>Flood</h1></div><div class='u'><p>{FIRST_PARAGRAPH} {SECOND}</p></div>{comments}"
    assert extract_page_text(page) == f"Flood\n{FIRST_PARAGRAPH} {SECOND}"


@pytest.mark.parametrize(
    "ending",
    [
        f"<section><h2>Voices</h2>{COMMENT_HTML * 2}</section><p>{FIRST_PARAGRAPH}</p>",
        f"<section><h2>Voices</h2><p>{FIRST_PARAGRAPH}</p>{COMMENT_HTML * 2}</section>",
        f"<section><h2>Voices</h2><ol>{f'<li><h3>Step</h3><p>{COMMENT_TEXT}' * 2}</ol></section>",
        f"<section><h2>Voices</h2><dl>{f'<dt>Term<dd>{COMMENT_TEXT}' * 2}</dl></section>",
    ],
    ids=["before more text", "with its own text", "steps", "glossary"],
)
def test_keeps_sections_that_only_resemble_comment_threads(ending):
    blocks = extract_page_text(
        f"<article><h1>Flood</h1>{BODY}{ending}</article>"
    ).split("\n")
    assert "Voices" in blocks and blocks.count(COMMENT_TEXT) == 2


def test_heading_in_unrelated_container_is_not_used_as_title():
    assert (
        extract_page_text(f"<div><h2>Weather</h2></div><div>{BODY}</div>")
        == f"{FIRST_PARAGRAPH}\n{SECOND}"
    )


def test_keeps_short_article_blocks_in_document_order():
    inner_html = "<h2 id='share'>Next</h2><ul><li>sand<li>bags</ul><blockquote><p>No</p></blockquote>"
    inner_html += "<table><tr><td>1<td>2</table>"
    page = f"<div><p>{FIRST_PARAGRAPH}</p>{inner_html}<p><a href='/map'>A map</a></p><p>{SECOND}</p></div><div>Imprint</div>"
    assert extract_page_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        "Next",
        "sand",
        "bags",
        "No",
        "1",
        "2",
        "A map",
        SECOND,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b<b>c</b> &amp;lt; &#233;&#xE9;&eacute;&nbsp;<!-- <p>x --> 1 < 2 </p>",
            "a bc &lt; ééé 1 < 2",
        ),
        ('<p title="a > b">kept<script>never closed', "kept"),
        ("<p>kept<img alt='cut off", "kept"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        ("plain text", "plain text"),
        (f"<div class='ad'>{COMMENT_TEXT}</div><article><h1>Of.</h1></article>", "Of."),
        (f"<nav>{LINKS}</nav><article></article><footer>{COMMENT_TEXT}</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    ) == "\n".join([FIRST_PARAGRAPH] * 20_000)
    assert (
        extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH + "</span>" * 20_000)
        == FIRST_PARAGRAPH
    )


TAGS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div b a li nav h1 article br td script svg".split()
]


@given(
    st.lists(
        st.sampled_from(
            [*TAGS, "<a href=x>", "<!--", "-->", "<", ">", '="', "&", " ", "word."]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_null_pages_duplicate_rows_and_column_name_collisions(spark):
    pages = [(1, LAYOUTS["table"]), (1, LAYOUTS["table"]), (None, None), (2, "")]
    pages = with_passthrough_columns(
        spark.createDataFrame(pages, "page_id bigint, html string"), "text"
    )
    rows = extract_main_text(pages).collect()
    actual = sorted(((row.page_id, row.text) for row in rows), key=repr)
    assert actual == [(1, ARTICLE), (1, ARTICLE), (2, ""), (None, "")]
    assert preserves_passthrough_columns(rows)
    assert extract_main_text(pages.limit(0)).collect() == []
