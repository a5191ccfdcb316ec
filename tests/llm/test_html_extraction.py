"""Test main-text extraction on synthetic HTML pages."""

import re
from collections import Counter, defaultdict
from html import unescape
from xml.etree import ElementTree
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import queries
from playlake.llm.html_blocks import parse_blocks
from playlake.llm.html_extraction import (
    NO_HINTS,
    extract_main_text,
    extract_page_text,
    compute_path_ratios,
)
from playlake.session import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import rows

FIRST_PARAGRAPH = "The river rose at night, and by morning the town, its market and its mills, stood in water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said; but the bridge, built only last year, is shut for weeks."
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Boats<li>Pumps</ul>"
ARTICLE_WITHOUT_H1 = ARTICLE.replace("h1", "h3")
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nAfter\n{SECOND_PARAGRAPH}\nBoats\nPumps"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a>b'>All the news of today</a></li></ul>"
USER_COMMENT = "<p>I was there, and I must say, with all respect, that this is not how it all went.</p>"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <li> <td> <a> </a> <svg> </svg> < x".split()
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}
        </article></main><aside>{USER_COMMENT * 9}</aside><footer>{USER_COMMENT}</footer>""",
    "named": f"""<div id=masthead>Site</div><div class="wrap has-sidebar"><div class=postBody>
        {ARTICLE}</div><div class=side-bar>{USER_COMMENT}</div></div>
        <div class="cookie_notice">{USER_COMMENT}</div>""",
    "unnamed": f"""<div class=a>{MENU}</div><div class=b><div class=c>{ARTICLE}</div>
        <div class=d><p>Buy now</p></div></div><div class=e>All rights reserved.</div>""",
    "bare divisions": f"""<div>{MENU}</div><div><div><h3>See also</h3></div></div>
        <div><div><div>{ARTICLE}</div></div></div><div>All rights reserved.</div>""",
    "divisions alike": f"""<div><div><p>We use cookies.</p></div><div>{ARTICLE}</div>
        <div>{f"<div>{USER_COMMENT}</div>" * 4}</div><div><p>All rights reserved.</p></div></div>""",
    "numbered classes": f"""<div class=c1>{MENU}</div><div class=c2>{ARTICLE.replace("h1", "h3")}
        </div><div class=c3><p>Imprint</p></div>""",
    "table": f"""<table><tr><td class=l>{MENU}<td class=m>{ARTICLE}<td class=r>Sale!
        <tr><td>Imprint</table>""",
    "comments": f"""<article>{ARTICLE}<section id=comments><article>{USER_COMMENT * 30}</article>
        </section></article>""",
    "form around all": f"<form><div>Search here</div><div id=content>{ARTICLE}</div></form>",
    "inserts": f"""<article><div class=ad>{USER_COMMENT}</div>{ARTICLE}<form>Mail:<input></form>
        <p hidden>No</p><p style='display: none'>No</p><button>Share</button>
        <p class=more><a href=/>Read on</a></p></article>""",
    "heading apart": f"""<article><header><h1>Flood</h1></header><div><div>
        {ARTICLE.removeprefix("<h1>Flood</h1>")}</div></div></article>""",
    "tagged post": f"""<main><article class="post tag-social-media">{ARTICLE_WITHOUT_H1}</article></main>
        <div>Powered by X.</div>""",
    "layout class": f"""<div class="site sidebar-right"><article>{ARTICLE_WITHOUT_H1}</article></div>
        <p>All rights reserved.</p>""",
    "widget": f"""<div class="widget Blog"><div class="post-body">{ARTICLE_WITHOUT_H1}</div></div>
        <div class=credit>Theme by Somebody.</div>""",
    "sections": f"""<article><h1>Flood</h1><section id=discussion><p>{FIRST_PARAGRAPH}</section>
        <h2 id=related-work>After</h2><section id=side-effects><p>{SECOND_PARAGRAPH}</section>
        <ul><li>Boats<li>Pumps</ul></article>""",
    "classed parts": f"""<article><h1>Flood</h1><div class=lead><p>{FIRST_PARAGRAPH}</div>
        <div class=rest><h2>After</h2><p>{SECOND_PARAGRAPH}</div><ul><li>Boats<li>Pumps</ul>
        <div class=werbung>Jetzt kaufen</div></article>""",
    "very deep": f"{'<div>' * 600}<div>{MENU}</div><article>{ARTICLE}</article><footer>{USER_COMMENT}",
}


def scrambled(html: str) -> str:
    """Replace every class and id value in the page with an opaque hash."""
    attr_pattern = r"""\b(class|id)=("[^"]*"|[^\s>]+)"""
    return re.sub(
        attr_pattern, lambda match: f"{match[1]}=x{crc32(match[2].encode())}", html
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("renamed", [str, scrambled])
def test_extracts_only_article_text(layout, renamed):
    head = (
        "<!DOCTYPE html><title>Site</title><style>p{}</style><script>a='</p>x'</script>"
    )
    assert (
        extract_page_text(
            f"{head}<body><!-- <p>{FIRST_PARAGRAPH} -->{renamed(LAYOUTS[layout])}</body>"
        )
        == EXPECTED_TEXT
    )


def test_removes_ads_and_comments_inside_article_by_class_name():
    article_with_ad = ARTICLE.replace(
        "at night,", 'at night, <span class="ad">Buy now!</span>'
    )
    boilerplate = f"<span class=ad>Sale</span><p class=werbung>{FIRST_PARAGRAPH}<div class=kommentare>{USER_COMMENT * 6}"
    assert (
        extract_page_text(f"<article>{article_with_ad}{boilerplate}</article>")
        == EXPECTED_TEXT
    )


def test_path_ratios_override_markup_hints():
    long_article = f"<p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p>" * 40
    page = (
        f"<div class=content><p>Welcome.</div><div class=comments>{long_article}</div>"
    )
    assert (
        extract_page_text(page)
        == extract_page_text(f"<aside>{long_article}")
        == "\n".join([f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 40)
    )


def test_path_scores_match_reference_tree_traversal():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><div>{USER_COMMENT * 3}<h2>After</h2></div></div>"
    texts_by_path = defaultdict(list)

    def collect_texts(element, path: str) -> None:
        texts_by_path[path] += filter(None, [element.text])
        for child in element:
            collect_texts(child, f"{path}/{child.tag}")

    collect_texts(ElementTree.fromstring(page), "div")
    expected = [0.0]
    for blocks in texts_by_path.values():
        text, count = "".join(blocks), max(len(blocks), 1)
        ratios = len(text) / count * (1 + sum(map(text.count, ".,;")) / count)
        expected.append((len(text) * ratios**0.5) ** 0.5)
    assert compute_path_ratios(*parse_blocks(page)).fused.tolist() == pytest.approx(
        expected
    )


def test_extracts_nearly_all_articles_without_hints(spark, tables):
    pages = [
        html or ""
        for (html,) in rows(queries.read_table(spark, tables, "pages"), "html")
    ]
    num_matches = sum(
        extract_page_text(page, hints=NO_HINTS) == extract_page_text(page)
        for page in pages
    )
    assert num_matches >= 0.95 * len(pages)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<B>b</b>c&nbsp;&amp;&#233;&#x41; <a href=x>d</a> </p>",
            "a bc &éA d",
        ),
        ("<p><b>one<br>two<p>three &lt;p&gt; 1 < 2", "one\ntwo\nthree <p> 1 < 2"),
        ("<span><div>A</span>B</div>", "AB"),
        ("<p>cut off<a href='", "cut off"),
        ("<div class=a><p>tie</div><div class=b><p>tie</div>", "tie\ntie"),
        ("no markup", "no markup"),
        (f"<nav>{MENU}</nav><footer>{USER_COMMENT}</footer>", ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_blocks_are_decoded_and_trimmed(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    nested_html = "<div>" * 20_000 + FIRST_PARAGRAPH
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, long_html),
        (5, nested_html),
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, pages, "page_id bigint, html string")
    )
    result_df = extract_main_text(pages_df.selectExpr("*", "0 AS text"))
    assert set(result_df.columns) == {*pages_df.columns, "text"} - {"html"}
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    assert Counter((row.page_id, row.text) for row in result_df.collect()) == Counter(
        [
            (1, ""),
            (2, ""),
            (None, "x"),
            (3, "y"),
            (3, "y"),
            (4, long_text),
            (5, FIRST_PARAGRAPH),
        ]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_text_for_every_page(spark, tables):
    expected = []
    for page_id, url, html in rows(queries.read_table(spark, tables, "pages")):
        article = "".join(re.findall("<article>(.*)</article>", html or "", re.DOTALL))
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_main_text(spark, tables)) == expected
