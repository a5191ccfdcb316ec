"""Tests for store page parsing. The malformed markup is synthetic."""

import random
from html import escape
from xml.etree import ElementTree

import pytest

from playlake.functions.markup import iter_direct_texts
from playlake.queries import ingest
from tests.support import rows, make_store_page


@pytest.mark.parametrize(
    "html, expected",
    [
        ('<a class="t">one</a><a class="t">two</a>', ["one", "two"]),
        ("<A CLASS='t'>upper</A><a class=t>bare</a>", ["upper", "bare"]),
        ('<a class="t more">no</a><a class="T">no</a><b class="t">no</b>', []),
        ('<a data-class="t">no</a><a title=\'class="t"\'>no</a>', []),
        ('<a title="a > b" class="t" class="u">yes</a>', ["yes"]),
        (
            '<a class="t">a<b>child<i>x</i></b>b<br>c<!-- note -->d</a>e',
            ["a", "b", "c", "d"],
        ),
        (
            '<a class="t">&lt;b&gt; &amp;amp; &#x27;&eacute;&nbsp;</a>',
            ["<b> &amp; 'é\xa0"],
        ),
        ('<a class="t">1 < 2 <3</a>', ["1 < 2 <3"]),
        ('<!-- <a class="t">no</a> --><script>"<a class=t>no</a>"</script>', []),
        ('<a class="t">a<script>if (1<b) x</script>b</a>', ["a", "b"]),
        (
            '<div><a class="t">unclosed<a class="t">next</div>outside',
            ["unclosed", "next"],
        ),
        ('<a class="t">stray</i> end</a>', ["stray end"]),
        ('<a class="t">cut off', ["cut off"]),
        ('<a class="t">cut<b class="', ["cut"]),
        ("", []),
    ],
)
def test_extracts_direct_text_nodes_of_matching_elements(html, expected):
    assert list(iter_direct_texts([html], [("a", "t")])) == [(expected,)]


def test_inline_end_tag_does_not_close_block_element():
    html = '<span><div class="t">A</span>B</div>C'
    assert list(iter_direct_texts([html], [("div", "t")])) == [(["AB"],)]


def test_matches_xml_parser_on_well_formed_pages():
    rng = random.Random(1)

    def make_element(depth):
        tag = rng.choice(["span", "div", "b"])
        css_class = rng.choice("tu")
        children = (
            (
                make_element(depth - 1)
                if depth and rng.random() < 0.5
                else escape(rng.choice("x<&"))
            )
            for _ in range(rng.randrange(5))
        )
        return f'<{tag} class="{css_class}">{"".join(children)}</{tag}>'

    def extract_texts(node):
        is_match = (node.tag, node.get("class")) == ("span", "t")
        texts = [node.text] if is_match else []
        for child in node:
            texts += extract_texts(child) + ([child.tail] if is_match else [])
        return [text for text in texts if text]

    pages = [make_element(4) for _ in range(300)]
    expected = [(extract_texts(ElementTree.fromstring(page)),) for page in pages]
    assert list(iter_direct_texts(pages, [("span", "t")])) == expected


def test_parses_review_stats(spark, landing):
    recent = "- 91% of the 1,234 reviews in 30 days"
    overall = "- 87%\xa0of 56,789 reviews"
    landing.page(1, make_store_page([recent, overall, "1% of 1"]))
    landing.page(2, make_store_page(["No score for 30 days", overall]))
    landing.page(3, "<html>Please enter your age")
    landing.page(4, make_store_page(["- 80% of the 5,000."]))
    landing.page(5, make_store_page([f"5% of {'9' * 30}"]))
    landing.page(6, make_store_page([recent]), status=302)
    assert rows(ingest.store_review_stats(spark, landing.deliver())) == [
        (1, 91.0, 1234, 87.0, 56789),
        (2, 87.0, 56789, 87.0, 56789),
        (3, 0.0, 0, 0.0, 0),
        (4, 80.0, None, 80.0, None),
        (5, 5.0, None, 5.0, None),
    ]


def test_extracts_description_and_tags_from_latest_page(spark, landing):
    landing.page(
        1,
        make_store_page(description="old", tags=["Old"]),
        fetched="01-01",
        landed="03-01",
    )
    description = "\r\n\tBuild &amp;\r\nexplore.&nbsp;<b>bold</b> tail"
    landing.page(
        1, make_store_page(description=description, tags=[" Action\n", " ", "Action"])
    )
    landing.page(2, make_store_page(description=" <i>x</i>second"))
    landing.page(3, "<p>" * 50_000 + make_store_page(tags=["Far down"]))
    assert rows(ingest.store_page_details(spark, landing.deliver())) == [
        (1, "Build &explore.", "Action||Action", 3),
        (2, "", "", 0),
        (3, "", "Far down", 1),
    ]
