"""Tests for selecting elements in malformed HTML. All markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewright.functions.html import (
    ELEMENT_SOURCE,
    ELEMENT_TEXT,
    attribute,
    every,
    fields,
    first,
    has_attribute,
    from_parent,
    title,
)
from aislewright.functions.markup import PageBatch
from aislewright.operators.details import extract_details
from aislewright.operators.fetches import with_state
from tests.brute_force import dom
from tests.helpers import evaluate_expr, make_df, collect_sorted_tuples


def read(extractor, *documents):
    pages = PageBatch(documents)
    return extractor.read(pages, pages.roots).to_pylist()


@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        ("<P>one<p>two<div>three</div>", "p", ["one", "two"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", "li", ["a", "bc", "c", "d"]),
        ("<table><tr><td>a<td>b<tr><th>c<td>d</table>e", "tr", ["ab", "cd"]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c</td></tr></table>",
            "td",
            ["abc", "b"],
        ),
        ("<tr><td>no table</td></tr>", "td", []),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt, dd", ["a", "b", "c"]),
        ("<div><span>a</div>b", "span", ["a"]),
        ("<div>a</span></p>b</div>c", "div", ["ab"]),
        ("<div><table><tr><td>a</div>b</table>c</div>d", "div", ["abc"]),
        ("<h1>a</h2>b<h1>c<h2>d", "h1", ["a", "c"]),
        ("<a>one<a>two", "a", ["one", "two"]),
        ("<div/>a<br>b</br>c<img>d", "div", ["a b cd"]),
        ("<p>1 < 2 &lt; 3&nbsp;&#x41;&sup2;&am<!-- -->p;", "p", ["1 < 2 < 3 A²&amp;"]),
        (
            "<p>a<!-- <p>b --><script>'</p><p>c'</SCRIPT ><style>p{}</style>d",
            "p",
            ["ad"],
        ),
        ("<p>a<!-- never closed <p>b", "p", ["a"]),
        ("<p>a<p class='cut", "p", ["a"]),
        ("<p title='a > b' id = x>a</p><p id=xx>b</p><p ID=X>c</p>", "p[id=x]", ["a"]),
        ("<p title='id=x'>a</p><p id=y id=x>b</p><p id=&#120;>c</p>", "*[id=x]", ["c"]),
        ("<div><p>a</p><b><p>b</p></b></div>", "div > p", ["a"]),
        ("<div><div><p>a</p></div><p>b</p></div>", "div > p", ["a", "b"]),
        ("<svg><title/></svg><h1>Saw</h1>", "h1", ["Saw"]),
        (
            "<h1><SVG><style type='a'/><svg/><title>icon</title><script /></svg>Saw</h1>",
            "h1",
            ["Saw"],
        ),
        (
            "<svg></svg><script src=a /><h1>Ghost</h1></script><h1>Saw</h1>",
            "h1",
            ["Saw"],
        ),
        (
            "<template><template></template><h1>Ghost</h1></template><h1>Saw</h1>",
            "h1",
            ["Saw"],
        ),
        ("<h1>Saw<template><!-- </template> --><h1>Ghost", "h1", ["Saw"]),
    ],
)
def test_element_boundaries_match_browser_parsing(html, selector, texts):
    assert read(every(selector), html) == [texts]
    assert read(first(selector), html) == (texts[:1] or [None])


def test_attribute_decoding_preserves_query_parameters():
    html = "<a href='?a=1&amp;b=2&copy=3&#38;c&pound;' hidden></a><a>"
    assert read(every("a", attribute("href")), html) == [["?a=1&b=2&copy=3&c£", ""]]
    assert read(every("a", has_attribute("hidden")), html) == [[True, False]]


def test_script_source_is_returned_verbatim():
    assert read(
        every("script", ELEMENT_SOURCE),
        "<script a='>'> &amp; <b> </script><script>open",
    ) == [[" &amp; <b> ", "open"]]


def test_parser_state_does_not_leak_between_pages():
    documents = ["<div><p>open<!--", None, "", "<p>outside", "<div><p>"]
    assert read(first("div p"), *documents) == ["open", None, None, None, ""]
    assert read(first("p", from_parent(every("b"))), "<b>1</b>", "<p></p><b>2</b>") == [
        None,
        ["2"],
    ]
    assert read(first("p")) == []


def test_long_and_deeply_nested_pages_are_fully_parsed():
    assert read(
        first("h1"),
        "<p>filler</p>" * 200_000 + "<h1>end</h1>",
        "<b>" * 5_000 + "<h1>end",
    ) == ["end", "end"]


@pytest.mark.parametrize("depth", [700, 40_000])
def test_deeply_nested_unclosed_cards_parse_in_linear_time(depth):
    page = "".join(f"<div class=card><h3><a>{i}</a></h3>" for i in range(depth))
    names = list(map(str, range(depth)))
    start_time = time.process_time()
    assert (
        read(every("div[class=card]", first("h3 a")), page)
        == read(every("div h3 > a"), page)
        == [names]
    )
    assert time.process_time() - start_time < 60


_html_trees = st.recursive(
    st.sampled_from(["a", " b ", "&amp;", "<br>", "<!-- <div> -->", "<img class=x>"]),
    lambda children: st.builds(
        "<{0} class='{1}'>{2}</{0}>".format,
        st.sampled_from(["div", "span", "section"]),
        st.sampled_from(["x", "axb", "y"]),
        st.lists(children, max_size=4).map("".join),
    ),
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(_html_trees, max_size=4))
def test_well_formed_pages_match_standard_parser(documents):
    expected = [
        [
            [span.text for span in div.all("span")]
            for div in dom.parse(html).all("div")
            if "x" in div["class"]
        ]
        for html in documents
    ]
    assert read(every("div[class*=x]", every("span")), *documents) == expected


_HTML_FRAGMENTS = (
    "< > </ /> <!-- --> <! <? ' \" = & &# &#x ; <script </script <title <table> <tr <td> </td> <li <p <a <br é \0 9 x"
    " <svg> </svg> <template> </template>"
)


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", *_HTML_FRAGMENTS.split(" ")]), max_size=30).map(
            "".join
        ),
        max_size=3,
    )
)
def test_fuzzed_markup_does_not_raise_or_affect_other_pages(documents):
    extractor = fields(
        elements=every(
            "*",
            fields(
                text=ELEMENT_TEXT, x=attribute("x"), around=from_parent(ELEMENT_TEXT)
            ),
        ),
        scripts=every("script", ELEMENT_SOURCE),
    )
    assert read(extractor, *documents) == [
        read(extractor, html)[0] for html in documents
    ]


def test_extraction_tolerates_pathological_pages(spark):
    def make_jsonld_script(text):
        return f"<script type='application/ld+json'>{text}</script>".encode()

    bad_fragments = [
        b"\xff\xc3 is not UTF-8",
        b"<title>&#"
        + b"9" * 9000
        + b";</title><span itemprop=price title='&#"
        + b"9" * 9000
        + b"'>&#"
        + b"9" * 9000,
        make_jsonld_script("[" * 100_000),
        make_jsonld_script("[" * 900 + "]" * 900),
        make_jsonld_script(
            '{"@type": "Product", "sku": 1e999, "brand": "\\ud800", "offers": {"price": 1e-999999999}}'
        ),
    ]
    rows = [(b"<h1 itemprop=name>Saw</h1>" + fragment,) for fragment in bad_fragments]
    pages = make_df(spark, "content BINARY", rows).selectExpr(
        "'u' AS url", "STRING(content) AS html"
    )
    assert collect_sorted_tuples(
        extract_details(with_state(pages)), "name", "price"
    ) == [("Saw", 0)] * len(bad_fragments)


def test_title_uses_first_document_title_element(spark):
    cases = {
        "<!-- <title>a</title> --><script>'<title>b</title>'</script><TITLE id=x> c\n d </title><title>e": "c d",
        "<meta content='<title>a</title>'><titles>b</titles>": "",
        "<title>Access&nbsp;&#x44;enied&#8195;&#52;03 &#8504; &eacute; R&D": "Access Denied 403 ? ? R&D",
        "<svg><title>403</title><style/></svg><svg/><template><title>b</title></template><title>c</title>": "c",
        "<template><template></template><title>403</title></template><title>Saw</title><title>504</title>": "Saw",
        "</template>"
        + "<TEMPLATE>" * 5000
        + "</template><title>403</title>" * 4999
        + "</template><title>a\nb": "a b",
        "<template><!-- </template> --><title>403</title>": "",
        "<p>filler</p>" * 100_000 + "<title>late</title>": "late",
    }
    assert evaluate_expr(spark, title("text"), cases) == list(cases.values())
