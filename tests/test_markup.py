"""Test the HTML scanner against fixed examples and the standard library's parser."""

import time
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertmill.functions import markup
from advertmill.functions.markup import (
    Field,
    Selector,
    extract_script_texts,
    extract_records,
    extract_texts,
)
from tests.html_tree import parse_html
from tests.support import evaluate_column_function

# Synthetic fragments that are randomly concatenated into malformed HTML pages.
HTML_FRAGMENTS = [
    *(
        "text",
        " a &amp; b ",
        "1 < 2 ",
        "&#233;&nbsp;",
        "\r\n",
        "<br>",
        "</br>",
        "<img src=x>",
    ),
    *(
        "<div>",
        "</div>",
        "</DIV >",
        "<p>",
        "</p>",
        "<b>",
        "</b>",
        "<span/>",
        "</span>",
        "</a>",
    ),
    *('<div id="list">', "<P ID='item'>", "<div title='>' id=item>", '<div id="Item">'),
    *('<a id="name" href="/x?a=1&amp;b=2">', '<span id="name">', '<br id="name">'),
    *(
        '<!-- <p id="item"> </div> -->',
        "<style>p>b{}</style>",
        "<!DOCTYPE html>",
        "</>",
        "</3 x>",
    ),
    *('<script>"</div><p id=item>"</script>', '<SCRIPT type=x id="state">a<b</SCRIPT>'),
    *("<b title='<script id=\"state\">'>", "<script alt=' id=\"state\"'>no</script>"),
]
PAGE_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map(
    "".join
)
PAGE_LIST_STRATEGY = st.lists(PAGE_STRATEGY, min_size=40)
LIST, ITEM, NAME = (
    Selector(attribute="id", value=value) for value in ("list", "item", "name")
)


@settings(max_examples=15, deadline=None)
@given(PAGE_LIST_STRATEGY)
def test_extract_records_matches_reference_parser(spark, pages):
    fields = {"name": Field(NAME), "link": Field(NAME, read="href"), "all": Field(ITEM)}
    actual = evaluate_column_function(
        spark, lambda html: extract_records(html, fields, ITEM, within=LIST), pages
    )
    for page, records in zip(pages, actual):
        container = parse_html(page).find("list", attribute="id")
        items = container.find_all("item", attribute="id") if container else []
        names = ((item, item.find("name", attribute="id")) for item in items)
        expected = [
            (n and n.text, n and n.attributes.get("href"), item.text)
            for item, n in names
        ]
        assert [tuple(record) for record in records] == expected, page


@settings(max_examples=15, deadline=None)
@given(PAGE_LIST_STRATEGY)
def test_extract_script_texts_matches_reference_parser(spark, pages):
    for page, actual in zip(
        pages,
        evaluate_column_function(
            spark, lambda c: extract_script_texts(c, "id", "state"), pages
        ),
    ):
        scripts = parse_html(page).find_all("state", "script", attribute="id")
        assert actual == [script.attributes["content"] for script in scripts], page


def test_link_query_parameters_are_not_decoded_as_entities(spark):
    link = Field(Selector("a"), read="href")
    pages = ['<a href="?a&region=1&copy=2&amp;b&#61;3">']
    (records,) = evaluate_column_function(
        spark, lambda html: extract_records(html, {"link": link}), pages
    )
    assert records[0].link == "?a&region=1&copy=2&b=3"


def test_oversized_numeric_entity_becomes_replacement_character(spark):
    pages = [f"<p>a&#{'9' * 5000};b"]
    texts = evaluate_column_function(
        spark, lambda html: extract_texts(html, {"p": Selector("p")})["p"], pages
    )
    assert texts == ["a\N{REPLACEMENT CHARACTER}b"]


def test_invalid_utf8_bytes_are_dropped(spark):
    page_df = spark.sql("SELECT concat('<p>a', string(X'FF'), 'é</p>') AS html")
    assert (
        page_df.select(extract_texts("html", {"p": Selector("p")})["p"]).first()[0]
        == "aé"
    )


def test_large_and_truncated_pages_are_fully_parsed(spark):
    filler = '<i title="x">word ' * 100_000
    pages = [f"<h1>{filler}end<script id=state>last</script>", '<h1>cut<a href="/jo']
    headings = evaluate_column_function(
        spark, lambda html: extract_texts(html, {"h": Selector("h1")})["h"], pages
    )
    assert headings == ["word " * 100_000 + "end", "cut"]
    assert evaluate_column_function(
        spark, lambda html: extract_script_texts(html, "id", "state"), pages
    ) == [["last"], []]


def test_self_closing_syntax_applies_only_to_void_elements(spark):
    pages = [
        '<div id="item"/>buy</div>no',
        '<p id="item">a<br/>b<i />c</p>d',
        '<br id="item"/>x',
    ]
    texts = evaluate_column_function(
        spark, lambda html: extract_texts(html, {"item": ITEM})["item"], pages
    )
    assert texts == ["buy", "abc", ""]


def test_unmatched_end_tags_are_parsed_in_linear_time():
    page = '<p id="item">' + "<i>x" * 50_000 + "</b>" * 50_000
    start = time.process_time()
    assert markup._RecordParser([Field(ITEM)], None, None).read(page) == [
        ("x" * 50_000,)
    ]
    assert time.process_time() - start < 1


@pytest.fixture
def read_watched(spark, tmp_path):
    """Return a function that parses pages in one task and returns (texts, peak Python bytes)."""
    peak_file = tmp_path / "peak"

    class MemoryTracingSelector(Selector):
        def matches(self, tag, attributes):
            if tag == "first":
                # Arrow imports pandas on its first array; keep that out of the measurement.
                pa.array([""])
                tracemalloc.start()
            elif tag == "last":
                peak_file.write_text(str(tracemalloc.get_traced_memory()[1]))
                tracemalloc.stop()
            return False

    def parse_with_memory_tracing(pages, selector, item=None):
        path = str(tmp_path / "pages.parquet")
        pq.write_table(pa.table({"html": ["<first>", *pages, "<last>"]}), path)
        fields = {"text": Field(selector), "watcher": Field(MemoryTracingSelector())}
        extracted_df = spark.read.parquet(path).select(
            extract_records("html", fields, item)["text"]
        )
        texts = [row[0] for row in extracted_df.collect()]
        return texts[1:-1], int(peak_file.read_text())

    return parse_with_memory_tracing


def test_python_memory_is_bounded_for_many_records(read_watched):
    cards = [
        [f"card {page} {position} " * 12 for position in range(40)]
        for page in range(1_200)
    ]
    pages = [
        "".join(f'<p id="item">{card}</p>' for card in page_cards)
        for page_cards in cards
    ]
    texts, peak_bytes = read_watched(pages, ITEM, item=ITEM)
    assert texts == cards
    assert peak_bytes < 8 * 2**20


def test_multiple_extractions_can_share_a_projection(spark):
    page_df = spark.sql("SELECT '<h1>a</h1><p>&lt;b>c&lt;/b></p>' AS html")
    heading, body = (
        extract_texts("html", {tag: Selector(tag)})[tag] for tag in ("h1", "p")
    )
    inner = extract_texts(body, {"b": Selector("b")})["b"]
    assert tuple(page_df.select(heading, body, inner).first()) == ("a", "<b>c</b>", "c")


def test_long_texts_are_extracted_intact_and_in_order_with_bounded_memory(read_watched):
    articles = [f"café {number} " * 6_000 for number in range(160)]
    articles[80] = "long " * 250_000
    pages = [
        page for text in articles for page in (f"<article>{text}</article>", None, "")
    ]
    texts, peak_bytes = read_watched(pages, Selector("article"))
    assert texts == [[expected] for text in articles for expected in (text, None, None)]
    assert peak_bytes < 8 * 2**20


def test_python_memory_is_bounded_for_many_unique_tags(read_watched):
    # The inline images are synthetic test data.
    images = (f'<img src="data:{number}{"A" * 10_000}">' for number in range(1_200))
    pages = [
        f'{image}<div id="item">{number}</div>' for number, image in enumerate(images)
    ]
    texts, peak_bytes = read_watched(pages, ITEM)
    assert texts == [[str(number)] for number in range(1_200)]
    assert peak_bytes < 8 * 2**20
