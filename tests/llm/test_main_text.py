"""Test article extraction on synthetic pages with and without semantic markup."""

import html
import re

import pytest

from advertmill.llm import queries
from advertmill.llm.html_blocks import Block
from advertmill.llm.main_text import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_prose,
    get_sample_data_dir,
    generate_random_texts,
)
from tests.support import assert_same_rows, create_df, read_input_rows

FIRST, SECOND, OTHER = (generate_prose(seed, 80) for seed in range(3))
ARTICLE_HTML = f"<h1>Headline</h1><p>{FIRST}<p>Short one.<h2>Part two</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = f"Headline {FIRST} Short one. Part two {SECOND} The end."
NAV_LINKS_HTML = '<a href="/">Home</a> <a href="/a">About the people of this site</a>'
KEYWORD_SPAM = "cheap flights hotels deals " * 10


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (FIRST, 0, BlockLabel.GOOD),
        (FIRST, 0.5, BlockLabel.BAD),
        (FIRST[:150], 0, BlockLabel.NEAR_GOOD),
        (FIRST[:60], 0, BlockLabel.SHORT),
        (KEYWORD_SPAM, 0, BlockLabel.BAD),
    ],
)
def test_first_pass_block_classification(text, link_density, label):
    assert (
        BlockRules().classify(Block(text, link_density, "p", 0), in_article=False)
        is label
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div>Welcome</div><div>{ARTICLE_HTML}</div><div>{KEYWORD_SPAM}</div><div>© Us",
        f"<table><tr><td><b>Menu</b><br>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><p>Links</p><p>{NAV_LINKS_HTML}</table>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<aside>{OTHER}</aside></main><div>{OTHER}",
        f'<div class="cookie-notice">{OTHER}</div><div>{ARTICLE_HTML}</div><div id="comments"><p>{OTHER}',
        f'<article>{ARTICLE_HTML}<section class="userComments"><article>{OTHER * 5}</article></section>',
        f'<body class="menu-open"><form><div class="has-sidebar"><article>{ARTICLE_HTML}</article>'
        f'<div class="sidebar">{OTHER * 5}</div></div></form>',
        f"<article><p>Teaser</p></article><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{OTHER}",
        f"<article>{ARTICLE_HTML}<h3>Read on</h3><ul><li>{NAV_LINKS_HTML}<li>{NAV_LINKS_HTML}</ul></article>",
        "<article>"
        + ARTICLE_HTML.replace("<p>", '<div class="ad">Buy it</div><p>')
        + "<form>Name</form>",
        f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><div><p>{OTHER}</div><div><p>{OTHER}</div></div>",
        f'<div>{ARTICLE_HTML}</div><article class="comment">{OTHER * 5}</article>',
        f'<article class="post tag-social">{ARTICLE_HTML.replace("h1>", "h2>")}</article><p>{OTHER}',
        f'<div class="with-menu"><main>{ARTICLE_HTML.replace("h1>", "h2>")}</main><p>{OTHER}</div>',
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1><p>Filed today</p></header>"),
        f"<head><title>T</title><style>p{{}}</style><body><!-- <p>no -->{ARTICLE_HTML}<button>Go</button>"
        f'<script>"</p>{OTHER}"</script><p hidden>{OTHER}<p style="display: none">{OTHER}',
    ],
)
def test_removes_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


def test_keeps_article_element_regardless_of_language():
    page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{KEYWORD_SPAM}<p>x | y</p></article><footer>{OTHER}</footer>"
    assert main_text(page) == f"{KEYWORD_SPAM}x | y"


def test_decodes_entities_and_collapses_whitespace():
    page = "<ARTICLE><h1> R&amp;D&#33; </H1><p>a<b>b</b>\n\t c<br>&lt;p&gt; 1 < 2 <a href=x>y</a>"
    assert main_text(page) == "R&D! ab c <p> 1 < 2 y"


def test_normalises_whitespace_for_random_markup():
    fragments = "<p> </p> <div> </div> <article> </article> <h1> </h2> <li> <svg> </svg> <".split()
    fragments += [
        "<a href=x>",
        "</a>",
        "<i hidden>",
        "</i>",
        "<!--",
        "<script>",
        "&#x110000;",
        FIRST,
    ]
    for page in generate_random_texts(fragments, 5_000, 30):
        text = main_text(page)
        assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    deeply_nested_page = "<article>" + "<div><b>x " * 50_000 + "</i>" * 50_000
    pages = [
        None,
        "",
        "<",
        ARTICLE_HTML,
        ARTICLE_HTML,
        deeply_nested_page,
        f"<h1>&#{'9' * 5_000};",
    ]
    result = extract_main_text(
        create_df(spark, "doc_id long, html string", enumerate(pages))
    )
    expected = ["", "", "", ARTICLE_TEXT, ARTICLE_TEXT, " ".join("x" * 50_000), "�"]
    assert collect_by_doc_id(result, "text") == expected


def test_page_query_returns_full_article_text(spark):
    expected = []
    for page in read_input_rows(get_sample_data_dir(), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, get_sample_data_dir()), expected)
