"""Tests for wrapper inference and main-text extraction. All sites and pages are synthetic."""

import html
import re
from functools import reduce
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logscope.llm import queries
from logscope.llm.web_pages import extraction
from logscope.llm.web_pages.main_text import main_text
from logscope.llm.web_pages.markup import tokenize
from logscope.llm.web_pages.wrappers import Term, generalise, build_page_wrapper
from logscope.operators import joins
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{noise}
        </div><main><article><header><h1>{title}</h1></header>{body}<div class="share">{noise}</div>
        <section id="comments"><article><p>{noise}</article></section></article>
        <aside>{noise}</aside><form><label>{noise}</label></form></main><footer>{noise}</footer>""",
    "classes": """<body class="has-sidebar"><div id="page"><div class="topMenu">{menu}</div>
        <div class="row with-sidebar"><div class="post-{n}"><h1>{title}</h1><div class="entry">
        {body}</div></div><div class="sidebar">{noise}</div></div>
        <div class="comment-list">{noise}""",
    "nameless": """<div>Welcome to our site</div><div>{menu}</div><div>{noise}</div>
        <div><h1>{title}</h1>{body}<div>Tell your friends about us</div></div><div>{noise}</div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{noise}
        <tr><td colspan=3>All rights reserved</table>""",
    "long discussion": """<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{body}</div>
        <div class="c3">"""
    + "<div><p>{noise}</div>" * 40,
    "framing form": """<form id="page"><div class="x1">{menu}</div><div class="y"><h1>{title}</h1>
        {body}</div><div class="z">{noise}</div></form>""",
    "frame named for its sidebar": """<div class="header"><h1>Site</h1><p>{noise}</div>
        <div class="layout-sidebar"><div><h1>{title}</h1>{body}</div>
        <div class="sidebar">{noise}</div></div>""",
    "open for comments": """<article class="post comments-open"><h2>{title}</h2>{body}</article>
        <div class="commentlist"><article><p>{noise}<p>{noise}</article></div>""",
    "header of a post": """<header><h1>Site</h1>{menu}</header><div class="post">
        <div class="post-header"><h1>{title}</h1>{noise}</div><div>{body}</div></div>""",
    "header beside the prose": "<div><header><h1>{title}</h1></header>{body}</div>",
    "titled teaser": """<div><h1>{title}</h1>{body}</div>
        <aside><article><h1>{noise}</h1><p>{noise}</article></aside>""",
    "replies beside the article": "<main><article><h1>{title}</h1>{body}</article>"
    + "<article><p>{noise}</article>" * 2,
    "only replies are articles": '<div><h1>{title}</h1>{body}</div><div class="talk">'
    + "<article><p>{noise}</article>" * 2,
    "furniture within": """<article><h1>{title}</h1>{body}<amp-ad>{noise}</amp-ad>
        <div aria-label="Advertisement">{noise}</div><div aria-hidden="true">{noise}</div>
        <div class="adslot">{noise}</div><section><h3>3 Comments</h3><p>{noise}</section>""",
    "unclosed advert": '<span class="ad">{noise}<article><h1>{title}</h1>{body}</article>',
    "unclosed anchor": '<a name="top"><div><h1>{title}</h1>{body}</div>',
}
MARKUP = [
    *"<>&'\"= x",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<td>",
    "<h1>",
    "<a>",
    "<nav>",
]
MARKUP += ["<article>", "<!--", "<script>", "<dt>a<dd>b", "<b hidden>", "</b>", "text"]
MALFORMED_PAGES = st.lists(st.sampled_from(MARKUP), max_size=30).map("".join)


def page_of(source):
    return build_page_wrapper(tokenize(source))


def induce_wrapper(sources):
    return Term.from_json(reduce(generalise, map(page_of, sources)).to_json())


def prune(wrapper, max_terms):
    """Drop the least frequent terms to simulate a stored wrapper gone stale after a site change."""
    terms = list(wrapper.walk())
    retained_ids = {
        id(term) for term in sorted(terms, key=lambda term: -term.pages)[:max_terms]
    }
    for term in terms:
        term.children = [child for child in term.children if id(child) in retained_ids]
    return wrapper


def make_site_pages(layout, count):
    """Yield (HTML source, expected article text) pairs for the given layout."""
    for n in range(count):
        blocks = [prose(100 * n + k, 30) for k in range(2 + n % 4)]
        tags = ["p", "p", "blockquote" if n % 2 else "h3", "p"]
        body = "".join(
            f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks[1:])
        )
        menu = "".join(
            f'<li><a href="/{k}">{prose(n + k, 2)}</a>' for k in range(3 + n % 3)
        )
        parts = {"title": blocks[0], "body": body, "menu": f"<ul>{menu}</ul>", "n": n}
        yield LAYOUTS[layout].format(noise=prose(n + 9000, 9), **parts), "\n\n".join(
            blocks
        )


@pytest.mark.parametrize(
    "sources, expression",
    [
        (["<h1>a</h1><p>b", "<h1>a</h1><p>c"], "<h1>TEXT</h1> <p>SLOT</p>"),
        (["<h1>a</h1><p>b", "<p>b"], "(<h1>TEXT</h1>)? <p>TEXT</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>SLOT</li>)+</ul>"),
        (["<td>a<td>b", "<td>a<td>c"], "<td>TEXT</td> <td>SLOT</td>"),
        (["<td>a<td>b", "<td>a<td>c<td>d"], "(<td>SLOT</td>)+"),
        (["<dt>k<dd>1", "<dt>k<dd>2<dt>k<dd>3", ""], "(<dt>TEXT</dt> <dd>SLOT</dd>)*"),
    ],
)
def test_mismatches_become_slots_optionals_and_repetitions(sources, expression):
    assert (
        str(induce_wrapper(sources)) == str(induce_wrapper(sources[::-1])) == expression
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("<P>a &amp; b&#33;\n\t c&nbsp;&lt;p&gt; &amp", "a & b! c <p> &"),
        ("<p><b>un</b>broken<br>line<p><i>next", "unbroken line\n\nnext"),
        (
            '<title>t</title><script>s="</p>"</SCRIPT ><!-- <p>c --><style>p{}</style>x',
            "x",
        ),
        (
            '<p title="a > b">1 < 2<span class="ad">buy</span><button>go</button>',
            "1 < 2",
        ),
        ('<p hidden>a</p><p style="display: none">b<p><a href="x">c</a>', "c"),
        (
            '<article><h2 id="menu">a</h2><pre><i class="comment">b</i></pre></article>c',
            "a\n\nb",
        ),
        ("<article>" + "<div>" * 3000 + "a<nav>n</nav><p>b", "a\n\nb"),
        ("<h1>a<article><p>b<p>b", "a\n\nb\n\nb"),
        ("<nav>only a menu", ""),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert main_text(page_of(source), None) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    sources, articles = zip(*make_site_pages(layout, 8))
    wrapper = induce_wrapper(sources)
    assert tuple(main_text(page_of(source), wrapper) for source in sources) == articles


@pytest.mark.parametrize("depth", [60, 3000])
@pytest.mark.parametrize(
    "layout", ["semantic", "framing form", "frame named for its sidebar"]
)
def test_extracts_article_from_container_at_any_depth(layout, depth):
    sources, articles = zip(
        *(("<div>" * depth + page, text) for page, text in make_site_pages(layout, 4))
    )
    wrapper = induce_wrapper(sources)
    assert tuple(main_text(page_of(source), wrapper) for source in sources) == articles


@pytest.mark.parametrize(
    "frame", ["<form>", '<div class="layout-sidebar">', "<main>", "<article>"]
)
def test_extracts_article_from_deeply_nested_containers(frame):
    source = frame * 3000 + "<article><header><h1>Title</h1></header><p>Body<nav>Menu"
    assert main_text(page_of(source), induce_wrapper([source] * 2)) == "Title\n\nBody"


def test_boilerplate_detection_requires_distinct_pages():
    source, article = next(make_site_pages("nameless", 1))
    for wrapper in (None, induce_wrapper([source] * 5)):
        assert (
            main_text(page_of(source), wrapper)
            == article + "\n\nTell your friends about us"
        )


def test_duplicate_articles_with_different_ads_keep_their_text():
    sources = [
        f'<div class="ad">{n}</div><article><h1>Title</h1><p>Body' for n in range(4)
    ]
    assert main_text(page_of(sources[0]), induce_wrapper(sources)) == "Title\n\nBody"


def test_template_headings_are_kept_only_when_followed_by_content():
    layout = """<article><h1>Soup {0}</h1><section id="side-dishes"><h2>Side dishes</h2><p>Rice {0}
        </section><table><tr><th>Minutes<tr><td>{0}</table><h3>Tell others</h3><a href="/">Post"""
    sources = [layout.format(n) for n in range(4)]
    blocks = main_text(page_of(sources[0]), induce_wrapper(sources)).split("\n\n")
    assert blocks == ["Soup 0", "Side dishes", "Rice 0", "Minutes", "0"]


def test_thousands_of_distinct_sections_are_all_kept():
    names = ["".join(letters) for letters in product("klmnopqr", repeat=4)]
    source = "".join(f'<section><p class="{name}">{name}</section>' for name in names)
    assert main_text(
        page_of(source), prune(induce_wrapper([source]), 100)
    ) == "\n\n".join(names)


def test_pruned_wrapper_preserves_article_text():
    sources, articles = zip(*make_site_pages("semantic", 8))
    wrapper = prune(induce_wrapper(sources), 6)
    assert len(list(wrapper.walk())) == 6
    assert tuple(main_text(page_of(source), wrapper) for source in sources) == articles


@given(st.lists(MALFORMED_PAGES, min_size=1, max_size=4))
def test_malformed_pages_align_and_matching_does_not_mutate_wrapper(sources):
    wrapper = induce_wrapper(sources)
    before = wrapper.to_json()
    for source in sources:
        blocks = main_text(page_of(source), wrapper).split("\n\n")
        assert all(block == " ".join(block.split()) for block in blocks)
    assert (wrapper.pages, wrapper.to_json()) == (len(sources), before)


def test_query_returns_full_article_text(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(rows(queries.html_main_text(spark, medium_dir))) == sorted(expected)


def test_handles_skewed_host_with_multiple_layouts_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(extraction, "PAGES_PER_SALT", 10)
    paragraphs = [prose(n, 20) for n in range(5000)]
    cases = [
        ("http://u@Hot.example:80/a", *page)
        for name in LAYOUTS
        for page in make_site_pages(name, 12)
    ]
    cases += [(None, "<p>a", "a"), ("no url", None, ""), ("//b.example", "", "")]
    cases.append(
        (
            "https://c.example",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        )
    )
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(
        spark, [(n, url, source) for n, (url, source, _) in cases_with_ids], PAGE_SCHEMA
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in cases_with_ids]
    assert_same_rows(rows(extraction.extract_main_text(pages)), expected)

    first, second = (
        sorted(rows(extraction.infer_wrappers(pages.repartition(n)))) for n in (1, 5)
    )
    assert first == second
    pages_per_host = {
        "b.example": 1,
        "c.example": 1,
        "hot.example": 12 * len(LAYOUTS) + 2,
    }
    assert [row[:2] for row in first] == list(pages_per_host.items())


def test_removes_boilerplate_for_host_with_hundreds_of_layouts(spark, monkeypatch):
    monkeypatch.setattr(extraction, "PAGES_PER_SALT", 100)
    cases = [
        ("//a.example", f'<div class="{"".join(letters)}">{source}', article)
        for letters in product("klmnop", repeat=3)
        for source, article in make_site_pages("nameless", 3)
    ]
    cases += [("//b.example", *page) for page in make_site_pages("nameless", 3)] + [
        (None, "<p>a", "a")
    ]
    pages = table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], PAGE_SCHEMA)
    texts = extraction.extract_main_text(pages).select("page_id", "text")
    assert sorted(rows(texts)) == [(n, case[2]) for n, case in enumerate(cases)]
    wrapper = min(rows(extraction.infer_wrappers(pages)))[2]
    assert len(wrapper) > extraction.JOINED_WRAPPER_BYTES
    assert len(list(Term.from_json(wrapper).walk())) > 3000


def test_empty_table_returns_no_rows(spark):
    assert rows(extraction.extract_main_text(table(spark, [], PAGE_SCHEMA))) == []
