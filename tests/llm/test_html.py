"""Tests for extracting article text from HTML pages. All pages are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import html_hints, jobs
from quarterlight.llm.html_slots import (
    select_article_slot,
    hash_class_orders,
    extract_article_text,
)
from quarterlight.llm.html_templates import infer_templates, extract_main_text
from quarterlight.llm.html_tokens import BLOCK, TEXT, Token, tokenize_page
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, read_table_rows, with_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def article(number):
    paragraphs = (prose(25, (number, block)) for block in range(2 + number % 3))
    return [prose(4, ("title", number)), *paragraphs]


def unmarked_page(number):
    """Build a page with no semantic tags or classes, so only its template identifies the article."""
    title, *paragraphs = article(number)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    offer = "<blockquote>Try us free for a month</blockquote>" * (number % 2)
    replies = "".join(
        f"<div><p>{prose(12, (number, 'reply', i))}</div>" for i in range(number % 4)
    )
    return f"""<html><body><div>The Daily Example</div><div><p>{prose(9, (number, "teaser"))}</div>
        <div><h1>{title}</h1>{body}{offer}<p>Tell your friends about us</div>
        <div><h3>What readers say</h3>{replies}</div><div>Imprint {number}</div></body></html>"""


def marked_page(number):
    title, *paragraphs = article(number)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<nav>Home</nav><main><p>Most read</p><article><h1>{title}</h1>{body}</article></main>"


@pytest.fixture
def without_hints(monkeypatch):
    for name in ("_FURNITURE_WORDS", "_AMBIGUOUS_WORDS"):
        monkeypatch.setattr(html_hints, name, frozenset())
    monkeypatch.setattr(html_hints, "_TAG_HINTS", {})
    monkeypatch.setattr(html_hints, "_FURNITURE_CAPTION", re.compile("(?!)"))


def extract_texts(spark, rows, templates=None):
    pages = with_colliding_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    return [
        row.text
        for row in extract_main_text(pages, templates).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a\n  b &amp;&#32;&eacute;&lt;i&gt;</p><p> c<b>d</b> </p>",
            "a b & é<i>\ncd",
        ),
        ("<p><b>one<br><p>two<ul><li>x<li>y</ul>tail", "one\ntwo\nx\ny\ntail"),
        (
            '<title>t</title><SCRIPT>"</p>"</SCRIPT><style>p{}</style><!-- <p>c -->1 < 2',
            "1 < 2",
        ),
        ("<p title='a > b'>quoted</div></p><p>cut <a href='x", "quoted\ncut"),
        (
            "<header>h</header><p>kept</p><aside>s</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>see <a href=/>this</a> page",
            "see this page",
        ),
        (
            "<div class='has-sidebar'><p>kept<div id='rightSidebar'><p>gone</div></div>",
            "kept",
        ),
        (
            "<p>outside</p><article><header><h1>Title</h1></header><p>a <span class=ad>buy</span>b"
            "<p><a href=/>link</a><p hidden>x<div class=comments><article>no</article></div>",
            "Title\na b\nlink",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<header><h1>Only the site's name</h1></header>", ""),
        (
            "<form><div class=sidebar-left><h1>All</h1><p>is wrapped<div class=ad>x",
            "All\nis wrapped",
        ),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
    ],
)
def test_extraction_falls_back_to_markup_without_template(markup, text):
    assert extract_article_text(tokenize_page(markup)) == text


def test_only_ordered_and_nested_classes_are_valid():
    classes = {
        "outer": "ab",
        "inner": "cd",
        "swapped": "ef",
        "crossing": "gh",
        "text first": "Ti",
    }
    tokens = [
        Token(ord(char), TEXT if char == "T" else BLOCK) for char in "acdcdeffeTigbh"
    ]
    class_by_key = {
        ord(char): name for name, letters in classes.items() for char in letters
    }
    orders = hash_class_orders(tokens, class_by_key)
    assert {name for name, order in orders.items() if order is not None} == {
        "outer",
        "inner",
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <nav> <main> </main> <article> <svg> </svg> <h1> <li> <a> x "
            "< > <!-- &# <script> </table> =' <td>".split()
        )
    ).map("".join)
)
def test_malformed_html_yields_trimmed_blocks(markup):
    tokens = tokenize_page(markup)
    hash_class_orders(tokens, {token.key: token.key % 3 for token in tokens})
    select_article_slot(tokens, {token.key for token in tokens if not token.text})
    text = extract_article_text(tokens)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_template_removes_boilerplate_without_markup_hints(spark, without_broadcasts):
    layouts = [unmarked_page] * 12 + [marked_page] * 6
    rows = [
        (i, f"https://News.example/{i}", layout(i)) for i, layout in enumerate(layouts)
    ]
    assert "Imprint" in extract_article_text(tokenize_page(rows[0][2]))
    assert extract_texts(spark, rows) == ["\n".join(article(i)) for i in range(18)]


def test_removes_containers_with_template_labels_from_article(spark):
    def make_page(number):
        title, *paragraphs = article(number)
        return f"""<div><h1>{title}</h1><div><p>From our partners<p>{prose(6, (number, "ad"))}</div>
            <div><p>Listen to this story<p>{"<p>".join(paragraphs)}</div>
            <div><h3>What readers say</h3><p>{prose(60, (number, "reply"))}</div></div>"""

    rows = [(i, "http://boxes.example/", make_page(i)) for i in range(6)]
    assert extract_texts(spark, rows) == ["\n".join(article(i)) for i in range(6)]


def test_stored_template_applies_to_new_pages_from_same_host_only(spark):
    crawl = [(i, "http://a.example/", unmarked_page(i)) for i in range(10)]
    templates = infer_templates(spark.createDataFrame(crawl, PAGES_SCHEMA))
    new_pages = [
        (i, f"http://{host}.example/", unmarked_page(51)) for i, host in enumerate("ab")
    ]
    same_host_text, other_host_text = extract_texts(spark, new_pages, templates)
    assert same_host_text == "\n".join(article(51))
    assert "Tell your friends" in other_host_text


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    duplicates = [(i, "http://copies.example/", marked_page(0)) for i in range(6)]
    common_line_pages = [
        (
            i,
            "http://quotes.example/",
            marked_page(i).replace("</h1>", "</h1><p>Said often" * (i % 2)),
        )
        for i in range(6, 18)
    ]
    texts = extract_texts(spark, duplicates + common_line_pages)
    assert texts[:6] == ["\n".join(article(0))] * 6
    assert ["Said often" in text for text in texts[6:]] == [False, True] * 6


def test_handles_edge_case_rows_and_empty_input(spark, corpus_of):
    long_text = prose(50_000, "long")
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, None, "<p>é😀"),
        (3, "http://x/", f"<p>{long_text}"),
    ]
    expected = [
        (1, None, "", 0),
        (None, "", "", 0),
        (2, None, "é😀", 2),
        (3, "http://x/", long_text, len(long_text)),
    ]
    assert_same_rows(
        jobs.page_texts(spark, corpus_of(pages=rows * 2)).collect(), expected * 2
    )
    assert jobs.page_texts(spark, corpus_of()).isEmpty()


@pytest.mark.parametrize("hinted", [True, False])
def test_sample_page_texts_match_their_article_elements(
    spark, medium_data, request, hinted
):
    if not hinted:
        request.getfixturevalue("without_hints")
    expected = []
    for page_id, markup in read_table_rows(medium_data, "pages", "page_id", "html"):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        expected.append((page_id, "\n".join(filter(None, blocks))))
    assert_same_rows(
        jobs.page_texts(spark, medium_data).select("page_id", "text").collect(),
        expected,
    )


SECTIONS = ("Related work", "Methods", "Results", "Social impact", "Market share")
SECTION_SHAPES = (
    "<section id={id}><h2>{heading}</h2><p>{body}</section>",
    "<div class={id}><h3>{heading}</h3><p>{body}</div>",
    "<h2><span id={id}>{heading}</span></h2><p>{body}",
    "<p><b>{heading}</b><p id={id}>{body}",
)


def make_article(number, section_format):
    """Return the markup and text of an article. All articles share the same section headings."""
    title = prose(4, ("title", number))
    bodies = [prose(20, (number, heading)) for heading in SECTIONS]
    sections = (
        section_format.format(
            id=heading.lower().replace(" ", "-"), heading=heading, body=body
        )
        for heading, body in zip(SECTIONS, bodies)
    )
    blocks = [title, *(block for section in zip(SECTIONS, bodies) for block in section)]
    return f"<h1>{title}</h1>{''.join(sections)}", "\n".join(blocks)


def make_teasers(count, seed):
    return "".join(f"<div><p>{prose(3, (seed, i))}</div>" for i in range(count))


PAGE_LAYOUTS = (
    lambda body, i: f"<nav>Home</nav><article>{body}<div id=comments>No {i}</div></article>",
    lambda body, i: f"<h1>Site</h1>{'<div class=sidebar-left>' * 10}<article>{body}</article>",
    lambda body, i: f"{make_teasers(20, i)}<div>{body}</div>{make_teasers(20, -i)}",
    lambda body, i: f"{make_teasers(i, i)}<div>{body}</div>{make_teasers(3, -i)}",
)


def test_preserves_text_with_recurring_headings_topical_ids_wrappers_and_siblings(
    spark,
):
    rows, expected = [], []
    for host, (layout, section_format) in enumerate(
        (p, s) for p in PAGE_LAYOUTS for s in SECTION_SHAPES
    ):
        for i in range(1, 21):
            body, text = make_article(i, section_format)
            rows.append((len(rows), f"http://host{host}.example/{i}", layout(body, i)))
            expected.append(text)
    assert extract_texts(spark, rows) == expected


@pytest.mark.parametrize("shape", SECTION_SHAPES)
def test_extracts_deeply_nested_article_without_template(shape):
    body, text = make_article(1, shape)
    wrapped = "<form><div class=sidebar-left>" * 200 + f"<article>{body}</article>"
    assert (
        extract_article_text(tokenize_page(f"<div class=ad>Buy</div>{wrapped}")) == text
    )


def test_removes_sometimes_empty_container_without_hints(spark, without_hints):
    def make_page(number):
        body = make_article(number, SECTION_SHAPES[1])[0]
        comments = make_teasers(number % 3, number)
        return f"<article>{body}<div><h3>Leserpost</h3>{comments}</div></article>"

    rows = [(i, "http://boxes.example/", make_page(i)) for i in range(9)]
    assert extract_texts(spark, rows) == [make_article(i, "")[1] for i in range(9)]


def test_fixed_texts_share_their_occurrence_vector_with_a_tag(spark):
    rng, pages = random.Random(10), []
    for number in range(40):
        optional_blocks = "".join(
            f"<div class={name}>Box {name}<p>{rng.choice('xy')}</div>"
            for name in ("one", "two", "three", "four")
            if rng.random() < 0.6
        )
        pages.append(f"{optional_blocks}{marked_page(number)}")
    counts = [Counter(tokenize_page(page)) for page in pages]
    classes = defaultdict(list)
    for token in set().union(*counts):
        classes[tuple(count[token] for count in counts)].append(token)
    expected = {
        token.key
        for vector, tokens in classes.items()
        for token in tokens
        if token.text
        and sum(map(bool, vector)) >= 4
        and not all(member.text for member in tokens)
    }
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    (template,) = infer_templates(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
    assert set(template.fixed_texts) == expected and len(expected) == 6
