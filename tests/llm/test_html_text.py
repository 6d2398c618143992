"""Tests for main-text extraction. The pages, including their notices and comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import to_multiset, with_conflicting_columns
from tests.support import make_df
from tillcast.llm import queries
from tillcast.llm.corpus import PAGES
from tillcast.llm.html_blocks import parse_blocks
from tillcast.llm.html_text import (
    BAD,
    DOUBTFUL,
    GOOD,
    NEAR_GOOD,
    BlockThresholds,
    extract_main_text,
    extract_article_text,
)

SENTENCE = "The keeper of the light went down to the shore, and it was there that he found the boat."
FIRST, SECOND, REMARK = (
    " ".join([SENTENCE] * 3) + f" {suffix}"
    for suffix in ("First.", "Second.", "Remark.")
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Contact")
    )
    + "</ul>"
)
KEYWORDS = " ".join(["cheap boats lanterns rope anchors sails"] * 6)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a href> <li> <td> <svg> <br> <!-- <![ < & &#x0; word <h1> <h2> </h2> <form> Comments"


@pytest.mark.parametrize(
    ("markup", "label"),
    [
        (f"<div>{FIRST}</div>", GOOD),
        (f"<div>{SENTENCE}</div>", NEAR_GOOD),
        ("<div>A short line.</div>", DOUBTFUL),
        (f"<div>{KEYWORDS}</div>", BAD),
        (f'<div><a href="/">{SENTENCE}</a> {SENTENCE} {SENTENCE}</div>', BAD),
        (f"<footer>{FIRST}</footer>", BAD),
    ],
)
def test_first_pass_classifies_by_length_stop_words_and_link_density(markup, label):
    assert [BlockThresholds().label(block) for block in parse_blocks(markup)] == [label]


def test_short_blocks_are_classified_by_neighbours_without_markup_hints():
    article = ["<h2>Title</h2>", FIRST, "So it was.", SECOND, SENTENCE]
    parts = [LINKS, "Sign in", LINKS, *article, LINKS, "© 2020", KEYWORDS]
    page = "".join(
        part if part.startswith("<") else f"<div>{part}</div>" for part in parts
    )
    assert extract_article_text(f"<body>{page}</body>").split("\n") == [
        "Title",
        FIRST,
        "So it was.",
        SECOND,
        SENTENCE,
    ]


def test_keeps_short_first_and_last_lines_of_article_container():
    article = f"<div><h1>Title</h1><p>Hello.</p><p>{FIRST}</p><ul><li>One<li>Two</ul><p>The end.</p></div>"
    page = f"<body><div>{LINKS}<p>Welcome</p></div>{article}<div><p>All rights reserved.</p></div></body>"
    assert extract_article_text(page).split("\n") == [
        "Title",
        "Hello.",
        FIRST,
        "One",
        "Two",
        "The end.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{REMARK}</p></aside>",
        f'<div class="cookie-notice">{REMARK}</div>',
        f'<section id="readerComments"><h2>Comments</h2><article><p>{REMARK}</p></article></section>',
        f'<div role="dialog">{REMARK}</div>',
        f"<form><label>{REMARK}</label><input><button>Send</button></form>",
        f'<div style="display: none"><p>{REMARK}</p></div>',
        f'<script>var text = "</p>{REMARK}";</script><style>p {{}}</style><!-- {REMARK} -->',
        LINKS,
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_even_inside_article(furniture, container):
    page = f"<body>{furniture}<{container}><p>{FIRST}</p>{furniture}<p>{SECOND}</p></{container}>{furniture}</body>"
    assert extract_article_text(page) == f"{FIRST}\n{SECOND}"


def test_article_tag_keeps_title_and_non_prose_blocks_and_excludes_other_text():
    header = '<header><h1><a href="/">Title</a></h1><div>By someone</div></header>'
    article = f"<article>{header}<p>{KEYWORDS}</p><pre>x = 1</pre></article>"
    page = f'<body><form><div class="sidebar-layout">{article}<div>{REMARK}</div></div></form></body>'
    assert extract_article_text(page).split("\n") == ["Title", KEYWORDS, "x = 1"]


@pytest.mark.parametrize(
    ("tag", "attributes"),
    [("form", 'id="page"'), ("div", 'class="content-sidebar-wrap"')],
)
def test_keeps_untagged_article_inside_boilerplate_like_wrapper(tag, attributes):
    article = f'<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><div class="sidebar"><p>{REMARK}</p></div>'
    page = f'<body><div id="header"><h1>Site</h1>{SENTENCE}</div><{tag} {attributes}>{LINKS}{article}</{tag}></body>'
    assert extract_article_text(page).split("\n") == ["Title", FIRST, SECOND]


def test_long_comment_section_is_not_treated_as_wrapper():
    page = f'<body><h1>Title</h1><p>{FIRST}</p><div id="comments">{f"<p>{REMARK}</p>" * 9}</div></body>'
    assert extract_article_text(page).split("\n") == ["Title", FIRST]


def test_removes_unlabelled_sidebars_beside_element_with_title_and_most_text():
    sidebar = f"<div><h3>About</h3><p>{REMARK}</p></div>"
    article = f"<div><div><h1>Title</h1></div><div><p>{FIRST}</p><p>{SECOND}</p><p>{FIRST}</p></div></div>"
    assert extract_article_text(
        f"<body><div>{sidebar}{article}{sidebar}</div></body>"
    ).split("\n") == ["Title", FIRST, SECOND, FIRST]


@pytest.mark.parametrize(
    "story",
    [
        f"<section><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></section><section><p>{FIRST}</p></section>",
        f"<div><h1>Title</h1><p>{FIRST}</p></div><div><p>{SECOND}</p><p>{FIRST}</p></div>",
    ],
)
def test_article_can_extend_past_title_container(story):
    assert extract_article_text(f"<body>{story}</body>").split("\n") == [
        "Title",
        FIRST,
        SECOND,
        FIRST,
    ]


@pytest.mark.parametrize(
    "heading", ["Comments", "12 comments", "Kommentare (3)", "Leave a reply"]
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_detects_comment_section_by_heading(heading, container):
    comments = f"<h2>{heading}</h2>" + f"<div><h4>Someone</h4><p>{REMARK}</p></div>" * 5
    page = f"<body><{container}><h1>Title</h1><p>{FIRST}</p><p>The end.</p>{comments}</{container}></body>"
    assert extract_article_text(page).split("\n") == ["Title", FIRST, "The end."]


def test_keeps_article_section_titled_comments():
    elements = [
        ("h1", "Syntax"),
        ("p", FIRST),
        ("h2", "Comments"),
        ("p", SECOND),
        ("h2", "Strings"),
        ("p", FIRST),
    ]
    page = "".join(f"<{tag}>{text}</{tag}>" for tag, text in elements)
    assert extract_article_text(f"<article>{page}</article>").split("\n") == [
        text for _, text in elements
    ]


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>A &amp;amp; B&#33;\n  &lt;i&gt;<br><p>un<i>brok</i>en<br>line&nbsp;<br> <br>next<![odd]>"
    assert extract_article_text(page) == "A &amp; B! <i>\nunbroken line\nnext"


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), FIRST])))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    text = extract_article_text(" ".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 20_000 + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", LINKS),
        *[(4, "u", "plain")] * 2,
        (5, "u", long_page),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES.ddl, rows)).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    texts = ["", "", "", "plain", "plain", "\n".join([FIRST] * 5000)]
    expected = ((row[0], text, len(text), "extra") for row, text in zip(rows, texts))
    assert to_multiset(
        extract_main_text(pages_df).select("page_id", "text", "n_chars", "row")
    ) == to_multiset(expected)
    assert extract_main_text(make_df(spark, PAGES.ddl, [])).collect() == []


def test_page_texts_query_matches_sample_articles(spark, sample_dir):
    expected = []
    for page in PAGES.load(spark, sample_dir).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.page_texts(spark, sample_dir)) == to_multiset(expected)
