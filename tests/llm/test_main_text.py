"""Tests for main text extraction from HTML, using synthetic pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordersift.llm import queries
from ordersift.llm.html_blocks import parse_page
from ordersift.llm.main_text import extract_main_text
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, read_sample_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

PROSE = "many words " * 30 + "end"
STORY = f"<h1>Title</h1><p>{PROSE}</p><p>Last.</p>"
STORY_TEXT = f"Title\n{PROSE}\nLast."
LINKS = "<a href=/>Home</a> | <a href=/a>About</a> | <a href=/c>Contact</a>"
LINK_LIST = (
    "<ul><li><a href=/1>one</a><li><a href=/2>two</a><li><a href=/3>three</a></ul>"
)

LAYOUTS = {
    "boxes with ids": (
        f"<div id=top>Site</div><div id=text>{STORY}</div><div id=bottom>Imprint</div>",
        STORY_TEXT,
    ),
    "nameless boxes": (
        f"<div>Site</div><div>{STORY}</div><div>Imprint</div>",
        STORY_TEXT,
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{STORY}<td>Weather: fair</table>",
        STORY_TEXT,
    ),
    "no boxes": (f"{LINK_LIST}{STORY}<p>{LINKS}", STORY_TEXT),
    "menu in the article": (
        f"<article><div>{LINKS}</div>{STORY}<div>{LINK_LIST}</div></article>",
        STORY_TEXT,
    ),
    "form around all": (
        f"<form><nav>Menu</nav><div class=text>{STORY}</div><button>Go</button></form>",
        STORY_TEXT,
    ),
    "wrapper": (
        f"<div class=sidebar-left><div class=sidebar><p>Side</div><div>{STORY}",
        STORY_TEXT,
    ),
    "article's state": (
        f"<article class=comments-open>{STORY}<div id=comments><p>Nice</div></article>",
        STORY_TEXT,
    ),
    "headline above": (
        f"<div><h1>Title</h1><div class=entry><p>{PROSE}<p>Last.</div></div>",
        STORY_TEXT,
    ),
    "site name above": (
        f"<h1>Site</h1><div class=entry><h2>Title</h2><p>{PROSE}<p>Last.</div>",
        STORY_TEXT,
    ),
    "boxes as paragraphs": (
        f"<div><div>Title</div><div>{PROSE}</div><div>Last.</div></div>",
        STORY_TEXT,
    ),
    "parts alike": (
        f"<div id=part1><h1>Title</h1><p>{PROSE}</div>Buy<div id=part2><p>Last.</div>",
        STORY_TEXT,
    ),
    "the article's own links": (
        f"<article>{STORY}{LINK_LIST}</article>",
        f"{STORY_TEXT}\none\ntwo\nthree",
    ),
    "unmarked comments": (
        f"<div class=a>{STORY}</div><div class=b>{f'<div><p>{PROSE}</div>' * 2}</div>",
        STORY_TEXT,
    ),
    "further names": (
        f"<article>{STORY}<p class=advertising>Buy<ol class=commentlist><li>Nice</article>",
        STORY_TEXT,
    ),
    "wordy notice": (
        f"<div class=cookies>{STORY}</div><article>Brief</article>",
        "Brief",
    ),
    "only a form": ("<form><h1>Log in</h1><p>Who are you?</p></form>", ""),
    "only comments": (f"<div id=comments><article><p>{PROSE}</article></div>", ""),
}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;&#233;&lt;p&gt; <br>d<P>e",
            ["a bc &é<p> d", "e"],
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><title>t</title>x<!-- <p>y -->z',
            ["xz"],
        ),
        ('<a title="a>b" href=/c>link</a> 1 < 2', ["link 1 < 2"]),
        ("<nav><ul><li>a<li>b</nav>c<form><p>d</form><aside>e</aside><footer>f", ["c"]),
        (
            "<header>site</header><article><header><h1>title</h1></header>text</article>",
            ["title", "text"],
        ),
        (
            '<p class="ad-slot">a<p>b<div id=cookieNotice>c</div><div class="has-sidebar shadow">d</div>',
            ["b", "d"],
        ),
        (
            '<p hidden>a</p><p style="display: none">b</p><div role="navigation">c</div></span>d',
            ["d"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ('<form><div class="content-sidebar">a<main>b</main>c</div></form>', ["b"]),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"], id="long numbers"
        ),
        ("kept<!-- never closed", ["kept"]),
    ],
)
def test_parse_page_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            '< > / = " p div td body script <!-- --> & x'.split()
            + [" ", "<p>", "</div>"]
        )
    )
)
def test_malformed_html_yields_nonempty_trimmed_blocks(fragments):
    assert all(
        block.text and block.text == block.text.strip()
        for block in parse_page("".join(fragments)).blocks
    )


def test_host_consensus_overrides_page_level_path_for_short_article(
    spark, at_any_scale
):
    def make_page(post_id: int, article: str, boilerplate: str) -> str:
        return f'<div class="post post-{post_id}"><h1>Title</h1><p>{article}</div><div class="more"><p>{boilerplate}</div>'

    long_text = "many words " * 50 + "end"
    rows = [
        (n, f"https://www.Site.example:8/{n}", make_page(n, long_text, "hi"))
        for n in range(5)
    ]
    rows += [
        (5, "http://site.example?x", make_page(5, "brief", long_text)),
        (6, "http://other.example", make_page(6, "brief", long_text)),
    ]
    expected = [
        (n, f"Title\n{long_text}", "body>div.post.post-#", True) for n in range(5)
    ]
    expected += [
        (5, "Title\nbrief", "body>div.post.post-#", True),
        (6, long_text, "body>div.more", False),
    ]
    assert_same_rows(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url").collect(),
        expected,
    )


def test_extracts_main_text_from_ambiguous_layouts(spark):
    pages = make_df(
        spark,
        [(0, name, markup) for name, (markup, _) in LAYOUTS.items()],
        PAGES_SCHEMA,
    )
    actual = dict(extract_main_text(pages).select("url", "text").collect())
    assert actual == {name: text for name, (_, text) in LAYOUTS.items()}


def test_handles_edge_case_pages(spark):
    cases = [
        (1, None, "<p>no address", "no address"),
        (1, None, "<p>no address", "no address"),
        (None, "//a.example", None, ""),
        (3, "not an address", "", ""),
        (4, "//a.example", "<nav>only a menu</nav>", ""),
        (5, "//a.example", "<div>" * 5_000 + "deep", "deep"),
        (6, "//a.example", "<p>long" * 50_000, "\n".join(["long"] * 50_000)),
    ]
    result = extract_main_text(
        make_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    ).select("page_id", "url", "text")
    assert_same_rows(
        result.collect(), [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The markup deliberately ends in an invalid UTF-8 byte.
    pages = spark.sql(
        "SELECT 1 AS page_id, '//a.example' AS url, string(X'3C703E61FF') AS html"
    )
    assert extract_main_text(pages).first().text == "a\ufffd"


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.html_main_text(spark, sample_dir)
        .drop("path", "by_consensus")
        .collect(),
        expected,
    )
