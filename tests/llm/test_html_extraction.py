"""Tests for main text extraction. All pages and sites are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.html_extraction import extract_main_text
from airshed.llm.html_page import Page
from airshed.llm.main_text import extract_article_blocks
from airshed.session import create_local_dataframe
from tests.llm.corpus import (
    assert_rows_equal,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

ARTICLE_TEXT = "The story itself, told at some length."

PAGES = {
    "inline markup and references": (
        "<p> un<b>believ</b>able\n &amp;&#x20AC;&nbsp;&lt;p&gt; 1 < 2<br>next<p>last",
        ["unbelievable &€ <p> 1 < 2", "next", "last"],
    ),
    "what is never shown": (
        """<title>t</title><SCRIPT>var a = "</p><p>x";</script ><style>p{}</style><!-- <p>x -->
        <p title="a > b">shown<span hidden>x</span><span style="display: none">x</span><!-- open""",
        ["shown"],
    ),
    "semantic furniture": (
        f"""<header><h1>Site</h1></header><nav>x</nav><main><article><header><h1>Title</h1></header>
        <p>{ARTICLE_TEXT}<aside>x</aside><form><label>x</form><footer>x</footer></article>
        <section id="comments"><article>{ARTICLE_TEXT * 9}</article></section></main>""",
        ["Title", ARTICLE_TEXT],
    ),
    "named furniture": (
        f"""<div class="site-header">x</div><div class="page has-sidebar"><div class=cookieNotice>x
        </div><div class="post-header"><h1>Title</h1></div><p>{ARTICLE_TEXT}</p><p class="ad top">x</p>
        <p class="download">Here.</p><div role="navigation">x</div></div>""",
        ["Title", ARTICLE_TEXT, "Here."],
    ),
    "unmarked menu and margin": (
        f"""<div><a href=a>Home</a> | <a href=b>About</a></div>
        <div><p>{ARTICLE_TEXT}</p><p>See <a href=c>this</a> as well.</p></div><div>Margin</div>""",
        [ARTICLE_TEXT, "See this as well."],
    ),
    "unmarked comments that outweigh a story in two parts": (
        f"""<div><h1>Title</h1><div class=k1><p>{ARTICLE_TEXT}</div><div class=k1><p>The end.</div>
        <div>{f"<div class=k2><p>A reader<p>{ARTICLE_TEXT * 2}</div>" * 5}</div></div>""",
        ["Title", ARTICLE_TEXT, "The end."],
    ),
    "box inside a story": (
        f"<div><h1>Title</h1><p>{ARTICLE_TEXT}<div><p>{ARTICLE_TEXT}</div><p>The end.</div><div>Margin</div>",
        ["Title", ARTICLE_TEXT, ARTICLE_TEXT, "The end."],
    ),
    "form around the whole page": (
        f"<form><h1>Title</h1><p>{ARTICLE_TEXT}</form>",
        ["Title", ARTICLE_TEXT],
    ),
    "implied ends": (
        "<article><ul><li class=share>x<li>a<ul><li>b</ul>c</ul><table><tr><td>d<td>e</table></i>",
        ["a", "b", "c", "d", "e"],
    ),
    "absurd reference": ("&#" + "9" * 5000 + ";", ["�"]),
    "deep nesting": ("<div>" * 20_000 + "deep", ["deep"]),
    "unclosed tags": ("text" + '<a b="' * 20_000, ["text"]),
    "nothing": ("", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_blocks_from_single_page(name):
    page_html, expected_blocks = PAGES[name]
    assert extract_article_blocks(Page(page_html), (), ())[0] == expected_blocks


def story(number: int) -> str:
    return " ".join(generate_prose(number, 30).split())


SECTIONS = {
    "no attributes": "<div><p>{text}</p></div>",
    "differing ids": "<div class=sec id=s{n}><p>{text}</p></div>",
    "differing classes": "<div class=k{n}><p>{text}</p></div>",
    "wrapped": "<section><div><div id=s{n}><p>{text}</p></div></div></section>",
    "no paragraphs": "<div>{text}</div>",
}


@pytest.mark.parametrize("name", SECTIONS)
@pytest.mark.parametrize("parent", ["main", "div", "body"])
@pytest.mark.parametrize("title", ["Title", ""])
def test_extracts_full_article_from_sibling_containers(name, parent, title):
    texts = ["A short start.", *map(story, range(10)), "The end."]
    sections_html = "".join(
        SECTIONS[name].format(n=n, text=text) for n, text in enumerate(texts)
    )
    page = Page(
        f"<{parent}><h1>{title}</h1>{sections_html}<div class=ad><p>x</div></{parent}>"
    )
    assert extract_article_blocks(page, (), ())[0] == (
        [title, *texts] if title else texts
    )


ARTICLE_DIV = f"<div><p>{ARTICLE_TEXT}</div>"
COMMENTS = "".join(
    f"<div id=c{n}><p>Reader {n}<p>{ARTICLE_TEXT}</div>" for n in range(3)
)

MULTI_BLOCK_ARTICLES = {
    "title in the first box": (
        f"<div><h1>Title</h1><p>{ARTICLE_TEXT * 2}</div><div><p>The end.</div>",
        ["Title", ARTICLE_TEXT * 2, "The end."],
    ),
    "title and lead in a wrapper": (
        f"<div><h1>Title</h1>{ARTICLE_DIV}</div>{ARTICLE_DIV}<div><p>End.</div>",
        ["Title", ARTICLE_TEXT, ARTICLE_TEXT, "End."],
    ),
    "a title in each box": (
        f"<div><h1>One</h1>{ARTICLE_DIV}</div><div><h1>Part two</h1>{ARTICLE_DIV}</div>",
        ["One", ARTICLE_TEXT, "Part two", ARTICLE_TEXT],
    ),
    "short last section": (
        f"<section><h1>Title</h1>{ARTICLE_DIV}</section><section><div><p>End.</div></section>",
        ["Title", ARTICLE_TEXT, "End."],
    ),
    "last box without a paragraph": (
        f"<div><h1>Title</h1>{ARTICLE_DIV}<div>The end.</div></div><div><p>Margin</div>",
        ["Title", ARTICLE_TEXT, "The end."],
    ),
    "comments after the boxes": (
        f"<main><h1>Title</h1>{ARTICLE_DIV * 2}<div><h2>Opinions</h2>{COMMENTS}</div></main>{ARTICLE_DIV}",
        ["Title", ARTICLE_TEXT, ARTICLE_TEXT],
    ),
    "sections with headings are no comments": (
        f"<h1>Title</h1>{ARTICLE_DIV}<div>{f'<div><h2>Part</h2><p>{ARTICLE_TEXT}</div>' * 2}</div>",
        ["Title", ARTICLE_TEXT, "Part", ARTICLE_TEXT, "Part", ARTICLE_TEXT],
    ),
    "an interview amid the story is no comments": (
        f"<h1>Title</h1>{ARTICLE_DIV}<div>{f'<div><p>Guest<p>{ARTICLE_TEXT}</div>' * 2}</div>{ARTICLE_DIV}",
        [
            "Title",
            ARTICLE_TEXT,
            "Guest",
            ARTICLE_TEXT,
            "Guest",
            ARTICLE_TEXT,
            ARTICLE_TEXT,
        ],
    ),
    "an interview that ends a section": (
        f"<div><h1>Title</h1>{ARTICLE_DIV}<div>{f'<div><p>Guest<p>{ARTICLE_TEXT}</div>' * 2}</div></div>{ARTICLE_DIV}",
        [
            "Title",
            ARTICLE_TEXT,
            "Guest",
            ARTICLE_TEXT,
            "Guest",
            ARTICLE_TEXT,
            ARTICLE_TEXT,
        ],
    ),
}


@pytest.mark.parametrize("name", MULTI_BLOCK_ARTICLES)
def test_detects_multi_block_article_boundaries(name):
    page_html, expected_blocks = MULTI_BLOCK_ARTICLES[name]
    assert extract_article_blocks(Page(page_html), (), ())[0] == expected_blocks


def build_site_page(number: int, *paragraphs: str) -> str:
    """Build a page whose template text is detectable only because it repeats across pages."""
    body = "".join(f"<p>{text}</p>" for text in (*paragraphs, "Thanks for  reading."))
    return f'<div><p class="c{number}">{story(1000)}</p>{body}<p>{story(1001) * 5}</p></div>'


def create_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0, "pages_per_salt": 3}]
)
def test_template_removal_is_scoped_to_host(spark, as_if_large, limits):
    quote = "A line that some stories share."
    articles = [[story(n), *[quote] * (n < 5)] for n in range(12)]
    rows = [
        (n, f"https://User@A.example:8{n}/{n}", build_site_page(n, *articles[n]))
        for n in range(12)
    ]
    rows += [
        (20 + n, f"http://b.example/{n}", build_site_page(n, story(0)))
        for n in range(6)
    ]
    rows += [(30 + n, None, build_site_page(n, story(n))) for n in range(6)]
    result_df = extract_main_text(create_pages_df(spark, rows), **limits)

    def build_full_text(number: int) -> str:
        return "\n".join(
            [story(1000), story(number), "Thanks for reading.", story(1001) * 5]
        )

    expected = [(n, "\n".join(articles[n]), True) for n in range(12)]
    expected += [(20 + n, build_full_text(0), False) for n in range(6)]
    expected += [(30 + n, build_full_text(n), False) for n in range(6)]
    assert_rows_equal(
        result_df.selectExpr("page_id", "text", "template_chars > 0"), expected
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(result_df)) == bool(limits)


LAYOUTS = {
    "around the story": "<div><p>{notice}</p><p>{start}</p><p>{end}</p><p>{footer}</p></div>",
    "amid the story": "<div><p>{start}</p><p>{notice}</p><p>{end}</p></div>",
    "in a fuller box": "<div><p>{notice}<p>{footer}</div><div><p>{start}<p>{end}</div>",
}


@pytest.mark.parametrize("sizes", [(6, 6), (970, 20, 10)])
def test_removes_multiple_templates_per_host(spark, sizes):
    sections = [section for section, size in enumerate(sizes) for _ in range(size)]
    rows, expected = [], []
    for host, layout in enumerate(LAYOUTS.values()):
        for n, section in enumerate(sections):
            start = f"{ARTICLE_TEXT} Number {n}."
            end = f"The end of story {n}."
            notice = story(section)
            footer = f"The small print of section {section}."
            page_html = layout.format(
                start=start, end=end, notice=notice, footer=footer
            )
            rows.append((n, f"http://{host}.example", page_html))
            expected.append(
                (
                    n,
                    f"{start}\n{end}",
                    len(notice) + len(footer) * (footer in page_html),
                )
            )
    result_df = extract_main_text(create_pages_df(spark, rows))
    assert_rows_equal(result_df.select("page_id", "text", "template_chars"), expected)


def test_removes_low_frequency_template_but_keeps_quotes_and_revisions(spark):
    articles = [[f"Title {n}", story(n)] for n in range(20)]
    articles += [
        [f"Title {n}", story(n), "A quote.", "More.", f"Bye {n}."]
        for n in range(20, 24)
    ]
    articles += [["One title", ARTICLE_TEXT, f"Update {n}."] for n in range(4)]
    rows = []
    for n, (title, *paragraphs) in enumerate(articles):
        page_blocks = (
            ["A notice.", *paragraphs, "Thanks.", "Small print."]
            if n < 4
            else paragraphs
        )
        rows.append(
            (
                n,
                "http://a.example",
                f"<div><h1>{title}</h1><p>{'<p>'.join(page_blocks)}</div>",
            )
        )
    result_df = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(n, "\n".join(blocks)) for n, blocks in enumerate(articles)]
    )


def test_repeated_table_values_are_not_treated_as_template(spark):
    rows, expected = [], []
    for n in range(20):
        value = ("Yes", "No")[n % 2]
        table = f"<table><tr><td>{n}<tr><td>{value}</table>"
        rows.append(
            (n, "http://a.example", f"<div><p>{story(n)}{table}<p>Notice {n % 2}</div>")
        )
        expected.append((n, f"{story(n)}\n{n}\n{value}"))
    assert_rows_equal(
        extract_main_text(create_pages_df(spark, rows)).select("page_id", "text"),
        expected,
    )


def test_article_revisions_are_not_treated_as_template(spark):
    bodies = [
        f"<h1>Title</h1><p>{ARTICLE_TEXT}<p>Update {revision}" for revision in range(6)
    ]
    rows = [
        (n, "http://a.example", f"<article>{body}</article>")
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(create_pages_df(spark, rows)).select("text")
    assert_rows_equal(
        result_df,
        [(f"Title\n{ARTICLE_TEXT}\nUpdate {revision}",) for revision in range(6)],
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    result_df = queries.main_texts(spark, sample_dir).drop("template_chars")
    assert_rows_equal(result_df, [(*row, len(row[2])) for row in expected])


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>{n} 😀" for n in range(30_000))
    rows = [
        (1, "", None),
        (1, "", None),
        (None, "::", "<p>a"),
        (2, "http://a.example", long_page),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows)), block_separator="<p>"
    )
    expected = [
        (1, "", 0),
        (1, "", 0),
        (None, "a", 1),
        (2, long_page[3:], len(long_page) - 3),
    ]
    assert_rows_equal(result_df.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
