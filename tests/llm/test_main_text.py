import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacklewise.llm.main_text import (
    Template,
    extract_article_text,
    infer_templates,
    extract_main_text,
)
from tacklewise.llm.markup import tokenise
from tacklewise.llm.queries import main_text_extraction
from tacklewise.llm.templates import align_classes
from tests.llm.made_up import collect_by_id, generate_text, read_stored_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <article> </article> <nav> <h1> <a\thref> <svg> <!-- < & x"


def extract_texts_by_id(spark, rows) -> dict[int, str]:
    pages_df = table(spark, rows, PAGES_SCHEMA)
    return collect_by_id(
        extract_main_text(pages_df, infer_templates(pages_df)).select("page_id", "text")
    )


def make_non_semantic_page(key: int) -> tuple[str, str]:
    """Return (HTML, article text) for a synthetic page with reader comments and no semantic markup."""
    headline, *paragraphs = [
        generate_text(100 * key + n, 4 + 15 * bool(n)) for n in range(3 + key % 3)
    ]
    first, *others = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    comments = [
        generate_text(-100 * key - n, 150 if key == 5 else 12)
        for n in range(1, 1 + key % 4)
    ]
    html = f"""
        <div class=k1><a href=/>Home</a> <a href=/{key}>{generate_text(key, 2)}</a></div>
        <div class=k2>We store small files on your device. {generate_text(0, 200)}</div>
        <div class=k3><h1>{headline}</h1><div class=k4>
            {first}<p>Sign up for our letter!</p>{"".join(others)}
            {"".join(f"<div class=k5><p>{text}</p><div>Answer</div></div>" for text in comments)}
        </div></div>
        <div class=k6><p>{generate_text(key + 5000, 120 if key == 7 else 10)}</p></div>
        <div class=k7>All rights reserved.</div>"""
    return html, "\n".join([headline, *paragraphs])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<p>a<b>b</b>\n c&nbsp;&#233;&lt;p&gt;<p>next<br>line",
            "ab c é<p>\nnext\nline",
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><P title="a>b">yes<style>p{}</style>',
            "yes",
        ),
        pytest.param(
            f"<iframe src=x />a &#{'9' * 5000}; b", "a \ufffd b", id="overlong"
        ),
        ("<nav>menu</nav><article></article><div id=x>a long teaser</div>", ""),
        (
            "<header><h1>Site</h1></header><article><h1>Title</h1><ul><li>one<li>two</ul>"
            "<div class='inline-ad'>buy</div><p>end<span hidden>x</span><button>like</button>."
            "<section id=comments><p>a far longer comment</p></section></article><aside>more",
            "Title\none\ntwo\nend.",
        ),
        (
            "<form><div class='layout sidebar-left'><main><h1>Title</h1><p>Body</p></main></div>"
            "<label>Name</label></form>",
            "Title\nBody",
        ),
        (
            "<div id=a><section><h2>One</h2><p>first</section><section><h2>Two</h2><p>second"
            "</section><ul><li><a href=/n>next</a></ul></div><div id=b>other</div>",
            "One\nfirst\nTwo\nsecond",
        ),
        (
            "<article><header><h1>Title</h1>By me</header><p>Body</article>",
            "Title\nBody",
        ),
        ("<table><tr><td><a href=/>Home</a><td><p>one<p>two<td>x</table>", "one\ntwo"),
    ],
)
def test_falls_back_to_markup_without_template(html, text):
    assert extract_article_text(tokenise(html), Template()) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split(" ")), max_size=30).map("".join))
@settings(deadline=None, max_examples=300)
def test_malformed_html_aligns_and_yields_trimmed_lines(html):
    tokens = tokenise(html)
    align_classes(tokens, {token.key: token.key % 3 for token in tokens})
    text = extract_article_text(tokens, Template())
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_interleaved_or_out_of_order_classes_are_invalid():
    tokens = tokenise("<ul><li>a</li><li>b</li></ul><h1></h1><h2></h2>")
    ul, li, _, li_end, *_, ul_end, h1, h1_end, h2, h2_end = [
        token.key for token in tokens
    ]
    nested = align_classes(tokens, {ul: 1, ul_end: 1, li: 2, li_end: 2})
    assert [(c.is_valid, c.parent, c.occurrences) for c in nested.values()] == [
        (True, None, 1),
        (True, 1, 2),
    ]
    assert not align_classes(tokens, {h1: 1, h2: 1, h1_end: 2, h2_end: 2})[2].is_valid
    assert not align_classes(tokens, {ul: 1, li: 1})[1].is_valid


def test_template_removes_boilerplate_without_semantic_markup(spark, no_broadcasts):
    pages = {page_id: make_non_semantic_page(page_id) for page_id in range(1, 21)}
    rows = [
        (page_id, f"HTTPS://news.example.org:80/{page_id}", html)
        for page_id, (html, _) in pages.items()
    ]
    assert extract_texts_by_id(spark, rows) == {
        page_id: text for page_id, (_, text) in pages.items()
    }
    assert extract_article_text(tokenise(pages[1][0]), Template()) != pages[1][1]


def test_extracts_articles_from_edge_case_and_duplicate_pages(spark):
    duplicate_html = (
        "<div>Seen {} times</div><article><h1>Same</h1><p>story</p></article>"
    )
    rows = [
        (page_id, "http://copies.example.org/", duplicate_html.format(page_id))
        for page_id in range(10, 20)
    ]
    rows += [
        (1, None, "<p>no address"),
        (2, "no host", None),
        (3, "http://a.example.org", "<div>" * 5000 + "deep"),
        (4, "http://a.example.org", "<p>line</p>" * 50_000),
        (5, "http://b.example.org", "<p>twice"),
        (5, "http://b.example.org", "<p>twice"),
        (None, "http://b.example.org", "<p>no id"),
    ]
    edge_case_texts = {
        1: "no address",
        2: "",
        3: "deep",
        4: "\n".join(["line"] * 50_000),
        5: "twice",
    }
    assert extract_texts_by_id(spark, rows) == edge_case_texts | dict.fromkeys(
        range(10, 20), "Same\nstory"
    )


def test_empty_input_returns_no_articles(spark):
    assert extract_texts_by_id(spark, []) == {}


def test_sample_extraction_matches_article_element_text(spark, sample_dir):
    expected = {}
    for page_id, url, html in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected[page_id] = (url, text, len(text))
    assert collect_by_id(main_text_extraction(spark, sample_dir)) == expected
