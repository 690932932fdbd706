"""Tests for main text extraction from synthetic HTML pages."""

import pytest

from heartwood.llm.extraction import extract_main_text
from heartwood.llm.markup import Page
from heartwood.llm.slots import EquivalenceClass, extract_article_text, valid_classes
from heartwood.operators.tables import literal_table
from tests.llm.corpus import generate_text, with_conflicting_columns


def generate_line(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        (
            "1 < 2 &amp;amp; &lt;p&gt; &#x1F33F;&nbsp; <b>bo</b>ld",
            "1 < 2 &amp; <p> 🌿 bold",
        ),
        (
            "<P>one\n two<p>three<br>four<ul><li>five<li><a href=x>six</a>!</ul>",
            "one two\nthree\nfour\nfive\nsix!",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p title='a>b'>z<style>p{}",
            "z",
        ),
        (
            "<p>text<button>Click</button><span hidden><span>a</span>b</span>.</div></p><form>Search</form>",
            "text.",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><p>Body</p><footer>Legal</footer>",
            "Body",
        ),
        (
            "<header><h1>Site</h1></header><div class='page has-sidebar'><article><header><h1>Title</h1><p>By me"
            "</header><p>The first paragraph</p><div class=ad-box>Buy</div><aside>See</aside><p>The second</p>"
            "<section id=comments><article>Nice</article></section></article><div>Beside</div></div>",
            "Title\nThe first paragraph\nThe second",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span></section>" * 20_000,
            "deep",
            id="deeply nested",
        ),
        pytest.param(
            "<p>word " * 50_000 + "<a b='", "\n".join(["word"] * 50_000), id="very long"
        ),
    ],
)
def test_extracts_text_without_template(html, expected):
    assert extract_article_text(Page(html), []) == expected


def test_equivalence_classes_must_be_ordered_and_nested():
    outer, inner, overlapping, out_of_order = (
        EquivalenceClass(tokens, n_pages, {})
        for tokens, n_pages in [([1, 2, 3], 9), ([4, 5], 8), ([6, 7], 3), ([8, 9], 5)]
    )
    assert valid_classes(
        [1, 4, 0, 5, 4, 5, 6, 2, 7, 9, 8, 3], [overlapping, out_of_order, outer, inner]
    ) == [outer, inner]


def make_non_semantic_page(page_no: int) -> tuple[str, str]:
    """Return HTML with no semantic tags or classes, and its main text. Page 3 has more comment than article text."""
    n_words, n_comment_words = (5, 60) if page_no == 3 else (30, 8)
    blocks = [
        f"Story {page_no}",
        *(generate_line(100 * page_no + i, n_words) for i in range(2 + page_no % 3)),
    ]
    blocks += ["A quotation that many of these stories share."] * (page_no % 2)
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    html = (
        f"<div class=a>{generate_line(1, 200)}</div><div class=b><div class=c><h1>{blocks[0]}</h1>{paragraphs}"
        f"<div class=d>Tell your friends</div></div><div class=e>{generate_line(7000 + page_no, n_comment_words)}</div>"
        "</div><div class=f>All rights reserved</div>"
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize("is_large", [False, True])
def test_templates_remove_non_semantic_boilerplate_and_preserve_duplicate_pages(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    shared = [generate_line(seed, 20) for seed in range(3)]
    rows = [
        (f"https://Plain.example/{page_no}", *make_non_semantic_page(page_no))
        for page_no in range(12)
    ]
    rows += [
        (
            "http://copies.example/",
            "<h1>Same</h1><p>on every page",
            "Same\non every page",
        )
    ] * 9
    rows += [
        (
            "http://near.example/",
            "<p>".join(["", *shared, suffix]),
            "\n".join([*shared, suffix]),
        )
        for suffix in "abcdefghi"
    ]
    rows += [(None, "<p>no host", "no host")] * 3 + [
        ("https://plain.example/", None, ""),
        ("nowhere", "", ""),
    ]
    pages_df = literal_table(spark, rows, "url string, html string, expected string")
    result_rows = extract_main_text(
        with_conflicting_columns(pages_df, "text", "_site", "site")
    ).collect()
    assert len(result_rows) == len(rows)
    assert [row.text for row in result_rows] == [row.expected for row in result_rows]
    assert extract_article_text(Page(rows[0][1]), []) != rows[0][2]


def test_distinguishes_layout_cells_with_identical_tags(spark):
    def make_page(page_no: int) -> tuple[str, str, str]:
        blocks = [
            f"Story {page_no}",
            generate_line(page_no, 40),
            generate_line(50 + page_no, 30),
        ]
        cells = [
            "<a href=/>Home</a>",
            "<h1>{}</h1><p>{}<p>{}".format(*blocks),
            f"<p>{generate_line(100 + page_no, 60)}",
        ]
        html = f"<table><tr><td>{'<td>'.join(cells)}</table><p>Printed at {page_no}"
        return "http://tables.example/", html, "\n".join(blocks)

    pages_df = literal_table(
        spark, map(make_page, range(5)), "url string, html string, expected string"
    )
    assert extract_main_text(pages_df).filter("text = expected").count() == 5


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(literal_table(spark, [], "url string, html string")).collect()
        == []
    )
