"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintrail.llm.dom import parse_page
from chaintrail.llm.queries import html_extraction
from chaintrail.llm.style_tree import (
    StyleTreeOptions,
    build_style_tree,
    extract_main_text,
    parse_pages,
)
from chaintrail.sources.scratch import materialize
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_values

ARTICLE_TEXT = generate_text(0, 40)
# Maps the HTML of single-page sites to the expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &amp; simple &#233; &lt;p&gt;": "plain & simple é <p>",
    "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>x": "x",
    "<p>in<b>line</b>\n  text<br>next": "inline text next",
    "<p><i>open<li>item<table><td>a<td>b": "open item a b",
    "<![odd[ x ]]><p>kept</p></div></p><p hidden>no</p><p style='display: none'>no": "kept",
    "<div>" * 3_000 + "deep": "deep",
    f"<p>{generate_text(1, 250_000)}": generate_text(1, 250_000),
    f"<ul><li><a>Home</a><li><a>Shop</a></ul><div><p>{ARTICLE_TEXT} <a>link</a></div>": f"{ARTICLE_TEXT} link",
    f"<form><label>Name</label><article><p>{ARTICLE_TEXT}</article></form>": ARTICLE_TEXT,
    f"<div class='has-sidebar'><p>{ARTICLE_TEXT}</p><div id='sidebar'>More</div></div>": ARTICLE_TEXT,
    "<div class='sidebar-left'>Menu<article class='tag-social'><h1>T</h1><p>Text": "T Text",
    "<main><p>Text</p><article class='comment'><h1>First!</h1></article></main>": "Text",
    f"""<header>Site</header><div class="cookie-notice">Accept</div><div class="x">Teaser</div>
    <article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}<div class="ad">Buy</div><p>End
    <section id="comments"><article><p>{generate_text(2, 200)}</article></section></article>
    <aside>Related</aside><form>Search</form><footer>Legal""": f"Title {ARTICLE_TEXT} End",
}


def pages(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string, html string")
    return with_conflicting_columns(df.coalesce(2))


def unmarked_page(number, story):
    """Build a page whose boilerplate is detectable only by its repetition across the site."""
    return f"""<div><p>{generate_text(-1, 30)}</p><div>Hello {generate_text(number, 1)}</div></div>
        <div><p>{story}</p><p>All rights reserved</p></div>
        <table><tr><td>Page {number} of our fine site</td></tr></table>"""


def test_handles_single_page_sites_edge_cases_and_duplicates(spark):
    rows = [
        (n, f"http://site{n}.example/", source)
        for n, source in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [rows[2], (None, None, rows[-1][2]), (2, "http://[broken", rows[3][2])]
    expected = [
        {"page_id": n, "url": url, "text": SINGLE_PAGE_CASES[source]}
        for n, url, source in rows
    ]
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)


def test_entropy_removes_boilerplate_per_site_and_preserves_duplicate_page_content(
    spark, monkeypatch
):
    monkeypatch.setattr("chaintrail.llm.corpus.BROADCAST_ROWS", 0)
    article_ids = [min(n, 9) for n in range(200)]
    articles = [generate_text(100 + article_id, 60) for article_id in article_ids]
    sources = map(unmarked_page, article_ids, articles)
    rows = [
        (n, f"https://News.example:80/{n}", source) for n, source in enumerate(sources)
    ]
    rows += [
        (n, "http://other.example/", f"<div><p>{generate_text(-1, 30)}</p></div>")
        for n in (200, 201)
    ]
    result_df = extract_main_text(
        pages(spark, rows), StyleTreeOptions(furniture_weight=1.0)
    )
    expected = [f"{article} All rights reserved" for article in articles] + [
        generate_text(-1, 30)
    ] * 2
    assert collect_sorted_values(result_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_importance_combines_style_and_word_entropy(spark):
    sources = ["<p>all one", "<p>all two", "<h1>all half", "<h2>half all"]
    parsed_df = materialize(
        parse_pages(pages(spark, [(1, "http://a.example", s) for s in sources]))
    )
    (node,) = build_style_tree(parsed_df).collect()
    presentation = -(0.5 * math.log(0.5, 4) + 0.5 * math.log(0.25, 4))
    content = 1 - (4 * 1 + 2 * 0.5) / 8
    assert (node.pages, node.styles) == (4, 3)
    assert (node.presentation, node.content) == pytest.approx((presentation, content))
    assert node.importance == pytest.approx(
        (1 - 0.9**3) * presentation + 0.9**3 * content
    )


TAGS = "p div li td tr b a nav article main form table ul dd h1 br".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "<span class=ad>",
    "<p id>",
]


@given(st.lists(st.sampled_from([*MARKUP, "x", "y "])))
@settings(deadline=None, max_examples=500)
def test_parser_preserves_text_and_order_for_any_tag_nesting(parts):
    parsed_text = "".join(text for _, text in parse_page("".join(parts), "site").blocks)
    assert parsed_text.replace(" ", "") == "".join(
        part[0] for part in parts if part not in MARKUP
    )


@given(
    st.lists(
        st.sampled_from([*"<>![]-?&#;/='\" x\x00", "script", "CDATA", "9" * 5_000])
    )
)
@settings(deadline=None, max_examples=500)
def test_parser_does_not_raise_on_malformed_html(parts):
    parse_page("".join(parts), "site")
    parse_page(f"&#{''.join(parts)}", "site")


def test_query_extracts_exact_article_text(spark, medium_dir):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(medium_dir, "pages")
    }
    expected = sorted((page_id, text, len(text)) for page_id, text in texts.items())
    assert (
        collect_sorted_values(
            html_extraction(spark, medium_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
