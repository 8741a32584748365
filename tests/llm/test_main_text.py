"""Tests for main-text extraction on synthetic and sample HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfolio.functions.frames import create_small_frame
from tallyfolio.llm.main_text import extract_main_text, parse_main_text
from tallyfolio.llm.queries import page_texts
from tallyfolio.sources.readers import table_path
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import get_query_plan, collect_sorted_rows

ONE, TWO, RANT = (
    ", ".join(generate_text(seed, 12) for seed in seeds)
    for seeds in (range(4), range(9, 12), range(20, 50))
)
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 12)}, and more</a>' for n in range(30)
)

PAGES = {
    "furniture around and inside an article": (
        f"""<title>Site</title><header><p>{RANT}</header><nav>{LINKS}</nav><div id="cookieBar">{RANT}</div>
        <main><article><h1>Title</h1><p>{ONE}<div class="ad-slot">Buy</div><script>var s = "</p>";</script><p>{TWO}
        <form><label>Mail</label></form><section class="comments"><p>{RANT}</section></article></main>
        <aside><p>{RANT}</aside><footer>{RANT}</footer>""",
        f"Title {ONE} {TWO}",
    ),
    "no hints but link density": (
        f"<div><ul>{LINKS}</ul></div><div><p>{ONE}</p><p>{TWO}</p></div><div>Imprint</div>",
        f"{ONE} {TWO}",
    ),
    "an article in sibling containers": (
        f'<div><h2>Title</h2><div><p>{ONE}</div><div><a href="/">Next</a></div><div><p>{TWO}</div><p>End.</div>',
        f"Title {ONE} {TWO} End.",
    ),
    "lists, tables, quotations and links within the article": (
        f"""<article><header><h1>Title</h1><span>Share this</span></header><div><p>{ONE}</p></div><ul><li>a<li>b</ul>
        <table><tr><td>c<td>d<tr><td>e</table><blockquote>f</blockquote><p><a href="/">g</a></p></article>""",
        f"Title {ONE} a b c d e f g",
    ),
    "a short article beside a long advert": (
        f'<div class="ad">{RANT}</div><article><p>Brief.</article>',
        "Brief.",
    ),
    "a wrapper named after its sidebar": (
        f'<form><div class="has-sidebar"><article><p>{ONE}</article><div class="sidebar">{RANT}</div></div></form>',
        ONE,
    ),
    "class names in place of tags": (
        f"""<div class="layout sidebar-left"><div class="post"><div class="entry-header"><h1>Title</h1>By me</div>
        <div class="entry-content"><p>{ONE}<p>{TWO}</div><ol class="comment-list"><li><div class="content">{RANT}</ol>
        </div><div id="sidebar"><p>{RANT}</div></div>""",
        f"Title {ONE} {TWO}",
    ),
    "references, white space and inline markup": (
        "<p> a&nbsp;&amp;\n\tb<br>c<b>d<i>e</b>f</i> &#233;&lt;p&gt;<!-- <p>no</p> --><span hidden>no</span>",
        "a & b cdef é<p>",
    ),
    "broken markup": (
        f"</div><![odd]><article><p><b>{ONE}<p>{TWO}</span><p",
        f"{ONE} {TWO}",
    ),
    "deep nesting": ("<div><b>" * 20_000 + ONE, ONE),
    "bare text": ("just text", "just text"),
    "a tie": (
        "<div><article>first</article>a</div><div><article>other</article>b</div>",
        "first",
    ),
    "only furniture": (f"<nav>{LINKS}</nav><style>p {{}}</style>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(name):
    page, expected = PAGES[name]
    assert parse_main_text(page) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/&#![]-?"= x;',
                "<p>",
                "</p>",
                "<a href>",
                "<div>",
                "</div>",
                "<li>",
                "<svg>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = parse_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_null_long_and_duplicate_pages_each_produce_one_row(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{long_text}"),
        (4, "u", "<p>&#" + "9" * 5000),
        (2, "u", ""),
    ]
    pages_df = with_conflicting_columns(
        create_small_frame(spark, rows, "page_id long, url string, html string")
    )
    texts_df = extract_main_text(pages_df.withColumn("text", pages_df["url"]))
    assert collect_sorted_rows(texts_df) == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", long_text),
        (4, "u", "\ufffd"),
    ]
    assert "Exchange" not in get_query_plan(texts_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    data_dir, expected = sample_dir("sf0.1"), []
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_dir)) == sorted(expected)
