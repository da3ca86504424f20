"""Tests for wrapper induction and main text extraction. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from meancross.llm import extraction, queries
from meancross.llm.extraction import extract_main_text, infer_wrappers
from meancross.llm.wrappers import Page, Pattern
from tests.compare import assert_rows_equal, assert_frames_equal
from tests.llm import made_up
from tests.llm.made_up import generate_text
from tests.made_up import make_dataframe

PAGES_SCHEMA = "url string, html string, expected string"
MENU = '<ul><li><a href="/">Home</a><li><a href="/more">More</a></ul>'
LAYOUTS = {
    "landmarks": (
        "<header><h1>Our site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{story}"
        '<div class="share">Share {advert}</div></article><section id="comments">{comments}</section></main>'
        "<aside>{advert}</aside><form><label>Search {advert}</label></form><footer>{advert}</footer>"
    ),
    "classes": (
        '<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post-17"><h1>{title}</h1>'
        '<div class="body">{story}<div class="ad_slot">{advert}</div></div></div><div class="sidebar">{advert}</div>'
        '</div><div style="display: none">{advert}</div>'
    ),
    "nameless": (
        "<div>{menu}</div><div><p>{legal}</p></div><div><h2>{title}</h2>{story}<p>Thank you for reading.</p></div>"
        "<div>{comments}</div><div>{advert}</div>"
    ),
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{story}<td>{advert}<tr><td>{legal}</table>",
}


def site(layout: str, count: int):
    for i in range(count):
        title, paragraphs = generate_text(i, 4), [
            generate_text(100 * i + part, 30) for part in range(1, 2 + i % 4)
        ]
        comments = (
            f"<div><h4>Reader</h4><p>{generate_text(-7 * i - n, 25)}</p></div>"
            for n in range(i % 5)
        )
        page = LAYOUTS[layout].format(
            menu=MENU,
            title=title,
            story="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            advert=generate_text(900 + i, 8),
            comments="".join(comments),
            legal=generate_text(999, 300),
        )
        yield f"https://{layout}.test/{i}", page, " ".join([title, *paragraphs])


def induce_wrapper(*pages: str) -> str:
    wrapper, *others = (Page.parse(page).as_wrapper() for page in pages)
    for other in others:
        wrapper.absorb(other)
    return str(Pattern.from_json(wrapper.to_json()))


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<p>a</p>", "<p>b</p>"], "<p>#text</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#text</>)+</>"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"],
            "<h1>#text</>(<h2>#text</>)?<p>#text</>",
        ),
        (["<div></div>", "<div><p>a<p>b</div>"], "<div>(<p>#text</>)*</>"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>c<dd>d<dt>e<dd>f<dd>g</dl>"],
            "<dl>(<dt>#text</>(<dd>#text</>)+)+</>",
        ),
    ],
    ids=["slot", "repeated", "optional", "both", "nested group"],
)
def test_wrapper_generalises_mismatches_regardless_of_page_order(pages, expected):
    assert induce_wrapper(*pages) == induce_wrapper(*pages[::-1]) == expected


def test_removes_boilerplate_across_layouts(spark):
    pages_df = make_dataframe(
        spark,
        [page for layout in LAYOUTS for page in site(layout, 12)] * 2,
        PAGES_SCHEMA,
    )
    rows = (
        extract_main_text(made_up.with_conflicting_columns(pages_df))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == 96
    assert {row["url"]: row["text"] for row in rows} == {
        row["url"]: row["expected"] for row in rows
    }
    made_up.assert_conflicting_columns_preserved(rows)


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(5_000)]
    cases = {
        None: "",
        "": "",
        "just  text, 1 < 2": "just text, 1 < 2",
        "<nav>only furniture</nav>": "",
        "<P TITLE='a>b'>un<b>bro</b>ken<br>&amp;lt; &eacute;&#x41;\n\t x</i></div>": "unbroken &lt; éA x",
        '<title>t</title><script>a="</p>"</script><!-- <p>c</p> --><p>kept<style>p{}': "kept",
        "<div>" * 3_000 + "deep": "deep",
        "<p>cut <a href=" + "<a b='" * 20_000: "cut",
        "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs): " ".join(
            paragraphs
        ),
    }
    rows = [
        (url, *case)
        for i, case in enumerate(cases.items())
        for url in (None, f"http://host{i}/")
    ]
    rows += [("http://copies.test/", *next(site("landmarks", 1))[1:])] * 6
    result = extract_main_text(make_dataframe(spark, rows, PAGES_SCHEMA)).collect()
    assert len(result) == len(rows)
    assert [row.text for row in result] == [row.expected for row in result]


def test_pages_without_matching_wrapper_fall_back_to_per_page_extraction(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "MAX_WRAPPER_SIZE", 1)
    pages = [
        ("http://one.test/", *page[1:])
        for layout in ("landmarks", "classes")
        for page in site(layout, 4)
    ]
    result = extract_main_text(make_dataframe(spark, pages, PAGES_SCHEMA)).collect()
    assert [row.text for row in result] == [row.expected for row in result]


def test_extracts_articles_from_hosts_with_multiple_layouts(spark):
    layout_pairs = [
        ("landmarks", "classes"),
        ("classes", "landmarks"),
        ("landmarks", "nameless"),
        ("classes", "table"),
    ]
    pages = [
        (f"http://{common}-{rare}.test/", *page[1:])
        for common, rare in layout_pairs
        for page in (*site(common, 60), *site(rare, 6))
    ]
    result = extract_main_text(make_dataframe(spark, pages, PAGES_SCHEMA)).collect()
    assert len(result) == len(pages)
    assert [row.text for row in result] == [row.expected for row in result]


def test_unseen_layouts_fall_back_to_per_page_extraction(spark):
    seen, unseen = (
        [("http://one.test/", *page[1:]) for page in site(layout, 4)]
        for layout in ("landmarks", "classes")
    )
    result = extract_main_text(
        make_dataframe(spark, unseen, PAGES_SCHEMA),
        infer_wrappers(make_dataframe(spark, seen, PAGES_SCHEMA)),
    ).collect()
    assert [row.text for row in result] == [row.expected for row in result]


def test_removes_boilerplate_when_host_needs_multiple_wrappers(spark):
    rows = [(None, "<p>no host", "no host"), *site("table", 6)]
    for layout in range(60):
        css_class = f"x{chr(97 + layout // 26)}{chr(97 + layout % 26)}"
        legal_notice = generate_text(999, 300)
        padding = "".join(f"<x{tag_index}></x{tag_index}>" for tag_index in range(150))
        for page_index in range(3):
            article = generate_text(10 * layout + page_index, 30)
            page = f'<div class="{css_class}">{padding}<section><p>{legal_notice}</p></section><div><p>{article}</p></div></div>'
            rows.append(("http://varied.test/", page, article))
    pages_df = make_dataframe(spark, rows, PAGES_SCHEMA)
    result = extract_main_text(pages_df).collect()
    assert len(result) == len(rows)
    assert [row.text for row in result] == [row.expected for row in result]
    assert infer_wrappers(pages_df).filter("host = 'varied.test'").count() > 1


def test_wrappers_count_all_pages_regardless_of_partitioning(spark):
    pages_df = make_dataframe(spark, site("nameless", 60), PAGES_SCHEMA)
    wrappers = infer_wrappers(pages_df.repartition(7)).toArrow()
    assert_frames_equal(wrappers, infer_wrappers(pages_df.coalesce(1)))
    slot_stats = [
        node.evidence
        for node in Pattern.from_json(wrappers["wrapper"][0].as_py()).walk()
        if node.evidence
    ]
    assert max(stats.pages for stats in slot_stats) == 60


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()


def test_page_articles_query_returns_article_element_text(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_articles(spark, sample_dir), expected)
