"""Tests for HTML main-text extraction. All inline pages and commenter names are synthetic."""

import html
import itertools
import re

import pyarrow.parquet as pq
import pytest

from fleetgauge.llm.html_text import extract_main_text, extract_page_text
from fleetgauge.llm.jobs import extract_articles, read
from tests.llm.support import generate_text, collect_sorted_rows

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in (1, 2, 3))
LINKS_HTML = (
    "<div>" + "".join(f"<a href='/{n}'>Section {n}</a> " for n in range(6)) + "</div>"
)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p><p>The end.</p>"
)
ARTICLE_TEXT = f"Title\n{FIRST}\nShort one.\n{SECOND}\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{OTHER}</div><footer>{OTHER}</footer>",
        f"<div>Welcome</div>{LINKS_HTML}<div>{ARTICLE_HTML}</div><div>All rights reserved</div>{LINKS_HTML}<div>Imprint</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<div class='cookie-notice'>{OTHER}</div><div>{ARTICLE_HTML}</div><div id='userComments'><p>{OTHER}</div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}{LINKS_HTML}<form><p>{OTHER}</form></main><aside>{OTHER}</aside>",
        f"<article>{ARTICLE_HTML}<article><p>{OTHER}</article></article><article><h2>Next</h2><p>Teaser</article>",
        f"<body class='has-sidebar'><form><div>{ARTICLE_HTML}</div></form><script>x = '<p>{OTHER}</p>'</script>",
        f"<div class='page with-sidebar'>{ARTICLE_HTML.replace('</p>', '')}<div hidden>{OTHER}</div></div>",
        f"<div class='menu-open'><div class='content-sidebar'>{ARTICLE_HTML}<div class='sidebar'>{OTHER}</div></div></div>",
        f"<article>{ARTICLE_HTML.replace('<p>Short', '<div class=ad>Buy</div><p>Short')}<!-- {OTHER} --></article>",
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize(
    "page",
    [
        f"{LINKS_HTML}<article class='post comments-open'>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article><div class=sidebar><p>{OTHER}</div></div>",
        f"<div class='content-sidebar-wrap'><div>{ARTICLE_HTML}</div><aside><h3>About</h3><p>{OTHER * 3}</aside></div>",
        f"<a href='#top'>Skip</a><form><div>{ARTICLE_HTML}</div><footer>{OTHER}</footer></form>",
        "".join(
            f"<div class='{name}'>"
            for name in ["nav", "ads", "sidebar", "widget", "promo"] * 9
        )
        + ARTICLE_HTML,
        f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
        f"<div>{ARTICLE_HTML}</div><div><div><b>Ann</b><p>{OTHER}</div><div><b>Bo, 3 May</b><p>{OTHER * 3}</div></div>",
        f"<main>{ARTICLE_HTML}<ol><li>Ann says:<p>{OTHER}<li>Bo wrote on Monday:<p>{OTHER}</ol></main>",
        f"<div>{ARTICLE_HTML}</div><div id=comments><h3>Opinions</h3>{f'<article><p>{OTHER}</article>' * 3}</div>",
    ],
)
def test_handles_misleading_class_names_and_unlabeled_comments(page, title):
    assert extract_page_text(page.replace("h1>", f"{title}>")) == ARTICLE_TEXT


def test_keeps_article_text_with_boilerplate_like_class_or_id():
    page = f"""
        <article><p>{FIRST}<p>Use the <span class="menu">File</span> entry<div><span class="ad">Buy</span></div>
        <div id="cookie-recipes"><p>{OTHER}</div><div class="social-icons">Follow us</div>
        <section id="social-impact"><h2>Social impact</h2><p>It is small.</section></article>
    """
    assert (
        extract_page_text(page)
        == f"{FIRST}\nUse the File entry\n{OTHER}\nSocial impact\nIt is small."
    )


@pytest.mark.parametrize(
    "sentence", ["Утром над рекой стоял густой туман.", "清晨的河面上笼罩着浓雾。"]
)
def test_falls_back_to_length_and_link_density_without_matching_stop_list(sentence):
    text = " ".join([sentence] * 6)
    page = f"<div>Hello</div>{LINKS_HTML}<div><p>{text}<p>{sentence}<p>{text}</div>{LINKS_HTML}<div>Imprint</div>"
    assert extract_page_text(page) == f"{text}\n{sentence}\n{text}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header><div class=cookies>{FIRST}</div><footer>{OTHER}</footer>"
        )
        == ""
    )


def test_two_pass_classification_for_every_sequence_of_unlabeled_blocks():
    """Each good, bad or short block has its own div. Short blocks are kept only between two good blocks."""
    texts = {"G": FIRST, "B": "<a href='/'>Home</a>", "s": "Short one."}
    for kinds in map("".join, itertools.product(texts, repeat=6)):
        page = "".join(f"<div><p>{texts[kind]}</div>" for kind in kinds)
        expected_kinds = "".join(re.findall("G(?:s*G)*", kinds))
        assert extract_page_text(page) == "\n".join(
            texts[kind] for kind in expected_kinds
        )


def test_short_blocks_inherit_class_from_nearest_classified_neighbours():
    page = f"{LINKS_HTML}<div><p>Lost</div>{LINKS_HTML}<div><p>{FIRST}</div><div><p>Kept</div><div><p>{SECOND}</div>{LINKS_HTML}"
    assert extract_page_text(page) == f"{FIRST}\nKept\n{SECOND}"


def test_drops_long_block_without_stop_words():
    assert (
        extract_page_text(
            f"<div><p>{'keyword cheap offer ' * 30}</div>{LINKS_HTML}<div><p>{FIRST}</div>"
        )
        == FIRST
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> A&amp;B &lt;b&gt;\n\t caf&eacute;&#x1F600; <b>un</b>broken<br>line<br> <br>next </article>"
    assert extract_page_text(page) == "A&B <b> café😀 unbroken line\nnext"


def test_handles_deeply_nested_and_malformed_markup():
    assert (
        extract_page_text(
            "<div><b>" * 30_000 + "</i>" * 30_000 + f"<p>{FIRST}<![oops]><a href='"
        )
        == FIRST
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{FIRST}</p>" * 3000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", LINKS_HTML),
        (3, "u", long_page),
    ]
    pages = spark.createDataFrame(
        [(*row, "x") for row in rows],
        "page_id LONG, url STRING, html STRING, text STRING",
    )
    lengths = collect_sorted_rows(extract_main_text(pages), "page_id", "n_chars")
    assert lengths == [
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 3000 * (len(FIRST) + 1) - 1),
        (None, 0),
    ]


def article(page: str) -> str:
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_job_extracts_exact_article_text(spark, small_data):
    pages = collect_sorted_rows(
        read(spark, small_data, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(extract_articles(spark, small_data), "*") == expected


@pytest.mark.parametrize("article_tag", ["", r"<\1div>"])
def test_extracts_articles_without_semantic_tags_or_class_names(
    large_data, article_tag
):
    for page in pq.read_table(f"{large_data}/pages.parquet")["html"].to_pylist():
        stripped_page = re.sub(
            r"<(/?)(?:nav|footer)>", r"<\1div>", re.sub(' class="[^"]*"', "", page)
        )
        assert extract_page_text(
            re.sub("<(/?)article>", article_tag, stripped_page)
        ) == article(page)
