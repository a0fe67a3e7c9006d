"""Test article extraction on synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import pytest

from moodtide.llm import queries
from moodtide.llm.html_blocks import FEATURES, extract_block_features
from moodtide.llm.html_extraction import (
    ArticleExtractor,
    load_example_pages,
    extract_labelled_blocks,
)
from tests.helpers import collect_column, collect_rows
from tests.llm.corpus import bag, generate_text

LONG = generate_text(1, 45)
OTHER = generate_text(2, 30)
CHATTER = generate_text(3, 35)
STORY = f"<h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{OTHER}</p>"
TEXT = f"Title\n{LONG}\nShort.\n{OTHER}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
# Maps each page's HTML to its expected article text.
PAGES = {
    f"<header>{CHATTER}</header><nav>{MENU}</nav><main>{STORY}</main><footer>{CHATTER}</footer>": TEXT,
    f"<article>{STORY}<aside>{CHATTER}</aside><form><p>{CHATTER}</form></article><p>{CHATTER}": TEXT,
    f'<article>{STORY}</article><div id="userComments">{f"<article><p>{CHATTER}</article>" * 9}</div>': TEXT,
    f'<div class="layout-sidebar"><div class="entry-content">{STORY}</div><div class="col">{CHATTER}</div></div>': TEXT,
    f"<div>{MENU}</div><div>{STORY}</div><div><p>Follow us</p></div><div>Small print</div>": TEXT,
    f"<table><tr><td>{MENU}<td>{STORY}<td>Buy now</table>": TEXT,
    f"<article><header><h1>Title</h1><p>By somebody</header><p>{LONG}</article>": f"Title\n{LONG}",
    '<article><p class="ad">Buy<p>Kept<p hidden>Not shown<p style="display: none">Nor this</article>': "Kept",
    "<article><p> a &amp;&#32;b\n\t&lt;i&gt;&nbsp;c<b>d</b> &#x1F600;<br>e<br><br>f": "a & b <i>\xa0cd 😀 e\nf",
    '<article><p>one<script>"</p>"</script> two<!-- <p>no</p> --><style>p {}</style><svg/> three': "one two three",
    f'<article><p>{OTHER} <a href="/x">with a link</a></div></b></article><': f"{OTHER} with a link",
    "<article>" + "<div>" * 5000 + "deep": "deep",
    "<article>" + f"<p>{LONG}" * 5000: "\n".join([LONG] * 5000),
    f"<nav>{MENU}</nav><article></article><footer>{CHATTER}</footer>": "",
    f"{MENU}<p>Open daily{MENU}{STORY}{MENU}<p>Small print": TEXT,
    f"{MENU}<div><h1>Title</h1><p>{OTHER}</div><div>{f'<div><p>{CHATTER}</div>' * 9}</div>": f"Title\n{OTHER}",
    f"<main>{STORY}<div><h3>2 Comments</h3><p>{CHATTER}<p>{CHATTER}</div></main>": TEXT,
    f'<h1>Title</h1><div class="post-body">{LONG}</div>': f"Title\n{LONG}",
    LONG: LONG,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def extractor(spark) -> ArticleExtractor:
    return ArticleExtractor.fit(extract_labelled_blocks(load_example_pages(spark)))


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    _, (text, features), _ = extract_block_features(
        '<p><a href="/">a b</a><p>c <a href="/">d</a> e f<p>g'
    )
    assert (text, dict(zip(FEATURES, features[:6]))) == (
        "c d e f",
        dict(zip(FEATURES, [4, 0.25, 2, 1.0, 1, 0.0])),
    )


def test_handles_unseen_layouts_and_malformed_html(spark, extractor):
    rows = [
        (page_id, None, page, "clash", "clash") for page_id, page in enumerate(PAGES)
    ]
    pages = spark.createDataFrame(
        rows, "page_id LONG, url STRING, html STRING, text STRING, n_chars STRING"
    )
    actual = collect_rows(extractor.extract(pages).orderBy("page_id"))
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in PAGES.values()
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, extractor):
    pages = spark.createDataFrame(
        [(None, "u", "<main>a")] * 2, "page_id LONG, url STRING, html STRING"
    )
    assert bag(extractor.extract(pages)) == {(None, "u", "a", 1): 2}
    assert extractor.extract(pages.limit(0)).collect() == []
    assert collect_column(
        ArticleExtractor.fit(extract_labelled_blocks(pages.limit(0))).extract(pages),
        "text",
    ) == ["", ""]


def test_decision_tree_fits_training_labels(spark):
    page = f'<p><a href="/">link</a><p>¶after a link<p>{OTHER}<p>plain' * 5
    pages = spark.createDataFrame(
        [(1, "u", page)], "page_id LONG, url STRING, html STRING"
    )
    [text] = collect_column(
        ArticleExtractor.fit(extract_labelled_blocks(pages)).extract(pages), "text"
    )
    assert text.split("\n") == ["¶after a link"] * 5


def test_query_extracts_article_from_each_page(spark, sample_dir):
    pages = collect_column(
        queries.read_corpus_table(spark, sample_dir, "pages").orderBy("page_id"), "html"
    )
    texts = collect_column(
        queries.article_texts(spark, sample_dir).orderBy("page_id"), "text"
    )
    for page, text in zip(pages, texts, strict=True):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        assert text.split("\n") == [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
