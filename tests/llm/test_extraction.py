"""Main texts of pages: layouts kept back from learning, hand-written pages, and the given table."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from stagekit.llm.extraction import MAIN, Block, PageModel, block_labels, learn_pages, main_text, read_page, training_pages
from stagekit.llm.page_layouts import labelled_page
from stagekit.llm.queries import page_main_texts


@pytest.fixture(scope="module")
def model(spark) -> PageModel:
    return learn_pages(training_pages(spark, 1000))


def test_layouts_kept_back(model):
    right = 0
    for seed in range(50_000, 50_300):
        page = labelled_page(seed)
        read = read_page(page)
        labels = block_labels(read.blocks)
        # The marks are only read by training.
        right += model.main_text(page.replace("data-part", "data-x")) == "\n".join(t for b, t in read.texts if labels[b] == MAIN)
    assert right >= 0.9 * 300


def test_messages_equal_summing_over_all_labellings(model):
    blocks = read_page("<div class=content><h1>T</h1><ul><li><a>x</a></ul></div><footer>f</footer>").blocks
    n, signs = len(blocks), [model.evidence(b.look()) for b in blocks]
    found = np.zeros((n, 3))
    for labels in np.ndindex(*[3] * n):
        weight = model.body[labels[0]]
        for k, block in enumerate(blocks):
            weight *= signs[k][labels[k]] * (model.follows[labels[block.parent]][labels[k]] if k else 1)
        found[range(n), labels] += weight
    assert np.allclose(model.marginals(blocks), found / found.sum(axis=1, keepdims=True), atol=1e-9)


# Made-up pages.
PAGES = {
    "<html><head><title>T</title></head><body><div id=masthead><ul class=menu><li><a href=a>A</a><li><a href=b>B</a></ul></div>"
    "<div class=entry><h2>Head &amp;amp; line</h2><p>One\n  two <b>th</b>ree.<p>See <a href=x>this</a>.<ul><li>i<li>j</ul></div>"
    "<div id=comments><h3>2 comments</h3><div class=comment><p>A long comment that goes on and on.</p></div></div>"
    "<div id=footer>(c)</div>": "Head &amp; line\nOne two three.\nSee this.\ni\nj",
    "<nav><a href=/>Home</a></nav><main><article><header><h1>Title</h1><p>By X</p></header><p>Text one.<script>'</p>'</script></p>"
    "<aside class=related>See also: other</aside><p>Text <!-- <p> -->two.</p></article></main>"
    "<div class='cookie-banner'>We use cookies</div><footer>(c)</footer>": "Title\nBy X\nText one.\nText two.",
    "Just text": "Just text",
    "": "",
    None: "",
    "<script>var x = 1;": "",
    "<p><<<>>></p></p></table><![if x]></div>": None,
    "<div " + "a='" * 50_000: None,
    "<div>" * 20_000 + "deep": None,
    "<!--" * 20_000: "",
}


def test_odd_pages(spark, model):
    rows = spark.createDataFrame([(page, 1) for page in PAGES], "html string, text int")
    got = {r["html"]: r["found"] for r in rows.withColumn("found", main_text(rows["html"], model)).collect()}
    for page, want in PAGES.items():
        assert got[page] == want or want is None and isinstance(got[page], str), page
    assert rows.where("false").select(main_text(rows["html"], model)).count() == 0


def test_blocks_of_unclosed_elements():
    page = read_page("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>g")
    tree = [(b.tag, page.blocks[b.parent].tag) for b in page.blocks[1:]]
    assert tree == [("ul", "body"), ("li", "ul"), ("ul", "li"), ("li", "ul"), ("li", "ul"), ("table", "body"), ("tr", "table"),
                    ("td", "tr"), ("td", "tr"), ("tr", "table"), ("td", "tr")]
    assert [t for _, t in page.texts] == list("abcdefg") and isinstance(page.blocks[0], Block)


def test_articles_of_the_page_table(spark, sf001):
    """The pages of the table mark their article, which the job doesn't rely on."""
    found = page_main_texts(spark, sf001)
    assert found.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = found.collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row["page_id"]], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(filter(None, blocks)) and row["n_chars"] == len(row["text"])
