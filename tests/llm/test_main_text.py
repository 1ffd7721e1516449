"""Test article extraction on hand-written pages, held-out layouts and the sample crawl."""

import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import row_multiset
from touchledger.llm import queries
from touchledger.llm.dom import DomForest
from touchledger.llm.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    main_texts,
    node_features,
)
from touchledger.llm.page_layouts import generate_labelled_pages

PAGE_SCHEMA = "page_id bigint, url string, html string"
# The article, site and reader comments are fictional.
TITLE = "The ferry returns"
FIRST_PARAGRAPH = "After two winters in the yard, the old ferry crossed the sound on Monday. Crowds met it."
SECOND_PARAGRAPH = "The harbour board expects four sailings a day by June, and promises that fares will stay."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Timetable</h2><p>{SECOND_PARAGRAPH}</p><p>Ahoy.</p>"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_TEXT = "I took this boat to school for six years and I never once saw it leave on time, not once."
LAYOUTS = [
    f"<header><h1>Island Post</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h3>Comments</h3><article><p>{COMMENT_TEXT * 5}</p></article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>",
    f"<div id=cookieNotice>We use cookies. <button>OK</button></div><div class=menu>{MENU_HTML}</div>"
    f"<div class=post>{ARTICLE_HTML}<div class=ad>{COMMENT_TEXT}</div><div class=share>{MENU_HTML}</div></div>"
    "<form><label>Your address</label><input name=a></form><div class=footer>Island Post</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>{MENU_HTML}</div>",
    f"<article>{ARTICLE_HTML}<div class=comments><div class=comment><p>{COMMENT_TEXT}</p></div></div></article>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(spark.createDataFrame([], PAGE_SCHEMA))


@pytest.mark.parametrize("body", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(model, body):
    (text,) = main_texts(
        pa.array([f"<html><body>{body}</body></html>"]), model
    ).to_pylist()
    assert text == f"{TITLE} {FIRST_PARAGRAPH} Timetable {SECOND_PARAGRAPH} Ahoy."


def test_code_comment_is_not_treated_as_reader_comment(model):
    code_block = (
        '<pre><code>fare = 4 <span class="token comment"># per head</span></code></pre>'
    )
    page = f"<nav>{MENU_HTML}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{code_block}<p>{SECOND_PARAGRAPH}</article>"
    (text,) = main_texts(pa.array([page]), model).to_pylist()
    assert text == f"{TITLE} {FIRST_PARAGRAPH} fare = 4 # per head {SECOND_PARAGRAPH}"


def test_held_out_layouts_are_extracted_accurately(model):
    forest = DomForest(generate_labelled_pages(300, seed=1))
    predicted_chars = (
        decode(forest["parent"], model.logits(node_features(forest))) * forest["chars"]
    )
    expected_chars = forest["mark"] * forest["chars"]
    assert np.minimum(predicted_chars, expected_chars).sum() >= 0.98 * max(
        predicted_chars.sum(), expected_chars.sum()
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&copy;",
            ["ab c d", "<e> &amp; é©"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE a>p{}</STYLE><!-- <p>c -->x',
            ["x"],
        ),
        (
            "<div title='a>b'>1 < 2</span></div></div>tail<p class='open",
            ["1 < 2", "tail"],
        ),
        ("<ul><li>a<li>b</ul><svg/>c<script>never closed", ["a", "b", "c"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
    ],
    ids=["references", "invisible", "stray tags", "unclosed", "endless numbers"],
)
def test_parses_malformed_and_invisible_markup(markup, blocks):
    assert [text for text in DomForest([markup]).texts if text] == blocks


def test_decode_finds_highest_scoring_valid_labelling():
    rng = np.random.default_rng(1)
    labellings = np.array(list(itertools.product([False, True], repeat=8)))
    for _ in range(50):
        parents = rng.integers(-1, np.arange(8))
        logits = rng.normal(size=8)
        valid_labellings = labellings[
            (~labellings | labellings[:, parents] | (parents < 0)).all(axis=1)
        ]
        assert (
            decode(parents, logits)
            == valid_labellings[(valid_labellings @ logits).argmax()]
        ).all()


def test_handles_edge_case_pages(spark, model):
    long_page = f"<nav>{MENU_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}</p>' * 10_000}</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<div>" * 20_000),
        *[(3, "u", long_page)] * 2,
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr("*", "0 AS text")
    expected = {
        (1, ""): 1,
        (None, ""): 1,
        (2, ""): 1,
        (3, " ".join([FIRST_PARAGRAPH] * 10_000)): 2,
    }
    assert (
        row_multiset(extract_main_text(pages_df, model), "page_id", "text") == expected
    )
    assert not extract_main_text(pages_df.limit(0), model).collect()


def test_report_returns_text_of_each_article_element(spark, medium_dir):
    expected = {}
    for page_id, url, page in queries.read_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] = 1
    assert row_multiset(queries.page_articles(spark, medium_dir)) == expected
