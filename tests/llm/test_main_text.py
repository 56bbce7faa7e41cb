"""Tests for main text extraction. All pages, including the malformed markup, are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from lotcheck.llm.block_features import (
    NUMERIC_FEATURES,
    FEATURES,
    compute_block_features,
)
from lotcheck.llm.decision_tree import fit_tree, predict
from lotcheck.llm.example_pages import create_example_pages
from lotcheck.llm.html_blocks import extract_text_blocks
from lotcheck.llm.main_text import extract_main_text, fit_extractor
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
)

SENTENCE = "The kiln was lit at dawn and it burned until the last of the straw had turned to char."
ARTICLE = f'<h1>Char</h1><p>{SENTENCE * 2}</p><p>Yes.</p><p>See <a href="/">it</a>. {SENTENCE}</p>'
MAIN_TEXT = f"Char {SENTENCE * 2} Yes. See it. {SENTENCE}"
BOILERPLATE = f"<p>{'These words are not a part of the story. ' * 6}</p>"
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><article>{ARTICLE}</article><footer>{BOILERPLATE}",
    f"<div>{BOILERPLATE}</div><article>{ARTICLE}<aside>{BOILERPLATE}</aside></article><div>{BOILERPLATE}</div>",
    f'<main>{ARTICLE}<section id="comments"><article>{BOILERPLATE}</article></section></main>{BOILERPLATE}',
    f'<div class="cookie-bar">{BOILERPLATE}</div><div class="post has-sidebar">{ARTICLE}</div>{BOILERPLATE}',
    f'<div class="topAd">{BOILERPLATE}</div><div>{ARTICLE}</div><div class="userComments">{BOILERPLATE}</div>',
    f"<form><div>{NAV_LINKS}</div><article>{ARTICLE}<form>{BOILERPLATE}</form></article></form>",
    f'<article>{ARTICLE}<div hidden>{BOILERPLATE}</div><p style="display: none">{SENTENCE}</article>',
    f"<table><tr><td>{NAV_LINKS}</td><td>{ARTICLE}</td></tr></table>{NAV_LINKS}<p>© 2025 Kilns</p>",
    f'<div class="sidebar-wrap"><div class="entry">{ARTICLE}</div><aside>{BOILERPLATE}</aside></div>',
    ARTICLE.replace("<h1>", '<h1 class="post-title">'),
    f'<div class="skip-to-content">Skip</div><div>{ARTICLE}</div>',
    f"<main>{ARTICLE}</main><article><h2>Read next</h2><p>A few words to tempt you.</p></article>",
    "<article>"
    + ARTICLE.replace("<p>Yes", '<section id="social-impact"><p>Yes')
    + "</article>",
    "<article>"
    + ARTICLE.replace("<p>See", '<section id="related-work"><p>See')
    + "</article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_extractor(create_example_pages(spark))


def extract_texts(spark, tree, htmls):
    pages = with_colliding_columns(
        table(spark, [(html,) for html in htmls], html="string"), "text"
    )
    rows = extract_main_text(pages, tree).collect()
    assert_colliding_columns_preserved(rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n\t c<br>d<P>e &amp;lt; &#233;&nbsp;f",
            ["ab c d", "e &lt; é f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script>a<style>p {}</STYLE >b<!-- <p>c -->',
            ["ab"],
        ),
        (
            '<p title="a > b">1 < 2</i></p></div>3<svg/>4<img alt=\'>\'><a href="',
            ["1 < 2", "34"],
        ),
        ("<!DOCTYPE html><?xml?>a<!-- never closed <p>b", ["a"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "&#" + "9" * 5000, ["deep�"]),
        ("a" + "<a <script " * 50_000, ["a"]),
    ],
    ids=["spaces", "hidden", "stray", "unclosed", "deep", "unending"],
)
def test_extracts_visible_blocks_from_arbitrary_markup(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_block_features_include_adjacent_blocks():
    features = compute_block_features(
        extract_text_blocks('<li><a href="/">a b</a></li><p>c d e</p>f')
    )
    assert dict(zip(FEATURES[:6], features[1])) == {
        "words": 3,
        "link_density": 0,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 1,
        "next_link_density": 0,
    }


def test_decision_tree_learns_two_feature_rule():
    x_train, x_test = (
        np.random.default_rng(1).integers(0, 10, (2, 600, 3)).astype(float)
    )
    model = fit_tree(
        x_train, (x_train[:, 0] > 6) | (x_train[:, 2] < 2), depth=3, min_leaf=2
    )
    assert (predict(model, x_test) == ((x_test[:, 0] > 6) | (x_test[:, 2] < 2))).all()


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [MAIN_TEXT] * len(LAYOUTS)


def test_meets_held_out_accuracy_and_root_splits_on_numeric_feature(spark, tree):
    pages = extract_main_text(create_example_pages(spark, pages=300, seed=1), tree)
    assert pages.filter("text = main_text").count() >= 0.8 * 300
    assert FEATURES[tree.feature] in NUMERIC_FEATURES


def test_handles_empty_duplicate_and_long_pages(spark, tree):
    htmls = [None, "", NAV_LINKS, LAYOUTS[0], LAYOUTS[0], f"<article>{ARTICLE * 5000}"]
    expected = ["", "", "", MAIN_TEXT, MAIN_TEXT, " ".join([MAIN_TEXT] * 5000)]
    assert extract_texts(spark, tree, htmls) == expected
    assert extract_main_text(table(spark, [], html="string"), tree).isEmpty()


def test_training_labels_determine_extracted_text(spark):
    def fit_model(rows):
        return fit_extractor(
            table(spark, rows, html="string", main_text="string"), min_leaf=1
        )

    links_only_model = fit_model(
        [(NAV_LINKS + ARTICLE, "Home About us Shop"), (None, "x"), ("", "")]
    )
    assert extract_texts(spark, links_only_model, [ARTICLE + NAV_LINKS]) == [
        "Home About us Shop"
    ]
    assert extract_texts(spark, fit_model([]), [ARTICLE + NAV_LINKS]) == [
        f"{MAIN_TEXT} Home About us Shop"
    ]
