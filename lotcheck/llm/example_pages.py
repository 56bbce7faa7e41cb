"""Synthetic labelled HTML pages, used for main-text extraction when no labels are available.

Each page wraps an article in typical boilerplate, with markup ranging from semantic HTML to table
layouts. Only block lengths and nesting matter, so the words are numbered placeholders.
"""

from __future__ import annotations

import re
from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In these templates, {a-b} expands to between a and b placeholder words.
_TITLES = ("<h1>{1-14}</h1>",) * 6 + ("", "<header><h1>{1-14}</h1></header>")
_SHORT_BLOCKS = ("<p>{1-2}</p>", "<p>{1-8}</p>", "<p>{1-20}</p>")
_ARTICLE_BLOCKS = (
    *_SHORT_BLOCKS,
    "<p>{25-150}</p>",
    "<p>{15-60}</p><p>{15-60}</p>",
    '<p>{1-40} <a href="/">{1-5}</a> {4-30}</p>',
    '<p>{15-60}</p><p><a href="/">{2-12}</a> {0-2}</p><p>{5-40}</p>',
    "<h2>{1-8}</h2><p>{15-90}</p>",
    "<p>{10-60}</p><ul><li>{1-15}</li><li>{1-15}</li></ul>",
    "<blockquote>{5-40}</blockquote>",
    "<p>{1-90}</p><section><p>{10-90}</p></section>",
    '<p>{1-9}</p><div><p>{1-9} <a href="/">{1-3}</a> {10-40}</p></div>',
    "<p>{20-90}</p><section><h2>{1-8}</h2><p>{10-120}</p></section>",
)
_SECTIONS = (
    "<section><h2>{1-8}</h2><p>{20-120}</p></section>",
    "<section><h2>{1-8}</h2><p>{20-120}</p><p>{20-120}</p></section>",
    "<section><p>{1-60}</p><p>{20-120}</p></section>",
    '<section><p>{1-12}</p><p>{1-9} <a href="/">{1-3}</a> {10-40}</p></section>',
)
# Body templates that follow the title: {0} and {1} are block sequences, {2} is the sections.
_BODIES = ("{0}{1}",) * 5 + ("<div>{0}{1}</div>", "{0}{2}{1}", "{0}{2}", "{2}")
_MENU = "<ul>" + '<li><a href="/">{1-3}</a></li>' * 4 + "</ul>"
_BREADCRUMBS = "<p>{1-2}" + ' <a href="/">{1-2}</a> |' * 4 + "</p>"
_TEASERS = "<h3>{1-3}</h3>" + '<p><a href="/">{4-14}</a></p>' * 2
_CARD = '<div><h3><a href="/">{3-10}</a></h3><p>{8-30}</p></div>'
_COMMENT = "<div><b>{1-2}</b><p>{3-50}</p></div>"

# Boilerplate placed inside an article, around a short article, and around a long one, respectively.
_INLINE_BOILERPLATE = (
    _MENU,
    "<aside><p>{10-70}</p></aside>",
    f"<aside><p>{{10-60}}</p>{_TEASERS}</aside>",
    "<div><div><p>{3-70}</p></div></div>",
    "<form><p>{3-60}</p></form>",
    "<form><p>{3-20}</p><label>{1-3}</label><input><button>{1-2}</button></form>",
    "<footer><p>{5-60}</p></footer>",
)
_SMALL_BOILERPLATE = (
    _MENU,
    _BREADCRUMBS,
    f"<nav>{_MENU}</nav>",
    f"<div>{_TEASERS}</div>",
    f"<div>{{1-5}}</div>{_MENU}",
    f"{_MENU}<p>{{2-9}}</p>",
    "<div>{1-12}</div>",
    "<div><p>{3-70}</p></div>",
    "<footer>{3-30}</footer>",
)
_LARGE_BOILERPLATE = (
    *_SMALL_BOILERPLATE,
    *_INLINE_BOILERPLATE,
    "<header><h1>{1-4}</h1></header>",
    "<header><h1>{1-4}</h1><p>{3-15}</p></header>",
    "<div><h2>{2-8}</h2><p>{5-20}</p></div>",
    "<div><p>{15-50}</p><button>{1-2}</button></div>",
    f"<div>{_CARD * 2}</div>",
    f"<div><h3>{{1-2}}</h3>{_COMMENT * 2}</div>",
)
# Page templates: {0} is leading boilerplate, {1} is the article, {2} is trailing boilerplate.
_LAYOUTS = (
    "{0}<article>{1}</article>{2}",
    "<div>{0}</div><div><div>{1}</div>{2}</div>",
    "<table><tr><td>{0}</td><td>{1}</td></tr></table>{2}",
    "<form>{0}<div>{1}</div>{2}</form>",
    "{0}<div>{1}</div>{2}",
    "{1}",
)


def create_example_pages(
    spark: SparkSession, pages: int = 2400, seed: int = 0
) -> DataFrame:
    """Return a deterministic DataFrame of synthetic pages with ``html`` and ``main_text``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_synthetic_pages(pages, seed))
    )


def generate_synthetic_pages(pages: int, seed: int) -> list[dict[str, str]]:
    rng, word_ids = Random(seed), count()

    def generate_words(match: re.Match) -> str:
        num_words = rng.randint(int(match[1]), int(match[2]))
        return " ".join(f"w{next(word_ids)}" for _ in range(num_words))

    def render(templates: tuple[str, ...], min_count: int, max_count: int) -> str:
        sampled = rng.choices(templates, k=rng.randint(min_count, max_count))
        return re.sub(r"\{(\d+)-(\d+)}", generate_words, "".join(sampled))

    def generate_page() -> dict[str, str]:
        draw = rng.random()
        inline = render(_INLINE_BOILERPLATE, 0, 1)
        boilerplate = _LARGE_BOILERPLATE
        if draw < 0.2:
            article = render(_TITLES[:1], 1, 1) + render(_SHORT_BLOCKS, 1, 3)
            inline, boilerplate = "", _SMALL_BOILERPLATE
        elif draw < 0.25:
            article = render(("<p>{1-150}</p>",), 1, 1)
            inline = ""
            boilerplate = _SMALL_BOILERPLATE[:3]
        else:
            body = render(("<p>{20-90}</p>",), 1, 1), render(_ARTICLE_BLOCKS, 1, 7)
            body = rng.choice(_BODIES).format(
                *rng.sample(body, 2), render(_SECTIONS, 1, 3)
            )
            article = render(_TITLES, 1, 1) + body
        layout = rng.choice(_LAYOUTS)
        html = layout.format(
            render(boilerplate, 0, 3), article + inline, render(boilerplate, 0, 3)
        )
        return {"html": html, "main_text": " ".join(re.findall(r"w\d+", article))}

    return [generate_page() for _ in range(pages)]
