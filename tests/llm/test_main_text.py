"""Main text extraction. All pages here are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from syncledger.llm import main_text
from syncledger.llm.page_elements import Page
from tests.llm.corpus import sentence

PAGES = "page_id long, url string, html string, text string, node int"


def said(seed, n=25):
    return sentence(seed, n).capitalize() + "."


def marked_page(seed):
    r = random.Random(seed)
    links = "".join(f"<li><a href=/{i}>{sentence(seed + i, 1)}</a></li>" for i in range(r.randint(3, 7)))
    text = "".join(f"<p>{said(seed * 50 + i, r.choice([2, 12, 40, 60]))}</p>" for i in range(r.randint(2, 12)))
    return (f"<html><head><title>x</title></head><body><nav><ul>{links}</ul></nav><div class='ad'>{said(seed)}</div>"
            f"<article><h1>{sentence(seed, 5)}</h1>{text}</article><footer>&copy; {said(seed + 1)}</footer></body></html>")


@pytest.fixture(scope="module")
def model():
    return main_text.train([marked_page(i) for i in range(120)])


def text_of(html, model):
    page = Page(html)
    main = main_text.Forest([page]).marginals(*model)[0][:, 1] >= 0.5
    return [text for node, text in page.blocks if main[node]]


def test_marginals_equal_enumeration():
    r = np.random.default_rng(1)
    page = Page("<div><p>One.<p>Two words. Three.</div><nav><a>x</a></nav><main>Text<h1>y</h1></main>")
    forest = main_text.Forest([page])
    weights, pair = r.normal(size=main_text.FEATURES), r.normal(size=(3, 2, 2))
    n, total = len(page.tag), 0.0
    single, joint = np.zeros((n, 2)), np.zeros((n, 2, 2))
    for labels in itertools.product((0, 1), repeat=n):
        score = sum(y * (forest.look[i] @ weights) for i, y in enumerate(labels))
        score += sum(pair[page.mark[i], labels[page.parent[i]], labels[i]] for i in range(1, n))
        total += np.exp(score)
        for i, y in enumerate(labels):
            single[i, y] += np.exp(score)
            joint[i, labels[page.parent[i]], y] += np.exp(score)
    got = forest.marginals(weights, pair)
    assert np.allclose(got[0], single / total) and np.allclose(got[1][1:], joint[1:] / total)


def test_other_layouts_than_those_learned(model):
    a, b, c, side = said(1), said(2), said(3), said(4)
    comments = f"<section id='comments'><p>{side}</p><p>{side}</p></section>"
    assert text_of(f"<header><p>{side}</p></header><main><h1>Head</h1><p>{a}</p><form><p>{side}</p></form><p>Short.</p>{comments}</main>"
                   f"<aside><p>{side}</p></aside><div class='cookie-notice'><p>{side}</p></div>", model) == ["Head", a, "Short."]
    assert text_of(f"<div class=menu><a>Home</a></div><div><h1>Head</h1><p>{a}</p><p>{b}</p><ul><li>{c}<li>Yes.</ul></div>{comments}",
                   model) == ["Head", a, b, c, "Yes."]


def test_any_markup_is_read():
    blocks = lambda html: [text for _, text in Page(html).blocks]
    assert blocks("<p>a<b>b</b> c<br>d<p>e &amp; &eacute;&#33; &amp f<div>g</div>h") == ["ab c d", "e & é! & f", "g", "h"]
    assert blocks("<script>var t='<p>no</p>';</script>x<style>p{}</style><!-- <p>no --><textarea><p>no</textarea>y<script>no") == ["x", "y"]
    assert blocks('<a title="1 > 0">1 < 2</a> <DIV\n>b</DIV></section></p>c<p') == ["1 < 2", "b", "c"]
    assert blocks("") == blocks(" \n") == blocks("<!DOCTYPE html><html>") == []
    deep = Page("<div>" * 20_000 + "x")
    assert deep.blocks == [(20_000, "x")] and len(main_text.Forest([deep]).levels) == 20_001


def test_extraction_of_held_out_and_odd_pages(spark, monkeypatch):
    monkeypatch.setattr(main_text, "TRAINING_PAGES", 100)
    long = f"<article><p>{said(5)}</p>" + f"<p>{said(6, 400)}</p>" * 200 + "</article>"
    rows = [(i, "u", marked_page(i)) for i in range(150)] + [(200, None, None), (201, "u", ""), (None, "u", long), (202, "u", "plain"), (1, "u", marked_page(1))]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], PAGES)
    got = main_text.extract(pages).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"page_id", "url", "text"}
    for (_, _, html), row in zip(rows[:150], got):
        article = Page(html[html.index("<article>"):html.index("<footer>")])
        assert row.text == "\n\n".join(text for _, text in article.blocks)
    assert (got[150].text, got[151].text, got[152].text.count("\n\n")) == ("", "", 200)
    assert main_text.extract(pages.limit(0)).count() == 0
