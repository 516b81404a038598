"""Main text of invented pages in many layouts, and of odd and very long ones."""

import resource
import time

import numpy as np
import pytest

pytest.importorskip("occurlab.llm")

from occurlab.llm import page_text
from occurlab.llm.page_blocks import page_blocks

TITLE = "Low water uncovers an old bridge"
PARAGRAPHS = [
    "The drought of this summer has brought back to light a wooden bridge that nobody living had seen, and "
    "walkers now come from three valleys to look at its blackened posts.",
    "Archaeologists from the county took samples on Monday. They expect that the rings of the wood, once counted, "
    "will tell in which winter the trees were felled.",
    "Until then, the council asks visitors to stay on the bank, since the mud between the posts is deep and soft.",
]
ITEMS = ["a row of eleven oak posts", "two iron nails, badly rusted", "the hoof of a horse"]
MENU = "".join(f"<li><a href='/{i}'>{name}</a></li>" for i, name in enumerate(("Home", "News", "Sports", "Weather", "Contact")))
BODY = f"<h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[1]}</p><ul>" + "".join(
    f"<li>{item}</li>" for item in ITEMS) + f"</ul><p>{PARAGRAPHS[2]}</p>"
FOOT = "Copyright 2020 Valley Press"
LAYOUTS = {
    "semantic": f"<header>Valley Press</header><nav><ul>{MENU}</ul></nav><main><article>{BODY}</article></main><footer>{FOOT}</footer>",
    "blog": f"<div id=header>Valley Press</div><div class='menu'><ul>{MENU}</ul></div><div class='entry-content'>{BODY}</div>"
            f"<div id=footer>{FOOT}</div>",
    "wiki": f"<div id='mw-head'><ul>{MENU}</ul></div><div class='mw-parser-output'>{BODY}</div><div id='footer'>{FOOT}</div>",
    "unknown": f"<div id=menu><ul>{MENU}</ul></div><div id='c1'>{BODY}</div><div id=footer>{FOOT}</div>",
    "no names": f"<div><ul>{MENU}</ul></div><div>{BODY}</div><footer>{FOOT}</footer>",
    "bare": f"<nav><ul>{MENU}</ul></nav>{BODY}<footer>{FOOT}</footer>",
    "tables": f"<table><tr><td class=nav><ul>{MENU}</ul></td><td class=content>{BODY}</td></tr></table><div class=footer>{FOOT}</div>",
    "sidebar": f"<nav><ul>{MENU}</ul></nav><div class='post'>{BODY}</div><aside class='sidebar'><h3>Most read</h3><ul>{MENU}</ul></aside>"
               f"<footer>{FOOT}</footer>",
    "comments": f"<nav><ul>{MENU}</ul></nav><article class='story'>{BODY}</article><section id='comments'><h3>2 comments</h3>"
                "<div class='comment'><p>I saw it too, lovely.</p></div><div class='comment'><p>So did I.</p></div></section>",
    "notice": f"<div class='cookie-consent'><p>We use cookies to improve this site.</p></div><nav><ul>{MENU}</ul></nav>"
              f"<section class='article-body'>{BODY}</section><form class='newsletter'><p>Subscribe to our letter</p></form>",
    "generated": f"<div class='css-1x2'><ul>{MENU}</ul></div><div class='css-9z'><div class='css-7b'>{BODY}</div></div>"
                 f"<div class='css-4f'>{FOOT}</div>",
}
ARTICLE = " ".join([TITLE, *PARAGRAPHS[:2], *ITEMS, PARAGRAPHS[2]])


@pytest.fixture(scope="module")
def labeller():
    return page_text.fit_labeller([*PARAGRAPHS, *ITEMS, TITLE, FOOT, "Home", "News", "Read more about the valley and its people."])


def article(labeller, html):
    blocks = page_blocks(html)
    return " ".join(b.text for b, main in zip(blocks, labeller.label(page_text.page_inputs([blocks]))[0]) if main)


@pytest.mark.parametrize("name", LAYOUTS)
def test_each_layout_keeps_exactly_its_article(labeller, name):
    assert article(labeller, f"<html><body>{LAYOUTS[name]}</body></html>") == ARTICLE


def test_quotes_count_only_where_a_value_begins():
    assert [b.text for b in page_blocks("""<p class="a"">Text</p><p title=it's>One</p><p>two it's three</p><p>four</p>""")] == [
        "Text", "One", "two it's three", "four"]
    assert [b.text for b in page_blocks("""<p title="a > b" x='>'>One</p><a href=x?a=b>two</a>""")] == ["One", "two"]


def test_a_very_long_page_beside_short_ones_stays_small(labeller):
    short, long = page_blocks(LAYOUTS["blog"]), page_blocks("<p>one two three" * 100_000)
    before, start = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.time()
    labels = labeller.label(page_text.page_inputs([short] * 255 + [long]))
    assert [len(x) for x in labels] == [len(short)] * 255 + [100_000]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000  # kilobytes
    assert time.time() - start < 120


def test_pages_of_a_table(spark):
    rows = [(i, f"u{i}", f"<body>{html}</body>", "x") for i, html in enumerate(LAYOUTS.values())]
    rows += [(90, None, None, "x"), (91, "u", "", "x"), (92, "u", "<p>", "x"), (0, "again", rows[0][2], "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = page_text.extract_text(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {r.text for r in found if r.page_id in (90, 91, 92)} == {""}
    kept = np.mean([PARAGRAPHS[1] in r.text and FOOT not in r.text for r in found if r.page_id is not None and r.page_id < 90])
    assert kept > 0.8
    assert page_text.extract_text(pages.limit(0)).count() == 0
