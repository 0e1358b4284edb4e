"""Main text of made-up pages with misleading names, tables, and broken or endless tags."""

import time

import pytest

from brewchain.llm.html_tree import TEXT, parse
from brewchain.llm.main_text import extract_main_text, main_texts, train

WORDS = "The old mill stands by the river, and its wheel still turns when the water is high enough. "
MENU = '<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav>'
FOOTER = '<footer class="footer">&copy; All rights reserved</footer>'


@pytest.fixture(scope="module")
def model():
    return train([f"<p>{WORDS * 5}</p>"], seed=7)


def extract(model, article):
    return main_texts([f"<html><body>{MENU}{article}{FOOTER}</body></html>"], model)[0]


@pytest.mark.parametrize("name", ["address", "heading", "advice", "adventure", "searchable", "content"])
def test_names_that_only_begin_like_unwanted_ones(model, name):
    text = (WORDS * 3).strip()
    assert extract(model, f'<article><h1>Mills</h1><div class="{name}"><p>{text}</p><p>{text}</p></div><p>{text}</p></article>') == "\n\n".join(["Mills", text, text, text])


def test_tables_in_an_article_stay(model):
    text = (WORDS * 3).strip()
    table = "<table><tr><th>Mill</th><th>Built</th></tr><tr><td>Old mill</td><td>1750</td></tr></table>"
    assert extract(model, f"<article><p>{text}</p>{table}<p>{text}</p></article>") == "\n\n".join([text, "Mill", "Built", "Old mill", "1750", text])


def texts(page):
    return [node.text for node in parse(page) if node.tag == TEXT]


@pytest.mark.parametrize(
    "page, expected",
    [
        ('<p>a<svg width="1" />b</p><p>c</p>', ["a", "b", "c"]),
        ("<svg><svg>x</svg>y</svg><p>c</p>", ["c"]),
        ("<svg><svg/>y</svg><p>c</p>", ["c"]),
        ("<p title=it's>a</p><p title='>'>b</p><p title=\">\">c</p><p '>d</p>", ["a", "b", "c", "d"]),
        ("<p>a</p><p title='b</p>", ["a"]),
        ("1 < 2 <3 <!-- > --> &lt;<!x>", ["1 < 2 <3 <"]),
        ("<script>if (a<b) '</p>'</script><p>c", ["c"]),
    ],
)
def test_tags(page, expected):
    assert texts(page) == expected


@pytest.mark.parametrize("part", ["<a ", "<p x='", "<!x", "</a ", "<!--", "<a b=", "<svg", "<p>", "< "])
def test_long_pages_without_ends_are_read_once(part):
    start = time.perf_counter()
    parse(part * (1_000_000 // len(part)) if part != "<p>" else "<p>" * 50_000)
    assert time.perf_counter() - start < 3


def test_copies_of_pages(spark):
    page = f"<html><body>{MENU}<article><p>{WORDS * 3}</p></article>{FOOTER}</body></html>"
    table = spark.createDataFrame([(k, page, 1) for k in range(400)] + [(400, None, 1)], "page_id long, html string, text int")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert len(found) == 401 and found.pop(400) == "" and set(found.values()) == {(WORDS * 3).strip()}
