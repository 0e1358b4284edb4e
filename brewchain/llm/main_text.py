"""Main text of web pages: boosted trees judge the page's nodes, a hierarchical decoding picks the text.

The trees see what a node is called, how deep it lies, how much of its subtree is text, links and
paragraphs, and how it compares with its siblings. Their judgements are decoded together: what lies in a
dropped node is dropped too, so no choice contradicts that of an ancestor.

The model is trained on pages that are put together from the text of sampled pages in many layouts, which
makes it known which of their nodes hold main text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewchain.llm.boosted_trees import BoostedTrees
from brewchain.llm.html_tree import GOLD, TEXT, Node, parse

TAGS = ("#text", "p", "h1", "h2", "li", "ul", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "table", "blockquote", "pre")
# whole words in class, id and role values that tell main text from the rest of a page
MAIN_WORDS = frozenset("article content contents post entry main story body text".split())
OTHER_WORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disclaimer
    footer form gdpr header legal login masthead menu nav navbar navigation newsletter notice popup promo promoted promotion related replies
    reply search searchbar share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget widgets""".split()
)
# names of containers that say nothing about what is in them, though some begin like names above
NEUTRAL_NAMES = ("address", "heading", "advice", "adventure", "searchable", "section", "row", "left", "c1", "sideways", "footnotes", "navy")
PAGES = 16


def extract_main_text(pages: DataFrame, sample_pages: int = 300, seed: int = 7, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Rows (id_col, text), one for each row of ``pages``: its main text, empty if it has none.

    Blocks are joined by an empty line; white space in a block is one space. Null and empty pages give empty
    text. Up to ``sample_pages`` pages with text, those with the least hash, lend their words to the
    training pages; without any, made-up words serve.
    """
    hashed = pages.where(F.length(html_col) > 0).select(F.col(html_col).alias("html"), F.xxhash64(html_col, F.lit(seed)).alias("h"))
    least = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(sample_pages).collect()]  # pages are fetched once they are chosen
    sample = hashed.where(F.col("h") <= (least[-1] if least else 0)).dropDuplicates(["h"]).orderBy("h")
    shared = pages.sparkSession.sparkContext.broadcast(vars(train([r["html"] for r in sample.collect()], seed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BoostedTrees()
        vars(model).update(shared.value)
        for batch in batches:
            for start in range(0, len(batch), PAGES):
                rows = batch.slice(start, PAGES)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(main_texts(rows.column(1).to_pylist(), model), pa.string())], ["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    trees = [parse(page or "") for page in pages]
    scores = model.predict(np.array([row for nodes in trees for row in features(nodes)]))
    texts, at = [], 0
    for nodes in trees:
        texts.append("\n\n".join(decode(nodes, scores[at : at + len(nodes)].tolist())))
        at += len(nodes)
    return texts


def decode(nodes: list[Node], scores: list[float]) -> list[str]:
    """The text blocks of the likeliest choice in which a kept node's ancestors are all kept.

    Keeping a node gains its log odds. A subtree is kept if its best choice gains anything.
    """
    place = {id(node): k for k, node in enumerate(nodes)}
    gain = list(scores)
    for k in range(len(nodes) - 1, 0, -1):
        if gain[k] > 0:
            gain[place[id(nodes[k].parent)]] += gain[k]
    kept = [True] + [False] * (len(nodes) - 1)
    for k in range(1, len(nodes)):
        kept[k] = gain[k] > 0 and kept[place[id(nodes[k].parent)]]
    return [node.text for node, keep in zip(nodes, kept, strict=True) if keep and node.tag == TEXT]


def features(nodes: list[Node]) -> list[list[float]]:
    """A row of numbers for each node of a page."""
    place = {id(node): k for k, node in enumerate(nodes)}
    chars, links, blocks, long_blocks, size = ([0] * len(nodes) for _ in range(5))
    for k in range(len(nodes) - 1, -1, -1):
        node = nodes[k]
        size[k] += 1
        if node.tag == TEXT:
            n = len(node.text)
            chars[k], links[k], blocks[k], long_blocks[k] = n, node.linked, 1, int(n > 80)
        if node.parent:
            up = place[id(node.parent)]
            for sums in (chars, links, blocks, long_blocks, size):
                sums[up] += sums[k]
    named: list[tuple[int, int]] = []
    rows = []
    for k, node in enumerate(nodes):
        up = place[id(node.parent)] if node.parent else k
        main, other = words(node)
        above = named[up] if node.parent else (0, 0)
        named.append((above[0] + main, above[1] + other))
        siblings = node.parent.children if node.parent else [node]
        order = siblings.index(node) if len(siblings) < 50 else 50
        rows.append(
            [
                TAGS.index(node.tag) if node.tag in TAGS else len(TAGS), main, other, *above, node.depth, np.log1p(chars[k]), links[k] / (chars[k] + 1), chars[k] / (size[k]),
                blocks[k], long_blocks[k], chars[k] / (chars[0] + 1), chars[k] / (chars[up] + 1), links[up] / (chars[up] + 1), long_blocks[up], order, len(siblings),
                TAGS.index(node.parent.tag) if node.parent and node.parent.tag in TAGS else len(TAGS), node.text.count(".") + node.text.count(","),
            ]
        )
    return rows


def words(node: Node) -> tuple[int, int]:
    """Whether the node's tag or its class, id and role speak for main text, and whether against it."""
    if node.tag in ("article", "main"):
        return 1, 0
    if node.tag in ("nav", "header", "footer", "aside", "form"):
        return 0, 1
    if not node.names:
        return 0, 0
    names = set(re.findall(r"[^\W\d_]+", node.names))
    return int(not names.isdisjoint(MAIN_WORDS)), int(not names.isdisjoint(OTHER_WORDS))


def train(sample: list[str], seed: int, layouts: int = 600) -> BoostedTrees:
    """Fit the trees on pages built from the text of ``sample``."""
    draw = random.Random(seed)
    pool = [word for page in sample for node in parse(page) if node.tag == TEXT for word in node.text[:2000].split()] or ["lorem", "ipsum", "dolor", "sit", "amet."] * 100
    rows, gold = [], []
    for _ in range(layouts):
        nodes = parse(training_page(pool, draw))
        rows += features(nodes)
        holds = {id(node): node.gold for node in nodes}
        for node in reversed(nodes):
            if node.parent and holds[id(node)]:
                holds[id(node.parent)] = True
        gold += [holds[id(node)] for node in nodes]
    return BoostedTrees().fit(np.array(rows, dtype=float), np.array(gold, dtype=float))


def training_page(pool: list[str], draw: random.Random) -> str:
    """A page in a random layout; elements that hold only main text carry the attribute ``GOLD``."""

    def text(low: int, high: int) -> str:
        start, n = draw.randrange(len(pool)), draw.randint(low, high)
        return " ".join(pool[start : start + n]).replace("&", "&amp;").replace("<", "&lt;")

    def named(tags: str, names: str, inner: str, mark: str = "") -> str:
        tag = draw.choice(tags.split())
        name = f' {draw.choice(("class", "id"))}="{draw.choice(names.split())}"' if tag == "div" or draw.random() < 0.4 else ""
        return f"<{tag}{name}{mark}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{k}">{text(1, 4)}</a>' for k in range(draw.randint(low, high))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if draw.random() < 0.7 else " | ".join(items)

    def paragraphs(low: int, high: int) -> str:
        end = draw.choice(("</p>", "</p>", ""))
        return "".join(f"<p>{text(*draw.choice(((1, 8), (10, 60), (40, 200))))}{end}" for _ in range(draw.randint(low, high)))

    def table() -> str:
        cells = draw.randint(2, 5)
        row = lambda tag: "<tr>" + "".join(f"<{tag}>{text(1, 6)}</{tag}>" for _ in range(cells)) + "</tr>"
        return f"<table>{row('th') if draw.random() < 0.7 else ''}{''.join(row('td') for _ in range(draw.randint(1, 8)))}</table>"

    plain = lambda: draw.choice(("", "", f' class="{draw.choice(NEUTRAL_NAMES)}"'))
    menu = lambda: named("nav div ul", "nav menu navbar main-menu top-nav", links(3, 12))
    advert = lambda: named("div aside", "ad ads advert sponsored promo banner", text(3, 30))
    notice = lambda: named("div", "cookie-notice consent notice popup cookie-banner", f"<p>{text(5, 40)}</p><button>{text(1, 2)}</button>")
    form = lambda: f'<form>{text(1, 6)}<input name="q"><label>{text(1, 3)}</label></form>'
    side = lambda: named("aside div", "sidebar side widget related", f"<h3>{text(1, 4)}</h3>" + links(2, 8) + (paragraphs(1, 2) if draw.random() < 0.5 else ""))
    comments = lambda: named("section div", "comments comment-list discussion replies", f"<h3>{text(1, 3)}</h3>" + "".join(f'<div class="comment"><b>{text(1, 2)}</b>{paragraphs(1, 3)}</div>' for _ in range(draw.randint(1, 6))))
    share = lambda: named("div", "share social newsletter subscribe", draw.choice((links(2, 5), text(3, 15))))
    title = f"<h1 {GOLD}>{text(2, 14)}</h1>" if draw.random() < 0.8 else ""
    extra = draw.choice(("", "", f"<blockquote><p>{text(5, 40)}</p></blockquote>", f"<ul><li>{text(3, 20)}</li><li>{text(3, 20)}</li></ul>", f"<h2>{text(2, 8)}</h2>", f"<pre>{text(5, 30)}</pre>", table(), table()))
    body = f"<div {GOLD}{plain()}>{paragraphs(1, 12)}{extra}{paragraphs(0, 5)}</div>" if draw.random() < 0.4 else "".join(f"<p {GOLD}>{text(*draw.choice(((1, 8), (10, 60), (40, 200))))}</p>" for _ in range(draw.randint(1, 15)))
    inside = "".join(part() for part in draw.sample((advert, share, comments, side, form), draw.choice((0, 0, 0, 1, 2))))
    article = named(draw.choice(("article", "article main", "div section div td")), "content post entry article post-body main-content story text address heading advice adventure searchable page-1 block", title + body + inside)
    before = [named("header div", "header masthead page-header", f"<p>{text(1, 6)}</p>" + draw.choice(("", menu()))), menu(), advert(), notice(), form()]
    after = [named("footer div", "footer site-footer legal", f"<p>&copy; {text(2, 25)}</p>" if draw.random() < 0.5 else f"&copy; {text(2, 25)}"), comments(), side(), share(), advert(), notice()]
    some = lambda parts: "".join(draw.sample(parts, draw.randint(1, len(parts))))
    page = some(before) + article + some(after)
    return f"<html><head><title>{text(1, 8)}</title></head><body>{named('div', 'page wrapper container site', page) if draw.random() < 0.4 else page}</body></html>"
