"""A small tree of an HTML page for text extraction: elements, and the blocks of text between them."""

from __future__ import annotations

import html
import re

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe select".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# an opening tag of the key ends open elements of the values
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TEXT = "#text"
GOLD = "data-gold"  # marks main text in pages that are made for training
# A quote only opens a value after an equals sign. Every branch takes its characters for good, so that a
# tag without an end is read once; it reaches to the end of the page.
_value = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s"'>][^\s>]*+)?"""
_tag = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|{_value})*+)(?:>|\Z)""", re.DOTALL)
_token = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_blank = re.compile(r"\s+")


class Node:
    """An element, or with the tag ``#text`` a block of text: what stands between two block elements."""

    __slots__ = ("tag", "names", "parent", "depth", "children", "text", "linked", "gold")

    def __init__(self, tag: str, names: str, parent: "Node | None", gold: bool = False):
        self.tag, self.names, self.parent, self.gold = tag, names, parent, gold
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Node] = []
        self.text, self.linked = "", 0
        if parent:
            parent.children.append(self)


def _after_raw(page: str, at: int, tag: str, attributes: str) -> int:
    """Where the page goes on after an element whose content is no text; drawings and templates can be nested."""
    if tag == "svg" and attributes.endswith("/"):
        return at
    open_tags = 1
    for found in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])", re.IGNORECASE).finditer(page, at):
        if found[1]:
            open_tags -= 1
        elif tag in ("svg", "template"):
            open_tags += not page.startswith("/", max(page.find(">", found.end()) - 1, 0))
        if not open_tags:
            return page.find(">", found.start()) + 1 or len(page)
    return len(page)


def parse(page: str) -> list[Node]:
    """The page's nodes in document order, the root first. Never fails: unclosed and stray tags are mended.

    Character references are decoded, white space is one space, and blocks without text are left out.
    """
    root = Node("#root", "", None)
    nodes, stack, links = [root], [root], 0
    pieces: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        text = _blank.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            block = Node(TEXT, "", stack[-1], stack[-1].gold)
            block.text, block.linked = text, min(linked, len(text))
            nodes.append(block)
        linked = 0

    while at < len(page):
        found = _tag.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            pieces.append(text)
            linked += len(text) * (links > 0)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        finish()
        links = 0
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in RAW:
            at = _after_raw(page, at, tag, attributes)
            continue
        ended = ENDS.get(tag, ())
        if stack[-1].tag == "p" or stack[-1].tag in ended:
            stack.pop()
            if tag in ("tr",) and stack[-1].tag in ended:
                stack.pop()
        names = " ".join("".join(m) for m in _token.findall(attributes)).lower() if "=" in attributes else ""
        node = Node(tag, names, stack[-1], stack[-1].gold or GOLD in attributes)
        nodes.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
    finish()
    return nodes
