"""Main text of web pages by a tree-structured graphical model.

Every element of a page and every block of text in it is a node that is either content or
not.  Features of a node (its kind, words in its class and id, length, share of links) give
its own evidence; potentials between parent and child carry evidence along the tree.  One
pass of sum-product messages upward and one downward yield exact marginals, and the blocks
that are more likely content than not make up the text.  The model is trained from labelled
pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlex.llm.common import table
from hitlex.llm.learn import logistic

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
SILENT = frozenset("script style noscript template head title svg iframe object select option textarea button canvas".split())
CLOSES = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
KINDS = {"article": "article", "main": "article", "nav": "nav", "menu": "nav", "header": "header", "footer": "footer",
         "aside": "aside", "form": "form", "fieldset": "form", "p": "paragraph", "blockquote": "paragraph", "pre": "paragraph",
         "li": "list", "ul": "list", "ol": "list", "td": "table", "table": "table", "tr": "table",
         **{f"h{k}": "heading" for k in range(1, 7)}}
# Words in the class, id or role of elements, by what such elements hold.
HINTS = {
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs pager pagination toc skip search",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent notice alert gdpr newsletter subscribe popup modal overlay paywall signup login",
    "comments": "comment comments disqus reply replies respond discussion feedback",
    "side": "sidebar side widget related recommended share sharing social tags meta author recent popular complementary",
    "frame": "footer header foot head copyright masthead legal contentinfo colophon",
    "content": "content article post entry body main story text page",
}
_HINT = {word: name for name, words in HINTS.items() for word in words.split()}
_SPLIT = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[0-9])")
FEATURES = ("block", *sorted(set(KINDS.values())), *HINTS, "short", "long", "very long", "linked", "mostly linked", "sentences")
_AT = {name: k for k, name in enumerate(FEATURES)}


@dataclass
class Node:
    parent: int
    kind: str
    hints: tuple[str, ...] = ()
    text: str | None = None  # of a block of text; None for an element
    marked: str | None = None
    size: int = 0
    linked: int = 0
    stops: int = 0


@dataclass
class Page(HTMLParser):
    """Elements and text blocks of a page in order; parents come before their children."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "block")])

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.pieces, self.links, self.silent, self.linked = [("", 0)], [], 0, 0, 0
        self.places: dict[str, list[int]] = {}  # of the open elements of each name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(" ") if tag == "br" else tag not in INLINE and self._end_block()
            return
        if tag == "body":
            self.silent = 0
            self.open = [entry for entry in self.open if entry[0] not in SILENT]
            self.places = {}
            for k, (name, _) in enumerate(self.open[1:], 1):
                self.places.setdefault(name, []).append(k)
        if tag not in INLINE:
            self._end_block()
            names = {"p"} if tag not in CLOSES else set(CLOSES[tag].split())
            self._close(names, {"table", "ul", "ol", "dl", "article", "section", "div", "body", "button", "td"} - names)
        node = self.open[-1][1]
        if tag not in INLINE and not self.silent:
            given = dict(attrs)
            words = _SPLIT.split(" ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
            self.nodes.append(Node(node, KINDS.get(tag, "block"), tuple({_HINT[w] for w in words if w in _HINT}),
                                   marked=given.get("data-label")))
            node = len(self.nodes) - 1
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close({tag}, set() if tag not in INLINE else {"p", "div", "td", "li", "article", "section", "body"})

    def _close(self, names: set[str], walls: set[str]) -> None:
        """Close the innermost open element of these names, unless a wall stands before it."""
        start, wall = (max((self.places[name][-1] for name in group if self.places.get(name)), default=0)
                       for group in (names, walls))
        if start > wall:
            for tag, _ in self.open[start:]:
                self.places[tag].pop()
                self.silent -= tag in SILENT
                self.links -= tag == "a"
            del self.open[start:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            at = self.open[-1][1]
            own = self.nodes[at]
            self.nodes.append(Node(at, own.kind, own.hints, text, own.marked, len(text), min(self.linked, len(text)),
                                   len(re.findall(r"[.!?…](?:\s|$)", text))))
        self.pieces, self.linked = [], 0


def read_page(html: str) -> list[Node]:
    """The nodes of a page with the sizes of their whole texts."""
    page = Page()
    page.feed(html)
    page.close()
    page._end_block()
    for node in reversed(page.nodes[1:]):
        above = page.nodes[node.parent]
        above.size += node.size
        above.linked += node.linked
        above.stops += node.stops
    return page.nodes


def features(node: Node) -> list[int]:
    """Numbers of a node's features: kind and hints of an element, size, links and sentences of a text block."""
    if node.text is None:
        return [_AT[name] for name in (node.kind, *node.hints)]
    share = node.linked / max(node.size, 1)
    found = ["short" if node.size < 60 else "very long" if node.size > 600 else "long" if node.size > 200 else ""]
    found += ["mostly linked" if share > 0.6 else "linked" if share > 0.2 else "", "sentences" if node.stops else ""]
    return [_AT[name] for name in found if name]


@dataclass(frozen=True)
class TreeModel:
    """Log-odds of each feature, and log potentials of parent and child labels (0: not content)."""

    weights: tuple[float, ...]
    bias: float
    pair: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of each node to be content: messages upward, then downward."""
        (p00, p01), (p10, p11) = (tuple(map(math.exp, row)) for row in self.pair)
        odds = [math.exp(max(-20.0, min(20.0, self.bias + sum(self.weights[k] for k in features(n))))) for n in nodes]
        belief, up = list(odds), [1.0] * len(nodes)
        bound = lambda x: max(1e-30, min(1e30, x))
        for k in range(len(nodes) - 1, 0, -1):
            up[k] = (p10 + p11 * belief[k]) / (p00 + p01 * belief[k])
            belief[nodes[k].parent] = bound(belief[nodes[k].parent] * up[k])
        for k in range(1, len(nodes)):
            rest = belief[nodes[k].parent] / up[k]
            belief[k] = bound(belief[k] * (p01 + p11 * rest) / (p00 + p10 * rest))
        return [b / (1 + b) for b in belief]


def learn_pages(pages: Iterable[str]) -> TreeModel:
    """A model from labelled pages: ``data-label`` is ``main`` or ``other`` and holds for all inside an element."""
    x, y, pairs = [], [], np.ones((2, 2))
    for html in pages:
        nodes, label = read_page(html), [0]
        for node in nodes[1:]:
            label.append(int(node.marked == "main") if node.marked else label[node.parent])
        for k in range(len(nodes) - 1, 0, -1):  # what encloses the main text is content, too
            if label[k] and nodes[k].size > 0.5 * nodes[nodes[k].parent].size and not nodes[nodes[k].parent].marked:
                label[nodes[k].parent] = 1
        for node, own in zip(nodes[1:], label[1:], strict=True):
            row = np.zeros(len(FEATURES))
            row[features(node)] = 1
            x.append(row)
            y.append(own)
            pairs[label[node.parent], own] += 1
    weights, bias = logistic(np.array(x), np.array(y), ridge=1e-4, steps=1500)
    pairs /= pairs.sum()
    pair = np.log(pairs / pairs.sum(1, keepdims=True) / pairs.sum(0, keepdims=True))
    return TreeModel(tuple(weights.tolist()), bias, tuple(map(tuple, pair.tolist())))


def example_pages() -> Iterator[str]:
    """Labelled pages in common layouts, with invented text, to train from where no labelled pages are at hand."""
    sentence = "The committee met on Tuesday and agreed on a plan for the old harbour, which opens in May. "
    links = lambda n, word: "".join(f'<li><a href="/{k}">{word} {k}</a></li>' for k in range(n))
    other = [
        '<nav{}><ul>' + links(6, "Topic") + "</ul></nav>", '<div class="menu"{}><a href="/">Home</a> <a href="/x">News</a></div>',
        '<header{}><a href="/">The Daily Page</a><p>News for everyone.</p></header>', '<div id="ad-top"{}>Buy two pairs of shoes today. Pay for one.</div>',
        '<div class="ad"{}>Fresh bread each morning.</div>', '<aside{}><h3>Related</h3><p>More stories about harbours. Read them here.</p></aside>',
        '<div class="sidebar"{}><h3>Popular</h3><ul>' + links(4, "Story") + "</ul></div>", '<footer{}>&copy; The Daily Page. All rights reserved.</footer>',
        '<div class="cookie-notice"{}>We use cookies to make this site better. Please accept them.</div>', '<form{}><label>Your name</label><p>Send us a message.</p></form>',
        '<div class="newsletter"{}><p>Get our letter each week. Sign up now.</p></div>', '<section id="comments"{}><h2>Comments</h2><div class="comment"><p>'
        + sentence + "</p></div><div class='comment'><p>I was there. " + sentence * 2 + "</p></div></section>",
    ]
    frames = ('<article{0}>{1}</article>', '<main><article{0}>{1}</article></main>', '<div class="content"{0}>{1}</div>',
              '<div id="post"{0}><div class="entry">{1}</div></div>', '<div{0}>{1}</div>', '<section{0}>{1}</section>')
    for k, (frame, size) in enumerate(product(frames, (0, 0, 0, 1, 2, 5, 12))):
        if size < 5 and frame in frames[-2:]:
            continue  # a short text in a plain element can't be told from a notice
        text = "<h1>Plan for the old harbour</h1>" + f"<p>{sentence * (1 + k % 3)}</p>" * size + "<p>Nobody objected.</p>"
        if size:
            text += ("<ul><li>A new pier.</li><li>Two cranes.</li></ul>", "<h2>Costs</h2><p>They are low.</p>", "")[k % 3] + "<p>North pier, office 2</p>"
        inside = other[(k * 5 + 4) % len(other)].format(' data-label="other"') if k % 4 == 0 else ""
        before, after = ("".join(other[(k * 7 + j) % len(other)].format(' data-label="other"') for j in at) for at in ((0, 3, 4), (5, 7, 9, 11)))
        yield f"<html><body>{before}{frame.format(' data-label=\"main\"', text + inside)}{after}</body></html>"


@lru_cache(1)
def default_model() -> TreeModel:
    return learn_pages(example_pages())


def main_text(html: str, model: TreeModel) -> str:
    """The content blocks of a page, one a line."""
    nodes = read_page(html)
    return "\n".join(n.text for n, p in zip(nodes, model.marginals(nodes), strict=True) if n.text and p > 0.5)


def extract_texts(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    Null pages and pages without content have an empty text; null ids and addresses are kept;
    other columns are ignored.
    """
    model = model or default_model()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html or "", model) for html in frame["html"]]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("string").alias("html"))
    return plain.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_texts(table(spark, folder, "pages"))
