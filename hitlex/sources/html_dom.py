"""Small HTML tree builder used inside Spark tasks to select nodes of stored pages.

Stored chart and lyrics pages are messy: cells are left unclosed, markup sits
inside entries and script text contains tag-like strings.  A browser still
builds a sensible tree from them, and the selectors below must see that tree.
The builder applies the few tree rules that matter for these pages: void
elements, implied end tags of table cells, rows, paragraphs and list items, and
foster parenting of stray text in tables.  Its tokens come from one compiled
pattern covering plain tags, comments, the doctype and raw-text elements; a page
holding any other construct is tokenized by the standard library parser instead,
whose tokens the fast path reproduces exactly.

Only two node selections are needed:

* chart cells: every ``td`` whose preceding element sibling is a ``td`` and
  which lies inside a ``td`` that is the first element child of its row;
* text blocks: every ``table`` whose preceding element sibling is ``style``.

Both return the text content of the matched nodes in document order.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TABLE_CONTEXT = frozenset(("table", "tbody", "thead", "tfoot", "tr"))
TABLE_SECTIONS = frozenset(("table", "tbody", "thead", "tfoot"))
CELLS = frozenset(("td", "th"))
# Start tags that close an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that stop the search for an open paragraph or list item.
SCOPE_STOP = frozenset(("table", "td", "th", "html", "body", "caption", "button"))
HTML_SPACE = " \t\n\r\f"


class _Element:
    __slots__ = ("tag", "parent", "child_index", "prev_tag", "n_children", "last_tag",
                 "start", "end")

    def __init__(self, tag: str, parent: "_Element | None", start: int):
        self.tag = tag
        self.parent = parent
        self.n_children = 0
        self.last_tag = None
        self.start = start
        self.end = start
        if parent is None:
            self.child_index = 0
            self.prev_tag = None
        else:
            self.child_index = parent.n_children
            self.prev_tag = parent.last_tag
            parent.n_children += 1
            parent.last_tag = tag


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", None, 0)
        self.stack: list[_Element] = [self.root]
        self.elements: list[_Element] = []
        self.chunks: list[str] = []

    # -- stack helpers -------------------------------------------------------
    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            self.stack.pop().end = len(self.chunks)

    def _find(self, tags, stop) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in stop:
                return -1
        return -1

    def _push(self, tag: str, void: bool = False) -> _Element:
        el = _Element(tag, self.stack[-1], len(self.chunks))
        self.elements.append(el)
        if not void:
            self.stack.append(el)
        return el

    # -- tokenizer callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in CELLS:
            i = self._find(CELLS, ("table",))
            if i > 0:
                self._pop_through(i)
            if self.stack[-1].tag in TABLE_SECTIONS:
                self._push("tr")
        elif tag == "tr":
            t = self._find(("table",), ())
            if t > 0:
                while self.stack[-1].tag not in TABLE_SECTIONS:
                    self.stack.pop().end = len(self.chunks)
        elif tag in ("tbody", "thead", "tfoot"):
            t = self._find(("table",), ())
            if t > 0:
                self._pop_through(t + 1)
        elif tag == "li":
            i = self._find(("li",), SCOPE_STOP | {"ul", "ol"})
            if i > 0:
                self._pop_through(i)
        if tag in CLOSES_P:
            i = self._find(("p",), SCOPE_STOP)
            if i > 0:
                self._pop_through(i)
        self._push(tag, void=tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing flag on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID_ELEMENTS:
            return
        if tag in CELLS or tag == "tr" or tag in ("tbody", "thead", "tfoot"):
            stop = ("table",)
        elif tag == "table":
            stop = ()
        else:
            stop = ("table", "td", "th")
        i = self._find((tag,), stop)
        if i > 0:
            self._pop_through(i)

    def handle_data(self, data):
        if self.stack[-1].tag in TABLE_CONTEXT and data.strip(HTML_SPACE):
            # Browsers move stray text out of a table; it is not table content.
            return
        self.chunks.append(data)

    def close(self):
        super().close()
        self.finish()

    def finish(self):
        self._pop_through(1)
        self.root.end = len(self.chunks)


# Markup the fast tokenizer accepts: start tags with plainly written attributes,
# end tags, comments and the doctype.  ASCII white space only, as in the
# standard parser's tag names; anything else sends the page to that parser.
_WS = "[ \t\n\r\f]"
_TOKEN = re.compile(
    "<(?:"
    "(?P<start>[a-zA-Z][a-zA-Z0-9]*)"
    f"(?:{_WS}+[a-zA-Z_:][-a-zA-Z0-9_:.]*"
    f"(?:{_WS}*={_WS}*(?:\"[^\"]*\"|'[^']*'|[^\\s\"'=<>`]+))?)*"
    f"{_WS}*(?P<selfclose>/?)>"
    f"|/(?P<end>[a-zA-Z][a-zA-Z0-9]*){_WS}*>"
    "|!--.*?--\\s*>"
    "|![dD][oO][cC][tT][yY][pP][eE][^>]*>"
    ")", re.S)
# Raw text of script and style runs to the first matching end tag.
_RAW_END = {tag: re.compile(r"</\s*%s\s*>" % tag, re.I) for tag in ("script", "style")}
START, END, DATA = 0, 1, 2


def _fast_tokens(html: str) -> list | None:
    """Start, end and data tokens of ``html``, or None if it holds markup the
    pattern does not cover."""
    out = []
    i, n = 0, len(html)
    find = html.find
    while i < n:
        j = find("<", i)
        if j < 0:
            out.append((DATA, unescape(html[i:])))
            break
        if j > i:
            out.append((DATA, unescape(html[i:j])))
        m = _TOKEN.match(html, j)
        if m is None:
            return None
        i = m.end()
        tag = m.group("start")
        if tag is not None:
            tag = tag.lower()
            out.append((START, tag))
            raw_end = _RAW_END.get(tag)
            if raw_end is not None and not m.group("selfclose"):
                close = raw_end.search(html, i)
                if close is None:
                    return None
                if close.start() > i:
                    out.append((DATA, html[i:close.start()]))
                out.append((END, tag))
                i = close.end()
        elif m.group("end") is not None:
            out.append((END, m.group("end").lower()))
    return out


def _build(html: str) -> _TreeBuilder:
    builder = _TreeBuilder()
    tokens = _fast_tokens(html)
    if tokens is None:
        builder.feed(html)
        builder.close()
        return builder
    start, end, data = builder.handle_starttag, builder.handle_endtag, builder.handle_data
    for kind, value in tokens:
        if kind == START:
            start(value, ())
        elif kind == END:
            end(value)
        else:
            data(value)
    builder.finish()
    return builder


def _text(builder: _TreeBuilder, el: _Element) -> str:
    return "".join(builder.chunks[el.start:el.end])


def chart_cell_texts(html: str | None) -> list[str] | None:
    """Text of every entry cell of a chart page, in document order."""
    if html is None:
        return None
    b = _build(html)
    out = []
    for el in b.elements:
        if el.tag != "td" or el.prev_tag != "td":
            continue
        anc = el.parent
        while anc is not None:
            if anc.tag == "td" and anc.child_index == 0:
                out.append(_text(b, el))
                break
            anc = anc.parent
    return out


def styled_table_texts(html: str | None) -> list[str] | None:
    """Text of every table that directly follows a style element, in document order."""
    if html is None:
        return None
    b = _build(html)
    return [_text(b, el) for el in b.elements if el.tag == "table" and el.prev_tag == "style"]
