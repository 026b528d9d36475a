"""Node selection on messy stored pages."""
from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st

from hitlex.sources import html_dom

CHART = """<table><tr>
  <td><table>
    <tr><td>1.</td><td>Mari - <b>Öö</b> (100)</td></tr>
    <tr><td>2.<td>Jaan &amp; Co - Sun (50)
  </table></td>
  <td><table><tr><td>1.</td><td>Other - Ignored (99)</td></tr></table></td>
</tr></table>"""

LYRICS = """<body><table><tr><td>menu</td></tr></table>
<style>p{}</style><table><tr><td>Ilus öö<script>/* ad */</script></td></tr></table></body>"""


def test_chart_cells_follow_browser_tree():
    cells = html_dom.chart_cell_texts(CHART)
    # The unclosed last cell runs to the end of its table, white space included.
    assert cells == ["Mari - Öö (100)", "Jaan & Co - Sun (50)\n  "]


def test_unclosed_cells_are_closed_by_next_row():
    html = ("<table><tr><td><table><tr><td>8.<td>A - B ( 7 )<tr><td>9.</td><td>C - D</td></tr>"
            "</table></td><td>x</td></tr></table>")
    assert html_dom.chart_cell_texts(html) == ["A - B ( 7 )", "C - D"]


def test_three_cells_in_a_row_give_two_matches():
    html = "<table><tr><td><table><tr><td>1</td><td>a</td><td>b</td></tr></table></td></tr></table>"
    assert html_dom.chart_cell_texts(html) == ["a", "b"]


def test_outer_first_cell_required():
    html = "<table><tr><td>x</td><td><table><tr><td>1</td><td>a</td></tr></table></td></tr></table>"
    # The inner cell lies in the second outer cell; the second outer cell itself
    # follows a cell but has no first-child cell around it.
    assert html_dom.chart_cell_texts(html) == []


def test_styled_table_keeps_script_text():
    assert html_dom.styled_table_texts(LYRICS) == ["Ilus öö/* ad */"]


def test_only_immediate_sibling_style_counts():
    html = "<style>a{}</style><div></div><table><tr><td>x</td></tr></table><style></style>\n<table><tr><td>y</td></tr></table>"
    assert html_dom.styled_table_texts(html) == ["y"]


def test_void_elements_are_siblings():
    html = "<style></style><br><table><tr><td>x</td></tr></table>"
    assert html_dom.styled_table_texts(html) == []


def test_stray_table_text_is_moved_out():
    html = "<style></style><table>junk<tr><td>x</td></tr></table>"
    assert html_dom.styled_table_texts(html) == ["x"]


def test_end_tag_inside_script_is_text():
    html = "<style></style><table><tr><td>a<script>if(x)</p></td>;</script>b</td></tr></table>"
    assert html_dom.styled_table_texts(html) == ["aif(x)</p></td>;b"]


def test_entities_and_nbsp_decoded():
    html = "<table><tr><td><table><tr><td>1</td><td>A&nbsp;&amp;&#246;</td></tr></table></td></tr></table>"
    assert html_dom.chart_cell_texts(html) == ["A\xa0&ö"]


def test_null_page():
    assert html_dom.chart_cell_texts(None) is None
    assert html_dom.styled_table_texts(None) is None


class _Events(HTMLParser):
    """Token stream of the standard library parser, self-closing tags as start tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events = []

    def handle_starttag(self, tag, attrs):
        self.events.append((html_dom.START, tag))

    def handle_startendtag(self, tag, attrs):
        self.events.append((html_dom.START, tag))

    def handle_endtag(self, tag):
        self.events.append((html_dom.END, tag))

    def handle_data(self, data):
        self.events.append((html_dom.DATA, data))


def _standard_events(html):
    parser = _Events()
    parser.feed(html)
    parser.close()
    return parser.events


# Fragments of well-formed and broken markup, combined at random.
FRAGMENTS = [
    "<td>", "</td>", "<TD class=x>", "<tr>", "</tr >", "<table>", "</table>", "<b>", "</B>",
    "<br/>", "<br />", "<img src='a>b'>", '<a href="x" id=y>', "<a href=x/>", "<p>", "<li>",
    "<style>", "</style>", "<style/>", "<script>/* </td> */</script>", "<script>", "</ script>",
    "<!-- c -->", "<!-- -- >", "<!--", "<!DOCTYPE html>", "<!x>", "<?pi?>", "< td>", "</>",
    "<td\xa0>", "<a b==c>", "<a\tb='1'\n>", "</td\x0b>", "<", ">", "&amp;", "&", "&#246;",
    "&auml", "&nbsp;x", "text", " ", "\n", "\xa0", "õäöü", "1.", " - ", "(45)",
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_fast_tokens_equal_standard_parser(parts):
    html = "".join(parts)
    tokens = html_dom._fast_tokens(html)
    if tokens is not None:
        assert tokens == _standard_events(html)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_selection_does_not_depend_on_tokenizer(parts):
    html = "".join(parts)
    slow = html_dom._TreeBuilder()
    slow.feed(html)
    slow.close()
    fast = html_dom._build(html)
    assert [(e.tag, e.prev_tag, e.start, e.end) for e in fast.elements] == \
        [(e.tag, e.prev_tag, e.start, e.end) for e in slow.elements]
    assert fast.chunks == slow.chunks


def test_unusual_markup_falls_back_to_standard_parser():
    assert html_dom._fast_tokens("<td>a</td>") is not None
    assert html_dom._fast_tokens("<td>a < b</td>") is None
    assert html_dom._fast_tokens("<style>unterminated") is None
    assert html_dom.chart_cell_texts("<table><tr><td><table><tr><td>1.</td><td>a < b</td></tr>"
                                     "</table></td></tr></table>") == ["a < b"]
