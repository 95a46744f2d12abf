"""Trees of broken pages, worked out by hand from the rules that browsers use."""

from __future__ import annotations

import pytest

from caselens.functions import browser
from caselens.functions.html import Element


def tree(node) -> str:
    if not isinstance(node, Element):
        return str(node)
    inner = "".join(tree(x) for x in node.children)
    return inner if node.tag == "#document" else f"<{node.tag}>{inner}</{node.tag}>" if node.tag not in browser.VOID_ELEMENTS else f"<{node.tag}>"


@pytest.mark.parametrize("page, want", [
    # Rows and cells outside a table are no elements.
    ("<tr><td>a</td></tr>", "a"),
    ("<div><td>a</div>b", "<div>a</div>b"),
    # Missing groups and rows are added, missing ends implied.
    ("<table><tr><td>a<td>b<tr><td>c</table>d", "<table><tbody><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></tbody></table>d"),
    ("<table><td>a<tbody><tr><th>b</table>", "<table><tbody><tr><td>a</td></tr></tbody><tbody><tr><th>b</th></tr></tbody></table>"),
    ("<table><caption>t<tr><td>a</table>", "<table><caption>t</caption><tbody><tr><td>a</td></tr></tbody></table>"),
    ("<table><col><tr><td>a</table>", "<table><colgroup><col></colgroup><tbody><tr><td>a</td></tr></tbody></table>"),
    # What stands between rows moves in front of the table.
    ("<table>a<tr>b<td>c</td>d</tr></table>", "abd<table><tbody><tr><td>c</td></tr></tbody></table>"),
    ("<table><div>a</div><tr><td>b</table>", "<div>a</div><table><tbody><tr><td>b</td></tr></tbody></table>"),
    ("<table> <tr> <td>a</td> </tr></table>", "<table> <tbody><tr> <td>a</td> </tr></tbody></table>"),
    ("<table><tr><a>x</a><td>y</table>", "<a>x</a><table><tbody><tr><td>y</td></tr></tbody></table>"),
    # A table in a cell, and one straight inside another.
    ("<table><tr><td><table><tr><td>a</table>b</table>", "<table><tbody><tr><td><table><tbody><tr><td>a</td></tr></tbody></table>b</td></tr></tbody></table>"),
    ("<table><table><tr><td>a</table>", "<table></table><table><tbody><tr><td>a</td></tr></tbody></table>"),
    # Links don't nest, and end in front of a block that they don't close.
    ("<a>x<a>y</a>z", "<a>x</a><a>y</a>z"),
    ("<a>x<div>y</a>z</div>", "<a>x</a><div><a>y</a>z</div>"),
    ("<p><a>x</p><p>y</a>z", "<p><a>x</a></p><p><a>y</a>z</p>"),
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<a>1<b>2<div>3</a>4", "<a>1<b>2</b></a><b><div><a>3</a>4</div></b>"),
    # Formatting doesn't leave its cell.
    ("<table><tr><td><a>x<td>y</table>z", "<table><tbody><tr><td><a>x</a></td><td>y</td></tr></tbody></table>z"),
    ("<a>x<table><tr><td>y</table>z", "<a>x<table><tbody><tr><td>y</td></tr></tbody></table>z</a>"),
    # Lists, paragraphs and headings.
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "<ul><li>a</li><li>b<ul><li>c</li></ul></li><li>d</li></ul>"),
    ("<p>a<div>b</div></p>", "<p>a</p><div>b</div><p></p>"),
    ("<h1>a<h2>b</h1>c", "<h1>a</h1><h2>b</h2>c"),
    ("a</table></td></tr></div></span>b", "ab"),
    ("a<br/>b</br>c<div/>d", "a<br>b<br>c<div>d</div>"),
    ("", ""),
])
def test_trees(page, want):
    assert tree(browser.parse(page)) == want


def test_links_of_broken_result_pages():
    links = lambda page: [(x["link_text"], x["cells"]) for x in browser.case_links(page)]
    assert links("<tr><td><a class=caseName>A</a></td><td>court</td></tr>") == [("A", [])]
    assert links("<table><tr><td><a class=caseName>A<td>court<tr><td><a class=caseName>B</table>") == [("A", ["A", "court"]), ("B", ["B"])]
    assert links("<table><tr><a class=caseName>A</a><td>court</table>") == [("A", [])]
    assert links("<table><tr><td><a class=caseName>A<a class=caseName>B</a></td></table>") == [("A", ["AB"]), ("B", ["AB"])]


def test_deep_and_odd_pages_end():
    assert browser.parse("<div>" * 5000 + "x").text_content() == "x"
    assert browser.parse("<b><i><a>" * 200 + "<p>" * 50 + "x</a></i></b>" * 20).text_content().count("x") == 20
    assert browser.case_links(None) == [] and not browser.has_content(None)
