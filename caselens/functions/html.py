"""A small HTML tag tree over the standard library's ``html.parser``.

This is the per-row helper behind the page-parsing UDFs.  It reads stored
judgment pages as they stand, without the repairs of a browser: void elements
have no children, an end tag closes the nearest open element of that name and
everything opened inside it, an end tag with no open match is ignored, and no
``html`` or ``body`` element is invented.  ``caselens.functions.browser`` builds
the tree of a browser on top of it.

Entities are decoded; comments and the contents of ``script`` and ``style``
are kept out of all text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Comment(str):
    """A comment node; never part of text."""


class RawText(str):
    """Contents of script or style; never part of text."""


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- navigation -------------------------------------------------------
    def iter_elements(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def iter_strings(self):
        """Descendant text nodes in document order, without comments or
        script and style contents."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif not isinstance(node, (Comment, RawText)):
                yield node

    def find(self, pred):
        for el in self.iter_elements():
            if pred(el):
                return el
        return None

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def single_string(self):
        """The one string this element holds: a lone text child, or the lone
        string of a lone child element; else None."""
        node = self
        while True:
            if len(node.children) != 1:
                return None
            child = node.children[0]
            if isinstance(child, Element):
                node = child
                continue
            return None if isinstance(child, RawText) else child

    def next_sibling_element(self, tag: str):
        if self.parent is None:
            return None
        siblings = self.parent.children
        idx = next(i for i, n in enumerate(siblings) if n is self)
        for node in siblings[idx + 1:]:
            if isinstance(node, Element) and node.tag == tag:
                return node
        return None

    # -- text -------------------------------------------------------------
    def text_lines(self) -> str:
        """Text nodes stripped, empty ones dropped, joined with LF."""
        return "\n".join(s for s in (t.strip() for t in self.iter_strings()) if s)

    def joined_text(self, sep: str = "") -> str:
        """Text nodes stripped, empty ones dropped, joined with ``sep``."""
        return sep.join(s for s in (t.strip() for t in self.iter_strings()) if s)

    def text_content(self) -> str:
        """All text nodes concatenated as they are."""
        return "".join(self.iter_strings())


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self._in_text = False  # the last event was text

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # "<![...]>" outside foreign content is a comment.
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        el = Element(tag, values, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        # The parser may deliver one run of text in several pieces (around a
        # bare "<", for instance); pieces with no tag or comment between them
        # form one text node.  Any tag event, even an ignored end tag, ends it.
        parent = self.stack[-1]
        kind = RawText if parent.tag in RAW_TEXT_ELEMENTS else str
        last = parent.children[-1] if parent.children else None
        if self._in_text and last is not None and type(last) is kind:
            parent.children[-1] = kind(last + data)
        else:
            parent.children.append(kind(data))
        self._in_text = True

    def handle_comment(self, data):
        self._in_text = False
        self.stack[-1].children.append(Comment(data))

    def handle_decl(self, decl):
        self._in_text = False

    def handle_pi(self, data):
        self._in_text = False

    def unknown_decl(self, data):
        self._in_text = False


def parse(html: str | None) -> Element:
    builder = TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _has_class(name):
    return lambda el: name in el.classes


def _has_id(name):
    return lambda el: el.attrs.get("id") == name


def main_container(root: Element, selectors=(".PDF_box", "#content", "body")) -> Element:
    """The first element matching the first selector that matches anything;
    selector order decides, and an empty container still wins."""
    for sel in selectors:
        if sel.startswith("."):
            pred = _has_class(sel[1:])
        elif sel.startswith("#"):
            pred = _has_id(sel[1:])
        else:
            pred = (lambda name: lambda el: el.tag == name)(sel)
        el = root.find(pred)
        if el is not None:
            return el
    return root


_CAUSE_LABEL = re.compile(r"案\s*由")


def _parts(el: Element):
    """The parts of a judgment page that an element may stand for."""
    el_id, tag, css = el.attrs.get("id"), el.tag, el.attrs.get("class") or ""
    yield {"ahdiv": "docket", "aydiv": "cause"}.get(el_id)
    yield "title" if "PDF_title" in el.classes else None
    if tag == "td" and _CAUSE_LABEL.search(el.single_string() or ""):
        yield "cause label"
    if tag == "h4" and "clearfix" in css:
        label = el.find(lambda x: x.tag == "span")
        yield "court" if label is not None and "审理法院" in label.text_content() else None


def page_fields(html: str | None, whole: bool = False) -> dict:
    """Main text and labelled metadata of one stored judgment page.

    One walk over the page notes the first element for each part; the fields
    are read from those.  ``case_no`` is the raw docket element text; the
    fallback to the first docket number in the main text is applied by the
    caller.  ``whole`` adds ``page_text``, the text of the whole page.
    """
    root, first = parse(html), {}
    for el in root.iter_elements():
        for part in _parts(el):
            first.setdefault(part, el)

    def read(el: Element | None, sep: str = "") -> str:
        return "" if el is None else el.joined_text(sep)

    cause, court = first.get("cause label"), first.get("court")
    link = court and court.find(lambda x: x.tag == "a")
    return {
        "text": main_container(root).text_lines(),
        "case_no": read(first.get("docket")),
        "cause": read(first.get("cause")) or read(cause and cause.next_sibling_element("td")),
        "court": read(link) if link else read(court, " "),
        "title": read(first.get("title")),
        **({"page_text": root.text_lines()} if whole else {}),
    }
