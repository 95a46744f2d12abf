"""The tag tree that a browser builds from a page.

Browsers repair broken markup by fixed rules.  This builder follows those that
decide where links, rows and text end up: rows and cells outside a table are
dropped, missing row groups are added, what stands between rows moves in front
of the table, and a link or other formatting that is closed in the wrong place,
or not at all, goes on in the elements that follow.
"""

from __future__ import annotations

from caselens.functions.html import VOID_ELEMENTS, Element, RawText, RAW_TEXT_ELEMENTS, TreeBuilder

ROW_GROUPS = frozenset(("tbody", "thead", "tfoot"))
CELLS = frozenset(("td", "th"))
TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "col", "colgroup", "tr"}
# Elements in which loose text and other content is moved in front of the table.
FOSTERING = ROW_GROUPS | {"table", "tr"}
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Blocks that end an open paragraph.
BLOCKS = HEADINGS | frozenset((
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "header hgroup hr main menu nav ol p pre search section summary ul"
).split())
ISLANDS = frozenset(("applet", "marquee", "object"))
# Elements that bound the search for an open element.
SCOPE = CELLS | ISLANDS | {"#document", "caption", "html", "table", "template"}
SPECIAL = BLOCKS | SCOPE | TABLE_PARTS | frozenset((
    "area base body br button col dd dt embed head iframe img input li link meta noscript param script select source style "
    "textarea title track wbr"
).split())
IMPLIED_ENDS = frozenset(("dd", "dt", "li", "optgroup", "option", "p", "rb", "rp", "rt", "rtc"))
HEAD_ONLY = frozenset("base head link meta noscript script style template title".split())


class BrowserTree(TreeBuilder):
    def __init__(self) -> None:
        super().__init__()
        # Open formatting elements, which go on where their parent ends; None begins a cell.
        self.formatting: list[Element | None] = []
        self.quirks = True

    def handle_decl(self, decl: str) -> None:
        super().handle_decl(decl)
        self.quirks = decl.lower().split() != ["doctype", "html"]

    # -- where things are --------------------------------------------------
    def in_scope(self, names, more=()) -> bool:
        for el in reversed(self.stack):
            if el.tag in names:
                return True
            if el.tag in SCOPE or el.tag in more:
                return False
        return False

    def in_table(self, *names: str) -> bool:
        """Whether one of the elements is open in the innermost table."""
        for el in reversed(self.stack):
            if el.tag in names:
                return True
            if el.tag in ("table", "#document", "template"):
                return False
        return False

    def mode(self) -> str:
        """The innermost part of a table that is open, or an empty string."""
        for el in reversed(self.stack):
            if el.tag in FOSTERING or el.tag in CELLS or el.tag in ("caption", "colgroup"):
                return el.tag
            if el.tag == "template":
                break
        return ""

    # -- building ----------------------------------------------------------
    def place(self, node, parent: Element, foster: bool = True) -> None:
        """Add ``node`` to ``parent``, or in front of its table."""
        where = None
        if foster and parent.tag in FOSTERING:
            table = next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == "table")
            where = self.stack[table]
            parent = where.parent or self.stack[table - 1]
        if isinstance(node, Element):
            node.parent = parent
        at = next((i for i, x in enumerate(parent.children) if x is where), len(parent.children))
        # Text that meets text becomes one node.
        before = parent.children[at - 1] if at else None
        if type(node) is str and type(before) is str:
            parent.children[at - 1] = before + node
        else:
            parent.children.insert(at, node)

    def insert(self, tag: str, attrs: dict, foster: bool = True) -> Element:
        el = Element(tag, attrs, None)
        self.place(el, self.stack[-1], foster)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)
        return el

    def pop_to(self, *names: str) -> None:
        while self.stack.pop().tag not in names:
            pass

    def clear_to(self, *names: str) -> None:
        while self.stack[-1].tag not in (*names, "template", "#document"):
            self.stack.pop()

    def end_implied(self, but: str = "") -> None:
        while self.stack[-1].tag in IMPLIED_ENDS and self.stack[-1].tag != but:
            self.stack.pop()

    def end_paragraph(self) -> None:
        if self.in_scope(("p",), ("button",)):
            self.end_implied("p")
            self.pop_to("p")

    def end_cell(self) -> None:
        self.end_implied()
        self.pop_to(*CELLS, "caption")
        while self.formatting and self.formatting.pop() is not None:
            pass

    def reopen_formatting(self) -> None:
        """Open again the formatting that an ended block has cut short."""
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and not any(x is self.formatting[at - 1] for x in self.stack):
            at -= 1
        for i in range(at, len(self.formatting)):
            old = self.formatting[i]
            self.formatting[i] = self.insert(old.tag, dict(old.attrs))

    # -- start tags ----------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self.start(tag, {k: v or "" for k, v in reversed(attrs)})

    def handle_startendtag(self, tag, attrs):
        # A slash does not close an HTML element.
        self.handle_starttag(tag, attrs)

    def start(self, tag: str, attrs: dict) -> None:
        mode = self.mode()
        if mode in CELLS or mode == "caption":
            if tag in TABLE_PARTS:
                self.end_cell()
                return self.start(tag, attrs)
        elif mode == "colgroup":
            if tag == "col":
                self.insert(tag, attrs, foster=False)
                return None
            self.clear_to("colgroup")
            self.stack.pop()
            return self.start(tag, attrs)
        elif mode:
            return self.start_in_table(mode, tag, attrs)
        elif tag in TABLE_PARTS:
            return None
        return self.start_in_body(tag, attrs)

    def start_in_table(self, mode: str, tag: str, attrs: dict) -> None:
        if tag in TABLE_PARTS:
            self.clear_to(mode)
            inner = {"tr": CELLS, "table": ROW_GROUPS | {"caption", "col", "colgroup"}}.get(mode, {"tr"})
            if tag in inner:
                if tag == "col":
                    self.insert("colgroup", {}, foster=False)
                self.insert(tag, attrs, foster=False)
                if tag in CELLS or tag == "caption":
                    self.formatting.append(None)
                return
            if mode == "table":
                self.insert("tbody", {}, foster=False)
            elif mode != "tr" and tag in CELLS:
                self.insert("tr", {}, foster=False)
            else:
                self.stack.pop()
            self.start(tag, attrs)
        elif tag == "table":
            self.pop_to("table")
            self.start(tag, attrs)
        elif tag in RAW_TEXT_ELEMENTS or tag == "template" or tag == "input" and attrs.get("type", "").lower() == "hidden":
            self.insert(tag, attrs, foster=False)
        elif tag == "form":
            self.insert(tag, attrs, foster=False)
            self.stack.pop()
        else:
            self.start_in_body(tag, attrs)

    def start_in_body(self, tag: str, attrs: dict) -> None:
        if tag in ("html", "head", "body"):
            if tag == "body" and self.stack[-1].tag == "head":
                self.stack.pop()
            if not any(x.tag in (tag, "body") for x in self.stack):
                self.insert(tag, attrs)
            return
        if self.stack[-1].tag == "head" and tag not in HEAD_ONLY:
            self.stack.pop()
        if tag in BLOCKS or tag == "table" and not self.quirks:
            self.end_paragraph()
            if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
                self.stack.pop()
        elif tag in ("li", "dd", "dt"):
            self.start_item(("li",) if tag == "li" else ("dd", "dt"))
        elif tag not in RAW_TEXT_ELEMENTS and tag != "table":
            if tag in ("option", "optgroup") and self.stack[-1].tag == "option":
                self.stack.pop()
            if tag == "button" and self.in_scope(("button",)):
                self.end_implied()
                self.pop_to("button")
            if tag == "a":
                open_ = self.last_formatting("a")
                if open_ is not None:
                    self.end_formatting("a")
                    self.formatting = [x for x in self.formatting if x is not open_]
                    self.stack = [x for x in self.stack if x is not open_]
            self.reopen_formatting()
        el = self.insert(tag, attrs)
        if tag in FORMATTING:
            self.formatting.append(el)
        elif tag in ISLANDS:
            self.formatting.append(None)

    def start_item(self, names: tuple[str, ...]) -> None:
        for el in reversed(self.stack):
            if el.tag in names:
                self.end_implied(el.tag)
                self.pop_to(el.tag)
                break
            if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                break
        self.end_paragraph()

    # -- end tags ------------------------------------------------------------
    def handle_endtag(self, tag):
        self.end(tag)

    def end(self, tag: str) -> None:
        mode = self.mode()
        if tag in ("html", "body", "col"):
            return
        if mode and (tag in TABLE_PARTS or tag == "table"):
            if not self.in_table(tag):
                return
            if mode in CELLS or mode == "caption":
                self.end_cell()
                if tag not in CELLS and tag != "caption":
                    self.end(tag)
            else:
                self.pop_to(tag)
        elif tag in TABLE_PARTS or tag == "table":
            return
        elif tag == "p":
            if not self.in_scope(("p",), ("button",)):
                self.insert("p", {})
            self.end_paragraph()
        elif tag == "br":
            self.start("br", {})
        elif tag in FORMATTING:
            self.end_formatting(tag)
        elif tag in HEADINGS:
            if self.in_scope(HEADINGS):
                self.end_implied()
                self.pop_to(*HEADINGS)
        elif tag in BLOCKS or tag in ISLANDS or tag in ("button", "dd", "dt", "li"):
            if self.in_scope((tag,), ("ol", "ul") if tag == "li" else ()):
                self.end_implied(tag)
                self.pop_to(tag)
                while tag in ISLANDS and self.formatting and self.formatting.pop() is not None:
                    pass
        else:
            self.end_other(tag)

    def end_other(self, tag: str) -> None:
        for el in reversed(self.stack):
            if el.tag == tag:
                self.end_implied(tag)
                self.pop_to(tag)
                return
            if el.tag in SPECIAL:
                return

    def last_formatting(self, tag: str) -> Element | None:
        for el in reversed(self.formatting):
            if el is None:
                return None
            if el.tag == tag:
                return el
        return None

    def end_formatting(self, tag: str) -> None:
        """End a formatting element.  If blocks were opened inside it, it ends
        in front of them and a copy of it holds what the outermost contains."""
        index = lambda some, el: next((i for i, x in enumerate(some) if x is el), -1)
        if self.stack[-1].tag == tag and index(self.formatting, self.stack[-1]) < 0:
            self.stack.pop()
            return
        for _ in range(8):
            old = self.last_formatting(tag)
            if old is None:
                return self.end_other(tag)
            top = index(self.stack, old)
            if top < 0:
                del self.formatting[index(self.formatting, old)]
                return None
            if any(x.tag in SCOPE for x in self.stack[top + 1 :]):
                return None
            block = next((x for x in self.stack[top:] if x.tag in SPECIAL), None)
            if block is None:
                del self.stack[top:]
                del self.formatting[index(self.formatting, old)]
                return None
            # Formatting between the two is copied around the block, the innermost first.
            last, mark = block, None
            for steps, el in enumerate(reversed(self.stack[top + 1 : index(self.stack, block)]), 1):
                at = index(self.formatting, el)
                if at >= 0 and steps > 3:
                    del self.formatting[at]
                    at = -1
                if at < 0:
                    del self.stack[index(self.stack, el)]
                    continue
                copy = Element(el.tag, dict(el.attrs), None)
                self.formatting[at] = self.stack[index(self.stack, el)] = copy
                mark = copy if mark is None else mark
                self.move(last, copy)
                last = copy
            if last.parent is not None:
                last.parent.children = [x for x in last.parent.children if x is not last]
            self.place(last, self.stack[top - 1])
            copy = Element(old.tag, dict(old.attrs), None)
            for child in block.children:
                if isinstance(child, Element):
                    child.parent = copy
            copy.children, block.children = block.children, []
            self.move(copy, block)
            at = index(self.formatting, old)
            if mark is None:
                self.formatting[at] = copy
            else:
                self.formatting.insert(index(self.formatting, mark) + 1, copy)
                del self.formatting[at]
            self.stack.remove(old)
            self.stack.insert(index(self.stack, block) + 1, copy)
        return None

    @staticmethod
    def move(el: Element, parent: Element) -> None:
        if el.parent is not None:
            el.parent.children = [x for x in el.parent.children if x is not el]
        el.parent = parent
        parent.children.append(el)

    # -- text ------------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        here = self.stack[-1]
        if here.tag in RAW_TEXT_ELEMENTS:
            here.children.append(RawText(data))
        elif here.tag in FOSTERING and not data.strip():
            self.place(data, here, foster=False)
        else:
            if here.tag == "head" and data.strip():
                self.stack.pop()
            self.reopen_formatting()
            self.place(data, self.stack[-1])


def parse(html: str | None) -> Element:
    builder = BrowserTree()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


# Containers that mark a fetched page as carrying judgment content.
CONTENT_IDS = ("content", "Content")
CONTENT_CLASSES = ("detail", "detailContent", "pdf_container")


def _is_content(el: Element) -> bool:
    name = el.attrs.get("id")
    if name in CONTENT_IDS or any(x in CONTENT_CLASSES for x in el.classes):
        return True
    return el.tag == "div" and name is not None and ("Detail" in name or "content" in name)


def has_content(html: str | None) -> bool:
    return html is not None and parse(html).find(_is_content) is not None


def case_links(html: str | None) -> list[dict]:
    """Every ``a`` whose class list has ``caseName``, in document order, with
    its href, stripped text and the stripped cell texts of its row."""
    out = []
    for el in parse(html).iter_elements():
        if el.tag != "a" or "caseName" not in el.classes:
            continue
        row = el.parent
        while row is not None and row.tag != "tr":
            row = row.parent
        cells = [] if row is None else [td.text_content().strip() for td in row.iter_elements() if td.tag == "td"]
        out.append({"href": el.attrs.get("href"), "link_text": el.text_content().strip(), "cells": cells})
    return out
