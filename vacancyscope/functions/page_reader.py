"""Reads the fields of an advert page in one pass over its tags.

``read_page`` walks through the tags with a stack of open elements, as a browser does: a new cell
ends the cell before it, a new paragraph or block ends an open paragraph, an end tag also
ends what was left open inside its element, but never a cell, row or table around it. On the way it notes where the text of
headings, cells, paragraphs, bold texts and links begins and ends. Each tag costs the same
however broken the page is, so a page twice as long takes twice the time.

Text means everything inside an element with inner tags removed and character references
decoded. Comments, scripts and styles are no text. What a cut-off page leaves open ends with the page.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

#: A comment, a tag with quoted attribute values, or a declaration. Repeats are possessive, so none is read twice.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)"""
                     r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(>?)"""
                     r"""|<[!?/][^>]*+>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
_RAW_END = {tag: re.compile(rf"</{tag}\b", re.I) for tag in ("script", "style")}
#: References to impossible numbers, longer than Python reads.
_HUGE_NUMBER = re.compile(r"&#(?:[0-9]{9,}|[xX][0-9a-fA-F]{9,});?")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks whose start ends an open paragraph.
_BLOCKS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                    "ol p pre section table ul".split())
#: Parts of a table, each with those that hold it. Nothing inside them ends them.
_TABLE_PARTS = {"table": (), "tbody": ("table",), "thead": ("table",), "tfoot": ("table",),
                "tr": ("table", "tbody", "thead", "tfoot"), "td": ("table", "tbody", "thead", "tfoot", "tr"),
                "th": ("table", "tbody", "thead", "tfoot", "tr")}
_NOTED = frozenset(("h1", "h3", "td", "th", "p", "b", "a"))

ROLE_LABEL = "Type / Role:"
ROLE_INPUT_CLASS = "j-form-input ie-11-width"


@dataclass
class Element:
    """An element's place among the page's tags and in its text, and the ``p`` or ``td`` that comes next beside it."""

    tag: str
    opened: int
    start: int
    parent: int
    closed: int = 0
    end: int = 0
    next: Element | None = None


@dataclass
class Page:
    """The noted elements of a page by tag, its inputs and role boxes by place, and its whole text."""

    elements: dict[str, list[Element]]
    inputs: list[tuple[int, str | None]]
    boxes: list[int]
    text: str

    def text_of(self, element: Element | None) -> str | None:
        return None if element is None else self.text[element.start:element.end]

    def labelled(self, tag: str, label: str) -> Element | None:
        """The first ``tag`` element whose whole text is ``label``."""
        return next((e for e in self.elements[tag] if e.end - e.start == len(label) and self.text_of(e) == label), None)

    def beside(self, tag: str, label: str) -> str | None:
        """Text of the next cell or paragraph beside the one that reads ``label``."""
        found = self.labelled(tag, label)
        return found and self.text_of(found.next)

    def link_after(self, label: Element | None) -> str | None:
        links = self.elements["a"]
        at = bisect_left(links, label.closed, key=lambda e: e.opened) if label else len(links)
        return self.text_of(links[at]) if at < len(links) else None

    def input_after(self, label: Element | None) -> str | None:
        """Value of the first input after the first role box after ``label``."""
        box = next((at for at in self.boxes if at >= label.closed), None) if label else None
        return None if box is None else next((value for at, value in self.inputs if at > box), None)


def _decoded(text: str) -> str:
    return html.unescape(_HUGE_NUMBER.sub("�", text)) if "&" in text else text


def _attributes(tag: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), _decoded(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


def read_page(page: str) -> Page:
    elements: dict[str, list[Element]] = defaultdict(list)
    inputs, boxes, texts = [], [], []
    stack: list[Element] = []
    places: dict[str, list[int]] = defaultdict(list)  # of each tag's open elements in the stack
    waiting: dict[tuple[int, str], list[Element]] = defaultdict(list)  # for the next of their kind beside them
    length = at = number = 0

    def last(*tags: str) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def close(place: int) -> None:
        while len(stack) > place:
            element = stack.pop()
            places[element.tag].pop()
            element.closed, element.end = number, length

    def follow(element: Element, kind: str) -> None:
        """Let ``element`` wait for the next ``kind`` with its parent; if it is one, those before it have theirs."""
        beside = waiting[element.parent, kind]
        if element.tag == kind:
            for earlier in beside:
                earlier.next = element
            beside.clear()
        beside.append(element)

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            texts.append(_decoded(page[at:found.start()]))
            length += len(texts[-1])
        at = found.end()
        ending, tag, attributes, complete = found.groups()
        if tag is None:
            continue
        if not complete:  # the page was cut off inside this tag
            at = len(page)
            break
        tag = tag.lower()
        number += 1
        if ending:
            place = last(tag)
            if place > last(*_TABLE_PARTS.get(tag, _TABLE_PARTS)):
                close(place)
            continue
        if tag in _RAW_END:
            end = _RAW_END[tag].search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in _TABLE_PARTS and tag != "table":
            around = last(*_TABLE_PARTS[tag])
            if around >= 0:
                close(around + 1)
        elif tag in _BLOCKS and last("p") > last(*_TABLE_PARTS):
            close(last("p"))
        if tag == "input":
            inputs.append((number, _attributes(attributes).get("value")))
        elif tag == "div" and _attributes(attributes).get("class") == ROLE_INPUT_CLASS:
            boxes.append(number)
        if tag in _VOID:
            continue
        element = Element(tag, number, length, stack[-1].opened if stack else 0)
        if tag in _NOTED:
            elements[tag].append(element)
            if tag in ("p", "td", "th"):
                follow(element, "p" if tag == "p" else "td")
        places[tag].append(len(stack))
        stack.append(element)
    if at < len(page):
        texts.append(_decoded(page[at:]))
        length += len(texts[-1])
    number += 1
    close(0)
    return Page(elements, inputs, boxes, "".join(texts))


def read_fields(page: str, cells: Sequence[Sequence[tuple[str, str]]], role: bool) -> tuple[list[str | None], ...]:
    """Title, organisation, the first non-empty text beside the labels of each entry of ``cells``, and the role."""
    read = read_page(page)
    first = lambda values: next((v for v in values if v), None)
    heading = lambda tag: read.text_of(next(iter(read.elements[tag]), None))
    beside = [first(read.beside(tag, label) for tag, label in labels) for labels in cells]
    found = None
    if role:
        p, b = read.labelled("p", ROLE_LABEL), read.labelled("b", ROLE_LABEL)
        found = first(value.replace("\n", "") if value and i == 0 else value for i, value in enumerate(
            (p and read.text_of(p.next), read.link_after(p), read.input_after(b), read.input_after(p))))
    return heading("h1"), heading("h3"), *beside, found
