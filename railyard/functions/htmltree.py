"""A small tolerant HTML tree for the extractions that depend on nesting.

Drop-down options, train cards with their links, and detail-page tables need
to know which element encloses which, which a regular expression cannot see.
These helpers parse one page with the standard library's ``html.parser`` and
are called from Arrow-batched pandas UDFs, one page at a time, on executors.

Tolerance rules follow what browsers do for the common cases: void elements
never open, ``<x/>`` on a non-void element opens it, an end tag closes the
nearest open element of that name (a stray one is ignored), and a new
``td``/``th``/``tr``/``option``/``p``/``li`` closes the previous one.
Comments are dropped, as is the content of ``script`` and ``style``.
Character references are decoded in text and attribute values.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW = frozenset(("script", "style"))
TRAIN_NO_RX = re.compile(r"Train No:\s*([0-9]+)", re.IGNORECASE)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs=None, parent=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.children = []
        self.parent = parent

    def iter(self):
        """Elements of the subtree in document order (self first)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def pieces(self):
        """Text pieces of the subtree in document order."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        """Visible text: pieces separated by tags, white space collapsed, trimmed."""
        return " ".join(" ".join(self.pieces()).split())

    def text_content(self) -> str:
        """Raw text content (pieces concatenated, nothing trimmed)."""
        return "".join(self.pieces())

    def ancestor(self, tags):
        node = self.parent
        while node is not None and node.tag not in tags:
            node = node.parent
        return node

    def first_text_child(self):
        for c in self.children:
            if isinstance(c, str):
                return c
        return None


_CLOSES = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "section", "td", "th", "body"}),
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]

    def _implicit_close(self, tag):
        rule = _CLOSES.get(tag)
        if not rule:
            return
        closes, scope = rule
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in closes:
                del self.stack[i:]
                return
            if t in scope:
                return

    def handle_starttag(self, tag, attrs):
        self._implicit_close(tag)
        parent = self.stack[-1]
        node = Node(tag, {k: ("" if v is None else v) for k, v in reversed(attrs)}, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag in RAW:
            return
        if top.children and isinstance(top.children[-1], str):
            top.children[-1] += data
        else:
            top.children.append(data)


# One plain tag (attribute values quoted), comment or document type.
_ATTRIBUTE = r"""[ \t\n]+([A-Za-z][A-Za-z0-9_:\-]*)(?:=(?:"([^"]*)"|'([^']*)'))?"""
_PLAIN = re.compile(
    rf"<([A-Za-z][A-Za-z0-9]*)((?:{_ATTRIBUTE.replace('([', '(?:[')})*)[ \t\n]*(/?)>"
    r"|</([A-Za-z][A-Za-z0-9]*)[ \t\n]*>|<!--(?!-?>)(?:[^-]|-(?!-))*-->|<!(?i:doctype) [^<>]*>"
)
_ATTRIBUTE_RX = re.compile(_ATTRIBUTE)
_OTHER_REF = re.compile("&(?!amp;)")
# Elements whose content may not be markup; of these, only plain scripts, styles and titles are read here.
_RAW_END = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "title")}
_UNUSUAL = frozenset("textarea iframe noembed noframes noscript xmp plaintext svg math".split())


def _plain_tree(html: str) -> Node | None:
    """The tree of a page made of plain markup only, read several times faster; null for any other page."""
    builder = _TreeBuilder()
    at = 0
    while (tag_at := html.find("<", at)) >= 0:
        if tag_at > at:
            text = html[at:tag_at]
            builder.handle_data(unescape(text) if "&" in text else text)
        m = _PLAIN.match(html, tag_at)
        if m is None:
            return None
        at = m.end()
        if m[1]:
            tag, attrs = m[1].lower(), []
            if m[2]:
                for name, double, single in _ATTRIBUTE_RX.findall(m[2]):
                    value = double or single
                    if "&" in value:
                        if _OTHER_REF.search(value):
                            return None
                        value = value.replace("&amp;", "&")
                    attrs.append((name.lower(), value))
            if tag in _UNUSUAL:
                return None
            builder.handle_starttag(tag, attrs)
            if tag in _RAW_END:
                end = _RAW_END[tag].search(html, at)
                if m[3] or end is None or html[end.end() : end.end() + 1] != ">" or "<!--" in html[at : end.start()]:
                    return None
                if tag in RAW:
                    at = end.start()
                elif html.find("<", at) != end.start():
                    return None
        elif m[4]:
            builder.handle_endtag(m[4].lower())
    if at < len(html):
        builder.handle_data(unescape(html[at:]))
    return builder.root


def parse(html: str) -> Node:
    plain = _plain_tree(html or "")
    if plain is not None:
        return plain
    b = _TreeBuilder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        # A page the parser cannot finish keeps what was built so far.
        pass
    return b.root


# ------------------------------------------------------------ extractions


def select_options(html: str, select_id: str = "startStation"):
    """(value, label) of each option of the first select with that id."""
    root = parse(html)
    for el in root.iter():
        if el.tag == "select" and el.attrs.get("id") == select_id:
            return [
                (o.attrs.get("value"), o.text_content())
                for o in el.iter() if o.tag == "option"
            ]
    return []


LINK_WORDS = ("Detail", "Schedule", "Train")


def train_cards(html: str, marker: str = "Train No", link_words=LINK_WORDS):
    """(train_no, href) per card, in document order; cards without a number are skipped."""
    root = parse(html)
    out = []
    for el in root.iter():
        if el is root:
            continue
        first = el.first_text_child()
        if first is None or marker not in first:
            continue
        block = el.ancestor(("div", "section"))
        m = TRAIN_NO_RX.search(el.text())
        if m is None and block is not None:
            m = TRAIN_NO_RX.search(block.text())
        if m is None:
            continue
        href = None
        links = [a for a in el.iter() if a.tag == "a" and a is not el]
        chosen = next((a for a in links if any(w in a.text() for w in link_words)), None)
        if chosen is None and block is not None:
            chosen = next((a for a in block.iter() if a.tag == "a"), None)
        if chosen is not None:
            href = chosen.attrs.get("href")
        out.append((m.group(1), href))
    return out


def first_table_rows(html: str, usable_phrase: str = "arrival time"):
    """(usable, rows): td texts of each row of the first table, and whether any
    table's text contains the phrase (ignoring case)."""
    root = parse(html)
    tables = [el for el in root.iter() if el.tag == "table"]
    usable = any(usable_phrase in t.text().lower() for t in tables)
    rows = []
    if tables:
        first = tables[0]
        for el in first.iter():
            if el.tag == "tr" and el.ancestor(("table",)) is first:
                rows.append([c.text() for c in el.children if isinstance(c, Node) and c.tag == "td"])
    return usable, rows
