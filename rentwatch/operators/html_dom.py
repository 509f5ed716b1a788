"""A small element tree and CSS selector matcher for captured pages.

Used inside extraction tasks only: each task parses its own pages with the
standard library's ``html.parser`` and reads fields by selector. Supported
selectors are what the site specs need: tag, ``.class``, ``#id``,
``[a]``, ``[a="v"]``, ``[a*="v"]``, ``:first-child``, ``:nth-child(n)``,
the descendant and ``>`` combinators, and comma groups (matches are
returned in document order).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
NO_TEXT = {"script", "style", "template"}
_WS = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "index", "n_elements")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.index = 0
        self.n_elements = 0

    def get(self, name: str):
        return self.attrs.get(name)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(c for c in reversed(n.children) if isinstance(c, Node))

    def strings(self):
        """Text fragments below this element, skipping scripts and styles."""
        for c in self.children:
            if isinstance(c, Node):
                if c.tag not in NO_TEXT:
                    yield from c.strings()
            else:
                yield c

    def text(self) -> str:
        return "".join(self.strings())

    def element_children(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.n_elements += 1
        node.index = parent.n_elements
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """Element tree of a page; unclosed and truncated markup is tolerated."""
    b = _Builder()
    b.feed(html or "")
    b.close()  # hands over text that was cut off inside an entity or a tag
    return b.root


# ------------------------------------------------------------------ selectors

_TOKEN = re.compile(
    r"""(?:
        (?P<comb>\s*>\s*)
      | (?P<space>\s+)
      | (?P<tag>[a-zA-Z][a-zA-Z0-9-]*|\*)
      | \.(?P<cls>[-\w]+)
      | \#(?P<id>[-\w]+)
      | \[(?P<attr>[-\w]+)\s*(?:(?P<op>\*=|=)\s*"(?P<val>[^"]*)")?\]
      | :(?P<pseudo>first-child|nth-child\((?P<nth>\d+)\))
    )""",
    re.X,
)


class _Compound:
    __slots__ = ("tag", "classes", "attrs", "nth")

    def __init__(self):
        self.tag = None
        self.classes: list[str] = []
        self.attrs: list[tuple] = []
        self.nth = None

    def match(self, n: Node) -> bool:
        if self.tag and self.tag != "*" and n.tag != self.tag:
            return False
        if self.classes:
            cl = n.classes
            if any(c not in cl for c in self.classes):
                return False
        for name, op, val in self.attrs:
            v = n.attrs.get(name)
            if v is None:
                return False
            if op == "=" and v != val:
                return False
            if op == "*=" and val not in v:
                return False
        if self.nth is not None and n.index != self.nth:
            return False
        return True


_CACHE: dict[str, list] = {}


def compile_selector(sel: str) -> list:
    """A comma group as a list of (compounds, combinators) pairs."""
    if sel in _CACHE:
        return _CACHE[sel]
    groups = []
    for part in sel.split(","):
        compounds, combs = [], []
        cur, pending = None, None
        pos, s = 0, part.strip()
        while pos < len(s):
            m = _TOKEN.match(s, pos)
            if not m or m.end() == pos:
                raise ValueError(f"unsupported selector: {sel!r}")
            pos = m.end()
            if m.group("comb") or m.group("space"):
                if cur is not None:
                    compounds.append(cur)
                    cur = None
                    pending = " "
                if m.group("comb"):
                    pending = ">"
                continue
            if cur is None:
                cur = _Compound()
                if compounds:
                    combs.append(pending or " ")
                pending = None
            if m.group("tag"):
                cur.tag = m.group("tag").lower()
            elif m.group("cls"):
                cur.classes.append(m.group("cls"))
            elif m.group("id"):
                cur.attrs.append(("id", "=", m.group("id")))
            elif m.group("attr"):
                cur.attrs.append((m.group("attr"), m.group("op"), m.group("val")))
            elif m.group("pseudo"):
                cur.nth = int(m.group("nth")) if m.group("nth") else 1
        if cur is not None:
            compounds.append(cur)
        groups.append((compounds, combs))
    _CACHE[sel] = groups
    return groups


def _matches(n: Node, compounds: list, combs: list, scope: Node) -> bool:
    if not compounds[-1].match(n):
        return False
    i = len(compounds) - 2
    cur = n
    while i >= 0:
        comb = combs[i]
        if comb == ">":
            cur = cur.parent
            if cur is None or not compounds[i].match(cur):
                return False
        else:
            cur = cur.parent
            while cur is not None and not compounds[i].match(cur):
                cur = cur.parent
            if cur is None:
                return False
        i -= 1
    return True


def select(scope: Node, sel: str) -> list[Node]:
    """Elements below ``scope`` matching ``sel``, in document order."""
    groups = compile_selector(sel)
    return [n for n in scope.elements() if any(_matches(n, c, k, scope) for c, k in groups)]


def select_one(scope: Node, sel: str):
    groups = compile_selector(sel)
    for n in scope.elements():
        if any(_matches(n, c, k, scope) for c, k in groups):
            return n
    return None


def collapse(s: str | None) -> str | None:
    """White space runs as one space, trimmed."""
    if s is None:
        return None
    return _WS.sub(" ", s).strip()


def text_of(scope: Node, sel: str) -> str | None:
    """Collapsed text of the first match; '' when blank, None when absent."""
    n = select_one(scope, sel)
    return None if n is None else collapse(n.text())
