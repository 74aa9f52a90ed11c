"""HTML extraction: one Arrow-batched parse per page, everything else in Spark.

A page is parsed once by a small tree builder on Python's standard
``html.parser`` (script and style text stay text) inside a pandas UDF, which
returns a struct of the raw pieces the jobs need: whether the content
container exists, how many ``p`` elements it holds, the ``em`` texts of its
second ``p``, the ``li`` texts after its first ``h4`` and the ``href`` of its
anchors. Splitting labels, numbering, joining and widening are Spark
expressions on that struct.

Tree building follows the HTML rules that matter for such pages: void
elements never hold children, a block-level start tag closes an open ``p``,
a new ``li`` closes the previous one, and an end tag closes the nearest open
element of its name (stray end tags are ignored).
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CONTAINER = "td-page-content"

PAGE_PARTS = ("has_container BOOLEAN, paragraphs INT, fields ARRAY<STRING>, has_heading BOOLEAN, "
              "appearances ARRAY<STRING>, links ARRAY<STRING>")

# Elements that never have content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# Start tags that close an open p element.
_CLOSES_P = {"address", "article", "aside", "blockquote", "details", "dialog", "div", "dl",
             "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
             "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
             "table", "ul"}
# Elements that stop the search for an open p or li to close.
_SCOPE = {"applet", "button", "caption", "html", "marquee", "object", "table", "td", "template",
          "th"}


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag, self.attrs, self.children = tag, attrs, []

    def elements(self):
        """Descendant elements in document order (iterative: nesting depth is unbounded)."""
        stack = [iter(self.children)]
        while stack:
            child = next(stack[-1], None)
            if child is None:
                stack.pop()
            elif isinstance(child, _Node):
                yield child
                stack.append(iter(child.children))

    def text(self) -> str:
        """Concatenated text of all descendants, in document order."""
        parts, stack = [], [iter(self.children)]
        while stack:
            child = next(stack[-1], None)
            if child is None:
                stack.pop()
            elif isinstance(child, str):
                parts.append(child)
            else:
                stack.append(iter(child.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]
        self.order: list[_Node] = []

    def _close(self, tag: str, boundaries: set) -> bool:
        """Close the nearest open ``tag`` within ``boundaries``; false if there is none."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return True
            if t in boundaries:
                break
        return False

    def _open(self, tag: str, attrs, push: bool) -> None:
        if tag in _CLOSES_P:
            self._close("p", _SCOPE)
        if tag == "li":
            self._close("li", _SCOPE | {"ol", "ul"})
        node = _Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        self.order.append(node)
        if push and tag not in _VOID:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, push=True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, push=False)

    def handle_endtag(self, tag):
        if tag == "p":
            # The HTML standard makes an empty paragraph of an end tag that closes none.
            if not self._close("p", _SCOPE):
                self._open("p", (), push=False)
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_page(html: str | None, container_class: str = DEFAULT_CONTAINER) -> dict:
    """Extract the raw parts of one page (see ``PAGE_PARTS``)."""
    empty = {"has_container": False, "paragraphs": 0, "fields": None, "has_heading": False,
             "appearances": None, "links": None}
    if html is None:
        return empty
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # malformed markup yields what was built so far
        pass
    container = next((n for n in builder.order if n.tag == "div"
                      and container_class in n.attrs.get("class", "").split()), None)
    if container is None:
        return empty
    inside = list(container.elements())
    paragraphs = [n for n in inside if n.tag == "p"]
    fields = None
    if len(paragraphs) >= 2:
        fields = [n.text() for n in paragraphs[1].elements() if n.tag == "em"]
    heading = next((n for n in inside if n.tag == "h4"), None)
    appearances = None
    if heading is not None:
        pos = builder.order.index(heading)
        after = builder.order[pos + 1] if pos + 1 < len(builder.order) else None
        appearances = [] if after is None else [n.text() for n in after.elements() if n.tag == "li"]
    links = [n.attrs["href"] for n in inside if n.tag == "a" and "href" in n.attrs]
    return {"has_container": True, "paragraphs": len(paragraphs), "fields": fields,
            "has_heading": heading is not None, "appearances": appearances, "links": links}


def page_parts(html: Column, container_class: str = DEFAULT_CONTAINER) -> Column:
    """Struct of the raw page parts, computed in Arrow batches."""

    @F.pandas_udf(PAGE_PARTS)
    def _parts(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse_page(h, container_class) for h in pages],
                            columns=["has_container", "paragraphs", "fields", "has_heading",
                                     "appearances", "links"])

    return _parts(html)
