"""One pass over archived HTML pages that yields their tables, dropdown and header fields.

Pages are parsed inside executors by ``mapInArrow``: each Arrow batch of pages becomes a
batch of parsed pages, and everything after that (exploding tables and rows, picking
columns by header text, typing cells) is plain Spark expressions. The per-page helper
uses the standard library's tolerant ``html.parser``; malformed or truncated markup never
raises, it only leaves elements unclosed.

Rules the extraction follows:

* Text of an element is all its descendant text, entities decoded, tags removed and
  surrounding white space (no-break space included) trimmed; inner white space is kept.
* A table's rows are the ``<tr>`` elements inside it but outside any nested table.
  Its header is the ``<th>`` texts of its first row holding ``<th>`` cells.
* A body row is a row holding ``<td>`` cells whose closing ``</tr>`` is present.
* ``td``, ``th``, ``tr`` and ``option`` close an open sibling of their kind implicitly,
  as browsers do; an implicitly closed row is not complete.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.session import ensure_importable
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening one of these closes an open element of the listed kinds, up to the given boundary.
_IMPLICIT = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "option": ({"option"}, {"select", "datalist"}),
}


class _Node:
    __slots__ = ("tag", "attrs", "children", "closed")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.closed = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        rule = _IMPLICIT.get(tag)
        if rule:
            closes, boundary = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in boundary:
                    break
                if t in closes:
                    del self.stack[i:]
                    break
        node = _Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.stack[i].closed = True
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _text(node) -> str:
    parts = []
    todo = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            todo.extend(reversed(n.children))
    return "".join(parts).strip()


def _elements(node):
    """Element descendants in document order (preorder)."""
    todo = list(reversed([c for c in node.children if not isinstance(c, str)]))
    while todo:
        n = todo.pop()
        yield n
        todo.extend(reversed([c for c in n.children if not isinstance(c, str)]))


def _child_elements(node, tag):
    return [c for c in node.children if not isinstance(c, str) and c.tag == tag]


def _own_rows(table):
    """``<tr>`` elements of a table, not descending into nested tables."""
    rows = []
    todo = list(reversed([c for c in table.children if not isinstance(c, str)]))
    while todo:
        n = todo.pop()
        if n.tag == "tr":
            rows.append(n)
        if n.tag != "table":
            todo.extend(reversed([c for c in n.children if not isinstance(c, str)]))
    return rows


def _by_id(root, ident):
    for n in _elements(root):
        if n.attrs.get("id") == ident:
            return n
    return None


def _path(node, steps):
    """Follows (tag, index) steps through element children; None when a step is missing."""
    for tag, idx in steps:
        if node is None:
            return None
        kids = _child_elements(node, tag)
        node = kids[idx] if len(kids) > idx else None
    return node


def element_tree(html: str | None) -> _Node:
    """The page's elements; markup that breaks off leaves what was complete before."""
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except Exception:  # as in parse_page
        pass
    return builder.root


element_text = _text


def elements_with_paths(root: _Node):
    """(path, element, tables around it) of all elements, a path being tags with their ids joined by '/'."""
    todo = [("", c, ()) for c in root.children if not isinstance(c, str)]
    while todo:
        above, node, tables = todo.pop()
        name = node.tag if node.attrs.get("id") is None else f"{node.tag}#{node.attrs['id']}"
        path = f"{above}/{name}" if above else name
        yield path, node, tables
        inside = (*tables, node) if node.tag == "table" else tables
        todo.extend((path, c, inside) for c in node.children if not isinstance(c, str))


def parse_page(html: str | None, price_anchor: str, notice_anchor: str) -> dict:
    """Tables, first-dropdown options and header fields of one page."""
    out = {"tables": [], "options": [], "price_text": None, "notice": None}
    if not html:
        return out
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # the parser is tolerant; keep whatever was built before a failure
        pass
    root = builder.root
    for pos, table in enumerate(n for n in _elements(root) if n.tag == "table"):
        header, body = None, []
        for tr in _own_rows(table):
            ths = _child_elements(tr, "th")
            if header is None and ths:
                header = [_text(th) for th in ths]
            tds = _child_elements(tr, "td")
            if tds and tr.closed:
                body.append([_text(td) for td in tds])
        out["tables"].append(
            {"table_pos": pos, "header": header or [], "rows": body}
        )
    select = next((n for n in _elements(root) if n.tag == "select"), None)
    if select is not None:
        for opt in (n for n in _elements(select) if n.tag == "option"):
            text = _text(opt)
            if opt.closed and text:
                out["options"].append({"value": opt.attrs.get("value"), "text": text})
    header = _by_id(root, price_anchor)
    span = _path(header, [("div", 1), ("div", 0), ("div", 0), ("span", 0)])
    if span is not None:
        out["price_text"] = _text(span)
    notice = _path(_by_id(root, notice_anchor), [("span", 0)])
    if notice is not None:
        out["notice"] = _text(notice)
    return out


TABLE_TYPE = StructType(
    [
        StructField("table_pos", IntegerType()),
        StructField("header", ArrayType(StringType())),
        StructField("rows", ArrayType(ArrayType(StringType()))),
    ]
)
OPTION_TYPE = StructType([StructField("value", StringType()), StructField("text", StringType())])
PARSED_FIELDS = [
    StructField("tables", ArrayType(TABLE_TYPE)),
    StructField("options", ArrayType(OPTION_TYPE)),
    StructField("price_text", StringType()),
    StructField("notice", StringType()),
]

_ARROW_TABLE = pa.struct(
    [("table_pos", pa.int32()), ("header", pa.list_(pa.string())), ("rows", pa.list_(pa.list_(pa.string())))]
)
_ARROW_OPTION = pa.struct([("value", pa.string()), ("text", pa.string())])

PRICE_ANCHOR = "quote-header-info"
NOTICE_ANCHOR = "quote-market-notice"


def parse_pages(
    pages: DataFrame,
    html_col: str = "html",
    price_anchor: str = PRICE_ANCHOR,
    notice_anchor: str = NOTICE_ANCHOR,
) -> DataFrame:
    """Replaces the HTML column by the parsed ``tables``, ``options``, ``price_text``, ``notice``.

    Select the columns you need before calling, so only they travel through Python.
    """
    spark = pages.sparkSession
    ensure_importable(spark)
    if not pages.isStreaming:
        # Parsing is CPU-bound Python: a small archive read as a few large row groups
        # would parse in a few tasks, so spread it over the cluster. A large archive
        # already has more scan partitions than cores and is never reshuffled.
        cores = spark.sparkContext.defaultParallelism
        if pages.rdd.getNumPartitions() < cores:
            pages = pages.repartition(cores)
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = StructType(keep + PARSED_FIELDS)
    keep_names = [f.name for f in keep]

    def run(batches):
        for batch in batches:
            parsed = [
                parse_page(h, price_anchor, notice_anchor)
                for h in batch.column(html_col).to_pylist()
            ]
            cols = [batch.column(n) for n in keep_names] + [
                pa.array([p["tables"] for p in parsed], type=pa.list_(_ARROW_TABLE)),
                pa.array([p["options"] for p in parsed], type=pa.list_(_ARROW_OPTION)),
                pa.array([p["price_text"] for p in parsed], type=pa.string()),
                pa.array([p["notice"] for p in parsed], type=pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + [f.name for f in PARSED_FIELDS])

    return pages.mapInArrow(run, out_schema)
