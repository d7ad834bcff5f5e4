"""Groups archived pages by their layout, to notice when the source changes it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import ensure_importable
from chainlens.sources.html_pages import element_tree, element_text, elements_with_paths

#: Header cells of an option table.
CHAIN_COLUMNS = 10
#: A page's paths take much more memory than its text, so a task holds those of few pages.
PAGES_AT_ONCE = 64


def page_layout(html: str | None) -> tuple[list[str], bool]:
    """A page's different tag paths in order, and whether it has a table with ten header cells.

    A path names the elements from the outermost one down, with their ids; that of a header cell
    ends in its text. So a renamed or moved column makes another layout, new prices don't.
    """
    paths, cells = set(), {}
    for path, node, tables in elements_with_paths(element_tree(html)):
        if node.tag == "th":
            path += f"={element_text(node)}"
            if tables:
                cells[id(tables[-1])] = cells.get(id(tables[-1]), 0) + 1
        paths.add(path)
    return sorted(paths), CHAIN_COLUMNS in cells.values()


def layout_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The layouts of batches of (download_ts, html), given on for few pages at a time."""
    for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
        found = [page_layout(x) for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([x for x, _ in found], pa.list_(pa.string())), pa.array([x for _, x in found], pa.bool_())],
            names=["download_ts", "layout", "usable"],
        )


def page_layouts(pages: DataFrame) -> DataFrame:
    """One row per layout: its tag paths, its pages, those with an option table, first and last pull."""
    ensure_importable(pages.sparkSession)
    found = pages.select("download_ts", "html").mapInArrow(layout_batches, "download_ts timestamp_ntz, layout array<string>, usable boolean")
    return found.groupBy("layout").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("usable").alias("usable_pages"),
        F.min("download_ts").alias("first_ts"), F.max("download_ts").alias("last_ts"),
    )
