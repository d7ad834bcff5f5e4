"""Rearranges documents so that a model learns to fill in their middle.

A text is cut at two ends of lines into prefix, middle and suffix. To find the cuts in long
texts, a Fenwick tree holds the lines and code points of fixed blocks of the text; walking it
down finds the block with the wanted line end, and only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.session import ensure_importable

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096


class LineTree:
    """Lines and code points of a UTF-8 text by fixed blocks, in a Fenwick tree.

    Node k of the tree sums the blocks from k - (k & -k) to before k.
    """

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self._text, self._block = text, block
        n = self._n_blocks = -(-len(text) // block)
        self._lines, self._points = [0] * (n + 1), [0] * (n + 1)
        for k in range(n):
            part = text[k * block : (k + 1) * block]
            self._lines[k + 1], self._points[k + 1] = part.count(b"\n"), _code_points(part)
        for k in range(1, n + 1):
            above = k + (k & -k)
            if above <= n:
                self._lines[above] += self._lines[k]
                self._points[above] += self._points[k]
        self.n_lines = self._ends_before(n) + (len(text) > 0 and not text.endswith(b"\n"))

    def _ends_before(self, blocks: int) -> int:
        total = 0
        while blocks:
            total += self._lines[blocks]
            blocks &= blocks - 1
        return total

    def end_of_line(self, number: int) -> tuple[int, int]:
        """Where the first ``number`` lines end: (byte, code point)."""
        if number == 0:
            return 0, 0
        blocks, lines, points = 0, 0, 0
        step = 1 << self._n_blocks.bit_length()
        while step:  # the most blocks that hold fewer line ends than wanted
            if blocks + step <= self._n_blocks and lines + self._lines[blocks + step] < number:
                blocks += step
                lines += self._lines[blocks]
                points += self._points[blocks]
            step >>= 1
        start = end = blocks * self._block
        for _ in range(number - lines):
            found = self._text.find(b"\n", end)
            end = found + 1 if found >= 0 else len(self._text)  # the last line may have no end
        return end, points + _code_points(self._text[start:end])


def _code_points(part: bytes) -> int:
    if part.isascii():
        return len(part)
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
])


def _rearrange(plain_from: int, spm_below: int):
    marks = tuple(x.encode() for x in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column(1).cast(pa.binary())
            for doc_id, text, draws in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
                text = text.as_py() or b""
                lines = LineTree(text)
                if not text or draws[2] % 100 >= plain_from or any(x in text for x in marks):
                    rows.append((doc_id, lines.n_lines, "plain", None, None, text))
                    continue
                first, last = sorted(x % (lines.n_lines + 1) for x in draws[:2])
                (a, a_chars), (b, b_chars) = lines.end_of_line(first), lines.end_of_line(last)
                p, s, m = marks
                spm = draws[3] % 100 < spm_below
                output = (s, text[b:], p, text[:a], m, text[a:b]) if spm else (p, text[:a], s, text[b:], m, text[a:b])
                rows.append((doc_id, lines.n_lines, "spm" if spm else "psm", a_chars, b_chars - a_chars, b"".join(output)))
            if rows:
                *columns, output = zip(*rows, strict=True)
                columns = [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=False)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(output, pa.binary()).cast(pa.string())], schema=_SCHEMA)

    return run


def draws(id_col: str, seed: int, n: int = 4) -> Column:
    """``n`` whole numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(n)])


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, rearranged: int = 100, suffix_first: int = 50
) -> DataFrame:
    """Every document with its middle moved to the end, between marks.

    The two cuts are line ends drawn by id, so reruns agree. ``rearranged`` percent of the
    documents are changed, ``suffix_first`` percent of these with the suffix in front ("spm"), the
    others with the prefix in front ("psm"). Empty texts and texts that hold one of the marks stay
    as they are ("plain").

    Returns doc_id, n (lines), form, prefix_chars, middle_chars (null if plain) and output, one
    row per row of ``docs``. Null texts count as empty; rows with a null id share their draws.
    """
    ensure_importable(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), draws(id_col, seed).alias("draws"))
    return rows.mapInArrow(
        _rearrange(rearranged, suffix_first),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restore(form: Column, output: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    parts = lambda second: (
        F.split_part(F.substring(output, 4, 2**31 - 1), F.lit(second), F.lit(1)),
        F.split_part(F.split_part(output, F.lit(second), F.lit(2)), F.lit(MIDDLE), F.lit(1)),
        F.split_part(output, F.lit(MIDDLE), F.lit(2)),
    )
    prefix, suffix, middle = parts(SUFFIX)
    late_suffix, late_prefix, late_middle = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
