"""Stores the token ids of documents in binary files, compressed by a grammar.

A file is a row of shards. In each, pairs of neighbouring ids that occur often were replaced
by new symbols, over and over (Re-Pair), until no pair was frequent any more. A shard holds
its documents' sizes, the rules, how many ids each rule stands for, the remaining symbols, and
how many ids come before every 256th of them. So any range of ids can be decoded without
the rest.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.files import dealt_out
from chainlens.llm.ordering import running_total
from chainlens.session import cut_lineage, ensure_importable

#: Ids after which a shard is closed; documents are never cut, so a long one makes a longer shard.
SHARD_IDS = 1 << 18
#: A pair must occur this often to get a rule.
LEAST_COUNT = 64
MARK_EVERY = 256
_BUCKET_BITS = 16
_HEADER = struct.Struct("<4s8Q")
#: The parts of a shard; ``symbols`` has two or four bytes each, as the header says.
_PARTS = {
    "doc_ids": "<i8", "has_id": "<u1", "sizes": "<i8", "terminals": "<u4", "rules": "<u4", "lengths": "<i8", "marks": "<i8",
    "symbols": None,
}
# How a byte-level tokenizer of this kind splits text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizers`` file; it gives the same ids in a fraction of the time.

    Raises ValueError for files that split or normalise text in another way.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): n for t, n in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def replace_pairs(ids: np.ndarray, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grammar of an id sequence: (terminals, rules, symbols).

    Symbol k below the number of terminals is the id terminals[k]; each later one is a pair of
    earlier symbols. Every pass replaces the pairs above a bar, which then falls to ``least``.
    Pairs are counted in hash buckets, and the pair that a bucket remembers is the one that it
    may replace. Of pairs that overlap, the more frequent one wins.
    """
    terminals = np.flatnonzero(np.bincount(ids))
    places = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    places[terminals] = np.arange(len(terminals))
    symbols = places[ids]
    rules, known, n_buckets = [np.empty(0, np.int64)], len(terminals), 1 << _BUCKET_BITS
    bar = max(least, len(symbols) // 1024)
    while len(symbols) > 1:
        bucket = (symbols[:-1] * 40503 + symbols[1:]) & (n_buckets - 1)
        counts = np.bincount(bucket, minlength=n_buckets)
        at = np.flatnonzero(np.take(counts >= bar, bucket))
        bucket, pair = bucket[at], (symbols[at] << 32) | symbols[at + 1]
        pair_of = np.empty(n_buckets, np.int64)
        pair_of[bucket] = pair
        same = pair_of[bucket] == pair
        at, bucket = at[same], bucket[same]
        # In a run of one id, every other place is free; between different pairs, counts decide.
        places = np.arange(len(at))
        opens = np.ones(len(at), bool)
        opens[1:] = (np.diff(at) != 1) | (bucket[1:] != bucket[:-1])
        even = (places - np.maximum.accumulate(np.where(opens, places, 0))) % 2 == 0
        at, bucket = at[even], bucket[even]
        touching = np.flatnonzero(np.diff(at) == 1)
        first_wins = counts[bucket[touching]] >= counts[bucket[touching + 1]]
        free = np.ones(len(at), bool)
        free[touching + first_wins] = False
        at, bucket = at[free], bucket[free]
        frequent = np.flatnonzero(np.bincount(bucket, minlength=n_buckets) >= least)
        if len(frequent):
            new = np.zeros(n_buckets, np.int64)
            new[frequent] = np.arange(known, known + len(frequent))
            rules.append(pair_of[frequent])
            known += len(frequent)
            replaced = new[bucket] > 0
            at, bucket = at[replaced], bucket[replaced]
            symbols[at] = new[bucket]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols = symbols[kept]
        elif bar == least:
            break
        bar = max(least, bar // 8)
    pairs = np.concatenate(rules)
    return terminals, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1), symbols


def shard_bytes(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """One shard holding the ids of some documents."""
    terminals, rules, symbols = replace_pairs(np.concatenate(documents))
    lengths = np.ones(len(terminals) + len(rules), np.int64)
    for number, (left, right) in enumerate(rules.tolist(), len(terminals)):
        lengths[number] = lengths[left] + lengths[right]
    before = np.cumsum(lengths[symbols]) - lengths[symbols]
    width = 2 if len(lengths) <= 1 << 16 else 4
    values = {
        "doc_ids": [x or 0 for x in doc_ids], "has_id": [x is not None for x in doc_ids], "sizes": [len(x) for x in documents],
        "terminals": terminals, "rules": rules.ravel(), "lengths": lengths[len(terminals) :], "marks": before[::MARK_EVERY],
        "symbols": symbols,
    }
    parts = [np.asarray(values[name]).astype(kind or f"<u{width}") for name, kind in _PARTS.items()]
    return _HEADER.pack(b"ids%d" % width, *map(len, parts)) + b"".join(x.tobytes() for x in parts)


class Shard:
    """A shard of an open file, of which :meth:`ids` reads any range."""

    def __init__(self, data, offset: int = 0):
        data.seek(offset)
        magic, *counts = _HEADER.unpack(data.read(_HEADER.size))
        if magic not in (b"ids2", b"ids4"):
            raise ValueError(f"no shard of token ids at {offset}")
        self._kind = f"<u{magic[3:].decode()}"
        for (name, kind), n in zip(_PARTS.items(), counts, strict=True):
            if kind:
                setattr(self, name, np.frombuffer(data.read(n * np.dtype(kind).itemsize), kind))
        self._data, self._symbols_at, self.n_symbols = data, data.tell(), counts[-1]
        # What each symbol stands for, end to end in one array.
        phrases = [*self.terminals.reshape(-1, 1)]
        for left, right in self.rules.reshape(-1, 2).tolist():
            phrases.append(np.concatenate([phrases[left], phrases[right]]))
        self._phrases = np.concatenate(phrases) if phrases else np.empty(0, np.uint32)
        self._lengths = np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self.n_ids = int(self.sizes.sum())

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only the symbols between their marks are read."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.empty(0, np.uint32)
        first = int(np.searchsorted(self.marks, start, "right")) - 1
        last = int(np.searchsorted(self.marks, stop, "left"))
        begin, end = first * MARK_EVERY, min(last * MARK_EVERY, self.n_symbols)
        width = np.dtype(self._kind).itemsize
        self._data.seek(self._symbols_at + begin * width)
        symbols = np.frombuffer(self._data.read((end - begin) * width), self._kind)
        lengths = self._lengths[symbols]
        shift = self._starts[symbols] - (np.cumsum(lengths) - lengths)
        found = self._phrases[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        skipped = start - int(self.marks[first])
        return found[skipped : skipped + stop - start]


_SHARDS = "part int, number int, path string, offset long, size long, n_ids long"
_SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("n_ids", pa.int64()),
])


def _writer(folder: str, tokenizer_path: str, end_id: int, shard_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes a file of its own; only files that a finished task names are read.
        store, base = fs.FileSystem.from_uri(folder)
        tokenizer = byte_tokenizer(tokenizer_path)
        name, out, part, written = f"{uuid.uuid4().hex}.ids", None, 0, []
        doc_ids, documents, held = [], [], 0

        def close_shard() -> None:
            data, offset = shard_bytes(doc_ids, documents), out.tell()
            out.write(data)
            written.append((part, len(written), f"{folder}/{name}", offset, len(data), held))

        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(k) for k in range(3)), strict=True):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                part, text = part.as_py(), text.as_py() or ""
                # Only a text that spells out a special token needs the slower call.
                ids = tokenizer.encode(text, allowed_special="all") if "<|" in text else tokenizer.encode_ordinary(text)
                doc_ids.append(doc_id.as_py())
                documents.append(np.array([*ids, end_id], np.uint32))
                held += len(documents[-1])
                if held >= shard_ids:
                    close_shard()
                    doc_ids, documents, held = [], [], 0
        if documents:
            close_shard()
        if out:
            out.close()
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*written, strict=True), _SHARD_SCHEMA, strict=True)], schema=_SHARD_SCHEMA)

    return run


def write_token_ids(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Writes every text's ids, each followed by ``end_id``, below ``folder``, a URI.

    Documents are written in the order of their ids, null ids last. Returns one row per shard:
    path, offset, size (bytes), n_ids and start, the number of ids in all shards before it.
    Null texts count as empty and hold only the end id; repeated rows are written as often as
    they occur; an empty table writes nothing.
    """
    ensure_importable(docs.sparkSession)
    # The scan order breaks ties, so that a long run of equal ids can be split.
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("_tie")
    ).orderBy(F.asc_nulls_last("doc_id"), "_tie").select("doc_id", "text", F.spark_partition_id().alias("part"))
    shards = cut_lineage(rows.mapInArrow(_writer(folder, tokenizer_path, end_id, shard_ids), _SHARDS))
    placed = running_total(shards, [F.asc("part"), F.asc("number")], "n_ids", "upto")
    return placed.select("path", "offset", "size", "n_ids", (F.col("upto") - F.col("n_ids")).alias("start"))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, offset, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as data:
                shard = Shard(data, offset)
                ids, ends = shard.ids(), np.cumsum(shard.sizes)
            cuts = pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i4").tobytes())
            yield pa.record_batch([
                pa.array(shard.doc_ids, pa.int64(), mask=shard.has_id == 0),
                pa.array(start + ends - shard.sizes, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, cuts, pa.py_buffer(ids.tobytes())]),
            ], names=["doc_id", "start", "ids"])


def read_token_ids(shards: DataFrame) -> DataFrame:
    """The documents in the given shards: doc_id, start (ids of all documents before it) and ids,
    as little-endian unsigned 32-bit integers."""
    ensure_importable(shards.sparkSession)
    return dealt_out(shards.select("path", "offset", "start", "size"), "size", 8 << 20).select("path", "offset", "start").mapInArrow(
        _read_shards, "doc_id long, start long, ids binary"
    )
