"""Packs documents into training sequences by vector best-fit."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlens.session import cut_lineage, ensure_importable

END = 1
#: Pieces that one task packs; each such group leaves at most a few sequences partly empty.
GROUP_PIECES = 20_000
#: Words whose ids a task keeps at hand.
KEPT_WORDS = 400_000

_tokenizers: dict = {}


_MARK = "\0"  # stands for the end of a word while it is merged
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")


def _merges(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer with word ends, as ranks of byte strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    as_bytes = lambda token: bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>")
    ranks = {as_bytes(token): n for token, n in vocabulary.items()}
    return tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """The ids that a lower-casing tokenizer with word ends gives to texts.

    Its tokens never reach over white space, so each text is cut at plain spaces and line
    ends, and the ids of different words are kept at hand. New words are merged together in
    one call. Words with special tokens or null characters go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        special = {x.content for x in self._tokenizer.get_added_tokens_decoder().values()}
        self._merged = _merges({token: n for token, n in vocabulary.items() if token not in special})
        self._break = vocabulary["\u010a</w>"]  # a line end, which no word holds
        self._ids: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if "<|" in w or _MARK in w]
        for word, found in zip(odd, self._tokenizer.encode_batch(odd, add_special_tokens=False), strict=True):
            self._ids[word] = np.array(found.ids, np.uint32).tobytes()
        words = [w for w in words if w not in self._ids]
        # Letter by letter, a capital sigma becomes the same letter everywhere in a word.
        lower = unicodedata.normalize("NFC", "\n".join([*words, ""])).replace("\u03a3", "\u03c3").lower()
        ids = np.array(self._merged.encode_ordinary(_MARK.join([*_PARTS.findall(lower), ""])), np.uint32)
        ends = np.flatnonzero(ids == self._break) * 4
        data, starts = ids.tobytes(), [0, *(ends[:-1] + 4).tolist()]
        self._ids.update((w, data[a:b]) for w, a, b in zip(words, starts, ends.tolist(), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [x.replace("\n", " ").split(" ") for x in texts]
        if missing := [w for w in set().union(*pieces) if w not in self._ids]:
            self._learn(missing)
        ids = [np.frombuffer(b"".join(map(self._ids.__getitem__, x)), np.uint32) for x in pieces]
        if len(self._ids) > KEPT_WORDS:  # frequent words came first, so these stay
            self._ids = dict(islice(self._ids.items(), KEPT_WORDS // 2))
        return ids


def _pieces(path: str, length: int):
    """Maps (doc_id, text) to the pieces of each document's ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                texts = [x or "" for x in batch.column(1).to_pylist()]
                for row, ids in enumerate(_tokenizers[path].encode(texts)):
                    ids = np.append(ids, np.uint32(END))
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        rows.append((row, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
                row, piece, start, size, crc = zip(*rows, strict=True)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(crc, pa.int64()),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float]) -> np.ndarray:
    """The bin of each length, longest first, under all three capacities.

    A piece takes (tokens, 1 document, tokens squared) from what its bin has left of tokens,
    documents and attention cost. Of the bins in which all three fit, it goes to the one
    whose remainder, as shares of the capacities, has the least weighted norm afterwards.
    """
    order = np.argsort(-lengths, kind="stable")
    full = np.array(capacity, float)
    scale = np.array(weights, float) / full**2
    left = np.empty((3, len(lengths)))
    chosen, opened = np.empty(len(lengths), np.int64), 0
    names = np.empty(len(lengths), np.int64)  # bins still open, without those that are filled up
    live = 0
    least = lengths.min(initial=0)
    for k in order:
        size = float(lengths[k])
        need = np.array([size, 1.0, size * size])
        rest = left[:, :live] - need[:, None]
        fits = (rest >= 0).all(axis=0)
        if fits.any():
            cost = np.where(fits, scale @ (rest * rest), np.inf)
            at = int(cost.argmin())
        else:
            at, live = live, live + 1
            names[at], opened = opened, opened + 1
            left[:, at] = full
        chosen[k] = names[at]
        left[:, at] -= need
        if left[0, at] < least or left[1, at] < 1:
            live -= 1
            left[:, at], names[at] = left[:, live], names[live]
    return chosen


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 4096,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
) -> DataFrame:
    """Places every document's ids, with an end id, in sequences of at most ``length`` ids.

    Only documents longer than a sequence are cut. ``max_documents`` and ``max_attention``
    (the sum of squared piece lengths) bound a sequence further; by default they leave the
    token length as the only limit that binds. Pieces are dealt by hash into groups of about
    ``GROUP_PIECES``, packed each by :func:`best_fit`.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null texts count as empty and hold only the end id; repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    ensure_importable(docs.sparkSession)
    capacity = (length, max_documents or length, max_attention or length * length)
    cut = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .mapInArrow(_pieces(tokenizer_path, length), "doc_id long, piece int, start long, length long, ids_crc32 long")
    )
    groups = max(1, round(cut.count() / GROUP_PIECES))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        rows["sequence_id"] = best_fit(rows["length"].to_numpy(), capacity, weights) * groups + rows["part"]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    return cut.withColumn("part", part).groupBy("part").applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
