"""Scores texts with a weighted backoff automaton learned from the corpus.

A state is the word just read. Its arcs are the words seen after it, weighted by smoothed
bigram probabilities; every other word follows the state's failure arc to the start state,
whose arcs hold the smoothed probability of each single word. A text is read once from left
to right and the logarithms of the weights add up.

The model is never held in one place. Documents are dealt into blocks. Each block sends its
different word pairs with their counts to buckets, by the hash of both words, so that the
many successors of a frequent word are spread over all buckets. A bucket adds up the counts
of all blocks and answers each block with those of its pairs. Then each block adds up what it
knows of every word, and a second dealing, by word, adds up these sums.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import ensure_importable

#: Bytes of text that a task holds while it counts or scores, unless told otherwise.
BLOCK_BYTES = 8_000_000
#: Added to the count of every single word, and of one unknown word.
ALPHA = 0.1

_PACKET = "bucket long, block long, size long, keys binary, counts binary"
_REPLY = "block long, bucket long, of_pairs boolean, size long, totals binary, numbers binary, first binary"
_REPLY_COLUMNS = [x.split()[0] for x in _REPLY.split(", ")]


def _packed(values, kind) -> bytes:
    return pa.compress(np.ascontiguousarray(values, kind).tobytes(), codec="lz4", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, kind, size: int) -> np.ndarray:
    if not size:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="lz4", asbytes=True), kind)


def _packed_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes before all second ones: the high bytes are mostly zero."""
    return _packed(np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T, np.uint8)


def _unpacked_numbers(data: bytes, size: int) -> np.ndarray:
    planes = _unpacked(data, np.uint8, 8 * size).reshape(8, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u8")


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their gaps."""
    return _packed_numbers(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpacked_numbers(data, size), dtype=np.uint64)


class Block(NamedTuple):
    """The texts of a block as states: ``hashes`` of its different words in order, the place in
    it of every token and of the token before, and where each text starts."""

    hashes: np.ndarray
    token: np.ndarray
    state: np.ndarray
    starts: np.ndarray


def read_block(texts: list[str | None]) -> Block:
    """Lower-cases A-Z, splits at ASCII white space and ends each text with an end token, which
    is the state before its first word as well."""
    tokens, starts = [], []
    for text in texts:
        starts.append(len(tokens))
        tokens += (text or "").encode("utf-8", "surrogatepass").lower().split()
        tokens.append(b"")
    codes, different = pd.factorize(np.array(tokens, dtype=object))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    token = place[codes]
    before = np.roll(token, 1)  # the last token of every text is the end token
    return Block(hashes[order], token, before, np.array(starts))


def _bucket_cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    owner = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(buckets + 1, dtype=np.uint64))


class Pairs(NamedTuple):
    """The different word pairs of a block: their ``keys`` in order, the place of each one's state
    among the block's words, and the place of every token's pair in ``keys``."""

    keys: np.ndarray
    state: np.ndarray
    token: np.ndarray


def read_pairs(block: Block) -> Pairs:
    n = len(block.hashes)
    different, codes = np.unique(block.state * n + block.token, return_inverse=True)
    state, word = np.divmod(different, n)
    keys = (block.hashes[state] * np.uint64(0x9E3779B97F4A7C15)) ^ block.hashes[word]
    order = np.argsort(keys)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Pairs(keys[order], state[order], place[codes])


def _learned(docs: pd.DataFrame, block: Block) -> np.ndarray:
    return np.repeat(~docs["held_out"].to_numpy(bool), np.diff(np.append(block.starts, len(block.token))))


def _packets(number: int, keys: np.ndarray, numbers: np.ndarray, buckets: int) -> pd.DataFrame:
    """Deals sorted keys, each with its column of ``numbers``, to the buckets."""
    cuts = _bucket_cuts(keys, buckets)
    rows = [
        (k, number, b - a, _packed_keys(keys[a:b]), _packed_numbers(numbers[:, a:b]))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
    ]
    return pd.DataFrame(rows, columns=["bucket", "block", "size", "keys", "counts"])


def _count_pairs(buckets: int):
    def run(docs: pd.DataFrame) -> pd.DataFrame:
        block = read_block(docs["text"].tolist())
        pairs = read_pairs(block)
        counts = np.bincount(pairs.token[_learned(docs, block)], minlength=len(pairs.keys))
        return _packets(int(docs["block"].iloc[0]), pairs.keys, counts[None, :], buckets)

    return run


def _received(packets: pd.DataFrame, kinds: int):
    """The different keys' number and places, where each is first seen, the sums of their numbers,
    and where each packet starts."""
    keys = np.concatenate([_unpacked_keys(x, n) for x, n in zip(packets["keys"], packets["size"], strict=True)])
    numbers = np.concatenate(
        [_unpacked_numbers(x, kinds * n).reshape(kinds, n) for x, n in zip(packets["counts"], packets["size"], strict=True)], axis=1
    )
    different, first, place = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.array([np.bincount(place, x, len(different)) for x in numbers]).astype(np.int64)
    return place, first, sums, np.cumsum([0, *packets["size"]])


def _add_up_pairs(packets: pd.DataFrame) -> pd.DataFrame:
    """Answers every block with the counts of its pairs, and marks each pair for one block only."""
    place, first, sums, cuts = _received(packets, 1)
    marked = np.zeros(len(place), bool)
    marked[first] = True
    rows = [
        (block, bucket, True, b - a, b"", _packed_numbers(sums[0][place[a:b]]), np.packbits(marked[a:b]).tobytes())
        for block, bucket, a, b in zip(packets["block"], packets["bucket"], cuts[:-1], cuts[1:], strict=True)
    ]
    return pd.DataFrame(rows, columns=_REPLY_COLUMNS)


def _pair_counts(replies: pd.DataFrame) -> np.ndarray:
    return np.concatenate([_unpacked_numbers(x, n) for x, n in zip(replies["numbers"], replies["size"], strict=True)])


def _count_words(buckets: int):
    """For each word of a block: how often it occurs, and how many of the pairs marked for this
    block start with it and occur 1, 2, 3, 4 and more times."""

    def run(docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = read_block(docs["text"].tolist())
        pairs, n = read_pairs(block), len(block.hashes)
        replies = replies.sort_values("bucket")
        counts = _pair_counts(replies)
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(replies["first"], replies["size"], strict=True)]
        counts = np.where(np.concatenate(bits), np.minimum(counts, 5), 0)
        numbers = [np.bincount(block.token[_learned(docs, block)], minlength=n)]
        numbers += [np.bincount(pairs.state[counts == k], minlength=n) for k in range(1, 6)]
        return _packets(int(docs["block"].iloc[0]), block.hashes, np.array(numbers), buckets)

    return run


def _add_up_words(blocks: int):
    """Adds up the words of one bucket. Every block gets the totals, which hold, of this bucket, the
    training tokens, the different words in them, and how many pairs occur 1, 2, 3, 4 times."""

    def run(packets: pd.DataFrame) -> pd.DataFrame:
        place, _, sums, cuts = _received(packets, 6)
        totals = np.array([sums[0].sum(), (sums[0] > 0).sum(), *sums[1:5].sum(axis=1)], np.int64).tobytes()
        numbers = np.array([*sums[:3], sums[3:].sum(axis=0)])
        bucket, asked = packets["bucket"].iloc[0], set(packets["block"])
        rows = [
            (block, bucket, False, b - a, totals, _packed_numbers(numbers[:, place[a:b]]), b"")
            for block, a, b in zip(packets["block"], cuts[:-1], cuts[1:], strict=True)
        ]
        rows += [(k, bucket, False, 0, totals, b"", b"") for k in range(blocks) if k not in asked]
        return pd.DataFrame(rows, columns=_REPLY_COLUMNS)

    return run


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What pairs seen 1, 2 and more times give up to their state's failure arc, estimated from
    how many pairs are seen 1 to 4 times."""
    y = ones / max(1, ones + 2 * twos)
    found = [k - (k + 1) * y * b / max(1, a) for k, a, b in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    return np.clip(found, 0.05, [0.98, 1.95, 2.9])


_SCORES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _score(docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    if docs.empty:  # a block number that no document has
        return pd.DataFrame(columns=_SCORES)
    block = read_block(docs["text"].tolist())
    pairs = read_pairs(block)
    replies = replies.sort_values("bucket")
    of_words = replies[~replies["of_pairs"].astype(bool)]
    count = _pair_counts(replies[replies["of_pairs"].astype(bool)])[pairs.token].astype(float)
    totals = np.sum([np.frombuffer(x, np.int64) for x in of_words["totals"]], axis=0)
    seen, *by_count = np.concatenate(
        [_unpacked_numbers(x, 4 * n).reshape(4, n) for x, n in zip(of_words["numbers"], of_words["size"], strict=True)], axis=1
    ).astype(float)
    total = seen  # every word is followed by another or by the end token, and that by the next text
    n_tokens, n_words = int(totals[0]), int(totals[1])
    base = np.log10((seen + ALPHA) / (n_tokens + ALPHA * (n_words + 1)))
    lost = discounts(*totals[2:])
    # The failure arc's weight: all that the state's arcs gave up; 1 for a state never seen.
    failure = np.where(total > 0, lost @ np.array(by_count) / np.maximum(total, 1), 1.0)
    arc = np.where(count > 0, count - lost[np.clip(count, 1, 3).astype(int) - 1], 0.0) / np.maximum(total[block.state], 1)
    score = np.log10(arc + failure[block.state] * 10.0 ** base[block.token])
    add = lambda x: np.add.reduceat(x, block.starts)
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"],
        "n_tokens": add(np.ones(len(score), np.int64)), "n_known": add((seen[block.token] > 0).astype(np.int64)),
        "train_tokens": n_tokens, "base_score": add(base[block.token]), "score": add(score),
    })


def score_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The log10 probability of every whole text under the model, and under single words only.

    The model learns from the documents whose crc32(id) is not divisible by ``folds``; the
    others are held out. Returns doc_id, held_out, n_tokens, n_known (tokens that occur in
    the training documents), train_tokens, base_score and score.

    A task holds ``block_bytes`` of text and needs several times that in memory. Every
    block writes to as many buckets as there are blocks, so raise it for corpora beyond some
    hundred gigabytes, together with the executors' memory. The scores do not depend on it.

    Null and empty texts hold one token, the end. Null ids are never held out. Repeated rows
    count and are scored as often as they occur. An empty table gives no rows; other columns
    are not read.
    """
    ensure_importable(docs.sparkSession)
    fold = F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
    named = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    dealt = named.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))).repartition(blocks, "block")
    pairs = dealt.groupBy("block").applyInPandas(_count_pairs(blocks), _PACKET)
    # Dealt by block once, for both steps that read these answers.
    of_pairs = pairs.groupBy("bucket").applyInPandas(_add_up_pairs, _REPLY).repartition(blocks, "block")
    words = dealt.groupBy("block").cogroup(of_pairs.groupBy("block")).applyInPandas(_count_words(blocks), _PACKET)
    of_words = words.groupBy("bucket").applyInPandas(_add_up_words(blocks), _REPLY).repartition(blocks, "block")
    return dealt.groupBy("block").cogroup(of_pairs.union(of_words).groupBy("block")).applyInPandas(
        _score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
