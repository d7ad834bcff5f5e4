"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A covering family of bit masks gives every pair of fingerprints within the radius a table
in which both are equal under the mask, so no pair is missed. With radius r there are
2^(r+1) - 1 tables: bit i gets a vector m(i) of r+1 bits, and table v keeps the bits whose
m(i) has an odd product with v. Up to r differing bits set r linear conditions on r+1
bits, which some v other than zero meets: its table keeps none of the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import components
from chainlens.operators.common import checked_broadcast
from chainlens.session import cut_lineage, ensure_importable

BITS = 64
#: A bucket with more fingerprints is split by further masks before they are compared.
BUCKET_LIMIT = 1 << 16
_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint_bits(text: str | None, shingle: int = 4) -> int:
    """Bit k is 1 if it is set in over half of the hashes of the text's word shingles."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes.lower: A-Z only
    if not tokens:
        return 0
    if len(tokens) > shingle:
        line = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(tokens) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, (line[a:b] for a, b in spans), repeat(42)),
            np.uint64, len(tokens) - shingle + 1,
        )
    else:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(tokens), 42)], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BIT_OF_BYTE for k in range(8)])
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_bits(x, shingle) for x in batch], dtype="int64")

    return compute


def covering_masks(radius: int, free: int = -1) -> list[int]:
    """Signed 64-bit masks within the bits of ``free``; any two values that differ in at most
    ``radius`` of these bits are equal under one of them."""
    size = (1 << (radius + 1)) - 1
    places = [k for k in range(BITS) if free >> k & 1]
    vectors = {k: n % size + 1 for n, k in enumerate(places)}
    masks = []
    for v in range(1, size + 1):
        kept = sum(1 << k for k in places if (vectors[k] & v).bit_count() % 2)
        masks.append(kept - (1 << BITS) if kept >> 63 else kept)
    return masks


def _spanning_links(values: np.ndarray, radius: int, mask: int = 0) -> list[tuple[int, int]]:
    """Links that join the values of one bucket just as all links within the radius would.

    A search takes each reached value once and compares it with the values not yet reached,
    so a dense group of near copies is joined in a few passes and no list of all pairs
    arises. A bucket over the limit is first split by covering masks of the bits that
    ``mask`` leaves open, which halves them and loses no pair.
    """
    if len(values) > BUCKET_LIMIT and (open_bits := ~mask & ((1 << BITS) - 1)).bit_count() > 16:
        links = []
        for finer in covering_masks(radius, open_bits):
            keys = values & np.int64(finer)
            order = np.argsort(keys, kind="stable")
            for part in np.split(values[order], np.flatnonzero(np.diff(keys[order])) + 1):
                if len(part) > 1:
                    links += _spanning_links(part, radius, mask | finer)
        return links
    links, left, todo = [], values, []
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
        at = todo.pop()
        near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
        if near.any():
            links += [(int(at), x) for x in left[near].tolist()]
            todo.extend(left[near])
            left = left[~near]
    return links


def _bucket_links(radius: int):
    """Maps rows (mask, key, value), sorted by the first two, to links between values."""

    def joined(masks, keys, values):
        starts = np.concatenate(([0], np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1))
        sizes = np.diff(np.concatenate((starts, [len(keys)])))
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count((values[twos] ^ values[twos + 1]).view(np.uint64)) <= radius]
        links = [
            link for k in np.flatnonzero(sizes > 2)
            for link in _spanning_links(values[starts[k] : starts[k] + sizes[k]], radius, int(masks[starts[k]]))
        ]
        more = np.array(links, np.int64).reshape(-1, 2)
        return pa.record_batch({
            "a": np.concatenate((values[twos], more[:, 0])), "b": np.concatenate((values[twos + 1], more[:, 1]))
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.array([], np.int64)] * 3
        for batch in batches:
            held = [np.concatenate((x, batch.column(k).to_numpy())) for k, x in enumerate(held)]
            if not len(held[0]):
                continue
            # The last bucket may go on in the next batch.
            whole = len(held[0]) - np.argmin(((held[0] == held[0][-1]) & (held[1] == held[1][-1]))[::-1])
            if whole == len(held[0]):  # argmin is 0 as well where all rows share one bucket
                continue
            yield joined(*(x[:whole] for x in held))
            held = [x[whole:] for x in held]
        if len(held[0]):
            yield joined(*held)

    return run


def bucketed(prints: DataFrame, radius: int = 4, limit: int = BUCKET_LIMIT) -> DataFrame:
    """(mask, key, fingerprint): each fingerprint under every covering mask.

    The fingerprints of a bucket agree on about half of the bits. Buckets of more than ``limit``
    are found by counting and split before they are dealt out: their fingerprints come under
    covering masks of the other half as well. About 16 bits stay open then, so a task never
    holds more than some 100,000 fingerprints of a bucket, however large a family of copies is.
    """
    masks = covering_masks(radius)
    key = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    rows = prints.select("fingerprint", F.explode(longs(masks)).alias("mask")).select("mask", key, "fingerprint")
    large = cut_lineage(rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit))
    if large.isEmpty():
        return rows
    spark = prints.sparkSession
    finer = spark.createDataFrame([(m, [m | x for x in covering_masks(radius, ~m)]) for m in masks], "mask long, _finer array<long>")
    split = checked_broadcast(large.join(F.broadcast(finer), "mask").drop("_n"))
    parts = F.explode(F.coalesce("_finer", F.array("mask"))).alias("mask")
    return rows.join(split, ["mask", "key"], "left").select("fingerprint", parts).select("mask", key, "fingerprint")


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints that connect whatever is within the radius.

    ``prints`` has one column, fingerprint, without repeats.
    """
    return (
        bucketed(prints, radius).repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(_bucket_links(radius), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Per document: doc_id, fingerprint (long), component_id, the smallest id reachable over
    links of at most ``radius`` differing bits, component, the smallest such fingerprint, and
    digest, a hash of the text.

    Equal fingerprints are joined first, so a group of copies takes part as one value. Null
    and empty texts have fingerprint 0 and link like any other. Null ids get a component but
    never name one, unless it has no other. Repeated rows give repeated results, an empty
    table gives none, and other columns are not read.
    """
    ensure_importable(docs.sparkSession)
    printed = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("digest"),
        _fingerprints(shingle)(F.col(text_col)).alias("fingerprint"),
    ))
    prints = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    member = components(fingerprint_links(prints.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    classes = prints.join(member, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "digest")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row of ``docs``, with all columns, for each group of near copies.

    The smallest id stays, a null id only in a group without others. Of several rows with that
    id one text stays, chosen by hash, and of rows equal in both one row.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "digest")
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    first = found.groupBy("component").agg(F.min(place).alias("at")).select("at.*")
    # Joined and made single by the same keys, so that the texts are dealt once.
    keyed = docs.select(
        F.col(id_col).isNull().alias("unnamed"), F.coalesce(id_col, F.lit(0)).alias("id"),
        F.xxhash64(text_col).alias("digest"), F.struct("*").alias("_row"),
    )
    keys = ["unnamed", "id", "digest"]
    return keyed.join(first, keys).dropDuplicates(keys).select("_row.*")
