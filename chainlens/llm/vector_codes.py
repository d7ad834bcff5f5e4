"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest entry.

Components are rounded down to multiples of 1/256 and handled as whole numbers, so equal input
gives equal codebooks on any cluster. To find nearest entries, a task sorts the different parts
of its vectors, which puts them in the order of a depth-first walk through their trie. The
distances to all entries are added up dimension by dimension, once for each common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.operators.common import checked_broadcast
from chainlens.session import cut_lineage, ensure_importable

SCALE = 256
#: Whole components are held within this bound, so that sums of squares fit in 64 bits.
LARGEST = 1 << 26
#: Leaves walked at once; their distances then fit in a core's cache.
WALK = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, sorted and different, its nearest entry and squared distance.

    Of equally near entries the first one counts.
    """
    n, depth = parts.shape
    found, error = np.empty(n, np.int64), np.empty(n, np.int64)
    largest = max(abs(int(parts.min(initial=0))), abs(int(parts.max(initial=0))), int(np.abs(entries).max(initial=0)))
    kind = np.int32 if depth * (2 * largest) ** 2 < 1 << 31 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    for at in range(0, n, WALK):
        leaves = parts[at : at + WALK]
        # A leaf opens a new node at each depth from the first dimension in which it differs from the leaf before it.
        opens = np.ones((len(leaves), depth), bool)
        opens[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
        above = np.zeros((1, len(entries)), kind)
        parent_of = np.zeros(len(leaves), np.int64)
        for d in range(depth):
            first = np.flatnonzero(opens[:, d])  # one leaf for each node of this depth
            step = leaves[first, d, None] - entries[:, d]
            step *= step
            step += above[parent_of[first]]
            above, parent_of = step, np.cumsum(opens[:, d]) - 1
        best = above.argmin(axis=1)  # all leaves differ, so each has a node of its own
        found[at : at + WALK], error[at : at + WALK] = best, above[np.arange(len(leaves)), best]
    return found, error


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, and for each row its place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def _whole(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors as whole numbers, by vector, part and position."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), n_parts, -1)


def _sums(codebooks: np.ndarray):
    """What the vectors of a task add to each entry: their number and sum by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        total = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), n_parts)
            for p in range(n_parts):
                leaves, place = _distinct(whole[:, p])
                weight = np.bincount(place, minlength=len(leaves))
                entry, _ = nearest_entries(leaves, codebooks[p])
                np.add.at(total[p], entry, np.column_stack([weight, leaves * weight[:, None]]))
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.record_batch({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "sums": pa.array(total[part, entry].tolist(), pa.list_(pa.int64())),
        })

    return run


def usable_vectors(vectors: DataFrame, vector_col: str, n_parts: int) -> DataFrame:
    """The rows whose vector can be coded.

    Vectors that are null or hold null, NaN or infinite components are left out. So are those of
    another length than most of the rest; the length is a multiple of ``n_parts``.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = vectors.where(x.isNotNull() & (F.size(x) > 0) & (F.size(x) % n_parts == 0) & finite)
    length = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(x) == (length["n"] if length else 0))


def learn_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_parts: int = 16, n_entries: int = 64, rounds: int = 2
) -> np.ndarray:
    """Codebooks as whole numbers, by part, entry and position, for the rows of :func:`usable_vectors`.

    They start as the vectors with the ``n_entries`` smallest ids. In each round, every entry that
    is the nearest of some parts becomes their mean, rounded down. All vectors take part; only
    the sums of each entry come to the driver.
    """
    ensure_importable(vectors.sparkSession)
    first = vectors.select(vector_col, id_col).orderBy(F.asc_nulls_last(id_col), vector_col).limit(n_entries).collect()
    if not first:
        return np.empty((n_parts, 0, 0), np.int64)
    codebooks = _whole(pa.array([r[0] for r in first]), n_parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select(vector_col).mapInArrow(_sums(codebooks), "part int, entry int, sums array<bigint>")
        # One row for each entry is left, however many vectors there are.
        columns = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(codebooks.shape[2] + 1)]
        for part, entry, count, *total in sums.groupBy("part", "entry").agg(*columns).collect():
            codebooks[part, entry] = [x // count for x in total]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """Hex SHA-256 of all components in order, as decimal text with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.empty((batch.num_rows, len(codebooks)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            whole = _whole(batch.column(0), len(codebooks))
            for p, entries in enumerate(codebooks):
                leaves, place = _distinct(whole[:, p])
                entry, distance = nearest_entries(leaves, entries)
                code[:, p] = entry[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([x.tobytes() for x in code], pa.binary()), pa.array(error)],
                names=[*batch.schema.names[1:], "code", "error"],
            )

    return run


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Each vector's code (one byte for each part) and squared error in units of 1/256, with the
    error of all vectors that have the same label.

    Returns vec_id, label, code, error and label_error. Null labels count as one label; repeated
    rows are coded as often as they occur. At most 256 entries a part fit in a code.
    """
    if codebooks.shape[1] > 256:
        raise ValueError("a code has one byte for each part, so a part can't have over 256 entries")
    rows = vectors.select(F.col(vector_col), F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"
    coded = cut_lineage(rows.mapInArrow(_codes(codebooks), schema))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(checked_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def decode(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that a code stands for: the middle of each component's step of 1/256."""
    books = F.array(*[F.array(*[F.array(*[F.lit((x + 0.5) / SCALE) for x in entry]) for entry in part]) for part in codebooks.tolist()])
    numbers = F.sequence(F.lit(1), F.lit(len(codebooks)))
    entry = lambda k: F.conv(F.hex(F.substring(code, k, F.lit(1))), 16, 10).cast("int")
    return F.flatten(F.transform(numbers, lambda k: F.get(F.get(books, k - 1), entry(k))))
